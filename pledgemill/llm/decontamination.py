"""Detect and remove benchmark contamination from a corpus using n-gram overlap.

The benchmark's word n-grams are hashed into a broadcast index. Each task computes the same rolling
hash over its documents and verifies every match word by word, so the corpus is never shuffled and
hash collisions never cause false positives.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgemill.functions.text import unique_column_name
from pledgemill.llm.expressions import with_struct_fields
from pledgemill.llm.texts import ALPHANUMERIC, Spans, Texts, mix64
from pledgemill.llm.workers import make_text_udf
from pledgemill.sources.scratch import stage

WINDOW_WORDS = 10
# Bytes of benchmark text per broadcast block. The index takes about six times as much memory.
NGRAM_SIZE = 16 * 1024 * 1024

_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_CONTAMINATION_SCHEMA = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    block_bytes: int = NGRAM_SIZE,
) -> DataFrame:
    """Annotate each document with its n-gram overlap with benchmark items (`item_id`, `text`).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    An n-gram is `width` consecutive words of an item, or all the words of a shorter item.

    Adds these columns:

    - `n_words`: total word count.
    - `n_hit`: number of words covered by a matching n-gram.
    - `contaminated`: whether any n-gram matches.
    - `item_ids`: distinct IDs of the matched items, as sorted strings.
    - `spans`: `start` and exclusive `end` of each run of matched words, in zero-based code points.

    Null or empty text has no words, in either input. Items with a null ID are matched but not
    listed, and duplicate items count once. Duplicate documents each keep their row, and empty
    input yields empty output. A benchmark larger than `block_bytes` is processed in several
    passes, with the same result.
    """
    scanned, result_col = _scan(docs, benchmark, width, block_bytes)
    result = F.col(result_col).withField("contaminated", F.col(result_col).n_hit > 0)
    return with_struct_fields(scanned, result).drop(result_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    block_bytes: int = NGRAM_SIZE,
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, leaving the columns unchanged."""
    scanned, result_col = _scan(docs, benchmark, width, block_bytes)
    return scanned.filter(F.col(result_col).n_hit == 0).drop(result_col)


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    block_bytes: int = NGRAM_SIZE,
) -> DataFrame:
    """Remove the spans `find_contamination` reports from `text`, preserving all rows and nulls."""
    scanned, result_col = _scan(docs, benchmark, width, block_bytes)
    text = F.col("text")
    spans = F.col(result_col).spans
    starts = F.array_prepend(spans.end, 0)
    ends = F.array_append(spans.start, F.length(text).cast("bigint"))
    parts = F.zip_with(
        starts, ends, lambda start, end: F.substring(text, start + 1, end - start)
    )
    cleaned = F.when(F.size(spans) > 0, F.array_join(parts, "")).otherwise(text)
    return scanned.withColumn("text", cleaned).drop(result_col)


class NgramIndex:
    """Hash-sorted inverted index from distinct n-grams to the benchmark items containing them."""

    def __init__(self, item_ids: pa.Array, texts: Texts, width: int):
        words = texts.lower().runs(ALPHANUMERIC)
        encoded = words.contents().dictionary_encode()
        self._item_ids = item_ids
        self._vocabulary = encoded.dictionary
        self._codes = encoded.indices.to_numpy()

        is_first = words.remaining == words.counts[words.owners]
        starts = np.flatnonzero((words.remaining >= width) | is_first)
        widths = np.minimum(words.remaining[starts], width)
        ngram_codes = np.full((len(starts), width), -1, np.int32)
        for offset in range(width):
            ngram_codes[widths > offset, offset] = self._codes[
                starts[widths > offset] + offset
            ]
        _, unique_idx, ngram_ids = np.unique(
            ngram_codes.view(f"V{4 * width}").ravel(),
            return_index=True,
            return_inverse=True,
        )
        self._starts = starts[unique_idx].astype(np.int32)
        self._widths = widths[unique_idx]
        self._distinct_widths = np.unique(widths).tolist()

        ngram_ids, self._items = _distinct_pairs(ngram_ids, words.owners[starts])
        self._first_items = ngram_ids.searchsorted(
            np.arange(len(unique_idx) + 1)
        ).astype(np.int32)

        hashes = words.windows(_hash_codes(self._codes), width)[self._starts]
        self._by_hash = np.argsort(hashes).astype(np.int32)
        self._hashes = hashes[self._by_hash]
        # A prefilter on the leading hash bits rejects most n-grams with a single memory access.
        bits = len(hashes).bit_length() + 3
        self._shift = np.uint64(64 - bits)
        self._is_known = np.zeros(1 << bits, bool)
        self._is_known[hashes >> self._shift] = True

    def scan(self, texts: Texts, prior_spans: pa.ListArray) -> dict:
        """Scan texts for contamination, merging in the spans from previous benchmark blocks."""
        words = texts.lower().runs(ALPHANUMERIC)
        starts, ngram_ids = self._occurrences(words)
        is_hit = words.covered(starts, self._widths[ngram_ids]) | _spans_to_mask(
            words, prior_spans
        )

        doc_idx, ngram_ids = _distinct_pairs(words.owners[starts], ngram_ids)
        rows, postings = _expand_ranges(
            self._first_items[ngram_ids], self._first_items[ngram_ids + 1]
        )
        doc_idx, item_idx = _distinct_pairs(doc_idx[rows], self._items[postings])
        return {
            "n_words": words.counts,
            "n_hit": words.totals(is_hit),
            "item_ids": _build_list_array(
                texts, doc_idx, self._item_ids.take(item_idx)
            ),
            "spans": _mask_to_spans(words, is_hit),
        }

    def _occurrences(self, words: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and n-gram ID of each verified match."""
        codes = pc.index_in(words.contents(), self._vocabulary).fill_null(-1).to_numpy()
        word_hashes = _hash_codes(codes)
        matches = [np.empty((2, 0), np.int64)]
        for width in self._distinct_widths:
            hashes = words.windows(word_hashes, width)
            is_candidate = self._is_known[hashes >> self._shift] & (
                words.remaining >= width
            )
            candidates = np.flatnonzero(is_candidate)
            hashes = hashes[is_candidate]
            keys = self._hashes
            rows, ranks = _expand_ranges(
                keys.searchsorted(hashes), keys.searchsorted(hashes, "right")
            )
            starts = candidates[rows]
            ngram_ids = self._by_hash[ranks]
            is_match = self._widths[ngram_ids] == width
            for offset in range(width):
                expected = self._codes.take(
                    self._starts[ngram_ids] + offset, mode="clip"
                )
                is_match &= codes[starts + offset] == expected
            matches.append(np.array([starts[is_match], ngram_ids[is_match]]))
        return tuple(np.concatenate(matches, axis=1))


def _scan(
    docs: DataFrame, benchmark: DataFrame, width: int, block_bytes: int
) -> tuple[DataFrame, str]:
    """Add a struct column of scan results, and return the DataFrame and that column's name."""
    if width < 1:
        raise ValueError("A window has at least one word.")
    result_col = unique_column_name("_findings", docs)
    spans = F.array().cast(_SPANS_TYPE)
    item_ids = F.array().cast("array<string>")
    for block_idx, block in enumerate(_split_benchmark(benchmark, block_bytes)):
        if block_idx:
            docs = stage(docs, "contamination")
            spans = F.col(result_col).spans
            item_ids = F.col(result_col).item_ids
        latest_col = unique_column_name("_latest", docs)
        all_ids = F.sort_array(
            F.array_union(item_ids, F.array_compact(F.col(latest_col).item_ids))
        )
        docs = (
            docs.withColumn(latest_col, _findings(block, width, spans))
            .withColumn(result_col, F.col(latest_col).withField("item_ids", all_ids))
            .drop(latest_col)
        )
    return docs, result_col


def _findings(block: DataFrame, width: int, prior_spans: Column) -> Column:
    spark = block.sparkSession
    item_ids, texts = (column.combine_chunks() for column in block.toArrow().columns)
    index = spark.sparkContext.broadcast(NgramIndex(item_ids, Texts.of(texts), width))
    scan_udf = make_text_udf(
        spark, lambda *columns: index.value.scan(*columns), _CONTAMINATION_SCHEMA
    )
    return scan_udf(F.col("text"), prior_spans)


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    """Hash-partition the distinct items into blocks of at most `block_bytes` plus one item."""
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    n_blocks = 1
    while True:
        block_id = F.pmod(F.xxhash64("item_id", "text"), n_blocks)
        sizes = items.groupBy(block_id).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("bytes")
        )
        max_size = sizes.agg(F.max("bytes")).first()[0] or 0
        if max_size <= block_bytes:
            return (items.filter(block_id == i) for i in range(n_blocks))
        n_blocks = math.ceil(n_blocks * max_size / block_bytes)


def _hash_codes(codes: np.ndarray) -> np.ndarray:
    return mix64((codes + 2).astype(np.uint64))


def _expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and positions."""
    lengths = ends - starts
    range_idx = np.repeat(np.arange(len(lengths)), lengths)
    return range_idx, np.arange(len(range_idx)) + (ends - np.cumsum(lengths))[range_idx]


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort pairs from two parallel arrays. Values must be below 2 ** 31."""
    pairs = np.unique(left.astype(np.int64) << 31 | right)
    return pairs >> 31, (pairs & (1 << 31) - 1).astype(np.int32)


def _build_list_array(
    texts: Texts, doc_idx: np.ndarray, values: pa.Array
) -> pa.ListArray:
    """Group values into one list per document. Values must be sorted by `doc_idx`."""
    offsets = doc_idx.searchsorted(np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def _mask_to_spans(words: Spans, is_hit: np.ndarray) -> pa.ListArray:
    """Return the start and end of each run of matched words, as per-document code point offsets."""
    texts = words.texts
    hit_idx = np.flatnonzero(is_hit)
    # Adding the document index leaves a gap so that runs never cross document boundaries.
    gapped_idx = hit_idx + words.owners[hit_idx]
    first = hit_idx[np.diff(gapped_idx, prepend=-2) != 1]
    last = hit_idx[np.diff(gapped_idx, append=-2) != 1]
    doc_starts = texts.offsets[words.owners[first]]
    bounds = [
        texts.code_points(doc_starts, pos)
        for pos in (words.starts[first], words.ends[last])
    ]
    return _build_list_array(
        texts, words.owners[first], pa.StructArray.from_arrays(bounds, ["start", "end"])
    )


def _spans_to_mask(words: Spans, spans: pa.ListArray) -> np.ndarray:
    """Convert spans from `_mask_to_spans` back into a boolean mask over words."""
    texts, bounds = words.texts, spans.flatten()
    if len(bounds) == 0:
        return np.zeros(len(words), bool)
    doc_starts = texts.code_points(
        0, texts.offsets[pc.list_parent_indices(spans).to_numpy()]
    )
    word_starts = texts.code_points(0, words.starts)
    start, end = (
        word_starts.searchsorted(doc_starts + pos.to_numpy())
        for pos in bounds.flatten()
    )
    return words.covered(start, end - start)
