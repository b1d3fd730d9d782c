"""Select documents that resemble a target corpus using importance resampling.

The target and raw corpora are each modelled as a bag of hashed unigrams and bigrams. A document's
weight is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and
taking the top k samples k documents without replacement, proportional to weight (Xie et al., 2023).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgemill.functions.text import unique_column_name
from pledgemill.llm.expressions import deterministic_uniform, with_struct_fields
from pledgemill.llm.texts import (
    ALPHANUMERIC,
    NOT_SPACE,
    Spans,
    Texts,
    iter_chunk_slices,
)
from pledgemill.llm.workers import prepare_workers, make_text_udf
from pledgemill.operators.ranking import values_at_ranks
from pledgemill.sources.scratch import stage

BUCKETS = 1 << 14
MAX_TARGET_DOCUMENTS = 100_000

# A token is a run of alphanumeric characters or a run of punctuation.
_TOKEN_BYTE_CLASSES = bytes(map(sum, zip(NOT_SPACE, ALPHANUMERIC)))
# Log ratios are rounded to multiples of this so that a document's sum is independent of batching.
_FIXED_POINT_UNIT = 2.0**-24


@dataclass(frozen=True)
class ImportanceModel:
    """Log ratio of target probability to raw probability for each hash bucket."""

    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, raw: DataFrame, target: DataFrame, buckets: int = BUCKETS
    ) -> "ImportanceModel":
        """Fit on the n-grams in `text` of both inputs. Each task emits at most `buckets` counts.

        Target counts are smoothed towards the raw distribution, so n-grams that are rare in both
        have little effect and an empty target gives every document a weight of 1.
        """
        raw_counts, target_counts = (
            _count_features(df, buckets) for df in (raw, target)
        )
        raw_probs = (raw_counts + 1) / (raw_counts.sum() + buckets)
        return cls(
            np.log(
                (target_counts / raw_probs + buckets) / (target_counts.sum() + buckets)
            )
        )

    def weigh(self, texts: Texts) -> dict[str, np.ndarray]:
        """Return the n-gram count and log importance weight of each text."""
        fixed_log_ratios = np.rint(self.log_ratios / _FIXED_POINT_UNIT).astype(np.int64)
        tokens, unigrams, bigrams = _hash_features(texts, len(fixed_log_ratios))
        has_next = tokens.remaining > 1
        return {
            "n_features": tokens.totals(1 + has_next),
            "log_weight": tokens.totals(
                fixed_log_ratios[unigrams] + fixed_log_ratios[bigrams] * has_next
            )
            * _FIXED_POINT_UNIT,
        }


def fit_to_labels(
    docs: DataFrame, labels: DataFrame, max_target_documents: int = MAX_TARGET_DOCUMENTS
) -> tuple[ImportanceModel, Fraction]:
    """Return a model targeting high-quality documents and their estimated fraction of `docs`.

    `labels` has `doc_id`, `quality` and `toxic` (1 means true) for a subset of the documents. The
    estimate is the fraction of labelled documents with quality 1. The target is a hash sample of
    at most `max_target_documents` of those that are not toxic; the raw model uses all documents.

    Labels with a null id, null quality or no matching document are ignored, and conflicts resolve
    to the worst label. If no labels remain, all weights and the fraction are 1.
    """
    resolved_labels = stage(
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(
            F.every(F.col("quality") == 1).alias("good"), F.max("toxic").alias("toxic")
        )
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi"),
        "labels",
    )
    n_good, n_labelled = resolved_labels.agg(F.count_if("good"), F.count("*")).first()
    eligible_ids = resolved_labels.filter(
        F.col("good") & ~F.col("toxic").eqNullSafe(1)
    ).select("doc_id")
    sampled_ids = eligible_ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_target_documents
    )
    target = docs.select("doc_id", "text").join(
        F.broadcast(sampled_ids), "doc_id", "left_semi"
    )
    good_fraction = Fraction(n_good, n_labelled) if n_labelled else Fraction(1)
    return ImportanceModel.fit(docs, target), good_fraction


def resample(
    docs: DataFrame, model: ImportanceModel, fraction: Fraction | float, seed: int = 0
) -> DataFrame:
    """Add `n_features`, `log_weight`, `sampling_key` and `kept` (true for `fraction` of the rows).

    The sampling key is the log weight plus Gumbel noise derived from `seed`, `doc_id` and `text`.
    The cutoff is the exact k-th largest key, with k rounded up. Only the keys are shuffled.

    Null or empty texts have log weight 0, and null ids are treated like any other id. All rows
    tied at the cutoff, such as duplicates, are kept. Empty input returns an empty DataFrame.
    """
    scored_docs, sampling_col = _draw(docs, model, fraction, seed)
    return with_struct_fields(scored_docs, F.col(sampling_col)).drop(sampling_col)


def filter_resampled(
    docs: DataFrame, model: ImportanceModel, fraction: Fraction | float, seed: int = 0
) -> DataFrame:
    """Return the rows selected by `resample`, with their original columns."""
    scored_docs, sampling_col = _draw(docs, model, fraction, seed)
    return scored_docs.filter(F.col(sampling_col).kept).drop(sampling_col)


def _draw(
    docs: DataFrame, model: ImportanceModel, fraction: Fraction | float, seed: int
) -> tuple[DataFrame, str]:
    """Add a struct column of sampling results and return the DataFrame and that column's name."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The share to keep must lie between 0 and 1, not {fraction}.")
    sampling_col = unique_column_name("_draw", docs)
    weight_udf = make_text_udf(
        docs.sparkSession, model.weigh, "n_features bigint, log_weight double"
    )
    weighted_docs = docs.withColumn(sampling_col, weight_udf(F.col("text")))
    gumbel_noise = -F.log(
        -F.log(deterministic_uniform(F.lit(seed), F.col("doc_id"), F.col("text")))
    )
    key = F.col(sampling_col).log_weight + gumbel_noise
    is_selected = _is_in_top_fraction(weighted_docs, key, Fraction(str(fraction)))
    sampling_result = (
        F.col(sampling_col)
        .withField("sampling_key", key)
        .withField("kept", is_selected)
    )
    return weighted_docs.withColumn(sampling_col, sampling_result), sampling_col


def _is_in_top_fraction(df: DataFrame, key: Column, fraction: Fraction) -> Column:
    """Return a predicate that is true for the top `fraction` of rows by key.

    Recomputing the weights is cheaper than joining the selection back to the documents.
    """
    if fraction in (0, 1):
        return F.lit(fraction == 1)
    keys = stage(df.select(key.alias("key")), "sampling_keys")
    k = math.ceil(fraction * keys.count())
    cutoff_row = values_at_ranks(keys, [], "key", {"cut": lambda n: n - k}).first()
    return key >= (cutoff_row.cut if cutoff_row else math.inf)


def _hash_features(texts: Texts, buckets: int) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Return the tokens and the hash buckets of the unigram and bigram starting at each one."""
    tokens = texts.runs(_TOKEN_BYTE_CLASSES)
    hashes = tokens.hashes()
    unigrams, bigrams = (
        ((ngrams >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).view(np.int64)
        for ngrams in (hashes, tokens.windows(hashes, 2))
    )
    return tokens, unigrams, bigrams


def _count_features(docs: DataFrame, buckets: int) -> np.ndarray:
    prepare_workers(docs.sparkSession)
    partial_counts = docs.select("text").mapInArrow(
        partial(_count_partition_features, buckets), "bucket bigint, n bigint"
    )
    bucket_totals = (
        partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    counts = np.zeros(buckets)
    counts[bucket_totals["bucket"].to_numpy()] = bucket_totals["n"].to_numpy()
    return counts


def _count_partition_features(
    buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(buckets, np.int64)
    for batch in batches:
        for row_slice in iter_chunk_slices(batch[0]):
            tokens, unigrams, bigrams = _hash_features(
                Texts.of(batch[0][row_slice]), buckets
            )
            counts += np.bincount(unigrams, minlength=buckets)
            counts += np.bincount(bigrams[tokens.remaining > 1], minlength=buckets)
    yield pa.record_batch({"bucket": np.flatnonzero(counts), "n": counts[counts > 0]})
