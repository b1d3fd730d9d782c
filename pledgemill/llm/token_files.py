"""Read and write a tokenized corpus as flat binary files that a trainer can memory-map.

The directory holds parts, each covering a range of document ids. All numbers are little-endian:

    parts/NAME.tokens    uint16 or uint32: the concatenated token ids of the part's documents
    parts/NAME.offsets   uint64: each document's start offset in the part, plus the final end offset
    parts/NAME.doc_ids   int64: the non-null document ids
    manifest/            Parquet: the parts in order, each with its global token offset

Each task attempt writes its own files, which are committed only by the manifest. A lost executor
or a speculative task can leave orphaned files behind, but cannot corrupt the corpus.
"""

import uuid
import zlib
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import chain, pairwise
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pledgemill.errors import SettingsError
from pledgemill.llm.encoding import Encoder
from pledgemill.llm.texts import Texts, iter_chunk_slices
from pledgemill.llm.workers import prepare_workers
from pledgemill.session import get_shuffle_partitions
from pledgemill.sources import storage

_PART_SCHEMA = (
    "part bigint, name string, dtype string, n_documents bigint, n_tokens bigint"
)
_PART_FILE_KINDS = ("tokens", "offsets", "doc_ids")
_TOKENS_PER_BATCH = 1 << 21


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0
) -> None:
    """Tokenize each full `text`, append `end_id`, and write the ids in ascending `doc_id` order.

    A single shuffle range-partitions the documents by id; each task then streams its own part.
    `folder` must be shared by the executors and must not already contain token files.

    Null or empty text is written as just `end_id`. Rows with a null id sort first, and rows with
    duplicate ids are all written, ordered by a hash of their text. Other columns are ignored.
    Empty input produces an empty manifest.
    """
    spark = docs.sparkSession
    encoder = Encoder(tokenizer_file)
    if not 0 <= end_id <= np.iinfo(encoder.dtype).max:
        raise ValueError(
            f"The end id {end_id} does not fit the tokenizer's {encoder.dtype} ids."
        )
    if storage.exists(spark, storage.join_path(folder, "manifest")):
        raise SettingsError(f"{folder} already holds token files. Name a new folder.")
    prepare_workers(spark)
    storage.make_folder(spark, storage.join_path(folder, "parts"))

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    broadcast_encoder = spark.sparkContext.broadcast(encoder)
    parts = (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(
                _write_part,
                storage.qualify_path(spark, folder),
                broadcast_encoder,
                end_id,
            ),
            _PART_SCHEMA,
        )
    )
    # One row per task, so this unpartitioned window does not grow with the number of documents.
    base_offset = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    parts.withColumn("base", base_offset).write.parquet(
        storage.join_path(folder, "manifest")
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`."""
    return _read_documents(spark, folder, "ids array<bigint>", _build_token_id_lists)


def checksum_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Like `read_token_files`, but replace `ids` with `ids_crc32`, their CRC-32 as uint32s."""
    return _read_documents(spark, folder, "ids_crc32 bigint", _compute_checksums)


def open_part(folder: str, name: str, dtype: str) -> list[np.ndarray]:
    """Load a part's tokens, offsets and document ids: memory-mapped if local, else downloaded."""
    file_system, path = _resolve_filesystem(folder)
    arrays = []
    for kind, file_dtype in zip(_PART_FILE_KINDS, (dtype, "<u8", "<i8")):
        with file_system.open_input_file(f"{path}/parts/{name}.{kind}") as file:
            arrays.append(np.frombuffer(file.read_buffer(), file_dtype))
    return arrays


def _write_part(
    folder: str, encoder: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    partition_id = TaskContext.get().partitionId()
    name = f"{partition_id:06d}-{uuid.uuid4().hex}"
    file_system, path = _resolve_filesystem(folder)
    n_documents = n_tokens = 0
    with ExitStack() as stack:
        tokens_file, offsets_file, doc_ids_file = (
            stack.enter_context(
                file_system.open_output_stream(f"{path}/parts/{name}.{kind}")
            )
            for kind in _PART_FILE_KINDS
        )
        offsets_file.write(bytes(8))
        for batch in chain([first_batch], batches):
            doc_ids_file.write(batch[0].drop_null().to_numpy().astype("<i8").tobytes())
            for row_slice in iter_chunk_slices(batch[1]):
                ids, lengths = encoder.value.encode(Texts.of(batch[1][row_slice]))
                tokens_file.write(np.insert(ids, np.cumsum(lengths), end_id).tobytes())
                offsets_file.write(
                    (n_tokens + np.cumsum(lengths + 1)).astype("<u8").tobytes()
                )
                n_documents += len(lengths)
                n_tokens += len(ids) + len(lengths)
    part_metadata = {
        "part": partition_id,
        "name": name,
        "dtype": encoder.value.dtype.str,
    }
    yield pa.RecordBatch.from_pylist(
        [part_metadata | {"n_documents": n_documents, "n_tokens": n_tokens}]
    )


def _read_documents(
    spark: SparkSession, folder: str, field_ddl: str, describe: Callable
) -> DataFrame:
    manifest_path = storage.join_path(folder, "manifest")
    storage.require_path(
        spark,
        storage.join_path(manifest_path, "_SUCCESS"),
        "Token files",
        "Write them first.",
    )
    prepare_workers(spark)
    parts = storage.read_parquet(spark, f"{_PART_SCHEMA}, base bigint", manifest_path)
    return parts.repartition(get_shuffle_partitions(spark)).mapInArrow(
        partial(_read_parts, storage.qualify_path(spark, folder), describe),
        f"doc_id bigint, start bigint, n_tokens bigint, {field_ddl}",
    )


def _read_parts(
    folder: str, describe: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for part in chain.from_iterable(batch.to_pylist() for batch in batches):
        tokens, offsets, doc_ids = open_part(folder, part["name"], part["dtype"])
        if (len(tokens), len(offsets) - 1) != (part["n_tokens"], part["n_documents"]):
            raise OSError(
                f"Part {part['name']} of {folder} is not as long as its manifest says."
            )
        offsets = offsets.astype(np.int64)
        null_ids = pa.nulls(part["n_documents"] - len(doc_ids), pa.int64())
        doc_ids = pa.concat_arrays([null_ids, pa.array(doc_ids)])
        boundaries = np.flatnonzero(np.diff(offsets[:-1] // _TOKENS_PER_BATCH)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(doc_ids)]):
            batch_offsets = offsets[start : end + 1]
            position_cols = {
                "start": part["base"] + batch_offsets[:-1],
                "n_tokens": np.diff(batch_offsets),
            }
            token_cols = describe(
                tokens[batch_offsets[0] : batch_offsets[-1]],
                batch_offsets - batch_offsets[0],
            )
            yield pa.record_batch(
                {"doc_id": doc_ids[start:end]} | position_cols | token_cols
            )


def _build_token_id_lists(tokens: np.ndarray, offsets: np.ndarray) -> dict:
    return {
        "ids": pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.astype(np.int64)
        )
    }


def _compute_checksums(tokens: np.ndarray, offsets: np.ndarray) -> dict:
    return {
        "ids_crc32": list(
            map(zlib.crc32, np.split(tokens.astype("<u4"), offsets[1:-1]))
        )
    }


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style location to an Arrow filesystem and path."""
    if folder.startswith(("/", "file:")):
        return fs.LocalFileSystem(use_mmap=True), folder.removeprefix("file:")
    scheme, _, rest = folder.partition(":")
    return fs.FileSystem.from_uri(
        f"{scheme.replace('s3a', 's3')}:{quote(rest, safe='/:@')}"
    )
