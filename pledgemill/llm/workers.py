"""Run NumPy code over a text column on Spark executors."""

import io
import zipfile
from collections.abc import Callable, Mapping
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

import pledgemill
from pledgemill.llm.texts import CHUNK_BYTES, Texts, iter_chunk_slices
from pledgemill.sources import storage
from pledgemill.sources.scratch import get_shared_folder, generate_unique_name

_PACKAGE_ARCHIVE_NAME = "pledgemill_code.zip"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def make_text_udf(
    spark: SparkSession,
    compute: Callable[..., Mapping[str, object]],
    return_schema: str,
) -> Callable[..., Column]:
    """Wrap a function from `Texts` to named arrays as an Arrow UDF from a text column to a struct.

    Additional columns are passed to `compute` as Arrow arrays. Only the UDF's arguments are sent to
    Python, and `compute` receives chunks of a few megabytes regardless of the batch size.
    """
    prepare_workers(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        texts, *extra_columns = columns
        results = [
            compute(
                Texts.of(texts[chunk_slice]),
                *[column[chunk_slice] for column in extra_columns]
            )
            for chunk_slice in iter_chunk_slices(texts)
        ]
        return pa.concat_arrays(
            [pa.record_batch(result).to_struct_array() for result in results]
        )

    # Mark as nondeterministic to prevent filter pushdown, which would process every text twice.
    return F.arrow_udf(apply, return_schema).asNondeterministic()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers, and lower the Arrow batch size unless already set.

    At Spark's default of 64 MB, a batch of texts and its copies use several hundred megabytes per
    task, all of it outside the executor heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(CHUNK_BYTES))
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Distribute this package as a zip so that executors can import it without installing it."""
    sc = spark.sparkContext
    package_dir = Path(pledgemill.__file__).parent
    if not package_dir.is_dir() or any(
        name.endswith(_PACKAGE_ARCHIVE_NAME) for name in sc.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    temp_folder = storage.TemporaryFolder(
        spark, get_shared_folder(spark), generate_unique_name("code")
    )
    archive_path = storage.join_path(temp_folder.location, _PACKAGE_ARCHIVE_NAME)
    storage.write_bytes(spark, archive_path, buffer.getvalue())
    sc.addPyFile(archive_path)
