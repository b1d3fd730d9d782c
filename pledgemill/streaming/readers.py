"""Streaming readers for folders that receive Parquet files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pledgemill import schema
from pledgemill.operators.alignment import align_exports
from pledgemill.sources import storage

# Caps the micro-batch size so that a large backlog is processed and committed incrementally.
FILES_PER_BATCH = 10_000


def stream_parquet(
    spark: SparkSession,
    location: str,
    file_schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream."""
    storage.require_path(spark, location, "Table to stream", "Create its folder first.")
    pattern = storage.literal_glob(storage.qualify_path(spark, location))
    if not storage.is_folder(spark, location):
        # The file source treats a plain path as a folder, but a glob pattern can match a file.
        parent, _, name = pattern.rpartition("/")
        pattern = parent + "/{" + name.replace(",", r"\,") + "}"
    # By default Spark skips a new file that was last modified a week before the newest one.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": f"{100 * 365}d"}
    return spark.readStream.schema(file_schema).options(**options).parquet(pattern)


def stream_exports(
    spark: SparkSession,
    locations: Mapping[int, str],
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the raw exports at `locations`, keyed by year, as a single aligned stream.

    Each year is assumed to match its declared schema: 2016 rows get their dollar amounts from
    fallback columns, and 2018 rows always use their own.
    """
    return align_exports(
        {
            year: stream_parquet(spark, location, schema.EXPORTS[year], files_per_batch)
            for year, location in locations.items()
        }
    )


def stream_ticks(spark: SparkSession) -> DataFrame:
    """Return a stream that emits one row per trigger, for jobs that poll for their own input."""
    return spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
