"""Exactly-once ingestion of export files from a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pledgemill import schema
from pledgemill.functions.measures import FINISHED_STATES
from pledgemill.operators.reshaping import empty_table, union_by_name
from pledgemill.sources import storage
from pledgemill.sources.batch_table import BatchTable
from pledgemill.sources.exports import read_exports
from pledgemill.sources.landing import (
    DEFAULT_NAMING,
    ExportNaming,
    FolderLanding,
    Landing,
    PackedLanding,
    is_packed,
)
from pledgemill.sources.scratch import short_lived_scratch, stage
from pledgemill.streaming.job import StreamJob
from pledgemill.streaming.readers import FILES_PER_BATCH, stream_parquet, stream_ticks

_FILE_SCHEMA = "path string, snapshot_year bigint"
_LEDGER_SCHEMA = f"{_FILE_SCHEMA}, n_records bigint, n_ids bigint, n_finished bigint"


class ExportLoader(StreamJob):
    """Appends each new export's records to a raw table and a summary row to an ingestion ledger.

    The ledger is the job's result. An export with conflicting headers or an oversized record fails
    the job before any of its batch is written. Files must land atomically, for example through a
    rename.

    Spark's file source skips empty files and folders that start with `_` or `.`, so the landing
    folder is listed once per trigger, and new paths are recorded as a batch before being loaded.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        landing: str,
        naming: ExportNaming = DEFAULT_NAMING,
        files_per_batch: int = FILES_PER_BATCH,
    ):
        super().__init__(spark, folder)
        self.landing = str(landing)
        self.naming = naming
        self.files_per_batch = files_per_batch
        self._claimed = BatchTable(
            spark, storage.join_path(folder, "claimed"), "path string"
        )
        usd_fields = [schema.CAMPAIGNS[name] for name in schema.DOLLAR_COLUMNS]
        raw_schema = StructType(
            [*StructType.fromDDL(_FILE_SCHEMA), *schema.EXPORTS[2016], *usd_fields]
        )
        self._records = BatchTable(spark, storage.join_path(folder, "raw"), raw_schema)
        self.table = BatchTable(
            spark, storage.join_path(folder, "ledger"), _LEDGER_SCHEMA
        )

    @property
    def tables(self) -> list[BatchTable]:
        return [self._records, self.table]

    def arrivals(self) -> DataFrame:
        """Return the source stream that drives ingestion, to be passed to `start` or `run`."""
        spark = self.spark
        storage.require_path(spark, self.landing, "Landing folder", "Create it first.")
        if is_packed(self.landing):
            return stream_parquet(
                spark, self.landing, schema.PACKED_FILES, self.files_per_batch
            )
        return stream_ticks(spark)

    def raw_table(self) -> DataFrame:
        """Read records for exactly the files in the ledger, even after a crash between writes."""
        return self._records.read(through=self.table.last_batch)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return self._exports_among(stream) if is_packed(self.landing) else stream

    def rows_to_store(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        if batch_df.isEmpty():
            return empty_table(self.spark, self.table.schema)
        exports = read_exports(self._landing_of(batch_df))
        self._records.append(batch_id, exports.raw_table)
        records_df = self._records.read_batch(batch_id).withColumn(
            "is_record", F.lit(True)
        )
        return (
            union_by_name([records_df, exports.files])
            .groupBy("path", "snapshot_year")
            .agg(
                F.count("is_record").alias("n_records"),
                F.count_distinct("id").alias("n_ids"),
                F.count_if(F.col("state").isin(*FINISHED_STATES)).alias("n_finished"),
            )
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_packed(self.landing):
            super()._store(batch_df, batch_id)
            return
        landing = FolderLanding(self.spark, self.landing, self.naming)
        with short_lived_scratch():
            paths_df = landing.paths(self.naming.snapshot_year.isNotNull())
            while self._claim(batch_id := self.table.last_batch + 1, paths_df):
                super()._store(self._claimed.read_batch(batch_id), batch_id)

    def _claim(self, batch_id: int, paths_df: DataFrame) -> bool:
        """Persist a batch's file list for deterministic replay. Return False if no file is new."""
        self._claimed.refresh()
        if self._claimed.last_batch >= batch_id:
            return True
        pending_df = paths_df.join(self.table.read(), "path", "anti")
        with short_lived_scratch():
            batch_df = stage(
                pending_df.orderBy("path").limit(self.files_per_batch), "arrivals"
            )
            return not batch_df.isEmpty() and self._claimed.append(batch_id, batch_df)

    def _exports_among(self, files_df: DataFrame) -> DataFrame:
        return files_df.filter(self.naming.snapshot_year.isNotNull())

    def _landing_of(self, batch_df: DataFrame) -> Landing:
        if is_packed(self.landing):
            return PackedLanding(batch_df, self.landing, self.naming)
        # Collects at most `files_per_batch` paths. Reading by path lets Spark split large files.
        paths = [row["path"] for row in batch_df.collect()]
        return FolderLanding(self.spark, self.landing, self.naming, only=paths)
