"""Streaming jobs that consume the raw export rows from `stream_exports`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemill import schema
from pledgemill.functions.measures import SUCCESSFUL, ratio_or_zero, is_successful
from pledgemill.operators.cleaning import (
    select_in_scope_rows,
    first_per_key,
    keep_latest_per_id,
    row_digest,
)
from pledgemill.operators.reshaping import explode_rows, union_by_name
from pledgemill.operators.scope import DEFAULT_SCOPE, Scope
from pledgemill.sources import storage
from pledgemill.sources.batch_table import (
    BatchTable,
    KeyedTable,
    IdSortedTable,
    create_counter_table,
)
from pledgemill.sources.scratch import stage
from pledgemill.streaming.job import StreamJob, deduplicate_stream


class CampaignUpserts(StreamJob):
    """Upserts into the cleaned table, keeping one row per campaign from its latest export.

    Row precedence is independent of arrival order, so each batch is deduplicated on its own and
    appended, without streaming state or a read of the target table.
    """

    def __init__(self, spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE):
        super().__init__(spark, folder)
        self.scope = scope
        location = storage.join_path(folder, "campaigns")
        self.table = KeyedTable(
            spark, location, schema.CAMPAIGNS, ["id"], keep_latest_per_id
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_in_scope_rows(stream, self.scope)

    def rows_to_store(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return keep_latest_per_id(batch_df)


class SnapshotTotals(StreamJob):
    """Maintains each export's total, duplicate and in-scope row counts and its success rate.

    Exact duplicates can arrive at any time, so the state retains a SHA-256 digest per distinct row.
    """

    has_large_state = True

    def __init__(self, spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE):
        super().__init__(spark, folder)
        self.scope = scope
        counters = ["rows_seen", "distinct_rows", "rows_after_filters", "successes"]
        location = storage.join_path(folder, "totals")
        self.table = create_counter_table(
            spark, location, "snapshot_year bigint", counters
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        in_scope = self.scope.includes(stream)
        digests_df = stream.select(
            row_digest().alias("digest"),
            "snapshot_year",
            in_scope.alias("in_scope"),
            (in_scope & is_successful()).alias("is_success"),
        )
        new_df = (
            deduplicate_stream(digests_df)
            .drop("digest")
            .withColumn("is_new", F.lit(True))
        )
        return union_by_name(
            [new_df, stream.select("snapshot_year", F.lit(True).alias("is_seen"))]
        )

    def rows_to_store(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df.groupBy("snapshot_year").agg(
            F.count_if("is_seen").alias("rows_seen"),
            F.count_if("is_new").alias("distinct_rows"),
            F.count_if("in_scope").alias("rows_after_filters"),
            F.count_if("is_success").alias("successes"),
        )

    def result(self) -> DataFrame:
        return self.table.read().select(
            "snapshot_year",
            "rows_seen",
            (F.col("rows_seen") - F.col("distinct_rows")).alias("duplicates_removed"),
            "rows_after_filters",
            ratio_or_zero(F.col("successes"), F.col("rows_after_filters")).alias(
                "success_rate"
            ),
        )


class CategorySuccess(StreamJob):
    """Maintains success rates by main category, using the latest version of each campaign.

    A second table tracks the version currently counted for each campaign. When that version is
    superseded, its contribution is retracted and the new one is added.
    """

    def __init__(self, spark: SparkSession, folder: str, scope: Scope = DEFAULT_SCOPE):
        super().__init__(spark, folder)
        self.scope = scope
        ddl = "id bigint, snapshot_year bigint, main_category string, state string"
        self.counted = IdSortedTable(
            spark, storage.join_path(folder, "counted"), ddl, _deduplicate_versions
        )
        self.table = create_counter_table(
            spark,
            storage.join_path(folder, "rates"),
            "main_category string",
            ["n", "n_successful"],
        )

    @property
    def tables(self) -> list[BatchTable]:
        return [self.counted, self.table]

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_df = self.scope.filter(stream).filter(F.col("id").isNotNull())
        return valid_df.select(*self.counted.schema.names)

    def rows_to_store(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        # A replay reads versions as of the previous batch, so later ones must not be compacted.
        if self.counted.last_batch < batch_id:
            self.counted.compact_if_due()
        updates_df = stage(_deduplicate_versions(batch_df), "arrivals")
        previous_df = self.counted.read_keys(updates_df, through=batch_id - 1)
        old_version = F.col("old")
        changes_df = stage(
            updates_df.join(
                previous_df.select("id", _version_sort_key().alias("old")), "id", "left"
            ).filter(old_version.isNull() | (_version_sort_key() < old_version)),
            "changes",
        )
        self.counted.append(batch_id, changes_df)

        addition = {
            "category": F.col("main_category"),
            "outcome": F.col("state"),
            "sign": 1,
        }
        retraction = {
            "category": old_version["main_category"],
            "outcome": old_version["state"],
            "sign": F.when(old_version.isNull(), 0).otherwise(-1),
        }
        success_delta = F.when(F.col("outcome") == SUCCESSFUL, F.col("sign")).otherwise(
            0
        )
        return (
            changes_df.select(explode_rows([addition, retraction]))
            .groupBy(F.col("category").alias("main_category"))
            .agg(F.sum("sign").alias("n"), F.sum(success_delta).alias("n_successful"))
        )

    def result(self) -> DataFrame:
        counts_df = self.table.read().filter(F.col("n") > 0)
        return counts_df.withColumn("success_rate", F.col("n_successful") / F.col("n"))


def _version_sort_key() -> Column:
    """Build an ascending sort key: latest export, then category (nulls last), then failed first."""
    return F.struct(
        (-F.col("snapshot_year")).alias("age"),
        F.col("main_category").isNull().alias("is_unplaced"),
        "main_category",
        "state",
    )


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    return first_per_key(versions, ["id"], [_version_sort_key()])
