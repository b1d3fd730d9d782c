"""Incrementally upsert new batches into a stored campaign table."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from pledgemill import schema
from pledgemill.errors import MissingInputError
from pledgemill.operators.cleaning import clean, first_per_key
from pledgemill.operators.reshaping import empty_table, union_by_name
from pledgemill.operators.scope import DEFAULT_SCOPE, Scope
from pledgemill.sources.batch_table import IdSortedTable
from pledgemill.sources.scratch import short_lived_scratch, stage

_STORE_SCHEMA = StructType([*schema.CAMPAIGNS, StructField("delivery", LongType())])

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    """Row counts by merge outcome for a cleaned batch."""

    inserted: int = 0
    replaced: int = 0
    ignored_as_older: int = 0
    refused_null_id: int = 0


class CampaignStore:
    """File-backed table with one row per campaign. A merge writes only inserted or replaced rows.

    An interrupted merge leaves the table unchanged and can be completed by rerunning it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = IdSortedTable(spark, folder, _STORE_SCHEMA, _get_latest_records)

    def read(self) -> DataFrame:
        """Return the current version of each campaign."""
        self.table.refresh()
        if self.table.last_batch < 0:
            raise MissingInputError(
                f"No campaigns in {self.table.folder}. Load or merge some."
            )
        return self.table.read().drop("delivery")

    def load(self, campaigns: DataFrame) -> None:
        """Overwrite the store with a full load of cleaned campaigns."""
        self.table.refresh()
        self.table.replace(self._as_next_delivery(campaigns))

    def merge(self, raw: DataFrame, scope: Scope = DEFAULT_SCOPE) -> MergeReport:
        """Clean and upsert a raw batch from `align_exports` or `read_exports`.

        A stored row is fully replaced by one from the same or a later export. No rows are deleted.
        """
        self.table.refresh()
        with short_lived_scratch():
            incoming = stage(clean(raw, scope), "delivery")
            existing = self.table.read_keys(incoming).select(
                "id", F.col("snapshot_year").alias("stored_year")
            )
            outcome = (
                F.when(F.col("id").isNull(), "refused_null_id")
                .when(F.col("stored_year").isNull(), "inserted")
                .when(F.col("snapshot_year") >= F.col("stored_year"), "replaced")
                .otherwise("ignored_as_older")
            )
            classified = incoming.join(existing, "id", "left").withColumn(
                "outcome", outcome
            )
            classified = stage(classified, "matched")
            report = MergeReport(
                **dict(classified.groupBy("outcome").count().collect())
            )
            upserts = classified.filter(F.col("outcome").isin("inserted", "replaced"))
            self.table.append(
                self.table.last_batch + 1, self._as_next_delivery(upserts)
            )
        self.table.compact_if_due()
        log.info("Merged into %s: %s", self.table.folder, report)
        return report

    def _as_next_delivery(self, campaigns: DataFrame) -> DataFrame:
        schema_template = empty_table(self.table.spark, schema.CAMPAIGNS)
        batch_id = F.lit(self.table.last_batch + 1)
        return union_by_name([schema_template, campaigns]).withColumn(
            "delivery", batch_id
        )


def _get_latest_records(rows: DataFrame) -> DataFrame:
    return first_per_key(rows, ["id"], [F.desc("delivery")])
