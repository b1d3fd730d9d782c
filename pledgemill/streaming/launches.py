"""Weekly launch metrics over a stream of cleaned campaigns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemill.functions.measures import is_successful
from pledgemill.functions.times import week_start
from pledgemill.operators.cleaning import first_per_key
from pledgemill.sources import storage
from pledgemill.sources.batch_table import KeyedTable
from pledgemill.streaming.job import StreamJob

_GROUP_KEYS = ("week_start", "main_category")
_OUTPUT_SCHEMA = "week_start date, main_category string, n bigint, n_successful bigint, total_pledged double"


class WeeklyLaunches(StreamJob):
    """Maintains launch, success and pledge totals by launch week and main category.

    Campaigns can arrive years late, so there is no watermark. None is needed: the state is one row
    per week and category. Each batch writes only the weeks that it updated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = KeyedTable(
            spark,
            storage.join_path(folder, "weeks"),
            _OUTPUT_SCHEMA,
            _GROUP_KEYS,
            _get_latest_weekly_totals,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            stream.filter(F.col("launched").isNotNull())
            .groupBy(week_start(F.col("launched")).alias("week_start"), "main_category")
            .agg(
                F.count("*").alias("n"),
                F.count_if(is_successful()).alias("n_successful"),
                F.sum("usd_pledged_real").alias("total_pledged"),
            )
        )


def _get_latest_weekly_totals(weeks: DataFrame) -> DataFrame:
    """Return the latest row per week and category. Counts only grow, so the highest is latest."""
    return first_per_key(weeks, _GROUP_KEYS, [F.desc("n")])
