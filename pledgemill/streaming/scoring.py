"""Streaming jobs that score live campaigns and monitor model quality."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemill.models.classifiers import fit_logistic
from pledgemill.models.evaluation import (
    CONFUSION_COLUMNS,
    confusion_counts,
    has_prediction,
    with_classification_metrics,
)
from pledgemill.models.features import labelled_rows
from pledgemill.models.success_model import SuccessModel, list_saved_versions
from pledgemill.operators.columns import coerce_numerics
from pledgemill.operators.scope import DEFAULT_SCOPE, Scope
from pledgemill.sources import storage
from pledgemill.sources.batch_table import BatchTable, create_counter_table
from pledgemill.streaming.job import StreamJob, deduplicate_stream

_SCORES_SCHEMA = (
    "id bigint, main_category string, usd_goal_real double, backers double, "
    "probability double, prediction int"
)


class LiveScores(StreamJob):
    """Appends a score for each raw export row whose campaign is still live.

    The model is loaded from `model_folder`, so scores are consistent across restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model_folder: str,
        scope: Scope = DEFAULT_SCOPE,
    ):
        super().__init__(spark, folder)
        self.scope = replace(scope, states=("live",))
        self.model = SuccessModel.load(spark, model_folder)
        self.table = BatchTable(
            spark, storage.join_path(folder, "scores"), _SCORES_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        live_df = self.scope.filter(stream)
        return coerce_numerics(
            live_df.select("id", "main_category", "usd_goal_real", "backers")
        )

    def rows_to_store(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return self.model.score(batch_df)


def save_baseline_if_missing(campaigns_df: DataFrame, model_folder: str) -> None:
    """Fit the logistic baseline on finished campaigns and save it, unless a saved model exists."""
    spark = campaigns_df.sparkSession
    if not list_saved_versions(spark, model_folder):
        fit_logistic(labelled_rows(campaigns_df)).save(spark, model_folder)


class DailyModelMetrics(StreamJob):
    """Maintains daily classification metrics for each model from a stream of scores.

    Duplicate rows are counted once, and late rows update the day they were scored. There is no
    watermark, so the state retains every distinct row.
    """

    has_large_state = True

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        location = storage.join_path(folder, "days")
        self.table = create_counter_table(
            spark, location, "model string, score_date date", CONFUSION_COLUMNS
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.filter(has_prediction()))

    def rows_to_store(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        score_date = F.col("scored_at").cast("date").alias("score_date")
        return batch_df.groupBy("model", score_date).agg(*confusion_counts().values())

    def result(self) -> DataFrame:
        return with_classification_metrics(self.table.read()).drop(*CONFUSION_COLUMNS)
