"""Entry points that run the streaming jobs on the tables in a data folder.

Each job processes the available data, stops and returns its result. If `folder` is set, state is
persisted there and the next call resumes from it; otherwise the job starts from scratch. If `every`
is set to a trigger interval, such as "1 minute", the job keeps polling instead of stopping.
"""

from pyspark.sql import DataFrame, SparkSession

from pledgemill.sources import storage
from pledgemill.sources.scratch import create_scratch_folder
from pledgemill.sources.tables import (
    TABLE_SCHEMAS,
    export_locations,
    read_campaigns,
    table_location,
)
from pledgemill.streaming.exports import (
    CampaignUpserts,
    CategorySuccess,
    SnapshotTotals,
)
from pledgemill.streaming.landing import ExportLoader
from pledgemill.streaming.launches import WeeklyLaunches
from pledgemill.streaming.readers import stream_exports, stream_parquet
from pledgemill.streaming.scoring import (
    DailyModelMetrics,
    LiveScores,
    save_baseline_if_missing,
)


def stream_export_files(
    spark: SparkSession,
    sf_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest each new export file once and return the ledger of loaded files."""
    landing = table_location(sf_dir, "export_files")
    job = ExportLoader(spark, folder or create_scratch_folder(spark, "stream"), landing)
    return job.run(job.arrivals(), every)


def stream_upsert_campaigns(
    spark: SparkSession,
    sf_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert incoming export rows into the cleaned table and return it."""
    job = CampaignUpserts(spark, folder or create_scratch_folder(spark, "stream"))
    return job.run(stream_exports(spark, export_locations(sf_dir)), every)


def stream_snapshot_comparison(
    spark: SparkSession,
    sf_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Incrementally update each export's duplicate count, in-scope row count and success rate."""
    job = SnapshotTotals(spark, folder or create_scratch_folder(spark, "stream"))
    return job.run(stream_exports(spark, export_locations(sf_dir)), every)


def stream_category_success(
    spark: SparkSession,
    sf_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update success rates by main category as newer campaign versions arrive."""
    job = CategorySuccess(spark, folder or create_scratch_folder(spark, "stream"))
    return job.run(stream_exports(spark, export_locations(sf_dir)), every)


def stream_weekly_launches(
    spark: SparkSession,
    sf_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate launches, successes and pledges by week and main category, including late data."""
    job = WeeklyLaunches(spark, folder or create_scratch_folder(spark, "stream"))
    return job.run(_read_table_stream(spark, sf_dir, "campaigns"), every)


def stream_score_live_campaigns(
    spark: SparkSession,
    sf_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Score incoming live campaigns with a baseline model saved before the stream starts."""
    folder = folder or create_scratch_folder(spark, "stream")
    model_folder = storage.join_path(folder, "model")
    save_baseline_if_missing(read_campaigns(spark, sf_dir), model_folder)
    job = LiveScores(spark, folder, model_folder)
    return job.run(_read_table_stream(spark, sf_dir, "export_2018"), every)


def stream_daily_model_metrics(
    spark: SparkSession,
    sf_dir: str,
    folder: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute daily quality metrics for each model, updating them as late scores arrive."""
    job = DailyModelMetrics(spark, folder or create_scratch_folder(spark, "stream"))
    return job.run(_read_table_stream(spark, sf_dir, "model_scores"), every)


def _read_table_stream(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return stream_parquet(spark, table_location(sf_dir, table), TABLE_SCHEMAS[table])
