"""End-to-end jobs, each isolated in its own scratch folder and namespace."""

from pyspark.sql import DataFrame, SparkSession

from pledgemill.plans.clean import CleaningSettings, run_cleaning, run_quarantine
from pledgemill.plans.explore import run_exploration
from pledgemill.plans.store import publish_campaigns, store_campaigns
from pledgemill.plans.study import run_study
from pledgemill.plans.upsert import CampaignStore
from pledgemill.plans.workflow import run_workflow
from pledgemill.sources.catalog import create_scratch_namespace
from pledgemill.sources.cleaned_csv import read_cleaned_csv, write_cleaned_csv
from pledgemill.sources.scratch import create_scratch_folder, generate_unique_name
from pledgemill.sources.tables import (
    read_aligned_exports,
    read_campaigns,
    read_export_tables,
    read_table,
    table_location,
)


def etl_clean_exports(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the landed exports, write the cleaned CSV and its metadata, and return the CSV rows."""
    return run_cleaning(
        spark,
        table_location(sf_dir, "export_files"),
        create_scratch_folder(spark, "cleaned"),
        column_notes=read_table(spark, sf_dir, "column_notes"),
    )


def clean_any_layout(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the landed exports without requiring a known schema."""
    return run_cleaning(
        spark,
        table_location(sf_dir, "export_files"),
        create_scratch_folder(spark, "cleaned"),
        CleaningSettings(any_layout=True),
    )


def cleaned_csv_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the campaigns to the cleaned CSV and read them back."""
    return read_cleaned_csv(spark, _stage_cleaned_csv(spark, sf_dir))


def store_campaign_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the cleaned CSV into a table twice. Loads overwrite, so each row appears once."""
    csv_path = _stage_cleaned_csv(spark, sf_dir)
    table = f"{create_scratch_namespace(spark)}.projects"
    for _ in range(2):
        store_campaigns(spark, csv_path, table)
    return spark.table(table)


def publish_warehouse_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the cleaned CSV twice to a new namespace. Loads append, so each row appears twice."""
    csv_path = _stage_cleaned_csv(spark, sf_dir)
    namespace = generate_unique_name("warehouse")
    folder = create_scratch_folder(spark, "warehouse")
    for _ in range(2):
        publish_result = publish_campaigns(
            spark, csv_path, namespace, namespace_folder=folder
        )
    return publish_result.table.read()


def explore_campaigns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write statistics and chart data for the cleaned CSV and return the column overview."""
    return run_exploration(
        spark, _stage_cleaned_csv(spark, sf_dir), create_scratch_folder(spark, "report")
    )


def exports_to_category_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean, store and publish the landed exports, then return the top five main categories."""
    return run_workflow(
        spark,
        landing=table_location(sf_dir, "export_files"),
        run_folder=create_scratch_folder(spark, "run"),
        table=f"{create_scratch_namespace(spark)}.projects",
        warehouse=generate_unique_name("warehouse"),
        warehouse_folder=create_scratch_folder(spark, "warehouse"),
    )


def exports_to_results_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean, store, explore and model the landed exports, then return the report metrics."""
    return run_study(
        spark,
        table_location(sf_dir, "export_files"),
        create_scratch_folder(spark, "study"),
        table=f"{create_scratch_namespace(spark)}.projects",
        column_notes=read_table(spark, sf_dir, "column_notes"),
    )


def quarantine_rejected_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine out-of-scope raw rows and return the rejection reason for each."""
    exports = read_export_tables(spark, sf_dir)
    rejected = run_quarantine(exports, create_scratch_folder(spark, "quarantine"))
    return rejected.select("snapshot_year", "id", "name", "reason", "bad_value")


def upsert_campaigns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert both exports into a copy of the campaigns table and return the merged table."""
    store = CampaignStore(spark, create_scratch_folder(spark, "store"))
    store.load(read_campaigns(spark, sf_dir))
    store.merge(read_aligned_exports(spark, sf_dir))
    return store.read()


def _stage_cleaned_csv(spark: SparkSession, sf_dir: str) -> str:
    return write_cleaned_csv(
        read_campaigns(spark, sf_dir), create_scratch_folder(spark, "cleaned")
    )
