"""Resumable workflow that cleans, stores and publishes campaigns, then ranks their categories."""

import logging
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pledgemill.errors import InconsistentTablesError
from pledgemill.operators.success import top_categories
from pledgemill.plans.clean import (
    DEFAULT_CLEANING_SETTINGS,
    CleaningSettings,
    run_cleaning,
)
from pledgemill.plans.store import DEFAULT_TABLE, publish_campaigns, store_campaigns
from pledgemill.sources import catalog, storage
from pledgemill.sources.cleaned_csv import CLEANED_CSV
from pledgemill.sources.scratch import checkpoint
from pledgemill.sources.tables import table_location
from pledgemill.sources.warehouse import WarehouseTable

log = logging.getLogger(__name__)


def run_workflow(
    spark: SparkSession,
    landing: str,
    run_folder: str,
    table: str,
    warehouse: str,
    settings: CleaningSettings = DEFAULT_CLEANING_SETTINGS,
    warehouse_folder: str | None = None,
) -> DataFrame:
    """Process the exports in `landing` and return the top five main categories by success rate.

    The campaigns are stored as `table` and published to `projects` in the `warehouse` namespace.
    `run_folder` holds the cleaned CSV and the stored table's files, and also identifies the run:
    rerunning with the same folder skips completed stages and does not publish duplicates. Use a
    new folder for each new batch.
    """
    warehouse_table = WarehouseTable(spark, warehouse, DEFAULT_TABLE, warehouse_folder)
    csv_path = storage.join_path(run_folder, CLEANED_CSV)
    load_id = f"run_{uuid.uuid5(uuid.NAMESPACE_URL, storage.qualify_path(spark, run_folder)).hex}"

    _run_stage_if_incomplete(
        spark, csv_path, lambda: run_cleaning(spark, landing, run_folder, settings)
    )
    table_path = table_location(run_folder, table)
    _run_stage_if_incomplete(
        spark, table_path, lambda: store_campaigns(spark, csv_path, table, run_folder)
    )
    catalog.register_table(spark, table, run_folder)
    if not warehouse_table.has_load(load_id):
        publish_campaigns(
            spark, csv_path, warehouse, DEFAULT_TABLE, load_id, warehouse_folder
        )

    ranking = checkpoint(top_categories(warehouse_table.read(load_id)))
    if ranking.collect() != top_categories(spark.table(table)).collect():
        raise InconsistentTablesError(
            f"{table} and {warehouse_table.full_name} give different rankings."
        )
    log.info("Finished the run in %s", run_folder)
    return ranking


def _run_stage_if_incomplete(
    spark: SparkSession, output: str, stage: Callable[[], object]
) -> None:
    """Run a stage unless `output` has a completion marker. Removing the output clears the marker."""
    marker_path = storage.join_path(output, "_STAGE_FINISHED")
    if storage.exists(spark, marker_path):
        log.info("Keeping %s from an earlier attempt", output)
    else:
        stage()
        storage.touch(spark, marker_path)
