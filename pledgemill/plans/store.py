"""Load the cleaned CSV into the working table (overwrite) and the warehouse (append)."""

import logging
from dataclasses import dataclass

from pyspark.sql import Row, SparkSession

from pledgemill.operators.columns import sanitize_identifiers, timestamps_to_text
from pledgemill.operators.success import top_categories
from pledgemill.sources import catalog
from pledgemill.sources.cleaned_csv import open_cleaned_csv
from pledgemill.sources.scratch import generate_unique_name
from pledgemill.sources.warehouse import WarehouseTable

DEFAULT_TABLE = "projects"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishResult:
    """Result of a completed load, with the target table's top five categories by success rate."""

    table: WarehouseTable
    load_id: str
    top_categories: list[Row]


def store_campaigns(
    spark: SparkSession,
    csv_path: str,
    table: str = DEFAULT_TABLE,
    folder: str | None = None,
) -> int:
    """Create or replace `table` from the cleaned CSV, and return the number of rows stored.

    Files are written to `folder`, or to the catalog's default location if omitted. If the CSV
    cannot be read in full, the existing table is left unchanged.
    """
    with open_cleaned_csv(spark, csv_path) as campaigns:
        catalog.replace_table(sanitize_identifiers(campaigns), table, folder)
    n_rows = spark.table(table).count()
    log.info("Stored %d rows in %s", n_rows, table)
    return n_rows


def publish_campaigns(
    spark: SparkSession,
    csv_path: str,
    namespace: str,
    table: str = DEFAULT_TABLE,
    load_id: str | None = None,
    namespace_folder: str | None = None,
) -> PublishResult:
    """Append the cleaned CSV to a warehouse table, converting timestamps to strings.

    The namespace and table are created if missing. Every call appends the rows again unless its
    `load_id` has already been loaded, so retries with the same `load_id` are idempotent.
    """
    target = WarehouseTable(spark, namespace, table, namespace_folder)
    load_id = load_id or generate_unique_name("run")
    with open_cleaned_csv(spark, csv_path) as campaigns:
        formatted = timestamps_to_text(sanitize_identifiers(campaigns))
        is_new_load = target.append(formatted, load_id)
    log.info(
        "Load %s is %s in %s",
        load_id,
        "now" if is_new_load else "already",
        target.full_name,
    )

    can_rank = {"main_category", "state"} <= set(formatted.columns)
    ranking = top_categories(target.read()).collect() if can_rank else []
    for rank, category, n, rate in ranking:
        log.info(
            "%d. %s: %.2f%% of %d campaigns succeeded", rank, category, 100 * rate, n
        )
    return PublishResult(target, load_id, ranking)
