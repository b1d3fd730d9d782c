"""Cleaning job: convert raw exports in a landing folder to a cleaned CSV and its metadata."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemill.operators.auditing import cleaning_notes, export_totals, rejected_rows
from pledgemill.operators.cleaning import clean
from pledgemill.operators.profiling import describe_columns, table_info
from pledgemill.operators.scope import DEFAULT_SCOPE, Scope
from pledgemill.plans import documents
from pledgemill.session import run_concurrently
from pledgemill.sources import storage
from pledgemill.sources.cleaned_csv import (
    read_cleaned_csv,
    write_cleaned_csv,
    write_csv,
)
from pledgemill.sources.exports import COMMON_COLUMNS, read_exports
from pledgemill.sources.landing import DEFAULT_NAMING, ExportNaming, open_landing
from pledgemill.sources.scratch import checkpoint

FILES_USED_CSV = "files_used.csv"
REJECTED_ROWS_PARQUET = "rejected_rows.parquet"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CleaningSettings:
    """Settings for export file naming, row filters and the data dictionary's source name.

    With `any_layout`, the output includes all export columns, even unrecognized ones, instead of
    the fixed 16-column schema. With `keep_history`, every export's version of a campaign is kept.
    """

    scope: Scope = DEFAULT_SCOPE
    naming: ExportNaming = DEFAULT_NAMING
    any_layout: bool = False
    keep_history: bool = False
    source: str = documents.DEFAULT_SOURCE


DEFAULT_CLEANING_SETTINGS = CleaningSettings()


def run_cleaning(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str,
    settings: CleaningSettings = DEFAULT_CLEANING_SETTINGS,
    column_notes: DataFrame | None = None,
) -> DataFrame:
    """Clean all exports in `landing_folder` and return the CSV as read back from `output_folder`.

    Also writes the snapshot comparison, the data dictionary and the input file manifest.
    Nothing is written until every export has been read. Each output is fully overwritten, so
    reruns are idempotent even after a failed run. A run with no rows in scope raises an error
    rather than overwriting the outputs of a non-empty run.
    """
    columns = None if settings.any_layout else COMMON_COLUMNS
    exports = read_exports(
        open_landing(spark, landing_folder, settings.naming), columns
    )
    raw, scope = exports.rows, settings.scope
    if documents.has_comparison(spark, output_folder) and scope.filter(raw).isEmpty():
        documents.check_no_stale_comparison(spark, output_folder)

    csv_path, totals, provenance = run_concurrently(
        spark,
        [
            lambda: write_cleaned_csv(
                clean(raw, scope, settings.keep_history), output_folder
            ),
            lambda: checkpoint(export_totals(raw, scope)),
            lambda: _write_file_manifest(exports.files, output_folder),
        ],
    )
    cleaned = read_cleaned_csv(spark, csv_path)
    column_stats = checkpoint(table_info(cleaned))

    notes = documents.build_notes_document(
        cleaning_notes(totals, column_stats), scope, settings.keep_history
    )
    documents.write_snapshot_comparison(
        spark, output_folder, notes["snapshot_summary_before_id_dedupe"]
    )
    dictionary = describe_columns(column_stats, column_notes)
    documents.write_data_dictionary(
        dictionary, output_folder, settings.source, **provenance, cleaning_notes=notes
    )
    log.info("Cleaned %d campaigns into %s", column_stats.first()["n_rows"], csv_path)
    return cleaned


def run_quarantine(
    exports: Mapping[int, DataFrame], folder: str, scope: Scope = DEFAULT_SCOPE
) -> DataFrame:
    """Overwrite the quarantine table in `folder` with out-of-scope rows and read it back."""
    rejected = rejected_rows(exports, scope)
    path = storage.join_path(folder, REJECTED_ROWS_PARQUET)
    rejected.write.mode("overwrite").parquet(path)
    return storage.read_parquet(rejected.sparkSession, rejected.schema, path)


def _write_file_manifest(files: DataFrame, output_folder: str) -> dict[str, object]:
    """Write export paths to a separate CSV, as there can be millions, and return a summary."""
    write_csv(files, output_folder, FILES_USED_CSV)
    file_name = F.lower(F.substring_index("path", "/", -1)).alias("name")
    counts = sorted(files.groupBy("snapshot_year", file_name).count().collect())
    return {
        "raw_files_used": [row["name"] for row in counts],
        "raw_file_count": sum(row["count"] for row in counts),
        "raw_file_paths": FILES_USED_CSV,
    }
