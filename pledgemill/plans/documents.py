"""JSON metadata documents for a cleaning run. Each has one entry per export or per column."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pledgemill.errors import SettingsError
from pledgemill.operators.scope import DEFAULT_SCOPE, Scope
from pledgemill.sources import storage

SNAPSHOT_COMPARISON_JSON = "snapshot_comparison.json"
CLEANING_NOTES_JSON = "cleaning_notes.json"
DATA_DICTIONARY_JSON = "data_dictionary.json"

DEFAULT_SOURCE = "Crowdfunding campaign exports"

_COMPARISON_DESCRIPTION = (
    "Distinct rows in scope and their success rate in each export, "
    "before one row per campaign is chosen."
)
_LATEST_RULE = "Each id keeps its in-scope row with the latest snapshot_year; ties go to the smallest row."
_HISTORY_RULE = "Every distinct row in scope is kept, however often its id occurs."


def collect_metrics_by_year(summary: DataFrame) -> dict[str, Any]:
    """Collect the `snapshot_summary` rows into a dict keyed by year."""
    return {
        str(row["snapshot_year"]): _build_snapshot_metrics(
            row["rows_after_filters"], row["success_rate"]
        )
        for row in summary.collect()
    }


def build_notes_document(
    notes: DataFrame, scope: Scope = DEFAULT_SCOPE, keep_history: bool = False
) -> dict[str, Any]:
    """Build a document from the `cleaning_notes` rows and the scope and deduplication rules."""
    rows = notes.collect()

    def get_section_rows(name: str) -> list:
        return [row for row in rows if row["section"] == name]

    return {
        "duplicates_removed": get_section_rows("duplicates_removed")[0]["n"],
        "scope": scope.describe(),
        "dedupe_rule": _HISTORY_RULE if keep_history else _LATEST_RULE,
        "snapshot_summary_before_id_dedupe": {
            row["subject"]: _build_snapshot_metrics(row["n"], row["success_rate"])
            for row in sorted(get_section_rows("snapshot_summary"))
        },
        "missing_after_clean": {
            row["subject"]: row["n"] for row in get_section_rows("missing_after_clean")
        },
    }


def write_snapshot_comparison(
    spark: SparkSession, folder: str, metrics_by_year: dict[str, Any]
) -> str | None:
    """Write the snapshot comparison and return its path. If it is empty, skip it and return None."""
    if not metrics_by_year:
        check_no_stale_comparison(spark, folder)
        return None
    document = {
        "description": _COMPARISON_DESCRIPTION,
        "by_snapshot_year": dict(sorted(metrics_by_year.items())),
    }
    return _write(spark, folder, SNAPSHOT_COMPARISON_JSON, document)


def has_comparison(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains a snapshot comparison from a previous run."""
    return storage.exists(spark, storage.join_path(folder, SNAPSHOT_COMPARISON_JSON))


def check_no_stale_comparison(spark: SparkSession, folder: str) -> None:
    """Raise if a comparison exists, since a run with no rows in scope would leave it stale."""
    if has_comparison(spark, folder):
        raise SettingsError(
            f"No row is in scope, but {folder} holds the {SNAPSHOT_COMPARISON_JSON} of an earlier run. "
            "Name another folder, or remove that file."
        )


def write_cleaning_notes(
    notes: DataFrame, folder: str, scope: Scope = DEFAULT_SCOPE
) -> str:
    """Write the `cleaning_notes` rows as a standalone document and return its path."""
    return _write(
        notes.sparkSession,
        folder,
        CLEANING_NOTES_JSON,
        build_notes_document(notes, scope),
    )


def write_data_dictionary(
    dictionary: DataFrame, folder: str, source: str = DEFAULT_SOURCE, **provenance: Any
) -> str:
    """Write the `data_dictionary` rows and any `provenance` entries, and return the path."""
    columns = {
        row["column_name"]: {
            name: row[name] for name in ("dtype", "non_null", "description")
        }
        for row in sorted(dictionary.collect(), key=lambda row: row["ordinal"])
    }
    document = {"source": source, **provenance, "columns": columns}
    return _write(dictionary.sparkSession, folder, DATA_DICTIONARY_JSON, document)


def _build_snapshot_metrics(n_rows: int, success_rate: float) -> dict[str, Any]:
    return {"rows_after_filters": n_rows, "success_rate": success_rate}


def _write(
    spark: SparkSession, folder: str, file_name: str, document: dict[str, Any]
) -> str:
    path = storage.join_path(folder, file_name)
    storage.write_json(spark, path, document)
    return path
