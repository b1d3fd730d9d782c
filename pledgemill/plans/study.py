"""End-to-end study: process raw exports into a report of data statistics and model metrics."""

from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pledgemill.models.classifiers import DEFAULT_FOREST, ForestSettings
from pledgemill.operators.reshaping import explode_rows, union_by_name
from pledgemill.plans.clean import (
    DEFAULT_CLEANING_SETTINGS,
    CleaningSettings,
    run_cleaning,
)
from pledgemill.plans.explore import (
    OUTCOME_COUNTS_CSV,
    SUCCESS_BY_CATEGORY_CSV,
    run_exploration,
)
from pledgemill.plans.predict import (
    BASELINE_MODEL_NAME,
    FEATURE_IMPORTANCE_CSV,
    FOREST_MODEL_NAME,
    run_model_comparison,
)
from pledgemill.plans.store import DEFAULT_TABLE, store_campaigns
from pledgemill.sources import storage
from pledgemill.sources.cleaned_csv import CLEANED_CSV, read_csv
from pledgemill.sources.scratch import checkpoint

RESULTS_MD = "results.md"

_QUALITY_METRICS = ("accuracy", "precision", "recall", "f1", "roc_auc")

# Maps each report section to its title and number format.
_SECTIONS = {
    "shape": ("Size of the cleaned table", ",.0f"),
    "outcome": ("Outcomes", ",.0f"),
    "missing": ("Missing values", ",.0f"),
    "success_rate": ("Success rate by main category", ".2%"),
    "split": ("Campaigns to train and to test on", ",.0f"),
    BASELINE_MODEL_NAME: ("Logistic regression on the test rows", ".4f"),
    FOREST_MODEL_NAME: ("Random forest on the test rows", ".4f"),
    "gain": ("Gain of the forest, in percentage points", "+.2f"),
    "importance": ("What the forest relies on", ".2%"),
}


def run_study(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str,
    table: str = DEFAULT_TABLE,
    settings: CleaningSettings = DEFAULT_CLEANING_SETTINGS,
    column_notes: DataFrame | None = None,
    forest: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Clean, store, explore and model the exports in `landing_folder`, and return the key metrics.

    Writes the cleaned CSV and its metadata, the files of `table`, a `report` folder of statistics
    and chart data, and `results.md` to `output_folder`. A rerun overwrites them all. Each returned
    row has a `section`, a `subject`, and either a `data_value` or, for model metrics, a `model_value`.
    """
    campaigns = run_cleaning(
        spark, landing_folder, output_folder, settings, column_notes
    )
    csv_path = storage.join_path(output_folder, CLEANED_CSV)
    report_folder = storage.join_path(output_folder, "report")
    store_campaigns(spark, csv_path, table, output_folder)
    overview = run_exploration(spark, csv_path, report_folder)
    comparison = run_model_comparison(campaigns, report_folder, forest)

    combined = union_by_name(
        [
            _build_data_metrics(overview, report_folder),
            _build_model_metrics(comparison, report_folder),
        ]
    )
    metrics = checkpoint(combined.coalesce(1))
    document = _render_markdown(metrics.collect())
    storage.write_bytes(
        spark, storage.join_path(output_folder, RESULTS_MD), document.encode()
    )
    return metrics


def _build_data_metrics(overview: DataFrame, report_folder: str) -> DataFrame:
    spark = overview.sparkSession
    shape = [("rows", F.col("n_rows")), ("columns", F.col("n_columns"))]
    missing_counts = overview.filter(F.col("missing") > 0)
    outcomes, rates = (
        read_csv(spark, report_folder, name)
        for name in (OUTCOME_COUNTS_CSV, SUCCESS_BY_CATEGORY_CSV)
    )
    sections = [
        _unpivot_metrics(overview.limit(1), "shape", *shape),
        _unpivot_metrics(outcomes, "outcome", (F.col("state"), F.col("n"))),
        _unpivot_metrics(
            missing_counts, "missing", (F.col("column_name"), F.col("missing"))
        ),
        _unpivot_metrics(
            rates, "success_rate", (F.col("main_category"), F.col("success_rate"))
        ),
    ]
    return union_by_name(sections).withColumnRenamed("value", "data_value")


def _build_model_metrics(comparison: DataFrame, report_folder: str) -> DataFrame:
    is_forest = F.col("model") == FOREST_MODEL_NAME
    accuracy_pct = 100 * F.col("accuracy")
    split_sizes = [("train", F.col("n_train")), ("test", F.col("n_test"))]
    accuracy_gain = comparison.agg(
        F.sum(F.when(is_forest, accuracy_pct).otherwise(-accuracy_pct)).alias("points")
    )
    importances = read_csv(
        comparison.sparkSession, report_folder, FEATURE_IMPORTANCE_CSV
    )
    sections = [
        _unpivot_metrics(comparison.filter(is_forest), "split", *split_sizes),
        _unpivot_metrics(
            comparison,
            F.col("model"),
            *[(name, F.col(name)) for name in _QUALITY_METRICS],
        ),
        _unpivot_metrics(accuracy_gain, "gain", ("accuracy", F.col("points"))),
        _unpivot_metrics(
            importances, "importance", (F.col("feature"), F.col("importance"))
        ),
    ]
    return union_by_name(sections).withColumnRenamed("value", "model_value")


def _unpivot_metrics(
    df: DataFrame, section: Column | str, *metrics: tuple
) -> DataFrame:
    """Unpivot each input row into one (`section`, `subject`, `value`) row per pair in `metrics`."""
    rows = [
        {"section": section, "subject": subject, "value": value.cast("double")}
        for subject, value in metrics
    ]
    return df.select(explode_rows(rows))


def _render_markdown(metrics: list[Row]) -> str:
    """Render one table per section. Evaluation metrics keep a fixed order; others sort descending."""

    def get_value(row: Row) -> float:
        return row["model_value"] if row["data_value"] is None else row["data_value"]

    def sort_key(row: Row) -> tuple:
        is_evaluation_metric = row["section"] in (
            BASELINE_MODEL_NAME,
            FOREST_MODEL_NAME,
        )
        rank = (
            _QUALITY_METRICS.index(row["subject"])
            if is_evaluation_metric
            else -get_value(row)
        )
        return list(_SECTIONS).index(row["section"]), rank, row["subject"]

    lines = ["# Results"]
    for section, rows in groupby(
        sorted(metrics, key=sort_key), lambda row: row["section"]
    ):
        title, format_spec = _SECTIONS[section]
        lines += ["", f"## {title}", "", "| Subject | Figure |", "|---|--:|"]
        for row in rows:
            label = repr(row["subject"])[1:-1].replace("|", "\\|")
            lines.append(f"| `{label}` | {get_value(row):{format_spec}} |")
    return "\n".join(lines) + "\n"
