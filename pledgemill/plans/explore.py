"""Exploration job: compute summary statistics and chart data from the cleaned CSV."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampNTZType

from pledgemill.operators import profiling
from pledgemill.operators.distributions import (
    snap_to_bin_centers,
    histograms_from_ranges,
    histogram_bound_quantiles,
)
from pledgemill.operators.reshaping import unpivot_columns
from pledgemill.operators.success import outcome_counts, success_rate_by_category
from pledgemill.session import run_concurrently
from pledgemill.sources.cleaned_csv import open_cleaned_csv, write_csv
from pledgemill.sources.scratch import checkpoint, stage

CHARTED_COLUMNS = ("usd_goal_real", "backers")
OUTCOME_COUNTS_CSV = "outcome_counts.csv"
SUCCESS_BY_CATEGORY_CSV = "success_by_category.csv"
HISTOGRAMS_CSV = "histograms.csv"


def run_exploration(
    spark: SparkSession, csv_path: str, report_folder: str
) -> DataFrame:
    """Write one CSV per report section to `report_folder` and return the column overview.

    The input is parsed once and staged as Parquet. All counts and moments share one pass, all
    quantiles one selection, and all charts one aggregation. A rerun overwrites every section.
    Sections whose input columns are missing are written empty to avoid leaving stale data.
    """
    with open_cleaned_csv(spark, csv_path) as cleaned:
        campaigns = stage(cleaned, "exploration")

    def save(name: str, section: DataFrame | None) -> None:
        placeholder = spark.range(0).toDF("not_available")
        write_csv(placeholder if section is None else section, report_folder, name)

    tasks = [
        partial(step, campaigns, save) for step in (_save_statistics, _save_previews)
    ]
    return run_concurrently(spark, tasks)[0]


def _save_previews(campaigns: DataFrame, save: Callable) -> None:
    string_columns = profiling.columns_of_type(campaigns, StringType)
    has_id = "id" in campaigns.columns
    save(
        "text_summary.csv",
        profiling.describe_categorical(campaigns) if string_columns else None,
    )
    save("preview.csv", profiling.preview_rows(campaigns) if has_id else None)


def _save_statistics(campaigns: DataFrame, save: Callable) -> DataFrame:
    """Save the sections that share column statistics and quantiles, and return the overview."""
    spark = campaigns.sparkSession
    numeric_columns = profiling.columns_of_type(campaigns, NumericType)
    timestamp_columns = profiling.columns_of_type(campaigns, TimestampNTZType)
    column_stats, quantiles = run_concurrently(
        spark,
        [
            partial(step, campaigns, numeric_columns, timestamp_columns)
            for step in (_compute_column_stats, _compute_quantiles)
        ],
    )
    overview = profiling.with_missing_rank(
        column_stats.select(F.inline("info"))
    ).select(
        "column_name",
        "dtype",
        "non_null",
        "missing",
        "missing_rank",
        "n_rows",
        "n_columns",
    )

    def save_summary(name: str, stats_column: str, summary_fn: Callable | None) -> None:
        save(
            name,
            (
                summary_fn(column_stats.select(F.inline(stats_column)), quantiles)
                if summary_fn
                else None
            ),
        )

    def save_charts() -> None:
        charts = _build_chart_data(campaigns, quantiles)
        file_names = (HISTOGRAMS_CSV, OUTCOME_COUNTS_CSV, SUCCESS_BY_CATEGORY_CSV)
        run_concurrently(
            spark, [partial(save, name, charts.get(name)) for name in file_names]
        )

    numeric_summary_fn = profiling.numeric_summary if numeric_columns else None
    time_summary_fn = profiling.time_summary if timestamp_columns else None
    run_concurrently(
        spark,
        [
            save_charts,
            partial(save, "overview.csv", overview),
            partial(save_summary, "numeric_summary.csv", "numbers", numeric_summary_fn),
            partial(save_summary, "time_summary.csv", "times", time_summary_fn),
        ],
    )
    return overview


def _compute_column_stats(
    campaigns: DataFrame, numbers: list[str], times: list[str]
) -> DataFrame:
    """Return one row of general (`info`), numeric (`numbers`) and timestamp (`times`) statistics."""
    return checkpoint(
        campaigns.agg(
            profiling.aggregates_to_array(
                profiling.table_info_aggregates(campaigns)
            ).alias("info"),
            profiling.aggregates_to_array(profiling.numeric_aggregates(numbers)).alias(
                "numbers"
            ),
            profiling.aggregates_to_array(profiling.timestamp_aggregates(times)).alias(
                "times"
            ),
        )
    )


def _compute_quantiles(
    campaigns: DataFrame, numbers: list[str], times: list[str]
) -> DataFrame | None:
    if not numbers + times:
        return None
    probabilities = profiling.QUARTILES | histogram_bound_quantiles()
    return checkpoint(
        profiling.column_quantiles(campaigns, numbers + times, probabilities)
    )


def _build_chart_data(
    campaigns: DataFrame, quantiles: DataFrame | None
) -> dict[str, DataFrame]:
    """Return chart data keyed by file name, skipping charts whose input columns are missing."""
    label_columns = [
        name for name in ("state", "main_category") if name in campaigns.columns
    ]
    histogram_columns = [name for name in CHARTED_COLUMNS if name in campaigns.columns]
    if not label_columns + histogram_columns:
        return {}
    if histogram_columns:
        ranges = quantiles.filter(F.col("column_name").isin(histogram_columns))
        ranges = ranges.select("column_name", *histogram_bound_quantiles())
        campaigns = snap_to_bin_centers(campaigns, ranges)
    grouping_sets = [label_columns, *[[name] for name in histogram_columns]]
    counts = checkpoint(
        campaigns.groupingSets(
            grouping_sets, *label_columns, *histogram_columns
        ).count()
    )

    charts = {}
    if histogram_columns:
        values = unpivot_columns(counts, histogram_columns, by=["count"])
        charts["histograms.csv"] = histograms_from_ranges(
            values, ranges, weight=F.col("count")
        )
    if "state" in label_columns:
        charts[OUTCOME_COUNTS_CSV] = outcome_counts(counts, F.col("count"))
        if "main_category" in label_columns:
            charts[SUCCESS_BY_CATEGORY_CSV] = success_rate_by_category(
                counts, F.col("count")
            )
    return charts
