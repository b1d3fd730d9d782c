"""Queries that profile and validate the stored campaigns, exactly or within stated error bounds."""

from pyspark.sql import DataFrame, SparkSession

from pledgemill import schema
from pledgemill.operators import auditing, distributions, profiling, sketches
from pledgemill.operators.alignment import union_snapshots
from pledgemill.operators.ranking import exact_quantiles
from pledgemill.plans import documents
from pledgemill.plans.explore import CHARTED_COLUMNS
from pledgemill.sources.scratch import checkpoint, create_scratch_folder
from pledgemill.sources.tables import read_campaigns, read_export_tables, read_table


def preview_campaigns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five campaigns ordered by id."""
    return profiling.preview_rows(read_campaigns(spark, sf_dir))


def table_info(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the table's shape and each column's data type and non-null count."""
    return profiling.table_info(read_campaigns(spark, sf_dir))


def null_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the nulls in each column."""
    return profiling.null_counts(read_campaigns(spark, sf_dir))


def missing_columns_ranked(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the columns that contain nulls by descending null count."""
    return profiling.missing_columns_ranked(read_campaigns(spark, sf_dir))


def data_dictionary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each column's data type, non-null count and description, and write them as JSON."""
    column_notes = read_table(spark, sf_dir, "column_notes")
    dictionary = checkpoint(
        profiling.data_dictionary(read_campaigns(spark, sf_dir), column_notes)
    )
    documents.write_data_dictionary(
        dictionary, create_scratch_folder(spark, "documents")
    )
    return dictionary


def validate_campaign_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows that violate each cleaning invariant or plausibility check."""
    return auditing.rule_violations(read_campaigns(spark, sf_dir))


def describe_numeric(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute summary statistics for each numeric column, including exact quartiles."""
    return profiling.describe_numeric(read_campaigns(spark, sf_dir))


def describe_categorical(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the non-null count, distinct count and mode of each string column."""
    return profiling.describe_categorical(read_campaigns(spark, sf_dir))


def describe_timestamps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the range, mean and exact quartiles of the launch and deadline timestamps."""
    return profiling.describe_timestamps(read_campaigns(spark, sf_dir))


def column_quantile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the exact 99th percentile of each amount column."""
    return exact_quantiles(
        read_campaigns(spark, sf_dir), schema.AMOUNT_COLUMNS, {"p99": 0.99}
    )


def clip_at_p99(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clip campaign goals and backer counts at their 99th percentiles."""
    clipped = distributions.clip_upper(read_campaigns(spark, sf_dir), CHARTED_COLUMNS)
    return clipped.select("id", *CHARTED_COLUMNS).toDF(
        "id", "goal_clipped", "backers_clipped"
    )


def clipped_histograms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build goal and backer histograms with 50 equal-width bins, clipped at the 99th percentile."""
    return distributions.clipped_histograms(
        read_campaigns(spark, sf_dir), CHARTED_COLUMNS
    )


def approx_numeric_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of each amount column."""
    return sketches.approx_quantiles(
        read_campaigns(spark, sf_dir), schema.AMOUNT_COLUMNS
    )


def approx_distinct_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct counts for the id and text columns, per raw export and overall."""
    exports = read_export_tables(spark, sf_dir)
    columns = ["id", *schema.TEXT_COLUMNS]
    return sketches.approx_distinct_counts(
        union_snapshots(exports), exports.keys(), columns
    )


def approx_frequent_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most frequent values of each string column, with approximate counts."""
    return sketches.approx_frequent_values(
        read_campaigns(spark, sf_dir), schema.TEXT_COLUMNS
    )


def approx_goal_histograms_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a 50-bin goal histogram per main category, clipped at the approximate 99th percentile."""
    campaigns = read_campaigns(spark, sf_dir)
    return (
        sketches.approx_histograms(campaigns, "main_category", "usd_goal_real")
        .withColumnRenamed("minimum", "min_goal")
        .select("main_category", "bin", "min_goal", "cap", "n_values")
    )
