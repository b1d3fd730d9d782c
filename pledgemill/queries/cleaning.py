"""Queries that clean the two export tables and audit the cleaning steps."""

from pyspark.sql import DataFrame, SparkSession

from pledgemill import schema
from pledgemill.operators import auditing, cleaning, success
from pledgemill.operators.alignment import union_snapshots
from pledgemill.operators.columns import with_cleaned_types
from pledgemill.operators.profiling import null_counts
from pledgemill.operators.scope import ALL_MARKETS
from pledgemill.plans import documents
from pledgemill.sources.scratch import checkpoint, create_scratch_folder
from pledgemill.sources.tables import read_aligned_exports, read_export_tables


def typed_export_union(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Union both exports, align their USD amounts and cast columns to the cleaned types."""
    return with_cleaned_types(read_aligned_exports(spark, sf_dir))


def drop_exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate each export's raw rows and count the occurrences of each row."""
    raw = union_snapshots(read_export_tables(spark, sf_dir))
    ordered = raw.select("snapshot_year", *schema.EXPORTS[2018].names)
    return cleaning.drop_exact_duplicates(ordered, count_as="copies")


def duplicate_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the raw rows that duplicate another row in the same export."""
    return auditing.duplicate_count(union_snapshots(read_export_tables(spark, sf_dir)))


def keep_latest_per_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest record for each campaign, without applying scope filters."""
    return cleaning.keep_latest_per_id(typed_export_union(spark, sf_dir))


def clean_campaigns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest in-scope record for each finished US campaign in USD, with typed columns."""
    return cleaning.clean(read_aligned_exports(spark, sf_dir))


def clean_campaign_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all in-scope versions of each campaign across exports."""
    return cleaning.clean(read_aligned_exports(spark, sf_dir), keep_history=True)


def success_by_market(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate outcomes by country and currency, without filtering on either."""
    campaigns = cleaning.clean(read_aligned_exports(spark, sf_dir), ALL_MARKETS)
    return success.success_by_market(campaigns)


def parse_failure_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count parse failures for each numeric and timestamp column in each export."""
    return auditing.parse_failures(read_export_tables(spark, sf_dir))


def state_spelling_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each state's spelling variants and the finished campaigns dropped because of them."""
    return auditing.state_spellings(union_snapshots(read_export_tables(spark, sf_dir)))


def scope_filter_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the rows that each cleaning step drops from each export."""
    return auditing.filter_funnel(
        read_aligned_exports(spark, sf_dir), years=schema.EXPORTS
    )


def snapshot_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the in-scope row count and success rate per export, and write them as JSON."""
    summary = checkpoint(auditing.snapshot_summary(read_aligned_exports(spark, sf_dir)))
    folder = create_scratch_folder(spark, "documents")
    documents.write_snapshot_comparison(
        spark, folder, documents.collect_metrics_by_year(summary)
    )
    return summary


def cleaning_notes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the cleaning audit metrics for both exports and write them as JSON."""
    raw = read_aligned_exports(spark, sf_dir)
    totals = auditing.export_totals(raw)
    nulls = null_counts(cleaning.clean(raw))
    notes = checkpoint(auditing.cleaning_notes(totals, nulls))
    documents.write_cleaning_notes(notes, create_scratch_folder(spark, "documents"))
    return notes
