"""Queries that compare the 2016 export with the 2018 export."""

from pyspark.sql import DataFrame, SparkSession

from pledgemill.operators import snapshots
from pledgemill.operators.alignment import union_snapshots
from pledgemill.sources.tables import read_aligned_exports, read_export_tables

OLDER, NEWER = 2016, 2018


def export_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the campaigns that entered scope, left scope or changed between exports."""
    return snapshots.diff_exports(read_aligned_exports(spark, sf_dir), OLDER, NEWER)


def state_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count campaigns for each state transition between exports."""
    raw = union_snapshots(read_export_tables(spark, sf_dir))
    return snapshots.count_state_transitions(raw, OLDER, NEWER)


def stale_survivors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the campaigns whose cleaned record still comes from the older export, with the reason."""
    return snapshots.find_stale_records(
        read_aligned_exports(spark, sf_dir), OLDER, NEWER
    )


def conflicting_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the campaign ids that have conflicting records within a single export."""
    return snapshots.find_conflicting_ids(
        union_snapshots(read_export_tables(spark, sf_dir))
    )


def export_drift_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure drift in row count, success rate and goal distribution per main category."""
    return snapshots.drift_by_category(
        read_aligned_exports(spark, sf_dir), OLDER, NEWER
    )
