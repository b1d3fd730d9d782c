"""SQL report queries over the stored campaigns."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from pledgemill.plans import sql_report
from pledgemill.sources.catalog import sql_over_table, temporary_view
from pledgemill.sources.tables import read_campaigns

AMBITIOUS_CAMPAIGNS_BY_YEAR = """
    SELECT main_category,
           year(launched) AS launch_year,
           count(*) AS n,
           count_if(state = :outcome) / count(*) AS success_rate,
           sum(usd_pledged_real) AS total_pledged
    FROM IDENTIFIER(:table)
    WHERE usd_goal_real >= :min_goal
    GROUP BY ALL
"""


def example_sql_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the four standard report queries and return one row per report line."""
    return _run_campaign_query(spark, sf_dir, sql_report.run_sql_report)


def count_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count campaigns per main category, ordered by descending count."""
    return _run_campaign_query(spark, sf_dir, sql_report.count_by_category)


def top_success_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five main categories by success rate."""
    return _run_campaign_query(spark, sf_dir, sql_report.top_success_rate)


def category_goal_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the campaign count and mean goal for the Games category."""
    return _run_campaign_query(spark, sf_dir, sql_report.category_goal_stats)


def count_by_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the stored rows per snapshot year."""
    return _run_campaign_query(spark, sf_dir, sql_report.count_by_snapshot)


def adhoc_sql_over_table(
    spark: SparkSession,
    sf_dir: str,
    sql: str | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run ad hoc SQL with named parameters against the stored campaigns.

    The default query aggregates campaigns with goals of at least $5,000 by main category and
    launch year.
    """
    if sql is None:
        sql = AMBITIOUS_CAMPAIGNS_BY_YEAR
        parameters = {"outcome": "successful", "min_goal": 5000, **(parameters or {})}
    return _run_campaign_query(spark, sf_dir, sql_over_table, sql, parameters)


def _run_campaign_query(
    spark: SparkSession, sf_dir: str, query_fn: Callable[..., DataFrame], *args
) -> DataFrame:
    with temporary_view(read_campaigns(spark, sf_dir)) as view_name:
        return query_fn(spark, view_name, *args)
