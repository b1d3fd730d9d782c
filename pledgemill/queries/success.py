"""Queries that analyse success factors in the stored campaigns."""

from pyspark.sql import DataFrame, SparkSession

from pledgemill.models.features import with_target
from pledgemill.operators import distributions, success
from pledgemill.sources.tables import read_campaigns


def top_categories_by_success(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five main categories by success rate, with their campaign counts."""
    return success.top_categories(read_campaigns(spark, sf_dir))


def outcome_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count and share of successful and failed campaigns."""
    return success.outcome_counts(read_campaigns(spark, sf_dir))


def success_rate_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank main categories by ascending success rate."""
    return success.success_rate_by_category(read_campaigns(spark, sf_dir))


def goal_vs_pledged(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare goals with pledged amounts by main category and outcome."""
    return success.goal_vs_pledged(read_campaigns(spark, sf_dir))


def success_by_goal_decile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return success rates by goal decile."""
    return success.success_by_goal_decile(read_campaigns(spark, sf_dir))


def success_by_goal_and_backers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return success rates by order of magnitude of goal and backer count, with totals."""
    return success.success_by_goal_and_backers(read_campaigns(spark, sf_dir))


def success_by_duration(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return success rates by campaign duration in days."""
    return success.success_by_duration(read_campaigns(spark, sf_dir))


def subcategory_success_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank subcategories by success rate within each main category."""
    return success.subcategory_ranking(read_campaigns(spark, sf_dir))


def monthly_success_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return monthly and trailing 12-month launch counts and success rates by main category."""
    return success.monthly_trend(read_campaigns(spark, sf_dir))


def goal_standing_in_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the percentile rank of each campaign's goal within its subcategory."""
    return success.goal_percentile_rank(read_campaigns(spark, sf_dir))


def feature_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return pairwise Pearson and Spearman correlations of goal, pledges, backers and success."""
    variables = ["backers", "target", "usd_goal_real", "usd_pledged_real"]
    campaigns = with_target(read_campaigns(spark, sf_dir))
    return distributions.correlations(campaigns, variables, binary=["target"])
