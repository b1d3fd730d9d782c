"""Campaign success metrics by category, market, goal, backers, duration and month.

All operators aggregate first, so window functions run over groups rather than campaign rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgemill.functions.measures import (
    correlation,
    is_successful,
    success_rate,
    whole_digits,
)
from pledgemill.functions.times import duration_days, month_start
from pledgemill.operators.joins import join_on_keys, lookup_join
from pledgemill.operators.ranking import exact_quantiles, running_totals
from pledgemill.operators.reshaping import union_by_name
from pledgemill.sources.scratch import checkpoint

GOAL_COLUMN = "usd_goal_real"
PLEDGED_COLUMN = "usd_pledged_real"


def top_categories(campaigns: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` main categories by success rate. Null is included and sorts last in ties."""
    sort_order = [F.desc("success_rate"), F.asc_nulls_last("main_category")]
    top_k = (
        campaigns.groupBy("main_category")
        .agg(*_count_and_rate_aggs())
        .orderBy(*sort_order)
        .limit(k)
    )
    return top_k.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("place"), "*"
    )


def success_rate_by_category(
    campaigns: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """Compute the success rate of each non-null main category, ranked in ascending order.

    Each row counts as `weight` campaigns.
    """
    rate = F.sum(F.when(is_successful(), weight).otherwise(0)) / F.sum(F.lit(weight))
    return (
        campaigns.filter(F.col("main_category").isNotNull())
        .groupBy("main_category")
        .agg(rate.alias("success_rate"))
        .withColumn(
            "place",
            F.row_number().over(Window.orderBy("success_rate", "main_category")),
        )
    )


def outcome_counts(campaigns: DataFrame, weight: Column | int = 1) -> DataFrame:
    """Return the campaign count and share for each non-null state, largest first.

    Each row counts as `weight` campaigns.
    """
    with_state = campaigns.filter(F.col("state").isNotNull())
    counts = with_state.groupBy("state").agg(F.sum(F.lit(weight)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy())
    return counts.withColumn("share", share).orderBy(F.desc("n"), "state")


def success_by_market(campaigns: DataFrame) -> DataFrame:
    """Aggregate outcomes and amounts by country and currency code, ignoring case."""
    market_keys = [F.upper(name).alias(name) for name in ("country", "currency")]
    return campaigns.groupBy(*market_keys).agg(
        *_count_and_rate_aggs(),
        F.avg(GOAL_COLUMN).alias("mean_goal"),
        F.sum(PLEDGED_COLUMN).alias("total_pledged"),
    )


def success_by_duration(campaigns: DataFrame) -> DataFrame:
    """Aggregate outcomes by duration in days. Missing and invalid durations are grouped as null."""
    days = duration_days(F.col("launched"), F.col("deadline")).alias("duration_days")
    return campaigns.groupBy(days).agg(
        *_count_and_rate_aggs(), F.avg(GOAL_COLUMN).alias("mean_goal")
    )


def success_by_goal_and_backers(campaigns: DataFrame) -> DataFrame:
    """Aggregate outcomes by order of magnitude of goal and backers. A null key marks a total."""
    bin_counts = (
        campaigns.dropna(subset=[GOAL_COLUMN, "backers"])
        .groupBy(
            whole_digits(F.col(GOAL_COLUMN)).alias("goal_digits"),
            whole_digits(F.col("backers")).alias("backer_digits"),
        )
        .agg(_size(), _success_count())
    )
    keys = ["goal_digits", "backer_digits"]
    with_subtotals = bin_counts.groupingSets([keys, keys[:1], keys[1:]], *keys).agg(
        *_rollup_count_and_rate_aggs()
    )
    # Add the grand total separately because Spark's `cube` omits it for empty input.
    return union_by_name(
        [
            with_subtotals,
            bin_counts.agg(*_rollup_count_and_rate_aggs()).fillna({"n": 0}),
        ]
    )


def success_by_goal_decile(campaigns: DataFrame) -> DataFrame:
    """Aggregate outcomes by goal decile. Equal goals fall in the same decile."""
    count_aggs = {"n": F.count("*"), "n_successful": F.count_if(is_successful())}
    decile = (F.expr("10 * n_below DIV n_total") + 1).cast("int").alias("decile")
    return (
        running_totals(campaigns, [], GOAL_COLUMN, count_aggs)
        .groupBy(decile)
        .agg(
            F.min(GOAL_COLUMN).alias("min_goal"),
            F.max(GOAL_COLUMN).alias("max_goal"),
            *_rollup_count_and_rate_aggs(),
        )
    )


def goal_vs_pledged(campaigns: DataFrame) -> DataFrame:
    """Compare goal and pledged amounts by main category and state, with exact medians."""
    keys = ["main_category", "state"]
    valid_campaigns = campaigns.filter(F.col(GOAL_COLUMN) > 0).withColumn(
        "funded", F.try_divide(PLEDGED_COLUMN, GOAL_COLUMN)
    )
    totals = valid_campaigns.groupBy(*keys).agg(
        _size(),
        F.sum(GOAL_COLUMN).alias("total_goal"),
        F.sum(PLEDGED_COLUMN).alias("total_pledged"),
        correlation(F.col(GOAL_COLUMN), F.col(PLEDGED_COLUMN)).alias("correlation"),
    )

    def pivot_median(name: str) -> Column:
        return F.max(F.when(F.col("column_name") == name, F.col("median")))

    medians = (
        exact_quantiles(
            valid_campaigns, [GOAL_COLUMN, "funded"], {"median": 0.5}, by=keys
        )
        .groupBy(*keys)
        .agg(
            pivot_median(GOAL_COLUMN).alias("median_goal"),
            pivot_median("funded").alias("median_funded"),
        )
    )
    return join_on_keys(totals, medians, keys).select(
        *keys,
        "n",
        "total_goal",
        "total_pledged",
        "median_goal",
        "median_funded",
        "correlation",
    )


def subcategory_ranking(campaigns: DataFrame) -> DataFrame:
    """Rank subcategories by success rate within each main category, including median backers."""
    keys = ["main_category", "category"]
    valid_campaigns = campaigns.dropna(subset=keys)
    counts = valid_campaigns.groupBy(*keys).agg(
        *_count_and_rate_aggs(), _success_count()
    )
    medians = exact_quantiles(
        valid_campaigns, ["backers"], {"median_backers": 0.5}, by=keys
    )
    category_window = Window.partitionBy("main_category")
    main_rate = F.sum("n_successful").over(category_window) / F.sum("n").over(
        category_window
    )
    return counts.join(medians.select(*keys, "median_backers"), keys, "left").select(
        *keys,
        "n",
        "success_rate",
        "median_backers",
        main_rate.alias("main_success_rate"),
        F.rank().over(category_window.orderBy(F.desc("success_rate"))).alias("place"),
    )


def monthly_trend(campaigns: DataFrame) -> DataFrame:
    """Compute monthly and rolling 12-month launch counts and success rates by main category."""
    monthly_stats = (
        campaigns.dropna(subset=["launched", "main_category"])
        .groupBy("main_category", month_start(F.col("launched")).alias("launch_month"))
        .agg(*_count_and_rate_aggs(), _success_count())
    )
    month_index = 12 * F.year("launch_month") + F.month("launch_month")
    window_12m = (
        Window.partitionBy("main_category").orderBy(month_index).rangeBetween(-11, 0)
    )
    launches_12m = F.sum("n").over(window_12m)
    return monthly_stats.withColumns(
        {
            "n_12m": launches_12m,
            "success_rate_12m": F.sum("n_successful").over(window_12m) / launches_12m,
        }
    ).drop("n_successful")


def goal_percentile_rank(
    campaigns: DataFrame, group_key: str = "category"
) -> DataFrame:
    """Return each campaign's exact goal percentile within its group, and the group's median goal.

    Percentiles are computed once per distinct goal in a group and joined back, which avoids
    sorting the largest group in a single partition.
    """
    totals = checkpoint(
        running_totals(campaigns, [group_key], GOAL_COLUMN, {"n": F.count("*")})
    )
    cumulative_count = F.col("n_below") + F.col("n")
    group_size = F.col("n_total")
    lower_median = F.min(F.when(2 * cumulative_count >= group_size, F.col(GOAL_COLUMN)))
    upper_median = F.min(F.when(2 * cumulative_count > group_size, F.col(GOAL_COLUMN)))
    group_stats = totals.groupBy(group_key).agg(
        F.sum("n").alias("n_peers"),
        ((lower_median + upper_median) / 2).alias("peer_median_goal"),
    )
    percentiles = totals.select(
        group_key, GOAL_COLUMN, (cumulative_count / group_size).alias("goal_percentile")
    )
    ranked = lookup_join(
        campaigns.select("id", group_key, GOAL_COLUMN),
        percentiles,
        [group_key, GOAL_COLUMN],
    )
    return lookup_join(ranked, group_stats, [group_key]).select(
        "id", group_key, GOAL_COLUMN, "n_peers", "goal_percentile", "peer_median_goal"
    )


def _size() -> Column:
    return F.count("*").alias("n")


def _success_count() -> Column:
    return F.count_if(is_successful()).alias("n_successful")


def _count_and_rate_aggs() -> list[Column]:
    return [_size(), success_rate().alias("success_rate")]


def _rollup_count_and_rate_aggs() -> list[Column]:
    return [
        F.sum("n").alias("n"),
        (F.sum("n_successful") / F.sum("n")).alias("success_rate"),
    ]
