"""DuckDB reference SQL for the success queries."""

from itertools import combinations

_COUNT_AND_RATE_AGGS = "count(*) AS n, avg((state = 'successful')::INT) AS success_rate"


def _correlation_sql(x: str, y: str) -> str:
    return f"if(min({x}) < max({x}) AND min({y}) < max({y}), corr({x}, {y}), NULL)"


TOP_CATEGORIES = f"""
SELECT (row_number() OVER (ORDER BY success_rate DESC, main_category NULLS LAST))::INT AS place, *
FROM (SELECT main_category, {_COUNT_AND_RATE_AGGS} FROM campaigns GROUP BY ALL)
QUALIFY place <= 5
"""

OUTCOME_COUNTS = """
SELECT state, count(*) AS n, count(*) / (SELECT count(state) FROM campaigns) AS share
FROM campaigns
WHERE state IS NOT NULL
GROUP BY state
"""

SUCCESS_RATE_BY_CATEGORY = f"""
SELECT main_category, success_rate,
       (row_number() OVER (ORDER BY success_rate, main_category))::INT AS place
FROM (SELECT main_category, {_COUNT_AND_RATE_AGGS} FROM campaigns GROUP BY ALL)
WHERE main_category IS NOT NULL
"""

GOAL_VS_PLEDGED = f"""
SELECT main_category, state, count(*) AS n,
       sum(usd_goal_real) AS total_goal, sum(usd_pledged_real) AS total_pledged,
       median(usd_goal_real) AS median_goal,
       median(usd_pledged_real / usd_goal_real) AS median_funded,
       {_correlation_sql("usd_goal_real", "usd_pledged_real")} AS correlation
FROM campaigns
WHERE usd_goal_real > 0
GROUP BY ALL
"""

SUCCESS_BY_GOAL_DECILE = f"""
SELECT decile::INT AS decile, min(usd_goal_real) AS min_goal, max(usd_goal_real) AS max_goal,
       {_COUNT_AND_RATE_AGGS}
FROM (SELECT *, 10 * (rank() OVER (ORDER BY usd_goal_real) - 1) // count(*) OVER () + 1 AS decile
      FROM campaigns)
GROUP BY ALL
"""

SUCCESS_BY_GOAL_AND_BACKERS = f"""
SELECT goal_digits, backer_digits, {_COUNT_AND_RATE_AGGS}
FROM (SELECT state,
             if(usd_goal_real < 1, 0, len(floor(usd_goal_real)::HUGEINT::VARCHAR))::INT
                 AS goal_digits,
             if(backers < 1, 0, len(floor(backers)::HUGEINT::VARCHAR))::INT AS backer_digits
      FROM campaigns
      WHERE usd_goal_real IS NOT NULL AND backers IS NOT NULL)
GROUP BY CUBE (goal_digits, backer_digits)
"""

SUCCESS_BY_DURATION = f"""
SELECT if(days >= 0 AND launched::DATE <> DATE '1970-01-01', days, NULL)::INT AS duration_days,
       {_COUNT_AND_RATE_AGGS}, avg(usd_goal_real) AS mean_goal
FROM (SELECT *, deadline::DATE - launched::DATE AS days FROM campaigns)
GROUP BY ALL
"""

SUBCATEGORY_RANKING = f"""
WITH placed AS (
    SELECT * FROM campaigns WHERE main_category IS NOT NULL AND category IS NOT NULL
), pairs AS (
    SELECT main_category, category, {_COUNT_AND_RATE_AGGS}, median(backers) AS median_backers
    FROM placed
    GROUP BY ALL
), mains AS (
    SELECT main_category, {_COUNT_AND_RATE_AGGS} FROM placed GROUP BY ALL
)
SELECT pairs.*, mains.success_rate AS main_success_rate,
       (rank() OVER (PARTITION BY main_category ORDER BY pairs.success_rate DESC))::INT AS place
FROM pairs JOIN mains USING (main_category)
"""

MONTHLY_TREND = """
SELECT DISTINCT main_category, launch_month,
       count(*) OVER this_month AS n, avg(won) OVER this_month AS success_rate,
       count(*) OVER last_twelve AS n_12m, avg(won) OVER last_twelve AS success_rate_12m
FROM (SELECT main_category, date_trunc('month', launched)::DATE AS launch_month,
             (state = 'successful')::INT AS won
      FROM campaigns
      WHERE main_category IS NOT NULL AND launched IS NOT NULL)
WINDOW this_month AS (PARTITION BY main_category, launch_month),
       last_twelve AS (PARTITION BY main_category ORDER BY launch_month
                       RANGE BETWEEN INTERVAL 11 MONTH PRECEDING AND CURRENT ROW)
"""

GOAL_PERCENTILE_RANK = """
SELECT id, category, usd_goal_real, count(*) OVER (PARTITION BY category) AS n_peers,
       cume_dist() OVER (PARTITION BY category ORDER BY usd_goal_real) AS goal_percentile,
       median(usd_goal_real) OVER (PARTITION BY category) AS peer_median_goal
FROM campaigns
"""

_VARIABLES = ("backers", "target", "usd_goal_real", "usd_pledged_real")
_MEAN_RANKS = ", ".join(
    f"(rank() OVER (ORDER BY {v}) + count(*) OVER (ORDER BY {v})) / 2 AS {v}_rank"
    for v in _VARIABLES
)

FEATURE_CORRELATIONS = f"""
WITH ranked AS (
    SELECT *, {_MEAN_RANKS}
    FROM (SELECT *, (state = 'successful')::INT AS target FROM campaigns)
    WHERE backers IS NOT NULL AND usd_goal_real IS NOT NULL AND usd_pledged_real IS NOT NULL
)
""" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS variable_a, '{b}' AS variable_b, count(*) AS n, "
    f"{_correlation_sql(a, b)} AS pearson, {_correlation_sql(f'{a}_rank', f'{b}_rank')} AS spearman "
    "FROM ranked"
    for a, b in combinations(_VARIABLES, 2)
)
