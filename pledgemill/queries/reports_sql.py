"""DuckDB reference SQL for the standard report queries."""

COUNT_BY_CATEGORY = "SELECT main_category, count(*) AS n FROM campaigns GROUP BY ALL"

TOP_SUCCESS_RATE = """
SELECT main_category, avg((state = 'successful')::INT) AS success_rate
FROM campaigns
GROUP BY ALL
ORDER BY 2 DESC, 1 NULLS LAST
LIMIT 5
"""

GAMES_GOAL_STATS = """
SELECT count(*) FILTER (main_category = 'Games') AS n,
       avg(usd_goal_real) FILTER (main_category = 'Games') AS avg_goal
FROM campaigns
"""

COUNT_BY_SNAPSHOT = "SELECT snapshot_year, count(*) AS n FROM campaigns GROUP BY ALL"

STANDARD_REPORT = f"""
SELECT 'count_by_category' AS question,
       (row_number() OVER (ORDER BY n DESC, main_category NULLS LAST))::INT AS line,
       main_category AS label, n, NULL::DOUBLE AS value, NULL::VARCHAR AS display
FROM ({COUNT_BY_CATEGORY})
UNION ALL
SELECT 'top_success_rate',
       (row_number() OVER (ORDER BY success_rate DESC, main_category NULLS LAST))::INT,
       main_category, NULL, success_rate, printf('%.2f%%', 100 * success_rate)
FROM ({TOP_SUCCESS_RATE})
UNION ALL
SELECT 'games_goal', 1, 'Games', n, avg_goal,
       '$' || format('{{:,}}', round_even(avg_goal, 0)::BIGINT)
FROM ({GAMES_GOAL_STATS})
UNION ALL
SELECT 'count_by_snapshot', (row_number() OVER (ORDER BY snapshot_year))::INT,
       snapshot_year::VARCHAR, n, NULL, NULL
FROM ({COUNT_BY_SNAPSHOT})
"""

AMBITIOUS_CAMPAIGNS_BY_YEAR = """
SELECT main_category, year(launched)::INT AS launch_year, count(*) AS n,
       avg((state = 'successful')::INT) AS success_rate, sum(usd_pledged_real) AS total_pledged
FROM campaigns
WHERE usd_goal_real >= 5000
GROUP BY ALL
"""
