"""DuckDB reference SQL for the streaming jobs' results after all rows have been processed."""

from pledgemill.queries.cleaning_sql import SUCCESS_RATE, build_cleaning_ctes
from pledgemill.queries.evaluation_sql import (
    CONFUSION_COUNTS,
    HAS_PREDICTION,
    QUALITY_METRICS,
)

# Streams detect missing columns from the schema: only the 2016 export lacks the dollar columns.
_STREAM_CLEANING_CTES = build_cleaning_ctes(lacks="snapshot_year = 2016")

UPSERTED_CAMPAIGNS = f"{_STREAM_CLEANING_CTES} SELECT * FROM cleaned"

SNAPSHOT_TOTALS = f"""{_STREAM_CLEANING_CTES}
SELECT snapshot_year, sum(copies)::BIGINT AS rows_seen,
       sum(copies - 1)::BIGINT AS duplicates_removed,
       count(*) FILTER (failed_rule IS NULL) AS rows_after_filters,
       coalesce({SUCCESS_RATE} FILTER (failed_rule IS NULL), 0) AS success_rate
FROM (SELECT *, count(*) AS copies FROM checked GROUP BY ALL)
GROUP BY ALL
"""

CATEGORY_SUCCESS = f"""{_STREAM_CLEANING_CTES}, counted AS (
    SELECT * FROM history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY snapshot_year DESC, main_category NULLS LAST, state) = 1
)
SELECT main_category, count(*) AS n, count(*) FILTER (state = 'successful') AS n_successful,
       {SUCCESS_RATE} AS success_rate
FROM counted
GROUP BY ALL
"""

WEEKLY_LAUNCHES = """
SELECT date_trunc('week', launched)::DATE AS week_start, main_category, count(*) AS n,
       count(*) FILTER (state = 'successful') AS n_successful,
       sum(usd_pledged_real) AS total_pledged
FROM campaigns
WHERE launched IS NOT NULL
GROUP BY ALL
"""

DAILY_MODEL_METRICS = f"""
SELECT model, score_date, n, {QUALITY_METRICS}
FROM (SELECT model, scored_at::DATE AS score_date, {CONFUSION_COUNTS}
      FROM (SELECT DISTINCT * FROM model_scores WHERE {HAS_PREDICTION})
      GROUP BY ALL)
"""
