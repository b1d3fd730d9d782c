"""DuckDB reference SQL for the end-to-end jobs."""

from pledgemill.queries.cleaning_sql import RULE_NAMES, CLEANING_CTES
from pledgemill.queries.profiling_sql import union_per_column
from pledgemill.schema import TEXT_COLUMNS

_EMPTY_AS_NULL = ", ".join(f"nullif({c}, '') AS {c}" for c in TEXT_COLUMNS)

CAMPAIGNS_AFTER_CSV = f"SELECT * REPLACE ({_EMPTY_AS_NULL}) FROM campaigns"

CAMPAIGNS_PUBLISHED_TWICE = f"""
WITH published AS (
    SELECT * REPLACE (strftime(deadline, '%Y-%m-%d %H:%M:%S') AS deadline,
                      strftime(launched, '%Y-%m-%d %H:%M:%S') AS launched)
    FROM ({CAMPAIGNS_AFTER_CSV})
)
SELECT * FROM published UNION ALL SELECT * FROM published
"""

_COLUMN_COUNTS = union_per_column("""
SELECT '{c}' AS column_name, '{dtype}' AS dtype, count({c}) AS non_null,
       count(*) - count({c}) AS missing
FROM explored
""")

COLUMN_OVERVIEW = f"""
WITH explored AS ({CAMPAIGNS_AFTER_CSV})
SELECT *, if(missing > 0, row_number() OVER (ORDER BY missing DESC, column_name), NULL)::INT
              AS missing_rank,
       non_null + missing AS n_rows, 16 AS n_columns
FROM ({_COLUMN_COUNTS})
"""

REJECTED_ROWS = f"""{CLEANING_CTES}
SELECT snapshot_year, id, name, {RULE_NAMES}[failed_rule] AS reason,
       [state, country, currency, goal_text][failed_rule] AS bad_value
FROM checked
WHERE failed_rule IS NOT NULL
"""

CAMPAIGNS_AFTER_UPSERT = f"""{CLEANING_CTES}, accepted AS (
    SELECT * FROM cleaned incoming
    WHERE id IS NOT NULL AND NOT EXISTS (
        SELECT 1 FROM campaigns kept
        WHERE kept.id = incoming.id AND kept.snapshot_year > incoming.snapshot_year)
)
SELECT * FROM accepted
UNION ALL
SELECT * FROM campaigns WHERE id NOT IN (SELECT id FROM accepted)
"""
