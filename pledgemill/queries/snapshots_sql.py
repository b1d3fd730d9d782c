"""DuckDB reference SQL for the queries that compare the two exports."""

from pledgemill.operators.snapshots import TRACKED_COLUMNS
from pledgemill.queries.cleaning_sql import (
    LATEST_FIRST,
    NORMALISED_STATE,
    RULE_NAMES,
    CLEANING_CTES,
    SUCCESS_RATE,
)
from pledgemill.schema import EXPORTS

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in TRACKED_COLUMNS
)

EXPORT_CHANGES = f"""{CLEANING_CTES}, per_export AS (
    SELECT * FROM history
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, snapshot_year ORDER BY {LATEST_FIRST}) = 1
), compared AS (
    SELECT coalesce(a.id, b.id) AS id,
           CASE WHEN a.id IS NULL THEN 'added'
                WHEN b.id IS NULL THEN 'dropped' ELSE 'changed' END AS change,
           CASE WHEN a.id = b.id THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns,
           a.usd_pledged_real AS pledged_2016, b.usd_pledged_real AS pledged_2018
    FROM (SELECT * FROM per_export WHERE snapshot_year = 2016) a
    FULL JOIN (SELECT * FROM per_export WHERE snapshot_year = 2018) b ON a.id = b.id
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
"""

STATE_TRANSITIONS = f"""{CLEANING_CTES}, labelled AS (
    SELECT DISTINCT id, snapshot_year,
           CASE WHEN {NORMALISED_STATE} IN ('successful', 'failed', 'canceled', 'live', 'suspended')
                THEN {NORMALISED_STATE} ELSE 'other' END AS outcome
    FROM raw
    WHERE id IS NOT NULL
), agreed AS (
    SELECT id, snapshot_year, if(count(*) = 1, min(outcome), 'conflicting') AS outcome
    FROM labelled
    GROUP BY ALL
), moves AS (
    SELECT coalesce(min(outcome) FILTER (snapshot_year = 2016), 'absent') AS state_2016,
           coalesce(min(outcome) FILTER (snapshot_year = 2018), 'absent') AS state_2018
    FROM agreed
    GROUP BY id
)
SELECT state_2016, state_2018, count(*) AS n,
       count(*) / sum(count(*)) OVER (PARTITION BY state_2016) AS share
FROM moves
GROUP BY state_2016, state_2018
"""

STALE_RECORDS = f"""{CLEANING_CTES}
SELECT kept.id, coalesce({RULE_NAMES}[min(later.failed_rule)], 'absent') AS reason,
       count(later.id) AS later_rows, min(later.state) AS later_state
FROM cleaned kept
LEFT JOIN checked later ON later.id = kept.id AND later.snapshot_year = 2018
WHERE kept.snapshot_year = 2016 AND kept.id IS NOT NULL
GROUP BY kept.id
"""

_CONFLICTING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{c}]) > 1 THEN '{c}' END" for c in EXPORTS[2018].names
)

CONFLICTING_IDS = f"""{CLEANING_CTES}
SELECT snapshot_year, id, sum(copies)::BIGINT AS n_rows, count(*) AS n_versions,
       concat_ws(',', {_CONFLICTING_COLUMNS}) AS differing_columns
FROM (SELECT *, count(*) AS copies FROM raw WHERE id IS NOT NULL GROUP BY ALL)
GROUP BY snapshot_year, id
HAVING count(*) > 1
"""

DRIFT_BY_CATEGORY = f"""{CLEANING_CTES}, shares AS (
    SELECT *,
           count(*) FILTER (snapshot_year = 2016) OVER up_to_goal
               / nullif(count(*) FILTER (snapshot_year = 2016) OVER peers, 0) AS share_2016,
           count(*) FILTER (snapshot_year = 2018) OVER up_to_goal
               / nullif(count(*) FILTER (snapshot_year = 2018) OVER peers, 0) AS share_2018
    FROM history
    WHERE main_category IS NOT NULL
    WINDOW peers AS (PARTITION BY main_category),
           up_to_goal AS (PARTITION BY main_category ORDER BY usd_goal_real)
)
SELECT main_category,
       count(*) FILTER (snapshot_year = 2016) AS n_2016,
       count(*) FILTER (snapshot_year = 2018) AS n_2018,
       {SUCCESS_RATE} FILTER (snapshot_year = 2016) AS success_rate_2016,
       {SUCCESS_RATE} FILTER (snapshot_year = 2018) AS success_rate_2018,
       max(abs(share_2016 - share_2018)) AS goal_distance
FROM shares
GROUP BY ALL
"""
