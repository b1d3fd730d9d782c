"""DuckDB reference SQL for the cleaning queries."""

from pledgemill.schema import CAMPAIGN_COLUMNS


def parse_number_sql(column: str) -> str:
    """Build SQL that parses a string column as a finite double, or null if invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    parsed = f"TRY_CAST(trim({column}) AS DOUBLE)"
    return f"if(regexp_full_match({column}, '{pattern}') AND isfinite({parsed}), {parsed}, NULL)"


def parse_timestamp_sql(column: str) -> str:
    """Build SQL that strictly parses a string column as a timestamp, or null if invalid."""
    parsed = f"try_strptime({column}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])"
    formatted = (
        f"strftime({parsed}, '%Y-%m-%d %H:%M:%S'), strftime({parsed}, '%Y-%m-%d')"
    )
    return (
        f"CASE WHEN {column} IN ({formatted}) AND year({parsed}) >= 1 THEN {parsed} END"
    )


LATEST_FIRST = "snapshot_year DESC, " + ", ".join(
    f"{c} NULLS LAST" for c in CAMPAIGN_COLUMNS
)

_TYPED_COLUMNS = f"""
    id, name, category, main_category, currency,
    {parse_timestamp_sql("deadline")} AS deadline,
    {parse_number_sql("goal")} AS goal,
    {parse_timestamp_sql("launched")} AS launched,
    {parse_number_sql("pledged")} AS pledged,
    state,
    {parse_number_sql("backers")} AS backers,
    country,
    {parse_number_sql("usd_pledged")} AS usd_pledged,
    snapshot_year,
    {parse_number_sql("goal_text")} AS usd_goal_real,
    {parse_number_sql("pledged_text")} AS usd_pledged_real
"""

FILL_NULL_PLEDGED = "* REPLACE (coalesce(usd_pledged_real, 0) AS usd_pledged_real)"


def build_cleaning_ctes(
    lacks: str = "count({column}) OVER (PARTITION BY snapshot_year) = 0",
) -> str:
    """Build a WITH clause with one CTE per cleaning stage.

    `lacks` is a SQL predicate template that is true when a USD column is missing.
    """
    return f"""
WITH raw AS (
    SELECT 2018::BIGINT AS snapshot_year, * FROM export_2018
    UNION ALL BY NAME
    SELECT 2016::BIGINT AS snapshot_year, * FROM export_2016
), aligned AS (
    SELECT *,
           CASE WHEN NOT ({lacks.format(column="usd_goal_real")}) THEN usd_goal_real
                WHEN upper(currency) = 'USD' THEN goal END AS goal_text,
           CASE WHEN NOT ({lacks.format(column="usd_pledged_real")}) THEN usd_pledged_real
                WHEN upper(currency) = 'USD' THEN usd_pledged END AS pledged_text
    FROM raw
), checked AS (
    SELECT *,
           CASE WHEN (state IN ('successful', 'failed')) IS NOT TRUE THEN 1
                WHEN upper(country) IS DISTINCT FROM 'US' THEN 2
                WHEN upper(currency) IS DISTINCT FROM 'USD' THEN 3
                WHEN ({parse_number_sql("goal_text")} > 0) IS NOT TRUE THEN 4 END AS failed_rule
    FROM aligned
), distinct_rows AS (
    SELECT DISTINCT * FROM checked
), typed AS (
    SELECT {_TYPED_COLUMNS} FROM aligned
), history AS (
    SELECT {FILL_NULL_PLEDGED}
    FROM (SELECT {_TYPED_COLUMNS} FROM distinct_rows WHERE failed_rule IS NULL)
), cleaned AS (
    SELECT * FROM history QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_FIRST}) = 1
)
"""


CLEANING_CTES = build_cleaning_ctes()
RULE_NAMES = "['state', 'country', 'currency', 'goal']"
SUCCESS_RATE = "avg((state = 'successful')::INT)"

TYPED_EXPORT_UNION = f"{CLEANING_CTES} SELECT * FROM typed"

DISTINCT_ROWS_WITH_COPIES = (
    f"{CLEANING_CTES} SELECT *, count(*) AS copies FROM raw GROUP BY ALL"
)

DUPLICATE_COUNT = f"""{CLEANING_CTES}
SELECT (SELECT count(*) FROM raw) - count(*) AS duplicates_removed FROM distinct_rows
"""

LATEST_ROW_PER_ID = f"""{CLEANING_CTES}
SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_FIRST}) = 1
"""

CLEAN_CAMPAIGNS = f"{CLEANING_CTES} SELECT * FROM cleaned"

CLEAN_CAMPAIGN_HISTORY = f"{CLEANING_CTES} SELECT * FROM history"

SUCCESS_BY_MARKET = f"""{CLEANING_CTES}, latest AS (
    SELECT * FROM (SELECT {FILL_NULL_PLEDGED} FROM typed)
    WHERE state IN ('successful', 'failed') AND usd_goal_real > 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LATEST_FIRST}) = 1
)
SELECT upper(country) AS country, upper(currency) AS currency, count(*) AS n,
       {SUCCESS_RATE} AS success_rate, avg(usd_goal_real) AS mean_goal,
       sum(usd_pledged_real) AS total_pledged
FROM latest
GROUP BY 1, 2
"""

PARSE_FAILURES = f"""{CLEANING_CTES}, cells AS (
    SELECT snapshot_year, column_name, txt,
           CASE WHEN column_name IN ('launched', 'deadline') THEN {parse_timestamp_sql("txt")} IS NOT NULL
                ELSE {parse_number_sql("txt")} IS NOT NULL END AS is_valid
    FROM raw UNPIVOT INCLUDE NULLS (txt FOR column_name IN (
        launched, deadline, goal, pledged, backers, usd_pledged, usd_goal_real, usd_pledged_real))
), worst AS (
    SELECT snapshot_year, column_name, txt AS top_failure
    FROM cells
    WHERE txt IS NOT NULL AND NOT is_valid
    GROUP BY snapshot_year, column_name, txt
    QUALIFY row_number() OVER (
        PARTITION BY snapshot_year, column_name ORDER BY count(*) DESC, txt) = 1
), expected AS (
    SELECT snapshot_year::BIGINT AS snapshot_year,
           unnest(['launched', 'deadline', 'goal', 'pledged', 'backers', 'usd_pledged'] || extra)
               AS column_name
    FROM (VALUES (2016, []), (2018, ['usd_goal_real', 'usd_pledged_real'])) t(snapshot_year, extra)
)
SELECT snapshot_year, column_name,
       count(is_valid) FILTER (txt IS NULL) AS n_null,
       count(*) FILTER (is_valid) AS n_parsed,
       count(txt) FILTER (NOT is_valid) AS n_failed,
       top_failure
FROM expected
LEFT JOIN cells USING (snapshot_year, column_name)
LEFT JOIN worst USING (snapshot_year, column_name)
GROUP BY ALL
"""

NORMALISED_STATE = r"lower(regexp_replace(state, '^\s+|\s+$', '', 'g'))"

STATE_SPELLINGS = f"""{CLEANING_CTES}, spelled AS (
    SELECT snapshot_year, state AS spelling, {NORMALISED_STATE} AS meaning
    FROM raw
    WHERE state IS NOT NULL
)
SELECT snapshot_year, meaning AS state, count(*) AS n, count(DISTINCT spelling) AS n_spellings,
       count(*) FILTER (meaning IN ('successful', 'failed') AND meaning <> spelling) AS n_lost
FROM spelled
GROUP BY ALL
"""

SCOPE_FILTER_FUNNEL = f"""{CLEANING_CTES}, passed AS (
    SELECT snapshot_year, 0 AS through FROM raw
    UNION ALL
    SELECT snapshot_year, unnest(generate_series(1, coalesce(failed_rule, 5))) FROM distinct_rows
    UNION ALL
    SELECT snapshot_year, 6 FROM cleaned
), steps AS (
    SELECT snapshot_year::BIGINT AS snapshot_year, unnest([1, 2, 3, 4, 5, 6]) AS step,
           unnest(['duplicate'] || {RULE_NAMES} || ['latest']) AS rule
    FROM (VALUES (2016), (2018)) t(snapshot_year)
)
SELECT snapshot_year, step, rule,
       count(*) FILTER (through = step - 1) AS rows_in,
       count(*) FILTER (through = step - 1) - count(*) FILTER (through = step) AS rows_dropped,
       count(*) FILTER (through = step) AS rows_out
FROM steps LEFT JOIN passed USING (snapshot_year)
GROUP BY ALL
"""

SNAPSHOT_COMPARISON = f"""{CLEANING_CTES}
SELECT snapshot_year, count(*) AS rows_after_filters, {SUCCESS_RATE} AS success_rate
FROM history
GROUP BY ALL
"""

CLEANING_NOTES = f"""{CLEANING_CTES}
SELECT 'duplicates_removed' AS section, 'all' AS subject,
       (SELECT count(*) FROM raw) - count(*) AS n, NULL::DOUBLE AS success_rate
FROM distinct_rows
UNION ALL
SELECT 'snapshot_summary', snapshot_year::VARCHAR, count(*), {SUCCESS_RATE}
FROM history
GROUP BY snapshot_year
""" + "".join(
    f"UNION ALL SELECT 'missing_after_clean', '{c}', count(*) - count({c}), NULL FROM cleaned\n"
    for c in CAMPAIGN_COLUMNS
)
