"""DuckDB reference SQL for the exact profiling queries."""

from collections.abc import Iterable

from pledgemill import schema


def union_per_column(
    template: str, columns: Iterable[str] = schema.CAMPAIGN_COLUMNS
) -> str:
    """Build a UNION ALL of one SELECT per column, substituting {c}, {ordinal} and {dtype}."""
    selects = [
        template.format(
            c=name,
            ordinal=schema.CAMPAIGN_COLUMNS.index(name) + 1,
            dtype=schema.get_cleaned_type(name).simpleString(),
        )
        for name in columns
    ]
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


PREVIEW = "SELECT * FROM campaigns ORDER BY id LIMIT 5"

TABLE_INFO = union_per_column("""
SELECT '{c}' AS column_name, {ordinal} AS ordinal, '{dtype}' AS dtype, count({c}) AS non_null,
       count(*) - count({c}) AS missing, count(*) AS n_rows, 16 AS n_columns
FROM campaigns
""")

NULL_COUNTS = f"SELECT column_name, missing FROM ({TABLE_INFO})"

MISSING_COLUMNS_RANKED = f"""
SELECT *, (row_number() OVER (ORDER BY missing DESC, column_name))::INT AS missing_rank
FROM ({NULL_COUNTS})
WHERE missing > 0
"""

DATA_DICTIONARY = f"""
SELECT column_name, ordinal, dtype, non_null,
       coalesce(description, 'See dataset documentation.') AS description
FROM ({TABLE_INFO}) LEFT JOIN column_notes USING (column_name)
"""

_VIOLATION_CONDITIONS = {
    "repeated_id": "id IN (SELECT id FROM campaigns GROUP BY id HAVING count(*) > 1)",
    "out_of_scope": """(state IN ('successful', 'failed') AND upper(country) = 'US'
        AND upper(currency) = 'USD' AND usd_goal_real > 0) IS NOT TRUE""",
    "missing_time": "launched IS NULL OR deadline IS NULL",
    "ends_before_start": "deadline::DATE < launched::DATE",
    "outcome_mismatch": """state = 'successful' AND usd_pledged_real < usd_goal_real
        OR state = 'failed' AND usd_pledged_real >= usd_goal_real""",
    "money_without_backers": "usd_pledged_real > 0 AND backers = 0",
}

RULE_VIOLATIONS = "\nUNION ALL\n".join(
    f"SELECT '{rule}' AS rule, count(*) AS violations, min(id) AS first_id "
    f"FROM campaigns WHERE {condition}"
    for rule, condition in _VIOLATION_CONDITIONS.items()
)

NUMERIC_SUMMARY = union_per_column(
    """
SELECT '{c}' AS column_name, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min_value, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
       quantile_cont(v, 0.75) AS p75, max(v) AS max_value
FROM (SELECT {c}::DOUBLE AS v FROM campaigns)
""",
    ("id", "snapshot_year", *schema.AMOUNT_COLUMNS),
)

TEXT_SUMMARY = union_per_column(
    """
SELECT '{c}' AS column_name, coalesce(sum(k), 0)::BIGINT AS n, count(*) AS n_unique,
       first(v ORDER BY k DESC, v) AS top_value, max(k) AS top_count
FROM (SELECT {c} AS v, count(*) AS k FROM campaigns WHERE {c} IS NOT NULL GROUP BY ALL)
""",
    schema.TEXT_COLUMNS,
)

# Count microseconds from year 1 so values are non-negative and integer division always rounds down.
TIME_SUMMARY = union_per_column(
    """
SELECT '{c}' AS column_name, n, times[1] AS mean_time, min_time,
       times[2] AS p25, times[3] AS p50, times[4] AS p75, max_time
FROM (
    SELECT *, [TIMESTAMP '0001-01-01' + to_microseconds((us // 1000000 * 1000000)::BIGINT)
               FOR us IN [total // nullif(n, 0)] || [
                   (sorted[k * (n - 1) // 4 + 1] * (4 - k * (n - 1) % 4)
                    + sorted[(k * (n - 1) + 3) // 4 + 1] * (k * (n - 1) % 4)) // 4
                   FOR k IN [1, 2, 3]]] AS times
    FROM (
        SELECT count(t) AS n, min(t) AS min_time, max(t) AS max_time, sum(micros) AS total,
               list(micros ORDER BY micros) AS sorted
        FROM (SELECT {c} AS t, epoch_us({c}) - epoch_us(TIMESTAMP '0001-01-01') AS micros
              FROM campaigns WHERE {c} IS NOT NULL)))
""",
    schema.TIME_COLUMNS,
)

P99_OF_AMOUNTS = union_per_column(
    """
SELECT '{c}' AS column_name, count({c}) AS n, quantile_cont({c}, 0.99) AS p99
FROM campaigns
HAVING count({c}) > 0
""",
    schema.AMOUNT_COLUMNS,
)

CLIPPED_AT_P99 = """
SELECT id, if(usd_goal_real > goal_cap, goal_cap, usd_goal_real) AS goal_clipped,
       if(backers > backers_cap, backers_cap, backers) AS backers_clipped
FROM (SELECT *, (SELECT quantile_cont(usd_goal_real, 0.99) FROM campaigns) AS goal_cap,
                (SELECT quantile_cont(backers, 0.99) FROM campaigns) AS backers_cap
      FROM campaigns)
"""

CLIPPED_HISTOGRAMS = union_per_column(
    """
SELECT '{c}' AS column_name, bin::INT AS bin,
       low + (high - low) * bin / 50 AS lo, low + (high - low) * (bin + 1) / 50 AS hi,
       len([1 FOR v IN vals IF least(floor(50 * (least(v, cap) - low) / (high - low)), 49) = bin])
           AS n_values
FROM (
    SELECT *, unnest(range(50)) AS bin,
           if(smallest = cap, cap - 0.5, smallest) AS low,
           if(smallest = cap, cap + 0.5, cap) AS high
    FROM (SELECT list({c}) AS vals, min({c}) AS smallest, quantile_cont({c}, 0.99) AS cap
          FROM campaigns WHERE {c} IS NOT NULL HAVING count(*) > 0))
""",
    ("usd_goal_real", "backers"),
)
