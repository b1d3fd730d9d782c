"""Standard SQL report queries over a stored or published table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pledgemill.operators.columns import format_report_values
from pledgemill.operators.reshaping import union_by_name
from pledgemill.sources.catalog import require_table, sql_over_table

COUNT_BY_CATEGORY = """
    SELECT main_category, count(*) AS n
    FROM IDENTIFIER(:table)
    GROUP BY ALL
    ORDER BY n DESC, main_category NULLS LAST
"""

TOP_SUCCESS_RATE = """
    SELECT main_category, count_if(state = 'successful') / count(*) AS success_rate
    FROM IDENTIFIER(:table)
    GROUP BY ALL
    ORDER BY success_rate DESC, main_category NULLS LAST
    LIMIT :k
"""

CATEGORY_GOAL_STATS = """
    SELECT count(*) AS n, avg(usd_goal_real) AS avg_goal
    FROM IDENTIFIER(:table)
    WHERE main_category = :category
"""

COUNT_BY_SNAPSHOT = """
    SELECT snapshot_year, count(*) AS n
    FROM IDENTIFIER(:table)
    GROUP BY ALL
    ORDER BY snapshot_year NULLS LAST
"""


def count_by_category(spark: SparkSession, table: str) -> DataFrame:
    """Count campaigns per main category, largest first."""
    return sql_over_table(spark, table, COUNT_BY_CATEGORY)


def top_success_rate(spark: SparkSession, table: str, k: int = 5) -> DataFrame:
    """Return the top `k` main categories by success rate."""
    return sql_over_table(spark, table, TOP_SUCCESS_RATE, {"k": k})


def category_goal_stats(
    spark: SparkSession, table: str, category: str = "Games"
) -> DataFrame:
    """Return one row with a main category's campaign count and mean USD goal (null if empty)."""
    return sql_over_table(spark, table, CATEGORY_GOAL_STATS, {"category": category})


def count_by_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """Count stored rows per snapshot year, earliest first."""
    return sql_over_table(spark, table, COUNT_BY_SNAPSHOT)


def run_sql_report(
    spark: SparkSession, table: str, category: str = "Games"
) -> DataFrame:
    """Run all report queries and return the union of their result rows.

    The snapshot count query is skipped if the table has no `snapshot_year` column.
    """
    category_order = F.asc_nulls_last("main_category")
    category_counts = _to_report_rows(
        count_by_category(spark, table), "main_category", F.desc("n"), category_order
    )
    rates = top_success_rate(spark, table).withColumnRenamed("success_rate", "value")
    rates = _to_report_rows(rates, "main_category", F.desc("value"), category_order)
    goals = category_goal_stats(spark, table, category).withColumnRenamed(
        "avg_goal", "value"
    )
    goals = goals.withColumns({"line": F.lit(1), "label": F.lit(category)})

    display_columns = {"display": F.col("value")}
    results = {
        "count_by_category": category_counts,
        "top_success_rate": format_report_values(
            rates.withColumns(display_columns), ["display"]
        ),
        f"{category.lower()}_goal": format_report_values(
            goals.withColumns(display_columns), [], ["display"]
        ),
    }
    if "snapshot_year" in require_table(spark, table).columns:
        snapshot_counts = count_by_snapshot(spark, table)
        year_order = F.asc_nulls_last("snapshot_year")
        results["count_by_snapshot"] = _to_report_rows(
            snapshot_counts, "snapshot_year", year_order
        )
    report = union_by_name(
        result.withColumn("question", F.lit(name)) for name, result in results.items()
    )
    return report.select("question", "line", "label", "n", "value", "display")


def _to_report_rows(
    result: DataFrame, label_column: str, *sort_order: Column
) -> DataFrame:
    """Add row numbers and labels to a query result with one row per category or snapshot."""
    line_number = F.row_number().over(Window.orderBy(*sort_order))
    return result.withColumns(
        {"line": line_number, "label": F.col(label_column).cast("string")}
    )
