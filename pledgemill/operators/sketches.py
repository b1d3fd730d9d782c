"""Approximate profiling with documented error bounds. Shuffles fixed-size sketches, not rows.

Sketches are merged in two stages, first within merge buckets (`_lane`) of input partitions and
then across buckets, so that no single task receives a sketch from every partition.
"""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgemill.functions.text import column
from pledgemill.operators.distributions import CAP_QUANTILE, HISTOGRAM_BINS, histogram
from pledgemill.operators.profiling import aggregate_per_column
from pledgemill.operators.reshaping import (
    unpivot_columns,
    constant_table,
    explode_rows,
    union_by_name,
)

# Merging adds error, so quantile sketches are built this many times more accurate than required.
SAFETY_FACTOR = 4

# 2 ** 14 HyperLogLog registers give a distinct count with a standard error of 0.8%.
DISTINCT_PRECISION = 14

MERGE_BUCKETS = 256


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (25, 50, 75, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate the given percentiles of each column.

    Each estimate is a value from the column, with a relative rank error of at most `rank_error`.
    """
    estimates = df.approxQuantile(
        list(columns), [pct / 100 for pct in percentiles], rank_error / SAFETY_FACTOR
    )
    stats = aggregate_per_column(
        df,
        {
            name: {
                "n": F.count(name),
                "estimates": F.lit(column_estimates).cast("array<double>"),
            }
            for name, column_estimates in zip(columns, estimates)
        },
    )
    return stats.select(
        "*", F.posexplode(F.lit(list(percentiles))).alias("i", "pct")
    ).select(
        "column_name", "pct", "n", F.get("estimates", F.col("i")).alias("estimate")
    )


def approx_distinct_counts(
    raw: DataFrame, years: Iterable[int], columns: Sequence[str]
) -> DataFrame:
    """Compute each column's non-null and approximate distinct counts, per snapshot and overall.

    The input is scanned once: the overall (`both`) estimate merges the per-snapshot HyperLogLog
    sketches.
    """

    def build_sketch(name: str):
        # Hash first so the sketch counts empty strings, which it would otherwise skip.
        hashed = F.when(column(name).isNotNull(), F.xxhash64(column(name)))
        return F.struct(
            F.lit(name).alias("column_name"),
            F.count(column(name)).alias("n"),
            F.hll_sketch_agg(hashed, DISTINCT_PRECISION).alias("sketch"),
        )

    all_years = constant_table(
        raw.sparkSession, [{"snapshot_year": year} for year in years]
    )
    partial_sketches = (
        union_by_name([raw.select("snapshot_year", *map(column, columns)), all_years])
        .withColumn("_lane", _lane())
        .groupBy("snapshot_year", "_lane")
        .agg(F.array(*[build_sketch(name) for name in columns]).alias("sketches"))
        .select("snapshot_year", F.inline("sketches"))
    )
    sources = explode_rows(
        [{"source": F.col("snapshot_year").cast("string")}, {"source": "both"}]
    )
    return (
        partial_sketches.select("*", sources)
        .groupBy("source", "column_name")
        .agg(
            F.sum("n").alias("n"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def approx_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.002
) -> DataFrame:
    """Find the frequent values of string columns using one Misra-Gries sketch per column.

    Returns every value with a relative frequency of at least `min_support`, and none below half of
    that. Counts are overestimated by less than `min_support / 4` times the column's non-null count.
    """
    threshold = 0.75 * min_support
    k, max_tracked = (F.lit(math.ceil(factor / min_support)) for factor in (2, 12))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("value"), max_tracked
    ).alias("summary")
    merged = F.call_function(
        "approx_top_k_combine", F.col("summary"), max_tracked
    ).alias("summary")
    top_k = F.call_function("approx_top_k_estimate", F.col("summary"), k)
    return (
        unpivot_columns(df, columns)
        .withColumn("_lane", _lane())
        .groupBy("column_name", "_lane")
        .agg(F.count("*").alias("n"), sketch)
        .groupBy("column_name")
        .agg(F.sum("n").alias("n"), merged)
        .select("column_name", "n", F.inline(top_k).alias("value", "count_estimate"))
        .filter(F.col("count_estimate") >= threshold * F.col("n"))
        .select("column_name", "value", "n", "count_estimate")
    )


def approx_histograms(
    df: DataFrame,
    key: str,
    value_col: str,
    q: float = CAP_QUANTILE,
    bins: int = HISTOGRAM_BINS,
    rank_error: float = 0.001,
) -> DataFrame:
    """Compute a histogram per non-null key, clipped at an estimated quantile. Counts are exact."""
    values = df.select(key, value_col).dropna()
    window = Window.partitionBy(key)
    cdf = F.sum("weight").over(window.orderBy(value_col)) / F.sum("weight").over(window)
    ranges = (
        sample_quantile_points(values, [key], value_col, rank_error)
        .withColumn("_past", F.when(cdf >= q, F.col(value_col)))
        .groupBy(key)
        .agg(F.min("minimum").alias("minimum"), F.min("_past").alias("cap"))
    )
    return histogram(values, ranges, [key], value_col, bins)


def sample_quantile_points(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_error: float
) -> DataFrame:
    """Build a bounded-size weighted sample per group, with quantiles accurate to `rank_error`.

    Each merge bucket contributes values at evenly spaced ranks. Every sampled row includes the
    bucket's non-null count as `weight` and the bucket's exact `minimum`.
    """
    n_points = math.ceil(1 / rank_error)
    quantiles = F.expr(
        f"array({', '.join(f'{(i + 0.5) / n_points}D' for i in range(n_points))})"
    )
    points = F.percentile_approx(value_col, quantiles, SAFETY_FACTOR * n_points)
    return (
        df.withColumn("_lane", _lane())
        .groupBy(*keys, "_lane")
        .agg(
            F.count(value_col).alias("weight"),
            F.min(value_col).alias("minimum"),
            points.alias("_points"),
        )
        .select(*keys, "weight", "minimum", F.explode("_points").alias(value_col))
    )


def _lane() -> Column:
    return F.spark_partition_id() % MERGE_BUCKETS
