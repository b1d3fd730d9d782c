"""Exact ranks, running totals and quantiles that never sort a whole group in one task.

Spark's `percentile` holds all distinct values of a group in one buffer, and a window ordered by
value sends each group to a single task. This module first splits the values into range buckets
(`_band`) of roughly equal size. Rows are sorted only within a bucket, then offset by the totals of
the preceding buckets. Bucket boundaries are approximate, but they affect only the partitioning,
never the results.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from pledgemill.operators.joins import lookup_join
from pledgemill.operators.reshaping import unpivot_columns, union_by_name
from pledgemill.session import get_shuffle_partitions
from pledgemill.sources.scratch import checkpoint

MIN_RANGE_BUCKETS = 64
MAX_RANGE_BUCKETS = 8192


def running_totals(
    df: DataFrame, keys: Sequence[str], value_col: str, counts: Mapping[str, Column]
) -> DataFrame:
    """Compute cumulative counts within each group, ordered by a numeric column.

    Returns one row per group and distinct non-null value. Each named aggregate in `counts`
    produces `<name>` for the current value, `<name>_below` for all smaller values in the group, and
    `<name>_total` for the whole group. Equal values are pre-aggregated before any shuffle.
    """
    bucket_keys = [*keys, "_band"]
    per_value = (
        _with_range_buckets(df.filter(F.col(value_col).isNotNull()), value_col)
        .groupBy(*bucket_keys, value_col)
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    group_window = Window.partitionBy(*keys)
    offset_window = group_window.orderBy("_band").rowsBetween(
        Window.unboundedPreceding, 0
    )
    per_bucket = per_value.groupBy(*bucket_keys).agg(
        *[F.sum(name).alias(name) for name in counts]
    )
    bucket_offsets = per_bucket.select(
        *bucket_keys,
        *[
            (F.sum(name).over(offset_window) - F.col(name)).alias(name)
            for name in counts
        ],
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in counts],
    )

    # Each bucket's offset row has a null value, so it sorts first and seeds the running sum with
    # the total of all preceding buckets.
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(F.asc_nulls_first(value_col))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    counts_below = {
        f"{name}_below": F.sum(name).over(running_window) - F.col(name)
        for name in counts
    }
    totals = {
        f"{name}_total": F.first(f"{name}_total").over(running_window)
        for name in counts
    }
    cumulative = union_by_name([per_value, bucket_offsets]).withColumns(
        counts_below | totals
    )
    return cumulative.filter(F.col(value_col).isNotNull()).drop("_band")


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    ranks: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Select the values of a numeric column at the given ranks within each group.

    `ranks` maps each output column to a function that takes the group size and returns a 0-based
    rank. Returns one row per group with non-null values, along with their count `n`. Buckets are
    counted first, so only the few that contain a target rank are shuffled.
    """
    bucket_keys = [*keys, "_band"]
    bucketed = _with_range_buckets(
        df.select(*keys, value_col).filter(F.col(value_col).isNotNull()), value_col
    )
    target_ranks = {name: rank_fn(F.col("n")) for name, rank_fn in ranks.items()}

    group_window = Window.partitionBy(*keys)
    buckets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .withColumns(
            {
                "_start": F.sum("count").over(group_window.orderBy("_band"))
                - F.col("count"),
                "n": F.sum("count").over(group_window),
            }
        )
    )
    start = F.col("_start")
    end = F.col("_start") + F.col("count")
    has_target = F.exists(
        F.array(*target_ranks.values()), lambda rank: (start <= rank) & (rank < end)
    )
    target_buckets = checkpoint(buckets.filter(has_target).drop("count"))

    candidates = lookup_join(bucketed, target_buckets, bucket_keys, "inner")
    running_count = start + F.sum("count").over(
        Window.partitionBy(*bucket_keys).orderBy(value_col)
    )
    return (
        candidates.groupBy(*bucket_keys, "_start", "n", value_col)
        .count()
        .withColumn("_reached", running_count)
        .groupBy(*keys, "n")
        .agg(
            *[
                F.min(F.when(F.col("_reached") > rank, F.col(value_col))).alias(name)
                for name, rank in target_ranks.items()
            ]
        )
    )


def exact_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute exact quantiles, interpolated linearly at position q * (n - 1) of the sorted values.

    Returns `by`, `column_name`, `n` and one column per named quantile. Nulls are ignored, and an
    all-null column produces no row. Decimal columns are interpolated in decimal arithmetic.
    """
    values = unpivot_columns(df, columns, by)
    bounding_ranks = {}
    for name, q in quantiles.items():
        if not 0 <= q <= 1:
            raise ValueError(f"Quantile {name} must lie between 0 and 1, not {q}.")
        bounding_ranks[f"{name}_low"] = lambda n, q=q: F.floor((n - 1) * q)
        bounding_ranks[f"{name}_high"] = lambda n, q=q: F.ceil((n - 1) * q)
    is_decimal = isinstance(values.schema["value"].dataType, DecimalType)

    def interpolate(name: str, q: float) -> Column:
        position = (F.col("n") - 1) * q
        fraction = (position - F.floor(position)).cast(
            "decimal(9, 8)" if is_decimal else "double"
        )
        low = F.col(f"{name}_low")
        high = F.col(f"{name}_high")
        return (low + (high - low) * fraction).alias(name)

    bounds = values_at_ranks(values, [*by, "column_name"], "value", bounding_ranks)
    return bounds.select(
        *by,
        "column_name",
        "n",
        *[interpolate(name, q) for name, q in quantiles.items()],
    )


def with_row_numbers(
    df: DataFrame, order_by: Sequence[str | Column], output_col: str
) -> DataFrame:
    """Add 0-based row numbers using a parallel range sort. Sort keys can be of any type."""
    sorted_df = checkpoint(
        df.orderBy(*order_by).withColumns(
            {
                "_part": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    # One row per sort partition, so the size is independent of the data volume.
    partition_stats = sorted_df.groupBy("_part").agg(
        F.count("*").alias("n"), F.min("_serial").alias("first")
    )
    offset = F.sum("n").over(Window.orderBy("_part")) - F.col("n") - F.col("first")
    return (
        sorted_df.join(
            F.broadcast(partition_stats.select("_part", offset.alias("_shift"))),
            "_part",
        )
        .withColumn(output_col, F.col("_serial") + F.col("_shift"))
        .drop("_part", "_serial", "_shift")
    )


def _with_range_buckets(df: DataFrame, value_col: str) -> DataFrame:
    """Add `_band`, a bucket index that increases with the value. Equal values share a bucket."""
    n_buckets = min(
        max(2 * get_shuffle_partitions(df.sparkSession), MIN_RANGE_BUCKETS),
        MAX_RANGE_BUCKETS,
    )
    points = df.withColumn("_point", F.col(value_col).cast("double") + 0.0)
    boundaries = points.approxQuantile(
        "_point", [i / n_buckets for i in range(1, n_buckets)], 0.5 / n_buckets
    )
    splits = sorted({-math.inf, 0.0, *boundaries, math.inf})
    bucketizer = Bucketizer(
        splits=splits, inputCol="_point", outputCol="_band", handleInvalid="keep"
    )
    return (
        bucketizer.transform(points)
        .withColumn("_band", F.col("_band").cast("int"))
        .drop("_point")
    )
