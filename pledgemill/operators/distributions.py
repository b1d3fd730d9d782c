"""Clipping, histograms and correlations for long-tailed numeric columns."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgemill.functions.measures import correlation
from pledgemill.operators.joins import HOT_KEY_SHARE, Lookup, lookup_join
from pledgemill.operators.ranking import exact_quantiles, running_totals
from pledgemill.operators.reshaping import unpivot_columns, union_by_name
from pledgemill.sources.scratch import checkpoint

CAP_QUANTILE = 0.99
HISTOGRAM_BINS = 50


def clip_upper(
    df: DataFrame, columns: Sequence[str], q: float = CAP_QUANTILE
) -> DataFrame:
    """Clip each column at its exact `q` quantile. Nulls are preserved and no rows are dropped."""
    caps = (
        exact_quantiles(df, columns, {"cap": q}).select("column_name", "cap").collect()
    )
    return df.withColumns(
        {
            name: F.when(F.col(name) > cap, cap).otherwise(F.col(name))
            for name, cap in caps
        }
    )


def clipped_histograms(
    df: DataFrame,
    columns: Sequence[str],
    q: float = CAP_QUANTILE,
    bins: int = HISTOGRAM_BINS,
) -> DataFrame:
    """Compute an equal-width histogram per column, from its minimum to its exact `q` quantile.

    Values above the quantile are counted in the last bin.
    """
    ranges = exact_quantiles(df, columns, histogram_bound_quantiles(q)).drop("n")
    return histograms_from_ranges(unpivot_columns(df, columns), ranges, bins)


def histogram_bound_quantiles(q: float = CAP_QUANTILE) -> dict[str, float]:
    """Return the quantiles that define the lower and upper bounds of a clipped histogram."""
    return {"minimum": 0.0, "cap": q}


def histograms_from_ranges(
    values: DataFrame,
    ranges: DataFrame,
    bins: int = HISTOGRAM_BINS,
    weight: Column | int = 1,
) -> DataFrame:
    """Compute `clipped_histograms` from unpivoted values and precomputed bounds.

    `values` comes from `unpivot_columns`. `ranges` holds each column's values at the
    `histogram_bound_quantiles`.
    """
    counts = histogram(values, ranges, ["column_name"], "value", bins, weight)
    return counts.select("column_name", "bin", "lo", "hi", "n_values")


def snap_to_bin_centers(
    df: DataFrame, ranges: DataFrame, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Replace values with their bin centers to reduce cardinality without changing histograms."""
    bin_centers = {}
    for name, minimum, cap in ranges.select(
        "column_name", *histogram_bound_quantiles()
    ).collect():
        binner = _HistogramBins(F.lit(minimum), F.lit(cap), bins)
        bin_centers[name] = F.when(
            F.col(name).isNotNull(), binner.edge(binner.bin(F.col(name)) + 0.5)
        )
    return df.withColumns(bin_centers)


def histogram(
    values: DataFrame,
    ranges: DataFrame,
    keys: Sequence[str],
    value_col: str,
    bins: int,
    weight: Column | int = 1,
) -> DataFrame:
    """Compute a weighted, equal-width histogram for each group, including empty bins.

    `ranges` has a `minimum` and a `cap` per group. Values above the cap are clipped to it. A
    zero-width range is widened by 0.5 on each side.
    """
    ranges = checkpoint(ranges)
    binner = _HistogramBins(F.col("minimum"), F.col("cap"), bins)
    binned = lookup_join(
        values.filter(F.col(value_col).isNotNull()), ranges, keys, "inner"
    ).select(
        *ranges.columns,
        binner.bin(F.col(value_col)).alias("bin"),
        F.lit(weight).alias("hits"),
    )
    all_bins = ranges.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    return (
        union_by_name([binned, all_bins.withColumn("hits", F.lit(0))])
        .groupBy(*ranges.columns, "bin")
        .agg(F.sum("hits").alias("n_values"))
        .withColumns(
            {"lo": binner.edge(F.col("bin")), "hi": binner.edge(F.col("bin") + 1)}
        )
    )


class _HistogramBins:
    """Equal-width bins between a minimum and a cap."""

    def __init__(self, minimum: Column, cap: Column, bins: int):
        margin = F.when(minimum == cap, 0.5).otherwise(0.0)
        self._start = minimum - margin
        self._end = cap + margin
        self._cap = cap
        self._bins = bins

    def bin(self, value: Column) -> Column:
        offset = F.least(value, self._cap) - self._start
        index = F.floor(self._bins * offset / (self._end - self._start))
        return F.least(index, F.lit(self._bins - 1)).cast("int")

    def edge(self, index: Column) -> Column:
        inner_edge = self._start + (self._end - self._start) * index / self._bins
        return F.when(index == self._bins, self._end).otherwise(inner_edge)


def correlations(
    df: DataFrame, columns: Sequence[str], binary: Sequence[str] = ()
) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations over rows with no missing values.

    Ranks are exact, and ties get their average rank. They are computed per distinct value and
    joined back to the rows. Columns in `binary` contain only 0 and 1, so they need no ranking.
    """
    rows = df.select(
        *[F.col(name).cast("double").alias(name) for name in columns]
    ).dropna()
    columns_to_rank = [name for name in columns if name not in binary]
    if columns_to_rank:
        values = unpivot_columns(rows, columns_to_rank)
        totals = running_totals(values, ["column_name"], "value", {"n": F.count("*")})
        mean_rank = F.col("n_below") + (F.col("n") + 1) / 2
        is_hot = (F.col("n") >= HOT_KEY_SHARE * F.col("n_total")).alias("is_hot")
        ranks = checkpoint(
            totals.select("column_name", "value", mean_rank.alias("rank"), is_hot)
        )
        for name in columns_to_rank:
            column_ranks = ranks.filter(F.col("column_name") == name)
            hot_values = column_ranks.filter("is_hot").select(
                F.col("value").alias(name)
            )
            rank_lookup = column_ranks.select("value", "rank").toDF(
                name, f"{name}_rank"
            )
            rows = Lookup(rank_lookup, [name], hot_values).join(rows)

    def get_rank_column(name: str) -> Column:
        return F.col(name if name in binary else f"{name}_rank")

    pairs = [
        F.struct(
            F.lit(a).alias("variable_a"),
            F.lit(b).alias("variable_b"),
            F.count("*").alias("n"),
            correlation(F.col(a), F.col(b)).alias("pearson"),
            correlation(get_rank_column(a), get_rank_column(b)).alias("spearman"),
        )
        for a, b in combinations(sorted(columns), 2)
    ]
    return rows.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))
