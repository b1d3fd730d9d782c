"""Exact data profiling. Each profile processes all columns at once and has one row per column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType, TimestampNTZType

from pledgemill.functions.text import column
from pledgemill.functions.times import epoch_seconds, from_epoch_seconds
from pledgemill.operators.ranking import exact_quantiles
from pledgemill.operators.reshaping import (
    unpivot_columns,
    constant_table,
    union_by_name,
)
from pledgemill.schema import COLUMN_DESCRIPTIONS

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# Fallback for columns that have no description.
DEFAULT_DESCRIPTION = "See dataset documentation."

# Maps each column name to its named aggregate expressions.
ColumnAggregates = Mapping[str, Mapping[str, Column]]


def columns_of_type(df: DataFrame, data_type: type[DataType]) -> list[str]:
    """Return the names of the columns with the given data type."""
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def aggregates_to_array(figures: ColumnAggregates) -> Column:
    """Combine per-column aggregates into a single array expression with one struct per column."""
    structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            *[agg.alias(stat) for stat, agg in aggs.items()],
        )
        for name, aggs in figures.items()
    ]
    return F.array(*structs)


def aggregate_per_column(df: DataFrame, figures: ColumnAggregates) -> DataFrame:
    """Compute named aggregates for many columns in a single pass, returning one row per column."""
    return df.agg(aggregates_to_array(figures).alias("rows")).select(F.inline("rows"))


def table_info_aggregates(df: DataFrame) -> ColumnAggregates:
    """Build the aggregate expressions for `table_info`."""
    return {
        name: {
            "ordinal": F.lit(ordinal),
            "dtype": F.lit(dtype),
            "non_null": F.count(column(name)),
            "missing": F.count("*") - F.count(column(name)),
            "n_rows": F.count("*"),
            "n_columns": F.lit(len(df.columns)),
        }
        for ordinal, (name, dtype) in enumerate(df.dtypes, start=1)
    }


def table_info(df: DataFrame) -> DataFrame:
    """Return each column's ordinal, data type, non-null and null counts, plus the table's shape."""
    return aggregate_per_column(df, table_info_aggregates(df))


def null_counts(df: DataFrame) -> DataFrame:
    """Count the nulls in each column, including columns that have none."""
    return aggregate_per_column(
        df, {c: {"missing": F.count_if(column(c).isNull())} for c in df.columns}
    )


def with_missing_rank(counts: DataFrame) -> DataFrame:
    """Add a 1-based `missing_rank` for columns that contain nulls, by descending null count.

    `counts` has one row per column.
    """
    rank = F.row_number().over(Window.orderBy(F.desc("missing"), "column_name"))
    return counts.withColumn("missing_rank", F.when(F.col("missing") > 0, rank))


def missing_columns_ranked(df: DataFrame) -> DataFrame:
    """Return only the columns that contain nulls, ranked by descending null count."""
    return with_missing_rank(null_counts(df).filter(F.col("missing") > 0))


def data_dictionary(df: DataFrame, descriptions: DataFrame | None = None) -> DataFrame:
    """Return each column's ordinal, data type, non-null count and description."""
    return describe_columns(table_info(df), descriptions)


def describe_columns(
    info: DataFrame, descriptions: DataFrame | None = None
) -> DataFrame:
    """Build a data dictionary from the output of `table_info`.

    `descriptions` has one `description` per lowercase `column_name`, and defaults to
    `COLUMN_DESCRIPTIONS`.
    """
    if descriptions is None:
        defaults = [
            {"column_name": c, "description": text}
            for c, text in COLUMN_DESCRIPTIONS.items()
        ]
        descriptions = constant_table(info.sparkSession, defaults)
    lookup = descriptions.select(F.col("column_name").alias("noted"), "description")
    return (
        info.join(lookup, F.lower("column_name") == F.col("noted"), "left")
        .select("column_name", "ordinal", "dtype", "non_null", "description")
        .fillna({"description": DEFAULT_DESCRIPTION})
    )


def preview_rows(df: DataFrame, n: int = 5, key: str = "id") -> DataFrame:
    """Return the first `n` rows ordered by `key`, so the preview is independent of file layout."""
    return df.orderBy(F.asc_nulls_last(key)).limit(n)


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Compute the count, mean, sample stddev, min, max and exact quartiles of numeric columns."""
    columns = _resolve_columns(df, columns, NumericType)
    quartiles = column_quantiles(df, columns, QUARTILES)
    return numeric_summary(
        aggregate_per_column(df, numeric_aggregates(columns)), quartiles
    )


def describe_timestamps(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute the count, mean, min, max and exact quartiles of timestamp columns.

    Computed timestamps are rounded down to the second.
    """
    columns = _resolve_columns(df, columns, TimestampNTZType)
    quartiles = column_quantiles(df, columns, QUARTILES)
    return time_summary(
        aggregate_per_column(df, timestamp_aggregates(columns)), quartiles
    )


def column_quantiles(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute `exact_quantiles` for numeric and timestamp columns together.

    Timestamp quantiles are returned as epoch microseconds.
    """
    timestamp_cols = columns_of_type(df, TimestampNTZType)

    def to_double(name: str) -> Column:
        value = (
            epoch_seconds(column(name)) * 1_000_000
            if name in timestamp_cols
            else column(name)
        )
        return value.cast("double").alias(name)

    return exact_quantiles(
        df.select(*map(to_double, columns)), columns, quantiles
    ).drop("n")


def numeric_aggregates(columns: Sequence[str]) -> ColumnAggregates:
    """Build the aggregate expressions for `describe_numeric`."""
    agg_fns = {
        "n": F.count,
        "mean": F.avg,
        "std": F.stddev,
        "min_value": F.min,
        "max_value": F.max,
    }
    return {
        name: {
            stat: agg_fn(column(name).cast("double"))
            for stat, agg_fn in agg_fns.items()
        }
        for name in columns
    }


def timestamp_aggregates(columns: Sequence[str]) -> ColumnAggregates:
    """Build the aggregate expressions for `describe_timestamps`.

    Uses decimal arithmetic because summing timestamps overflows 64 bits after a few thousand rows.
    """

    def build_aggregates(ts: Column) -> dict[str, Column]:
        total = F.floor(F.sum(epoch_seconds(ts).cast("decimal(28, 6)")))
        n = F.count(ts)
        mean = F.when(n > 0, (total - F.pmod(total, n)) / n)
        return {
            "n": n,
            "mean_time": from_epoch_seconds(mean),
            "min_time": F.min(ts),
            "max_time": F.max(ts),
        }

    return {name: build_aggregates(column(name)) for name in columns}


def numeric_summary(figures: DataFrame, quantiles: DataFrame) -> DataFrame:
    """Join numeric aggregates with `column_quantiles` to build the `describe_numeric` output."""
    return figures.join(quantiles, "column_name", "left").select(
        "column_name", "n", "mean", "std", "min_value", *QUARTILES, "max_value"
    )


def time_summary(figures: DataFrame, quantiles: DataFrame) -> DataFrame:
    """Join timestamp aggregates with `column_quantiles` to build `describe_timestamps` output."""
    quartiles = [
        from_epoch_seconds(F.floor(name).cast("decimal(20, 0)") / 1_000_000).alias(name)
        for name in QUARTILES
    ]
    return figures.join(quantiles, "column_name", "left").select(
        "column_name", "n", "mean_time", "min_time", *quartiles, "max_time"
    )


def describe_categorical(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Compute the count, distinct count and mode of string columns.

    Ties for the mode are broken by taking the smallest value.
    """
    columns = _resolve_columns(df, columns, StringType)
    counts = unpivot_columns(df, columns).groupBy("column_name", "value").count()
    all_columns = constant_table(
        df.sparkSession, [{"column_name": name} for name in columns]
    )
    mode_sort_key = F.when(F.col("count") > 0, F.struct(-F.col("count"), "value"))
    return (
        union_by_name([counts, all_columns])
        .groupBy("column_name")
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("n"),
            F.count("value").alias("n_unique"),
            F.min_by("value", mode_sort_key).alias("top_value"),
            F.max("count").alias("top_count"),
        )
    )


def _resolve_columns(
    df: DataFrame, columns: Sequence[str] | None, data_type: type[DataType]
) -> Sequence[str]:
    columns = columns or columns_of_type(df, data_type)
    if not columns:
        raise ValueError(
            f"The table has no column of {data_type.__name__} to describe."
        )
    return columns
