"""Helpers for unpivoting and combining DataFrames, used by reports with one row per column."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pledgemill.functions.text import column


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build an expression that explodes each input row into `rows` of expressions or literals."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in row.items()])
        for row in rows
    ]
    return F.inline(F.array(*structs))


def constant_table(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of literals. Unlike `createDataFrame`, starts no Python worker."""
    return spark.range(1, numPartitions=1).select(explode_rows(rows))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_columns(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot `columns` into rows of `by`, `column_name` and `value`, dropping null values."""
    unpivot_expr = explode_rows(
        {"column_name": name, "value": column(name)} for name in columns
    )
    return df.select(*by, unpivot_expr).filter(F.col("value").isNotNull())
