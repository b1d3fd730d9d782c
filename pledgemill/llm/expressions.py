"""Column expressions shared by the corpus operators."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgemill.functions.text import unique_column_name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a column, replacing any existing column with the same name."""
    temp_col = unique_column_name("_fields", df)
    with_struct = df.withColumn(temp_col, struct)
    field_names = with_struct.schema[temp_col].dataType.names
    return with_struct.withColumns(
        {name: F.col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build one literal from a nested value, avoiding the JVM call per element that `lit` makes."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def deterministic_uniform(*columns: Column) -> Column:
    """A number strictly between 0 and 1 that looks random but is the same after every retry."""
    return (F.shiftrightunsigned(F.xxhash64(*columns), 12) + 0.5) / float(1 << 52)
