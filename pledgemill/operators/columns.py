"""Normalise column names and types across tables with different schemas.

All conversions skip columns that are missing from the input.
"""

import re
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from pledgemill import schema
from pledgemill.errors import MalformedExportError
from pledgemill.functions.display import dollar_text, percent_text
from pledgemill.functions.parsing import parse_id, parse_number, parse_time
from pledgemill.functions.text import column, normalize_label
from pledgemill.functions.times import time_text

# Names that spreadsheet tools and Spark's CSV reader generate for a column with a blank header.
_PLACEHOLDER_NAME_PATTERN = re.compile(r"|unnamed.*|_c\d+", re.DOTALL)


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase all column names, and replace spaces with underscores."""
    return _rename_columns(df, [_normalize_name(name) for name in df.columns])


def drop_unnamed_columns(df: DataFrame) -> DataFrame:
    """Drop the columns that had a blank header."""
    return df.drop(
        *[
            name
            for name in df.columns
            if _PLACEHOLDER_NAME_PATTERN.fullmatch(_normalize_name(name))
        ]
    )


def harmonize_id(df: DataFrame) -> DataFrame:
    """Rename `id_` to `id` unless an `id` column already exists."""
    return df if "id" in df.columns else df.withColumnRenamed("id_", "id")


def with_canonical_names(df: DataFrame) -> DataFrame:
    """Apply the CSV header normalisation rules to an export that is already a DataFrame."""
    return harmonize_id(normalize_column_names(drop_unnamed_columns(df)))


def sql_name(name: str) -> str:
    """Replace spaces and hyphens in a name with underscores, preserving case."""
    return re.sub("[ -]", "_", name)


def sanitize_identifiers(df: DataFrame) -> DataFrame:
    """Rename the columns so that SQL can use them without quoting spaces and hyphens."""
    return _rename_columns(df, [sql_name(name) for name in df.columns])


def coerce_id(df: DataFrame) -> DataFrame:
    """Parse `id` if it is a string column. Non-integer values become null."""
    return _convert_columns(df, _get_string_columns(df, ["id"]), parse_id)


def coerce_timestamps(
    df: DataFrame, columns: Sequence[str] = schema.TIME_COLUMNS
) -> DataFrame:
    """Parse date and timestamp strings, which may share a column. Other values become null."""
    return _convert_columns(df, _get_string_columns(df, columns), parse_time)


def coerce_numerics(
    df: DataFrame, columns: Sequence[str] = schema.AMOUNT_COLUMNS
) -> DataFrame:
    """Parse numeric strings. Anything but a finite decimal becomes null."""
    return _convert_columns(df, _get_string_columns(df, columns), parse_number)


def with_cleaned_types(df: DataFrame) -> DataFrame:
    """Parse ids, timestamps and amounts, and order the columns to match the cleaned schema."""
    typed = coerce_numerics(coerce_timestamps(coerce_id(df)))
    return typed.select(*[column(name) for name in schema.order_columns(df.columns)])


def normalize_state(df: DataFrame) -> DataFrame:
    """Trim surrounding whitespace from `state` and lowercase it."""
    return _convert_columns(df, ["state"], normalize_label)


def timestamps_to_text(
    df: DataFrame, columns: Sequence[str] = schema.TIME_COLUMNS
) -> DataFrame:
    """Format timestamps as `yyyy-MM-dd HH:mm:ss`, for consumers without a timezone-naive type."""
    return _convert_columns(coerce_timestamps(df, columns), columns, time_text)


def format_report_values(
    df: DataFrame,
    percent_columns: Sequence[str] = (),
    dollar_columns: Sequence[str] = (),
) -> DataFrame:
    """Format ratios as percentages with two decimals, and amounts as whole dollars."""
    return _convert_columns(
        _convert_columns(df, percent_columns, percent_text), dollar_columns, dollar_text
    )


def _normalize_name(name: str) -> str:
    return name.strip().lower().replace(" ", "_")


def _rename_columns(df: DataFrame, names: list[str]) -> DataFrame:
    duplicates = [
        name for name, n in Counter(name.lower() for name in names).items() if n > 1
    ]
    if duplicates:
        raise MalformedExportError(
            f"Several columns would be named {', '.join(duplicates)}."
        )
    return df if names == df.columns else df.toDF(*names)


def _get_string_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    return [name for name, dtype in df.dtypes if name in columns and dtype == "string"]


def _convert_columns(
    df: DataFrame, columns: Sequence[str], convert: Callable[[Column], Column]
) -> DataFrame:
    conversions = {
        name: convert(column(name)) for name in columns if name in df.columns
    }
    return df.withColumns(conversions) if conversions else df
