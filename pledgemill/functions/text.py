"""Helpers for labels and column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote_identifier(name: str) -> str:
    """Quote a name as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name. Use this for names read from a file header."""
    return F.col(quote_identifier(name))


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name not used by any of the DataFrames (case-insensitive)."""
    existing_names = {col_name.lower() for df in dfs for col_name in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def normalize_label(text: Column) -> Column:
    """Lowercase and strip surrounding whitespace. Unlike `trim`, this handles tabs and newlines."""
    return F.lower(F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", ""))


def header_column_names(header: Column) -> Column:
    """Normalize an array of header fields into column names, with null for unnamed fields.

    Names are stripped and lowercased, and spaces become underscores. Blank names and spreadsheet
    placeholders such as `Unnamed: 0` become null. `id_` is renamed to `id` unless the header
    already has an `id`.
    """
    normalized = F.transform(
        header, lambda field: F.translate(normalize_label(field), " ", "_")
    )
    is_id_missing = ~F.array_contains(normalized, "id")
    return F.transform(
        normalized,
        lambda name: F.when((name == "id_") & is_id_missing, "id").when(
            (name != "") & ~name.startswith("unnamed"), name
        ),
    )
