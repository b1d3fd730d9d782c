"""Clean aligned raw rows into typed campaign records.

The input comes from `align_exports` or `read_exports`. Unknown columns are passed through, and a
step is skipped if its column is missing.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pledgemill.functions.text import column, unique_column_name
from pledgemill.operators.columns import with_cleaned_types
from pledgemill.operators.scope import DEFAULT_SCOPE, Scope

# Spark's JSON serialisation truncates timestamps to milliseconds by default.
_MICROSECOND_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Control characters used as the delimiter and null sentinel when concatenating strings.
_SEPARATOR, _NULL_TEXT = "\x1f", "\x1e"


def drop_exact_duplicates(df: DataFrame, count_as: str | None = None) -> DataFrame:
    """Deduplicate rows, treating nulls as equal. `count_as` adds an occurrence count column.

    In a shuffle, each string column costs an offset, a length and padding, which outweigh a short
    value. The strings are therefore packed into one column for counting and unpacked afterwards.
    """
    if count_as is None:
        return df.distinct()
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    # Packing replaces the string columns with two columns, so it only helps with three or more.
    if len(string_columns) < 3:
        return df.groupBy(*[column(name) for name in df.columns]).agg(
            F.count("*").alias(count_as)
        )

    packed_col, fallback_col, count_col = (
        unique_column_name(name, df) for name in ("_joined", "_apart", "_copies")
    )
    values = [column(name) for name in string_columns]
    packed = F.concat_ws(
        _SEPARATOR, *[F.coalesce(value, F.lit(_NULL_TEXT)) for value in values]
    )
    can_pack = _can_round_trip_concat(values)
    counts = df.groupBy(
        *[column(name) for name in df.columns if name not in string_columns],
        F.when(can_pack, packed).alias(packed_col),
        F.when(~can_pack, F.array(*values)).alias(fallback_col),
    ).agg(F.count("*").alias(count_col))
    unpacked = {
        name: F.coalesce(
            F.nullif(F.col(packed_col)[i], F.lit(_NULL_TEXT)), F.col(fallback_col)[i]
        )
        for i, name in enumerate(string_columns)
    }
    return (
        counts.withColumn(packed_col, F.split(packed_col, _SEPARATOR))
        .withColumns(unpacked)
        .select(
            *[column(name) for name in df.columns], F.col(count_col).alias(count_as)
        )
    )


def _can_round_trip_concat(values: Sequence[Column]) -> Column:
    """Return whether concatenating and splitting is lossless. `split` rewrites invalid UTF-8."""
    content = F.concat_ws(" ", *values)
    return (
        F.is_valid_utf8(content)
        & ~content.contains(_SEPARATOR)
        & ~content.contains(_NULL_TEXT)
    )


def row_digest() -> Column:
    """Return a SHA-256 of the whole row, used to count duplicates without shuffling full rows."""
    return F.unhex(
        F.sha2(F.to_json(F.struct("*"), _MICROSECOND_TIMESTAMP_OPTIONS), 256)
    )


def fill_missing_pledged(df: DataFrame) -> DataFrame:
    """Fill null `usd_pledged_real` with 0. The publisher's own amount is left unchanged."""
    return (
        df.fillna({"usd_pledged_real": 0.0}) if "usd_pledged_real" in df.columns else df
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key in the given order. Null keys form one group.

    Spark applies the `row_number() = 1` limit both before and after the shuffle, so each input
    partition shuffles only one row per key, even for a hot key.
    """
    rank_col = unique_column_name("_place", df)
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) == 1).drop(rank_col)


def keep_latest_per_id(
    df: DataFrame, key: str = "id", version: str = "snapshot_year"
) -> DataFrame:
    """Keep each campaign's row from the latest export.

    Ties are broken by the remaining columns, ascending with nulls last, so the result does not
    depend on the order in which rows were read.
    """
    if key not in df.columns or version not in df.columns:
        return df
    tiebreakers = [
        column(name).asc_nulls_last()
        for name in df.columns
        if name not in (key, version)
    ]
    return first_per_key(df, [key], [F.desc(version), *tiebreakers])


def select_in_scope_rows(raw: DataFrame, scope: Scope = DEFAULT_SCOPE) -> DataFrame:
    """Return the in-scope rows with parsed types. Needs no shuffle, so it also runs on streams."""
    return fill_missing_pledged(with_cleaned_types(scope.filter(raw)))


def clean(
    raw: DataFrame, scope: Scope = DEFAULT_SCOPE, keep_history: bool = False
) -> DataFrame:
    """Return the latest in-scope row for each campaign, with parsed types.

    Rows are filtered before deduplication, so an older row is kept when the newer one is out of
    scope. With `keep_history`, or without an `id`, every distinct in-scope raw row is kept.
    Either way there is one shuffle: deduplicating by id also removes exact duplicates.
    """
    if keep_history or not {"id", "snapshot_year"} <= set(raw.columns):
        return fill_missing_pledged(
            with_cleaned_types(drop_exact_duplicates(scope.filter(raw)))
        )
    return keep_latest_per_id(select_in_scope_rows(raw, scope))
