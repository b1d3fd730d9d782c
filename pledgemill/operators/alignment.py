"""Align and union exports with different years and schemas into one raw table."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgemill.errors import MissingInputError
from pledgemill.functions.text import column
from pledgemill.operators.columns import coerce_id, with_canonical_names
from pledgemill.operators.reshaping import union_by_name

# Maps each USD column to the fallback column used when an export has no values for it.
DOLLAR_FALLBACK_COLUMNS = {"usd_goal_real": "goal", "usd_pledged_real": "usd_pledged"}


def tag_snapshot(export: DataFrame, year: int) -> DataFrame:
    """Add `snapshot_year` to record which export each row came from."""
    return export.withColumn("snapshot_year", F.lit(year).cast("bigint"))


def derivable_dollar_columns(columns: Collection[str]) -> list[str]:
    """Return the USD columns that can be backfilled from the given columns."""
    return [
        name
        for name, fallback in DOLLAR_FALLBACK_COLUMNS.items()
        if fallback in columns and "currency" in columns
    ]


def dollar_fallback(name: str) -> Column:
    """Return the fallback value for a USD column, or null if the row's currency is not USD."""
    return F.when(F.upper("currency") == "USD", F.col(DOLLAR_FALLBACK_COLUMNS[name]))


def backfill_dollars(export: DataFrame) -> DataFrame:
    """Backfill each missing or all-null USD column of a single export from its fallback column.

    A column with any non-null value is left unchanged: individual nulls are never filled. A stream
    cannot be checked for all-null columns, so only its missing columns are filled.
    """

    def has_values(name: str) -> bool:
        if name not in export.columns:
            return False
        return (
            export.isStreaming or not export.filter(F.col(name).isNotNull()).isEmpty()
        )

    empty_columns = [
        name
        for name in derivable_dollar_columns(export.columns)
        if not has_values(name)
    ]
    return export.withColumns({name: dollar_fallback(name) for name in empty_columns})


def as_raw_export(export: DataFrame, year: int) -> DataFrame:
    """Apply canonical names, parse `id`, cast other columns to string and add `snapshot_year`."""
    renamed = with_canonical_names(export)
    string_casts = {
        name: column(name).cast("string")
        for name, dtype in renamed.dtypes
        if dtype != "string" and (name, dtype) != ("id", "bigint")
    }
    return tag_snapshot(
        coerce_id(renamed.withColumns(string_casts) if string_casts else renamed), year
    )


def union_snapshots(exports: Mapping[int, DataFrame]) -> DataFrame:
    """Union all exports with their values unchanged. `exports` is keyed by year."""
    return union_by_name(_to_raw_exports(exports))


def align_exports(exports: Mapping[int, DataFrame]) -> DataFrame:
    """Like `union_snapshots`, but backfill each export's USD columns to prepare for cleaning."""
    return union_by_name(
        backfill_dollars(export) for export in _to_raw_exports(exports)
    )


def _to_raw_exports(exports: Mapping[int, DataFrame]) -> list[DataFrame]:
    if not exports:
        raise MissingInputError("At least one export is needed.")
    return [as_raw_export(exports[year], year) for year in sorted(exports)]
