"""Discover, validate and load raw export files from a landing zone."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemill import schema
from pledgemill.errors import MalformedExportError, MissingInputError
from pledgemill.functions import csv_text
from pledgemill.functions.text import column, header_column_names
from pledgemill.operators.alignment import derivable_dollar_columns, dollar_fallback
from pledgemill.operators.columns import coerce_id, coerce_numerics
from pledgemill.operators.joins import lookup_join
from pledgemill.sources import storage
from pledgemill.sources.landing import ExportNaming, FolderLanding, Landing
from pledgemill.sources.scratch import checkpoint, stage

# Strings parsed as null in an export, whether quoted or not.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

COMMON_COLUMNS = (*schema.BASIC_COLUMNS, *schema.DOLLAR_COLUMNS)

# Exceeding this many distinct column names indicates that files were delivered without headers.
MAX_COLUMNS_SETTING = "spark.pledgemill.maxColumns"
DEFAULT_MAX_COLUMNS = 2000

# Internal column names contain a space, so they cannot collide with normalised header names.
_PATH_COLUMN = "source path"
_ERROR_COLUMN = "source problem"
_IS_RECORD_COLUMN = "source record"


@dataclass(frozen=True)
class LoadedExports:
    """Records loaded from all exports. `files` lists each export's `path` and `snapshot_year`."""

    files: DataFrame
    _records: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The cleaning input: raw strings with a numeric id, year and backfilled dollar columns."""
        return self._records.drop(_PATH_COLUMN)

    @property
    def raw_table(self) -> DataFrame:
        """The records to persist, with their source `path` and parsed dollar amounts."""
        records_with_path = self._records.withColumnRenamed(_PATH_COLUMN, "path")
        return coerce_numerics(records_with_path, schema.DOLLAR_COLUMNS)


def discover_exports(landing: Landing) -> DataFrame:
    """List export files with their year, encoding and size. Raise if none are found."""
    files = landing.exports().files
    if files.isEmpty():
        raise _no_exports_error(landing)
    year = landing.naming.snapshot_year.alias("snapshot_year")
    return files.select("path", year, "encoding", "n_bytes")


def map_headers(landing: Landing) -> DataFrame:
    """Map each header field of every CSV file to its column name and flag name collisions."""
    files = _with_column_names(landing.csv_files().files)
    name = F.get("names", F.col("position"))
    name_count = F.array_size(F.filter("names", lambda other: other == name))
    return (
        files.select(
            "path", "names", F.posexplode_outer("header").alias("position", "raw_name")
        )
        .select(
            "path",
            (F.col("position") + 1).alias("field_number"),
            "raw_name",
            name.alias("column_name"),
            F.translate(name, "-", "_").alias("sql_name"),
            (name_count > 1).alias("clashes"),
        )
        .filter(F.col("field_number").isNotNull())
    )


def validate_files(
    landing: Landing, required_columns: Sequence[str] = schema.BASIC_COLUMNS
) -> DataFrame:
    """Report each CSV file's field count mismatches, missing columns and whether it is loadable.

    Malformed files are reported without raising, so one bad file does not hide the others.
    """
    names = F.coalesce("names", F.array())
    missing_columns = F.array_join(
        F.array_except(F.lit(list(required_columns)), names), ","
    )
    chunks = _with_column_names(landing.csv_files().pieces).select(
        "path",
        F.array_size(names).alias("n_fields"),
        missing_columns.alias("missing_columns"),
        F.coalesce(~_has_duplicate_names(), F.lit(False)).alias("sound_header"),
        "records",
        "is_cut_off",
    )
    field_counts = chunks.withColumn("record", F.explode_outer("records")).withColumn(
        "width", F.array_size(csv_text.fields(F.col("record")))
    )
    file_stats = field_counts.groupBy(
        "path", "n_fields", "missing_columns", "sound_header"
    ).agg(
        F.count("width").alias("n_records"),
        F.count_if(F.col("width") < F.col("n_fields")).alias("short_records"),
        F.count_if(F.col("width") > F.col("n_fields")).alias("long_records"),
        F.bool_or("is_cut_off").alias("is_cut_off"),
    )
    is_loadable = (
        F.col("sound_header") & (F.col("long_records") == 0) & ~F.col("is_cut_off")
    )
    return file_stats.select(
        "path",
        "n_fields",
        "n_records",
        "short_records",
        "long_records",
        "missing_columns",
        is_loadable.alias("loadable"),
    )


def read_exports(
    landing: Landing, columns: Sequence[str] | None = COMMON_COLUMNS
) -> LoadedExports:
    """Read all exports into one table, using each file's own header and encoding.

    Columns missing from a file are filled with nulls. With `columns=None`, the result has the union
    of all export columns. Dollar columns are backfilled per file. Raises if there are no exports,
    or if any has duplicate column names, a record with too many fields or an unclosed quote.

    The CSV is parsed once and staged as Parquet, so validation reads only a few columns.
    """
    exports = landing.exports()
    if columns is None:
        columns = _collect_export_columns(exports.files, landing)
    year = landing.naming.snapshot_year
    records = stage(
        _parse_chunks(exports.pieces.withColumn("snapshot_year", year), columns),
        "exports",
    )

    backfill_columns = [
        name for name in derivable_dollar_columns(columns) if name in columns
    ]
    files = checkpoint(
        records.groupBy(_PATH_COLUMN, "snapshot_year").agg(
            F.min(_ERROR_COLUMN).alias(_ERROR_COLUMN),
            *[(F.count(name) == 0).alias(f"lacks {name}") for name in backfill_columns],
        )
    )
    _raise_on_invalid_exports(files, landing)

    if backfill_columns:
        backfill_flags = files.select(
            _PATH_COLUMN, *[f"lacks {name}" for name in backfill_columns]
        )
        records = lookup_join(records, backfill_flags, [_PATH_COLUMN]).withColumns(
            {
                name: F.when(F.col(f"lacks {name}"), dollar_fallback(name)).otherwise(
                    F.col(name)
                )
                for name in backfill_columns
            }
        )
    return LoadedExports(
        files.select(F.col(_PATH_COLUMN).alias("path"), "snapshot_year"),
        records.filter(F.col(_IS_RECORD_COLUMN)).select(
            _PATH_COLUMN, "snapshot_year", *map(column, columns)
        ),
    )


def read_snapshot_csv(
    spark: SparkSession, location: str, year: int, latin_1: bool = False
) -> DataFrame:
    """Read a single export file of any name with all its columns, ready for cleaning.

    The file is decoded as UTF-8, or as Latin-1 if it has invalid bytes or `latin_1` is set.
    """
    path = storage.qualify_path(spark, location)
    folder, _, name = path.rpartition("/")
    storage.require_path(spark, path, "Export", "Check its path.")
    naming = ExportNaming({name: year}, latin_1_years=[year] if latin_1 else [])
    return read_exports(
        FolderLanding(spark, folder, naming, only=[name]), columns=None
    ).rows


def _with_column_names(df: DataFrame) -> DataFrame:
    return df.withColumn("names", header_column_names(F.col("header")))


def _has_duplicate_names() -> Column:
    non_null_names = F.array_compact("names")
    return F.array_size(F.array_distinct(non_null_names)) < F.array_size(non_null_names)


def _parse_chunks(chunks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per record. Empty chunks emit a placeholder so their file is still tracked."""
    requested_columns = F.lit(list(columns)).cast("array<string>")
    field_indices = F.transform(
        requested_columns, lambda name: F.array_position("names", name).cast("int") - 1
    )
    indexed_chunks = _with_column_names(chunks).withColumns(
        {
            "places": field_indices,
            "clashes": _has_duplicate_names(),
            "n_fields": F.array_size("names"),
        }
    )
    fields = F.transform(
        csv_text.fields(F.col("record")),
        lambda text: F.when(~text.isin(*NULL_MARKERS), text),
    )
    has_extra_fields = F.array_size("fields") > F.col("n_fields")
    parse_error = (
        F.when(F.col("clashes"), "two header fields name the same column")
        .when(F.col("is_cut_off"), "a quoted field is never closed")
        .when(has_extra_fields, "a record has more fields than the header")
    )
    records = indexed_chunks.withColumn(
        "record", F.explode_outer("records")
    ).withColumn("fields", fields)
    return coerce_id(
        records.select(
            F.col("path").alias(_PATH_COLUMN),
            parse_error.alias(_ERROR_COLUMN),
            F.col("record").isNotNull().alias(_IS_RECORD_COLUMN),
            "snapshot_year",
            *[
                F.get("fields", F.get("places", i)).alias(name)
                for i, name in enumerate(columns)
            ],
        )
    )


def _collect_export_columns(files: DataFrame, landing: Landing) -> list[str]:
    """Return all export column names in first-seen order, plus any derivable dollar columns."""
    limit = int(
        files.sparkSession.conf.get(MAX_COLUMNS_SETTING, str(DEFAULT_MAX_COLUMNS))
    )
    first_seen = F.struct(landing.naming.snapshot_year, "path", "position")
    column_rows = (
        _with_column_names(files)
        .select("path", F.posexplode_outer("names").alias("position", "name"))
        .filter(F.col("name") != "snapshot_year")
        .groupBy("name")
        .agg(F.min(first_seen).alias("first_seen"))
        .orderBy("first_seen")
        .take(limit + 1)
    )
    if len(column_rows) > limit:
        raise MalformedExportError(
            f"The exports in {landing.location} name more than {limit} different columns. "
            f"If no file lacks its header, raise {MAX_COLUMNS_SETTING}."
        )
    names = [row["name"] for row in column_rows]
    return names + [
        name for name in derivable_dollar_columns(names) if name not in names
    ]


def _raise_on_invalid_exports(files: DataFrame, landing: Landing) -> None:
    error_message = F.concat(_PATH_COLUMN, F.lit(": "), _ERROR_COLUMN)
    n_files, n_invalid, first_error = files.agg(
        F.count("*"), F.count(_ERROR_COLUMN), F.min(error_message)
    ).first()
    if n_files == 0:
        raise _no_exports_error(landing)
    if n_invalid:
        raise MalformedExportError(
            f"{n_invalid} of {n_files} exports cannot be loaded. {first_error}."
        )


def _no_exports_error(landing: Landing) -> MissingInputError:
    names = " or ".join(landing.naming.years)
    return MissingInputError(f"No export named {names} found in {landing.location}.")
