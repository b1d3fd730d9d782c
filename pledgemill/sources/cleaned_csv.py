"""Read and write the cleaned CSV, the interchange format for jobs and external tools.

The output is a folder of part files, each with a header. Round trips are lossless, except that
CSV cannot distinguish empty strings from nulls.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from pledgemill import schema
from pledgemill.errors import MalformedCsvError, MissingInputError
from pledgemill.functions.text import column
from pledgemill.sources import storage

CLEANED_CSV = "campaigns_cleaned.csv"

# Multiline CSV files are not splittable (one task reads each), so cap the size of each part file.
ROWS_PER_PART = 1_000_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # Defaults to the NUL character, which the reader would then strip from strings.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_cleaned_csv(campaigns: DataFrame, folder: str) -> str:
    """Write or overwrite the cleaned CSV under `folder` and return its location."""
    return write_csv(campaigns, folder, CLEANED_CSV)


def write_csv(df: DataFrame, folder: str, name: str) -> str:
    """Write a flat DataFrame to `name` under `folder`, using the cleaned CSV dialect."""
    location = storage.join_path(folder, name)
    string_df = df.select(*[column(c).cast("string").alias(c) for c in df.columns])
    writer = string_df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_PART)
    writer.mode("overwrite").csv(location)
    return location


def read_csv(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table written by `write_csv`, with all columns as strings."""
    reader = spark.read.options(**_CSV_OPTIONS, multiLine=True)
    return reader.csv(storage.literal_glob(storage.join_path(folder, name)))


def read_cleaned_csv(spark: SparkSession, location: str) -> DataFrame:
    """Read a cleaned CSV, resolving column types by name and failing on type mismatches.

    The line separator (LF or CRLF) is detected from the header. Quoted line breaks are preserved.
    """
    storage.require_path(spark, location, "Cleaned CSV", "Run the cleaning job first.")
    path_glob = storage.literal_glob(location)
    is_being_written = storage.exists(spark, storage.join_path(location, "_temporary"))
    header = (
        None if is_being_written else spark.read.text(path_glob, lineSep="\n").first()
    )
    if header is None:
        raise MissingInputError(
            f"Cleaned CSV is unfinished: {location}. Rerun the cleaning job."
        )
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    if header[0].endswith("\r"):
        options["lineSep"] = "\r\n"
    names = spark.read.options(**options).csv(path_glob).columns
    csv_schema = StructType(
        [StructField(name, schema.get_cleaned_type(name)) for name in names]
    )
    return spark.read.options(**options).schema(csv_schema).csv(path_glob)


@contextmanager
def open_cleaned_csv(spark: SparkSession, location: str) -> Iterator[DataFrame]:
    """Yield the cleaned CSV, re-raising parse errors inside the block as `MalformedCsvError`."""
    try:
        yield read_cleaned_csv(spark, location)
    except (Py4JJavaError, PySparkException) as error:
        cause = re.search(
            r"Malformed records.{0,300}|CSV header does not conform", str(error)
        )
        if cause is None:
            raise
        raise MalformedCsvError(
            f"Cleaned CSV cannot be read: {location}. {cause[0]}"
        ) from error
