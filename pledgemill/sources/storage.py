"""File utilities for any file system that Spark can read: local, HDFS or an object store."""

import json
import re
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pledgemill.errors import MissingInputError

_WILDCARD = r"[\\*?\[\]{}]"


def join_path(folder: str, *parts: str) -> str:
    """Join path segments onto a folder path."""
    return "/".join([str(folder).rstrip("/"), *parts])


def literal_glob(location: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(_WILDCARD, r"\\\g<0>", str(location))


def read_parquet(
    spark: SparkSession, schema: StructType | str, *locations: str
) -> DataFrame:
    """Read Parquet files or folders with an explicit schema, avoiding a schema inference job."""
    return spark.read.schema(schema).parquet(*map(literal_glob, locations))


def read_lines(files: DataFrame) -> DataFrame | None:
    """Read LF-delimited lines from the files in the `location` column, or return None if empty.

    The paths are passed to Spark's reader within the JVM, without being collected into Python.
    """
    spark = files.sparkSession
    patterns_df = files.select(F.regexp_replace("location", _WILDCARD, r"\\$0"))
    patterns_ds = getattr(patterns_df._jdf, "as")(
        spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    paths = patterns_ds.collect()
    reader = spark._jsparkSession.read().option("lineSep", "\n")
    return DataFrame(reader.text(paths), spark) if len(paths) else None


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    """Return whether the path exists and is a folder."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isDirectory()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, path = _get_fs_and_path(spark, location)
    fs.mkdirs(path)


def require_path(spark: SparkSession, location: str, what: str, remedy: str) -> None:
    """Raise `MissingInputError`, naming the input and how to get it, if the path is missing."""
    if not exists(spark, location):
        raise MissingInputError(f"{what} not found: {location}. {remedy}")


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def absolute_path(spark: SparkSession, location: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toUri().getPath()


def is_mounted_folder(spark: SparkSession, location: str) -> bool:
    """Return whether the path is a folder accessible without Hadoop at its `absolute_path`."""
    return _get_fs_and_path(spark, location)[0].getScheme() == "file" and is_folder(
        spark, location
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, path = _get_fs_and_path(spark, folder)
    if not fs.exists(path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(path))


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively, returning a `path` column relative to the folder.

    Unlike Spark's file sources, this includes empty files and names starting with `_` or `.`.
    The DataFrame is built within the JVM, without collecting the paths into Python.
    """
    fs, root = _get_fs_and_path(spark, qualify_path(spark, folder))
    apache = spark._jvm.org.apache
    utils = spark._jvm.org.apache.commons.collections4
    file_iterator = fs.listFiles(root, True)
    listing = apache.hadoop.util.functional.RemoteIterators.toList(file_iterator)
    statuses = spark.sparkContext._gateway.new_array(
        apache.hadoop.fs.FileStatus, len(listing)
    )
    spark._jvm.System.arraycopy(listing.toArray(), 0, statuses, 0, len(listing))
    paths = utils.IteratorUtils.getIterator(
        apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    names = utils.CollectionUtils.collect(
        paths, utils.TransformerUtils.stringValueTransformer()
    )
    jdf = spark._jsparkSession.createDataset(
        names, apache.spark.sql.Encoders.STRING()
    ).toDF()
    relative_path = F.substr("value", F.lit(len(root.toString().rstrip("/")) + 2))
    return DataFrame(jdf, spark).select(relative_path.alias("path"))


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


class TemporaryFolder:
    """A new folder that is deleted by `discard` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, name: str):
        self._file_system, self._path = _get_fs_and_path(spark, join_path(parent, name))
        if self._file_system.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)
        self.location = self._file_system.makeQualified(self._path).toString()

    def discard(self) -> None:
        """Delete the folder and its contents."""
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty file. It appears atomically, so it can serve as a completion marker."""
    fs, path = _get_fs_and_path(spark, location)
    fs.create(path, True).close()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write bytes to a single small file, overwriting it if it exists."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, location: str, document: dict[str, Any]) -> None:
    """Write a small document as a single indented UTF-8 JSON file."""
    text = json.dumps(document, indent=2, ensure_ascii=False) + "\n"
    write_bytes(spark, location, text.encode("utf-8"))


def read_json(spark: SparkSession, location: str) -> dict[str, Any]:
    """Read a JSON document written by `write_json`."""
    fs, path = _get_fs_and_path(spark, location)
    stream = fs.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(str(location))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
