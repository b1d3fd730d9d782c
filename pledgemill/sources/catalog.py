"""Parquet tables registered in the Spark catalog so that SQL can query them by name."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pledgemill.errors import MissingInputError, SettingsError
from pledgemill.sources import storage
from pledgemill.sources.scratch import create_scratch_folder, generate_unique_name
from pledgemill.sources.tables import table_location

_SLOTS = ("a", "b")
_COMMITS_DIR = "_switches"


def require_table(spark: SparkSession, table: str) -> DataFrame:
    """Return the table, or raise `MissingInputError` if it does not exist."""
    if not spark.catalog.tableExists(table):
        raise MissingInputError(
            f"Table not found: {table}. Store or publish the campaigns first."
        )
    return spark.table(table)


def ensure_namespace(
    spark: SparkSession, namespace: str, folder: str | None = None
) -> None:
    """Create a namespace if it does not exist. `folder` defaults to the session's warehouse."""
    statement = "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:namespace)"
    sql_args = {"namespace": namespace}
    if folder:
        statement += " LOCATION :folder"
        sql_args["folder"] = storage.qualify_path(spark, folder)
    spark.sql(statement, sql_args)


def create_scratch_namespace(spark: SparkSession) -> str:
    """Create a namespace for a trial run. Its files are kept until the application ends."""
    namespace = generate_unique_name("scratch")
    ensure_namespace(spark, namespace, create_scratch_folder(spark, "namespace"))
    return namespace


def replace_table(df: DataFrame, table: str, folder: str | None = None) -> None:
    """Create or replace a table, switching to the new data only after the write completes.

    Files are stored in `<table>.parquet` under `folder`, which defaults to the namespace location.
    Writes alternate between two slots: each load writes to the inactive slot and then points the
    table at it. A failed or interrupted write leaves the old data readable. Sessions without a
    persistent catalog can register the files with `register_table`.
    """
    spark = df.sparkSession
    table_root = _get_table_root(spark, table, folder)
    commits = storage.list_names(spark, storage.join_path(table_root, _COMMITS_DIR))
    if commits:
        _sync_catalog_location(spark, table, table_root)
    slot = _SLOTS[len(commits) % 2]
    df.write.mode("overwrite").parquet(storage.join_path(table_root, slot))
    storage.touch(
        spark,
        storage.join_path(table_root, _COMMITS_DIR, f"{len(commits):010d}_{slot}"),
    )
    _point(spark, table, table_root, df.schema)


def register_table(spark: SparkSession, table: str, folder: str) -> None:
    """Register a table written by `replace_table` in this session's catalog."""
    table_root = _get_table_root(spark, table, folder)
    if _get_active_slot(spark, table_root) is None:
        raise MissingInputError(
            f"Stored table not found: {table_root}. Store the campaigns first."
        )
    if not spark.catalog.tableExists(table):
        _point(spark, table, table_root)
    elif not _sync_catalog_location(spark, table, table_root):
        raise SettingsError(
            f"The name {table} is taken by another table than the one in {folder}."
        )


def sql_over_table(
    spark: SparkSession,
    table: str,
    sql: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL against a stored or published table.

    The query can reference the table as `IDENTIFIER(:table)` and each parameter as `:name`.
    Parameters are bound as values, so they need no escaping.
    """
    if any(name.lower() == "table" for name in parameters or {}):
        raise SettingsError(
            "The parameter :table names the table. Give yours another name."
        )
    require_table(spark, table)
    return spark.sql(sql, {**(parameters or {}), "table": table})


@contextmanager
def temporary_view(df: DataFrame) -> Iterator[str]:
    """Yield the name of a temporary view of `df`. DataFrames built on it stay valid after exit."""
    name = generate_unique_name("view")
    df.createTempView(name)
    try:
        yield name
    finally:
        df.sparkSession.catalog.dropTempView(name)


def get_table_folder(spark: SparkSession, table: str) -> str | None:
    """Return a table's storage location from the catalog, or None for a view."""
    return _get_catalog_location(spark, "TABLE", table)


def get_namespace_folder(spark: SparkSession, namespace: str) -> str | None:
    """Return a namespace's storage location from the catalog."""
    return _get_catalog_location(spark, "NAMESPACE", namespace)


def _get_table_root(spark: SparkSession, table: str, folder: str | None) -> str:
    """Return the folder that contains both slots of a table."""
    if not folder:
        namespace, _, table = table.lower().rpartition(".")
        folder = get_namespace_folder(
            spark, namespace or spark.catalog.currentDatabase()
        )
    return storage.qualify_path(spark, table_location(folder, table))


def _get_active_slot(spark: SparkSession, table_root: str) -> str | None:
    """Return the last committed slot's path, or the root itself for a plain Parquet folder."""
    if commits := storage.list_names(
        spark, storage.join_path(table_root, _COMMITS_DIR)
    ):
        return storage.join_path(table_root, commits[-1].rpartition("_")[2])
    return (
        table_root
        if storage.exists(spark, storage.join_path(table_root, "_SUCCESS"))
        else None
    )


def _belongs_to_table_root(location: str | None, table_root: str) -> bool:
    return location in (
        table_root,
        *[storage.join_path(table_root, slot) for slot in _SLOTS],
    )


def _sync_catalog_location(spark: SparkSession, table: str, table_root: str) -> bool:
    """Update a stale catalog location. Return False if the table is not registered at this root."""
    location = (
        get_table_folder(spark, table) if spark.catalog.tableExists(table) else None
    )
    if _belongs_to_table_root(location, table_root) and location != _get_active_slot(
        spark, table_root
    ):
        _point(spark, table, table_root)
    return _belongs_to_table_root(location, table_root)


def _point(
    spark: SparkSession, table: str, table_root: str, schema: StructType | None = None
) -> None:
    """Point the catalog entry at the active slot, atomically unless the schema or root changed."""
    active_slot = _get_active_slot(spark, table_root)
    schema = schema or spark.read.parquet(storage.literal_glob(active_slot)).schema
    sql_args = {"table": table, "files": active_slot}
    if spark.catalog.tableExists(table):
        schema_matches = (
            spark.table(table).schema.simpleString() == schema.simpleString()
        )
        if schema_matches and _belongs_to_table_root(
            get_table_folder(spark, table), table_root
        ):
            spark.sql("ALTER TABLE IDENTIFIER(:table) SET LOCATION :files", sql_args)
            spark.catalog.refreshTable(table)
            return
        spark.sql("DROP TABLE IDENTIFIER(:table)", sql_args)
    spark.catalog.createTable(table, active_slot, "parquet", schema)


def _get_catalog_location(
    spark: SparkSession, object_type: str, name: str
) -> str | None:
    details = spark.sql(
        f"DESCRIBE {object_type} EXTENDED IDENTIFIER(:name)", {"name": name}
    ).collect()
    return {row[0]: row[1] for row in details}.get("Location")
