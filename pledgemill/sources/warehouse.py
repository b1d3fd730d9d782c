"""A catalog table with atomic, idempotent appends."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pledgemill.errors import SettingsError
from pledgemill.functions.text import quote_identifier
from pledgemill.sources import catalog, storage
from pledgemill.sources.scratch import generate_unique_name

# Partition column identifying the load that wrote each row.
LOAD_COLUMN = "load_id"

_COLUMNS_JSON = "_columns.json"
_LOAD_MARKERS_DIR = "_loads"


class WarehouseTable:
    """The table `name` in a namespace located in `namespace_folder` or the session's warehouse.

    Each load is written first and then registered as one partition in a single catalog operation,
    so readers never see a partial load. The table's folder also stores its schema and a commit
    marker per load, so the table can be recovered if its catalog entry is lost.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        name: str,
        namespace_folder: str | None = None,
    ):
        if not namespace or not name:
            raise SettingsError("Name the namespace and the table to publish to.")
        self.spark = spark
        self.full_name = f"{namespace}.{name}"
        self._namespace = namespace
        self._name = name
        self._namespace_folder = namespace_folder

    def read(self, load_id: str | None = None) -> DataFrame:
        """Read all loads, or only `load_id`, without the partition column."""
        df = catalog.require_table(self.spark, self.full_name)
        if load_id is not None:
            df = df.filter(F.col(LOAD_COLUMN) == load_id)
        return df.drop(LOAD_COLUMN)

    def reopen(self) -> bool:
        """Re-register the table if it is missing from the catalog. Return whether it exists."""
        if self.spark.catalog.tableExists(self.full_name):
            return True
        committed_loads = self._receipts()
        if committed_loads:
            self._create(
                storage.read_json(
                    self.spark, storage.join_path(self._folder(), _COLUMNS_JSON)
                )
            )
        for load_id, location in committed_loads.items():
            self._register(load_id, location)
        return bool(committed_loads)

    def has_load(self, load_id: str) -> bool:
        """Return whether the load is registered as a partition and visible to readers."""
        statement = (
            f"SHOW PARTITIONS IDENTIFIER(:table) PARTITION ({LOAD_COLUMN} = :load)"
        )
        return self.reopen() and not self._sql(statement, load=load_id).isEmpty()

    def append(self, df: DataFrame, load_id: str) -> bool:
        """Append a load, creating the table if needed. Return whether the load was new."""
        if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", load_id):
            raise SettingsError(
                f"A load id has only letters, digits and . _ -, not {load_id!r}."
            )
        if not self.reopen():
            columns = dict(df.dtypes)
            storage.write_json(
                self.spark, storage.join_path(self._folder(), _COLUMNS_JSON), columns
            )
            self._create(columns)
        required = {*df.dtypes, (LOAD_COLUMN, "string")}
        if missing := sorted(required - set(self.spark.table(self.full_name).dtypes)):
            raise SettingsError(
                f"Table {self.full_name} has no place for the columns {missing}."
            )
        if self.has_load(load_id):
            return False
        self._register(
            load_id, self._receipts().get(load_id) or self._write(df, load_id)
        )
        return True

    def _write(self, df: DataFrame, load_id: str) -> str:
        folder = self._folder()
        load_dir = generate_unique_name("load")
        df.write.parquet(storage.join_path(folder, load_dir))
        storage.touch(
            self.spark,
            storage.join_path(folder, _LOAD_MARKERS_DIR, f"{load_id}@{load_dir}"),
        )
        return storage.join_path(folder, load_dir)

    def _receipts(self) -> dict[str, str]:
        """Return the data location of each load with a commit marker, keyed by load id."""
        folder = self._folder()
        markers = storage.list_names(
            self.spark, storage.join_path(folder, _LOAD_MARKERS_DIR)
        )
        return {
            m.split("@")[0]: storage.join_path(folder, m.split("@")[1]) for m in markers
        }

    def _folder(self) -> str:
        if self.spark.catalog.tableExists(self.full_name):
            return catalog.get_table_folder(self.spark, self.full_name)
        catalog.ensure_namespace(self.spark, self._namespace, self._namespace_folder)
        return storage.join_path(
            catalog.get_namespace_folder(self.spark, self._namespace), self._name
        )

    def _create(self, columns: dict[str, str]) -> None:
        ddl = ", ".join(
            f"{quote_identifier(name)} {dtype}" for name, dtype in columns.items()
        )
        self._sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({ddl}, {LOAD_COLUMN} string) "
            f"USING parquet PARTITIONED BY ({LOAD_COLUMN}) LOCATION :folder",
            folder=self._folder(),
        )

    def _register(self, load_id: str, location: str) -> None:
        self._sql(
            f"ALTER TABLE IDENTIFIER(:table) ADD IF NOT EXISTS PARTITION ({LOAD_COLUMN} = :load) "
            "LOCATION :files",
            load=load_id,
            files=location,
        )

    def _sql(self, statement: str, **params: str) -> DataFrame:
        return self.spark.sql(statement, {"table": self.full_name, **params})
