"""Parquet tables written in numbered batches, used as sinks for upserts and streams.

Each batch is written to a new folder and is committed once its marker exists under `_committed`.
An interrupted write therefore leaves the table unchanged, replayed batches are skipped, and write
cost scales with batch size rather than table size. Nothing is overwritten or deleted. A table
supports one writer at a time and any number of readers.
"""

import threading
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pledgemill.operators.joins import fits_broadcast, join_on_keys
from pledgemill.operators.reshaping import empty_table
from pledgemill.sources import storage
from pledgemill.sources.scratch import generate_unique_name

MIN_BATCHES_TO_COMPACT = 16
MAX_LIVE_BATCHES = 512

# Lookups of up to this many ids read one Parquet page per id; larger ones scan the min-max range.
MAX_PUSHDOWN_IDS = 256
ROWS_PER_PAGE = 2000

_BATCH = "batch"
_SNAPSHOT = "snapshot"


class _TableSegment(NamedTuple):
    """A folder that holds one batch, or a snapshot of the whole table as of that batch."""

    number: int
    kind: str
    name: str


class BatchTable:
    """An append-only table, read as the union of its committed batches."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self.spark = spark
        self.folder = str(folder)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._known_parts: list[_TableSegment] | None = None
        self._lock = threading.Lock()

    def refresh(self) -> None:
        """Invalidate the cached segment list to pick up batches committed by another writer."""
        self._known_parts = None

    @property
    def last_batch(self) -> int:
        """The latest committed batch number, or -1 if nothing has been committed."""
        return max((part.number for part in self._parts), default=-1)

    def append(self, number: int, rows: DataFrame) -> bool:
        """Commit a batch if `number` exceeds `last_batch`. Return whether it was committed."""
        if number <= self.last_batch:
            return False
        self._commit(number, _BATCH, rows)
        return True

    def read_batch(self, number: int) -> DataFrame:
        """Read the rows of a single batch."""
        return self._scan(
            [p for p in self._parts if (p.number, p.kind) == (number, _BATCH)]
        )

    def read(self, through: int | None = None) -> DataFrame:
        """Read the table as of batch `through`, which defaults to the latest."""
        snapshot, batches = self._live_parts(through)
        return self._scan(snapshot + batches)

    @property
    def _parts(self) -> list[_TableSegment]:
        with self._lock:
            if self._known_parts is None:
                markers = storage.list_names(
                    self.spark, storage.join_path(self.folder, "_committed")
                )
                self._known_parts = [
                    _TableSegment(int(m.split("_")[0]), m.split("_")[1], m)
                    for m in markers
                ]
            return self._known_parts

    def _live_parts(
        self, through: int | None = None
    ) -> tuple[list[_TableSegment], list[_TableSegment]]:
        """Return the latest snapshot, if any, and the batches committed after it."""
        parts = [
            part for part in self._parts if through is None or part.number <= through
        ]
        snapshot = sorted(part for part in parts if part.kind == _SNAPSHOT)[-1:]
        snapshot_number = snapshot[0].number if snapshot else -1
        return snapshot, [part for part in parts if part.number > snapshot_number]

    def _commit(self, number: int, kind: str, rows: DataFrame) -> None:
        parts = self._parts
        name = generate_unique_name(f"{number:010d}_{kind}")
        typed_rows = rows.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema]
        )
        self._write(typed_rows, storage.join_path(self.folder, name))
        with self._lock:
            # Invalidate the cache first: the marker may exist in storage even if the write raises.
            self._known_parts = None
            storage.touch(
                self.spark, storage.join_path(self.folder, "_committed", name)
            )
            self._known_parts = [*parts, _TableSegment(number, kind, name)]

    def _write(self, rows: DataFrame, location: str) -> None:
        rows.write.parquet(location)

    def _scan(self, parts: Sequence[_TableSegment]) -> DataFrame:
        if not parts:
            return empty_table(self.spark, self.schema)
        return storage.read_parquet(self.spark, self.schema, *self._folders(parts))

    def _folders(self, parts: Sequence[_TableSegment]) -> list[str]:
        return [storage.join_path(self.folder, part.name) for part in parts]


class KeyedTable(BatchTable):
    """A merge-on-read table with one row per key.

    `merge` reduces its input to one row per key, for example by keeping the latest or by summing.
    It must be associative: merging in several steps must give the same result as merging once.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, folder, schema)
        self.keys = list(keys)
        self.merge = merge

    def replace(self, rows: DataFrame) -> None:
        """Replace the table's contents with `rows`, which must be unique by key."""
        self._commit(self.last_batch + 1, _SNAPSHOT, rows)

    def read(self, through: int | None = None) -> DataFrame:
        """Read the merged table, avoiding a snapshot shuffle if changed keys can be broadcast."""
        snapshot_parts, batch_parts = self._live_parts(through)
        snapshot = self._scan(snapshot_parts)
        changes = self._scan(batch_parts)
        if not batch_parts:
            return snapshot
        changed_keys = changes.select(*self.keys)
        if not snapshot_parts or not fits_broadcast(changed_keys):
            return self.merge(snapshot.unionByName(changes))
        matched_rows = join_on_keys(
            snapshot, F.broadcast(changed_keys), self.keys, "semi"
        )
        unchanged_rows = join_on_keys(
            snapshot, F.broadcast(changed_keys), self.keys, "anti"
        )
        return unchanged_rows.unionByName(self.merge(matched_rows.unionByName(changes)))

    def read_keys(self, wanted: DataFrame, through: int | None = None) -> DataFrame:
        """Read merged rows for the given keys, broadcasting small key sets to avoid a shuffle."""
        rows = super().read(through)
        keys = wanted.select(*self.keys)
        if self._parts:
            rows = self._narrowed(rows, keys)
            keys = F.broadcast(keys) if fits_broadcast(keys) else keys
        return self.merge(join_on_keys(rows, keys, self.keys, "semi"))

    def compact(self) -> None:
        """Write the merged table as a snapshot, so that readers can skip the batches before it."""
        if self._live_parts()[1]:
            self._commit(self.last_batch, _SNAPSHOT, self.read())

    def compact_if_due(self) -> None:
        """Compact when the batches reach the snapshot's size or are too many to list quickly."""
        snapshot, batches = self._live_parts()
        if batches and len(batches) % MIN_BATCHES_TO_COMPACT == 0:
            if len(batches) >= MAX_LIVE_BATCHES or self._size(batches) >= self._size(
                snapshot
            ):
                self.compact()

    def superseded_folders(self) -> list[str]:
        """List folders the current table no longer needs, for the owner's retention policy."""
        snapshot, batches = self._live_parts()
        return self._folders(sorted(set(self._parts) - {*snapshot, *batches}))

    def _narrowed(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        """Return candidate rows for a key lookup. Subclasses can override this to prune the scan."""
        return rows

    def _size(self, parts: Sequence[_TableSegment]) -> int:
        return sum(
            storage.size_in_bytes(self.spark, folder) for folder in self._folders(parts)
        )


class IdSortedTable(KeyedTable):
    """A keyed table sorted by its integer `id` on write for efficient lookups.

    Parquet stores min/max id statistics for every page. Lookups push an id predicate down to the
    scan, so the amount of data read scales with the number of ids rather than the table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, folder, schema, ["id"], merge)

    def _write(self, rows: DataFrame, location: str) -> None:
        writer = rows.orderBy("id").write
        writer.option("parquet.page.row.count.limit", ROWS_PER_PAGE).parquet(location)

    def _narrowed(self, rows: DataFrame, keys: DataFrame) -> DataFrame:
        n_ids, min_id, max_id = keys.agg(
            F.count("id"), F.min("id"), F.max("id")
        ).first()
        if n_ids > MAX_PUSHDOWN_IDS:
            predicates = [f"id BETWEEN {min_id}L AND {max_id}L"]
        else:
            predicates = [f"id = {row[0]}L" for row in keys.dropna().collect()]
        return rows.filter(" OR ".join(["id IS NULL", *predicates]))


def create_counter_table(
    spark: SparkSession, folder: str, keys: str, counters: Sequence[str]
) -> KeyedTable:
    """Create a table that sums batch increments by key. `keys` declares the key columns in DDL."""
    schema = StructType.fromDDL(
        ", ".join([keys, *[f"{name} bigint" for name in counters]])
    )
    key_names = [name for name in schema.names if name not in counters]

    def sum_counters(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*key_names).agg(
            *[F.sum(name).alias(name) for name in counters]
        )

    return KeyedTable(spark, folder, schema, key_names, sum_counters)
