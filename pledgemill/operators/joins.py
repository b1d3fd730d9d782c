"""Joins that handle skewed join keys.

All joins are null-safe, because a null category is treated as a regular group.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from pledgemill.functions.text import column, unique_column_name
from pledgemill.session import get_shuffle_partitions

BROADCAST_SETTING = "spark.pledgemill.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# Keys with at least this fraction of the rows are salted across all join tasks.
HOT_KEY_SHARE = 0.001


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform a null-safe join on shared key columns, keeping the left side's keys."""
    right_keys = {
        key: unique_column_name(f"_right_{i}", left, right)
        for i, key in enumerate(keys)
    }
    condition = [
        column(key).eqNullSafe(F.col(right_key))
        for key, right_key in right_keys.items()
    ]
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


@dataclass(frozen=True)
class Lookup:
    """A lookup table with one row per key, whose size check is cached across joins.

    A small table is broadcast to avoid a shuffle. Otherwise both sides are shuffled, with hot keys
    salted. Pass `hot_keys` if they are known, to save a scan of the input. The size check executes
    the table's query plan, so checkpoint the table first if it is expensive to compute.
    """

    table: DataFrame
    keys: Sequence[str]
    hot_keys: DataFrame | None = None

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join `df` to the lookup table. Supports left, inner, semi and anti joins."""
        if self._is_small:
            return join_on_keys(df, F.broadcast(self.table), self.keys, how)
        return _salted_join(df, self.table, self.keys, how, self.hot_keys)

    @cached_property
    def _is_small(self) -> bool:
        return fits_broadcast(self.table)


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table through a single-use `Lookup`."""
    return Lookup(lookup, keys).join(df, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Scan `df` and return whether its estimated size is within the broadcast threshold."""
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    row_bytes = F.lit(8 * (len(df.columns) + 1)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_bytes += F.coalesce(F.octet_length(column(field.name)), F.lit(0))
        elif field.dataType.typeName() in ("array", "map", "struct"):
            row_bytes += F.coalesce(
                F.octet_length(F.to_json(column(field.name))), F.lit(0)
            )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes


def _salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys: DataFrame | None,
) -> DataFrame:
    """Join with hot keys salted, replicating their lookup rows for every salt value.

    Hot key detection takes one pass with a fixed-size sketch and finds at most 1 / HOT_KEY_SHARE
    candidates. The salt is derived from the input partition ID, so it spreads even identical rows
    and is stable across task retries.
    """
    key_schema = df.select(*keys).union(lookup.select(*keys)).schema
    key_hash = F.xxhash64(*[F.col(key.name).cast(key.dataType) for key in key_schema])
    if hot_keys is None:
        hot_hashes = (
            df.select(key_hash.alias("key"))
            .freqItems(["key"], HOT_KEY_SHARE)
            .first()[0]
        )
    else:
        hot_hashes = [row[0] for row in hot_keys.select(key_hash).collect()]
    is_hot = key_hash.isin(hot_hashes)
    n_salts = get_shuffle_partitions(df.sparkSession)
    salt_col = unique_column_name("_salt", df, lookup)
    salted = df.withColumn(
        salt_col, F.when(is_hot, F.spark_partition_id() % n_salts).otherwise(0)
    )
    salts = F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    replicated_lookup = lookup.withColumn(salt_col, F.explode(salts)).hint("merge")
    return join_on_keys(salted, replicated_lookup, [*keys, salt_col], how).drop(
        salt_col
    )
