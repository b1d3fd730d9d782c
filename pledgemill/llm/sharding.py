"""Range-partition a table into balanced shards, using splitters from a size-weighted sample.

Records are ordered by a key and a tie-breaker. Sample quantiles split that order into many more
ranges than there are shards. Exact range sizes are then computed, oversized ranges are resampled
and split again, and consecutive ranges are merged into shards. Only built-in expressions run on
the executors, and each task sorts only its own ranges.
"""

from collections import Counter
from collections.abc import Sequence
from itertools import groupby

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from pledgemill.functions.text import unique_column_name
from pledgemill.llm.expressions import nested_literal, deterministic_uniform
from pledgemill.sources.scratch import short_lived_scratch, stage

RANGES_PER_SHARD = 128
SAMPLES_PER_RANGE = 24
# Large shards get more ranges to keep each near RANGE_BYTES, up to MAX_EXTRA_RANGES in total.
RANGE_BYTES = 1 << 30
MAX_EXTRA_RANGES = 1 << 16
# A range is oversized if, excluding its largest record, it exceeds the target size by this factor.
MAX_RANGE_SIZE_FACTOR = 2

SortKey = tuple[int, int]
_MIN_TIEBREAKER = -(1 << 63)


def shard_documents(docs: DataFrame, n_shards: int) -> DataFrame:
    """Add `size`, the UTF-8 byte length of `text` plus 1, and apply `assign_shards` to a corpus.

    The key is a hash of the text, so sources are spread evenly across shards. Identical texts
    share a shard unless their total size exceeds a range. Null text is treated as empty.
    """
    text = F.coalesce("text", F.lit(""))
    docs_with_size = docs.withColumn("size", F.octet_length(text).cast("bigint") + 1)
    return assign_shards(
        docs_with_size, n_shards, F.col("size"), F.xxhash64(text), F.xxhash64("doc_id")
    )


def assign_shards(
    df: DataFrame,
    n_shards: int,
    size: Column,
    key: Column,
    tie: Column,
    ranges_per_shard: int = RANGES_PER_SHARD,
) -> DataFrame:
    """Add a zero-based `shard` id and `slot`, a contiguous zero-based row index within the shard.

    `size`, `key` and `tie` are integer columns. Shards and slots are ordered by (key, tie), and a
    shard's total size is within one range of the mean. A skewed key larger than a range is split
    by `tie`. The sample has about `SAMPLES_PER_RANGE` rows per range, regardless of table size.

    Null keys and tie-breakers sort first, and a size that is null or below 1 counts as 1. Rows
    with the same (key, tie), such as duplicates, share a shard but get distinct slots. Small
    inputs may leave some shards empty, and empty input yields empty output.
    """
    if n_shards < 1 or ranges_per_shard < 1:
        raise ValueError("There must be at least one shard, and one range in each.")
    key, tie = (
        F.coalesce(column.cast("bigint"), F.lit(_MIN_TIEBREAKER))
        for column in (key, tie)
    )
    sort_key = F.struct(key.alias("key"), tie.alias("tie"))
    weight = F.greatest(size.cast("bigint"), F.lit(1))
    with short_lived_scratch():
        records = stage(
            df.select(sort_key.alias("place"), weight.alias("size")), "shard_keys"
        )
        splitters, range_stats = _plan_ranges(records, n_shards * ranges_per_shard)

    total_size = sum(stats.size for stats in range_stats)
    cumulative_size = 0
    assignments = [[0, 0] for _ in range(len(splitters) + 1)]
    shard_row_counts = Counter()
    for stats in range_stats:
        shard = n_shards * (2 * cumulative_size + stats.size) // (2 * total_size)
        assignments[stats.range] = [shard, shard_row_counts[shard]]
        shard_row_counts[shard] += stats.rows
        cumulative_size += stats.size

    sort_key_col = unique_column_name("_place", df)
    range_col = unique_column_name("_range", df)
    assignment = nested_literal(assignments, "array<array<bigint>>")[F.col(range_col)]
    rank = F.row_number().over(Window.partitionBy(range_col).orderBy(sort_key_col)) - 1
    return (
        df.withColumn(sort_key_col, sort_key)
        .withColumn(range_col, _range_index(F.col(sort_key_col), splitters))
        .withColumns({"shard": assignment[0].cast("int"), "slot": assignment[1] + rank})
        .drop(sort_key_col, range_col)
    )


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write sharded rows to a new Parquet directory, partitioned by `shard`."""
    sharded.write.partitionBy("shard").parquet(folder)


def _plan_ranges(
    records: DataFrame, min_ranges: int
) -> tuple[list[SortKey], list[Row]]:
    """Split oversized ranges as far as possible, and return the splitters and range statistics."""
    splitters: list[SortKey] = []
    range_stats = _compute_range_stats(records, splitters)
    total_size = sum(stats.size for stats in range_stats)
    target_size = total_size / max(
        min_ranges,
        MAX_RANGE_SIZE_FACTOR + 1,
        min(total_size // RANGE_BYTES, MAX_EXTRA_RANGES),
    )
    while oversized_ids := [
        stats.range
        for stats in range_stats
        if stats.can_be_cut
        and stats.size - stats.largest > MAX_RANGE_SIZE_FACTOR * target_size
    ]:
        sample = _sample_ranges(
            records, splitters, oversized_ids, target_size / SAMPLES_PER_RANGE
        )
        refined_splitters = set(splitters)
        for _, range_sample in groupby(sample, lambda row: row.range):
            refined_splitters |= _choose_splitters(list(range_sample), target_size)
        if len(refined_splitters) == len(splitters):
            break
        splitters = sorted(refined_splitters)
        range_stats = _compute_range_stats(records, splitters)
    return splitters, range_stats


def _compute_range_stats(records: DataFrame, splitters: Sequence[SortKey]) -> list[Row]:
    """Collect statistics for each non-empty range, ordered by range index."""
    has_multiple_values = [
        F.min(column) < F.max(column) for column in ("place.key", "place.tie")
    ]
    range_stats = records.groupBy(
        _range_index(F.col("place"), splitters).alias("range")
    ).agg(
        F.count("*").alias("rows"),
        F.sum("size").alias("size"),
        F.max("size").alias("largest"),
        (has_multiple_values[0] | has_multiple_values[1]).alias("can_be_cut"),
    )
    return sorted(range_stats.collect())


def _sample_ranges(
    records: DataFrame,
    splitters: Sequence[SortKey],
    range_ids: Sequence[int],
    step: float,
) -> list[Row]:
    """Sample about one record per `step` size units from the given ranges.

    Each returned row's `weight` is the total size it represents.
    """
    is_sampled = deterministic_uniform(
        F.lit(len(splitters)), F.col("place")
    ) * step < F.col("size")
    sample = (
        records.filter(is_sampled)
        .withColumn("range", _range_index(F.col("place"), splitters))
        .filter(
            F.array_contains(
                nested_literal(list(range_ids), "array<int>"), F.col("range")
            )
        )
        .groupBy("range", "place.key", "place.tie")
        .agg(F.sum(F.greatest("size", F.lit(round(step)))).alias("weight"))
    )
    return sorted(sample.collect())


def _choose_splitters(sample: Sequence[Row], target_size: float) -> set[SortKey]:
    """Choose splitters at weighted quantiles. A key is split only if selected more than once."""
    cumulative_weights = np.cumsum([row.weight for row in sample])
    n_ranges = max(
        round(cumulative_weights[-1] / target_size), MAX_RANGE_SIZE_FACTOR + 1
    )
    quantile_rows = [
        sample[i]
        for i in cumulative_weights.searchsorted(
            np.arange(1, n_ranges) / n_ranges * cumulative_weights[-1]
        )
    ]
    key_counts = Counter(row.key for row in quantile_rows)
    skewed_key_splitters = {
        (row.key, row.tie) for row in quantile_rows if key_counts[row.key] > 1
    }
    return skewed_key_splitters | {(key, _MIN_TIEBREAKER) for key in key_counts}


def _range_index(place: Column, splitters: Sequence[SortKey]) -> Column:
    """Count the sorted splitters at or below the sort key `place`, using binary search."""
    splitter_array = nested_literal(
        [{"key": key, "tie": tie} for key, tie in splitters],
        "array<struct<key: bigint, tie: bigint>>",
    )
    strides = [1 << bit for bit in reversed(range(len(splitters).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(splitter_array, index + stride - 1) <= place, index + stride
        ).otherwise(index)

    return F.aggregate(nested_literal(strides, "array<int>"), F.lit(0), advance)
