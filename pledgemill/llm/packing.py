"""Build training batches from length buckets whose boundaries minimize padding."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pledgemill.llm.encoding import Encoder
from pledgemill.llm.expressions import nested_literal
from pledgemill.llm.workers import make_text_udf
from pledgemill.operators.ranking import with_row_numbers
from pledgemill.sources.scratch import stage


@dataclass(frozen=True)
class BatchShape:
    """Context length, number of length buckets and maximum number of tokens per batch."""

    max_length: int = 2048
    n_buckets: int = 16
    token_budget: int = 32_768

    def __post_init__(self):
        if self.n_buckets < 1 or not 1 <= self.max_length <= self.token_budget:
            raise ValueError(
                "There must be a bucket, and the longest sequence must fit a batch."
            )


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    shape: BatchShape = BatchShape(),
    seed: int = 0,
) -> DataFrame:
    """Count the tokens in each full `text` and plan batches with `pack_lengths`.

    Counts include the end-of-text token, as in the token files. A null or empty text yields one
    sequence containing only that token.
    """
    spark = docs.sparkSession
    encoder = spark.sparkContext.broadcast(Encoder(tokenizer_file))
    token_count_udf = make_text_udf(
        spark, lambda texts: {"n": encoder.value.encode(texts)[1]}, "n bigint"
    )
    lengths = docs.select(
        "doc_id", (token_count_udf(F.col("text")).n + 1).alias("n_tokens")
    )
    return pack_lengths(lengths, shape, seed)


def pack_lengths(
    lengths: DataFrame, shape: BatchShape = BatchShape(), seed: int = 0
) -> DataFrame:
    """Plan the batches for documents of known length (`doc_id`, `n_tokens`).

    Documents longer than the context length are split into consecutive sequences, so no tokens
    are lost. Each sequence is assigned to the shortest bucket that fits it. A bucket's sequences
    are shuffled by `seed` and batched up to the token budget, including padding; only its last
    batch can be partial.

    Returns one row per sequence: `doc_id`, `token_start` within the document, `n_tokens`,
    `bucket`, `padded_length`, `batch_id` and `position` in the batch (both contiguous from 0).

    Null or zero lengths yield no sequences. Rows with null or duplicate ids are packed normally,
    other columns are ignored, and empty input returns an empty DataFrame. Only the histogram (at
    most `max_length` rows) is collected, and row numbering in large buckets is spread across tasks.
    """
    documents = stage(
        lengths.select("doc_id", F.col("n_tokens").cast("bigint")), "lengths"
    )
    start_offsets = F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(shape.max_length))
    remaining_tokens = F.col("n_tokens") - F.col("token_start")
    sequences = (
        documents.filter(F.col("n_tokens") > 0)
        .withColumn("token_start", F.explode(start_offsets))
        .withColumn("n_tokens", F.least(remaining_tokens, F.lit(shape.max_length)))
    )
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = find_optimal_bucket_boundaries(histogram, shape.n_buckets)
    bucket_by_length = np.searchsorted(
        boundaries, np.arange(shape.max_length + 1)
    ).tolist()

    bucket_plans, first_row, first_batch = [], 0, 0
    for bucket, padded_length in enumerate(boundaries):
        n_rows = sum(
            n for length, n in histogram.items() if bucket_by_length[length] == bucket
        )
        batch_size = shape.token_budget // padded_length
        bucket_plans.append([padded_length, batch_size, first_row, first_batch])
        first_row = first_row + n_rows
        first_batch = first_batch + -(-n_rows // batch_size)

    bucketed = sequences.withColumn(
        "bucket", nested_literal(bucket_by_length, "array<int>")[F.col("n_tokens")]
    )
    shuffle_key = F.xxhash64(F.lit(seed), "doc_id", "token_start", "n_tokens")
    bucket_plan = nested_literal(bucket_plans, "array<array<bigint>>")[F.col("bucket")]
    padded_length, batch_size, first_row, first_batch = (
        bucket_plan[i] for i in range(4)
    )
    rank_in_bucket = F.col("row") - first_row
    return with_row_numbers(bucketed, ["bucket", shuffle_key, "doc_id"], "row").select(
        "doc_id",
        "token_start",
        "n_tokens",
        "bucket",
        padded_length.alias("padded_length"),
        (first_batch + F.call_function("div", rank_in_bucket, batch_size)).alias(
            "batch_id"
        ),
        (rank_in_bucket % batch_size).alias("position"),
    )


def find_optimal_bucket_boundaries(
    histogram: Mapping[int, int], n_buckets: int
) -> list[int]:
    """Return at most `n_buckets` padded lengths that minimize total padding for the histogram.

    Uses dynamic programming: `cost[end]` is the minimum padded size of the `end` shortest lengths,
    and each pass allows one more bucket. The optimal start of the last bucket is non-decreasing in
    `end`, so each pass uses divide and conquer instead of trying every start for every end.
    """
    lengths = np.array(sorted(histogram), np.int64)
    cumulative_counts = np.append(
        0, np.cumsum([histogram[length] for length in lengths], dtype=np.int64)
    )
    cost = np.append(0, lengths) * cumulative_counts
    backpointers = []
    for _ in range(min(n_buckets, len(lengths)) - 1):
        next_cost = cost.copy()
        best_start = np.zeros(len(cost), np.int64)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                starts = slice(min_start, min(max_start, end - 1) + 1)
                candidate_costs = cost[starts] + lengths[end - 1] * (
                    cumulative_counts[end] - cumulative_counts[starts]
                )
                start = min_start + int(candidate_costs.argmin())
                next_cost[end], best_start[end] = candidate_costs.min(), start
                stack += [
                    (low, end - 1, min_start, start),
                    (end + 1, high, start, max_start),
                ]
        cost = next_cost
        backpointers.append(best_start)

    ends = [len(lengths)]
    for best_start in reversed(backpointers):
        ends.append(best_start[ends[-1]])
    return sorted(int(lengths[end - 1]) for end in ends if end)
