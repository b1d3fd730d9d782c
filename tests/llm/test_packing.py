import random

import pytest
from hypothesis import given, strategies
from tokenizers import Tokenizer

from pledgemill.llm import queries
from pledgemill.llm.packing import (
    BatchShape,
    find_optimal_bucket_boundaries,
    pack_documents,
    pack_lengths,
)
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    documents,
    edge_case_rows,
    fast_settings,
    with_colliding_columns,
)
from tests.support.frames import (
    assert_same_rows,
    collect_dicts,
    create_df,
    read_table_rows,
)

BATCH_SHAPE = BatchShape(max_length=50, n_buckets=4, token_budget=120)
counts = strategies.sampled_from([1, 1, 2, 7, 10**12])
histograms = strategies.dictionaries(
    strategies.integers(1, 40), counts, min_size=1, max_size=11
)


def assert_valid_packing_plan(plan_df, lengths, shape):
    """Assert each token is in exactly one sequence and batches are maximally filled within budget."""
    expected = [
        (doc_id, start, min(n - start, shape.max_length))
        for doc_id, n in lengths
        for start in range(0, n or 0, shape.max_length)
    ]
    assert_same_rows(plan_df.select("doc_id", "token_start", "n_tokens"), expected)
    pdf = plan_df.toPandas()
    boundaries = sorted(set(pdf["padded_length"]))
    assert len(boundaries) <= shape.n_buckets
    assert list(pdf["padded_length"]) == [
        min(b for b in boundaries if b >= n) for n in pdf.n_tokens
    ]
    assert set(pdf["batch_id"]) == set(range(pdf["batch_id"].nunique()))
    for batch_id, batch in pdf.groupby("batch_id"):
        [padded_length] = set(batch["padded_length"])
        assert sorted(batch["position"]) == list(range(len(batch)))
        is_last = (
            batch_id == pdf["batch_id"][pdf["padded_length"] == padded_length].max()
        )
        unused_budget = shape.token_budget - len(batch) * padded_length
        assert unused_budget >= 0 and (is_last or unused_budget < padded_length)


@fast_settings
@given(histograms, strategies.integers(1, 6))
def test_bucket_boundaries_minimize_padding(histogram, n_buckets):
    boundaries = find_optimal_bucket_boundaries(histogram, n_buckets)
    assert len(boundaries) == len(set(boundaries)) <= n_buckets
    optimal_size = brute_force.min_padded_size(histogram, n_buckets)
    assert brute_force.padded_size(histogram, boundaries) == optimal_size


def test_packs_skewed_lengths_independently_of_partitioning(spark, many_tasks):
    rng = random.Random(0)
    lengths = [(n, rng.choice([17, 50, rng.randint(1, 160)])) for n in range(600)]
    lengths += [(600, None), (601, 0), (602, 5000), (None, 9), (7, 17), (7, 17)]
    lengths_df = create_df(spark, "doc_id bigint, n_tokens int", lengths)
    plan_df = pack_lengths(lengths_df, BATCH_SHAPE)
    assert_valid_packing_plan(plan_df, lengths, BATCH_SHAPE)
    assert_same_rows(pack_lengths(lengths_df.repartition(5), BATCH_SHAPE), plan_df)


def token_lengths(tokenizer_path, rows):
    doc_ids, texts = zip(*rows)
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch_fast(
        [text or "" for text in texts]
    )
    return [(doc_id, len(encoding) + 1) for doc_id, encoding in zip(doc_ids, encodings)]


def test_handles_edge_cases_and_column_collisions(spark, byte_bpe):
    plan_df = pack_documents(
        with_colliding_columns(make_documents_df(spark, edge_case_rows())), byte_bpe
    )
    assert_valid_packing_plan(
        plan_df, token_lengths(byte_bpe, edge_case_rows()), BatchShape()
    )


def test_query_on_sample_documents(spark, byte_bpe, small_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(small_tables, "documents")
    ]
    plan_df = queries.length_bucket_batches(spark, small_tables)
    assert_valid_packing_plan(plan_df, token_lengths(byte_bpe, rows), BatchShape())


def test_handles_empty_input(spark, byte_bpe):
    assert collect_dicts(pack_documents(documents(spark, []), byte_bpe)) == []


def test_rejects_token_budget_below_max_length():
    with pytest.raises(ValueError, match="fit a batch"):
        BatchShape(max_length=100, token_budget=99)
