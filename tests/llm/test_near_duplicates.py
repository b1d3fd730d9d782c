import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, strategies

from pledgemill.llm import near_duplicates, queries
from pledgemill.llm.components import connected_components
from pledgemill.llm.minmax_hashing import SimilaritySettings
from pledgemill.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from pledgemill.llm.texts import Texts
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    documents,
    prose,
    fast_settings,
    text_lists_strategy,
    with_colliding_columns,
)
from tests.support.frames import (
    assert_same_rows,
    collect_dicts,
    create_df,
    read_table_rows,
    collect_tuples,
)

BIGRAM_SIMILARITY = SimilaritySettings(shingle_words=2)


def perturb_text(text, seed, n_changes):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


@pytest.fixture
def comparisons(monkeypatch):
    """Record the number of candidate pairs in each step that compares full shingle sets."""
    pair_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    return pair_counts


@fast_settings
@given(text_lists_strategy("a ", "A ", "b\n", "É ", "é "), strategies.integers(1, 5))
def test_shingle_hashing_preserves_set_sizes_and_overlaps(texts, shingle_size):
    hashed_sets = list(
        SimilaritySettings(shingle_size).shingle_sets(
            Texts.of(pa.array(texts, pa.string()))
        )
    )
    exact_sets = [brute_force.shingles(text, shingle_size) for text in texts]
    overlaps = [len(np.intersect1d(a, b)) for a in hashed_sets for b in hashed_sets]
    assert overlaps == [len(a & b) for a in exact_sets for b in exact_sets]
    assert [*map(len, hashed_sets)] == [*map(len, exact_sets)]


@pytest.mark.parametrize("size", [10, 3000])
def test_min_and_max_hashes_are_unbiased_jaccard_estimators(size):
    rng = np.random.default_rng(0)
    signature_matches = []
    for _ in range(60):
        union = rng.integers(1 << 64, size=size, dtype=np.uint64)
        first = union[: size * 8 // 10]
        second = union[size * 2 // 10 :]
        signature_matches.append(
            BIGRAM_SIMILARITY.signature(first) == BIGRAM_SIMILARITY.signature(second)
        )
    assert np.mean(signature_matches, axis=(0, 2)) == pytest.approx(
        [0.6, 0.6], abs=0.02
    )


def test_duplicate_groups_match_brute_force(spark, no_broadcast):
    rng = random.Random(0)
    base_text = prose(1, 100)
    chain_words = [f"w{n}" for n in range(400)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "a b c d e f",
        "p q r s",
        "p q r s t",
    ]
    texts += [perturb_text(base_text, n, rng.randint(2, 9)) for n in range(120)]
    texts += [" ".join(chain_words[start : start + 91]) for start in range(0, 300, 10)]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    groups_df = find_near_duplicates(
        with_colliding_columns(make_documents_df(spark, rows)), BIGRAM_SIMILARITY
    )
    assert_same_rows(groups_df.drop("n_rows"), brute_force.near_duplicates(rows, 2))


def test_finds_all_components_in_single_bucket(spark):
    rng = random.Random(1)
    shingle_sets = [
        sorted(rng.sample(range(24), rng.randint(8, 14))) for _ in range(300)
    ]
    members_df = spark.range(len(shingle_sets)).selectExpr(
        "0L AS bucket", "id", "300L AS count"
    )
    shingles_df = create_df(
        spark, "id bigint, shingles array<bigint>", enumerate(shingle_sets)
    )
    expected = brute_force.near_duplicates(
        [(i, str(s)[1:-1] + ",") for i, s in enumerate(shingle_sets)], 1
    )
    duplicates = [
        (i, component) for i, _, component, is_kept in expected if not is_kept
    ]
    assert len(duplicates) > 3
    assert_same_rows(
        near_duplicates._find_components(members_df, shingles_df, 80), duplicates
    )


def test_comparison_count_is_bounded_for_large_groups_and_shared_passages(
    spark, comparisons
):
    base_text, passage = prose(1, 300), prose(2, 150)
    texts = [base_text] * 1000 + [perturb_text(base_text, n, 1) for n in range(1000)]
    texts += [f"{passage} {prose(100 + n, 25)}" for n in range(1000)]
    result_rows = sorted(collect_tuples(find_near_duplicates(documents(spark, texts))))
    assert [row[2] for row in result_rows] == [0] * 2000 + list(range(2000, 3000))
    assert sum(comparisons) < 10 * len(texts)


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    base_text = prose(1, 200)
    versions = [prose(2, 30), prose(3, 30)]
    retained_rows = [
        (1, base_text),
        (4, None),
        (5, None),
        (6, ""),
        (None, base_text),
        (None, base_text),
    ]
    duplicate_rows = [
        (1, base_text),
        (2, base_text.replace("a", "A")),
        (3, perturb_text(base_text, 0, 2)),
        (4, None),
    ]
    docs_df = with_colliding_columns(
        make_documents_df(
            spark, retained_rows + duplicate_rows + [(7, text) for text in versions]
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    rows = collect_tuples(
        deduplicated_df.filter("kept = 'mine' AND _place = 'mine'").select(
            "doc_id", "text"
        )
    )
    [retained_version] = [row for row in rows if row[0] == 7]
    assert_same_rows(rows, [*retained_rows, retained_version])


def test_handles_empty_input(spark):
    assert collect_dicts(drop_near_duplicates(documents(spark, []))) == []


def test_query_on_sample_documents(spark, medium_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(medium_tables, "documents")
    ]
    groups_df = queries.near_duplicate_groups(spark, medium_tables)
    assert_same_rows(groups_df, brute_force.near_duplicates(rows, 2))


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(2)
    shuffled_nodes = rng.sample(range(200), 200)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *[(n, n + 1) for n in range(200, 400)],
    ]
    edges += [(n, 999) for n in range(500, 700)] + [(5, 5), (998, 998)]
    edges += [
        (rng.randrange(1000, 1400), rng.randrange(1000, 1400)) for _ in range(250)
    ]
    roots = brute_force.components(edges)
    expected = [(node, root) for node, root in roots.items() if node != root]
    assert_same_rows(
        connected_components(create_df(spark, "a bigint, b bigint", edges)), expected
    )
