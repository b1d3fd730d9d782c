import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, strategies

from pledgemill.llm import decontamination
from pledgemill.llm.decontamination import (
    NgramIndex,
    drop_contaminated,
    find_contamination,
    remove_contaminated_spans,
)
from pledgemill.llm.texts import Texts
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    documents,
    edge_case_rows,
    prose,
    fast_settings,
    text_lists_strategy,
    with_colliding_columns,
)
from tests.support.frames import (
    assert_same_rows,
    collect_dicts,
    create_df,
    collect_tuples,
)

QUESTION = prose(10, 25)
BENCHMARK_ITEMS = [
    *[(2, QUESTION)] * 2,
    (10, f"{prose(11, 8)} {QUESTION}"),
    (3, "Été? Straße!"),
    (4, "and again and again and again and again and again"),
    (None, "ONE"),
    (5, None),
    (6, "?!"),
]
few_words = text_lists_strategy("a ", "A,", "b_", "é ", "É ", "7", "\n")


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_df(spark, "item_id bigint, text string", items)


def scan(texts, items, ngram_size):
    item_ids = pa.array(map(str, range(len(items))), pa.string())
    index = NgramIndex(item_ids, Texts.of(pa.array(items, pa.string())), ngram_size)
    empty_spans = pa.array([[]] * len(texts), pa.list_(pa.null()))
    matches = index.scan(Texts.of(pa.array(texts, pa.string())), empty_spans)
    return list(
        zip(matches["n_words"], matches["n_hit"], matches["item_ids"].to_pylist())
    )


@fast_settings
@given(few_words, few_words, strategies.sampled_from([1, 3, 10]))
def test_index_scan_matches_brute_force(texts, items, ngram_size):
    expected = brute_force.contamination(texts, enumerate(items), ngram_size)
    assert scan(texts, items, ngram_size) == list(expected)


def test_hash_collisions_cause_no_false_positives(monkeypatch):
    monkeypatch.setattr(
        decontamination, "_hash_codes", lambda codes: np.zeros(len(codes), "u8")
    )
    texts = ["a b c d e", "c b a", "x"]
    items = ["b c d", "e", "a c"]
    assert scan(texts, items, 3) == [(5, 4, ["0", "1"]), (3, 0, []), (1, 0, [])]


@pytest.mark.parametrize("block_bytes", [decontamination.NGRAM_SIZE, 100])
def test_handles_edge_cases_and_column_collisions_across_block_sizes(
    spark, block_bytes
):
    nine_words = " ".join(QUESTION.split()[:9])
    injected_texts = [
        f"é {QUESTION.replace(' ', ',\n').replace('a', 'A')} Été straße one",
        nine_words,
    ]
    rows = edge_case_rows() + list(enumerate(injected_texts, start=100))
    docs_df = with_colliding_columns(make_documents_df(spark, rows))
    result_df = find_contamination(docs_df, benchmark(spark), block_bytes=block_bytes)
    expected = brute_force.contamination([text for _, text in rows], BENCHMARK_ITEMS)
    assert_same_rows(
        result_df.select(
            "doc_id", "n_words", "n_hit", "item_ids", "contaminated", "_findings"
        ),
        [(row[0], *hits, hits[1] > 0, "mine") for row, hits in zip(rows, expected)],
    )


def test_removes_contaminated_documents_or_spans(spark):
    texts = [
        f"\N{GAME DIE} Intro: {QUESTION}. Middle; one. End",
        QUESTION,
        "clean",
        None,
    ]
    docs_df = with_colliding_columns(documents(spark, texts))
    filtered_df = drop_contaminated(docs_df, benchmark(spark))
    redacted_df = remove_contaminated_spans(docs_df, benchmark(spark))
    assert filtered_df.columns == redacted_df.columns == docs_df.columns
    assert [row["text"] for row in collect_dicts(filtered_df)] == texts[2:]
    expected = ["\N{GAME DIE} Intro: . Middle; . End", "", "clean", None]
    assert [row["text"] for row in collect_dicts(redacted_df)] == expected


def test_handles_empty_inputs(spark):
    assert (
        collect_dicts(find_contamination(documents(spark, []), benchmark(spark))) == []
    )
    result_df = find_contamination(
        documents(spark, ["two words"]), benchmark(spark, [])
    )
    assert collect_tuples(result_df.drop("text")) == [(0, 2, 0, [], [], False)]
