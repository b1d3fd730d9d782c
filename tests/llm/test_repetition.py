import pyarrow as pa
import pytest
from hypothesis import given

from pledgemill.llm import repetition
from pledgemill.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    evaluate_repetition,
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
from tests.support.frames import assert_same_rows, collect_dicts, get_executed_plan


@fast_settings
@given(
    text_lists_strategy("a ", "a b ", "é ", "A", "#|", "\n", "\r\n", " ", max_pieces=60)
)
def test_metrics_match_brute_force(texts):
    metrics = repetition._compute_repetition_metrics(
        Texts.of(pa.array(texts, pa.string())), {10}
    )
    for index, text in enumerate(texts):
        expected = brute_force.repetition_metrics(text)
        assert {
            name: values[index] for name, values in metrics.items()
        }.items() <= expected.items()


def test_handles_edge_cases_and_column_collisions(spark):
    docs_df = with_colliding_columns(make_documents_df(spark, edge_case_rows()))
    evaluated_rows = collect_dicts(evaluate_repetition(docs_df))
    assert [(row["doc_id"], row["text"]) for row in evaluated_rows] == edge_case_rows()
    for row in evaluated_rows:
        assert brute_force.repetition_metrics(row["text"]).items() <= row.items()
        assert row["kept"] == (row["failed_rule"] is None) == (not row["base_failed"])
        assert row["_fields"] == "mine"

    filtered_df = drop_repetitive(docs_df)
    assert filtered_df.columns == docs_df.columns
    expected = [(row["text"], "mine") for row in evaluated_rows if row["kept"]]
    assert_same_rows(filtered_df.select("text", "kept"), expected)


def test_each_rule_enforces_its_threshold(spark):
    phrase = prose(1, 5)
    lines = [f"Section{n}OfTheMenu entry{n}" for n in range(12)]
    cases = [
        (prose(2, 9), "few_words"),
        (prose(2, 10), None),
        (f"{phrase} {prose(3, 40)} {phrase}", None),
        (f"{phrase} {prose(3, 39)} {phrase}", "repeated_words"),
        ("\n".join([*lines, prose(4, 40), *reversed(lines)]), "duplicate_lines"),
        (" ".join(f"w{n} " * 5 for n in range(12)), "duplicate_3grams"),
        (f"{'L' * 99} {phrase} {prose(5, 90)} {'L' * 99} {phrase}", "duplicate_5grams"),
        (prose(6, 200_000), None),
    ]
    evaluated_df = evaluate_repetition(documents(spark, [text for text, _ in cases]))
    assert [row["failed_rule"] for row in collect_dicts(evaluated_df)] == [
        rule for _, rule in cases
    ]


def test_filter_evaluates_udf_once_without_shuffle(spark):
    filtered_df = evaluate_repetition(documents(spark, ["a"])).filter("kept")
    assert get_executed_plan(filtered_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in get_executed_plan(filtered_df)


def test_handles_empty_input(spark):
    assert collect_dicts(evaluate_repetition(documents(spark, []))) == []


def test_rejects_unigram_limits():
    with pytest.raises(ValueError, match="two words"):
        RepetitionRules(ngram_limits={1: 0.5})
