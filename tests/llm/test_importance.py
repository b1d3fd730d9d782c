import math
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from pledgemill.llm.importance import (
    ImportanceModel,
    fit_to_labels,
    filter_resampled,
    resample,
)
from pledgemill.llm.tables import read_corpus_table
from tests.llm import brute_force
from tests.llm.corpus import (
    make_documents_df,
    documents,
    edge_case_rows,
    with_colliding_columns,
)
from tests.support.frames import (
    assert_same_rows,
    collect_dicts,
    create_df,
    collect_tuples,
)

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def features(text):
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z ]+", text)
    return brute_force.ngrams(tokens, 1) + brute_force.ngrams(tokens, 2)


def test_weights_equal_ngram_likelihood_ratio(spark):
    rng, n_buckets = random.Random(0), 1 << 20
    raw_texts = [" ".join(rng.choices(["a", "b", "B", "c!!"], k=n)) for n in range(30)]
    model = ImportanceModel.fit(
        documents(spark, raw_texts), documents(spark, raw_texts[:9]), n_buckets
    )
    raw_counts, target_counts = (
        Counter(f for t in texts for f in features(t))
        for texts in (raw_texts, raw_texts[:9])
    )

    def log_ratio(feature):
        p_raw = (raw_counts[feature] + 1) / (raw_counts.total() + n_buckets)
        p_target = (target_counts[feature] + n_buckets * p_raw) / (
            target_counts.total() + n_buckets
        )
        return math.log(p_target / p_raw)

    for row in collect_dicts(resample(documents(spark, raw_texts), model, 1)):
        doc_features = features(row["text"])
        assert row["n_features"] == len(doc_features)
        assert row["log_weight"] == pytest.approx(
            sum(map(log_ratio, doc_features)), abs=1e-5
        )


def test_sampling_is_proportional_to_weight_and_independent_of_partitioning(spark):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'word', '') AS text"
    )
    triple_weight_model = ImportanceModel(np.log([3.0]))
    sampled_rows = sorted(
        collect_tuples(filter_resampled(docs_df, triple_weight_model, 0.025))
    )
    assert len(sampled_rows) == 1000
    assert sum(text == "word" for _, text in sampled_rows) == pytest.approx(750, abs=45)
    assert (
        sorted(
            collect_tuples(
                filter_resampled(docs_df.repartition(3), triple_weight_model, 0.025)
            )
        )
        == sampled_rows
    )


def test_accuracy_on_held_out_labels(spark, medium_tables):
    docs_df, labels_df = (
        read_corpus_table(spark, medium_tables, name)
        for name in ("documents", "labels")
    )
    model, fraction = fit_to_labels(docs_df, labels_df.where("doc_id % 2 = 0"))
    held_out_df = resample(docs_df, model, fraction).join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    )
    keep_rates = (
        held_out_df.select("quality", "kept")
        .toPandas()
        .groupby("quality")["kept"]
        .mean()
    )
    assert keep_rates[1] > 0.95 and keep_rates[0] < 0.25


def test_handles_edge_case_rows_labels_and_column_collisions(spark):
    docs_df = with_colliding_columns(make_documents_df(spark, edge_case_rows()))
    labels = [(3, 1, 0), (3, 1, 0), (50, 1, None), (51, 1, 1), (4, 1, 0), (4, 0, 0)]
    labels += [(5, None, 0), (None, 1, 0), (999, 0, 0)]
    model, fraction = fit_to_labels(docs_df, create_df(spark, LABELS_SCHEMA, labels))
    assert fraction == Fraction(3, 4)

    rows = collect_dicts(resample(docs_df, model, fraction))
    assert [(row["doc_id"], row["text"]) for row in rows] == edge_case_rows()
    assert {row["log_weight"] for row in rows if not row["text"]} == {0}
    threshold = sorted(row["sampling_key"] for row in rows)[
        -math.ceil(fraction * len(rows))
    ]
    assert all(row["kept"] == (row["sampling_key"] >= threshold) for row in rows)
    assert {row["_draw"] for row in rows} == {"mine"}


def test_keeps_all_rows_tied_at_threshold(spark):
    duplicates_df = make_documents_df(spark, [(1, "the same")] * 4)
    assert (
        filter_resampled(duplicates_df, ImportanceModel(np.zeros(4)), 0.5).count() == 4
    )


def test_keeps_all_rows_without_labels_and_handles_empty_input(spark):
    docs_df = with_colliding_columns(documents(spark, ["a b", None]))
    model, fraction = fit_to_labels(docs_df, create_df(spark, LABELS_SCHEMA, []))
    assert not model.log_ratios.any()
    assert_same_rows(filter_resampled(docs_df, model, fraction), docs_df)

    empty_df = documents(spark, [])
    model, _ = fit_to_labels(empty_df, create_df(spark, LABELS_SCHEMA, [(1, 1, 0)]))
    assert collect_dicts(resample(empty_df, model, 0.5)) == []
