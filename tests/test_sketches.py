"""Tests that approximate results are within their stated error bounds of the exact results."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pledgemill import schema
from pledgemill.models import evaluation
from pledgemill.operators import sketches
from pledgemill.queries import evaluation as evaluation_queries
from pledgemill.queries import profiling
from tests.support import plain_python
from tests.support.frames import collect_dicts, read_table_rows, collect_tuples


@pytest.fixture(params=["medium_tables", "awkward_tables", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def get_non_null_values(rows, column):
    return [row[column] for row in rows if row[column] is not None]


def is_within_rank_tolerance(values, estimate, quantile):
    tolerance = 0.001 * len(values) + 1
    target_rank = quantile * len(values)
    n_below = sum(v < estimate for v in values)
    n_at_or_below = sum(v <= estimate for v in values)
    return (
        n_below < n_at_or_below
        and n_below - tolerance <= target_rank <= n_at_or_below + tolerance
    )


def assert_frequent_values(results, values):
    counts, n = Counter(values), len(values)
    assert {value for value, count in counts.items() if count >= 0.002 * n} <= {
        row[1] for row in results
    }
    for _, value, total, estimate in results:
        assert total == n and counts[value] >= 0.001 * n
        assert abs(estimate - counts[value]) <= 0.001 * n


def assert_auc_within_bounds(row, exact_auc):
    if exact_auc is None:
        assert row["auc_estimate"] is row["auc_low"] is row["auc_high"] is None
        return
    assert 0 <= row["auc_low"] <= row["auc_estimate"] <= row["auc_high"] <= 1
    assert row["auc_low"] - 1e-12 <= exact_auc <= row["auc_high"] + 1e-12
    assert row["auc_high"] - row["auc_low"] <= 0.004
    assert abs(row["auc_estimate"] - exact_auc) <= 0.002


def test_quantiles(spark, tables):
    campaigns = read_table_rows(tables, "campaigns")
    results = collect_tuples(profiling.approx_numeric_quantiles(spark, tables))
    assert len({row[:2] for row in results}) == len(results) == 24
    for column, percentile, n, estimate in results:
        values = get_non_null_values(campaigns, column)
        assert n == len(values)
        assert (
            is_within_rank_tolerance(values, estimate, percentile / 100)
            if values
            else estimate is None
        )


def test_quantiles_merged_from_many_partitions(spark):
    unsorted_df = spark.range(0, 200_003, 1, 50).selectExpr(
        "double(id * 7919 % 200003) AS v"
    )
    for _, percentile, n, estimate in collect_tuples(
        sketches.approx_quantiles(unsorted_df, ["v"])
    ):
        assert abs(estimate - n * percentile / 100) <= 0.001 * n


def test_distinct_counts(spark, tables):
    rows_by_source = {
        year: read_table_rows(tables, f"export_{year}") for year in ("2016", "2018")
    }
    rows_by_source["both"] = rows_by_source["2016"] + rows_by_source["2018"]
    results = collect_tuples(profiling.approx_distinct_profile(spark, tables))
    assert len({row[:2] for row in results}) == len(results) == 21
    for source, column, n, estimate in results:
        values = get_non_null_values(rows_by_source[source], column)
        exact_count = len(set(values))
        assert n == len(values) and abs(estimate - exact_count) <= 0.05 * exact_count


def test_frequent_values(spark, tables):
    campaigns = read_table_rows(tables, "campaigns")
    results = collect_tuples(profiling.approx_frequent_values(spark, tables))
    for column in schema.TEXT_COLUMNS:
        column_results = [row for row in results if row[0] == column]
        assert_frequent_values(column_results, get_non_null_values(campaigns, column))


def test_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    titles_df = spark.range(0, 300_000, 1, 6).selectExpr(
        """CASE WHEN id % 500 = 0 THEN 'just enough' WHEN id % 1010 = 1 THEN 'just too few'
                WHEN id % 3 = 0 THEN 'hot' ELSE string(id) END AS name"""
    )
    results = collect_tuples(sketches.approx_frequent_values(titles_df, ["name"]))
    assert_frequent_values(
        results, get_non_null_values(collect_dicts(titles_df), "name")
    )


def test_histograms(spark, tables):
    campaigns = read_table_rows(tables, "campaigns")
    results = collect_tuples(
        profiling.approx_goal_histograms_by_category(spark, tables)
    )
    categories = set(get_non_null_values(campaigns, "main_category"))
    assert len(results) == 50 * len(categories)
    for category in categories:
        goals = [
            row["usd_goal_real"]
            for row in campaigns
            if row["main_category"] == category
        ]
        histogram = [row for row in results if row[0] == category]
        [(low, cap)] = {row[2:4] for row in histogram}
        assert low == min(goals) and is_within_rank_tolerance(goals, cap, 0.99)
        start, end = (low - 0.5, cap + 0.5) if low == cap else (low, cap)
        bins = (
            math.floor(50 * (min(goal, cap) - start) / (end - start)) for goal in goals
        )
        assert Counter({row[1]: row[4] for row in histogram}) == Counter(
            min(b, 49) for b in bins
        )


def test_roc_auc(spark, tables):
    valid_rows = [
        row
        for row in read_table_rows(tables, "model_scores")
        if row["target"] in (0, 1) and row["probability"] is not None
    ]
    results = collect_dicts(evaluation_queries.approx_roc_auc(spark, tables))
    assert {row["model"]: row["n"] for row in results} == Counter(
        get_non_null_values(valid_rows, "model")
    )
    for row in results:
        model_rows = [score for score in valid_rows if score["model"] == row["model"]]
        targets = get_non_null_values(model_rows, "target")
        scores = get_non_null_values(model_rows, "probability")
        assert_auc_within_bounds(row, plain_python.compute_auc(targets, scores))


def test_roc_auc_with_narrow_range_ties_and_class_imbalance(spark):
    noise_sql = "pmod(xxhash64(id), 1000000) / 1e6"
    models_sql = f"""array(
        struct('narrow', int(id % 2), 0.5 + ({noise_sql} + id % 2 / 4) / 1e9),
        struct('tied', int(id % 2), if(id % 5 < 4, 0.5D, {noise_sql})),
        struct('rare negatives', int(id % 999 > 0), if(id % 999 > 0, {noise_sql}, 0.3 + {noise_sql} / 1e5)),
        struct('rare positives', int(id % 999 = 0), if(id % 999 > 0, {noise_sql}, 0.3 + {noise_sql} / 1e5)))"""
    scores_df = spark.range(60_000).select(F.inline(F.expr(models_sql)))
    scores_df = scores_df.toDF("model", "target", "probability")
    exact_aucs = {
        row["model"]: row["roc_auc"]
        for row in collect_dicts(evaluation.roc_auc(scores_df))
    }
    for row in collect_dicts(evaluation.approx_roc_auc(scores_df)):
        assert_auc_within_bounds(row, exact_aucs.pop(row["model"]))
    assert not exact_aucs
