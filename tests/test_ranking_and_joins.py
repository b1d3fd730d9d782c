"""Tests for skew-resistant operators: correctness against NumPy and load balance across tasks."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import HealthCheck, given, strategies
from hypothesis import settings as examples
from pyspark.sql import functions as F

from pledgemill.models.evaluation import metrics_by_category
from pledgemill.operators import distributions, ranking
from pledgemill.operators.joins import BROADCAST_SETTING, fits_broadcast, lookup_join
from tests.support.frames import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    settings,
    collect_tuples,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

values = strategies.floats(-1e12, 1e12) | strategies.sampled_from(
    [0.0, -0.0, 1.0, None]
)
grouped_values = strategies.lists(
    strategies.tuples(strategies.sampled_from(["a", "A", None]), values), max_size=150
)
with_few_examples = examples(
    max_examples=6, deadline=None, database=None, suppress_health_check=HealthCheck
)


def group_values_by_key(rows):
    groups = {}
    for key, value in rows:
        if value is not None:
            groups.setdefault(key, []).append(value + 0.0)
    return groups


def get_max_task_share(df):
    partition_sizes = [
        n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@with_few_examples
@given(rows=grouped_values)
def test_exact_quantiles_match_numpy(spark, rows):
    quantiles = {"least": 0.0, "third": 1 / 3, "p99": 0.99, "most": 1.0}
    result_df = ranking.exact_quantiles(
        create_df(spark, "k string, v double", rows), ["v"], quantiles, ["k"]
    )
    assert_same_rows(
        result_df,
        [
            (
                key,
                "v",
                len(group),
                *np.quantile(group, list(quantiles.values())).tolist(),
            )
            for key, group in group_values_by_key(rows).items()
        ],
    )


@with_few_examples
@given(rows=grouped_values)
def test_running_totals_match_brute_force_counts(spark, rows):
    df = create_df(spark, "k string, v double", rows)
    totals_df = ranking.running_totals(df, ["k"], "v", {"n": F.count("*")})
    assert_same_rows(
        totals_df.select("k", "v", "n", "n_below", "n_total"),
        [
            (key, value, n, sum(other < value for other in group), len(group))
            for key, group in group_values_by_key(rows).items()
            for value, n in Counter(group).items()
        ],
    )


def test_ranking_preserves_order_of_integers_beyond_double_precision(spark):
    df = spark.range(2**62, 2**62 + 100)
    result_df = ranking.values_at_ranks(df, [], "id", {"third": lambda n: F.lit(2)})
    assert collect_tuples(result_df) == [(100, 2**62 + 2)]


def test_rejects_out_of_range_quantile(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        ranking.exact_quantiles(spark.range(3), ["id"], {"p99": 99})


def test_ranking_distributes_narrow_range_hot_key_across_tasks(spark):
    narrow_range_df = spark.range(50_000).selectExpr(
        "if(id < 0, NULL, 'hot') AS k", "0.5 + id / 1e12 AS v"
    )
    with settings(spark, NO_COALESCE_CONF):
        totals_df = ranking.running_totals(
            narrow_range_df, ["k"], "v", {"n": F.count("*")}
        )
        assert get_max_task_share(totals_df.filter("n_below >= 0")) < 0.3


def test_row_numbers_are_consecutive_across_partitions(spark):
    labels_df = spark.range(500).select(F.col("id").cast("string").alias("label"))
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = ranking.with_row_numbers(labels_df, ["label"], "number")
    expected = [
        (label, row_number)
        for row_number, label in enumerate(sorted(map(str, range(500))))
    ]
    assert_same_rows(numbered_df, expected)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_broadcast_join(spark, how):
    skewed_df = spark.range(3000).selectExpr(
        "int(nullif(if(id % 3 = 0, 7, id % 40), 1)) AS k", "id"
    )
    lookup_df = spark.range(20).selectExpr("nullif(id, 1) AS k", "id * 2 AS found")
    broadcast_df = lookup_join(skewed_df, lookup_df, ["k"], how)
    with settings(spark, {BROADCAST_SETTING: "100"}):
        salted_df = lookup_join(skewed_df, lookup_df, ["k"], how)
    assert "Broadcast" in get_executed_plan(
        broadcast_df
    ) and "Broadcast" not in get_executed_plan(salted_df)
    assert_same_rows(salted_df, broadcast_df)


def test_join_distributes_identical_hot_key_rows_across_tasks(spark, no_broadcast):
    skewed_df = spark.range(0, 64_000, 1, 64).selectExpr("if(id % 10 < 9, 7, id) AS k")
    lookup_df = spark.range(64_000).selectExpr("id AS k", "id AS found")
    with settings(spark, NO_COALESCE_CONF):
        assert (
            get_max_task_share(lookup_join(skewed_df, lookup_df, ["k"], "inner")) < 0.4
        )


def test_scores_with_null_id_match_no_campaign(spark):
    scores_schema = (
        "id bigint, model string, target int, prediction int, probability double"
    )
    scores_df = create_df(spark, scores_schema, [(None, "m", 1, 1, 0.9)])
    campaigns_df = create_df(
        spark, "id bigint, main_category string", [(None, "Games")]
    )
    result_df = metrics_by_category(scores_df, campaigns_df).select(
        "main_category", "n"
    )
    assert collect_tuples(result_df) == [(None, 1)]


def test_string_length_counts_toward_broadcast_threshold(spark):
    with settings(spark, {BROADCAST_SETTING: "1000"}):
        assert fits_broadcast(create_df(spark, "text string", [("short",), (None,)]))
        assert not fits_broadcast(create_df(spark, "text string", [("long" * 250,)]))


def test_clipping_caps_large_values_and_keeps_nulls(spark):
    df = create_df(
        spark, "v double, unknown double", [(v, None) for v in (1, 2, 3, 100, None)]
    )
    clipped_df = distributions.clip_upper(df, ["v", "unknown"])
    assert_same_rows(clipped_df, [(v, None) for v in (1.0, 2.0, 3.0, 97.09, None)])


def test_histogram_widens_range_for_constant_column(spark):
    df = create_df(spark, "v double, unknown double", [(5, None)] * 3)
    assert_same_rows(
        distributions.clipped_histograms(df, ["v", "unknown"], bins=2),
        [("v", 0, 4.5, 5.0, 0), ("v", 1, 5.0, 5.5, 3)],
    )
