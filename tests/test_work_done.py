"""Tests for scan and shuffle volume, which determine job cost on large tables."""

import pytest
from pyspark.sql import functions as F

from pledgemill import schema
from pledgemill.models import classifiers
from pledgemill.operators.alignment import align_exports
from pledgemill.operators.auditing import duplicate_count, export_totals
from pledgemill.operators.cleaning import drop_exact_duplicates
from pledgemill.operators.distributions import correlations
from pledgemill.plans.upsert import CampaignStore, MergeReport
from pledgemill.queries import jobs, prediction
from pledgemill.streaming.exports import CategorySuccess
from tests.support.frames import (
    get_executed_plan,
    create_df,
    count_rows_read,
    settings,
    read_table_rows,
)

IN_SCOPE_FIELDS = {"state": "failed", "country": "US", "currency": "USD", "goal": "5"}


def delivery(spark, ids):
    rows = [{"id": campaign_id, **IN_SCOPE_FIELDS} for campaign_id in ids]
    return align_exports({2016: create_df(spark, schema.EXPORTS[2016], rows)})


def generate_unsorted_campaigns(spark, n):
    return spark.range(n).selectExpr(
        f"id * 7919 % {n} AS id",
        "2016L AS snapshot_year",
        "'a' AS main_category",
        "'failed' state",
    )


def test_upsert_rows_read_do_not_scale_with_table_size(spark, tmp_path):
    def measure_rows_read(n):
        store = CampaignStore(spark, tmp_path / str(n))
        store.load(generate_unsorted_campaigns(spark, n))
        updates_df = delivery(spark, [3, n // 3, n - 2, n + 1])
        reports = []
        rows_read = count_rows_read(
            spark, lambda: reports.append(store.merge(updates_df))
        )
        assert reports == [MergeReport(inserted=1, replaced=3)]
        return rows_read

    assert 0 < measure_rows_read(1_000_000) < 1.5 * measure_rows_read(100_000) < 20_000


def test_micro_batch_rows_read_do_not_scale_with_state_size(spark, tmp_path):
    def measure_rows_read(n):
        job = CategorySuccess(spark, tmp_path / str(n))
        job.counted.append(0, generate_unsorted_campaigns(spark, n))
        batch_df = job.prepare(delivery(spark, [3, n // 3, n - 2]))
        return count_rows_read(spark, lambda: job.rows_to_store(batch_df, 1).collect())

    assert 0 < measure_rows_read(1_000_000) < 1.5 * measure_rows_read(100_000) < 20_000


@pytest.mark.parametrize("count", [export_totals, duplicate_count])
def test_counting_duplicates_shuffles_no_string_columns(spark, count):
    plan = (
        count(delivery(spark, [1, 1]))
        ._jdf.queryExecution()
        .executedPlan()
        .initialPlan()
    )
    shuffle_schemas = []
    while plan.children().size():
        if plan.nodeName() == "Exchange":
            shuffle_schemas.append(plan.schema().simpleString())
        plan = plan.children().head()
    assert shuffle_schemas and not any(
        "string" in shuffle_schema for shuffle_schema in shuffle_schemas
    )


def measure_shuffle_metric(df, metric_name):
    """Execute a plan with exactly one Exchange node and return that node's named metric."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    assert get_executed_plan(df).count("Exchange") == 1
    plan = df._jdf.queryExecution().executedPlan()
    while plan.nodeName() != "Exchange":
        plan = plan.children().head()
    return plan.metrics().apply(metric_name).value()


def generate_short_strings(spark, n_distinct):
    ids_df = spark.range(10_000, numPartitions=4).select(
        (F.col("id") % n_distinct).alias("id")
    )
    return ids_df.withColumns(
        {f"c{i}": (F.hash("id") % 5**i).cast("string") for i in range(1, 13)}
    )


def test_deduplication_shuffles_fewer_bytes_than_grouping_by_all_columns(spark):
    df = generate_short_strings(spark, n_distinct=9_000)
    group_by_bytes = measure_shuffle_metric(
        df.groupBy(df.columns).count(), "shuffleBytesWritten"
    )
    dedup_bytes = measure_shuffle_metric(
        drop_exact_duplicates(df, "copies"), "shuffleBytesWritten"
    )
    assert 0 < dedup_bytes < 0.75 * group_by_bytes


def test_duplicates_are_combined_map_side(spark):
    df = generate_short_strings(spark, n_distinct=2)
    assert (
        measure_shuffle_metric(
            drop_exact_duplicates(df, "copies"), "shuffleRecordsWritten"
        )
        == 4 * 2
    )


def test_explore_campaigns_shares_table_scans(spark, medium_tables):
    n_rows = len(read_table_rows(medium_tables, "campaigns"))
    rows_read = count_rows_read(
        spark, lambda: jobs.explore_campaigns(spark, medium_tables).collect()
    )
    assert rows_read < 9.5 * n_rows


@pytest.fixture
def counted_scans(spark):
    """Return a function that instruments a DataFrame to count how many times it is scanned."""
    rows_read = spark.sparkContext.accumulator(0)

    def instrument(df):
        def count_batch_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        return (
            df.mapInArrow(count_batch_rows, df.schema),
            lambda: rows_read.value / df.count(),
        )

    return instrument


def test_baseline_scans_input_at_most_three_times(
    spark, small_tables, counted_scans, monkeypatch
):
    campaigns_df, get_scan_count = counted_scans(
        prediction.read_campaigns(spark, small_tables)
    )
    monkeypatch.setattr(prediction, "read_campaigns", lambda *args: campaigns_df)
    monkeypatch.setattr(classifiers, "MAX_ITERATIONS", 2)
    prediction.logistic_baseline_scores(spark, small_tables).collect()
    assert get_scan_count() <= 3


def test_correlations_do_not_recompute_joins(spark, no_broadcast, counted_scans):
    columns = {name: F.col("id") % period for name, period in zip("abc", (2, 7, 1000))}
    df, get_scan_count = counted_scans(spark.range(3000).withColumns(columns))
    correlations(df, list(columns)).collect()
    assert get_scan_count() <= 3
