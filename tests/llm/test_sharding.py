import zlib

import pytest
from pyspark.sql import functions as F

from pledgemill.llm import queries, sharding
from pledgemill.llm.sharding import assign_shards, shard_documents, write_shards
from tests.llm.corpus import (
    make_documents_df,
    documents,
    edge_case_rows,
    with_colliding_columns,
)
from tests.support.frames import (
    assert_same_rows,
    collect_dicts,
    get_executed_plan,
    create_df,
    read_table_rows,
)


def get_relative_shard_sizes(pdf):
    """Assert that slots are contiguous and return each shard's size relative to the mean."""
    for _, shard in pdf.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))
    sizes = pdf.groupby("shard")["size"].sum()
    return (sizes / sizes.mean()).tolist()


def assign_shards_by_columns(df, n_shards, **options):
    return assign_shards(
        df, n_shards, F.col("size"), F.col("key"), F.col("id"), **options
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and low keys have large sizes."""
    return spark.range(60_000).selectExpr(
        "id",
        "if(id % 3 = 0, 40000, id) AS key",
        "if(id < 6000, 500, 1 + id % 90) AS size",
    )


def test_shards_are_balanced_sorted_and_distributed_across_partitions(
    skewed, many_tasks
):
    sharded_df = assign_shards_by_columns(skewed, 8)
    pdf = sharded_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert get_relative_shard_sizes(pdf) == pytest.approx([1] * 8, abs=0.02)
    assert list(pdf.sort_values(["shard", "slot"]).id) == list(
        pdf.sort_values(["key", "id"]).id
    )
    assert pdf["task"].value_counts(normalize=True).max() < 0.2
    assert "Python" not in get_executed_plan(
        sharded_df
    ) and "from_json" not in get_executed_plan(sharded_df)
    assert (
        assign_shards_by_columns(skewed.repartition(5), 8)
        .exceptAll(sharded_df)
        .isEmpty()
    )


def test_splits_oversized_ranges_when_sample_is_too_small(skewed, monkeypatch):
    monkeypatch.setattr(sharding, "SAMPLES_PER_RANGE", 3)
    records_df = skewed.select(
        F.struct("key", F.col("id").alias("tie")).alias("place"), "size"
    )
    _, ranges = sharding._plan_ranges(records_df, 200)
    target_size = sum(key_range.size for key_range in ranges) / 200
    assert len(ranges) > 205
    assert (
        max(key_range.size - key_range.largest for key_range in ranges)
        <= 2 * target_size
    )


def test_write_preserves_edge_case_rows_and_colliding_columns(spark, tmp_path):
    sharded_df = shard_documents(
        with_colliding_columns(make_documents_df(spark, edge_case_rows())), 3
    )
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    get_relative_shard_sizes(written_df.toPandas())
    assert_same_rows(
        written_df.where("shard IN (0, 1, 2)").select(
            "doc_id", "text", "size", "_range"
        ),
        [
            (doc_id, text, len((text or "").encode()) + 1, "mine")
            for doc_id, text in edge_case_rows()
        ],
    )


def test_null_and_duplicate_rows_get_unique_slots(spark):
    df = create_df(
        spark, "id bigint, key bigint, size bigint", [(None, None, None)] * 50
    )
    assert_same_rows(
        assign_shards_by_columns(df, 1).select("shard", "slot"),
        [(0, n) for n in range(50)],
    )


def test_handles_empty_input(spark):
    assert collect_dicts(shard_documents(documents(spark, []), 8)) == []


def test_query_on_sample_documents(spark, medium_tables):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(medium_tables, "documents")
    }
    sharded_df = queries.balanced_shards(spark, medium_tables)
    assert get_relative_shard_sizes(sharded_df.toPandas()) == pytest.approx(
        [1] * 8, abs=0.06
    )
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(sharded_df.drop("shard", "slot"), expected)
