"""Tests for batch tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from pledgemill.errors import SettingsError
from pledgemill.sources import batch_table, scratch, storage
from pledgemill.sources.batch_table import BatchTable, create_counter_table
from tests.support.frames import assert_same_rows, create_df


def counters(spark, folder):
    return create_counter_table(spark, folder, "k string", ["n"])


def create_increments_df(spark, *rows):
    return create_df(spark, "k string, n bigint", rows)


def test_append_is_idempotent_for_replayed_batch(spark, tmp_path):
    assert BatchTable(spark, tmp_path, "id bigint").read().isEmpty()
    assert BatchTable(spark, tmp_path, "id bigint").append(0, spark.range(3))
    table = BatchTable(spark, tmp_path, "id bigint")
    assert not table.append(0, spark.range(3))
    assert table.append(1, spark.range(2))
    assert [
        table.read().count(),
        table.read(0).count(),
        table.read_batch(1).count(),
    ] == [5, 3, 2]


def test_retry_after_timeout_skips_committed_batch(spark, tmp_path, monkeypatch):
    table = BatchTable(spark, tmp_path, "id bigint")
    original_touch = storage.touch

    def touch_and_time_out(*args):
        original_touch(*args)
        raise TimeoutError

    with monkeypatch.context() as patch, pytest.raises(TimeoutError):
        patch.setattr(storage, "touch", touch_and_time_out)
        table.append(0, spark.range(3))
    assert not table.append(0, spark.range(3))
    assert table.read().count() == 3


def test_reader_sees_new_batches_after_refresh(spark, tmp_path):
    reader = BatchTable(spark, tmp_path, "id bigint")
    assert reader.last_batch == -1
    BatchTable(spark, tmp_path, "id bigint").append(0, spark.range(3))
    reader.refresh()
    assert reader.read().count() == 3


@pytest.mark.parametrize("joins", ["spark", "no_broadcast"])
def test_compaction_preserves_read_results(spark, tmp_path, request, joins):
    request.getfixturevalue(joins)
    table = counters(spark, tmp_path)
    table.append(0, create_increments_df(spark, ("a", 1), ("b", 1), (None, 1)))
    table.append(1, create_increments_df(spark, ("a", 1)))
    table.compact()
    table.append(2, create_increments_df(spark, (None, 5), ("c", 1)))

    table = counters(spark, tmp_path)
    assert_same_rows(table.read(), [("a", 2), ("b", 1), ("c", 1), (None, 6)])
    assert_same_rows(table.read(through=0), [("a", 1), ("b", 1), (None, 1)])
    assert_same_rows(
        table.read_keys(create_increments_df(spark, (None, 0), ("x", 0))), [(None, 6)]
    )
    assert len(table.superseded_folders()) == 2


def test_compaction_requires_min_batch_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_table, "MIN_BATCHES_TO_COMPACT", 3)
    table = counters(spark, tmp_path)
    for batch_id, expected_superseded in enumerate([0, 0, 3, 3]):
        table.append(batch_id, create_increments_df(spark, ("a", 1)))
        table.compact_if_due()
        assert len(table.superseded_folders()) == expected_superseded
    assert_same_rows(table.read(), [("a", 4)])


def test_short_lived_scratch_deletes_only_its_own_folders(spark):
    outer_folder = scratch.create_scratch_folder(spark, "lasting")
    with scratch.short_lived_scratch():
        scoped_folder = scratch.create_scratch_folder(spark, "brief")
        assert storage.exists(spark, scoped_folder)
    assert storage.exists(spark, outer_folder) and not storage.exists(
        spark, scoped_folder
    )
    assert Path(outer_folder).parent == Path(
        storage.qualify_path(spark, scratch.get_shared_folder(spark))
    )


def test_cluster_requires_configured_shared_folder():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
