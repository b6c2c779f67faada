"""Tests for keyed table upserts: merge cost, compaction and recovery after interruption."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from quaystar.sinks.keyed import (
    DISCARD_COMPACTED_SETTING,
    MAX_PARTS_SETTING,
    PART,
    KeyedTable,
)
from quaystar.sinks.store import Store
from tests.plan_rules import physical_plan
from tests.support import row_multiset, make_df


@pytest.fixture
def table(store):
    return KeyedTable(store, "sales", ["id"])


@pytest.fixture
def few_parts(spark):
    spark.conf.set(MAX_PARTS_SETTING, "3")
    yield
    for setting in (MAX_PARTS_SETTING, DISCARD_COMPACTED_SETTING):
        spark.conf.unset(setting)


def make_history(spark, num_rows):
    return spark.range(num_rows).selectExpr("id", "md5(string(id)) AS note")


def make_batch(spark, notes):
    return make_df(spark, "id long, note string", notes.items()).coalesce(1)


def parquet_file_sizes(store):
    root = Path(
        urlparse(store.spark.catalog.getDatabase(store.sql_name).locationUri).path
    )
    return {path: path.stat().st_size for path in root.rglob("*.parquet")}


def test_merge_write_size_is_independent_of_table_size(spark):
    bytes_written = []
    for num_rows in (20_000, 200_000):
        table = KeyedTable(Store.scratch(spark), "sales", ["id"])
        table.merge(make_history(spark, num_rows))
        sizes_before = parquet_file_sizes(table.store)
        table.merge(make_batch(spark, dict.fromkeys(range(0, 20_000, 100), "new")))
        bytes_written.append(
            sum(parquet_file_sizes(table.store).values()) - sum(sizes_before.values())
        )
        assert (
            table.read().filter("note = 'new'").count() == 200
            and table.read().count() == num_rows
        )
    assert bytes_written[0] == bytes_written[1] < 10_000


def test_read_after_small_batch_does_not_shuffle_table(spark, table):
    table.merge(make_history(spark, 1000))
    table.merge(make_batch(spark, {1: "new"}))
    assert "SortMergeJoin" not in physical_plan(table.read())


def test_compacts_small_parts_without_rewriting_large_part(spark, table, few_parts):
    table.merge(make_history(spark, 20_000))
    base_files = set(table.read().inputFiles())
    expected = {}
    for batch_id in range(7):
        expected |= (notes := {batch_id % 3: f"batch {batch_id}", -1 - batch_id: None})
        table.merge(make_batch(spark, notes))
        assert len(table.store.partition_values(table.parts_table, PART)) <= 3
    assert row_multiset(table.read().filter("id < 3")) == dict.fromkeys(
        expected.items(), 1
    )
    assert base_files <= set(table.read().inputFiles())


def test_interrupted_compaction_leaves_rows_unchanged(spark, table, monkeypatch):
    for notes in ({1: "a", 2: "a"}, {1: "b"}, {}, {1: "c", 3: "c"}):
        table.merge(make_batch(spark, notes))
    expected = {(1, "c"): 1, (2, "a"): 1, (3, "c"): 1}
    original_drop = Store.drop_partition

    def drop_and_interrupt(*args):
        assert row_multiset(table.read()) == expected
        original_drop(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "drop_partition", drop_and_interrupt)
        table.fold()
    assert row_multiset(table.read()) == expected
    table.fold()
    assert row_multiset(table.read()) == expected
    assert table.store.partition_values(table.parts_table, PART) == {"0"}


def test_discard_compacted_limits_file_count_and_keeps_snapshots_from_other_runs(
    spark, table, few_parts
):
    spark.conf.set(DISCARD_COMPACTED_SETTING, "true")
    table.merge(make_batch(spark, {0: "first"}))
    other_run_dir = (
        next(iter(parquet_file_sizes(table.store))).parents[2]
        / "snapshot_of_another_run"
    )
    other_run_dir.mkdir()
    for batch_id in range(16):
        table.merge(make_batch(spark, {0: f"batch {batch_id}"}))
    assert len(parquet_file_sizes(table.store)) <= 8 and other_run_dir.exists()
    assert row_multiset(table.read()) == {(0, "batch 15"): 1}


def test_mixing_full_refresh_and_merge_on_same_table_raises(spark, store, table):
    batch_df = make_batch(spark, {1: "a"})
    store.replace("refreshed", batch_df)
    table.merge(batch_df)
    with pytest.raises(ValueError, match="not created for merges"):
        KeyedTable(store, "refreshed", ["id"]).merge(batch_df)
    with pytest.raises(ValueError, match="incremental loads"):
        store.replace(table.name, batch_df)
