"""Tests that larger inputs produce more partitions, not larger ones, using synthetic movements."""

import re

import pytest
from pyspark.sql.functions import (
    count_distinct,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from quaystar.model import MOVEMENTS, RECEIPT, SHIPMENT
from quaystar.operators.spreading import TASK_BYTES_SETTING, repartition_by_keys
from quaystar.plans.quarantine import quarantine_table
from quaystar.plans.refresh import load_extracts
from quaystar.reports import replenishment, stock
from quaystar.runtime import materialize, source_bytes
from quaystar.sinks.store import Store
from quaystar.sources.extracts import read_clean, read_raw
from tests.plan_rules import physical_plan

ROWS = 20_000


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Write two extracts, the second with four times the products and movements of the first."""

    def write_extract(num_rows):
        folder = tmp_path_factory.mktemp("movements")
        spark.range(num_rows, numPartitions=1).selectExpr(
            "md5(string(id DIV 4)) AS id_produit",
            "'W' AS id_entrepot",
            f"if(id % 2 = 0, '{SHIPMENT}', '{RECEIPT}') AS type_mouvement",
            "string(1 + id % 7) AS quantite",
            "concat('0', 1 + id % 4, '/01/2024') AS date_mouvement",
        ).write.parquet(f"{folder}/{MOVEMENTS.name}.parquet")
        return str(folder)

    return write_extract(ROWS), write_extract(4 * ROWS)


@pytest.fixture
def session(spark, folders):
    """Return a session in which the smaller extract needs more tasks than there are cores."""
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    input_bytes = source_bytes(read_raw(session, folders[0], MOVEMENTS))
    session.conf.set(TASK_BYTES_SETTING, input_bytes // (cores + 1))
    return session


def largest_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    )


def shuffle_partition_counts(df):
    return list(
        map(int, re.findall(r"hashpartitioning\(.*, (\d+)\), ", physical_plan(df)))
    )


def assert_partitions_scale_with_input(session, folders, report, shuffles):
    small_df, large_df = (
        report(read_clean(session, folder, MOVEMENTS)) for folder in folders
    )
    assert largest_partition_size(large_df) < 1.5 * largest_partition_size(small_df)
    assert min(shuffle_partition_counts(large_df)) > 2 * max(
        shuffle_partition_counts(small_df)
    )
    assert len(shuffle_partition_counts(large_df)) == shuffles


def test_cleaning_partition_count_scales_with_input(session, folders):
    assert_partitions_scale_with_input(
        session, folders, lambda movements: movements, shuffles=1
    )


def test_join_size_sums_sources_and_unknown_size_uses_session_shuffle_partitions(
    session, folders
):
    small_df, large_df = (read_raw(session, folder, MOVEMENTS) for folder in folders)
    assert source_bytes(small_df.join(large_df, "id_produit")) == sum(
        map(source_bytes, (small_df, large_df))
    )
    unknown_size_df = session.createDataFrame(
        session.sparkContext.parallelize([(1,)]), "`a.key` int"
    )
    session.conf.set("spark.sql.shuffle.partitions", "5")
    assert shuffle_partition_counts(
        repartition_by_keys(unknown_size_df, ["a.key"])
    ) == [5]


def test_fifo_partition_count_scales_with_input(session, folders):
    assert_partitions_scale_with_input(
        session, folders, replenishment.fifo_allocation, shuffles=2
    )


def test_daily_balance_partition_count_scales_with_input(session, folders):
    assert_partitions_scale_with_input(
        session, folders, stock.daily_balance, shuffles=2
    )


def test_stockout_partition_count_scales_with_input(session, folders):
    assert_partitions_scale_with_input(
        session, folders, stock.stockout_episodes, shuffles=1
    )


def test_load_keeps_each_product_in_one_file_unless_skewed(session, folders):
    uniform_df = read_raw(session, folders[0], MOVEMENTS)
    row_id = monotonically_increasing_id().cast("string")
    skewed_df = uniform_df.coalesce(1).withColumns(
        {"id_produit": lit("crowded"), "quantite": row_id}
    )
    # Deliberately malformed rows, which should be quarantined.
    malformed_df = uniform_df.withColumns(
        {"id_produit": lit("NA"), "quantite": lit("2 kg")}
    )
    input_df = uniform_df.union(skewed_df).union(malformed_df)
    store = Store.scratch(session)
    load_extracts(store, [(MOVEMENTS, materialize(input_df.union(input_df)))])

    stored_df = store.read(MOVEMENTS.table).select("id_produit", "_metadata.file_name")
    file_counts = dict(
        stored_df.groupBy("id_produit").agg(count_distinct("file_name")).collect()
    )
    assert file_counts.pop("crowded") > session.sparkContext.defaultParallelism
    assert set(file_counts.values()) == {1}
    assert (
        stored_df.count() == store.read(quarantine_table(MOVEMENTS)).count() == 2 * ROWS
    )
