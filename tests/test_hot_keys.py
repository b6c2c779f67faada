"""Tests for data skew: a hot key with a third of the rows must be spread across tasks."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id, when

from quaystar.operators.joins import Lookup, join_dimension, key_row_count
from quaystar.operators.ordering import top_n_per_group
from quaystar.sinks.keyed import KeyedTable
from quaystar.sinks.store import Store
from quaystar.streaming.jobs import find_slippages
from tests.plan_rules import physical_plan

ROWS = 120_000


@pytest.fixture
def session(spark):
    """Return a session with auto-broadcast disabled and AQE thresholds scaled to the test data."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
    )
    return session


def skewed_rows(session):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id") % 5000)
    return session.range(ROWS, numPartitions=8).withColumn("key", key)


def largest_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = df.groupBy(spark_partition_id()).agg(count("total").alias("rows")).collect()
    assert sum(size.rows for size in sizes) == ROWS
    return max(size.rows for size in sizes) / ROWS


def test_lookup_and_dimension_joins_avoid_plain_join_skew(session):
    df = skewed_rows(session)
    totals = df.groupBy("key").agg(key_row_count(), F.sum("id").alias("total"))
    assert largest_partition_share(df.join(totals, "key", "left")) > 1 / 3
    assert largest_partition_share(Lookup(totals, ["key"]).attach(df)) < 0.05
    assert largest_partition_share(join_dimension(df, totals, ["key"])) < 0.05


def test_keyed_table_read_spreads_hot_key_across_partitions(session):
    df = skewed_rows(session).selectExpr("key", "md5(string(id)) AS total")
    table = KeyedTable(
        Store.scratch(session), "sales", ["key"], "SELECT key, total FROM {rivals}"
    )
    table.merge(df.filter("key != 7"))
    table.merge(df.filter("key = 7"))
    assert largest_partition_share(table.read()) < 0.1


def test_slippage_alerts_avoid_skew_from_same_day_updates_to_one_delivery(session):
    df = skewed_rows(session)
    deliveries = df.selectExpr(
        "key AS id_commande",
        "DATE '2024-01-02' + int(id % 4) AS date_expedition",
        "DATE '2024-01-08' AS date_livraison",
    )
    updates = df.selectExpr(
        "key AS id_commande",
        "timestampadd(MICROSECOND, id, TIMESTAMP_NTZ '2024-01-07') AS recu_le",
        "DATE '2024-01-09' AS date_livraison",
    )
    alerts = find_slippages(deliveries, updates)
    assert largest_partition_share(alerts.withColumnRenamed("slip_days", "total")) < 0.1


@pytest.mark.parametrize("threshold, is_shuffled", [("10m", False), ("1k", True)])
def test_lookup_is_broadcast_only_below_size_threshold(session, threshold, is_shuffled):
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    df = skewed_rows(session)
    lookup = Lookup(
        df.groupBy("key").agg(key_row_count(), F.sum("id").alias("total")), ["key"]
    )
    assert ("SortMergeJoin" in physical_plan(lookup.attach(df))) == is_shuffled


def test_top_n_per_group_applies_limit_before_shuffle(session):
    plan = physical_plan(
        top_n_per_group(skewed_rows(session), ["key"], ["id"], 10, "position")
    )
    assert "WindowGroupLimit" in plan.partition("Exchange")[2]
