"""Tests comparing sketch estimates and samples with exact results."""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import mean

import pytest
from pyspark.sql.functions import col, expr, lit

from quaystar.model import DELIVERIES
from quaystar.quality.queries import stratified_audit_sample
from quaystar.quality.rules import audit_sample
from quaystar.reports import queries, sketches
from quaystar.sources.extracts import read_clean
from tests.plan_rules import physical_plan
from tests.support import row_multiset, run_sql, run_statement

PACKAGE = "quaystar.reports"


@pytest.fixture(params=["medium", "awkward", "empty"])
def extracts(request):
    return request.getfixturevalue(f"{request.param}_extracts")


def test_approx_distinct_clients_is_within_five_percent(spark, extracts):
    exact = {
        row[:4]: row[4]
        for row in run_statement(extracts, PACKAGE, "exact_distinct_clients")
    }
    estimates = {
        row[:4]: row[4]
        for row in queries.approx_distinct_clients(spark, extracts).collect()
    }
    assert estimates == pytest.approx(exact, rel=0.05, abs=2)


def test_client_sketches_from_separate_batches_are_mergeable(spark, awkward_extracts):
    deliveries = read_clean(spark, awkward_extracts, DELIVERIES)
    batches = (deliveries.filter("quantite < 5"), deliveries.filter("quantite >= 5"))
    first_sketches, second_sketches = map(sketches.client_sketches, batches)
    merged_df = sketches.estimate_distinct_clients(
        first_sketches.union(second_sketches)
    )
    assert row_multiset(merged_df) == row_multiset(
        sketches.estimate_distinct_clients(sketches.client_sketches(deliveries))
    )


def test_quantiles_are_observed_values_within_rank_tolerance(spark, extracts):
    values_by_warehouse = dict(run_statement(extracts, PACKAGE, "sorted_order_values"))
    estimates = queries.approx_order_value_quantiles(spark, extracts).collect()
    assert (
        len(estimates)
        == len({row[:2] for row in estimates})
        == 3 * len(values_by_warehouse)
    )
    for warehouse_id, percentile, order_count, value in estimates:
        values = values_by_warehouse[warehouse_id]
        tolerance = 0.002 * order_count + 1
        assert order_count == len(values) and value in values
        min_rank = bisect_left(values, value) + 1
        max_rank = bisect_right(values, value)
        assert (
            min_rank - tolerance
            <= order_count * percentile / 100
            <= max_rank + tolerance
        )


def test_quantiles_stay_accurate_when_input_far_exceeds_sketch_size(spark):
    orders = spark.range(1, 10**6 + 1).select(
        lit("W").alias("id_entrepot"),
        col("id").cast("decimal(18,2)").alias("prix_total"),
    )
    for row in sketches.order_value_quantiles(orders).collect():
        assert abs(row.prix_total - row.percentile * 10**4) <= 2000


def test_finds_hot_keys_when_cardinality_far_exceeds_counter_count(spark):
    client_expr = "CASE WHEN id < 500 THEN 'early' WHEN id % 199 = 0 THEN 'spread' ELSE string(id) END"
    df = spark.range(100_000, numPartitions=7).select(
        expr(client_expr).alias("id_client")
    )
    assert row_multiset(sketches.hot_keys(df, "id_client")) == {
        ("early", 500, 100_000): 1,
        ("spread", 500, 100_000): 1,
    }


def test_single_scan_finds_all_hot_keys_and_overestimates_by_under_ten_percent(spark):
    client_expr = """CASE WHEN id < 1000 THEN 'early' WHEN id > 199100 THEN 'short'
        WHEN id % 198 = 0 THEN 'spread' ELSE string(id) END"""
    product_expr = (
        "CASE id % 4 WHEN 0 THEN 'NA' WHEN 1 THEN 'bulk' WHEN 2 THEN string(id) END"
    )
    df = spark.range(200_000, numPartitions=7).selectExpr(
        f"{client_expr} AS client",
        f"{product_expr} AS `product.id`",
        "string(NULL) AS unused",
    )
    estimates = sorted(sketches.estimate_hot_keys(df, df.columns).collect())
    assert [(row.column_name, row.id_value, row.total_rows) for row in estimates] == [
        ("client", "early", 200_000),
        ("client", "spread", 200_000),
        ("product.id", "bulk", 100_000),
    ]
    for row, exact_count in zip(estimates, (1000, 1000, 50_000)):
        assert 0 <= row.estimated_rows - exact_count < row.total_rows / 2000


def test_approx_hot_keys_scans_each_extract_once(spark, small_extracts):
    assert (
        physical_plan(queries.approx_hot_keys(spark, small_extracts)).count("FileScan")
        == 3
    )


def test_stratified_sample_has_expected_size_and_is_unbiased(spark, extracts):
    strata = defaultdict(list)
    for row in run_sql(extracts, "FROM clean_livrasion ORDER BY date_commande"):
        strata[row[-1], row[-2]].append(row)
    sample = stratified_audit_sample(spark, extracts).collect()
    percentile_ranks = []
    assert sorted(row[:4] for row in sample) == sorted(
        (*stratum, draw, len(rows))
        for stratum, rows in strata.items()
        for draw in range(1, min(20, len(rows)) + 1)
    )
    sampled_rows = {
        tuple(row[name] for name in DELIVERIES.columns): row for row in sample
    }
    assert len(sampled_rows) == len(sample)
    for values, row in sampled_rows.items():
        assert values in strata[row[:2]]
        dates = sorted(delivery[3] for delivery in strata[row[:2]])
        order_date = row.date_commande
        percentile_ranks.append(
            (bisect_left(dates, order_date) + bisect_right(dates, order_date))
            / 2
            / len(dates)
        )
    assert not percentile_ranks or abs(mean(percentile_ranks) - 0.5) <= 1.5 / math.sqrt(
        len(percentile_ranks)
    )


def test_sample_depends_on_seed_not_partitioning(spark, awkward_extracts):
    deliveries = read_clean(spark, awkward_extracts, DELIVERIES)
    sample = row_multiset(audit_sample(deliveries, per_stratum=3))
    assert (
        row_multiset(audit_sample(deliveries.repartition(5), per_stratum=3)) == sample
    )
    assert row_multiset(audit_sample(deliveries, per_stratum=3, seed=8)) != sample
