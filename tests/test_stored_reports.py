"""Tests that reports on stored tables match the corresponding queries on the extracts."""

from datetime import date
from inspect import signature

import pytest

from quaystar.commands import QUERIES
from quaystar.model import EXTRACTS
from quaystar.plans.refresh import load_extracts
from quaystar.reports.stored import REPORTS, compute_report
from quaystar.sinks.store import Store
from quaystar.sources.extracts import read_all_raw
from tests.support import row_multiset


@pytest.fixture(scope="module")
def loaded(spark, small_extracts):
    store = Store.scratch(spark)
    load_extracts(store, read_all_raw(spark, small_extracts, EXTRACTS))
    return store


@pytest.mark.parametrize("name", REPORTS)
def test_registered_extracts_match_report_signature(name):
    report_fn, extracts = REPORTS[name]
    extract_by_param = dict(
        zip(("products", "warehouses", "orders", "deliveries", "movements"), EXTRACTS)
    )
    assert extracts == [
        extract_by_param[p]
        for p in signature(report_fn).parameters
        if p in extract_by_param
    ]


@pytest.mark.parametrize(
    "name, parameters",
    [
        ("product_month_scorecard", {}),
        ("dimension_fanout_audit", {}),
        ("demand_forecast", {"cutoff": date(2024, 6, 3)}),
    ],
)
def test_stored_report_matches_direct_query(
    spark, small_extracts, loaded, name, parameters
):
    expected_df = QUERIES[name](spark, small_extracts, **parameters)
    assert row_multiset(compute_report(loaded, name, **parameters)) == row_multiset(
        expected_df
    )
