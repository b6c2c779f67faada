"""Tests comparing reports with hand-calculated values, independent of any reference query."""

from datetime import date, timedelta

import pytest

from quaystar.model import DELIVERIES, MOVEMENTS, ORDERS, PRODUCTS, WAREHOUSES
from quaystar.quality.changes import diff_tables
from quaystar.reports import (
    backtest,
    catalogue,
    deliveries,
    replenishment,
    sales,
    stock,
)
from quaystar.sources.extracts import read_clean
from tests.support import as_text, make_clean_df


def make_orders(spark, *rows):
    """Build orders for warehouse W from 'product|units|total|day' strings."""
    lines = (f"O{index}|{row.replace('|', '|W|', 1)}" for index, row in enumerate(rows))
    return make_clean_df(spark, ORDERS, *lines)


def make_movements(spark, *rows):
    """Build 2024 movements for warehouse W from 'product|type|units|day/month' strings."""
    return make_clean_df(
        spark, MOVEMENTS, *(f"{row.replace('|', '|W|', 1)}/2024" for row in rows)
    )


def delivery_line(client, day, product="A", status="livré"):
    return f"1|{client}|{product}|{day}|{day}|{day}|1|{status}|W"


def test_rollup_distinguishes_null_values_from_subtotals(spark, shop_folder):
    tables = (
        read_clean(spark, str(shop_folder), e) for e in (ORDERS, PRODUCTS, WAREHOUSES)
    )
    rollup = sales.revenue_rollup(*tables).filter("level IN (3, 5, 6, 7)")
    columns = (
        "level",
        "month",
        "pays",
        "categorie",
        "orders",
        "quantite",
        "ca",
        "products",
    )
    assert as_text(rollup, *columns) == [
        "3|2023-12-01|None|None|1|2|9.00|1",
        "3|2024-02-01|None|None|1|3|13.50|1",
        "3|2024-08-01|None|None|3|8|39.25|3",
        "5|None|None|None|2|2|11.50|2",
        "5|None|Valdorie|None|3|11|50.25|3",
        "6|None|None|Maison|1|4|40.00|1",
        "6|None|None|None|2|4|-0.75|2",
        "6|None|None|Épicerie|2|5|22.50|1",
        "7|None|None|None|5|13|61.75|4",
    ]


def test_stockout_lasts_until_restock_or_end_of_data(spark):
    movements = make_movements(
        spark,
        "A|réception|5|01/01",
        "A|expédition|5|03/01",
        "A|expédition|2|04/01",
        "A|réception|9|10/01",
        "A|expédition|8|20/01",
        "B|stockage|1|31/01",
    )
    assert as_text(stock.stockout_episodes(movements)) == [
        "A|W|2024-01-03|2024-01-10|7|-2",
        "A|W|2024-01-20|None|12|-1",
    ]


def test_reorder_point_includes_zero_demand_days(spark):
    # Demand over the four days is 0, 0, 0 and 8: mean 2, sample standard deviation 4.
    orders = make_orders(
        spark, "A|5|1|2024-01-10", "A|3|1|2024-01-10", "A|99|1|2024-01-06"
    )
    for units, must_reorder in ((35, True), (36, False)):
        movements = make_movements(spark, f"A|réception|{units}|01/01")
        points = replenishment.reorder_points(orders, movements, 9, 1.5, history_days=4)
        assert as_text(points) == [f"A|W|2.0|4.0|36.0|{units}|{must_reorder}"]


def test_stock_becomes_dormant_at_90_idle_days(spark):
    receipts = (f"{product}|réception|10|01/01" for product in "ABCDE")
    shipments = "A|expédition|1|02/10", "B|expédition|1|03/10", "E|expédition|10|02/01"
    movements = make_movements(spark, *receipts, *shipments, "F|stockage|1|31/12")
    orders = make_orders(spark, "C|1|1|2024-10-03", "D|1|1|2024-10-02")
    assert as_text(replenishment.dormant_stock(movements, orders)) == [
        "A|W|9|2024-10-02|90",
        "D|W|10|None|365",
    ]


def test_fill_rate_uses_daily_opening_stock(spark):
    movements = make_movements(spark, "A|réception|10|01/01", "A|expédition|7|02/01")
    order_rows = (
        "A|4|1|2024-01-01",
        "A|7|1|2024-01-02",
        "A|5|1|2024-01-03",
        "A|-9|1|2024-01-03",
    )
    rates = replenishment.fill_rates(make_orders(spark, *order_rows), movements)
    assert as_text(rates) == ["W|2024-01-01|16|10|2|0.625"]


def test_catalogue_diff_reports_change_type_and_changed_columns(spark):
    def make_products(*rows):
        return make_clean_df(
            spark, PRODUCTS, *(f"{row}|true|2020-01-01" for row in rows)
        )

    before = make_products("A|Bol|Maison|1", "B|Thé|Épicerie|2", "C|Sel|Épicerie|3")
    after = make_products("A|Bol|Maison|1.00", "B|Thé|Épicerie|2.5", "D|Riz|Épicerie|4")
    assert as_text(diff_tables(before, after, ["id_produit"])) == [
        "B|changed|1|1|0|prix_unitaire",
        "C|removed|1|0|0|",
        "D|added|0|1|0|",
    ]


def test_price_volume_bridge_rounds_half_away_from_zero_and_reconciles(spark):
    orders = make_orders(
        spark,
        *("A|10|100|2023-05-01", "A|12|132|2024-05-01", "A|7|70|2022-05-01"),
        *("B|2|-0.05|2023-05-01", "B|1|1|2024-05-01"),
        *("C|3|30|2024-05-01", "D|0|8|2023-05-01", "D|2|5|2024-05-01"),
    )
    assert as_text(sales.price_volume_bridge(orders)) == [
        "A|10|12|100.00|132.00|20.00|12.00|0.00",
        "B|2|1|-0.05|1.00|0.02|1.03|0.00",
        "C|0|3|0.00|30.00|0.00|0.00|30.00",
        "D|0|2|8.00|5.00|0.00|0.00|-3.00",
    ]


def test_cohorts_include_months_without_orders(spark):
    df = make_clean_df(
        spark,
        DELIVERIES,
        delivery_line("K1", "30/11/2023"),
        delivery_line("K1", "02/01/2024", status="en retard"),
        delivery_line("K2", "01/11/2023"),
        delivery_line("K3", "31/12/2023"),
        delivery_line("K3", "31/12/2023", status="en retard"),
    )
    assert as_text(deliveries.cohort_retention(df)) == [
        "2023-11-01|False|0|2|2|1.0",
        "2023-11-01|False|1|2|0|0.0",
        "2023-11-01|False|2|2|1|0.5",
        "2023-12-01|True|0|1|1|1.0",
        "2023-12-01|True|1|1|0|0.0",
    ]


def test_backtest_treats_unmet_demand_as_lost_sales_until_replenishment(spark):
    # Demand of one unit per day gives a reorder level of 16, so opening stock is 32.
    history = (f"A|1|1|{date(2023, 12, 31) - timedelta(days)}" for days in range(182))
    backtest_rows = (
        "A|16|1|2024-01-01",
        "A|20|1|2024-01-02",
        "A|1|1|2024-01-17",
        "A|2|1|2024-01-18",
    )
    orders = make_orders(
        spark, *history, *backtest_rows, "A|30|1|2024-12-31", "B|5|1|2024-03-01"
    )
    (row,) = backtest.replenishment_backtest(orders).collect()
    assert row[:-1] == ("A", "W", 16, 69, 64, 2, 2)
    assert row.mean_stock == pytest.approx((16 + 348 * 30) / 366)


def test_storage_zone_links_require_two_percent_jaccard_similarity(spark):
    purchases = [(n, "A") for n in range(100)] + [(n, "B") for n in (0, 1)]
    purchases += [(n, "C") for n in (2, 3, 100)]
    df = make_clean_df(
        spark,
        DELIVERIES,
        *(delivery_line(f"K{n}", "01/01/2024", item) for n, item in purchases),
    )
    assert as_text(catalogue.storage_zones(df)) == ["A|A|2|1", "B|A|2|1", "C|C|1|0"]
