"""Tests for incremental loads: results, idempotent replays and recovery after interruption."""

from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest

from quaystar.incremental.month_reload import summarize_loaded_months, reload_months
from quaystar.incremental.order_totals import SUMS_TABLE, OrderTotals
from quaystar.incremental.restatements import (
    CurrentDeliveries,
    CurrentProducts,
    product_history,
)
from quaystar.model import (
    DELIVERIES,
    DELIVERY_UPDATES,
    MOVEMENTS,
    ORDERS,
    PRODUCT_UPDATES,
    PRODUCTS,
    WAREHOUSES,
)
from quaystar.plans.quarantine import append_to_quarantine, quarantine_table
from quaystar.sources.extracts import read_clean
from tests.support import as_text, make_clean_df, make_raw_df


def product_line(id, name, received_at=""):
    return f"{id}|{name}|Maison|1|true|2020-01-01|{received_at}".rstrip("|")


def delivery_line(id, status, received_at=""):
    return (
        f"{id}|K|A|01/01/2024|02/01/2024|03/01/2024|1|{status}|W|{received_at}".rstrip(
            "|"
        )
    )


def apply_in_order(target, order, base_df, newer_df, older_df):
    """Apply one step to `target` for each letter in `order`, then return `target`.

    L loads the base listings; N, O and E merge the newer, older or an empty batch; F compacts.
    """
    steps = {
        "L": lambda: target.add_listings(base_df),
        "N": lambda: target.merge(newer_df),
        "O": lambda: target.merge(older_df),
        "E": lambda: target.merge(older_df.limit(0)),
        "F": target.table.fold,
    }
    for step_code in order:
        steps[step_code]()
    return target


@pytest.mark.parametrize("order", ["LNOENL", "NL", "ONFL", "LOFNF"])
def test_product_upsert_keeps_latest_record_regardless_of_batch_order_or_replay(
    spark, store, order
):
    base_df = make_clean_df(
        spark,
        PRODUCTS,
        product_line("A", "a"),
        product_line("A", "b"),
        product_line("B", "z"),
    )
    newer_df = make_clean_df(
        spark, PRODUCT_UPDATES, *(product_line(id, "new", "2024-02-01") for id in "BC")
    )
    older_df = make_clean_df(
        spark, PRODUCT_UPDATES, *(product_line(id, "old", "2024-01-01") for id in "BC")
    )
    current = apply_in_order(CurrentProducts(store), order, base_df, newer_df, older_df)
    assert as_text(current.read(), "id_produit", "nom_produit", "action") == [
        "A|b|kept",
        "B|new|updated",
        "C|new|inserted",
    ]


@pytest.mark.parametrize("order", ["LNON", "NFOLL"])
def test_delivery_upsert_deduplicates_only_updated_keys(spark, store, order):
    base_df = make_clean_df(
        spark, DELIVERIES, *(delivery_line(id, s) for id in (1, 2) for s in "xy")
    )
    update_lines = (
        delivery_line(id, "livré", "2024-02-01") for id in ("02", -(10**12))
    )
    newer_df = make_clean_df(spark, DELIVERY_UPDATES, *update_lines)
    older_df = make_clean_df(
        spark, DELIVERY_UPDATES, delivery_line(2, "périmé", "2024-01-01")
    )
    current = apply_in_order(
        CurrentDeliveries(store), order, base_df, newer_df, older_df
    )
    assert as_text(current.read(), "id_commande", "statut_livraison") == [
        "-1000000000000|livré",
        "1|x",
        "1|y",
        "2|livré",
    ]


def test_history_skips_noop_updates_and_records_revert_as_new_version(spark):
    names = {"2024-01-01": "a", "2024-02-01": "b", "2024-03-01": "b", "2024-04-01": "a"}
    updates = make_clean_df(
        spark,
        PRODUCT_UPDATES,
        *(product_line("A", name, ts) for ts, name in names.items()),
    )
    history = product_history(
        make_clean_df(spark, PRODUCTS, product_line("A", "a")), updates
    )
    assert as_text(
        history, "version", "nom_produit", "valid_from", "valid_to", "is_current"
    ) == [
        "1|a|None|2024-02-01 00:00:00|False",
        "2|b|2024-02-01 00:00:00|2024-04-01 00:00:00|False",
        "3|a|2024-04-01 00:00:00|None|True",
    ]


def test_order_totals_handle_overlapping_replayed_and_interrupted_batches(
    spark, store, shop_folder
):
    orders, *dimensions = (
        read_clean(spark, str(shop_folder), extract)
        for extract in (ORDERS, PRODUCTS, WAREHOUSES)
    )
    totals = OrderTotals(store)
    totals.add(orders.filter("id_commande IN ('O2', 'O3')"))
    totals.stage_unseen(orders.filter("id_commande <= 'O3'"))
    for _ in range(2):
        totals.add(orders)
    assert store.read(ORDERS.table).count() == 5
    assert as_text(totals.read(*dimensions)) == [
        "A1|5|22.50|6|101.75",
        "A2|8|80.00|6|101.75",
        "A8|5|1.25|6|101.75",
        "A9|-1|-2.00|6|101.75",
    ]


def test_batch_with_late_arriving_order_reads_only_affected_partitions(spark, store):
    order_lines = [f"O{month}|A|W|1|1|2024-{month:02}-15" for month in range(1, 13)]
    totals = OrderTotals(store)
    totals.add(make_clean_df(spark, ORDERS, *order_lines))
    for file in store.read(ORDERS.table).inputFiles():
        if "month=2024-01" not in file and "month=2024-12" not in file:
            Path(urlparse(file).path).write_text(
                "corrupted on purpose, so that reading it fails"
            )
    totals.add(
        make_clean_df(
            spark, ORDERS, order_lines[0], order_lines[-1], "late|A|W|1|1|2024-01-15"
        )
    )
    assert as_text(store.read(SUMS_TABLE), "orders") == ["13"]


def test_reload_overwrites_only_affected_month_partitions(spark, store):
    initial_lines = ["A|W|x|1|31/01/2024", "A|W|x|2|01/02/2024", "B|W|x|4|29/02/2024"]
    reload_months(
        store, make_clean_df(spark, MOVEMENTS, *initial_lines), date(2025, 3, 31)
    )
    files_before = set(store.read(MOVEMENTS.table).inputFiles())
    corrected_df = make_clean_df(
        spark, MOVEMENTS, "A|W|x|8|15/02/2024", "A|W|x|16|01/03/2024"
    )
    for _ in range(2):
        reload_months(store, corrected_df, date(2025, 4, 1))
    assert as_text(summarize_loaded_months(store)) == [
        "2024-01-01|1|1|2025-03-31",
        "2024-02-01|1|8|2025-04-01",
        "2024-03-01|1|16|2025-04-01",
    ]
    (unchanged_file,) = files_before & set(store.read(MOVEMENTS.table).inputFiles())
    assert "month=2024-01-01" in unchanged_file


def test_quarantine_keeps_earlier_batches_and_ignores_replays(spark, store):
    # The quantities are deliberately malformed.
    first_batch = ["A|W|x|one|01/01/2024"] * 2
    second_batch = ["A|W|x|two|01/01/2024"]
    for batch in (first_batch, second_batch, first_batch):
        append_to_quarantine(store, MOVEMENTS, make_raw_df(spark, MOVEMENTS, *batch))
    assert as_text(store.read(quarantine_table(MOVEMENTS)), "quantite") == [
        "one",
        "one",
        "two",
    ]
