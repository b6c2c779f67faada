"""Tests for the batch refresh from CSV files to exported tables, and its post-load checks."""

import re
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from quaystar.model import EXTRACTS, ORDERS, PRODUCTS, WAREHOUSES
from quaystar.plans.quarantine import quarantine_table
from quaystar.plans.queries import table_preview
from quaystar.plans.refresh import (
    EXPORTED_TABLES,
    FACTS,
    STORED_TABLES,
    RefreshSettings,
    refresh,
)
from quaystar.quality.checks import (
    CheckFailed,
    require_clean,
    require_published,
    table_states,
)
from quaystar.quality.summaries import control_totals
from quaystar.runtime import list_subfolders
from quaystar.sinks.store import Store
from quaystar.sources.extracts import ExtractError, ExtractFolder
from tests.plan_rules import physical_plan
from tests.support import as_text, row_multiset, run_sql

LOAD_DATE = date(2025, 4, 1)
STORED_CONTROL_TOTALS = [
    "dim_entrepot|2|1000.00|2025-04-01",
    "dim_produit|3|24.50|2025-04-01",
    "fact_commandes|6|30.00|None",
    "fact_livraison|5|15.00|None",
    "fact_mouvement|6|-13.00|None",
    "stg_commandes|5|13.00|2025-04-01",
    "stg_livrasion|4|12.00|2025-04-01",
    "stg_mouvements|5|118.00|2025-04-01",
]
EXPECTED_CONTROL_TOTALS = [
    f"export|{line}" for line in STORED_CONTROL_TOTALS if not line.startswith("stg_")
]
EXPECTED_CONTROL_TOTALS += [f"store|{line}" for line in STORED_CONTROL_TOTALS]


@pytest.fixture
def settings(spark, shop_folder):
    return RefreshSettings.scratch(spark, ExtractFolder(str(shop_folder)), LOAD_DATE)


@pytest.fixture
def computed(monkeypatch):
    """Record the tables whose write plan has a shuffle or join, which excludes plain copies."""
    original_write = DataFrameWriter.parquet
    tables = set()

    def inspect_and_write(writer, path, **options):
        if "Exchange" in physical_plan(writer._df):
            tables.update(re.findall(r"(\w+)\.snapshots", path))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", inspect_and_write)
    return tables


def table_contents(store, dataset):
    stored = [*STORED_TABLES, *map(quarantine_table, EXTRACTS)]
    return list(
        map(as_text, [*map(store.read, stored), *map(dataset.read, EXPORTED_TABLES)])
    )


def test_refresh_writes_star_schema_to_store_database_and_export(
    spark, settings, database
):
    store, dataset = refresh(spark, replace(settings, database=database))
    assert as_text(control_totals(store, dataset)) == EXPECTED_CONTROL_TOTALS
    assert dataset.tables() == sorted(EXPORTED_TABLES)
    assert [store.read(quarantine_table(e)).count() for e in EXTRACTS] == [
        1,
        0,
        1,
        1,
        0,
    ]
    database_df = database.read(spark, "fact_livraison", "délai_livraison")
    assert row_multiset(database_df) == row_multiset(store.read("fact_livraison"))

    require_published(store, dataset)
    require_clean(store, LOAD_DATE)
    with pytest.raises(CheckFailed, match="stg_commandes fails load_date"):
        require_clean(store, date(2025, 4, 2))


def test_interrupted_refresh_exports_nothing_and_completes_on_rerun(
    spark, settings, caplog
):
    def interrupt_after_orders(table):
        if table == ORDERS.table:
            raise InterruptedError

    store, dataset = refresh(spark, replace(settings, load_date=date(2025, 3, 31)))
    with pytest.raises(InterruptedError):
        refresh(spark, settings, on_stored=interrupt_after_orders)
    assert "the refresh failed" in caplog.text
    assert (
        as_text(dataset.read(WAREHOUSES.table), "date_chargement") == ["2025-03-31"] * 2
    )
    assert as_text(store.read(ORDERS.table), "date_chargement") == ["2025-04-01"] * 5
    assert as_text(control_totals(*refresh(spark, settings))) == EXPECTED_CONTROL_TOTALS


def test_interrupted_stepwise_refresh_writes_only_published_tables(spark, settings):
    def interrupt_after_orders(table):
        if table == ORDERS.table:
            raise InterruptedError

    settings, store = replace(settings, stepwise=True), Store(spark, settings.store)
    with pytest.raises(InterruptedError):
        refresh(spark, settings, on_stored=interrupt_after_orders)
    snapshot_folders = list_subfolders(
        spark, spark.catalog.getDatabase(store.sql_name).locationUri
    )
    assert ORDERS.table in store.tables()
    assert snapshot_folders == [f"{table}.snapshots" for table in store.tables()]
    assert as_text(control_totals(*refresh(spark, settings))) == EXPECTED_CONTROL_TOTALS


@pytest.mark.parametrize("kind", ["awkward", "empty"])
def test_stepwise_refresh_matches_default_on_nulls_duplicates_and_empty_input(
    spark, request, kind
):
    files = ExtractFolder(request.getfixturevalue(f"{kind}_extracts"), "parquet")
    default_settings, other_settings = (
        RefreshSettings.scratch(spark, files, LOAD_DATE) for _ in range(2)
    )
    stepwise = refresh(spark, replace(other_settings, stepwise=True))
    assert table_contents(*stepwise) == table_contents(
        *refresh(spark, default_settings)
    )


def test_strict_stepwise_refresh_validates_all_extracts_before_any_write(
    spark, settings
):
    valid_first = replace(
        settings, extracts=(WAREHOUSES, ORDERS), strict=True, stepwise=True
    )
    with pytest.raises(ExtractError, match="cannot be typed"):
        refresh(spark, valid_first)
    assert Store(spark, settings.store).tables() == []


@pytest.mark.parametrize(
    "setting", ["base_folder", "store", "export_project", "export_dataset"]
)
def test_missing_setting_fails_before_any_write(spark, settings, setting):
    with pytest.raises(ValueError, match="is not set"):
        refresh(spark, replace(settings, **{setting: ""}))
    assert Store(spark, settings.store).tables() == []


def test_export_dataset_must_differ_from_store(spark, settings):
    with pytest.raises(ValueError, match="must not be the store"):
        refresh(spark, replace(settings, export_dataset=settings.store.upper()))
    assert Store(spark, settings.store).tables() == []


def test_missing_file_fails_before_any_write(spark, settings, shop_folder):
    (shop_folder / "mouvements.csv").unlink()
    with pytest.raises(ExtractError, match="mouvements.csv"):
        refresh(spark, settings)
    assert Store(spark, settings.store).tables() == []


def test_source_folder_can_be_overridden_per_extract(
    spark, shop_folder, tmp_path_factory
):
    orders_folder = tmp_path_factory.mktemp("other")
    (orders_folder / "commandes.csv").write_text(
        ",".join(ORDERS.columns) + "\nO9,A,W,1,2,2024-01-05\n"
    )
    files = ExtractFolder(str(shop_folder), elsewhere={ORDERS.name: str(orders_folder)})
    store, dataset = refresh(spark, RefreshSettings.scratch(spark, files, LOAD_DATE))
    assert as_text(store.read(ORDERS.table), "id_commande") == ["O9"]
    other_totals = control_totals(store, dataset).filter(
        "table_name NOT LIKE '%commandes'"
    )
    assert as_text(other_totals) == [
        line for line in EXPECTED_CONTROL_TOTALS if "commandes" not in line
    ]


def test_variant_refresh_recomputes_only_changed_tables_and_matches_full_refresh(
    spark, awkward_extracts, empty_extracts, computed
):
    files = ExtractFolder(awkward_extracts, "parquet")
    base_settings = RefreshSettings.scratch(spark, files, LOAD_DATE)
    refresh(spark, base_settings)
    computed.clear()
    files = replace(files, elsewhere={ORDERS.name: empty_extracts})
    variant = refresh(
        spark,
        RefreshSettings.scratch(spark, files, LOAD_DATE),
        variant_of=base_settings,
    )
    assert computed == {ORDERS.table, "fact_commandes"}
    full_refresh = refresh(spark, RefreshSettings.scratch(spark, files, LOAD_DATE))
    assert table_contents(*variant) == table_contents(*full_refresh)


def test_variant_refresh_recomputes_tables_affected_by_changed_settings(
    spark, settings, computed
):
    def refresh_variant(**overrides):
        computed.clear()
        variant_settings = RefreshSettings.scratch(
            spark, ExtractFolder(settings.base_folder), LOAD_DATE
        )
        refresh(spark, replace(variant_settings, **overrides), variant_of=settings)
        return computed

    refresh(spark, settings)
    products = replace(PRODUCTS, missing_tokens=("Bol",))
    assert refresh_variant(extracts=(products, *EXTRACTS[1:])) == {
        PRODUCTS.table,
        *FACTS,
    }
    assert refresh_variant(ignore_case=True) == set(FACTS)
    assert refresh_variant(load_date=date(2025, 4, 2)) == set(STORED_TABLES)
    with pytest.raises(ExtractError, match="cannot be typed"):
        refresh_variant(strict=True)


def test_strict_refresh_fails_on_malformed_value_before_any_write(spark, settings):
    with pytest.raises(ExtractError, match="cannot be typed"):
        refresh(spark, replace(settings, strict=True))
    assert Store(spark, settings.store).tables() == []


def test_empty_tables_warn_in_store_and_fail_in_export(
    spark, settings, shop_folder, caplog
):
    (shop_folder / "commandes.csv").write_text(",".join(ORDERS.columns) + "\n")
    store, dataset = refresh(spark, settings)
    spark.sql(f"DROP TABLE {store.qualified('FACT_Mouvement')}")
    assert as_text(table_states(store, dataset).filter("outcome <> 'ok'")) == [
        "export|fact_commandes|empty|fail",
        "store|fact_commandes|empty|warn",
        "store|fact_mouvement|absent|fail",
        "store|stg_commandes|empty|warn",
    ]
    with pytest.raises(CheckFailed, match="fact_mouvement is absent in the store"):
        require_published(store, dataset)
    assert "stg_commandes is empty in the store" in caplog.text


def test_preview_shows_one_complete_row_per_table(spark, any_extracts):
    cells = table_preview(spark, any_extracts).orderBy("column_position").collect()
    for extract in (ORDERS, PRODUCTS, WAREHOUSES):
        preview_row = tuple(
            row.cell for row in cells if row.table_name == extract.table
        )
        reference_sql = (
            f"SELECT COLUMNS(*)::VARCHAR, '2025-04-01' FROM clean_{extract.name}"
        )
        assert preview_row in (run_sql(any_extracts, reference_sql) or [()])
