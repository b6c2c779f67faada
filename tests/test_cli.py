"""Tests for the CLI, run in-process against the sample shop extracts."""

import shlex

import pytest

from quaystar.cli import main
from quaystar.plans.refresh import copy_to_database
from quaystar.quality.checks import CheckFailed
from quaystar.runtime import unique_name
from quaystar.sinks.database import URL_SETTING
from quaystar.sinks.store import Store, UnknownColumnError
from tests.shop import SHOP_EXTRACTS
from tests.support import as_text


@pytest.fixture
def store(spark):
    """Return a persistent store, since every command deletes the scratch files."""
    return Store(spark, unique_name("shop"))


@pytest.fixture
def run(store, capsys):
    def run_command(command):
        main([*shlex.split(command), "--store", store.namespace])
        return capsys.readouterr().out

    return run_command


def test_refresh_check_query_and_score_end_to_end(run, store, shop_folder):
    export_args = (
        f"--export-project spark_catalog --export-dataset {store.namespace}_analytics"
    )
    run(f"refresh --base-folder {shop_folder} {export_args} --load-date 2025-04-01")
    run(f"check {export_args} --loaded-on 2025-04-01")
    with pytest.raises(CheckFailed):
        run(f"check {export_args}_elsewhere")
    assert run(f"totals {export_args}").count("1000.00") == 2
    assert "Valdorie" in run("preview dim_entrepot")
    assert "101.75" in run(
        "sql 'SELECT CA FROM fact_commandes WHERE id_produit = :id' --set id=A1"
    )

    for year in (2023, 2024):
        run(f"report inventory_turnover --set year={year} --into turnover")
    assert as_text(store.read("turnover"), "id_produit", "shipped") == [
        "A1|45",
        "A2|0",
        "A8|0",
    ]
    (superseded_path,) = run("superseded").splitlines()
    assert "/turnover.snapshots/" in superseded_path

    run(f"train late_risk --model {shop_folder}/model")
    run(f"score late_risk --model {shop_folder}/model --into risks")
    assert as_text(
        store.read("risks").filter("risk BETWEEN 0 AND 1"), "id_commande"
    ) == ["3"]


def test_stepwise_refresh_keeps_extracts_loaded_before_failure(run, store, shop_folder):
    store.create().replace("stg_commandes", store.spark.range(1))
    export_args = (
        f"--export-project spark_catalog --export-dataset {store.namespace}_analytics"
    )
    with pytest.raises(UnknownColumnError):
        run(f"refresh --base-folder {shop_folder} {export_args} --stepwise")
    assert store.exists("dim_produit") and not store.exists("stg_livrasion")


def test_checks_and_queries_database_copy(
    spark, run, store, shop_folder, database, caplog
):
    export_args = (
        f"--export-project spark_catalog --export-dataset {store.namespace}_analytics"
    )
    run(f"refresh --base-folder {shop_folder} {export_args}")
    spark.conf.set(URL_SETTING, database.url)
    try:
        with pytest.raises(CheckFailed, match="the database lacks dim_produit"):
            run(f"check {export_args} --database")
        copy_to_database(store, database)
        orders = store.read("stg_commandes")
        warehouses = store.read("dim_entrepot")
        database.refresh("STG_Commandes", orders.limit(0))
        database.refresh(
            "dim_entrepot", warehouses.union(warehouses).filter("id_entrepot = 'W1'")
        )
        caplog.clear()
        run(f"check {export_args} --database")
        assert [r.message for r in caplog.records if r.levelname == "WARNING"] == [
            "dim_entrepot is different in the database: 1 rows are missing, 1 are extra",
            "stg_commandes is empty in the database: 5 rows are missing, 0 are extra",
        ]
        assert "101.75" in run("""sql 'SELECT "CA" FROM fact_commandes' --database""")
    finally:
        spark.conf.unset(URL_SETTING)


def test_query_and_infer_run_without_refresh(run, store, shop_folder):
    run(f"query cleaning_audit --base-folder {shop_folder} --into audit")
    assert "commandes|8|1|1|1|5" in as_text(store.read("audit"))
    run(f"infer {shop_folder}/mouvements.csv --separator ';' --into types")
    non_string_types_df = store.read("types").filter("sql_type <> 'NVARCHAR(255)'")
    assert as_text(non_string_types_df, "column_name", "sql_type") == ["quantite|INT"]


def test_ingest_increment_stream_and_adopt_load_files(run, store, tmp_path):
    for folder in ("drop/mouvements", "mouvements.csv"):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "first.csv").write_text(
            SHOP_EXTRACTS["mouvements"], encoding="utf-8"
        )
    run(f"ingest mouvements --drop-folder {tmp_path}/drop")
    run(f"increment mouvements --base-folder {tmp_path}")
    run(f"stream stock --base-folder {tmp_path} --checkpoints {tmp_path}/state")
    tables = ("file_audit", "dropped_mouvements", "stg_mouvements", "stock_levels")
    assert [store.read(table).count() for table in tables] == [1, 5, 5, 4]
    table_name, *columns = run(f"adopt --drop-folder {tmp_path}/drop").split()
    assert "quantite:INT" in columns and store.read(table_name).count() == 5
