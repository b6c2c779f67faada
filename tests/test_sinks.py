"""Tests for the table store, analytics export and JDBC database sinks."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter

from quaystar.sinks.database import SETTINGS_PREFIX, Database, DatabaseLoadError
from quaystar.sinks.export import ExportTarget
from quaystar.sinks.store import Store, UnknownColumnError
from tests.support import as_text, row_multiset, failing, make_df

SCHEMA = "id int, `Quantité` bigint, note string"


@pytest.fixture
def rows(spark):
    return make_df(spark, SCHEMA, [(1, 10, "a"), (2, 20, "b")])


def test_store_preserves_schema_and_matches_columns_by_name(spark, store, rows):
    store.replace("Sales", rows)
    store.replace("SALES", make_df(spark, "`quantité` int, id int", [(30, 3)]))
    assert store.read("sales").dtypes == rows.dtypes
    assert as_text(store.read("sales")) == ["3|30|None"]


def test_unknown_column_or_failed_write_leaves_table_unchanged(store, rows):
    store.replace("sales", rows)
    with pytest.raises(UnknownColumnError, match="extra"):
        store.replace("sales", rows.selectExpr("*", "1 AS extra"))
    with pytest.raises(Exception, match="broken on purpose"):
        store.replace("sales", failing(rows))
    assert row_multiset(store.read("sales")) == row_multiset(rows)


def test_table_can_be_overwritten_by_self_referencing_query(store, rows):
    store.replace("sales", rows)
    original_files = store.read("sales").inputFiles()
    store.replace(
        "sales", store.sql("SELECT * FROM sales WHERE id > :least", {"least": 1})
    )
    assert as_text(store.read("sales")) == ["2|20|b"]
    (superseded,) = store.superseded_folders("sales")
    assert all(superseded.rpartition("/")[2] in file for file in original_files)


def test_sql_on_unknown_table_fails_and_preserves_current_database(spark, store):
    original_database = spark.catalog.currentDatabase()
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        store.sql("SELECT * FROM nowhere")
    assert spark.catalog.currentDatabase() == original_database


@pytest.mark.parametrize("format", ["parquet", "orc"])
def test_export_overwrites_data_and_schema(spark, dataset, rows, format):
    spark.range(5).write.saveAsTable(dataset.qualified("sales"))
    replace(dataset, format=format).replace_all({"sales": rows})
    assert dataset.read("sales").dtypes == rows.dtypes
    assert row_multiset(dataset.read("sales")) == row_multiset(rows)


def test_export_stops_at_first_failure_and_leaves_failed_table_unchanged(dataset, rows):
    dataset.replace_all({"second": rows})
    with pytest.raises(Exception, match="broken on purpose"):
        dataset.replace_all({"first": rows, "second": failing(rows), "third": rows})
    assert dataset.tables() == ["first", "second"]
    assert row_multiset(dataset.read("second")) == row_multiset(rows)


def test_export_interrupted_at_publish_preserves_existing_table(
    dataset, rows, monkeypatch
):
    def interrupt(*args):
        raise InterruptedError

    dataset.replace_all({"sales": rows})
    monkeypatch.setattr(Store, "publish", interrupt)
    with pytest.raises(InterruptedError):
        dataset.replace_all({"sales": rows.limit(1)})
    assert row_multiset(dataset.read("sales")) == row_multiset(rows)


def test_export_writes_to_external_catalog(spark, database):
    plugin = "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
    session = spark.newSession()
    session.conf.set("spark.sql.catalog.warehouse", plugin)
    session.conf.set("spark.sql.catalog.warehouse.url", database.url)
    target = ExportTarget(session, "warehouse", "APP", format=None)
    for num_rows in (5, 2):
        target.replace_all({"sales": session.range(num_rows)})
    assert as_text(target.read("sales")) == ["0", "1"]


@pytest.mark.parametrize("project, name", [("", "sales"), ("warehouse", None)])
def test_export_requires_project_and_dataset(spark, project, name):
    with pytest.raises(ValueError, match="is not set"):
        ExportTarget(spark, project, name)


def test_database_round_trips_values_and_rejects_oversized_strings(spark, database):
    schema = "name string, price decimal(18,2), sold boolean, day date"
    valid_rows = [
        ("Thé  ", Decimal("1.50"), True, date(1900, 1, 1)),
        ("😀" * 127 + "x", Decimal("-2.00"), False, date(2018, 11, 4)),
    ]
    oversized_rows = [("😀" * 128, Decimal(1), True, date(2024, 1, 1))]
    database.refresh("products", make_df(spark, schema, valid_rows[:1]))
    rejected_df = database.refresh(
        "products", make_df(spark, schema, valid_rows + oversized_rows)
    )
    assert row_multiset(database.read(spark, "products", "day")) == dict.fromkeys(
        valid_rows, 1
    )
    assert as_text(rejected_df, "too_long_columns") == ["['name']"]


def test_database_preserves_schema_and_matches_columns_by_name(
    spark, database, rows, caplog
):
    database.refresh("sales", rows)
    database.refresh("sales", make_df(spark, "note string, id int", [("c", 3)]))
    with pytest.raises(UnknownColumnError, match="extra"):
        database.refresh("sales", rows.selectExpr("*", "1 AS extra"))
    assert "could not load sales" in caplog.text
    assert as_text(database.query(spark, "SELECT * FROM sales")) == ["3|None|c"]


def test_database_round_trips_null_strings(spark, database):
    records = [("x", None, 1), (None, None, 2), ("y", "z", 3)]
    df = make_df(spark, "a string, b string, n int", records)
    database.refresh("sparse", df)
    assert row_multiset(database.read(spark, "sparse", "n")) == row_multiset(df)


def test_exists_raises_when_database_is_unreachable(spark, database):
    assert not database.exists(spark, "sales")
    with pytest.raises(Exception, match="not found"):
        Database("jdbc:derby:memory:never_created").exists(spark, "sales")


@pytest.mark.parametrize("faulty_loads", [1, 3])
def test_database_detects_duplicate_inserts_from_task_retries(
    spark, database, rows, monkeypatch, faulty_loads
):
    original_save = DataFrameWriter.save
    faults = iter([True] * faulty_loads)

    def save_twice(writer, **options):
        original_save(writer, **options)
        if options["mode"] == "overwrite" and next(faults, False):
            original_save(writer, **{**options, "mode": "append"})

    monkeypatch.setattr(DataFrameWriter, "save", save_twice)
    if faulty_loads == 1:
        database.refresh("sales", rows)
        assert row_multiset(database.read(spark, "sales", "id")) == row_multiset(rows)
    else:
        with pytest.raises(DatabaseLoadError):
            database.refresh("sales", rows)


def test_database_reads_session_config_and_hides_password_in_repr(spark):
    session = spark.newSession()
    with pytest.raises(ValueError, match="not set"):
        Database.from_session(session)
    # The URL and password are dummy test values.
    for name, value in {
        "url": "jdbc:none:x",
        "password": "made-up",
        "numPartitions": "3",
    }.items():
        session.conf.set(SETTINGS_PREFIX + name, value)
    database = Database.from_session(session)
    assert database == Database("jdbc:none:x", {"password": "made-up"}, 3)
    assert "made-up" not in repr(database)
