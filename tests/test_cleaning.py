"""Tests for type casting and cleaning. Values are synthetic and many are deliberately malformed."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, current_date

from quaystar import model
from quaystar.functions.cells import Cell
from quaystar.model import LOAD_DATE, MISSING_TOKENS, MOVEMENTS, ORDERS, WAREHOUSES
from quaystar.operators.cleaning import (
    clean_rows,
    clean_table,
    get_rejected_rows,
    with_load_date,
    cast_rows,
)
from quaystar.quality.checks import checks_by_stage, cleaning_checks
from quaystar.sources.extracts import read_clean, read_raw
from tests.awkward import MALFORMED_VALUES
from tests.plan_rules import physical_plan
from tests.support import as_text, row_multiset, make_clean_df, make_df, make_raw_df

PARSED_VALUES = {
    model.TEXT: {"na": "na", " ": " ", "NONE": "NONE", "007": "007", "é ": "é "},
    model.INT: {
        "007": 7,
        " +5 ": 5,
        "-2147483648": -(2**31),
        "0" * 30 + "1": 1,
        "-0": 0,
    },
    model.BIGINT: {"2147483648": 2**31, "-9223372036854775808": -(2**63)},
    model.MONEY: {
        "12.5": Decimal("12.50"),
        " -3 ": Decimal(-3),
        "9" * 16: Decimal("9" * 16),
    },
    model.FLAG: {"TRUE": True, "fAlSe": False},
    model.ISO_DATE: {"1900-01-01": date(1900, 1, 1), "2000-02-29": date(2000, 2, 29)},
    model.DMY_DATE: {"03/02/2024": date(2024, 2, 3), "31/12/2099": date(2099, 12, 31)},
}


@pytest.mark.parametrize("kind", PARSED_VALUES)
def test_classifies_cells_as_missing_valid_or_malformed(spark, kind):
    expected = {
        text: (False, True, False, value) for text, value in PARSED_VALUES[kind].items()
    }
    expected |= dict.fromkeys([None, *MISSING_TOKENS], (True, False, False, None))
    expected |= dict.fromkeys(
        MALFORMED_VALUES.get(kind, []), (False, False, True, None)
    )
    cell = Cell("text", kind)
    raw_df = make_df(spark, "text string", zip(expected))
    parsed_df = raw_df.select(
        "text", cell.missing, cell.valid, cell.malformed, cell.value
    )
    assert {row[0]: row[1:] for row in parsed_df.collect()} == expected


def test_deduplicates_rows_after_casting(spark):
    orders = make_clean_df(
        spark,
        ORDERS,
        "O1|A|W|7|12.5|2024-01-05",
        "O1|A|W|007|12.50|2024-01-05",
        "O1|a|W|7|12.5|2024-01-05",
    )
    assert as_text(orders) == ["O1|A|W|7|12.50|2024-01-05", "O1|a|W|7|12.50|2024-01-05"]


def test_rejects_malformed_rows_unchanged_and_drops_incomplete_rows(spark):
    raw_df = make_raw_df(
        spark, ORDERS, "O1|A|W|2 kg|1,5|2024-01-05", "O2|NA|W|1|1|2024-01-05"
    )
    assert clean_rows(raw_df, ORDERS).isEmpty()
    assert as_text(get_rejected_rows(raw_df, ORDERS)) == [
        "O1|A|W|2 kg|1,5|2024-01-05|['quantite', 'prix_total']"
    ]
    assert as_text(cast_rows(raw_df, ORDERS), "id_produit", "quantite") == [
        "A|None",
        "None|1",
    ]


def test_extract_supports_custom_missing_tokens(spark):
    extract = replace(WAREHOUSES, missing_tokens=("", "-999", "it's \\ gone"))
    cleaned_df = make_clean_df(
        spark,
        extract,
        "W1|Quai|Orvel|NA|5|2020-01-01",
        "W2|Quai|Orvel|FR|-999|2020-01-01",
        "W3|it's \\ gone|Orvel|FR|5|2020-01-01",
    )
    assert as_text(cleaned_df, "id_entrepot", "pays") == ["W1|NA"]


def test_clean_table_handles_arbitrary_typed_schema(spark):
    load_date = date(2025, 4, 1)
    nan = float("nan")
    infinity = float("inf")
    rows = [
        (0.0, "NA"),
        (-0.0, "NA"),
        (nan, "x"),
        (None, "x"),
        (1.0, None),
        (infinity, ""),
    ]
    cleaned_df = clean_table(
        make_df(spark, "`unit.price` double, note string", rows), load_date
    )
    assert row_multiset(cleaned_df) == {
        (0.0, "NA", load_date): 1,
        (infinity, "", load_date): 1,
    }
    assert row_multiset(clean_table(cleaned_df, load_date)) == row_multiset(cleaned_df)


def test_deduplication_ignores_previous_load_date(spark):
    load_date = date(2025, 4, 1)
    rows = [(date(2024, 1, 1), 7), (date(2024, 2, 1), 7)]
    cleaned_df = clean_table(
        make_df(spark, f"{LOAD_DATE} date, id int", rows), load_date
    )
    assert (
        row_multiset(cleaned_df)
        == row_multiset(clean_table(cleaned_df, load_date))
        == {(load_date, 7): 1}
    )


def test_deduplication_ignores_map_entry_order(spark):
    map_exprs = ["map('a', 1, 'b', 2)", "map('b', 2, 'a', 1)", "map('a', 1, 'b', 3)"]
    rows = ", ".join(
        f"({expr}, array(named_struct('inner', map(0, {expr}))))" for expr in map_exprs
    )
    cleaned_df = clean_table(spark.sql(f"VALUES {rows} AS t(`flat.map`, nested)"))
    assert cleaned_df.columns == ["flat.map", "nested", LOAD_DATE]
    assert sorted(row[0]["b"] for row in cleaned_df.collect()) == [2, 3]


def test_load_date_defaults_to_current_date(spark):
    assert (
        clean_table(spark.range(3)).filter(col(LOAD_DATE) == current_date()).count()
        == 3
    )


def test_parses_cells_once_and_pushes_down_string_filters(spark, small_extracts):
    movements = read_clean(spark, small_extracts, MOVEMENTS)
    plan = physical_plan(movements.filter("quantite > 0 AND id_entrepot = 'W1'"))
    plan_above_cast, plan_below_cast = plan.split("Generate")
    assert plan.count("try_cast(quantite") == 1
    assert "W1" in plan_below_cast and "W1" not in plan_above_cast


def test_checks_by_stage_matches_per_table_checks_in_one_scan(spark, awkward_extracts):
    raw_df = read_raw(spark, awkward_extracts, ORDERS)
    load_date = date(2025, 4, 1)
    tables = {
        "typed": cast_rows(raw_df, ORDERS),
        "clean": with_load_date(clean_rows(raw_df, ORDERS), load_date),
    }
    checks_df = checks_by_stage(raw_df, ORDERS, load_date)
    assert physical_plan(checks_df).count("FileScan") == 1
    for stage, stage_df in tables.items():
        expected_df = cleaning_checks(stage_df, load_date, tables["clean"].count())
        assert row_multiset(
            checks_df.filter(col("stage") == stage).drop("stage")
        ) == row_multiset(expected_df)
