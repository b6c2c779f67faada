"""Tests for reading CSV extracts. Files are synthetic and some are deliberately malformed."""

import pytest

from quaystar.model import MOVEMENTS, ORDERS
from quaystar.operators.cleaning import clean_rows, get_rejected_rows
from quaystar.plans.quarantine import quarantine_table
from quaystar.plans.refresh import load_extracts
from quaystar.quality.profiles import cleaning_audit
from quaystar.sources.extracts import ExtractError, ExtractFolder, read_clean
from tests.support import as_text

HEADER = ";".join(MOVEMENTS.columns)
GOOD_LINES = [f"A;W;stockage;{quantity};03/02/2024" for quantity in range(100)]
BROKEN_LINES = [
    'A;W;"stockage;5;03/02/2024',
    'A;W;stockage;5;"03/02/2024',
    'A;W;sto"ck"age;5;03/02/2024',
    'A;"W"x;stockage;5;03/02/2024',
]


@pytest.fixture
def read(spark, tmp_path):
    def write_and_read(text, **options):
        (tmp_path / "mouvements.csv").write_bytes(text.encode())
        return ExtractFolder(str(tmp_path), **options).read(spark, MOVEMENTS)

    return write_and_read


@pytest.mark.parametrize("multiline", [False, True])
def test_strips_bom_line_endings_and_quotes_but_preserves_spaces(read, multiline):
    text = f'\ufeff{HEADER}\r\n#007; W1 ;"a;""b""\\";5;03/02/2024\r\n\r\n'
    raw_df = read(text, multiline=multiline)
    assert as_text(clean_rows(raw_df, MOVEMENTS)) == ['#007| W1 |a;"b"\\|5|2024-02-03']


def test_multiline_option_allows_line_breaks_in_cells(read):
    raw_df = read(f'{HEADER}\nA;W;"two\nlines";5;03/02/2024\n', multiline=True)
    assert as_text(clean_rows(raw_df, MOVEMENTS), "type_mouvement") == ["two\nlines"]


def test_resolves_columns_by_name(read):
    raw_df = read(
        ";".join(reversed(MOVEMENTS.columns)) + "\n03/02/2024;5;stockage;W;A\n"
    )
    assert as_text(clean_rows(raw_df, MOVEMENTS)) == ["A|W|stockage|5|2024-02-03"]


def test_rejects_and_audits_lines_with_wrong_field_count(read):
    short_line = "A;W;stockage"
    long_line = "A;W;stockage;5;03/02/2024;more"
    raw_df = read(f"{HEADER}\n{short_line}\n{long_line}\nB;W;stockage;5;03/02/2024\n")
    assert as_text(clean_rows(raw_df, MOVEMENTS), "id_produit") == ["B"]
    assert as_text(get_rejected_rows(raw_df, MOVEMENTS), "unreadable_line") == [
        short_line,
        long_line,
    ]
    assert as_text(cleaning_audit(raw_df, MOVEMENTS)) == ["3|1|1|0|1"]


@pytest.mark.parametrize("broken", BROKEN_LINES)
def test_rejects_only_the_line_with_malformed_quotes(read, broken):
    raw_df = read("\n".join([HEADER, broken, *GOOD_LINES]))
    assert clean_rows(raw_df, MOVEMENTS).count() == len(GOOD_LINES)
    assert as_text(get_rejected_rows(raw_df, MOVEMENTS), "unreadable_line") == [broken]


@pytest.mark.parametrize("broken", [*BROKEN_LINES, "\n".join(BROKEN_LINES[:2])])
def test_multiline_load_fails_on_malformed_quotes(read, store, broken):
    with pytest.raises(Exception, match="(?i)quote"):
        raw_df = read("\n".join([HEADER, broken, *GOOD_LINES]), multiline=True)
        load_extracts(store, [(MOVEMENTS, raw_df)])
    assert store.tables() == []


def test_accepts_quoted_header(read):
    header = ";".join(f'"{name}"' for name in MOVEMENTS.columns)
    assert clean_rows(read(f"{header}\n{GOOD_LINES[0]}"), MOVEMENTS).count() == 1


def test_load_keeps_duplicate_rejected_rows_in_quarantine(read, store):
    bad_line = "A;W;stockage;five;03/02/2024"
    load_extracts(
        store,
        [(MOVEMENTS, read("\n".join([HEADER, bad_line, bad_line, *GOOD_LINES * 2])))],
    )
    assert store.read(MOVEMENTS.table).count() == len(GOOD_LINES)
    rejected_df = store.read(quarantine_table(MOVEMENTS))
    assert (
        as_text(rejected_df) == ["A|W|stockage|five|03/02/2024|None|['quantite']"] * 2
    )


def test_header_only_file_yields_empty_extract(read):
    assert clean_rows(read(HEADER + "\n"), MOVEMENTS).isEmpty()


@pytest.mark.parametrize("text", ["", HEADER.replace(";", ","), HEADER + ";note"])
def test_header_mismatch_raises(read, text):
    with pytest.raises(ExtractError, match="mouvements.csv"):
        read(text)


@pytest.mark.parametrize("format", ["csv", "parquet"])
def test_missing_extract_raises(spark, tmp_path, format):
    with pytest.raises(ExtractError, match="cannot read"):
        ExtractFolder(str(tmp_path), format).read(spark, ORDERS)


def test_parquet_extract_with_missing_columns_raises(spark, tmp_path):
    spark.sql("SELECT 'O1' AS id_commande").write.parquet(
        str(tmp_path / "commandes.parquet")
    )
    with pytest.raises(ExtractError, match="has the columns"):
        ExtractFolder(str(tmp_path), "parquet").read(spark, ORDERS)


def test_queries_fall_back_from_parquet_to_csv(spark, shop_folder):
    assert read_clean(spark, str(shop_folder), ORDERS).count() == 5
