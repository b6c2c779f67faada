"""Tests for drop folder ingestion. Files are synthetic, with many deliberately malformed lines."""

from datetime import date

from quaystar.model import MOVEMENTS
from quaystar.plans.ingest import ingest_files, ingested_table, rejected_lines_table
from quaystar.plans.undeclared import REJECTED_TABLE, load_undeclared, summarize
from quaystar.sources.drop_folder import LINE_SCHEMA, audit_files, read_lines
from tests.support import as_text, row_multiset, make_df

HEADER = ";".join(MOVEMENTS.columns)
FILES = {
    "a": [
        f"\ufeff{HEADER}\r",
        "A;W;stockage;5;03/02/2024\r",
        "",
        'A;W;"stock"age;5;03/02/2024',
        "A;W;stockage;5;03/02/2024;more",
        "A;W;stockage;five;03/02/2024",
        "A;W",
    ],
    "b": [
        'note;date_mouvement;"quantite";type_mouvement;id_entrepot;id_produit;quantite',
        '"x;y";03/02/2024;005;"stockage";W;A;99',
    ],
    "c": ['"' + HEADER, "A;W;stockage;5;03/02/2024"],
}


def make_lines_df(spark, files):
    rows = [
        (f"in/mouvements/{name}.csv", line_number, line)
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    ]
    return make_df(spark, LINE_SCHEMA, rows)


def test_stores_valid_lines_and_quarantines_invalid_lines_with_location(spark, store):
    ingest_files(store, make_lines_df(spark, FILES), MOVEMENTS, "in")
    rejected_df = store.read(rejected_lines_table(MOVEMENTS))
    assert as_text(store.read(ingested_table(MOVEMENTS))) == [
        "A|W|stockage|5|2024-02-03|2"
    ]
    assert as_text(rejected_df.drop("ligne")) == [
        "in/mouvements/a.csv|4|broken_quotes|None",
        "in/mouvements/a.csv|5|too_many_fields|None",
        "in/mouvements/a.csv|6|malformed_cell|['quantite']",
        "in/mouvements/c.csv|2|unreadable_header|None",
    ]


def test_load_undeclared_creates_one_typed_table_per_layout(spark, store):
    reversed_header = "unit.note;sold;price;id"
    files = {
        "a": [
            "id;price;sold;unit.note",
            "1;2.5;true;x",
            "01;2.50;TRUE;x",
            "2;;false;y",
            '3;"1',
        ],
        "b": [reversed_header, "é;false;-0;4", "", reversed_header, "1;2;3;4;5"],
        "c": ["id;ID", "1;2"],
        "d": ["only"],
    }
    for _ in range(2):
        tables = load_undeclared(
            store, make_lines_df(spark, files), "in", date(2025, 4, 1)
        )
    assert len(store.tables()) == 3
    assert as_text(summarize(store, tables).drop("folder", "layout")) == [
        "id|INT|2|2|5.0",
        "only|NVARCHAR(255)|0|0|0.0",
        "price|FLOAT|2|2|2.5",
        "sold|BIT|2|2|1.0",
        "unit.note|NVARCHAR(255)|2|2|2.0",
    ]
    (loaded_df,) = (
        store.read(table.name) for table in tables if "id" in table.sql_types
    )
    assert as_text(loaded_df) == ["1|2.5|True|x|2025-04-01", "4|0.0|False|é|2025-04-01"]
    assert as_text(store.read(REJECTED_TABLE).drop("ligne")) == [
        "in/mouvements/a.csv|5|broken_quotes",
        "in/mouvements/b.csv|5|too_many_fields",
        "in/mouvements/c.csv|1|unreadable_header",
        "in/mouvements/c.csv|2|unreadable_header",
    ]


def test_audit_counts_lines_by_category_and_detects_duplicate_files(spark):
    assert as_text(
        audit_files(make_lines_df(spark, FILES | {"d": FILES["a"]}), "in")
    ) == [
        "in/mouvements/a.csv|5|1|1|1|1|2|in/mouvements/a.csv",
        "in/mouvements/b.csv|7|0|0|0|0|1|in/mouvements/b.csv",
        "in/mouvements/c.csv|None|0|1|0|0|0|in/mouvements/c.csv",
        "in/mouvements/d.csv|5|1|1|1|1|2|in/mouvements/a.csv",
    ]


def test_parses_very_long_lines_without_truncation(spark):
    lines_df = make_lines_df(
        spark, {"a": ['"x";' * 50_000, '"' + 'a""' * 50_000 + '"']}
    )
    assert as_text(audit_files(lines_df, "in"), "header_fields", "n_short") == [
        "50001|1"
    ]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    files = {
        "large": [f"line {n}\r" if n % 7 else "" for n in range(900)],
        "é + 5%": ["only"],
    }
    (tmp_path / "mouvements").mkdir()
    for name, lines in files.items():
        (tmp_path / "mouvements" / f"{name}.csv").write_bytes("\n".join(lines).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    assert row_multiset(read_lines(session, str(tmp_path))) == {
        (f"{tmp_path}/mouvements/{name}.csv", line_number, line): 1
        for name, lines in files.items()
        for line_number, line in enumerate(lines, 1)
    }
