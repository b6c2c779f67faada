"""Reference implementations of the jobs in DuckDB SQL.

The statements live in a `sql` folder next to each job's code. They define the expected results
without regard for performance, and the tests compare the Spark jobs against them. In addition to
the raw extracts, they may use these relations:

* `typed_<extract>`: every row, with null for missing and malformed cells;
* `clean_<extract>`: the distinct typed rows that contain no nulls;
* `missing_tokens`: the strings that represent a missing value;
* `extract_columns` and `cells`: each column and each raw cell of the five extracts;
* `dropped_lines` and `dropped_<extract>`: the drop folder's parsed lines and typed rows;
* `flows`: the clean movements with their units `received` and `shipped`;
* `baskets`: the distinct products per client, order date and warehouse;
* `orders_fact`, `deliveries_fact` and `movements_fact`.
"""

import re
from importlib.resources import files

from quaystar import model
from quaystar.model import (
    DELIVERY_UPDATES,
    EXTRACTS,
    PRODUCT_UPDATES,
    RECEIVED_AT,
    Extract,
)

IS_MISSING = (
    "({0} IS NULL OR {0} IN ("
    + ", ".join(f"'{t}'" for t in model.MISSING_TOKENS)
    + "))"
)

INTEGER_CAST = r"""CASE WHEN regexp_full_match(trim({0}, ' '), '[+-]?\d+')
    THEN try_cast({0} AS %s) END"""
DATE_CAST = """CASE WHEN strftime(try_strptime({0}, '%(form)s'), '%(form)s') = {0}
    AND year(try_strptime({0}, '%(form)s')) BETWEEN 1900 AND 2099
    THEN try_strptime({0}, '%(form)s')::DATE END"""
CAST_TEMPLATES = {
    model.TEXT: f"CASE WHEN NOT {IS_MISSING} THEN {{0}} END",
    model.INT: INTEGER_CAST % "INTEGER",
    model.BIGINT: INTEGER_CAST % "BIGINT",
    model.MONEY: r"""CASE WHEN regexp_full_match(trim({0}, ' '), '[+-]?\d{{1,16}}(\.\d\d?)?')
    THEN try_cast({0} AS DECIMAL(18, 2)) END""",
    model.FLAG: "CASE lower({0}) WHEN 'true' THEN true WHEN 'false' THEN false END",
    model.ISO_DATE: DATE_CAST % {"form": "%Y-%m-%d"},
    model.DMY_DATE: DATE_CAST % {"form": "%d/%m/%Y"},
}

CLEAN_ROWS = "SELECT DISTINCT * FROM typed_{} WHERE COLUMNS(*) IS NOT NULL"

EXTRACT_COLUMNS = "FROM (VALUES {}) AS headings(table_name, column_name)"

VALIDATED_CELLS = """SELECT '{extract}' AS table_name, row_id, {is_valid} AS row_is_valid,
    unnest([{judged}], recursive := true)
FROM (SELECT *, row_number() OVER () AS row_id FROM {extract})"""

READABLE_LINES = """SELECT {picks}
FROM dropped_lines AS line JOIN dropped_lines AS head USING (fichier)
WHERE starts_with(fichier, 'depot/{extract}/') AND head.num_ligne = 1 AND line.num_ligne <> 1
    AND len(line.fields) <= len(head.fields)"""

STOCK_FLOWS = """SELECT *,
    CASE WHEN type_mouvement = 'réception' THEN quantite ELSE 0 END::BIGINT AS received,
    CASE WHEN type_mouvement = 'expédition' THEN quantite ELSE 0 END::BIGINT AS shipped
FROM clean_mouvements"""

BASKETS = """SELECT DISTINCT id_produit,
    dense_rank() OVER (ORDER BY id_client, date_commande, entrepot_source) AS basket
FROM clean_livrasion"""


def load_statement(package: str, name: str) -> str:
    """Load a package's `sql/<name>.sql`, adding the CTEs it needs to run on the raw extracts."""
    return with_shared_relations(_read_sql_file(package, name))


def with_shared_relations(query: str) -> str:
    """Prepend CTEs for the shared relations that `query` depends on."""
    ctes, search_text = [], query
    for name, definition in reversed(_shared_relations().items()):
        if re.search(rf"\b{name}\b", search_text):
            ctes.insert(0, f"{name} AS (\n{definition}\n)")
            search_text += "\n" + definition
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{query}\n)" if ctes else query
    )


def _shared_relations() -> dict[str, str]:
    """Return the SQL definition of each shared relation, in dependency order."""
    relations = {"dropped_lines": _read_sql_file("quaystar.plans", "dropped_lines")}
    for extract in (*EXTRACTS, PRODUCT_UPDATES, DELIVERY_UPDATES):
        name = extract.name
        relations[f"typed_{name}"] = _typed_select_sql(extract, name)
        relations[f"clean_{name}"] = CLEAN_ROWS.format(name)
        relations[f"dropped_{name}"] = _typed_select_sql(
            extract, f"({_drop_folder_cells_sql(extract)})"
        )
    relations["missing_tokens"] = f"SELECT unnest({list(model.MISSING_TOKENS)})"
    column_rows = (
        f"('{e.name}', '{column}')" for e in EXTRACTS for column in e.columns
    )
    relations["extract_columns"] = EXTRACT_COLUMNS.format(", ".join(column_rows))
    relations["cells"] = "\nUNION ALL\n".join(map(_validated_cells_sql, EXTRACTS))
    relations["flows"] = STOCK_FLOWS
    relations["baskets"] = BASKETS
    for fact in ("orders_fact", "deliveries_fact", "movements_fact"):
        relations[fact] = _read_sql_file("quaystar.plans", fact)
    return relations


def _typed_select_sql(extract: Extract, source: str) -> str:
    select_exprs = [
        f"{CAST_TEMPLATES[kind].format(c)} AS {c}"
        for c, kind in extract.columns.items()
    ]
    if extract.restated:
        select_exprs.append(RECEIVED_AT)
    return "SELECT " + ",\n".join(select_exprs) + f"\nFROM {source}"


def _drop_folder_cells_sql(extract: Extract) -> str:
    select_exprs = (
        f"line.fields[list_position(head.fields, '{c}')] AS {c}"
        for c in extract.columns
    )
    return READABLE_LINES.format(picks=", ".join(select_exprs), extract=extract.name)


def _validated_cells_sql(extract: Extract) -> str:
    cast_exprs = {
        name: CAST_TEMPLATES[kind].format(name)
        for name, kind in extract.columns.items()
    }
    cell_structs = (
        f"struct_pack(column_name := '{name}', cell := {name}, "
        f"is_missing := {IS_MISSING.format(name)}, value := ({expr})::VARCHAR)"
        for name, expr in cast_exprs.items()
    )
    is_valid = " AND ".join(f"({expr}) IS NOT NULL" for expr in cast_exprs.values())
    return VALIDATED_CELLS.format(
        extract=extract.name, is_valid=is_valid, judged=",\n".join(cell_structs)
    )


def _read_sql_file(package: str, name: str) -> str:
    return files(package).joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
