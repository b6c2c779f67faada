"""Generate small extracts that cover the edge cases of their format.

All data is synthetic, and much of it is deliberately malformed. Values are drawn from small pools
so that ties, conflicts and duplicates are common. Keys are skewed: the first id of each pool
accounts for about a third of the rows.
"""

import random
from datetime import date, datetime, timedelta

import pyarrow as pa

from quaystar import model
from quaystar.model import Extract, CellKind
from tests.support import raw_table

THIRTY_CHAR_ID = "P" + "é" * 29
PRODUCT_IDS = [
    "P1",
    "P2",
    "P3",
    "P4",
    "P5",
    "007",
    "7",
    "p2",
    "P2 ",
    THIRTY_CHAR_ID,
    THIRTY_CHAR_ID + "X",
    "😀",
    "ｚ",
]
WAREHOUSE_IDS = ["E1", "E2", "E3", "E4", "e2", "E3 ", "Q" * 35, "#5"]
CLIENT_IDS = ["K1", "K2", "K3", "k3", "na"]
NAMES = [
    "Crème douce",
    "CRÈME  douce ",
    "Creme douce",
    "Crème douces",
    "rème douce",
    "Savon",
    'Savon "noir", 1;2',
    "Savon 😀",
    "Savon 😁",
    " ",
    "x",
    "back\\slash\\",
    "two\nlines",
    "'",
    "a" * 300,
    "a" * 150 + "b" + "a" * 150,
    "😀" * 128,
    "😀" * 127 + " ",
]
TEXTS = {
    "id_produit": PRODUCT_IDS,
    "id_entrepot": WAREHOUSE_IDS,
    "entrepot_source": WAREHOUSE_IDS,
    "id_client": CLIENT_IDS,
    "id_commande": [f"C{number}" for number in range(150)],
    "nom_produit": NAMES,
    "nom_entrepot": NAMES,
    "categorie": ["Bain", "Été", "bain", "NONE"],
    "ville": ["Arles", "Évry"],
    "pays": ["Valdorie", "Îles", "Zélie"],
    "statut_livraison": [
        "livré",
        "en retard",
        "en retard",
        "en transit",
        "livré",
        "LIVRÉ ",
    ],
    "type_mouvement": [
        "réception",
        "expédition",
        "expédition",
        "stockage",
        "Réception",
        "autre",
    ],
}
DAYS = [
    date(2023, 1, 1),
    date(2023, 2, 3),
    date(2023, 6, 30),
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 2, 3),
    date(2024, 2, 29),
    date(2024, 6, 1),
    date(2024, 7, 1),
    date(2024, 10, 3),
    date(2024, 11, 1),
    date(2024, 12, 2),
    date(2024, 12, 31),
]
TIMESTAMPS = [datetime(day.year, day.month, day.day) for day in DAYS]
VALID_VALUES = {
    model.INT: [
        "5",
        "5",
        "3",
        "8",
        "0",
        "-2",
        "005",
        " +5 ",
        "40",
        "2147483647",
        "-2147483648",
    ],
    model.BIGINT: [
        "1",
        "01",
        "-4",
        "9223372036854775807",
        *map(str, range(10**7, 10**8, 10**7)),
    ],
    model.MONEY: ["12.5", "12.50", " 62.5 ", "-3", "0", "+100.01", "999999999999.99"],
    model.FLAG: ["true", "TRUE", "fAlSe"],
}
MALFORMED_VALUES = {
    model.INT: ["2.5", "2147483648", "1e3", "5\n", "\t5", "٥", " ", "+", "- 5"],
    model.BIGINT: ["9223372036854775808", "7-bis", "7L"],
    model.MONEY: ["12,50", "1.234", ".5", "5.", "1e2", "12345678901234567", "Infinity"],
    model.FLAG: ["oui", "t", "1", " true", "yes"],
    model.ISO_DATE: [
        "2023-02-29",
        "2024-1-5",
        "1899-12-31",
        "2100-01-01",
        "2024-01-05 ",
        "2024",
    ],
    model.DMY_DATE: [
        "31/04/2024",
        "9/6/2024",
        "29/02/1900",
        "2024-01-05",
        "00/01/2024",
    ],
}
ROW_COUNTS = {
    "produit": 16,
    "entrepots": 9,
    "commandes": 400,
    "livrasion": 400,
    "mouvements": 700,
    "produit_maj": 90,
    "livrasion_maj": 120,
}


def generate_edge_case_tables(seed: int = 1) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    extracts = (*model.EXTRACTS, model.PRODUCT_UPDATES, model.DELIVERY_UPDATES)
    tables = {
        e.name: raw_table(e, _random_rows(rng, e, ROW_COUNTS[e.name])) for e in extracts
    }
    return tables | {
        "lignes_csv": _random_drop_folder_lines(rng),
        "lineitem": _random_line_items(rng),
    }


def _random_rows(rng: random.Random, extract: Extract, num_rows: int) -> list[list]:
    """Generate a mix of new rows, exact duplicates and near-duplicates that differ in one cell."""
    rows = []
    for _ in range(num_rows):
        day = rng.choice(DAYS)
        row = [
            _random_cell(rng, name, kind, day) for name, kind in extract.columns.items()
        ]
        if extract.restated:
            row.append(
                rng.choice(TIMESTAMPS) + timedelta(microseconds=rng.choice([-1, 0, 1]))
            )
        if rows and rng.random() < 0.4:
            changed_index = rng.choice([None, len(row) - 1, *range(len(row))])
            row = [
                row[i] if i == changed_index else cell
                for i, cell in enumerate(rng.choice(rows))
            ]
        rows.append(row)
    return rows


def _random_cell(
    rng: random.Random, column: str, kind: CellKind, base_date: date
) -> str | None:
    draw = rng.random()
    if draw < 0.015:
        return rng.choice([None, *model.MISSING_TOKENS])
    if kind == model.TEXT:
        return TEXTS[column][0] if draw < 0.3 else rng.choice(TEXTS[column])
    if draw < 0.04:
        return rng.choice(MALFORMED_VALUES[kind])
    if kind in VALID_VALUES:
        return rng.choice(VALID_VALUES[kind])
    day = base_date + timedelta(days=rng.choice([0, 0, 0, 1, 2, 7]))
    return day.strftime("%Y-%m-%d" if kind == model.ISO_DATE else "%d/%m/%Y")


def _random_drop_folder_lines(rng: random.Random) -> pa.Table:
    files = {}
    for extract in (model.PRODUCTS, model.ORDERS, model.DELIVERIES, model.MOVEMENTS):
        for file_index in range(5):
            files[f"depot/{extract.name}/{file_index}.csv"] = dict(
                enumerate(_random_file_lines(rng, extract), 1)
            )
        base_lines = files[f"depot/{extract.name}/0.csv"]
        variants = {
            "copy": base_lines,
            "swapped": base_lines | {2: base_lines[3], 3: base_lines[2]},
            "headless": {
                line_number: line
                for line_number, line in base_lines.items()
                if line_number > 1
            },
            "broken_header": base_lines
            | {1: '"' + extract.separator.join(extract.columns)},
            "empty_header": base_lines | {1: "\ufeff\r"},
            "header_only": {1: base_lines[1]},
        }
        files |= {
            f"depot/{extract.name}/{name}.csv": lines
            for name, lines in variants.items()
        }
    return pa.Table.from_pylist(
        [
            {"fichier": path, "num_ligne": line_number, "ligne": line}
            for path, lines in files.items()
            for line_number, line in lines.items()
        ]
    )


def _random_file_lines(rng: random.Random, extract: Extract) -> list[str]:
    sep = extract.separator
    columns = list(extract.columns)
    header = columns + rng.choice([[], ["note"], [columns[0]], [""]])
    rng.shuffle(header)
    if rng.random() < 0.15:
        header.pop()

    def format_line(cells: list[str | None]) -> str:
        texts = [(cell or "").replace("\n", " ") for cell in cells]
        return sep.join(
            (
                '"' + text.replace('"', '""') + '"'
                if sep in text or '"' in text or rng.random() < 0.2
                else text
            )
            for text in texts
        )

    lines = [rng.choice(["", "\ufeff"]) + format_line(header)]
    for row in _random_rows(rng, extract, 25):
        remaining_cells = dict(zip(columns, row))
        text = format_line([remaining_cells.pop(name, f"a{sep} b") for name in header])
        malformed = [
            "",
            text + sep,
            text + '"',
            '"' + text,
            text.rpartition(sep)[0],
            format_line(header),
        ]
        malformed += ["\ufeff" + text, text + "\r", sep, '""']
        lines.append(rng.choice(malformed) if rng.random() < 0.25 else text)
    return [text + rng.choice(["", "\r"]) for text in lines]


def _random_line_items(rng: random.Random) -> pa.Table:
    doubles = [1.5] * 8 + [0.0, -0.0, float("inf"), float("nan"), None]
    pools = dict.fromkeys(
        ("l_quantity", "l_extendedprice", "l_discount", "l_tax"), doubles
    )
    pools |= {"l_orderkey": [1, 2], "l_returnflag": ["NA", "", "R", None]}
    return pa.table({name: rng.choices(pool, k=200) for name, pool in pools.items()})
