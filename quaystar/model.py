"""Source extract schemas, their cell types, and supply chain domain constants."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date

# Strings treated as null. They are matched exactly: 'na' or a space is a value.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Delivery statuses and movement types, as the source systems spell them.
ON_TIME = "livré"
LATE = "en retard"
IN_TRANSIT = "en transit"
RECEIPT = "réception"
PUTAWAY = "stockage"
SHIPMENT = "expédition"

# Deliveries reference products and warehouses by an id prefix of this length.
DELIVERY_KEY_LENGTH = 30
# Maximum length of a text column in the relational database.
TEXT_LIMIT = 255

LOAD_DATE = "date_chargement"
LOAD_NUMBER = "load_number"
RECEIVED_AT = "recu_le"
# The single-call queries use this load date instead of today, so their results are reproducible.
PINNED_LOAD_DATE = date(2025, 4, 1)


@dataclass(frozen=True)
class CellKind:
    """The expected type and format of a raw cell.

    `form` is a regular expression for the whole cell; free text has none. `spelling` is the SQL
    template that normalises a matching cell to a string that can be cast to `sql_type`.
    """

    sql_type: str
    form: str | None = None
    spelling: str = "{cell}"


TEXT = CellKind("string")
INT = CellKind("int", " *[+-]?[0-9]+ *")
BIGINT = CellKind("bigint", INT.form)
MONEY = CellKind("decimal(18,2)", " *[+-]?[0-9]{1,16}(?:[.][0-9]{1,2})? *")
FLAG = CellKind("boolean", "(?i:true|false)")
ISO_DATE = CellKind("date", "(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}")
DMY_DATE = CellKind(
    "date",
    "[0-9]{2}/[0-9]{2}/(?:19|20)[0-9]{2}",
    "concat(substr({cell}, 7), '-', substr({cell}, 4, 2), '-', substr({cell}, 1, 2))",
)


@dataclass(frozen=True)
class Extract:
    """A file delivered by a source system, and the target table for its cleaned rows.

    A `restated` extract also has `recu_le`, the timestamp at which each row was received. Cleaning
    partitions rows by the `grain` columns, so they can then be aggregated without another shuffle.
    """

    name: str
    table: str
    separator: str
    columns: Mapping[str, CellKind]
    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    restated: bool = False
    grain: tuple[str, ...] = ()


PRODUCTS = Extract(
    name="produit",
    table="dim_produit",
    separator=",",
    columns={
        "id_produit": TEXT,
        "nom_produit": TEXT,
        "categorie": TEXT,
        "prix_unitaire": MONEY,
        "disponible": FLAG,
        "created_date": ISO_DATE,
    },
)
WAREHOUSES = Extract(
    name="entrepots",
    table="dim_entrepot",
    separator=",",
    columns={
        "id_entrepot": TEXT,
        "nom_entrepot": TEXT,
        "ville": TEXT,
        "pays": TEXT,
        "capacite_max": INT,
        "date_ouverture": ISO_DATE,
    },
)
ORDERS = Extract(
    name="commandes",
    table="stg_commandes",
    separator=",",
    columns={
        "id_commande": TEXT,
        "id_produit": TEXT,
        "id_entrepot": TEXT,
        "quantite": INT,
        "prix_total": MONEY,
        "date_commande": ISO_DATE,
    },
)
DELIVERIES = Extract(
    name="livrasion",
    table="stg_livrasion",
    separator=";",
    columns={
        "id_commande": BIGINT,
        "id_client": TEXT,
        "id_produit": TEXT,
        "date_commande": DMY_DATE,
        "date_expedition": DMY_DATE,
        "date_livraison": DMY_DATE,
        "quantite": INT,
        "statut_livraison": TEXT,
        "entrepot_source": TEXT,
    },
)
MOVEMENTS = Extract(
    name="mouvements",
    table="stg_mouvements",
    separator=";",
    columns={
        "id_produit": TEXT,
        "id_entrepot": TEXT,
        "type_mouvement": TEXT,
        "quantite": INT,
        "date_mouvement": DMY_DATE,
    },
    grain=("id_produit", "id_entrepot", "date_mouvement"),
)
PRODUCT_UPDATES = replace(PRODUCTS, name="produit_maj", restated=True)
DELIVERY_UPDATES = replace(DELIVERIES, name="livrasion_maj", restated=True)

# The five extracts of a full refresh, in the order in which their tables are published.
EXTRACTS = (PRODUCTS, WAREHOUSES, ORDERS, DELIVERIES, MOVEMENTS)
