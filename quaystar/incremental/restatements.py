"""Upsert product and delivery updates, which may arrive late or be duplicated.

The row with the latest `recu_le` is kept in full, and initial records count as older than any
update. Ties are broken by the greatest values, compared column by column. The result therefore
does not depend on how the updates are batched, ordered or replayed.
"""

from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quaystar.model import DELIVERIES, PRODUCTS, RECEIVED_AT, Extract
from quaystar.operators.joins import union_all
from quaystar.operators.versions import greatest_per_key, build_validity_periods
from quaystar.sinks.keyed import KeyedTable
from quaystar.sinks.store import Store

PRODUCT_KEY, *PRODUCT_ATTRIBUTES = PRODUCTS.columns

CURRENT_PRODUCTS_SQL = """
SELECT id_produit, won.nom_produit, won.categorie, won.prix_unitaire, won.disponible,
       won.created_date, won.recu_le,
       CASE WHEN won.recu_le IS NULL THEN 'kept' WHEN was_listed THEN 'updated' ELSE 'inserted' END
           AS action
FROM (
    SELECT id_produit, bool_or(action <> 'inserted') AS was_listed,
           max(struct(recu_le, nom_produit, categorie, prix_unitaire, disponible, created_date))
               AS won
    FROM {rivals}
    GROUP BY id_produit
)
"""

CURRENT_DELIVERIES_SQL = """
SELECT id_commande, won.id_client, won.id_produit, won.date_commande, won.date_expedition,
       won.date_livraison, won.quantite, won.statut_livraison, won.entrepot_source, won.recu_le
FROM (
    SELECT id_commande,
           max(struct(recu_le, id_client, id_produit, date_commande, date_expedition,
                      date_livraison, quantite, statut_livraison, entrepot_source)) AS won
    FROM {rivals}
    WHERE recu_le IS NOT NULL
    GROUP BY id_commande
)
UNION ALL
SELECT DISTINCT id_commande, id_client, id_produit, date_commande, date_expedition,
       date_livraison, quantite, statut_livraison, entrepot_source, recu_le
FROM (SELECT * FROM {rivals} WHERE recu_le IS NULL)
ANTI JOIN (SELECT id_commande FROM {rivals} WHERE recu_le IS NOT NULL) USING (id_commande)
"""


@dataclass(frozen=True)
class _RestatedTable:
    """Base class for an extract's table that uses the first column as the upsert key."""

    store: Store
    extract: ClassVar[Extract]
    resolver: ClassVar[str]

    def add_listings(self, df: DataFrame) -> None:
        """Merge cleaned initial records, which may arrive before or after their updates."""
        null_timestamp = lit(None).cast("timestamp_ntz")
        self._merge(df.withColumn(RECEIVED_AT, null_timestamp), action="kept")

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of cleaned updates. An older update never overwrites a newer one."""
        self._merge(updates, action="inserted")

    def read(self) -> DataFrame:
        return self.table.read()

    @property
    def table(self) -> KeyedTable:
        key, *_ = self.extract.columns
        return KeyedTable(self.store, self.extract.table, [key], self.resolver)

    def _merge(self, df: DataFrame, action: str) -> None:
        """Merge `df` into the table. `action` is a row's outcome if no other row shares its key."""
        columns = *self.extract.columns, RECEIVED_AT, lit(action).alias("action")
        self.table.merge(df.select(*columns))


class CurrentProducts(_RestatedTable):
    """Maintains `dim_produit` with exactly one row per product.

    `action` is 'kept' for products with no updates, 'inserted' for products that appear only in
    updates, and 'updated' otherwise. Products are never deleted.
    """

    extract, resolver = PRODUCTS, CURRENT_PRODUCTS_SQL


class CurrentDeliveries(_RestatedTable):
    """Maintains `stg_livrasion`: one row per updated delivery, all distinct rows for the rest."""

    extract, resolver = DELIVERIES, CURRENT_DELIVERIES_SQL


def product_history(products: DataFrame, updates: DataFrame) -> DataFrame:
    """Build the SCD Type 2 product history, with a validity period for each version.

    The initial record has a null `valid_from`. An update that changes nothing does not create a
    new version, but reverting to earlier values does.
    """
    version_key = [PRODUCT_KEY, RECEIVED_AT]
    versions = greatest_per_key(
        union_all([products, updates]), version_key, PRODUCT_ATTRIBUTES
    )
    return build_validity_periods(
        versions, PRODUCT_KEY, RECEIVED_AT, PRODUCT_ATTRIBUTES
    )
