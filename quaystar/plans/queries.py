"""Entry points that each build part of the star schema from a folder of extracts.

Each call loads its inputs into a scratch store and returns the result read back from that store.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quaystar.model import (
    DELIVERIES,
    MOVEMENTS,
    ORDERS,
    PINNED_LOAD_DATE,
    PRODUCTS,
    WAREHOUSES,
    Extract,
)
from quaystar.operators.cleaning import clean_table
from quaystar.plans.ingest import ingest_files, ingested_table
from quaystar.plans.refresh import RefreshSettings, build_facts, load_extracts, refresh
from quaystar.plans.undeclared import load_undeclared, summarize
from quaystar.quality.checks import preview
from quaystar.quality.summaries import export_profile
from quaystar.sinks.store import Store
from quaystar.sources.drop_folder import LINES_ROOT, audit_files, read_lines_table
from quaystar.sources.extracts import ExtractFolder, read_all_raw

SALES_BY_TOWN = """
SELECT site.pays, site.ville,
       count(*) AS orders, sum(sale.quantite) AS quantite, sum(sale.prix_total) AS ca
FROM stg_commandes AS sale
JOIN dim_entrepot AS site USING (id_entrepot)
WHERE sale.date_commande BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY site.pays, site.ville
"""


def fact_commandes(spark: SparkSession, folder: str) -> DataFrame:
    """Build the orders fact: month, overall count and revenue, and units sold per product."""
    return _build_and_read_fact(spark, folder, "fact_commandes", ORDERS)


def fact_livraison(spark: SparkSession, folder: str) -> DataFrame:
    """Build the deliveries fact: delay, anomaly label, and overall counts per status."""
    return _build_and_read_fact(spark, folder, "fact_livraison", DELIVERIES)


def fact_mouvement(spark: SparkSession, folder: str) -> DataFrame:
    """Build the movements fact: units in and out, and theoretical stock per product and warehouse."""
    return _build_and_read_fact(spark, folder, "fact_mouvement", MOVEMENTS)


def fact_livraison_ignoring_case(spark: SparkSession, folder: str) -> DataFrame:
    """Build the deliveries fact, emulating a collation that ignores case and trailing spaces."""
    return _build_and_read_fact(
        spark, folder, "fact_livraison", DELIVERIES, ignore_case=True
    )


def analytics_export(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh and export the star schema, then profile each exported column."""
    source = ExtractFolder.holding(spark, folder, PRODUCTS)
    _, dataset = refresh(
        spark, RefreshSettings.scratch(spark, source, PINNED_LOAD_DATE)
    )
    return export_profile(dataset)


def stored_table_sql(
    spark: SparkSession, folder: str, text: str = SALES_BY_TOWN
) -> DataFrame:
    """Run SQL over the stored orders and warehouses. Defaults to 2024 sales by town."""
    return _load_store(spark, folder, (ORDERS, WAREHOUSES)).sql(text)


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Preview one stored order, product and warehouse, unpivoted to one row per column."""
    extracts = (ORDERS, PRODUCTS, WAREHOUSES)
    return preview(
        _load_store(spark, folder, extracts), [extract.table for extract in extracts]
    )


def clean_any_table(
    spark: SparkSession,
    folder: str,
    table: str = "lineitem",
    load_date: date = PINNED_LOAD_DATE,
) -> DataFrame:
    """Drop incomplete and duplicate rows from a Parquet table of any schema and add a load date."""
    return clean_table(spark.read.parquet(f"{folder}/{table}.parquet"), load_date)


def ingest_product_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the drop folder's distinct clean products, each with its source line count."""
    return _ingest_and_read(spark, folder, PRODUCTS)


def ingest_order_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the drop folder's distinct clean orders, each with its source line count."""
    return _ingest_and_read(spark, folder, ORDERS)


def ingest_delivery_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the drop folder's distinct clean deliveries, each with its source line count."""
    return _ingest_and_read(spark, folder, DELIVERIES)


def ingest_movement_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the drop folder's distinct clean movements, each with its source line count."""
    return _ingest_and_read(spark, folder, MOVEMENTS)


def load_undeclared_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the drop folder using schema inference and summarize each resulting table."""
    store = Store.scratch(spark)
    lines = read_lines_table(spark, folder)
    return summarize(store, load_undeclared(store, lines, LINES_ROOT, PINNED_LOAD_DATE))


def csv_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the structure of each file in the drop folder and flag duplicate files."""
    return audit_files(read_lines_table(spark, folder), LINES_ROOT)


def _load_store(spark: SparkSession, folder: str, extracts: Sequence[Extract]) -> Store:
    store = Store.scratch(spark)
    load_extracts(store, read_all_raw(spark, folder, extracts), PINNED_LOAD_DATE)
    return store


def _build_and_read_fact(
    spark: SparkSession,
    folder: str,
    table: str,
    source: Extract,
    ignore_case: bool = False,
) -> DataFrame:
    store = _load_store(spark, folder, (PRODUCTS, WAREHOUSES, source))
    build_facts(store, [table], ignore_case)
    return store.read(table)


def _ingest_and_read(spark: SparkSession, folder: str, extract: Extract) -> DataFrame:
    store = Store.scratch(spark)
    ingest_files(store, read_lines_table(spark, folder), extract, LINES_ROOT)
    return store.read(ingested_table(extract))
