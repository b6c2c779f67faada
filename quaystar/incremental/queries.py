"""Incremental tables that can be built from a folder of extracts in a single call."""

from pyspark.sql import DataFrame, SparkSession

from quaystar.incremental.restatements import product_history
from quaystar.model import PRODUCT_UPDATES, PRODUCTS
from quaystar.sinks.store import Store
from quaystar.sources.extracts import read_clean


def dim_produit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the SCD Type 2 table of product versions and their validity periods."""
    store = Store.scratch(spark)
    products, updates = (
        read_clean(spark, folder, e) for e in (PRODUCTS, PRODUCT_UPDATES)
    )
    store.replace("dim_produit_history", product_history(products, updates))
    return store.read("dim_produit_history")
