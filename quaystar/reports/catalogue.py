"""Market basket analysis and near-duplicate detection for the product catalogue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    lit,
    lower,
    regexp_replace,
    struct,
    trim,
    zeroifnull,
)

from quaystar.operators.baskets import find_frequent_pairs
from quaystar.operators.components import connected_components
from quaystar.operators.joins import global_aggregate
from quaystar.operators.near_duplicates import links_within_one_edit
from quaystar.runtime import materialize

BASKET_KEYS = ("id_client", "date_commande", "entrepot_source")


def picked_together(deliveries: DataFrame, at_least: int = 3) -> DataFrame:
    """Find product pairs that co-occur in `at_least` or more baskets, with their `lift`.

    A basket is the set of products one client ordered from one warehouse on one day.
    """
    basket_items = _basket_memberships(deliveries)
    total_baskets = global_aggregate(basket_items, count_distinct("basket"))
    support_product = col("baskets_a").cast("double") * col("baskets_b")
    return (
        find_frequent_pairs(basket_items, at_least)
        .withColumnsRenamed({"a": "product_a", "b": "product_b"})
        .withColumn(
            "lift", col("together").cast("double") * total_baskets / support_product
        )
    )


def storage_zones(
    deliveries: DataFrame, at_least: int = 2, min_percent: int = 2
) -> DataFrame:
    """Assign products to storage zones using connected components of the co-occurrence graph.

    Two products are linked if they share `at_least` or more baskets, and those are `min_percent` or
    more of the baskets containing either (Jaccard similarity). A zone's id is its smallest product id.
    """
    basket_items = _basket_memberships(deliveries)
    edges = materialize(
        find_frequent_pairs(basket_items, at_least, min_percent).select("a", "b")
    )
    degrees = (
        edges.select(explode(array("a", "b")).alias("node")).groupBy("node").count()
    )
    return (
        basket_items.select(col("item").alias("node"))
        .distinct()
        .join(connected_components(edges).join(degrees, "node"), "node", "left")
        .select(
            col("node").alias("id_produit"),
            coalesce("component", "node").alias("zone_id"),
            coalesce("component_size", lit(1)).alias("zone_size"),
            zeroifnull("count").alias("links"),
        )
    )


def duplicate_groups(products: DataFrame) -> DataFrame:
    """Transitively group product ids whose names are within an edit distance of one.

    Matching ignores case and extra spaces but is accent-sensitive. A group's id is its smallest
    product id.
    """
    normalized_name = trim(regexp_replace(lower("nom_produit"), " +", " "))
    names_df = products.select(
        col("id_produit").alias("id"), normalized_name.alias("text")
    ).distinct()
    return connected_components(links_within_one_edit(names_df)).select(
        col("node").alias("id_produit"),
        col("component").alias("group_id"),
        col("component_size").alias("group_size"),
    )


def _basket_memberships(deliveries: DataFrame) -> DataFrame:
    basket_items = deliveries.select(
        *BASKET_KEYS, col("id_produit").alias("item")
    ).distinct()
    return materialize(
        basket_items.select(struct(*BASKET_KEYS).alias("basket"), "item")
    )
