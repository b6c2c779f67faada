"""Referential integrity checks between staging tables and dimensions: orphan keys and fan-out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    isnotnull,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from quaystar.functions.cells import get_cells
from quaystar.functions.measures import (
    WIDE_MONEY_TYPE,
    all_of,
    delivery_key,
    normalize_text,
    sum_if,
)
from quaystar.model import DELIVERIES, MOVEMENTS, ORDERS, PRODUCTS, WAREHOUSES, Extract
from quaystar.operators.joins import union_all


def orphan_keys(
    orders: DataFrame,
    deliveries: DataFrame,
    movements: DataFrame,
    raw_products: DataFrame,
    raw_warehouses: DataFrame,
) -> DataFrame:
    """Find foreign keys that will be null in the facts, with their row counts and likely cause.

    The cause is 'dropped_by_cleaning' if the id appears only on invalid dimension rows,
    'case_or_space' if a known id differs only by case or trailing spaces, and 'unknown' otherwise.
    """
    dimension_ids = (
        _raw_dimension_ids(raw_products, PRODUCTS, "id_produit")
        .unionByName(_raw_dimension_ids(raw_warehouses, WAREHOUSES, "id_entrepot"))
        .groupBy("dimension", "id_value")
        .agg(F.max("is_known").alias("is_known"))
    )
    normalized_id = normalize_text(col("id_value"))
    known_normalized_ids = (
        dimension_ids.filter("is_known")
        .select(
            "dimension",
            normalized_id.alias("loose_id"),
            lit(True).alias("has_lookalike"),
        )
        .distinct()
    )
    cause = (
        when(isnotnull("is_known"), "dropped_by_cleaning")
        .when(col("has_lookalike"), "case_or_space")
        .otherwise("unknown")
    )
    return (
        _count_foreign_keys(orders, deliveries, movements)
        .join(dimension_ids, ["dimension", "id_value"], "left")
        .filter(~col("is_known").eqNullSafe(True))
        .withColumn("loose_id", normalized_id)
        .join(known_normalized_ids, ["dimension", "loose_id"], "left")
        .select("table_name", "column_name", "id_value", "n_rows", cause.alias("cause"))
    )


def dimension_fanout(
    orders: DataFrame,
    deliveries: DataFrame,
    movements: DataFrame,
    products: DataFrame,
    warehouses: DataFrame,
) -> DataFrame:
    """Find duplicate dimension keys and the extra fact rows and revenue their join fan-out adds.

    Each dimension is evaluated as if the other had no duplicate keys.
    """
    dimension_ids = union_all(
        df.select(lit(extract.name).alias("dimension"), col(key).alias("id_value"))
        for extract, df, key in (
            (PRODUCTS, products, "id_produit"),
            (WAREHOUSES, warehouses, "id_entrepot"),
        )
    )
    duplicate_ids = (
        dimension_ids.groupBy("dimension", "id_value")
        .agg(count("*").alias("versions"))
        .filter(col("versions") > 1)
    )
    sources = {
        "extra_orders": ORDERS,
        "extra_deliveries": DELIVERIES,
        "extra_movements": MOVEMENTS,
    }
    table = col("table_name")
    key_usage = (
        _count_foreign_keys(orders, deliveries, movements)
        .groupBy("dimension", "id_value")
        .agg(
            *(
                sum_if(table == e.name, "n_rows").alias(name)
                for name, e in sources.items()
            ),
            F.sum("revenue").alias("extra_revenue"),
        )
    )

    def compute_overcount(name: str) -> Column:
        return (col("versions") - 1) * zeroifnull(name)

    return duplicate_ids.join(key_usage, ["dimension", "id_value"], "left").select(
        *duplicate_ids.columns,
        *(compute_overcount(name).alias(name) for name in sources),
        compute_overcount("extra_revenue").cast(WIDE_MONEY_TYPE).alias("extra_revenue"),
    )


def _raw_dimension_ids(raw_df: DataFrame, dimension: Extract, key: str) -> DataFrame:
    return raw_df.select(
        lit(dimension.name).alias("dimension"),
        col(key).alias("id_value"),
        all_of(cell.valid for cell in get_cells(dimension)).alias("is_known"),
    )


def _count_foreign_keys(
    orders: DataFrame, deliveries: DataFrame, movements: DataFrame
) -> DataFrame:
    """Count rows (`n_rows`) per staging table, referenced `dimension` and foreign key value."""

    def count_keys(
        extract: Extract,
        df: DataFrame,
        foreign_keys: dict[str, Column],
        *aggregates: Column
    ) -> DataFrame:
        labels = {
            "table_name": lit(extract.name),
            "dimension": lit([PRODUCTS.name, WAREHOUSES.name])[col("index")],
            "column_name": lit(list(foreign_keys))[col("index")],
        }
        return (
            df.select(
                "*",
                posexplode(array(*foreign_keys.values())).alias("index", "id_value"),
            )
            .groupBy("index", "id_value")
            .agg(count("*").alias("n_rows"), *aggregates)
            .withColumns(labels)
        )

    full_keys = {name: col(name) for name in ("id_produit", "id_entrepot")}
    truncated_keys = {
        name: delivery_key(name) for name in ("id_produit", "entrepot_source")
    }
    return union_all(
        [
            count_keys(ORDERS, orders, full_keys, F.sum("prix_total").alias("revenue")),
            count_keys(DELIVERIES, deliveries, truncated_keys),
            count_keys(MOVEMENTS, movements, full_keys),
        ]
    )
