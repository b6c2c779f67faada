"""Business rule and anomaly checks for rows that pass cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    day,
    explode,
    lit,
    make_date,
    month,
    to_date,
    when,
    xxhash64,
    year,
)

from quaystar.functions.dates import (
    delay_days,
    month_start,
    preparation_days,
    transit_days,
)
from quaystar.functions.measures import (
    WIDE_MONEY_TYPE,
    any_of,
    differing_columns,
    names_where,
)
from quaystar.model import (
    DELIVERIES,
    IN_TRANSIT,
    LATE,
    MOVEMENTS,
    ON_TIME,
    ORDERS,
    RECEIVED_AT,
)
from quaystar.operators.joins import KEY_ROWS, Lookup, union_all
from quaystar.operators.ordering import exact_percentiles, top_n_per_group
from quaystar.operators.versions import join_as_of, greatest_per_key


def delivery_rules() -> dict[str, Column]:
    """Map each delivery rule name to its violation condition."""
    return {
        "negative_quantity": col("quantite") < 0,
        "shipped_before_ordered": preparation_days() < 0,
        "delivered_before_shipped": transit_days() < 0,
        "unknown_status": ~col("statut_livraison").isin(ON_TIME, LATE, IN_TRANSIT),
    }


def delivery_rule_violations(deliveries: DataFrame) -> DataFrame:
    """Return one row per delivery and violated `rule`."""
    rules = delivery_rules()
    invalid_df = deliveries.filter(any_of(rules.values()))
    return invalid_df.select(
        *DELIVERIES.columns, explode(names_where(rules)).alias("rule")
    )


def date_order_ambiguity(deliveries: DataFrame) -> DataFrame:
    """Measure, per order month, the error in delays if dates were parsed month-first.

    A delivery is `ambiguous` if both its dates are still valid with day and month swapped. Such
    dates can be silently misparsed when a database's language setting determines the date format.
    """

    def swap_day_and_month(date_col: str) -> Column:
        return make_date(year(date_col), day(date_col), month(date_col))

    is_ambiguous = (day("date_commande") <= 12) & (day("date_livraison") <= 12)
    swapped_delay = datediff(
        swap_day_and_month("date_livraison"), swap_day_and_month("date_commande")
    )
    error = when(is_ambiguous, F.abs(swapped_delay - delay_days()))
    return (
        deliveries.select(
            month_start("date_commande").alias("month"), error.alias("error")
        )
        .groupBy("month")
        .agg(
            count("*").alias("deliveries"),
            count("error").alias("ambiguous"),
            count_if(col("error") > 0).alias("wrong_delays"),
            F.max("error").alias("worst_error_days"),
        )
    )


def conflicting_order_ids(orders: DataFrame) -> DataFrame:
    """Find order ids with multiple versions, which are counted more than once in revenue."""
    return (
        orders.groupBy("id_commande")
        .agg(
            count("*").alias("versions"),
            differing_columns(name for name in ORDERS.columns if name != "id_commande"),
            F.sum("prix_total").alias("counted_revenue"),
            F.min("prix_total").alias("lowest_total"),
            F.max("prix_total").alias("highest_total"),
        )
        .filter(col("versions") > 1)
    )


def quantity_outliers(
    movements: DataFrame, min_rows: int = 8, fence: int = 3
) -> DataFrame:
    """Find movements with a quantity more than `fence` times the IQR below `q1` or above `q3`.

    Quartiles are exact, per product and movement type. Groups smaller than `min_rows` are skipped.
    """
    group_keys = ["id_produit", "type_mouvement"]
    quartiles = exact_percentiles(
        movements, group_keys, "quantite", {"q1": 25, "q3": 75}
    )
    quartile_lookup = Lookup(quartiles.filter(col(KEY_ROWS) >= min_rows), group_keys)
    q1 = col("q1").cast("bigint")
    q3 = col("q3").cast("bigint")
    margin = fence * (q3 - q1)
    joined_df = quartile_lookup.attach(movements.select(*MOVEMENTS.columns))
    return joined_df.filter(~col("quantite").between(q1 - margin, q3 + margin))


def order_price_gaps(
    orders: DataFrame, products: DataFrame, updates: DataFrame
) -> DataFrame:
    """Find orders whose total differs from quantity times the `list_price` as of the order date.

    An update takes effect the day after it is received; before the first update, the catalogue
    price applies. Ties go to the highest price. Orders with no price are returned with a null `gap`.
    """
    price_records = union_all([products, updates]).withColumns(
        {
            "date_commande": date_add(to_date(RECEIVED_AT), 1),
            "list_price": col("prix_unitaire"),
        }
    )
    price_history = greatest_per_key(
        price_records, ["id_produit", "date_commande"], [RECEIVED_AT, "list_price"]
    )
    priced_orders = join_as_of(
        orders.select(*ORDERS.columns),
        price_history,
        "id_produit",
        "date_commande",
        "list_price",
    )
    gap = (col("prix_total") - col("quantite") * col("list_price")).cast(
        WIDE_MONEY_TYPE
    )
    return priced_orders.withColumn("gap", gap).filter(~col("gap").eqNullSafe(0))


def audit_sample(
    deliveries: DataFrame, per_stratum: int = 20, seed: int = 7
) -> DataFrame:
    """Draw a uniform sample of `per_stratum` deliveries for each warehouse and status.

    Rows are ranked by a seeded hash of their values, so the sample is deterministic for a given
    seed, regardless of input order or partitioning.
    """
    stratum_keys = ["entrepot_source", "statut_livraison"]
    other_cols = [name for name in DELIVERIES.columns if name not in stratum_keys]
    sort_keys = [xxhash64(lit(seed), *DELIVERIES.columns), *other_cols]
    sample_df = top_n_per_group(
        deliveries, stratum_keys, sort_keys, per_stratum, "draw"
    )
    stratum_sizes = deliveries.groupBy(*stratum_keys).agg(
        count("*").alias("stratum_rows")
    )
    return sample_df.join(stratum_sizes, stratum_keys).select(
        *stratum_keys, "draw", "stratum_rows", *other_cols
    )
