"""Replenishment reports: FIFO allocation, dormant stock, reorder points and stock transfers."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from quaystar.functions.dates import month_start
from quaystar.functions.measures import ratio, stock_change
from quaystar.model import PUTAWAY, RECEIPT, SHIPMENT
from quaystar.operators.joins import join_dimension, global_aggregate, union_all
from quaystar.operators.matching import match_fifo
from quaystar.operators.spreading import repartition_by_keys
from quaystar.reports.stock import DATE_COLUMN, STOCK_KEYS, current_stock
from quaystar.runtime import materialize

LEAD_DAYS = 16
SAFETY_FACTOR = 1.65
HISTORY_DAYS = 182


def fifo_allocation(movements: DataFrame) -> DataFrame:
    """Match shipped units to their receipt dates in FIFO order.

    `shipped_on` is null for units still in stock, and `received_on` is null for units shipped in
    excess of total receipts. Movements without a positive quantity are ignored.
    """
    movement_type = col("type_mouvement")
    lots = (
        repartition_by_keys(movements, [*STOCK_KEYS, DATE_COLUMN])
        .filter(movement_type.isin(RECEIPT, SHIPMENT) & (col("quantite") > 0))
        .groupBy(
            *STOCK_KEYS, DATE_COLUMN, (movement_type == RECEIPT).alias("is_supply")
        )
        .agg(F.sum("quantite").alias("units"))
    )
    return (
        match_fifo(lots, STOCK_KEYS, label=DATE_COLUMN, order=[DATE_COLUMN])
        .withColumnsRenamed({"supply": "received_on", "demand": "shipped_on"})
        .withColumn("days_held", datediff("shipped_on", "received_on"))
    )


def putaway_lag(movements: DataFrame) -> DataFrame:
    """Compute the days from each receipt to the first matching put-away on or after its date.

    Matching is by product, warehouse and quantity, and one put-away may match several receipts.
    Cleaned movements are deduplicated, so each window partition has at most one receipt and one
    put-away per day.
    """
    movement_type = col("type_mouvement")
    lookahead_window = Window.partitionBy(*STOCK_KEYS, "quantite").orderBy(
        desc(DATE_COLUMN)
    )
    return (
        movements.filter(movement_type.isin(RECEIPT, PUTAWAY))
        .withColumn(
            "stored_on",
            F.min(when(movement_type == PUTAWAY, col(DATE_COLUMN))).over(
                lookahead_window
            ),
        )
        .filter(movement_type == RECEIPT)
        .select(
            *STOCK_KEYS, "quantite", col(DATE_COLUMN).alias("received_on"), "stored_on"
        )
        .withColumn("lag_days", datediff("stored_on", "received_on"))
    )


def dormant_stock(movements: DataFrame, orders: DataFrame, days: int = 90) -> DataFrame:
    """Return positive stock with no shipments or orders in the `days` up to the latest movement.

    `idle_days` counts from the last shipment or, if there was none, from the first movement.
    """
    last_shipped = F.max(when(col("type_mouvement") == SHIPMENT, col(DATE_COLUMN)))
    stock_summary = materialize(
        movements.groupBy(*STOCK_KEYS).agg(
            F.sum(stock_change()).alias("stock"),
            last_shipped.alias("last_shipped"),
            F.min(DATE_COLUMN).alias("first_moved"),
            F.max(DATE_COLUMN).alias("last_moved"),
        )
    )
    as_of_date = global_aggregate(stock_summary, F.max("last_moved"))
    idle_days = datediff(as_of_date, coalesce("last_shipped", "first_moved"))
    idle_stock = (
        stock_summary.withColumn("idle_days", idle_days)
        .filter(
            (col("stock") > 0) & (isnull("last_shipped") | (col("idle_days") >= days))
        )
        .drop("first_moved", "last_moved")
    )
    recent_orders = orders.filter(
        datediff(as_of_date, "date_commande").between(0, days - 1)
    )
    return idle_stock.join(
        recent_orders.select(*STOCK_KEYS).distinct(), STOCK_KEYS, "left_anti"
    )


def reorder_points(
    orders: DataFrame,
    movements: DataFrame,
    lead_days: int = LEAD_DAYS,
    safety_factor: float = SAFETY_FACTOR,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Compute the reorder point per product and warehouse, and flag stock that is below it.

    The reorder point is the expected lead-time demand plus `safety_factor` standard deviations.
    Demand is measured over the `history_days` up to the latest order. Days without orders count
    as zero demand.
    """
    units = F.sum("quantite").alias("units")
    daily_demand = materialize(orders.groupBy(*STOCK_KEYS, "date_commande").agg(units))
    age_days = datediff(
        global_aggregate(daily_demand, F.max("date_commande")), "date_commande"
    )
    agg_exprs = reorder_aggregates(col("units"), lead_days, safety_factor, history_days)
    return (
        daily_demand.filter(age_days < history_days)
        .groupBy(*STOCK_KEYS)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .join(current_stock(movements), STOCK_KEYS, "left")
        .withColumn("stock", zeroifnull("stock"))
        .withColumn("must_reorder", col("stock") < col("reorder_point"))
    )


def reorder_aggregates(
    daily_units: Column, lead_days: int, safety_factor: float, history_days: int
) -> dict[str, Column]:
    """Build the `mean_demand`, `sd_demand` and `reorder_point` aggregate expressions.

    The input only needs rows for days with orders. The variance uses exact decimal sums, so it is
    exactly 0 for constant demand.
    """
    units = daily_units.cast("decimal(18,0)")
    total = F.sum(units).cast("decimal(18,0)")
    variance_numerator = history_days * F.sum(units * units) - total * total
    mean = total.cast("double") / history_days
    stddev = sqrt(
        variance_numerator.cast("double") / (history_days * (history_days - 1))
    )
    reorder_point = lead_days * mean + safety_factor * stddev * math.sqrt(lead_days)
    return {"mean_demand": mean, "sd_demand": stddev, "reorder_point": reorder_point}


def fill_rates(orders: DataFrame, movements: DataFrame) -> DataFrame:
    """Compute the share of ordered units covered by on-hand stock, per warehouse and month.

    Each product's daily demand is compared with the warehouse's opening stock for that day.
    `shortages` counts the product-days with insufficient stock. Only orders with a positive
    quantity are included.
    """
    demand = orders.filter(col("quantite") > 0).select(
        *STOCK_KEYS, col("date_commande").alias("day"), "quantite"
    )
    supply = movements.select(
        *STOCK_KEYS, col(DATE_COLUMN).alias("day"), stock_change().alias("change")
    )
    prior_days_window = (
        Window.partitionBy(*STOCK_KEYS)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    on_hand = greatest(F.sum("change").over(prior_days_window), lit(0))
    return (
        union_all([demand, supply])
        .groupBy(*STOCK_KEYS, "day")
        .agg(F.sum("quantite").alias("ordered"), F.sum("change").alias("change"))
        .withColumn("covered", least("ordered", on_hand))
        .filter(isnotnull("ordered"))
        .groupBy("id_entrepot", month_start("day").alias("month"))
        .agg(
            F.sum("ordered").alias("ordered"),
            F.sum("covered").alias("covered"),
            count_if(col("covered") < col("ordered")).alias("shortages"),
        )
        .withColumn("fill_rate", ratio(col("covered"), col("ordered")))
    )


def transfer_plan(movements: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Plan transfers between known warehouses to cover negative stock from surplus stock.

    For each product, the largest surplus is allocated to the largest deficit until either is
    exhausted.
    """
    known_warehouses = warehouses.select(
        "id_entrepot", lit(True).alias("is_known")
    ).distinct()
    lots = (
        join_dimension(current_stock(movements), known_warehouses, ["id_entrepot"])
        .filter(col("is_known") & (col("stock") != 0))
        .select(
            *STOCK_KEYS,
            (col("stock") > 0).alias("is_supply"),
            F.abs("stock").alias("units")
        )
    )
    return (
        match_fifo(
            lots,
            ["id_produit"],
            label="id_entrepot",
            order=[desc("units"), "id_entrepot"],
        )
        .dropna()
        .withColumnsRenamed({"supply": "from_entrepot", "demand": "to_entrepot"})
    )
