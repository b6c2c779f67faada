"""Theoretical stock over time: receipts minus shipments. Balances start at 0 and can be negative."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from quaystar.functions.dates import date_range, month_number, month_start
from quaystar.functions.measures import (
    WIDE_MONEY_TYPE,
    ratio,
    stock_change,
    stock_flows,
    sum_if,
)
from quaystar.model import RECEIPT, SHIPMENT
from quaystar.operators.joins import global_aggregate
from quaystar.operators.spreading import repartition_by_keys
from quaystar.runtime import materialize

STOCK_KEYS = ["id_produit", "id_entrepot"]
DATE_COLUMN = "date_mouvement"


def current_stock(movements: DataFrame) -> DataFrame:
    """Return the `stock` per product and warehouse after all movements."""
    return movements.groupBy(*STOCK_KEYS).agg(F.sum(stock_change()).alias("stock"))


def daily_balance(movements: DataFrame) -> DataFrame:
    """Compute the closing `stock` per product and warehouse for each day with movements.

    `product_stock` is the balance across all warehouses. Both windows share one shuffle of the
    daily totals, which have at most warehouses * days rows even for the busiest product.
    """
    net_change = col("received") - col("shipped")

    def running_total(*keys: str) -> Column:
        return F.sum(net_change).over(Window.partitionBy(*keys).orderBy(DATE_COLUMN))

    daily_flows = (
        repartition_by_keys(movements, [*STOCK_KEYS, DATE_COLUMN])
        .groupBy(*STOCK_KEYS, DATE_COLUMN)
        .agg(*stock_flows())
    )
    balances = {
        "stock": running_total(*STOCK_KEYS),
        "product_stock": running_total("id_produit"),
    }
    return repartition_by_keys(daily_flows, ["id_produit"]).withColumns(balances)


def month_end_snapshot(movements: DataFrame) -> DataFrame:
    """Compute opening and closing stock per product, warehouse and month.

    Each product-warehouse pair has rows from its first movement through the latest month in
    `movements`. Balances are forward-filled across months with no movements.
    """
    grouped_movements = movements.groupBy(
        *STOCK_KEYS, month_start(DATE_COLUMN).alias("month")
    )
    monthly_flows = materialize(grouped_movements.agg(*stock_flows()))
    month_window = Window.partitionBy(*STOCK_KEYS).orderBy("month")
    net_change = col("received") - col("shipped")
    end_month_exclusive = (
        month_number(global_aggregate(monthly_flows, F.max("month"))) + 1
    )
    next_active_month = coalesce(month_number("next_month"), end_month_exclusive)
    month_offsets = sequence(lit(0), next_active_month - month_number("month") - 1)
    flow_exprs = {
        name: when(col("later") == 0, col(name)).otherwise(0)
        for name in ("received", "shipped")
    }
    return (
        monthly_flows.withColumn("closing", F.sum(net_change).over(month_window))
        .withColumn("next_month", lead("month").over(month_window))
        .withColumn("months_later", month_offsets)
        .withColumn("later", explode("months_later"))
        .withColumns({"month": add_months("month", "later"), **flow_exprs})
        .select(
            *STOCK_KEYS,
            "month",
            (col("closing") - net_change).alias("opening"),
            *flow_exprs,
            "closing"
        )
    )


def stockout_episodes(movements: DataFrame) -> DataFrame:
    """Find periods of consecutive days with closing stock <= 0, per product and warehouse.

    `end_date` is the first day back in stock. It is null for an ongoing stockout, whose `days` are
    counted through the latest date in `movements`.
    """
    day_window = Window.partitionBy(*STOCK_KEYS).orderBy(DATE_COLUMN)
    affects_stock = col("type_mouvement").isin(RECEIPT, SHIPMENT)
    net_change = F.sum(when(affects_stock, stock_change())).alias("change")
    daily_changes = materialize(
        repartition_by_keys(movements, [*STOCK_KEYS, DATE_COLUMN])
        .groupBy(*STOCK_KEYS, DATE_COLUMN)
        .agg(net_change)
    )
    end_date_exclusive = date_add(
        global_aggregate(daily_changes, F.max(DATE_COLUMN)), 1
    )
    return (
        repartition_by_keys(daily_changes.filter(isnotnull("change")), STOCK_KEYS)
        .withColumns(
            {
                "stock": F.sum("change").over(day_window),
                "next_day": lead(DATE_COLUMN).over(day_window),
            }
        )
        .withColumn("episode", count_if(col("stock") > 0).over(day_window))
        .filter(col("stock") <= 0)
        .groupBy(*STOCK_KEYS, "episode")
        .agg(
            F.min(DATE_COLUMN).alias("start_date"),
            max_by("next_day", DATE_COLUMN).alias("end_date"),
            F.min("stock").alias("lowest_stock"),
        )
        .withColumn(
            "days", datediff(coalesce("end_date", end_date_exclusive), "start_date")
        )
        .select(*STOCK_KEYS, "start_date", "end_date", "days", "lowest_stock")
    )


def capacity_use(movements: DataFrame, warehouses: DataFrame) -> DataFrame:
    """Compute daily capacity utilisation per known warehouse over the date range of `movements`.

    Duplicate warehouse rows resolve to the maximum capacity.
    """
    grouped_movements = movements.groupBy("id_entrepot", col(DATE_COLUMN).alias("day"))
    daily_changes = materialize(
        grouped_movements.agg(F.sum(stock_change()).alias("change"))
    )
    date_bounds = global_aggregate(
        daily_changes, struct(F.min("day").alias("first"), F.max("day").alias("last"))
    )
    date_spine = (
        warehouses.groupBy("id_entrepot")
        .agg(F.max("capacite_max").alias("capacite_max"))
        .withColumn("span", date_bounds)
        .withColumn("day", explode(date_range("span.first", "span.last")))
    )
    running_total = F.sum("change").over(
        Window.partitionBy("id_entrepot").orderBy("day")
    )
    stock = col("stock")
    capacity = col("capacite_max")
    return (
        date_spine.join(daily_changes, ["id_entrepot", "day"], "left")
        .select(
            "id_entrepot", "day", zeroifnull(running_total).alias("stock"), capacity
        )
        .withColumns(
            {"use_ratio": ratio(stock, capacity), "over_capacity": stock > capacity}
        )
    )


def valuation(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Value positive stock at list price per warehouse and category.

    Negative stock is reported as `missing_units`. Duplicate product rows resolve to the highest
    price. Unknown products are grouped under a null category with a null stock value.
    """
    highest_priced = F.min(struct(-col("prix_unitaire"), "categorie"))
    prices = products.groupBy("id_produit").agg(
        F.max("prix_unitaire").alias("price"),
        highest_priced["categorie"].alias("categorie"),
    )
    on_hand, deficit = (
        greatest(units, lit(0)) for units in (col("stock"), -col("stock"))
    )
    return (
        current_stock(movements)
        .join(prices, "id_produit", "left")
        .groupBy("id_entrepot", "categorie")
        .agg(
            count_if(on_hand > 0).alias("products_in_stock"),
            F.sum(on_hand).alias("units"),
            F.sum(on_hand * col("price")).cast(WIDE_MONEY_TYPE).alias("stock_value"),
            F.sum(deficit).alias("missing_units"),
        )
    )


def turnover(movements: DataFrame, year: int) -> DataFrame:
    """Compute each product's inventory turnover and days of cover for `year`.

    A movement affects the balance from its date through year end, so mean daily stock can be
    computed from a single weighted sum without a date spine.
    """
    year_start = date(year, 1, 1)
    year_end = date(year, 12, 31)
    days_in_year = (year_end - year_start).days + 1
    days_in_effect = least(datediff(lit(year_end), DATE_COLUMN) + 1, lit(days_in_year))
    shipped_in_year = (col("type_mouvement") == SHIPMENT) & (
        col(DATE_COLUMN) >= year_start
    )
    unit_days = F.sum((stock_change() * days_in_effect).cast("decimal(18,0)"))
    shipped = col("shipped")
    mean_stock = col("mean_stock")
    has_turnover = (shipped > 0) & (mean_stock > 0)
    return (
        movements.filter(col(DATE_COLUMN) <= year_end)
        .groupBy("id_produit")
        .agg(
            sum_if(shipped_in_year, "quantite").alias("shipped"),
            (unit_days.cast("double") / days_in_year).alias("mean_stock"),
        )
        .withColumn("turnover", when(has_turnover, shipped / mean_stock))
        .withColumn(
            "days_of_cover", when(has_turnover, days_in_year * mean_stock / shipped)
        )
    )
