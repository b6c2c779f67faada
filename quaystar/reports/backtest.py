"""Backtest a reorder policy against a year of historical orders."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    col,
    collect_list,
    datediff,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from quaystar.reports.replenishment import (
    HISTORY_DAYS,
    LEAD_DAYS,
    SAFETY_FACTOR,
    reorder_aggregates,
)
from quaystar.reports.stock import STOCK_KEYS


def replenishment_backtest(
    orders: DataFrame,
    year: int = 2024,
    target_factor: float = 2,
    lead_days: int = LEAD_DAYS,
    safety_factor: float = SAFETY_FACTOR,
    history_days: int = HISTORY_DAYS,
) -> DataFrame:
    """Simulate demand served and stock held per warehouse and product in `year` under a fixed policy.

    `reorder_level` is the reorder point over the `history_days` before the year, rounded up. Stock
    starts at the target level, `target_factor` times `reorder_level`. Each day, purchases arrive,
    orders are served from stock on hand, and unmet demand is lost. If the inventory position (stock
    on hand plus open purchases) is then below the reorder level, a purchase with a lead time of
    `lead_days` restores it to the target level.

    Only orders with a positive quantity count. Days without orders cannot trigger a purchase, so
    they are skipped. Each warehouse-product pair collects at most one demand total per day.
    """
    if target_factor < 1 or lead_days < 1:
        raise ValueError("target_factor and lead_days must both be 1 or more")
    days_in_year = (date(year + 1, 1, 1) - date(year, 1, 1)).days
    day, units = col("day"), col("units")
    history_aggs = reorder_aggregates(
        when(day < 0, units), lead_days, safety_factor, history_days
    )
    reorder_level = col("reorder_level")
    target_level = ceil(reorder_level * target_factor)

    def simulate_day(state: Column, demand: Column) -> Column:
        """Apply one day's demand to the inventory state.

        `position` is stock on hand plus open purchases. Each stock change contributes to
        `unit_days` for all remaining days of the year.
        """
        open_purchases = F.filter(
            state.awaited, lambda purchase: purchase.day > demand.day
        )
        on_hand = aggregate(
            open_purchases, state.position, lambda acc, purchase: acc - purchase.units
        )
        served = least(on_hand, demand.units)
        needs_reorder = state.position - served < reorder_level
        reorder_units = when(
            needs_reorder, target_level - state.position + served
        ).otherwise(0)
        purchase = struct(
            (demand.day + lead_days).alias("day"), reorder_units.alias("units")
        )
        unit_days_delta = reorder_units * greatest(
            days_in_year - purchase.day, lit(0)
        ) - served * (days_in_year - demand.day)
        return _state_struct(
            position=state.position - served + reorder_units,
            awaited=when(
                needs_reorder, array_append(open_purchases, purchase)
            ).otherwise(open_purchases),
            served=state.served + served,
            short_days=state.short_days + (served < demand.units).cast("int"),
            purchases=state.purchases + needs_reorder.cast("int"),
            unit_days=state.unit_days + unit_days_delta,
        )

    initial_state = _state_struct(
        position=target_level,
        awaited=array().cast("array<struct<day int, units bigint>>"),
        served=lit(0).cast("bigint"),
        short_days=lit(0),
        purchases=lit(0),
        unit_days=target_level * days_in_year,
    )
    return (
        orders.withColumn("day", datediff("date_commande", lit(date(year, 1, 1))))
        .filter((col("quantite") > 0) & day.between(-history_days, days_in_year - 1))
        .groupBy(*STOCK_KEYS, day)
        .agg(F.sum("quantite").alias("units"))
        .groupBy(*STOCK_KEYS)
        .agg(
            ceil(history_aggs["reorder_point"]).alias("reorder_level"),
            zeroifnull(F.sum(when(day >= 0, units))).alias("demanded"),
            sort_array(collect_list(when(day >= 0, struct(day, units)))).alias(
                "demand"
            ),
        )
        .filter(isnotnull(reorder_level))
        .select("*", inline(array(aggregate("demand", initial_state, simulate_day))))
        .withColumn("mean_stock", col("unit_days") / days_in_year)
        .select(
            *STOCK_KEYS,
            reorder_level,
            "demanded",
            "served",
            "short_days",
            "purchases",
            "mean_stock"
        )
    )


def _state_struct(**fields: Column) -> Column:
    return struct(*(value.alias(name) for name, value in fields.items()))
