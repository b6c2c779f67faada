"""Entry points that run each business report on a folder of extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from quaystar.model import DELIVERIES, MOVEMENTS, ORDERS, PRODUCTS, WAREHOUSES, Extract
from quaystar.operators.joins import union_all
from quaystar.reports import (
    backtest,
    catalogue,
    deliveries,
    replenishment,
    sales,
    sketches,
    stock,
)
from quaystar.sinks.store import Store
from quaystar.sources.extracts import read_clean, read_raw


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate orders, units and revenue by month, country and category, with all subtotals."""
    return sales.revenue_rollup(
        *_read_clean_extracts(spark, folder, ORDERS, PRODUCTS, WAREHOUSES)
    )


def monthly_revenue_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per warehouse."""
    return sales.monthly_revenue_growth(read_clean(spark, folder, ORDERS))


def revenue_price_volume_bridge(
    spark: SparkSession, folder: str, before: int = 2023, after: int = 2024
) -> DataFrame:
    """Break down each product's revenue change between two years by volume, price and assortment."""
    return sales.price_volume_bridge(read_clean(spark, folder, ORDERS), before, after)


def top_products_per_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten products by revenue per warehouse and year."""
    return sales.top_products(read_clean(spark, folder, ORDERS))


def product_abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify products as A, B or C by cumulative share of revenue."""
    return sales.abc_classes(read_clean(spark, folder, ORDERS))


def rolling_product_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily demand per product, with trailing 7-day and 28-day totals."""
    return sales.rolling_demand(read_clean(spark, folder, ORDERS))


def product_month_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Combine order, delivery and movement metrics per product and month."""
    return sales.product_month_scorecard(
        *_read_clean_extracts(spark, folder, ORDERS, DELIVERIES, MOVEMENTS)
    )


def warehouse_service_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the on-time rate and mean, median and p95 delay per warehouse and month."""
    return deliveries.service_levels(read_clean(spark, folder, DELIVERIES))


def daily_delivery_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Count unshipped and in-transit deliveries per warehouse and day."""
    return deliveries.daily_backlog(read_clean(spark, folder, DELIVERIES))


def client_service_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute service metrics per client, including the longest streak of late order days."""
    return deliveries.client_profiles(read_clean(spark, folder, DELIVERIES))


def client_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute retention per monthly client cohort, split by whether the first delivery was late."""
    return deliveries.cohort_retention(read_clean(spark, folder, DELIVERIES))


def daily_stock_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the closing stock balance per product and warehouse for each day with movements."""
    return stock.daily_balance(read_clean(spark, folder, MOVEMENTS))


def month_end_stock_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Store and return the monthly opening and closing stock per product and warehouse."""
    store = Store.scratch(spark)
    store.replace(
        "stock_snapshot", stock.month_end_snapshot(read_clean(spark, folder, MOVEMENTS))
    )
    return store.read("stock_snapshot")


def stockout_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Find stockout periods per warehouse and product, with their duration and depth."""
    return stock.stockout_episodes(read_clean(spark, folder, MOVEMENTS))


def warehouse_capacity_use(spark: SparkSession, folder: str) -> DataFrame:
    """Compute daily capacity utilization per warehouse."""
    return stock.capacity_use(
        *_read_clean_extracts(spark, folder, MOVEMENTS, WAREHOUSES)
    )


def stock_valuation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute stock value at list price per warehouse and category."""
    return stock.valuation(*_read_clean_extracts(spark, folder, MOVEMENTS, PRODUCTS))


def inventory_turnover(spark: SparkSession, folder: str, year: int = 2024) -> DataFrame:
    """Compute inventory turnover and days of cover per product for `year`."""
    return stock.turnover(read_clean(spark, folder, MOVEMENTS), year)


def fifo_lot_allocation(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate shipped units to receipts in FIFO order, and list the receipts still in stock."""
    return replenishment.fifo_allocation(read_clean(spark, folder, MOVEMENTS))


def putaway_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the dock-to-stock time of each receipt."""
    return replenishment.putaway_lag(read_clean(spark, folder, MOVEMENTS))


def dormant_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Find stock with no shipments or orders for 90 days."""
    return replenishment.dormant_stock(
        *_read_clean_extracts(spark, folder, MOVEMENTS, ORDERS)
    )


def reorder_points(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the reorder point per product and warehouse, and flag stock that is below it."""
    return replenishment.reorder_points(
        *_read_clean_extracts(spark, folder, ORDERS, MOVEMENTS)
    )


def replenishment_backtest(
    spark: SparkSession, folder: str, year: int = 2024, target_factor: float = 2
) -> DataFrame:
    """Simulate demand served and stock held under the reorder point policy for `year`."""
    return backtest.replenishment_backtest(
        read_clean(spark, folder, ORDERS), year, target_factor
    )


def order_fill_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of demand covered by stock on hand, per warehouse and month."""
    return replenishment.fill_rates(
        *_read_clean_extracts(spark, folder, ORDERS, MOVEMENTS)
    )


def stock_transfer_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan transfers that cover negative stock in one warehouse with surplus from others."""
    return replenishment.transfer_plan(
        *_read_clean_extracts(spark, folder, MOVEMENTS, WAREHOUSES)
    )


def products_picked_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs frequently picked together in a warehouse for the same client."""
    return catalogue.picked_together(read_clean(spark, folder, DELIVERIES))


def co_pick_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Group products that are frequently picked together into storage zones."""
    return catalogue.storage_zones(read_clean(spark, folder, DELIVERIES))


def duplicate_product_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group products that have different ids but near-duplicate names."""
    return catalogue.duplicate_groups(read_clean(spark, folder, PRODUCTS))


def approx_distinct_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Store client sketches per warehouse and month, and estimate distinct clients from them."""
    store = Store.scratch(spark)
    deliveries_df = read_clean(spark, folder, DELIVERIES)
    store.replace("client_sketches", sketches.client_sketches(deliveries_df))
    return sketches.estimate_distinct_clients(store.read("client_sketches"))


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median, p90 and p99 order value, per warehouse and overall."""
    return sketches.order_value_quantiles(read_clean(spark, folder, ORDERS))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which product and client ids account for 0.5% or more of a raw extract's rows."""
    key_columns_by_extract = (
        (ORDERS, ["id_produit"]),
        (DELIVERIES, ["id_produit", "id_client"]),
        (MOVEMENTS, ["id_produit"]),
    )
    return union_all(
        sketches.estimate_hot_keys(read_raw(spark, folder, extract), columns).select(
            lit(extract.name).alias("table_name"), "*"
        )
        for extract, columns in key_columns_by_extract
    )


def _read_clean_extracts(
    spark: SparkSession, folder: str, *extracts: Extract
) -> list[DataFrame]:
    return [read_clean(spark, folder, extract) for extract in extracts]
