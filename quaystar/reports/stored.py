"""Registry of the reports that can be run on a refreshed store, and their input tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from quaystar.learning import anomalies, demand
from quaystar.model import DELIVERIES, MOVEMENTS, ORDERS, PRODUCTS, WAREHOUSES, Extract
from quaystar.quality import keys, rules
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

REPORTS: dict[str, tuple[Callable[..., DataFrame], list[Extract]]] = {
    "revenue_rollup": (sales.revenue_rollup, [ORDERS, PRODUCTS, WAREHOUSES]),
    "monthly_revenue_growth": (sales.monthly_revenue_growth, [ORDERS]),
    "revenue_price_volume_bridge": (sales.price_volume_bridge, [ORDERS]),
    "top_products_per_warehouse": (sales.top_products, [ORDERS]),
    "product_abc_classes": (sales.abc_classes, [ORDERS]),
    "rolling_product_demand": (sales.rolling_demand, [ORDERS]),
    "product_month_scorecard": (
        sales.product_month_scorecard,
        [ORDERS, DELIVERIES, MOVEMENTS],
    ),
    "warehouse_service_levels": (deliveries.service_levels, [DELIVERIES]),
    "daily_delivery_backlog": (deliveries.daily_backlog, [DELIVERIES]),
    "client_service_profile": (deliveries.client_profiles, [DELIVERIES]),
    "client_cohort_retention": (deliveries.cohort_retention, [DELIVERIES]),
    "daily_stock_balance": (stock.daily_balance, [MOVEMENTS]),
    "month_end_stock_snapshot": (stock.month_end_snapshot, [MOVEMENTS]),
    "stockout_episodes": (stock.stockout_episodes, [MOVEMENTS]),
    "warehouse_capacity_use": (stock.capacity_use, [MOVEMENTS, WAREHOUSES]),
    "stock_valuation": (stock.valuation, [MOVEMENTS, PRODUCTS]),
    "inventory_turnover": (stock.turnover, [MOVEMENTS]),
    "fifo_lot_allocation": (replenishment.fifo_allocation, [MOVEMENTS]),
    "putaway_lag": (replenishment.putaway_lag, [MOVEMENTS]),
    "dormant_stock": (replenishment.dormant_stock, [MOVEMENTS, ORDERS]),
    "reorder_points": (replenishment.reorder_points, [ORDERS, MOVEMENTS]),
    "replenishment_backtest": (backtest.replenishment_backtest, [ORDERS]),
    "order_fill_rate": (replenishment.fill_rates, [ORDERS, MOVEMENTS]),
    "stock_transfer_plan": (replenishment.transfer_plan, [MOVEMENTS, WAREHOUSES]),
    "products_picked_together": (catalogue.picked_together, [DELIVERIES]),
    "co_pick_zones": (catalogue.storage_zones, [DELIVERIES]),
    "duplicate_product_groups": (catalogue.duplicate_groups, [PRODUCTS]),
    "client_sketches": (sketches.client_sketches, [DELIVERIES]),
    "approx_order_value_quantiles": (sketches.order_value_quantiles, [ORDERS]),
    "dimension_fanout_audit": (
        keys.dimension_fanout,
        [ORDERS, DELIVERIES, MOVEMENTS, PRODUCTS, WAREHOUSES],
    ),
    "date_order_ambiguity": (rules.date_order_ambiguity, [DELIVERIES]),
    "delivery_rule_violations": (rules.delivery_rule_violations, [DELIVERIES]),
    "conflicting_order_ids": (rules.conflicting_order_ids, [ORDERS]),
    "movement_quantity_outliers": (rules.quantity_outliers, [MOVEMENTS]),
    "stratified_audit_sample": (rules.audit_sample, [DELIVERIES]),
    "demand_forecast": (demand.weekly_forecast, [ORDERS]),
    "product_demand_segments": (demand.seasonal_segments, [ORDERS]),
    "delivery_anomaly_scores": (anomalies.anomaly_scores, [DELIVERIES]),
}


def compute_report(store: Store, name: str, **parameters) -> DataFrame:
    """Compute a report from the stored tables, without re-reading or re-cleaning any extract."""
    report_fn, extracts = REPORTS[name]
    tables = (
        store.read(extract.table).select(*extract.columns) for extract in extracts
    )
    return report_fn(*tables, **parameters)
