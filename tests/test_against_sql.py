"""Check that each deterministic query matches its reference SQL and has a distributed plan."""

import pytest

from quaystar.incremental import queries as incremental
from quaystar.plain_sql import load_statement
from quaystar.plans import queries as plans
from quaystar.quality import queries as quality
from quaystar.reports import queries as reports
from tests.plan_rules import assert_distributed
from tests.support import assert_matches_sql

STATEMENTS = {
    plans.fact_commandes: "orders_fact",
    plans.fact_livraison: "deliveries_fact",
    plans.fact_mouvement: "movements_fact",
    plans.fact_livraison_ignoring_case: "deliveries_fact_ignoring_case",
    plans.analytics_export: "export_profile",
    plans.ingest_movement_files: "ingested_movements",
    plans.ingest_product_files: "ingested_products",
    plans.ingest_order_files: "ingested_orders",
    plans.ingest_delivery_files: "ingested_deliveries",
    plans.csv_file_audit: "file_audit",
    plans.load_undeclared_extracts: "undeclared_tables",
    plans.clean_any_table: "cleaned_line_items",
    plans.stored_table_sql: "sales_by_town",
    quality.malformed_cell_quarantine: "malformed_cells",
    quality.cleaning_checks: "cleaning_checks",
    quality.column_type_inference: "column_types",
    quality.cleaning_audit: "cleaning_audit",
    quality.column_profile: "column_profile",
    quality.orphan_keys: "orphan_keys",
    quality.dimension_fanout_audit: "dimension_fanout",
    quality.date_order_ambiguity: "date_order_ambiguity",
    quality.delivery_rule_violations: "delivery_rule_violations",
    quality.conflicting_order_ids: "conflicting_order_ids",
    quality.movement_quantity_outliers: "quantity_outliers",
    quality.order_price_check: "order_price_gaps",
    quality.catalogue_changes: "catalogue_changes",
    incremental.dim_produit_history: "product_history",
    reports.revenue_rollup: "revenue_rollup",
    reports.monthly_revenue_growth: "monthly_revenue_growth",
    reports.revenue_price_volume_bridge: "price_volume_bridge",
    reports.top_products_per_warehouse: "top_products",
    reports.product_abc_classes: "abc_classes",
    reports.rolling_product_demand: "rolling_demand",
    reports.product_month_scorecard: "product_month_scorecard",
    reports.warehouse_service_levels: "service_levels",
    reports.daily_delivery_backlog: "daily_backlog",
    reports.client_service_profile: "client_profiles",
    reports.client_cohort_retention: "cohort_retention",
    reports.products_picked_together: "picked_together",
    reports.daily_stock_balance: "daily_stock_balance",
    reports.month_end_stock_snapshot: "month_end_snapshot",
    reports.stockout_episodes: "stockout_episodes",
    reports.warehouse_capacity_use: "capacity_use",
    reports.stock_valuation: "stock_valuation",
    reports.fifo_lot_allocation: "fifo_allocation",
    reports.inventory_turnover: "inventory_turnover",
    reports.dormant_stock: "dormant_stock",
    reports.reorder_points: "reorder_points",
    reports.replenishment_backtest: "replenishment_backtest",
    reports.order_fill_rate: "fill_rates",
    reports.putaway_lag: "putaway_lag",
    reports.stock_transfer_plan: "transfer_plan",
    reports.approx_hot_keys: "hot_keys",
    reports.duplicate_product_groups: "duplicate_groups",
    reports.co_pick_zones: "storage_zones",
}


@pytest.mark.parametrize("query", STATEMENTS)
def test_query_matches_reference_sql(spark, any_extracts, query):
    package = query.__module__.removesuffix(".queries")
    result = query(spark, any_extracts)
    assert_distributed(result)
    assert_matches_sql(result, any_extracts, load_statement(package, STATEMENTS[query]))
