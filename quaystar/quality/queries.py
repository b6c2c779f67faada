"""Entry points that run each data quality report on a folder of extracts."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from quaystar.model import (
    DELIVERIES,
    EXTRACTS,
    MOVEMENTS,
    ORDERS,
    PINNED_LOAD_DATE,
    PRODUCT_UPDATES,
    PRODUCTS,
    WAREHOUSES,
    Extract,
)
from quaystar.operators.cleaning import clean_rows, get_rejected_rows
from quaystar.operators.joins import union_all
from quaystar.plans.quarantine import quarantine_table, fail_on_malformed_rows
from quaystar.quality import changes, checks, keys, profiles, rules
from quaystar.runtime import materialize
from quaystar.sinks.store import Snapshot, Store
from quaystar.sources import drop_folder
from quaystar.sources.extracts import RawExtracts, read_all_raw, read_clean, read_raw


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that cleaning keeps and drops, per extract and drop reason."""
    return _report_per_extract(
        profiles.cleaning_audit, read_all_raw(spark, folder, EXTRACTS)
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing, malformed, distinct and oversized values per column of the five extracts."""
    return _report_per_extract(
        profiles.column_profile, read_all_raw(spark, folder, EXTRACTS)
    )


def column_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Infer each column's SQL type before and after cleaning."""
    return _report_per_extract(
        profiles.column_types, read_all_raw(spark, folder, EXTRACTS)
    )


def malformed_cell_quarantine(
    spark: SparkSession, folder: str, strict: bool = False
) -> DataFrame:
    """Set aside the rows that cannot be typed and list their offending cells; fail if `strict`."""
    raw_extracts = read_all_raw(spark, folder, EXTRACTS)
    store = Store.scratch(spark)

    def stage_rejected_rows(extract: Extract, raw_df: DataFrame) -> list[Snapshot]:
        if strict:
            fail_on_malformed_rows(extract, get_rejected_rows(raw_df, extract))
        return [
            store.stage(quarantine_table(extract), get_rejected_rows(raw_df, extract))
        ]

    store.publish_together(
        partial(stage_rejected_rows, *raw_extract) for raw_extract in raw_extracts
    )
    rejected = [
        (extract, store.read(quarantine_table(extract))) for extract in EXTRACTS
    ]
    return _report_per_extract(profiles.malformed_cells, rejected)


def cleaning_checks(
    spark: SparkSession, folder: str, run_date: date = PINNED_LOAD_DATE
) -> DataFrame:
    """Run the post-cleaning checks on each extract at the 'typed' and 'clean' stages."""
    run_checks = partial(checks.checks_by_stage, run_date=run_date)
    return _report_per_extract(run_checks, read_all_raw(spark, folder, EXTRACTS))


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find product and warehouse ids with no matching dimension row, and the likely cause."""
    staging_dfs = (
        read_clean(spark, folder, extract)
        for extract in (ORDERS, DELIVERIES, MOVEMENTS)
    )
    raw_dimension_dfs = (
        read_raw(spark, folder, extract) for extract in (PRODUCTS, WAREHOUSES)
    )
    return keys.orphan_keys(*staging_dfs, *raw_dimension_dfs)


def dimension_fanout_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate dimension keys and measure the join fan-out they cause in the fact tables."""
    extracts = (ORDERS, DELIVERIES, MOVEMENTS, PRODUCTS, WAREHOUSES)
    return keys.dimension_fanout(
        *(read_clean(spark, folder, extract) for extract in extracts)
    )


def date_order_ambiguity(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per month, the delivery delays that month-first parsing would silently change."""
    return rules.date_order_ambiguity(read_clean(spark, folder, DELIVERIES))


def delivery_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find deliveries with a negative quantity, out-of-order dates or an unknown status."""
    return rules.delivery_rule_violations(read_clean(spark, folder, DELIVERIES))


def conflicting_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Find order ids with multiple versions after cleaning, and the columns that differ."""
    return rules.conflicting_order_ids(read_clean(spark, folder, ORDERS))


def movement_quantity_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find movements whose quantity is an outlier for their product and movement type."""
    return rules.quantity_outliers(materialize(read_clean(spark, folder, MOVEMENTS)))


def order_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find orders whose total does not match the list price as of the order date."""
    return rules.order_price_gaps(
        materialize(read_clean(spark, folder, ORDERS)),
        read_clean(spark, folder, PRODUCTS),
        read_clean(spark, folder, PRODUCT_UPDATES),
    )


def stratified_audit_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a reproducible sample of 20 deliveries per warehouse and status for a manual audit."""
    return rules.audit_sample(read_clean(spark, folder, DELIVERIES))


def catalogue_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List the products that a refresh from the drop folder would insert, update or delete."""
    lines_df = drop_folder.read_lines_table(spark, folder)
    parsed_df = drop_folder.split_into_cells(lines_df, PRODUCTS, drop_folder.LINES_ROOT)
    incoming_df = clean_rows(
        parsed_df.filter(isnull("problem")).select(*PRODUCTS.columns), PRODUCTS
    )
    return changes.diff_tables(
        read_clean(spark, folder, PRODUCTS), incoming_df, ["id_produit"]
    )


def _report_per_extract(
    report_fn: Callable[[DataFrame, Extract], DataFrame], raw_extracts: RawExtracts
) -> DataFrame:
    return union_all(
        report_fn(raw_df, extract).select(lit(extract.name).alias("table_name"), "*")
        for extract, raw_df in raw_extracts
    )
