"""Approximate aggregations that use bounded-size sketches to avoid shuffling all distinct values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    posexplode,
    struct,
    when,
)

from quaystar.functions.cells import Cell
from quaystar.functions.dates import month_start
from quaystar.functions.quoting import identifier
from quaystar.model import MISSING_TOKENS, MONEY, TEXT

# 2^14 HLL registers: at most 16 KB per sketch, with a standard error of 0.8%.
CLIENT_SKETCH_BITS = 14
# Keeps the KLL rank error near 0.03%.
QUANTILE_SKETCH_SIZE = 8192
# Counters per potential hot key. Keeps overestimation below 10% of the hot-key threshold.
COUNTERS_PER_HOT_KEY = 30


def client_sketches(deliveries: DataFrame) -> DataFrame:
    """Build a mergeable HLL client sketch and exact `deliveries` count per warehouse and month."""
    return deliveries.groupBy(
        "entrepot_source", month_start("date_commande").alias("month")
    ).agg(
        count("*").alias("deliveries"),
        hll_sketch_agg("id_client", CLIENT_SKETCH_BITS).alias("sketch"),
    )


def estimate_distinct_clients(sketches: DataFrame) -> DataFrame:
    """Merge `client_sketches` from one or more loads to estimate distinct `clients`.

    `level` is 0 per warehouse and month, 1 per warehouse, 2 per month and 3 overall.
    """
    return (
        sketches.cube("entrepot_source", "month")
        .agg(
            grouping_id().cast("int").alias("level"),
            F.sum("deliveries").alias("deliveries"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("clients"),
        )
        .select("level", "entrepot_source", "month", "deliveries", "clients")
    )


def order_value_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate order value percentiles per warehouse and overall (null warehouse id).

    The KLL sketch stores integer cents, so each result is the total of an actual order.
    """
    cents = (col("prix_total") * 100).cast("bigint")
    ranks = lit([percentile / 100 for percentile in percentiles])
    quantiles = kll_sketch_get_quantile_bigint("sketch", ranks)
    return (
        orders.groupBy("id_entrepot")
        .agg(kll_sketch_agg_bigint(cents, QUANTILE_SKETCH_SIZE).alias("sketch"))
        .rollup("id_entrepot")
        .agg(kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .select(
            "id_entrepot",
            kll_sketch_get_n_bigint("sketch").alias("orders"),
            posexplode(quantiles).alias("index", "cents"),
        )
        .select(
            "id_entrepot",
            lit(list(percentiles))[col("index")].alias("percentile"),
            "orders",
            (col("cents").cast("decimal(20,0)") / 100)
            .cast(MONEY.sql_type)
            .alias("prix_total"),
        )
    )


def estimate_hot_keys(
    raw_df: DataFrame,
    columns: Sequence[str],
    threshold_divisor: int = 200,
    missing_tokens: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """Estimate the hot keys of each column in a single scan.

    A key is hot if it occurs in at least `total_rows / threshold_divisor` rows, excluding missing
    values. Each task emits a fixed number of counters, enough that no hot key is missed.
    `estimated_rows` never underestimates and overestimates by less than 10% of the threshold, so
    values just below the threshold may also be returned.
    """

    def summarise_column(name: str) -> Column:
        value = when(~Cell(name, TEXT, missing_tokens).missing, col(identifier(name)))
        k = lit(2 * threshold_divisor)
        max_items_tracked = lit(COUNTERS_PER_HOT_KEY * threshold_divisor)
        return struct(
            lit(name).alias("column_name"),
            call_function("approx_top_k", value, k, max_items_tracked).alias(
                "commonest"
            ),
            count(value).alias("total_rows"),
        )

    top_values = inline("commonest").alias("id_value", "estimated_rows")
    return (
        raw_df.agg(array(*map(summarise_column, columns)).alias("summaries"))
        .select(inline("summaries"))
        .select("column_name", top_values, "total_rows")
        .filter(_is_hot_key(threshold_divisor))
    )


def hot_keys(
    raw_df: DataFrame,
    column: str,
    threshold_divisor: int = 200,
    missing_tokens: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """Find the exact hot keys of one column by verifying `estimate_hot_keys` with a second scan.

    The second scan counts each candidate and groups all other values under a null key, which avoids
    shuffling the long tail.
    """
    non_missing = raw_df.filter(~Cell(column, TEXT, missing_tokens).missing)
    values = non_missing.select(col(identifier(column)).alias("value"))
    candidates = estimate_hot_keys(
        raw_df, [column], threshold_divisor, missing_tokens
    ).select("id_value")
    counts = (
        values.join(broadcast(candidates), col("value") == col("id_value"), "left")
        .groupBy("id_value")
        .agg(count("*").alias("estimated_rows"))
    )
    counts_with_total = counts.agg(
        collect_list(struct(*counts.columns)).alias("counts"),
        F.sum("estimated_rows").alias("total_rows"),
    )
    return counts_with_total.select(inline("counts"), "total_rows").filter(
        _is_hot_key(threshold_divisor)
    )


def _is_hot_key(threshold_divisor: int) -> Column:
    return isnotnull("id_value") & (
        col("estimated_rows") * threshold_divisor >= col("total_rows")
    )
