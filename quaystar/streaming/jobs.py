"""Streaming jobs. Each job starts its queries and returns them.

No job sets a watermark, so duplicates are dropped and late data is processed regardless of delay.
Results are therefore independent of micro-batch boundaries, arrival order and restarts.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_sub,
    datediff,
    explode,
    floor,
    pmod,
    sequence,
    struct,
    to_date,
    unix_date,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from quaystar.functions.dates import week_start
from quaystar.functions.measures import stock_change, stock_flows
from quaystar.model import (
    DELIVERIES,
    DELIVERY_UPDATES,
    LATE,
    MOVEMENTS,
    ORDERS,
    RECEIVED_AT,
    WAREHOUSES,
    Extract,
)
from quaystar.operators.cleaning import (
    clean_rows,
    get_rejected_rows,
    with_load_date,
    get_valid_rows,
)
from quaystar.plans.quarantine import quarantine_table
from quaystar.reports.sales import warehouse_countries
from quaystar.runtime import materialize
from quaystar.sinks.keyed import KeyedTable
from quaystar.streaming.repeats import deduplicate_stream
from quaystar.streaming.runner import StreamRunner

SLIPPAGE_TABLE = "delivery_slippage"
# Maximum number of tasks across which one delivery's updates for a single day are distributed.
NUM_SALTS = 64


def stock_levels_table(runner: StreamRunner) -> KeyedTable:
    """Return the target table of `track_stock`."""
    return KeyedTable(runner.store, "stock_levels", ["id_produit", "id_entrepot"])


def weekly_revenue_table(runner: StreamRunner) -> KeyedTable:
    """Return the target table of `track_weekly_revenue`."""
    return KeyedTable(runner.store, "weekly_revenue", ["week_start", "id_entrepot"])


def delivery_status_table(runner: StreamRunner) -> KeyedTable:
    """Return the target table of `track_delivery_status`."""
    return KeyedTable(runner.store, "delivery_status", ["id_commande"])


def stage_orders(
    runner: StreamRunner, load_date: date | None = None
) -> list[StreamingQuery]:
    """Append valid, deduplicated orders to `stg_commandes` and quarantine malformed ones."""
    return [
        runner.append(
            with_load_date(_read_deduplicated_stream(runner, ORDERS), load_date),
            ORDERS.table,
        ),
        runner.append(
            get_rejected_rows(runner.read(ORDERS), ORDERS), quarantine_table(ORDERS)
        ),
    ]


def track_stock(runner: StreamRunner) -> list[StreamingQuery]:
    """Maintain units in and out, stock level and last movement date per product and warehouse."""
    table = stock_levels_table(runner)
    stock_levels_df = (
        _read_deduplicated_stream(runner, MOVEMENTS)
        .groupBy(*table.keys)
        .agg(
            *stock_flows(),
            F.sum(stock_change()).alias("stock"),
            F.max("date_mouvement").alias("last_movement"),
        )
    )
    return [runner.keep_current(stock_levels_df, table)]


def track_weekly_revenue(
    runner: StreamRunner, warehouses: DataFrame | None = None
) -> list[StreamingQuery]:
    """Maintain order count, units and revenue per week and warehouse.

    Late-arriving orders update the week they were placed in. Countries are loaded once at startup,
    from `warehouses` if provided and otherwise from the landing folder.
    """
    if warehouses is None:
        warehouses = clean_rows(
            runner.landing.read(runner.store.spark, WAREHOUSES), WAREHOUSES
        )
    table = weekly_revenue_table(runner)
    countries_df = materialize(warehouse_countries(warehouses))
    weekly_revenue_df = (
        _read_deduplicated_stream(runner, ORDERS)
        .groupBy(week_start("date_commande").alias("week_start"), "id_entrepot")
        .agg(
            count("*").alias("orders"),
            F.sum("quantite").alias("quantite"),
            F.sum("prix_total").alias("ca"),
        )
    )

    def with_country(batch_df: DataFrame) -> DataFrame:
        enriched_df = batch_df.join(countries_df, "id_entrepot", "left")
        return enriched_df.select(*table.keys, "pays", "orders", "quantite", "ca")

    return [runner.keep_current(weekly_revenue_df, table, with_country)]


def track_delivery_status(runner: StreamRunner) -> list[StreamingQuery]:
    """Maintain each delivery's latest status and date, first/last seen times and ever-late flag.

    All aggregates are minima or maxima, which duplicates cannot affect, so no deduplication state
    is needed.
    """
    latest_update = F.max(struct(RECEIVED_AT, "statut_livraison", "date_livraison"))
    statuses_df = (
        get_valid_rows(runner.read(DELIVERY_UPDATES), DELIVERY_UPDATES)
        .groupBy("id_commande")
        .agg(
            latest_update["statut_livraison"].alias("statut_livraison"),
            latest_update["date_livraison"].alias("date_livraison"),
            F.min(RECEIVED_AT).alias("first_seen"),
            F.max(RECEIVED_AT).alias("last_seen"),
            bool_or(col("statut_livraison") == LATE).alias("ever_late"),
        )
    )
    return [runner.keep_current(statuses_df, delivery_status_table(runner))]


def alert_on_slippage(
    runner: StreamRunner, within_days: int = 30
) -> list[StreamingQuery]:
    """Append an alert for each update that delays a shipped delivery past its original date."""
    deliveries_df, updates_df = (
        get_valid_rows(runner.read(e), e) for e in (DELIVERIES, DELIVERY_UPDATES)
    )
    return [
        runner.append(
            find_slippages(deliveries_df, updates_df, within_days), SLIPPAGE_TABLE
        )
    ]


def find_slippages(
    deliveries_df: DataFrame, updates_df: DataFrame, within_days: int = 30
) -> DataFrame:
    """Return updates that postpone a delivery and arrive 0 to `within_days` days after shipping.

    Updates are bucketed by order ID, day and salt to distribute skewed IDs across tasks. Each
    delivery date is replicated once per non-empty bucket, so salting adds no overhead for other
    IDs and produces no duplicate alerts.
    """
    join_keys = ["id_commande", "heard_on", "salt"]
    salted_df = updates_df.select(
        "id_commande",
        RECEIVED_AT,
        col("date_livraison").alias("new_date"),
        to_date(RECEIVED_AT).alias("heard_on"),
        pmod(xxhash64(RECEIVED_AT), NUM_SALTS).alias("salt"),
    )
    return (
        _join_promised_dates(
            deliveries_df, deduplicate_stream(salted_df.select(join_keys)), within_days
        )
        .join(deduplicate_stream(salted_df), join_keys)
        .filter(col("new_date") > col("first_date"))
        .select("id_commande", RECEIVED_AT, "first_date", "new_date")
        .withColumn("slip_days", datediff("new_date", "first_date"))
    )


def _join_promised_dates(
    deliveries_df: DataFrame, buckets_df: DataFrame, within_days: int
) -> DataFrame:
    """Join each bucket to every `first_date` of its order's shipments in the prior `within_days`.

    Rows for one order differ only by dates and salt, which bounds the row count per join key. The
    key also includes a time bin, and each bucket's lookback window spans at most two bins.
    """

    def to_time_bin(day: Column) -> Column:
        return floor(unix_date(day) / (within_days + 1))

    ship_date = col("date_expedition")
    received_date = col("heard_on")
    time_bins = sequence(
        to_time_bin(date_sub(received_date, within_days)), to_time_bin(received_date)
    )
    first_date = col("date_livraison").alias("first_date")
    return (
        deduplicate_stream(deliveries_df.select("id_commande", ship_date, first_date))
        .withColumn("period", to_time_bin(ship_date))
        .join(
            buckets_df.withColumn("period", explode(time_bins)),
            ["id_commande", "period"],
        )
        .filter(datediff(received_date, ship_date).between(0, within_days))
        .select(*buckets_df.columns, "first_date")
        .dropDuplicates()
    )


def _read_deduplicated_stream(runner: StreamRunner, extract: Extract) -> DataFrame:
    """Stream an extract's valid rows, emitting each only in the first micro-batch containing it."""
    return deduplicate_stream(get_valid_rows(runner.read(extract), extract))
