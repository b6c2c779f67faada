"""Warehouse delivery performance and client service reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    explode,
    inline,
    lead,
    lit,
    map_from_entries,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from quaystar.functions.dates import (
    date_range,
    delay_days,
    month_number,
    month_start,
    preparation_days,
)
from quaystar.functions.measures import ratio, value_at_percentile
from quaystar.model import IN_TRANSIT, LATE, ON_TIME
from quaystar.operators.joins import global_aggregate
from quaystar.runtime import materialize


def service_levels(deliveries: DataFrame) -> DataFrame:
    """Compute status counts, on-time rate and delay statistics per warehouse and order month.

    Rates and delays include only completed deliveries, whether on time or late. Percentiles are
    exact and computed from a histogram of delays in whole days.
    """
    group_keys = ["entrepot_source", "month"]
    status = col("statut_livraison")
    has_arrived = status.isin(ON_TIME, LATE)
    statuses = {"on_time": ON_TIME, "late": LATE, "in_transit": IN_TRANSIT}
    histogram = deliveries.groupBy(
        "entrepot_source",
        month_start("date_commande").alias("month"),
        when(has_arrived, delay_days()).alias("delay"),
    ).agg(
        count("*").alias("deliveries"),
        *(count_if(status == value).alias(name) for name, value in statuses.items()),
        F.sum(when(has_arrived, preparation_days())).alias("preparation"),
    )
    arrived_count = col("on_time") + col("late")
    group_window = Window.partitionBy(*group_keys)
    window_counts = {
        "reached": F.sum(arrived_count).over(group_window.orderBy("delay")),
        "size": F.sum(arrived_count).over(group_window),
    }
    return (
        histogram.withColumns(window_counts)
        .groupBy(*group_keys)
        .agg(
            *(F.sum(name).alias(name) for name in ("deliveries", *statuses)),
            ratio(F.sum("on_time"), F.sum(arrived_count)).alias("on_time_rate"),
            ratio(F.sum("preparation"), F.sum(arrived_count)).alias("mean_preparation"),
            ratio(F.sum(arrived_count * col("delay")), F.sum(arrived_count)).alias(
                "mean_delay"
            ),
            value_at_percentile("delay", "reached", "size", 50).alias("median_delay"),
            value_at_percentile("delay", "reached", "size", 95).alias("p95_delay"),
        )
    )


def daily_backlog(deliveries: DataFrame) -> DataFrame:
    """Count unshipped (`waiting`) and in-transit (`on_the_road`) deliveries per warehouse and day.

    Deliveries with out-of-order dates are ignored. Each remaining delivery emits three counter
    deltas, regardless of how long it stays open; the backlog is the running sum of those deltas.
    """
    counters = ("waiting", "on_the_road", "open_units")
    units = col("quantite").cast("bigint")

    def build_event(date_col: str, *deltas: Column | int) -> Column:
        delta_cols = (
            lit(delta).cast("bigint").alias(name)
            for name, delta in zip(counters, deltas)
        )
        return struct(col(date_col).alias("day"), *delta_cols)

    events = array(
        build_event("date_commande", 1, 0, units),
        build_event("date_expedition", -1, 1, 0),
        build_event("date_livraison", 0, -1, -units),
    )
    dates_in_order = col("date_expedition").between(
        col("date_commande"), col("date_livraison")
    )
    warehouse_window = Window.partitionBy("entrepot_source").orderBy("day")
    valid_until = coalesce(date_sub(lead("day").over(warehouse_window), 1), "day")
    return (
        deliveries.filter(dates_in_order)
        .select("entrepot_source", inline(events))
        .groupBy("entrepot_source", "day")
        .agg(*(F.sum(name).alias(name) for name in counters))
        .withColumns(
            {"until": valid_until}
            | {name: F.sum(name).over(warehouse_window) for name in counters}
        )
        .select(
            "entrepot_source",
            explode(date_range("day", "until")).alias("day"),
            *counters,
        )
    )


def client_profiles(deliveries: DataFrame) -> DataFrame:
    """Compute service metrics per client, including `longest_late_run` in consecutive order days.

    An order day is late if any of its deliveries is late. `main_warehouse` is the warehouse with
    the most deliveries to the client; ties go to the smallest id.
    """
    volumes = (
        deliveries.groupBy("id_client", "id_produit")
        .agg(count("*").alias("deliveries"), F.sum("quantite").alias("quantite"))
        .groupBy("id_client")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            F.sum("quantite").alias("quantite"),
            count("*").alias("products"),
        )
    )
    top_warehouse = F.min(struct(-col("count"), "entrepot_source"))["entrepot_source"]
    warehouse_counts = deliveries.groupBy("id_client", "entrepot_source").count()
    main_warehouses = warehouse_counts.groupBy("id_client").agg(
        top_warehouse.alias("main_warehouse")
    )
    return volumes.join(_late_delivery_streaks(deliveries), "id_client").join(
        main_warehouses, "id_client"
    )


def cohort_retention(deliveries: DataFrame) -> DataFrame:
    """Compute monthly retention for each cohort of new `clients`, through the latest order month.

    A `cohort` is the month of a client's first order, and is split by `first_late`: whether any
    delivery from the first order date was late. Rows are pre-aggregated by client and month.
    """
    order_date = col("date_commande")
    cohort_keys = ["cohort", "first_late"]
    order_outcome = struct(
        order_date, (col("statut_livraison") != LATE).alias("punctual")
    )
    monthly_activity = materialize(
        deliveries.groupBy("id_client", month_number(order_date).alias("month"))
        .agg(F.min(order_outcome).alias("opening"))
        .withColumn("first", F.min("opening").over(Window.partitionBy("id_client")))
        .groupBy(
            month_start("first.date_commande").alias("cohort"),
            (~col("first.punctual")).alias("first_late"),
            "month",
        )
        .agg(count("*").alias("clients"))
    )
    counts = col("counts")
    cohort_month = month_number("cohort")
    active_clients = zeroifnull(counts[cohort_month + col("months_since")])
    return (
        monthly_activity.groupBy(cohort_keys)
        .agg(map_from_entries(collect_list(struct("month", "clients"))).alias("counts"))
        .withColumn(
            "span", global_aggregate(monthly_activity, F.max("month")) - cohort_month
        )
        .withColumn("months_since", explode(sequence(lit(0), "span")))
        .withColumns(
            {"clients": counts[cohort_month], "active_clients": active_clients}
        )
        .withColumn("retention", col("active_clients") / col("clients"))
        .drop("counts", "span")
    )


def _late_delivery_streaks(deliveries: DataFrame) -> DataFrame:
    """Return each client's first and last order date, late delivery count and longest late streak.

    A streak counts the order days since the client's last order day with no late deliveries.
    """
    client_window = Window.partitionBy("id_client").orderBy("date_commande")
    last_reset_row = F.max(when(col("late") == 0, col("number"))).over(client_window)
    return (
        deliveries.groupBy("id_client", "date_commande")
        .agg(count_if(col("statut_livraison") == LATE).alias("late"))
        .withColumn("number", row_number().over(client_window))
        .withColumn("late_run", col("number") - zeroifnull(last_reset_row))
        .groupBy("id_client")
        .agg(
            F.min("date_commande").alias("first_order"),
            F.max("date_commande").alias("last_order"),
            F.sum("late").alias("late"),
            F.max("late_run").alias("longest_late_run"),
        )
    )
