"""Demand forecasting and product segmentation by seasonality."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    datediff,
    floor,
    greatest,
    lit,
    posexplode,
    try_divide,
    zeroifnull,
)

from quaystar.functions.measures import sum_if
from quaystar.runtime import materialize

RECENT_WEEKS = 8
YEAR_WEEKS = 52
# Order counts at which an estimate gets a credibility weight of 0.5. The seasonal factor is a ratio
# of two noisy means, so it needs far more orders than the level does.
ORDERS_FOR_LEVEL = 4
ORDERS_FOR_SEASON = 1500

QUARTER_SHARES = ("share_q1", "share_q2", "share_q3", "share_q4")


def weekly_forecast(orders: DataFrame, cutoff: date, weeks: int = 4) -> DataFrame:
    """Return weekly `forecast` and `actual` units per product for `weeks` weeks from `cutoff`.

    The forecast uses only orders before the cutoff. Its level is the mean of the last eight weeks,
    shrunk towards the mean of the last year when recent orders are sparse. The level is then scaled
    by a seasonal factor from the same weeks a year earlier, shrunk towards 1 when orders were
    sparse. Everything is computed in a single aggregation over the orders.
    """

    def in_past_weeks(start_week: int, end_week: int) -> Column:
        return (col("week") >= start_week) & (col("week") < min(end_week, 0))

    def weekly_mean(start_week: int, end_week: int) -> Column:
        units = greatest(
            sum_if(in_past_weeks(start_week, end_week), "quantite"), lit(0)
        )
        return units / (min(end_week, 0) - start_week)

    def credibility_weight(start_week: int, end_week: int, prior_count: int) -> Column:
        order_count = count_if(in_past_weeks(start_week, end_week))
        return order_count / (order_count + prior_count)

    recent_mean = weekly_mean(-RECENT_WEEKS, 0)
    annual_mean = weekly_mean(-YEAR_WEEKS, 0)
    level = annual_mean + credibility_weight(-RECENT_WEEKS, 0, ORDERS_FOR_LEVEL) * (
        recent_mean - annual_mean
    )
    baseline = (-YEAR_WEEKS - RECENT_WEEKS, -YEAR_WEEKS)
    horizon = (-YEAR_WEEKS, weeks - YEAR_WEEKS)
    seasonal_lift = zeroifnull(
        try_divide(weekly_mean(*horizon), weekly_mean(*baseline)) - 1
    )
    forecast = level * (
        1 + credibility_weight(*baseline, ORDERS_FOR_SEASON) * seasonal_lift
    )
    actuals = array(*(sum_if(col("week") == week, "quantite") for week in range(weeks)))
    return (
        orders.withColumn("week", floor(datediff("date_commande", lit(cutoff)) / 7))
        .groupBy("id_produit")
        .agg(
            F.min("week").alias("first"),
            forecast.alias("forecast"),
            actuals.alias("actuals"),
        )
        .filter(col("first") < 0)
        .select("id_produit", "forecast", posexplode("actuals").alias("week", "actual"))
        .withColumn("week_start", date_add(lit(cutoff), 7 * col("week")))
        .select("id_produit", "week_start", "actual", "forecast")
    )


def seasonal_segments(
    orders: DataFrame, segments: int = 5, min_orders: int = 12, seed: int = 7
) -> DataFrame:
    """Cluster products with at least `min_orders` orders by their share of orders per quarter.

    K-means runs on the distinct profiles, each weighted by its number of products. `segment` is
    1-based.
    """
    quarter = F.quarter("date_commande")
    shares = (
        (count_if(quarter == quarter_number) / count("*")).alias(name)
        for quarter_number, name in enumerate(QUARTER_SHARES, 1)
    )
    products = orders.groupBy("id_produit").agg(count("*").alias("orders"), *shares)
    products = materialize(products.filter(col("orders") >= min_orders))
    profiles = materialize(products.groupBy(*QUARTER_SHARES).count())
    if profiles.isEmpty():
        return products.withColumn("segment", lit(1))
    features = array_to_vector(array(*QUARTER_SHARES))
    kmeans = KMeans(k=segments, seed=seed, weightCol="count", maxIter=100, tol=2e-3)
    model = kmeans.fit(profiles.withColumn("features", features))
    predictions = model.transform(products.withColumn("features", features))
    return predictions.select(
        *products.columns, (col("prediction") + 1).alias("segment")
    )
