"""Entry points for the machine learning jobs, each of which runs on a folder of extracts.

Predictive jobs train on the rows before a cutoff and score the rest. Their output includes the
actual outcome so that the predictions can be evaluated.
"""

from collections.abc import Callable
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from quaystar.functions.dates import delay_days
from quaystar.learning import anomalies, categories, delivery_models, demand
from quaystar.model import DELIVERIES, LATE, ORDERS, PRODUCTS
from quaystar.runtime import materialize, new_scratch_path
from quaystar.sources.extracts import read_clean, read_raw

DELIVERY_CUTOFF = date(2024, 7, 1)
DELIVERY_ID_COLUMNS = ("id_commande", "entrepot_source", "date_commande")


def late_delivery_risk(
    spark: SparkSession,
    folder: str,
    cutoff: date = DELIVERY_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Score the lateness `risk` of deliveries from `cutoff` on, saving the model to a new path."""
    model, holdout_df = _train(
        spark, folder, cutoff, model_path, delivery_models.fit_late_risk
    )
    is_late = (col("statut_livraison") == LATE).alias("is_late")
    return delivery_models.score_late_risk(model, holdout_df).select(
        *DELIVERY_ID_COLUMNS, is_late, "risk"
    )


def delivery_delay_estimate(
    spark: SparkSession,
    folder: str,
    cutoff: date = DELIVERY_CUTOFF,
    model_path: str | None = None,
) -> DataFrame:
    """Predict the delivery time of orders from `cutoff` on, saving the model to a new path."""
    model, holdout_df = _train(
        spark, folder, cutoff, model_path, delivery_models.fit_delay
    )
    estimates = delivery_models.estimate_delay(model, holdout_df)
    return estimates.select(
        *DELIVERY_ID_COLUMNS, delay_days().alias("actual_days"), "predicted_days"
    )


def demand_forecast(
    spark: SparkSession, folder: str, cutoff: date = date(2024, 12, 2)
) -> DataFrame:
    """Return each product's forecast and actual demand for the four weeks starting at `cutoff`."""
    return demand.weekly_forecast(read_clean(spark, folder, ORDERS), cutoff)


def product_demand_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster products into five segments with similar seasonality for demand planning."""
    return demand.seasonal_segments(read_clean(spark, folder, ORDERS))


def product_category_fill(
    spark: SparkSession, folder: str, cutoff: date = date(2023, 7, 1)
) -> DataFrame:
    """Predict the category of each product that has none or was listed on or after `cutoff`."""
    products = materialize(
        categories.get_valid_listings(read_raw(spark, folder, PRODUCTS))
    )
    is_training = isnotnull("categorie") & (col("created_date") < cutoff)
    return categories.predict_categories(
        products.filter(is_training), products.filter(~is_training)
    )


def delivery_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the deliveries that pass validation by anomaly score relative to their peer group."""
    return anomalies.anomaly_scores(materialize(read_clean(spark, folder, DELIVERIES)))


def _train(
    spark: SparkSession,
    folder: str,
    cutoff: date,
    model_path: str | None,
    fit: Callable[[DataFrame, str], PipelineModel],
) -> tuple[PipelineModel, DataFrame]:
    """Fit and save a model on deliveries ordered before `cutoff`; return it and the holdout set."""
    deliveries = delivery_models.filter_completed(read_clean(spark, folder, DELIVERIES))
    is_training = col("date_commande") < cutoff
    model = fit(
        deliveries.filter(is_training), model_path or new_scratch_path(spark, "model")
    )
    return model, deliveries.filter(~is_training)
