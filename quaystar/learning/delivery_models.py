"""Models that predict late-delivery risk and delivery time.

Both models are linear in a few hashed features. Deliveries with identical features and labels are
aggregated into one weighted row before fitting, so the cost of an optimiser pass does not grow with
the history. Unseen ids contribute nothing to a prediction. Durations are log-transformed, which
limits the influence of outliers such as a mistyped year while preserving their order.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expm1,
    floor,
    greatest,
    lit,
    log1p,
    log2,
    month,
    rint,
    signum,
    weekday,
)

from quaystar.functions.dates import delay_days, preparation_days
from quaystar.model import IN_TRANSIT, LATE, ON_TIME
from quaystar.operators.joins import union_all
from quaystar.runtime import materialize

NUM_HASHED_FEATURES = 2**13


def filter_completed(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries with a known outcome: on time or late."""
    return deliveries.filter(col("statut_livraison").isin(ON_TIME, LATE))


def filter_pending(deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that are still in transit."""
    return deliveries.filter(col("statut_livraison") == IN_TRANSIT)


def fit_late_risk(history: DataFrame, path: str) -> PipelineModel:
    """Fit a late-delivery classifier on features known at shipping time and save it to `path`."""
    is_late = col("statut_livraison") == LATE
    classifier = LogisticRegression(weightCol="weight", regParam=1e-4, tol=1e-4)
    return _fit(history, _shipping_time_features(), is_late, classifier, path)


def score_late_risk(model: PipelineModel, shipments: DataFrame) -> DataFrame:
    """Add `risk`, the probability of arriving late. Requires no status or delivery date."""
    scored = model.transform(shipments.withColumns(_shipping_time_features()))
    return scored.select(
        *shipments.columns, vector_to_array("probability")[1].alias("risk")
    )


def fit_delay(history: DataFrame, path: str) -> PipelineModel:
    """Fit a regression of order-to-delivery days on order-time features and save it to `path`."""
    regression = LinearRegression(
        weightCol="weight", regParam=1e-3, solver="l-bfgs", tol=1e-4
    )
    return _fit(
        history, _order_time_features(), _signed_log(delay_days()), regression, path
    )


def estimate_delay(model: PipelineModel, orders: DataFrame) -> DataFrame:
    """Add `predicted_days`, the delivery time in whole days. Requires only order-time columns."""
    scored = model.transform(orders.withColumns(_order_time_features()))
    days = rint(expm1(greatest("prediction", lit(0.0))))
    return scored.select(*orders.columns, days.alias("predicted_days"))


def _order_time_features() -> dict[str, Column]:
    size_bucket = floor(log2(greatest("quantite", lit(1))))
    return {
        "site": col("entrepot_source"),
        "order_weekday": weekday("date_commande").cast("string"),
        "order_month": month("date_commande").cast("string"),
        "order_size": size_bucket.cast("string"),
    }


def _shipping_time_features() -> dict[str, Column]:
    return _order_time_features() | {"preparation": _signed_log(preparation_days())}


def _signed_log(days: Column) -> Column:
    return signum(days) * log1p(F.abs(days))


def _fit(
    history: DataFrame,
    features: dict[str, Column],
    label: Column,
    estimator: LogisticRegression | LinearRegression,
    path: str,
) -> PipelineModel:
    """Fit a model, save it to `path`, which must not exist, and return the reloaded model.

    Two featureless rows, labelled 0 and 1, act as a prior, so an empty history still gives a model.
    A freshly fitted model references its session and cannot always be serialised to the executors.
    """
    training_df = (
        filter_completed(history)
        .withColumns(features | {"label": label.cast("double")})
        .groupBy(*features, "label")
        .agg(count("*").alias("weight"))
    )
    prior_df = history.sparkSession.sql(
        "VALUES (0D, 1L), (1D, 1L) AS prior(label, weight)"
    )
    hasher = FeatureHasher(
        inputCols=[*features], outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    Pipeline(stages=[hasher, estimator]).fit(
        materialize(union_all([training_df, prior_df]))
    ).save(path)
    return PipelineModel.load(path)
