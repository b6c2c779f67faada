"""Tests for the ML jobs: holdout performance, target leakage and edge-case inputs."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, lit

from quaystar.learning import anomalies, categories, delivery_models, demand, queries
from quaystar.model import DELIVERIES, ORDERS
from quaystar.sources.extracts import read_clean
from tests.support import as_text, row_multiset, make_clean_df, make_df, run_statement

PACKAGE = "quaystar.learning"

# Per job: query, reference SQL statement, its column count, prediction column and valid range.
PREDICTIONS = [
    (queries.late_delivery_risk, "held_out_deliveries", 3, "risk", 0, 1),
    (
        queries.delivery_delay_estimate,
        "held_out_deliveries",
        3,
        "predicted_days",
        0,
        math.inf,
    ),
    (queries.demand_forecast, "weekly_actuals", 3, "forecast", 0, math.inf),
    (queries.product_demand_segments, "regular_products", 2, "segment", 1, 5),
    (queries.delivery_anomaly_scores, "lawful_deliveries", 2, "score", 0, math.inf),
]


def table(df):
    return df.toArrow().to_pandas()


@pytest.mark.parametrize(
    "query, statement, width, column, lowest, highest", PREDICTIONS
)
@pytest.mark.parametrize("extracts", ["awkward_extracts", "empty_extracts"])
def test_every_row_gets_a_finite_prediction(
    spark, request, extracts, query, statement, width, column, lowest, highest
):
    folder = request.getfixturevalue(extracts)
    rows = query(spark, folder).collect()
    assert sorted(row[:width] for row in rows) == sorted(
        run_statement(folder, PACKAGE, statement)
    )
    assert all(
        math.isfinite(row[column]) and lowest <= row[column] <= highest for row in rows
    )


def test_late_risk_meets_auc_and_calibration_thresholds(spark, medium_extracts):
    scored = table(queries.late_delivery_risk(spark, medium_extracts))
    num_late = scored.is_late.sum()
    num_on_time = (~scored.is_late).sum()
    u_statistic = (
        scored.risk.rank()[scored.is_late].sum() - num_late * (num_late + 1) / 2
    )
    assert u_statistic / (num_late * num_on_time) >= 0.78
    assert scored.risk.mean() == pytest.approx(scored.is_late.mean(), abs=0.05)


def test_delay_estimates_beat_baseline_mae(spark, medium_extracts):
    scored = table(queries.delivery_delay_estimate(spark, medium_extracts))
    [(baseline,)] = run_statement(medium_extracts, PACKAGE, "usual_delay")
    mae = (scored.actual_days - scored.predicted_days).abs().mean()
    assert mae <= 0.88 * (scored.actual_days - baseline).abs().mean()


def test_long_delay_predictions_are_robust_to_mistyped_years(spark, tmp_path):
    def make_delivery(id):
        days = 40 + 10 * (id % 3)
        order_date = date(2023, 1, 1) + timedelta(id % 365)
        delivery_date = order_date + timedelta(days + 365 * (id % 100 == 0))
        dates = "|".join(
            f"{day:%d/%m/%Y}" for day in (order_date, order_date, delivery_date)
        )
        return f"{id}|K|A|{dates}|1|livré|{days}"

    deliveries = make_clean_df(spark, DELIVERIES, *map(make_delivery, range(6000)))
    model = delivery_models.fit_delay(deliveries, str(tmp_path / "model"))
    scored = table(delivery_models.estimate_delay(model, deliveries))
    assert (
        scored.predicted_days - scored.entrepot_source.astype(int)
    ).abs().mean() < 1.5


def test_late_risk_increases_with_preparation_time(spark, small_extracts, tmp_path):
    train_df = read_clean(spark, small_extracts, DELIVERIES)
    model = delivery_models.fit_late_risk(train_df, str(tmp_path / "model"))
    rows = (f"{n}|K|A|01/01/2024|31/{n:02}/2024|31/12/2024|1|x|W" for n in (1, 10))
    scored = delivery_models.score_late_risk(
        model, make_clean_df(spark, DELIVERIES, *rows)
    )
    shorter, longer = scored.orderBy("id_commande").collect()
    assert shorter.risk < longer.risk


@pytest.mark.parametrize(
    "fit, score, unknown",
    [
        (delivery_models.fit_late_risk, delivery_models.score_late_risk, []),
        (
            delivery_models.fit_delay,
            delivery_models.estimate_delay,
            ["date_expedition"],
        ),
    ],
)
def test_saved_model_scores_unlabelled_rows(
    spark, small_extracts, tmp_path, fit, score, unknown
):
    deliveries = read_clean(spark, small_extracts, DELIVERIES)
    path = str(tmp_path / "model")
    fit(deliveries, path)
    unlabelled = deliveries.drop("statut_livraison", "date_livraison", *unknown)
    scored = score(
        PipelineModel.load(path), unlabelled.withColumn("entrepot_source", lit("new"))
    )
    assert scored.dropna().count() == deliveries.count()


def test_forecast_error_is_comparable_to_recent_mean_baseline(spark, medium_extracts):
    weeks = table(queries.demand_forecast(spark, medium_extracts))
    baseline = weeks.id_produit.map(
        dict(run_statement(medium_extracts, PACKAGE, "recent_weekly_demand"))
    )
    assert (weeks.actual - weeks.forecast).abs().sum() <= 1.1 * (
        weeks.actual - baseline
    ).abs().sum()


def test_forecasts_ignore_orders_on_or_after_cutoff(spark, small_extracts):
    orders = read_clean(spark, small_extracts, ORDERS)
    cutoff = date(2024, 6, 3)
    with_future, without_future = (
        row_multiset(demand.weekly_forecast(df, cutoff).drop("actual"))
        for df in (orders, orders.where(col("date_commande") < cutoff))
    )
    assert with_future == without_future


def test_segments_are_compact_and_match_nearest_centroid(spark, medium_extracts):
    products = table(queries.product_demand_segments(spark, medium_extracts))
    profiles = products[list(demand.QUARTER_SHARES)]
    centroids = profiles.groupby(products.segment).mean()
    distances = ((profiles.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(products)), products.segment - 1]
    assert list(centroids.index) == [1, 2, 3, 4, 5]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.55 * ((profiles - profiles.mean()) ** 2).values.sum()
    )


def test_category_predictions_meet_holdout_accuracy_threshold(spark, medium_extracts):
    products = table(queries.product_category_fill(spark, medium_extracts).dropna())
    assert (products.predicted == products.categorie).mean() >= 0.6


def test_every_held_out_product_gets_a_category(spark, any_extracts):
    predictions = queries.product_category_fill(spark, any_extracts).where(
        "predicted IS NOT NULL"
    )
    expected = run_statement(any_extracts, PACKAGE, "held_out_products")
    assert row_multiset(predictions.drop("predicted")) == dict.fromkeys(expected, 1)


def test_category_prediction_uses_distinctive_tokens_or_falls_back_to_majority_class(
    spark,
):
    train_rows = [("Savon 5 ml", "Bain"), ("Savon doux", "Bain"), ("Brume 5 ml", "Été")]
    labelled = make_df(spark, "nom_produit string, categorie string", train_rows)
    products = make_df(spark, "nom_produit string", zip(["BRUME 5 ml", "😀"]))
    assert as_text(categories.predict_categories(labelled, products)) == [
        "BRUME 5 ml|Été",
        "😀|Bain",
    ]


def test_token_shared_by_many_categories_predicts_its_most_frequent_category(spark):
    train_rows = [
        ("Coffret", f"Rayon {n}") for n in range(13) for _ in range(10 + (n == 7))
    ]
    train_rows += [("Savon", "Bain")] * 50
    labelled = make_df(spark, "nom_produit string, categorie string", train_rows)
    products = make_df(spark, "nom_produit string", [("Coffret",)])
    assert as_text(categories.predict_categories(labelled, products)) == [
        "Coffret|Rayon 7"
    ]


def test_anomaly_scores_use_per_warehouse_baselines(spark):
    def make_delivery(id, warehouse, arrival_day, units=2):
        return f"{id}|K|A|01/03/2024|02/03/2024|{arrival_day}/03/2024|{units}|livré|{warehouse}"

    inliers = [make_delivery(n, "near", "03") for n in range(200)]
    inliers += [make_delivery(n, "far", "20") for n in range(200)]
    outliers = [
        make_delivery(901, "near", "20"),
        make_delivery(902, "far", "20", units=100_000),
    ]
    scores = anomalies.anomaly_scores(
        make_clean_df(spark, DELIVERIES, *inliers, *outliers)
    )
    assert as_text(scores.where("position <= 2"), "id_commande", "reason") == [
        "901|transit",
        "902|quantity",
    ]
