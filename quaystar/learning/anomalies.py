"""Anomaly detection that ranks deliveries by their deviation from their peer groups."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    lit,
    log2,
    quarter,
    rint,
    sqrt,
    struct,
)

from quaystar.functions.dates import preparation_days, transit_days
from quaystar.functions.measures import any_of
from quaystar.model import DELIVERIES
from quaystar.operators.joins import Lookup, key_row_count, global_aggregate
from quaystar.operators.ordering import rank_globally
from quaystar.quality.rules import delivery_rules
from quaystar.runtime import run_concurrently

# Maps the columns that define a peer group to the measures compared within it.
PEER_GROUP_MEASURES = {
    ("entrepot_source", "season"): ("preparation", "transit"),
    ("id_produit",): ("quantity",),
}
# Weight, in rows, of the global prior used to smooth each group's statistics.
PRIOR_ROWS = 10
# Measures are stored as integer hundredths, so that their sums do not depend on row order.
FIXED_POINT_SCALE = 100
# Minimum standard deviation: half a day for durations, or 0.5 on the log2 scale for quantity.
MIN_SPREAD = FIXED_POINT_SCALE / 2


def anomaly_scores(deliveries: DataFrame) -> DataFrame:
    """Score and rank deliveries that pass all quality rules; `position` 1 is the most anomalous.

    Preparation and transit days are compared within the same warehouse and quarter of the year,
    and log quantity within the same product. Each `<measure>_z` is a z-score, `score` is their
    Euclidean norm, and `reason` names the measure with the largest absolute z-score.
    """
    measures = {
        "preparation": preparation_days(),
        "transit": transit_days(),
        "quantity": log2(col("quantite") + 1.0),
    }
    scaled_measures = {
        name: rint(FIXED_POINT_SCALE * value).cast("bigint")
        for name, value in measures.items()
    }
    rows = (
        deliveries.select(*DELIVERIES.columns)
        .filter(~any_of(delivery_rules().values()))
        .withColumns({"season": quarter("date_commande"), **scaled_measures})
    )
    stats_lookups = run_concurrently(
        rows.sparkSession,
        (
            partial(_compute_peer_stats, rows, *group)
            for group in PEER_GROUP_MEASURES.items()
        ),
    )
    for peer_stats, group_measures in zip(stats_lookups, PEER_GROUP_MEASURES.values()):
        rows = _with_deviations(rows, peer_stats, group_measures)

    z_scores = {name: col(f"{name}_z") for name in measures}
    magnitudes = (
        struct(F.abs(z), lit(name).alias("name")) for name, z in z_scores.items()
    )
    scored_df = rows.select(
        *DELIVERIES.columns,
        *z_scores.values(),
        sqrt(sum(z * z for z in z_scores.values())).alias("score"),
        greatest(*magnitudes)["name"].alias("reason"),
    )
    return rank_globally(scored_df, [desc("score"), *DELIVERIES.columns])


def _compute_peer_stats(
    rows: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> Lookup:
    """Compute the row count and each measure's sum and sum of squares per peer group."""
    agg_exprs = [count("*").alias("peers")]
    for name in measures:
        square = (col(name) * col(name)).cast("decimal(18,0)")
        agg_exprs += [
            F.sum(name).alias(f"{name}_sum"),
            F.sum(square).alias(f"{name}_squares"),
        ]
    totals = rows.groupBy(*keys).agg(key_row_count(), *agg_exprs)
    double_cols = {
        name: col(name).cast("double") for name in totals.columns[len(keys) + 1 :]
    }
    return Lookup(totals.withColumns(double_cols), keys)


def _with_deviations(
    rows: DataFrame, peer_stats: Lookup, measures: Sequence[str]
) -> DataFrame:
    """Add leave-one-out z-scores per peer group, so an outlier cannot skew its own baseline."""
    global_stats = global_aggregate(
        peer_stats.table,
        struct(*(F.sum(name).alias(name) for name in peer_stats.values)),
    )

    def smoothed_mean(sum_col: str, row_value: Column) -> Column:
        prior = PRIOR_ROWS * col("everyone")[sum_col] / col("everyone.peers")
        return (col(sum_col) - row_value + prior) / (col("peers") - 1 + PRIOR_ROWS)

    def z_score(name: str) -> Column:
        value = col(name)
        mean = smoothed_mean(f"{name}_sum", value)
        variance = smoothed_mean(f"{name}_squares", value * value) - mean * mean
        stddev = sqrt(greatest(variance, lit(MIN_SPREAD**2)))
        return ((value - mean) / stddev).alias(f"{name}_z")

    joined_df = peer_stats.attach(rows).withColumn("everyone", global_stats)
    return joined_df.select(*rows.columns, *map(z_score, measures))
