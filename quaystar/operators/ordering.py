"""Ranks, running sums and order statistics that never put a whole group into one task."""

from collections.abc import Mapping, Sequence
from decimal import localcontext
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright, spark_partition_id

from quaystar.functions.measures import value_at_percentile
from quaystar.operators.joins import KEY_ROWS
from quaystar.runtime import materialize

SLICE = "slice"
BUCKET_BITS = 16


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `n` rows of each group, numbered from 1 in `rank_col`.

    For `n` up to `spark.sql.optimizer.windowGroupLimitThreshold`, each task keeps only its own
    first `n` rows of a group before the shuffle, so the size of the group does not matter.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def assign_range_slices(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by `order` into roughly equal slices, with the partition id in `slice`.

    The result is materialized, so slice assignments are stable across task retries.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(SLICE, spark_partition_id())
    )


def rank_globally(
    df: DataFrame,
    order: Sequence[Column | str],
    running_sums: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add a global row number `position` by `order`, and any `running_sums` (name -> input column).

    Each slice is ranked independently, then offset by the totals of the preceding slices. Only
    those totals, one row per shuffle partition, are collected to the driver.
    """
    terms = {"position": lit(1)} | {
        name: col(term) for name, term in (running_sums or {}).items()
    }
    sliced_df = assign_range_slices(df, order)
    totals_df = sliced_df.groupBy(SLICE).agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    )
    totals_by_slice = {row[SLICE]: row.asDict() for row in totals_df.collect()}
    ordered_totals = [
        totals_by_slice.get(slice_id, {})
        for slice_id in range(max(totals_by_slice, default=0))
    ]
    running_window = (
        Window.partitionBy(SLICE)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def slice_offset(name: str) -> Column:
        with localcontext(prec=38):
            prefix_sums = list(
                accumulate(
                    (total.get(name) or 0 for total in ordered_totals), initial=0
                )
            )
        return lit(prefix_sums)[col(SLICE)]

    sums = {
        name: slice_offset(name) + F.sum(term).over(running_window)
        for name, term in terms.items()
    }
    return sliced_df.withColumns(sums).drop(SLICE)


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Return each group's size `key_rows` and exact percentiles of the int column `value_col`.

    Each percentile is the value at rank ceil(size * percent / 100). Groups are reduced to
    histograms, which are accumulated within buckets of 2^16 values and then across the 2^16
    possible buckets, so no window holds more than 2^16 rows.
    """
    bucket = shiftright(value_col, BUCKET_BITS).alias("band")
    histogram = df.groupBy(*keys, bucket, value_col).agg(count("*").alias("rows"))
    bucket_window = Window.partitionBy(*keys, "band").orderBy(value_col)
    group_window = Window.partitionBy(*keys)
    bucket_offsets = (
        df.groupBy(*keys, bucket)
        .agg(count("*").alias("rows"))
        .select(
            *keys,
            "band",
            (F.sum("rows").over(group_window.orderBy("band")) - col("rows")).alias(
                "below"
            ),
            F.sum("rows").over(group_window).alias(KEY_ROWS),
        )
    )
    return (
        histogram.withColumn("reached", F.sum("rows").over(bucket_window))
        .join(bucket_offsets, [*keys, "band"])
        .withColumn("reached", col("below") + col("reached"))
        .groupBy(*keys, KEY_ROWS)
        .agg(
            *(
                value_at_percentile(value_col, "reached", KEY_ROWS, percent).alias(name)
                for name, percent in percentiles.items()
            )
        )
    )
