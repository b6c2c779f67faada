"""Operators for versioned records: latest record per key, as-of joins and SCD Type 2 history."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lag,
    last,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from quaystar.operators.joins import KEY_ROWS, Lookup, key_row_count, union_all
from quaystar.operators.ordering import SLICE, assign_range_slices


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the `order_by` columns of each key's greatest row, compared in order with nulls lowest.

    Partial aggregation means each task shuffles only one candidate per key.
    """
    grouped = df.groupBy(*keys).agg(
        F.max(struct(*order_by)).alias("winner"), *aggregates
    )
    return grouped.select(*keys, "winner.*", *grouped.columns[len(keys) + 1 :])


def join_as_of(
    df: DataFrame, changes: DataFrame, key: str, date_col: str, value_col: str
) -> DataFrame:
    """As-of join: add `value_col` from the key's latest change on or before each row's `date_col`.

    `changes` must have at most one row per key and date; a null date applies from the beginning.
    Values are forward-filled over dates rather than rows, so the date range bounds the window size.
    """
    lookup_keys = df.groupBy(key, date_col).agg(key_row_count())
    effective_value = last(value_col, ignorenulls=True).over(
        Window.partitionBy(key).orderBy(date_col)
    )
    timeline = union_all(
        [lookup_keys, changes.select(key, date_col, value_col)]
    ).withColumn(value_col, effective_value)
    return Lookup(timeline.filter(isnotnull(KEY_ROWS)), [key, date_col]).attach(df)


def build_validity_periods(
    states: DataFrame, key: str, time_col: str, attributes: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history from states that are unique per `key` and `time_col`.

    Consecutive identical states share a version. Null times sort first. Adds `version`,
    `valid_from`, the exclusive `valid_to`, and `is_current`.

    Keys with very many states are split into time slices. Each slice is processed independently,
    then the boundaries are reconciled using one summary row per slice.
    """
    slice_window = Window.partitionBy(key, SLICE).orderBy("valid_from")
    state = struct(*attributes).alias("state")
    states = states.select(key, col(time_col).alias("valid_from"), state)
    runs = (
        assign_range_slices(states, [key, "valid_from"])
        .withColumn("repeats", lag("state").over(slice_window).eqNullSafe(col("state")))
        .filter(~col("repeats"))
        .withColumn("step", row_number().over(slice_window))
        .withColumn("valid_to", lead("valid_from").over(slice_window))
    )
    valid_to = coalesce("valid_to", "next_change")
    return (
        runs.join(_slice_boundaries(runs, key), [key, SLICE])
        .filter(col("step") > col("continued"))
        .select(
            key,
            "state.*",
            (col("step") + col("offset")).cast("int").alias("version"),
            "valid_from",
            valid_to.alias("valid_to"),
            valid_to.isNull().alias("is_current"),
        )
    )


def _slice_boundaries(runs: DataFrame, key: str) -> DataFrame:
    """Compute the boundary metadata needed to merge the slices of each key.

    `continued` is 1 if a slice's first run continues the previous slice, `offset` converts its
    steps to version numbers, and `next_change` is the first change in any later slice.
    """
    slices = runs.groupBy(key, SLICE).agg(
        count("*").alias("runs"),
        min_by(struct("state", "valid_from", "valid_to"), "step").alias("first"),
        max_by("state", "step").alias("last_state"),
    )
    asc_window = Window.partitionBy(key).orderBy(SLICE)
    desc_window = Window.partitionBy(key).orderBy(desc(SLICE))
    later_slices_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    is_continuation = lag("last_state").over(asc_window).eqNullSafe(col("first.state"))
    version_count = col("runs") - col("continued")
    first_change = when(col("continued") == 1, col("first.valid_to")).otherwise(
        col("first.valid_from")
    )
    return slices.withColumn("continued", is_continuation.cast("int")).select(
        key,
        SLICE,
        "continued",
        (F.sum(version_count).over(asc_window) - col("runs")).alias("offset"),
        F.min(first_change).over(later_slices_window).alias("next_change"),
    )
