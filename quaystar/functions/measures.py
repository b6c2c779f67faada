"""Helpers for building predicates and aggregate expressions."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    lit,
    lower,
    rtrim,
    substring,
    when,
)

from quaystar.model import DELIVERY_KEY_LENGTH, RECEIPT, SHIPMENT

MONEY_SUM_TYPE = "decimal(28,2)"
WIDE_MONEY_TYPE = "decimal(38,2)"


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def names_where(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order.

    Avoids `array_compact`, which would disable whole-stage codegen for the enclosing projection.
    """
    empty = array()
    arrays = (
        when(cond, lit([name])).otherwise(empty) for name, cond in conditions.items()
    )
    return concat(empty, *arrays)


def differing_columns(columns: Iterable[str]) -> Column:
    """Return the comma-separated names of the columns whose values differ within a group."""
    differing = names_where({name: F.min(name) != F.max(name) for name in columns})
    return array_join(differing, ",").alias("differing_columns")


def sum_if(condition: Column, value_col: str) -> Column:
    """Sum `value_col` over rows matching `condition`. Return 0 for groups with no matches."""
    return F.sum(when(condition, col(value_col)).otherwise(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as a double, or null if the denominator is not positive."""
    return when(denominator > 0, numerator.cast("double") / denominator.cast("double"))


def value_at_percentile(
    value_col: str, cumulative_col: str, total_col: str, percentile: int
) -> Column:
    """Aggregate a histogram to the value at rank ceil(total_col * percentile / 100).

    `cumulative_col` holds the cumulative row count up to and including each value.
    """
    return F.min(
        when(col(cumulative_col) * 100 >= col(total_col) * percentile, col(value_col))
    )


def stock_flows() -> list[Column]:
    """Sum the units `received` and `shipped`. Other movement types do not affect stock."""
    movement_type = col("type_mouvement")
    return [
        sum_if(movement_type == RECEIPT, "quantite").alias("received"),
        sum_if(movement_type == SHIPMENT, "quantite").alias("shipped"),
    ]


def stock_change() -> Column:
    """Return a movement's stock delta: receipts add, shipments subtract, other types are 0."""
    movement_type = col("type_mouvement")
    units = col("quantite").cast("bigint")
    return (
        when(movement_type == RECEIPT, units)
        .when(movement_type == SHIPMENT, -units)
        .otherwise(0)
    )


def delivery_key(id_col: str) -> Column:
    """Truncate a delivery's product or warehouse id to its dimension join key."""
    return substring(id_col, 1, DELIVERY_KEY_LENGTH)


def normalize_text(text: Column) -> Column:
    """Lowercase the text and strip trailing spaces."""
    return lower(rtrim(text))
