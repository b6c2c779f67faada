"""FIFO matching of supply to demand."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, last, lead, when

from quaystar.operators.spreading import repartition_by_keys


def match_fifo(
    lots: DataFrame, keys: Sequence[str], label: str, order: Sequence[Column | str]
) -> DataFrame:
    """Within each key, match the k-th unit supplied with the k-th unit demanded.

    A lot has a `label`, the flag `is_supply` and a positive number of `units`; each side is sorted
    by `order`. The result has the keys, the labels `supply` and `demand`, and the `units` matched
    between them. Unmatched units have a null label for the other side.

    Cumulative units give each lot's end offset. Each interval between two offsets belongs to the
    next lot to end on each side, so one sort replaces a cross join of the lots.
    All lots of a key go to one task: pre-aggregate to one lot per day or per site.
    """
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    reverse_window = Window.partitionBy(*keys).orderBy(desc("end"))
    is_supply = col("is_supply")
    is_demand = ~col("is_supply")

    def cumulative_units(side: Column) -> Column:
        return F.sum(when(side, col("units"))).over(running_window)

    def next_lot_label(side: Column) -> Column:
        return last(when(side, col(label)), ignorenulls=True).over(reverse_window)

    return (
        repartition_by_keys(lots, keys)
        .withColumn(
            "end",
            when(is_supply, cumulative_units(is_supply)).otherwise(
                cumulative_units(is_demand)
            ),
        )
        .select(
            *keys,
            next_lot_label(is_supply).alias("supply"),
            next_lot_label(is_demand).alias("demand"),
            (col("end") - lead("end", default=0).over(reverse_window)).alias("units"),
        )
        .filter(col("units") > 0)
    )
