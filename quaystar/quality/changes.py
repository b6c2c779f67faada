"""What a full refresh would do to a table, which it otherwise does without a trace."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_if, lit, when

from quaystar.functions.measures import differing_columns


def table_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """One row per key whose set of rows is not the same `before` and `after`.

    `change` is 'added' for a new key, 'removed' for a lost one, and else 'changed'. Distinct rows
    are counted as `rows_removed`, `rows_added` and `rows_kept`, and `differing_columns` names the
    columns that vary among them. The tables are stacked, not joined, so keys may repeat freely.
    """
    was, stays = col("was"), col("stays")
    stacked = before.withColumn("is_new", lit(False)).unionByName(
        after.select(*before.columns, lit(True).alias("is_new"))
    )
    change = when(~bool_or(was), "added").when(~bool_or(stays), "removed")
    return (
        stacked.groupBy(before.columns)
        .agg(bool_or(~col("is_new")).alias("was"), bool_or("is_new").alias("stays"))
        .groupBy(*keys)
        .agg(
            change.otherwise("changed").alias("change"),
            count_if(~stays).alias("rows_removed"),
            count_if(~was).alias("rows_added"),
            count_if(was & stays).alias("rows_kept"),
            differing_columns(name for name in before.columns if name not in keys),
        )
        .filter(col("rows_removed") + col("rows_added") > 0)
    )
