"""Many-to-one left joins that are robust to skewed join keys.

A window partitioned by key sends all rows of a key to one task, and so does a shuffle join.
Adaptive query execution is not a reliable fix: it cannot split a join to an aggregate, and it
detects skew by compressed size, which is small for a hot key. A plain join is therefore used only
where the rows per key are bounded, for instance by the calendar; otherwise, use these operators.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from quaystar.runtime import fits_broadcast, materialize

# Lookup table column holding the number of left-side rows for each key.
KEY_ROWS = "key_rows"

HOT_KEYS_SETTING = "spark.quaystar.lookup.hotKeys"
HOT_KEYS = 50_000
HOT_ROWS_SETTING = "spark.quaystar.lookup.hotKeyRows"
HOT_ROWS = 10_000


class Lookup:
    """A lookup table with one row per key, materialized once and then joined to other DataFrames.

    If the table is small enough, it is broadcast. Otherwise only a bounded number of its hottest
    keys are; their rows are salted to spread evenly over the shuffle join for the remaining keys.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.values = [name for name in table.columns if name not in (*keys, KEY_ROWS)]
        self.table = materialize(table)

    def attach(self, df: DataFrame) -> DataFrame:
        """Left-join the table's value columns to `df`; they are null for unmatched keys."""
        if fits_broadcast(self.table):
            joined_df = df.join(broadcast(self.table.drop(KEY_ROWS)), self.keys, "left")
        else:
            joined_df = self._attach_by_shuffle(df)
        return joined_df.select(*df.columns, *self.values)

    def _attach_by_shuffle(self, df: DataFrame) -> DataFrame:
        spark = self.table.sparkSession
        values = struct(*self.values)
        hot_keys_df = (
            self.table.filter(_is_hot_key(spark))
            .orderBy(desc(KEY_ROWS), *self.keys)
            .limit(int(spark.conf.get(HOT_KEYS_SETTING, str(HOT_KEYS))))
            .select(*self.keys, values.alias("_hot"))
        )
        key_hash = xxhash64(*self.keys)
        all_keys_df = self.table.select(
            *self.keys, key_hash.alias("_route"), values.alias("_cold")
        )
        salt = when(isnull("_hot"), key_hash).otherwise(xxhash64(*df.columns))
        return (
            df.join(broadcast(hot_keys_df), self.keys, "left")
            .withColumn("_route", salt)
            .join(all_keys_df, [*self.keys, "_route"], "left")
            .withColumns(
                {name: coalesce("_hot", "_cold")[name] for name in self.values}
            )
        )


def key_row_count() -> Column:
    """Return the per-key row count aggregate that `Lookup` uses to detect hot keys."""
    return count("*").alias(KEY_ROWS)


def join_dimension(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a `dimension` with one row per key, when the hot keys are not known in advance.

    It is broadcast if its underlying files are small enough. If not, a first pass over `df` counts
    the rows per key, and the keys that are either in the dimension or hot become a `Lookup`.
    """
    keys, dimension = list(keys), dimension.drop(KEY_ROWS)
    if fits_broadcast(dimension):
        value_cols = [name for name in dimension.columns if name not in keys]
        return df.join(broadcast(dimension), keys, "left").select(
            *df.columns, *value_cols
        )
    lookup_df = (
        df.groupBy(keys)
        .agg(key_row_count())
        .join(dimension.withColumn("_known", lit(True)), keys, "left")
        .filter(col("_known") | _is_hot_key(df.sparkSession))
        .drop("_known")
    )
    return Lookup(lookup_df, keys).attach(df)


def global_aggregate(df: DataFrame, aggregate: Column) -> Column:
    """Return an aggregate over all of `df` as a column that can be used in any DataFrame.

    As a scalar subquery it is computed once, from partial aggregates. An unpartitioned window
    would give the same value, but move every row to a single task.
    """
    return df.agg(aggregate).scalar()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union `dfs` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _is_hot_key(spark: SparkSession) -> Column:
    return col(KEY_ROWS) >= int(spark.conf.get(HOT_ROWS_SETTING, str(HOT_ROWS)))
