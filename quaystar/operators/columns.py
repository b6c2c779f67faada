"""Column operators: adding expensive columns and unpivoting columns into rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, posexplode, struct

from quaystar.functions.quoting import identifier


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Like `withColumns`, but evaluate each expression only once per row.

    Spark pushes a filter below a projection by inlining the projected expressions, so a cell would
    be parsed again for every predicate on it. A filter on a generator's output cannot be pushed
    below the generator, while filters on the other columns are still pushed down to the scan.
    """
    if not columns:
        return df
    values = struct(*(value.alias(name) for name, value in columns.items()))
    passthrough_cols = [identifier(name) for name in df.columns if name not in columns]
    output_cols = [identifier(name) for name in dict.fromkeys([*df.columns, *columns])]
    return df.select(*passthrough_cols, inline(array(values))).select(output_cols)


def unpivot_cells(df: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot all columns except `id_cols` into rows of column `index` and string `cell`."""
    string_cols = (
        col(identifier(name)).cast("string")
        for name in df.columns
        if name not in id_cols
    )
    return df.select(
        *map(identifier, id_cols),
        posexplode(array(*string_cols)).alias("index", "cell")
    )


def with_column_names(stats_df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add `column_name` to statistics over `unpivot_cells`, plus one row of nulls per column.

    The null rows ensure that an aggregate by column still lists every column of an empty table.
    """
    index_df = stats_df.sparkSession.range(len(names), numPartitions=1)
    index_df = index_df.select(col("id").cast("int").alias("index"))
    padded_df = stats_df.unionByName(index_df, allowMissingColumns=True)
    return padded_df.withColumn("column_name", lit(list(names))[col("index")])
