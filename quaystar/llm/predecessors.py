"""Skew-tolerant self-join that matches each row to its predecessor with the same join key.

Rows are range-partitioned and sorted by key and position, so a hot key is spread over as many tasks
as it needs and each row is adjacent to its predecessor. Only the first and last row of each
partition are shuffled again, to find the pairs that cross a partition boundary.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, desc, isnotnull, lag

from quaystar.llm.corpus import Columns, Keep, map_partitions


def earlier_column_names(place: Sequence[str]) -> list[str]:
    """Return the names that `find_predecessors` uses for the predecessor's `place` columns."""
    return [f"earlier_{name}" for name in place]


def find_predecessors(
    df: DataFrame, key: str, place: Sequence[str], materialize: Keep
) -> DataFrame:
    """Return each `key` and position (`place`) with the key's previous position as `earlier_*`.

    The key and position columns must be non-null integers. The first position of each key produces
    no row, and duplicate rows count once.
    """
    sort_cols = [key, *place]
    lag_cols = dict(zip(earlier_column_names(place), place))
    sorted_df = (
        df.select(sort_cols)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    template_df = sorted_df.withColumns(
        {alias: col(source) for alias, source in lag_cols.items()}
    )
    schema = f"{template_df.schema.toNullable().toDDL()}, opens_range boolean"
    adjacent_df = materialize(
        map_partitions(
            sorted_df, partial(_pair_adjacent_rows, key=key, place=place), schema
        )
    )

    key_window = Window.partitionBy(key).orderBy(*place, desc("opens_range"))
    boundary_pairs_df = (
        adjacent_df.filter(isnotnull("opens_range"))
        .withColumns(
            {alias: lag(source).over(key_window) for alias, source in lag_cols.items()}
        )
        .filter("opens_range")
    )
    pairs_df = adjacent_df.unionByName(boundary_pairs_df).drop("opens_range").dropna()
    return pairs_df.filter(array(*place) != array(*lag_cols))


def _pair_adjacent_rows(
    batches: Iterator[pa.RecordBatch], key: str, place: Sequence[str]
) -> Iterator[Columns]:
    """Yield a partition's adjacent same-key pairs, plus its first and last row unpaired."""
    last_row = None
    for batch in batches:
        if last_row is None:
            yield {**batch[:1].to_pydict(), "opens_range": [True]}
        else:
            batch = pa.concat_batches([last_row, batch])
        prev_indices = np.flatnonzero(np.diff(batch[key].to_numpy()) == 0)
        pair_columns = (
            *batch.take(prev_indices + 1).columns,
            *batch.select(place).take(prev_indices).columns,
        )
        yield dict(zip([key, *place, *earlier_column_names(place)], pair_columns))
        last_row = batch[-1:]
    if last_row is not None:
        yield {**last_row.to_pydict(), "opens_range": [False]}
