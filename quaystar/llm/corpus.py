"""Shared Spark helpers for corpus operators: size-limited text batches and intermediate tables."""

import os
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from quaystar.functions.quoting import identifier
from quaystar.llm.arrays import run_bounds
from quaystar.runtime import materialized

# Approximate bytes of text per batch, which bounds task memory. A single text is never split.
BATCH_BYTES = 2 << 20

# Maximum size of a broadcast table, measured as the bytes of its rows serialised to JSON.
BROADCAST_BYTES_SETTING = "spark.quaystar.llm.broadcastBytes"
BROADCAST_BYTES = 32 << 20

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

type Columns = Mapping[str, np.ndarray | pa.Array | list]
type Keep = Callable[[DataFrame], DataFrame]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sanitized_text() -> Column:
    """Return `text` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select only `doc_id`, `sanitized_text` and `extra_columns`, to avoid column conflicts."""
    return docs.select(
        col("doc_id").cast("long"), sanitized_text().alias("text"), *extra_columns
    )


def row_struct(docs: DataFrame) -> Column:
    return struct(*map(identifier, docs.columns))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, for operators that reference documents by id.

    Rows with a null id are dropped. Among duplicates, a row whose text sorts last is kept. The
    check for duplicates shuffles only the ids.
    """
    docs = docs.where(isnotnull("doc_id"))
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return docs
    max_text_row = max_by(row_struct(docs), sanitized_text()).alias("row")
    return docs.groupBy("doc_id").agg(max_text_row).select("row.*")


def exclude_ids(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Apply `deduplicate_by_id` and drop the documents whose `doc_id` is in `excluded_df`."""
    filtered_df = deduplicate_by_id(docs).join(
        distinct_doc_ids(excluded_df), "doc_id", "anti"
    )
    return filtered_df.select(*map(identifier, docs.columns))


def join_salted(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], spread_by: str
) -> DataFrame:
    """Inner join with salting to spread hot keys in `df` across all tasks, without broadcasting.

    Each row's salt is a hash of `spread_by`, and `lookup_df` is replicated only for salts in use.
    `df` is read twice.
    """
    salted = df.withColumn(
        "_salt", pmod(xxhash64(spread_by), get_shuffle_partitions(df))
    )
    replicated = (
        salted.select(*join_keys, "_salt").distinct().join(lookup_df, join_keys)
    )
    return salted.join(replicated, [*join_keys, "_salt"]).drop("_salt")


def join_broadcast_or_salted(
    df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str = "doc_id"
) -> DataFrame:
    """Inner join on `key`, broadcasting `lookup_df` if it is small enough and salting otherwise."""
    if _is_broadcastable(lookup_df):
        return df.join(broadcast(lookup_df), key)
    return join_salted(df, lookup_df, [key], spread_by)


def distinct_doc_ids(df: DataFrame) -> DataFrame:
    """Return distinct `doc_id` values to filter by, broadcast if small to avoid shuffling text."""
    ids = df.select("doc_id").distinct()
    return broadcast(ids) if _is_broadcastable(ids) else ids


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[Keep]:
    """Yield a function that materializes DataFrames in shared storage until the context exits.

    These tables survive executor loss, so their upstream shuffle files are cleaned up immediately.
    """
    with ExitStack() as stack:
        previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
        stack.callback(spark.conf.set, SHUFFLE_CLEANUP_SETTING, previous_value)
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
        yield lambda df: stack.enter_context(materialized(df, spark))


def limit_batch_bytes(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that `column` holds at most `size` bytes, excluding its first value."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).to_numpy().astype(np.int64) + 1
        )
        split_points = run_bounds(cumulative_bytes // size)
        for start, end in zip(split_points, split_points[1:]):
            yield batch.slice(start, end - start)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply `func` to each partition's batches. Columns of `schema_ddl` that it omits are null."""
    schema = _prepare_tasks(df.sparkSession, schema_ddl)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for result in func(batches):
            yield from _as_table(result, schema).to_batches()
        _release_unused_memory()

    return df.mapInArrow(run, schema_ddl)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.Table], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Like `map_partitions`, but apply `func` per `key` group. Callers must bound group sizes."""
    schema = _prepare_tasks(df.sparkSession, schema_ddl)

    def run(group: pa.Table) -> pa.Table:
        return pa.concat_tables(_as_table(result, schema) for result in func(group))

    return df.groupBy(key).applyInArrow(run, schema_ddl)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.StringArray], pa.Array | list],
    result_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Return a column that applies `func` to batches of `sanitized_text` as an Arrow UDF."""
    _set_up_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def run(texts: pa.Array) -> pa.Array:
        batches = limit_batch_bytes(
            [pa.record_batch({"text": texts})], size=batch_bytes
        )
        results = [_as_array(func(batch["text"]), arrow_type) for batch in batches]
        _release_unused_memory()
        return pa.concat_arrays(results)

    return arrow_udf(run, result_type)(sanitized_text())


def _is_broadcastable(df: DataFrame) -> bool:
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(BROADCAST_BYTES))
    )
    return (
        df.agg(F.sum(octet_length(to_json(row_struct(df))))).first()[0] or 0
    ) <= max_bytes


def _prepare_tasks(spark: SparkSession, schema_ddl: str) -> pa.Schema:
    _set_up_workers(spark)
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def _set_up_workers(spark: SparkSession) -> None:
    """Configure Python workers to import from a source checkout and use NumPy's heap for Arrow."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys([*paths, root]))
    environment.setdefault("ARROW_DEFAULT_MEMORY_POOL", "system")


def _release_unused_memory() -> None:
    """Release Arrow memory that a reused worker would otherwise retain while the JVM needs it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _as_table(columns: Columns, schema: pa.Schema) -> pa.Table:
    null_column = pa.nulls(len(next(iter(columns.values()))))
    arrays = [
        _as_array(columns.get(field.name, null_column), field.type) for field in schema
    ]
    return pa.table(arrays, schema=schema)


def _as_array(
    values: np.ndarray | pa.Array | list, arrow_type: pa.DataType
) -> pa.Array:
    if isinstance(values, pa.Array | pa.ChunkedArray):
        return values.cast(arrow_type)
    return pa.array(values, arrow_type)
