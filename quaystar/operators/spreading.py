"""Shuffles that scale the partition count with the input size to keep per-task memory bounded.

Spark uses a fixed number of shuffle partitions and coalesces them by compressed size. Narrow rows
compress so well that a single task can end up hashing or sorting millions of them.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, lit, when

from quaystar.functions.quoting import identifier
from quaystar.operators.joins import KEY_ROWS, key_row_count, global_aggregate
from quaystar.runtime import source_bytes

TASK_BYTES_SETTING = "spark.quaystar.shuffle.taskBytes"
TASK_BYTES = 2 * 1024 * 1024
# Approximate size ratio of CSV to Parquet for the same rows.
CSV_SIZE_FACTOR = 8
# Above this limit, tracking shuffle blocks costs more than letting tasks spill.
MAX_TASKS = 50_000
# A key is skewed if, estimated from a sample, it would fill over SKEW_THRESHOLD of a partition.
SAMPLE_FRACTION = 0.001
SKEW_THRESHOLD = 0.25


def repartition_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys`, with one partition per core or per `TASK_BYTES` of source files.

    Later aggregations and windows on these keys, or a superset, need no further shuffle. If the
    input size is unknown or fits in one task, the session's shuffle partition count is used.
    """
    columns = list(map(identifier, keys))
    num_partitions = _estimate_num_partitions(df)
    return (
        df.repartition(num_partitions, *columns)
        if num_partitions
        else df.repartition(*columns)
    )


def distinct_by_key(df: DataFrame, key: str, source_df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows, clustering each `key` into one partition and thus one output file.

    Clustered files have small dictionaries, and later aggregations and lookups by key process few
    keys at a time. Null and skewed keys are salted across all partitions. Skew is detected by
    sampling `source_df`, which only affects row placement. CSV has no cheap way to read a single
    column, so CSV input is partitioned by all columns instead.
    """
    num_partitions = _estimate_num_partitions(df)
    if (
        not num_partitions
        or num_partitions <= df.sparkSession.sparkContext.defaultParallelism
        or _is_csv(df)
    ):
        return repartition_by_keys(df, df.columns).dropDuplicates()
    key_hash = F.hash(identifier(key))
    counts = (
        source_df.sample(SAMPLE_FRACTION, seed=0)
        .groupBy(key_hash.alias("code"))
        .agg(key_row_count())
    )
    # A single sampled row is not evidence of skew, however small the sample.
    threshold = greatest(
        global_aggregate(counts, F.sum(KEY_ROWS)) * SKEW_THRESHOLD / num_partitions,
        lit(1),
    )
    skewed_hashes = [
        row.code for row in counts.filter(col(KEY_ROWS) > threshold).collect()
    ]
    needs_salt = isnull(identifier(key)) | key_hash.isin(skewed_hashes)
    salt = when(needs_salt, F.hash(*map(identifier, df.columns))).otherwise(0)
    return (
        repartition_by_keys(df.withColumn("_salt", salt), [key, "_salt"])
        .dropDuplicates()
        .drop("_salt")
    )


def _estimate_num_partitions(df: DataFrame) -> int | None:
    spark = df.sparkSession
    input_bytes = source_bytes(df)
    bytes_per_task = int(spark.conf.get(TASK_BYTES_SETTING, str(TASK_BYTES)))
    if input_bytes is None or input_bytes <= bytes_per_task:
        return None
    num_partitions = math.ceil(
        input_bytes / bytes_per_task / (CSV_SIZE_FACTOR if _is_csv(df) else 1)
    )
    return max(min(num_partitions, MAX_TASKS), spark.sparkContext.defaultParallelism)


def _is_csv(df: DataFrame) -> bool:
    return any(file.endswith(".csv") for file in df.inputFiles())
