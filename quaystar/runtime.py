"""Cluster runtime utilities: shared scratch storage and concurrent execution of Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from quaystar.functions.quoting import literal

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Name of this process's scratch folder and prefix of its scratch namespaces. Unique per run, so
# runs stay isolated from each other.
RUN_NAME = f"quaystar_{uuid.uuid4().hex}"

MAX_CONCURRENT_ACTIONS = 16

_owned_folders: set[str] = set()


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that is accessible to all executors and survives executor loss.

    It must be configured on a cluster. Only local mode falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quaystar-"))
        checkpoint_dir = sc.getCheckpointDir()
    fs, path = _resolve_hadoop_path(spark, checkpoint_dir)
    return fs.makeQualified(path).toString().rstrip("/")


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this run's scratch folder."""
    return f"{shared_folder(spark)}/{RUN_NAME}/{unique_name(prefix)}"


def create_scratch_namespace(spark: SparkSession, label: str) -> str:
    """Create an empty namespace located in a scratch folder and return its name."""
    name = unique_name(f"{RUN_NAME}_{label}")
    spark.sql(
        f"CREATE NAMESPACE {name} LOCATION {literal(new_scratch_path(spark, label))}"
    )
    return name


def cleanup_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch namespaces and files, invalidating any results backed by them."""
    for (name,) in spark.sql(f"SHOW NAMESPACES LIKE '{RUN_NAME}_*'").collect():
        spark.sql(f"DROP NAMESPACE {name} CASCADE")
    _delete_owned_folder(spark, f"{shared_folder(spark)}/{RUN_NAME}")


def allocate_owned_folder(parent: str, prefix: str) -> str:
    """Return a unique path under `parent` and register it as owned by this run."""
    _owned_folders.add(folder := f"{parent}/{unique_name(prefix)}")
    return folder


def remove_owned_folders(spark: SparkSession, folders: Iterable[str]) -> None:
    """Delete the `folders` registered by `allocate_owned_folder` in this run, ignoring the rest."""
    for folder in _owned_folders.intersection(folders):
        _delete_owned_folder(spark, folder)
        _owned_folders.remove(folder)


def ensure_folder(spark: SparkSession, folder: str) -> None:
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)


def path_exists(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """List the names of the immediate subfolders of `folder` on any Hadoop file system."""
    fs, path = _resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(path) if fs.exists(path) else []
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write `rows` to the shared folder as Parquet and read them back.

    This truncates the lineage in a way that survives executor loss, lets several branches of a
    plan reuse one computation, and gives the optimizer accurate size statistics. Filters on the
    `partition_by` columns benefit from partition pruning.
    """
    spark = rows.sparkSession
    return _write_and_read(spark, rows, new_scratch_path(spark, "rows"), partition_by)


@contextmanager
def materialized(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Materialize `rows` and delete the files on exit, so long-running jobs do not leak storage.

    The rows are read back with `spark`, since a streaming query's own session has adaptive query
    execution disabled.
    """
    folder = new_scratch_path(spark, "rows")
    try:
        yield _write_and_read(spark, rows, folder)
    finally:
        _delete_owned_folder(spark, folder)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`, based on the underlying files."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def source_bytes(rows: DataFrame) -> int | None:
    """Return the total size of the sources of `rows`, or None if any source's size is unknown."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = [
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    ]
    return (
        sum(sizes)
        if max(sizes) < rows.sparkSession._jconf.defaultSizeInBytes()
        else None
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether `rows` is small enough to broadcast, based on its underlying file sizes.

    The limit is `spark.sql.autoBroadcastJoinThreshold`. An unknown size counts as too large.
    """
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def run_concurrently[T](
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, so small jobs use slots large ones leave idle.

    Results are returned in input order. The first failure cancels the other jobs and is re-raised.
    """
    actions, sc, job_tag = (
        list(actions),
        spark.sparkContext,
        unique_name("side_by_side"),
    )

    def run_tagged(action: Callable[[], T]) -> T:
        sc.addJobTag(job_tag)
        return action()

    with ThreadPoolExecutor(max_workers=MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_tagged), a)
            for a in actions
        ]
        done, pending = wait(futures, return_when=FIRST_EXCEPTION)
        while pending:
            sc.cancelJobsWithTag(job_tag)
            pending = wait(pending, timeout=1).not_done
    for future in done:
        if error := future.exception():
            raise error
    return [future.result() for future in futures]


def _write_and_read(
    spark: SparkSession, rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.parquet(folder, partitionBy=list(partition_by))
    return spark.read.schema(rows.schema).parquet(folder)


def _delete_owned_folder(spark: SparkSession, folder: str) -> None:
    fs, path = _resolve_hadoop_path(spark, folder)
    fs.delete(path, True)


def _resolve_hadoop_path(
    spark: SparkSession, folder: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for `folder`."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path
