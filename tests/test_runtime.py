"""Tests for scratch storage and concurrent Spark actions."""

import time
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from quaystar.runtime import (
    SHARED_FOLDER_SETTING,
    cleanup_scratch,
    materialize,
    materialized,
    shared_folder,
    run_concurrently,
)


def input_paths(df):
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_cleanup_removes_only_scratch_data_from_shared_folder(spark, store):
    shared_path = Path(spark.conf.get(SHARED_FOLDER_SETTING))
    (shared_path / "someone_else").touch()
    files = input_paths(materialize(spark.range(3)))
    assert files and all(file.is_relative_to(shared_path) for file in files)
    cleanup_scratch(spark)
    assert not any(file.exists() for file in files)
    assert not spark.catalog.databaseExists(store.namespace)
    assert (shared_path / "someone_else").exists()


def test_materialized_context_deletes_files_on_exit(spark):
    with materialized(spark.range(3), spark) as df:
        files = input_paths(df)
        assert df.count() == 3
    assert not any(file.exists() for file in files)


def test_cluster_session_does_not_fall_back_to_local_folder():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        shared_folder(session)


def test_concurrent_results_preserve_submission_order(spark):
    assert run_concurrently(
        spark, [spark.range(10**6).count, spark.range(1).count]
    ) == [10**6, 1]
    assert run_concurrently(spark, []) == []


def test_first_failure_cancels_remaining_actions(spark):
    def fail():
        raise InterruptedError

    slow_df = spark.range(10**11, numPartitions=2).selectExpr("max(xxhash64(id))")
    start_time = time.monotonic()
    with pytest.raises(InterruptedError):
        run_concurrently(spark, [slow_df.collect, fail])
    assert time.monotonic() - start_time < 60
