"""Test that each row's predecessor is found across range partition and Arrow batch boundaries."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from quaystar.llm.predecessors import find_predecessors
from quaystar.runtime import materialize

POSITION_COLUMNS = ["doc_id", "line_no"]


@pytest.fixture
def session(spark):
    """Return a session that splits even small inputs into many range partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("size", [0, 1, 12, 600])
def test_predecessors_match_global_sort_order(session, size):
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64")
    rng = random.Random(size)
    keys = [*[7] * 20, *range(30), -(2**63), 2**63 - 1]
    rows = [
        (rng.choice(keys), rng.randint(-20, 20), rng.randrange(3)) for _ in range(size)
    ]
    sorted_rows = sorted(set(rows))
    expected = [
        (*row, *prev[1:])
        for prev, row in zip(sorted_rows, sorted_rows[1:])
        if prev[0] == row[0]
    ]
    df = session.createDataFrame(rows, "key long, doc_id long, line_no int")
    assert (
        sorted(find_predecessors(df, "key", POSITION_COLUMNS, materialize).collect())
        == expected
    )


def test_skewed_key_is_split_across_partitions(session):
    partition_sizes = []

    def record_sizes_and_materialize(df):
        partition_sizes.extend(
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        )
        return materialize(df)

    skewed_df = session.range(30_000).selectExpr(
        "if(id % 3 = 0, -1, id % 100) AS key", "id"
    )
    assert (
        find_predecessors(
            skewed_df, "key", ["id"], record_sizes_and_materialize
        ).count()
        == 30_000 - 101
    )
    assert max(partition_sizes) < 30_000 / 8
