"""Helpers for building small inputs and comparing results."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import assert_true, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quaystar import plain_sql
from quaystar.model import Extract
from quaystar.operators.cleaning import clean_rows
from quaystar.sources.extracts import raw_schema


def arrow_table(schema: StructType, rows) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, columns: str, rows) -> DataFrame:
    schema = StructType.fromDDL(columns)
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def raw_table(extract: Extract, rows) -> pa.Table:
    """Build an Arrow table with the extract's raw schema from tuples or pipe-delimited strings."""
    rows = [row.split("|") if isinstance(row, str) else row for row in rows]
    schema = to_arrow_schema(raw_schema(extract))
    if not rows:
        return schema.empty_table()
    return pa.table([pa.array(values) for values in zip(*rows)], schema.names).cast(
        schema
    )


def make_raw_df(spark: SparkSession, extract: Extract, *rows) -> DataFrame:
    return spark.createDataFrame(raw_table(extract, rows), raw_schema(extract))


def make_clean_df(spark: SparkSession, extract: Extract, *rows) -> DataFrame:
    return clean_rows(make_raw_df(spark, extract, *rows), extract)


def failing(rows: DataFrame) -> DataFrame:
    """Return a DataFrame with the same schema whose tasks fail when its rows are read."""
    return rows.where(
        assert_true(spark_partition_id() < 0, "broken on purpose").isNull()
    )


def write_tables(folder: Path, tables: dict[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def row_multiset(rows: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only the given columns."""
    return Counter(map(tuple, rows.select(*columns or "*").collect()))


def as_text(rows: DataFrame, *columns: str) -> list[str]:
    """Collect rows as a sorted list of pipe-delimited strings."""
    return sorted(
        "|".join(map(str, row)) for row in rows.select(*columns or "*").collect()
    )


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def run_sql(folder: str, query: str) -> list[tuple]:
    return connect_duckdb(folder).sql(plain_sql.with_shared_relations(query)).fetchall()


def run_statement(folder: str, package: str, name: str) -> list[tuple]:
    """Run a package's named SQL statement in DuckDB and return the result rows."""
    return (
        connect_duckdb(folder).sql(plain_sql.load_statement(package, name)).fetchall()
    )


def assert_matches_sql(rows: DataFrame, folder: str, statement: str) -> None:
    """Assert that columns and rows match the DuckDB result, with a small tolerance for doubles."""
    connection = connect_duckdb(folder)
    expected = connection.sql(statement)
    assert rows.columns == list(expected.columns)
    actual_rows, expected_rows = (
        sorted(result, key=_sort_key)
        for result in (rows.collect(), expected.fetchall())
    )
    assert len(actual_rows) == len(expected_rows)
    for left, right in zip(actual_rows, expected_rows):
        assert all(map(_same_value, left, right)), f"{tuple(left)} != {right}"


def _sort_key(row) -> list:
    return [(value is not None, value) for value in row]


def _same_value(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right
