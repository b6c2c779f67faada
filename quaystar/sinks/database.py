"""Full refresh of tables in a relational database, over JDBC."""

import logging
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from typing import Self

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.errors.exceptions.captured import CapturedException
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, count_if, encode, isnull, lit, octet_length
from pyspark.sql.types import StringType

from quaystar.functions.measures import any_of, names_where
from quaystar.functions.quoting import identifier
from quaystar.model import TEXT_LIMIT
from quaystar.sinks.store import UnknownColumnError

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.quaystar.jdbc."
URL_SETTING = SETTINGS_PREFIX + "url"

# Rows per INSERT batch.
BATCH_SIZE = 1000
MAX_LOAD_ATTEMPTS = 3
MAX_CONNECTIONS = 8

# "Table not found" SQLSTATE codes for ODBC/MySQL, SQL Server, PostgreSQL, DB2 and Derby.
TABLE_NOT_FOUND_STATES = frozenset({"42S02", "S0002", "42P01", "42704", "42X05"})


class DatabaseLoadError(Exception):
    """Raised when a table's row count does not match the number of rows written."""


@dataclass(frozen=True)
class Database:
    """A JDBC database client that uses at most `connections` concurrent connections.

    `properties` holds additional JDBC options, such as the user and password.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = MAX_CONNECTIONS

    def __post_init__(self):
        if not self.url:
            raise ValueError("the JDBC URL of the database is not set")

    @classmethod
    def from_session(cls, spark: SparkSession) -> Self:
        """Create a client for `spark.quaystar.jdbc.url`.

        Other `spark.quaystar.jdbc.*` settings become JDBC options.
        """
        options = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        return cls(
            options.pop("url", ""),
            options,
            int(options.pop("numPartitions", MAX_CONNECTIONS)),
        )

    def refresh(self, table: str, df: DataFrame) -> DataFrame:
        """Create the table if it does not exist, truncate it, and insert `df` by column name.

        Strings are never truncated. Rows that exceed the length limit are rejected and returned,
        with the offending columns listed in `too_long_columns`.
        """
        exceeds_limit = {
            name: _utf16_length(name) > TEXT_LIMIT for name in _text_columns(df)
        }
        is_rejected = coalesce(any_of(exceeds_limit.values()), lit(False))
        try:
            self._prepare(table, df)
            valid_count, rejected_count = df.agg(
                count_if(~is_rejected), count_if(is_rejected)
            ).first()
            self._load(table, df.filter(~is_rejected), valid_count)
        except Exception:
            log.exception("could not load %s into the database", table)
            raise
        log.info("loaded %d rows into %s", valid_count, table)
        if rejected_count:
            log.warning(
                "%d rows have text too long for %s and were set aside",
                rejected_count,
                table,
            )
        too_long_columns = names_where(exceeds_limit).cast("array<string>")
        return df.filter(is_rejected).withColumn("too_long_columns", too_long_columns)

    def exists(self, spark: SparkSession, table: str) -> bool:
        """Return whether the table exists. Errors other than "table not found" are re-raised."""
        try:
            self._reader(spark).load(dbtable=table).schema
        except (CapturedException, Py4JJavaError) as error:
            if TABLE_NOT_FOUND_STATES.isdisjoint(_sql_states(spark, error)):
                raise
            return False
        return True

    def read(
        self, spark: SparkSession, table: str, *partition_candidates: str
    ) -> DataFrame:
        """Read the table in parallel, range-partitioned on an integer or date column.

        The partition column is the first non-constant column in `partition_candidates`, if any.
        """
        reader = self._reader(spark)
        for column in partition_candidates:
            bounds_query = f'SELECT MIN("{column}") AS lowest, MAX("{column}") AS highest FROM {table}'
            lower_bound, upper_bound = self.query(spark, bounds_query).first()
            if lower_bound != upper_bound:
                bounds = {
                    "lowerBound": str(lower_bound),
                    "upperBound": str(upper_bound),
                }
                reader.options(
                    partitionColumn=column, numPartitions=self.connections, **bounds
                )
                break
        return reader.load(dbtable=table)

    def query(self, spark: SparkSession, sql: str) -> DataFrame:
        """Push down a query in the database's dialect, fetching the result over one connection."""
        return self._reader(spark).load(query=sql)

    def _prepare(self, table: str, df: DataFrame) -> None:
        """Append an empty DataFrame to create the table, or to validate its columns if it exists."""
        varchar_defs = [
            f"{identifier(name)} VARCHAR({TEXT_LIMIT})" for name in _text_columns(df)
        ]
        # SQL Server's VARCHAR is not Unicode, so keep Spark's default NVARCHAR columns there.
        use_varchar = varchar_defs and not self.url.startswith("jdbc:sqlserver:")
        type_options = (
            {"createTableColumnTypes": ", ".join(varchar_defs)} if use_varchar else {}
        )
        try:
            self._write(table, df.limit(0), "append", **type_options)
        except AnalysisException as error:
            if error.getCondition() != "COLUMN_NOT_DEFINED_IN_TABLE":
                raise
            raise UnknownColumnError(
                f"{table} lacks some of the columns {df.columns}"
            ) from error

    def _load(self, table: str, df: DataFrame, expected_count: int) -> None:
        """Truncate and load the table, retrying on a row count mismatch.

        A task that is lost after committing is rerun and inserts duplicate rows.
        """
        first_part, *remaining_parts = (
            _split_by_null_text_columns(df)
            if self.url.startswith("jdbc:derby:")
            else [df]
        )
        count_query = f"SELECT SUM(CAST(1 AS DECIMAL(19))) AS held FROM {table}"
        for _ in range(MAX_LOAD_ATTEMPTS):
            self._write(table, first_part, "overwrite", truncate="true")
            for part in remaining_parts:
                self._write(table, part, "append")
            actual_count = self.query(df.sparkSession, count_query).first()[0] or 0
            if actual_count == expected_count:
                return
            log.warning(
                "%s holds %d rows instead of %d", table, actual_count, expected_count
            )
        raise DatabaseLoadError(
            f"{table} is still wrong after {MAX_LOAD_ATTEMPTS} loads"
        )

    def _write(self, table: str, df: DataFrame, mode: str, **options: str) -> None:
        defaults = {
            "url": self.url,
            "batchsize": BATCH_SIZE,
            "numPartitions": self.connections,
        }
        writer = df.write.format("jdbc").options(
            **{**defaults, **options, **self.properties}
        )
        writer.save(mode=mode, dbtable=table)

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        options = {"url": self.url, "fetchsize": BATCH_SIZE, **self.properties}
        return spark.read.format("jdbc").options(**options)


def _text_columns(df: DataFrame) -> list[str]:
    return [
        column.name for column in df.schema if isinstance(column.dataType, StringType)
    ]


def _split_by_null_text_columns(df: DataFrame) -> list[DataFrame]:
    """Split `df` by which string columns are null, and drop those columns from each part.

    Derby rejects the JDBC type that Spark uses for null strings.
    """
    is_null = {name: isnull(identifier(name)) for name in _text_columns(df)}
    null_columns = names_where(is_null).cast("array<string>")
    null_patterns = df.select(null_columns).distinct().collect()
    return [
        df.filter(null_columns == lit(names).cast("array<string>")).drop(*names)
        for (names,) in null_patterns
    ] or [df]


def _sql_states(
    spark: SparkSession, error: CapturedException | Py4JJavaError
) -> Iterator[str]:
    """Yield the SQLSTATE code of each `SQLException` in the error's cause chain."""
    cause = error.java_exception if isinstance(error, Py4JJavaError) else error._origin
    while cause is not None:
        if is_instance_of(spark.sparkContext._gateway, cause, "java.sql.SQLException"):
            yield cause.getSQLState()
        cause = cause.getCause()


def _utf16_length(name: str) -> Column:
    """Return the length in UTF-16 code units, as the database counts it (an emoji takes two)."""
    return octet_length(encode(identifier(name), "UTF-16BE")) / 2
