"""Snapshot-based storage for Parquet tables in one Spark catalog namespace.

Data is never overwritten in place. Each write goes to a new folder, and the table or partition
location is then updated. Readers therefore see either the old or the new data, a failed job
exposes no partial writes, and a job can read from the table it is replacing.
"""

import json
import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from itertools import chain
from typing import Any, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit
from pyspark.sql.types import StructType

from quaystar.functions.quoting import identifier, literal
from quaystar.runtime import (
    remove_owned_folders,
    ensure_folder,
    allocate_owned_folder,
    create_scratch_namespace,
    run_concurrently,
    list_subfolders,
)
from quaystar.sinks.namespace import Namespace

log = logging.getLogger(__name__)

SESSION_CATALOG = "spark_catalog"
SNAPSHOT = "snapshot"
SET_ASIDE = "set_aside"

type Listener = Callable[[str], None]


class UnknownColumnError(ValueError):
    """The input has a column missing from the target table. Schemas are never evolved to match."""


def align_to_schema(df: DataFrame, table: str, schema: StructType) -> DataFrame:
    """Align `df` to a table's schema by column name, filling missing columns with nulls."""
    input_columns = {name.lower() for name in df.columns}
    unknown_columns = input_columns - {name.lower() for name in schema.names}
    if unknown_columns:
        raise UnknownColumnError(
            f"{table} has no column {', '.join(sorted(unknown_columns))}"
        )
    missing_columns = {
        name: lit(None) for name in schema.names if name.lower() not in input_columns
    }
    return df.withColumns(missing_columns).to(schema)


@dataclass(frozen=True)
class Snapshot:
    """Staged data that is fully written but not yet published to its table."""

    table: str
    folder: str
    schema: StructType


@dataclass(frozen=True)
class Store(Namespace):
    """Manages the tables in one namespace of the session catalog."""

    spark: SparkSession
    namespace: str

    def __post_init__(self):
        if not self.namespace:
            raise ValueError("the namespace of the store is not set")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty store backed by the shared scratch folder."""
        return cls(spark, create_scratch_namespace(spark, "store"))

    @property
    def sql_name(self) -> str:
        return f"{SESSION_CATALOG}.{identifier(self.namespace)}"

    def sql(self, query: str, args: Mapping[str, Any] | None = None) -> DataFrame:
        """Run a SQL query, resolving unqualified table names against this store.

        Uses a cloned session so that changing the current namespace does not affect other threads.
        """
        session = SparkSession(
            self.spark.sparkContext, self.spark._jsparkSession.cloneSession()
        )
        session.sql(f"USE {self.sql_name}")
        return session.sql(query, args=dict(args or {}))

    def replace(self, table: str, df: DataFrame) -> None:
        """Overwrite the table's data, creating the table from the schema of `df` if needed."""
        self.publish(self.stage(table, df))

    def redefine(self, table: str, df: DataFrame) -> None:
        """Overwrite the table's schema and data once the new data is fully written.

        This is a single catalog operation unless the definition changes, in which case the table
        is dropped and recreated and is briefly unavailable.
        """
        snapshot = self._write(table, df)
        if self.exists(table) and not self._can_switch(snapshot):
            self.spark.sql(f"DROP TABLE {self.qualified(table)}")
        self.publish(snapshot)

    def stage(self, table: str, df: DataFrame) -> Snapshot:
        """Write a snapshot without modifying the table. This is the slow phase of `replace`."""
        if self.exists(table):
            df = align_to_schema(df, table, self._definition(table, df))
        return self._write(table, df)

    def stage_sorting_out(
        self, table: str, df: DataFrame, column: str
    ) -> tuple[Snapshot, DataFrame]:
        """Stage rows where the struct `column` is null, and return its fields for the other rows.

        Both outputs come from a single partitioned write, so `df` is computed only once.
        """
        schema = self._definition(table, df.drop(column))
        folder = self._new_folder(table)
        aligned_df = align_to_schema(
            df, table, StructType([*schema, df.schema[column]])
        )
        flagged_df = aligned_df.withColumn(SET_ASIDE, isnotnull(column))
        flagged_df.write.partitionBy(SET_ASIDE).parquet(folder)
        snapshot = Snapshot(table, f"{folder}/{SET_ASIDE}=false", schema)
        ensure_folder(self.spark, snapshot.folder)
        rejected_df = (
            self.spark.read.schema(flagged_df.schema).parquet(folder).filter(SET_ASIDE)
        )
        return snapshot, rejected_df.select(f"{column}.*")

    def publish(self, snapshot: Snapshot) -> None:
        """Publish a snapshot in one catalog operation. This is the fast phase of `replace`."""
        name = self.qualified(snapshot.table)
        folder = literal(snapshot.folder)
        if self.exists(snapshot.table):
            self.spark.sql(f"ALTER TABLE {name} SET LOCATION {folder}")
        else:
            self.spark.sql(
                f"{_create_table_sql(name, snapshot.schema)} LOCATION {folder}"
            )
        log.info("stored %s", name)

    def publish_together(
        self,
        staging_tasks: Iterable[Callable[[], Iterable[Snapshot]]],
        on_published: Listener | None = None,
    ) -> None:
        """Stage several tables concurrently and publish them only if every write succeeds.

        `on_published` is called with each table's name after it is published.
        """
        for snapshot in chain.from_iterable(
            run_concurrently(self.spark, staging_tasks)
        ):
            self.publish(snapshot)
            if on_published:
                on_published(snapshot.table)

    def replace_partitions(
        self, table: str, df: DataFrame, *partition_columns: str
    ) -> None:
        """Overwrite only the partitions present in `df`, creating the table if needed.

        Partitions are committed individually; retry an interrupted call to complete it.
        """
        name = self.qualified(table)
        folder = self._new_folder(table)
        exists = self.exists(table)
        if exists:
            if self._details(table).get("partition_columns") != list(partition_columns):
                raise ValueError(
                    f"{table} is not partitioned by {', '.join(partition_columns)}"
                )
            df = align_to_schema(df, table, self.read(table).schema)
        df.write.partitionBy(*partition_columns).parquet(folder)
        if not exists:
            self.spark.sql(
                f"{_create_table_sql(name, df.schema)} "
                f"PARTITIONED BY ({', '.join(map(identifier, partition_columns))}) "
                f"LOCATION {literal(self._table_folder(table))}"
            )
        paths, existing_partitions, add_clauses = [folder], self._partitions(table), []
        for _ in partition_columns:
            paths = [
                f"{path}/{subfolder}"
                for path in paths
                for subfolder in list_subfolders(self.spark, path)
            ]
        for path in paths:
            partition_spec = _parse_partition_path(path.removeprefix(f"{folder}/"))
            partition = _partition_clause(partition_spec)
            location = f"LOCATION {literal(path)}"
            if partition_spec in existing_partitions:
                self.spark.sql(f"ALTER TABLE {name} {partition} SET {location}")
            else:
                add_clauses.append(f"{partition} {location}")
        if add_clauses:
            self.spark.sql(f"ALTER TABLE {name} ADD {' '.join(add_clauses)}")
        log.info("stored partitions of %s", name)

    def drop_partition(self, table: str, column: str, value: object) -> None:
        """Drop a partition from the catalog, leaving its superseded files in storage."""
        partition = _partition_clause({column: str(value)})
        self.spark.sql(f"ALTER TABLE {self.qualified(table)} DROP {partition}")

    def partition_values(self, table: str, column: str) -> set[str]:
        """Return the partition values of `column` as strings (empty if the table is missing)."""
        partitions = self._partitions(table) if self.exists(table) else []
        return {partition_spec[column] for partition_spec in partitions}

    def superseded_folders(self, table: str) -> list[str]:
        """List folders from earlier or aborted writes that the table no longer references.

        A retention job can delete these once no reader or load is running.
        """
        root = self._table_folder(table)
        active_folders = {
            segment
            for file in self.read(table).inputFiles()
            for segment in file.split("/")[:-1]
        }
        return [
            f"{root}/{folder}"
            for folder in list_subfolders(self.spark, root)
            if folder.startswith(SNAPSHOT) and folder not in active_folders
        ]

    def discard_superseded(self, table: str) -> None:
        """Delete only the `superseded_folders` written by the current run."""
        remove_owned_folders(self.spark, self.superseded_folders(table))

    def _definition(self, table: str, df: DataFrame) -> StructType:
        """Return the schema for a full refresh: the table's if it exists, otherwise `df.schema`."""
        if not self.exists(table):
            return df.schema
        metadata = self._details(table)
        if metadata.get("partition_columns") or metadata["type"] == "VIEW":
            raise ValueError(
                f"{table} is kept by incremental loads; refresh another store"
            )
        return self.read(table).schema

    def _can_switch(self, snapshot: Snapshot) -> bool:
        """Return whether the snapshot can be published by changing only the table location."""
        metadata = self._details(snapshot.table)
        has_flat_layout = not {"partition_columns", "num_buckets"} & metadata.keys()
        is_external_parquet = (metadata["type"], metadata.get("provider")) == (
            "EXTERNAL",
            "parquet",
        )
        table_schema = self.read(snapshot.table).schema.simpleString()
        return (
            has_flat_layout
            and is_external_parquet
            and table_schema == snapshot.schema.simpleString()
        )

    def _partitions(self, table: str) -> list[dict[str, str]]:
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {self.qualified(table)}"
        ).collect()
        return [_parse_partition_path(row.partition) for row in partition_rows]

    def _write(self, table: str, df: DataFrame) -> Snapshot:
        snapshot = Snapshot(table, self._new_folder(table), df.schema)
        df.write.parquet(snapshot.folder)
        return snapshot

    def _details(self, table: str) -> dict[str, Any]:
        metadata_df = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(table)} AS JSON"
        )
        return json.loads(metadata_df.collect()[0][0])

    def _table_folder(self, table: str) -> str:
        """Return the snapshot root, avoiding the managed table path that the catalog may delete."""
        root = self.spark.catalog.getDatabase(self.sql_name).locationUri
        return f"{root.rstrip('/')}/{table.lower()}.snapshots"

    def _new_folder(self, table: str) -> str:
        return allocate_owned_folder(self._table_folder(table), SNAPSHOT)


def _create_table_sql(name: str, schema: StructType) -> str:
    return f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet"


def _parse_partition_path(path: str) -> dict[str, str]:
    """The value of each column in a path such as `month=2024-01-01/load_number=3`."""
    segments = (segment.partition("=") for segment in path.split("/"))
    return {unquote(column): unquote(value) for column, _, value in segments}


def _partition_clause(partition_spec: Mapping[str, str]) -> str:
    assignments = (
        f"{identifier(column)} = {literal(value)}"
        for column, value in partition_spec.items()
    )
    return f"PARTITION ({', '.join(assignments)})"
