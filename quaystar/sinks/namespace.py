"""Base class for Spark catalog namespaces, shared by the store and the analytics dataset."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from quaystar.functions.quoting import identifier


class Namespace(ABC):
    """A catalog namespace with case-insensitive table names."""

    spark: SparkSession

    @property
    @abstractmethod
    def sql_name(self) -> str:
        """The namespace's name, quoted for SQL."""

    def create(self) -> Self:
        """Create the namespace at the catalog's default location if it does not exist."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {self.sql_name}")
        return self

    def tables(self) -> list[str]:
        catalog_tables = self.spark.catalog.listTables(self.sql_name)
        return [table.name for table in catalog_tables if not table.isTemporary]

    def qualified(self, table: str) -> str:
        return f"{self.sql_name}.{identifier(table.lower())}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self.qualified(table))
