"""Export sink that writes fact and dimension tables to the analytics dataset."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from quaystar.functions.quoting import identifier
from quaystar.sinks.namespace import Namespace
from quaystar.sinks.store import SESSION_CATALOG, Store

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportTarget(Namespace):
    """Destination for tables named `project.dataset.table`, where `project` is a Spark catalog.

    Supports any warehouse with a catalog plugin; `format` and `options` are passed to its
    connector. Set `format` to None for catalogs that define their own format, such as JDBC.
    """

    spark: SparkSession
    project: str
    dataset: str
    format: str | None = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self):
        for setting in ("project", "dataset"):
            if not getattr(self, setting):
                raise ValueError(f"the {setting} of the export target is not set")

    @property
    def sql_name(self) -> str:
        return f"{identifier(self.project)}.{identifier(self.dataset)}"

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite each table's data and schema sequentially, stopping at the first failure."""
        for table, df in tables.items():
            self._replace(table, df)
            log.info("exported %s", self.qualified(table))

    def _replace(self, table: str, df: DataFrame) -> None:
        """Overwrite one table.

        The session catalog drops a table before overwriting it, so plain Parquet exports to that
        catalog are staged first.
        """
        qualified_name = self.qualified(table)
        if self.project != SESSION_CATALOG:
            writer = df.writeTo(qualified_name).options(**self.options)
            (writer.using(self.format) if self.format else writer).createOrReplace()
        elif self.format == "parquet" and not self.options:
            Store(self.spark, self.dataset).redefine(table, df)
        else:
            df.write.saveAsTable(
                qualified_name, format=self.format, mode="overwrite", **self.options
            )
