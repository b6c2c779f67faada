"""Load drop folder CSV files that have no declared schema.

Files in the same folder with the same header names, in any order, form one table. Column types are
inferred from all values, and rows are cleaned like those of any other extract. Only table and
column metadata is collected to the driver.
"""

import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    posexplode,
    struct,
    zeroifnull,
)

from quaystar.functions.cells import Cell
from quaystar.functions.quoting import identifier
from quaystar.model import BIGINT, FLAG, LOAD_DATE, TEXT, CellKind
from quaystar.operators.cleaning import clean_table
from quaystar.operators.columns import with_column_names
from quaystar.operators.joins import union_all
from quaystar.quality.profiles import (
    SQL_FLAG,
    SQL_FLOAT,
    SQL_INTEGER,
    SQL_TEXT,
    infer_cell_types,
)
from quaystar.runtime import materialize
from quaystar.sinks.store import Snapshot, Store
from quaystar.sources.drop_folder import split_by_file_header

REJECTED_TABLE = "rejected_lines_undeclared"

# Maps each inferred SQL type to its cell kind. Inference has already validated the value formats.
KINDS_BY_SQL_TYPE = {
    SQL_INTEGER: BIGINT,
    SQL_FLOAT: CellKind("double", ".*"),
    SQL_FLAG: FLAG,
    SQL_TEXT: TEXT,
}

SUMMARY_COLUMNS = (
    "folder string, layout string, column_name string, sql_type string, row_count bigint, "
    "distinct_count bigint, control_total double"
)


@dataclass(frozen=True)
class DiscoveredTable:
    """A group of files in `folder` with the same columns; `sql_types` maps column name to type."""

    folder: str
    layout_id: str
    sql_types: Mapping[str, str]

    @property
    def name(self) -> str:
        """The table name in the store, stable across loads."""
        slug = re.sub(r"[^a-z0-9]+", "_", self.folder.rpartition("/")[2].lower())
        return f"{slug}_{self.layout_id}"


def load_undeclared(
    store: Store, lines: DataFrame, root: str, load_date: date | None = None
) -> list[DiscoveredTable]:
    """Create or overwrite a table for each file layout under `root`.

    Files with an invalid header and lines that cannot be parsed go to `REJECTED_TABLE` with their
    file name and line number. Tables are published only after all of them have been staged.
    """
    layouts, body = split_by_file_header(lines, root)
    body = materialize(body, partition_by=["layout_id"])
    valid_df = body.filter(isnull("problem"))
    rejected_df = body.filter(isnotnull("problem"))

    cells = valid_df.select("layout_id", posexplode("cells").alias("index", "cell"))
    inferred = infer_cell_types(cells, ["layout_id", "index"]).collect()
    types = defaultdict(lambda: SQL_TEXT, {row[:2]: row.sql_type for row in inferred})
    tables = [
        DiscoveredTable(
            folder,
            layout_id,
            {name: types[layout_id, i] for i, name in enumerate(names)},
        )
        for folder, layout_id, names in layouts.collect()
    ]

    def stage_table(table: DiscoveredTable) -> list[Snapshot]:
        raw_cols = (
            col("cells")[index].alias(name)
            for index, name in enumerate(table.sql_types)
        )
        typed_cols = (
            Cell(c, KINDS_BY_SQL_TYPE[sql_type]).value.alias(c)
            for c, sql_type in table.sql_types.items()
        )
        table_df = (
            valid_df.filter(col("layout_id") == table.layout_id)
            .select(*raw_cols)
            .select(*typed_cols)
        )
        return [store.stage(table.name, clean_table(table_df, load_date))]

    quarantine_df = rejected_df.select("fichier", "num_ligne", "ligne", "problem")
    writes = [partial(stage_table, table) for table in tables]
    store.publish_together(
        [lambda: [store.stage(REJECTED_TABLE, quarantine_df)], *writes]
    )
    return tables


def summarize(store: Store, tables: Sequence[DiscoveredTable]) -> DataFrame:
    """Return the type, row count, distinct count and control total of each column in `tables`.

    The control total is the sum of numeric values, true flags or string lengths, depending on type.
    """

    def build_cell_struct(name: str, sql_type: str) -> Column:
        value = col(identifier(name))
        amount = length(value) if sql_type == SQL_TEXT else value
        return struct(
            value.cast("string").alias("cell"), amount.cast("decimal(28,2)").alias("n")
        )

    def unpivot_table(table: DiscoveredTable) -> DataFrame:
        cell_array = array(
            *(build_cell_struct(*column) for column in table.sql_types.items())
        )
        cells = store.read(table.name).select(
            posexplode(cell_array).alias("index", "value")
        )
        return with_column_names(cells, list(table.sql_types)).select(
            lit(table.folder).alias("folder"),
            lit(",".join(table.sql_types)).alias("layout"),
            "column_name",
            lit(list(table.sql_types.values()))[col("index")].alias("sql_type"),
            "value.*",
        )

    if not tables:
        return store.spark.createDataFrame([], SUMMARY_COLUMNS)
    return (
        union_all(map(unpivot_table, tables))
        .filter(lower("column_name") != LOAD_DATE)
        .groupBy("folder", "layout", "column_name", "sql_type")
        .agg(
            count("cell").alias("row_count"),
            count_distinct("cell").alias("distinct_count"),
            zeroifnull(F.sum("n")).cast("double").alias("control_total"),
        )
    )
