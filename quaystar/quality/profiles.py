"""Column profiling, type inference and cleaning audits for raw extracts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    lit,
    when,
    zeroifnull,
)

from quaystar.functions.cells import Cell, get_cells, get_typed_cells
from quaystar.functions.measures import all_of, any_of, sum_if
from quaystar.model import (
    BIGINT,
    FLAG,
    MISSING_TOKENS,
    MONEY,
    TEXT,
    TEXT_LIMIT,
    Extract,
)
from quaystar.operators.cleaning import is_unreadable
from quaystar.operators.columns import unpivot_cells, with_column_names

# Column types of the relational database.
SQL_INTEGER = "INT"
SQL_FLOAT = "FLOAT"
SQL_FLAG = "BIT"
SQL_TEXT = f"NVARCHAR({TEXT_LIMIT})"

# Cell classes counted during type inference. Each cell is assigned to the first matching class.
CELL_CLASSES = ("n_missing", "n_integer", "n_decimal", "n_flag", "n_other")


def cleaning_audit(raw: DataFrame, extract: Extract) -> DataFrame:
    """Return one row splitting the raw row count into missing, malformed, duplicate and clean.

    A row with both a missing and a malformed cell counts as missing. A CSV line with extra fields
    counts as malformed.
    """
    cells = get_cells(extract)
    distinct_rows = raw.groupBy(
        any_of(cell.missing for cell in cells).alias("has_missing"),
        is_unreadable(raw).alias("is_unreadable"),
        *(cell.value.alias(cell.name) for cell in cells),
    ).agg(count("*").alias("copies"))
    has_missing = col("has_missing")
    is_valid = all_of(map(isnotnull, extract.columns)) & ~col("is_unreadable")
    counts = distinct_rows.agg(
        F.sum("copies").alias("raw_rows"),
        sum_if(has_missing, "copies").alias("missing_rows"),
        sum_if(~has_missing & ~is_valid, "copies").alias("malformed_rows"),
        (sum_if(is_valid, "copies") - count_if(is_valid)).alias("repeated_rows"),
        count_if(is_valid).alias("clean_rows"),
    )
    return counts.fillna(0)


def malformed_cells(raw: DataFrame, extract: Extract) -> DataFrame:
    """Each text that cannot be typed, by column, with the number of rows that hold it there."""
    typed_cells = get_typed_cells(extract)
    malformed_df = raw.select(
        [when(c.malformed, col(c.name)).alias(c.name) for c in typed_cells]
    )
    return (
        malformed_df.unpivot([], malformed_df.columns, "column_name", "cell")
        .filter(isnotnull("cell"))
        .groupBy("column_name", "cell")
        .agg(count("*").alias("occurrences"))
    )


def column_profile(raw: DataFrame, extract: Extract) -> DataFrame:
    """Profile each column's missing and malformed cells, distinct typed values and cell lengths.

    Cells are aggregated before validation, so each distinct raw value is parsed only once.
    """
    column_names = list(extract.columns)
    missing_tokens = extract.missing_tokens
    raw_counts = (
        unpivot_cells(raw.select(column_names))
        .groupBy("index", "cell")
        .agg(count("*").alias("copies"))
    )
    typed_values = (
        when(
            col("index") == index,
            Cell("cell", cell_type, missing_tokens).value.cast("string"),
        )
        for index, cell_type in enumerate(extract.columns.values())
    )
    value_stats = raw_counts.groupBy(
        "index",
        Cell("cell", TEXT, missing_tokens).missing.alias("is_missing"),
        coalesce(*typed_values).alias("value"),
    ).agg(
        F.sum("copies").alias("copies"),
        F.max(length("cell")).alias("length"),
        sum_if(length("cell") > TEXT_LIMIT, "copies").alias("too_long"),
    )
    is_present = ~col("is_missing")
    return (
        with_column_names(value_stats, column_names)
        .groupBy("column_name")
        .agg(
            sum_if(~is_present, "copies").alias("n_missing"),
            sum_if(is_present & isnull("value"), "copies").alias("n_malformed"),
            count("value").alias("n_distinct"),
            F.max(when(is_present, col("length"))).alias("max_length"),
            zeroifnull(F.sum("too_long")).alias("n_over_255"),
        )
    )


def infer_column_types(
    raw: DataFrame,
    scopes: dict[str, Column] | None = None,
    missing_tokens: tuple[str, ...] = MISSING_TOKENS,
) -> DataFrame:
    """Infer the SQL type that fits all values of each string column in `raw`, in a single pass.

    `scopes` maps names to row filters that are evaluated separately; the default is one scope,
    'all'. A missing value widens an integer column to float, and a single non-numeric value widens
    it to text.
    """
    scopes = scopes or {"all": lit(True)}
    scope_flags = {f"in scope {name}": condition for name, condition in scopes.items()}
    class_counts = (
        unpivot_cells(raw.withColumns(scope_flags), *scope_flags)
        .groupBy("index", _cell_class(missing_tokens).alias("class"))
        .agg(*(count_if(flag).alias(name) for flag, name in zip(scope_flags, scopes)))
    )
    counts_by_scope = with_column_names(class_counts, raw.columns).unpivot(
        ["column_name", "class"], list(scopes), "scope", "cells"
    )
    return _with_sql_type(counts_by_scope, ["scope", "column_name"])


def infer_cell_types(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Infer SQL types from long-format data: one `cell` per row, its column identified by `keys`."""
    by_class = cells.groupBy(*keys, _cell_class(MISSING_TOKENS).alias("class"))
    return _with_sql_type(by_class.agg(count("*").alias("cells")), keys)


def column_types(raw: DataFrame, extract: Extract) -> DataFrame:
    """Run `infer_column_types` on a known extract, for both 'all' rows and 'valid' rows."""
    scopes = {
        "all": lit(True),
        "valid": all_of(cell.valid for cell in get_cells(extract)),
    }
    return infer_column_types(
        raw.select(*extract.columns), scopes, extract.missing_tokens
    )


def _with_sql_type(class_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot the `cells` count per `class` into one row per column and add its `sql_type`."""
    count_exprs = (
        sum_if(col("class") == i, "cells").alias(c) for i, c in enumerate(CELL_CLASSES)
    )
    total_cells = sum(map(col, CELL_CLASSES))
    sql_type = (
        when(total_cells == 0, SQL_TEXT)
        .when(col("n_integer") == total_cells, SQL_INTEGER)
        .when(col("n_flag") == total_cells, SQL_FLAG)
        .when(col("n_flag") + col("n_other") == 0, SQL_FLOAT)
        .otherwise(SQL_TEXT)
    )
    return (
        class_counts.groupBy(*keys).agg(*count_exprs).withColumn("sql_type", sql_type)
    )


def _cell_class(missing_tokens: tuple[str, ...]) -> Column:
    """Return the CELL_CLASSES index for `cell`. One regex short-circuits most text and dates."""
    other_index = CELL_CLASSES.index("n_other")
    may_be_typed = col("cell").rlike(rf"\A(?: *[+-]?[0-9.]+ *|{FLAG.form})\z")
    class_index = when(Cell("cell", TEXT, missing_tokens).missing, 0).when(
        ~may_be_typed, other_index
    )
    for index, cell_type in enumerate((BIGINT, MONEY, FLAG), 1):
        class_index = class_index.when(Cell("cell", cell_type, ()).valid, index)
    return class_index.otherwise(other_index)
