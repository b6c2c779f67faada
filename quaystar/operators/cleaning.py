"""Clean raw rows: cast types, drop incomplete rows, deduplicate and add the load date.

All operators except `validate_rows` and `clean_table` support both streaming and batch DataFrames,
and pass through columns that the extract does not list, such as `recu_le`, unchanged.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    col,
    current_date,
    isnotnull,
    isnull,
    lit,
    map_entries,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from quaystar.functions.cells import get_cells, get_typed_cells
from quaystar.functions.measures import all_of, any_of, names_where
from quaystar.functions.quoting import identifier
from quaystar.model import LOAD_DATE, TEXT, Extract
from quaystar.operators.columns import with_columns_once
from quaystar.operators.spreading import repartition_by_keys

# Corrupt record column for CSV lines with broken quotes or a different field count than the header.
UNREADABLE_LINE = "unreadable_line"
REJECTED = "rejected"


def cast_rows(raw_df: DataFrame, extract: Extract) -> DataFrame:
    """Cast every row to the extract's types, replacing missing and malformed cells with null."""
    typed_df = raw_df.withColumns(
        {cell.name: cell.value for cell in get_cells(extract)}
    )
    return typed_df.drop(UNREADABLE_LINE)


def get_valid_rows(raw_df: DataFrame, extract: Extract) -> DataFrame:
    """Return the typed rows that have no missing or malformed cell. Duplicates are kept."""
    has_valid_text = all_of(
        cell.valid for cell in get_cells(extract) if cell.kind == TEXT
    )
    candidates = raw_df.filter(has_valid_text & ~is_unreadable(raw_df)).drop(
        UNREADABLE_LINE
    )
    values = {cell.name: cell.value for cell in get_typed_cells(extract)}
    has_values = all_of(isnotnull(identifier(name)) for name in values)
    return with_columns_once(candidates, values).filter(has_values)


def clean_rows(raw_df: DataFrame, extract: Extract) -> DataFrame:
    """Return the deduplicated valid rows. Rows are compared after casting, so '007' equals '7'.

    The shuffle is keyed on whole rows or on the extract's grain, so no single id can skew it.
    Duplicates are dropped after it: map-side deduplication would hold a whole input split per task.
    """
    valid_df = get_valid_rows(raw_df, extract)
    if not valid_df.isStreaming:
        valid_df = repartition_by_keys(valid_df, extract.grain or valid_df.columns)
    return valid_df.dropDuplicates()


def get_rejected_rows(raw_df: DataFrame, extract: Extract) -> DataFrame:
    """The rows that cannot be typed, unchanged, with their `malformed_columns`."""
    malformed = {cell.name: cell.malformed for cell in get_typed_cells(extract)}
    rejected_df = raw_df.filter(any_of(malformed.values()) | is_unreadable(raw_df))
    return rejected_df.withColumn("malformed_columns", names_where(malformed))


def validate_rows(raw_df: DataFrame, extract: Extract, is_corrupt: Column) -> DataFrame:
    """Return the valid and the rejected rows together, parsing each cell only once.

    Valid rows have the extract's typed columns. A row that `is_corrupt` or has a malformed cell
    has the struct `rejected` instead, with all columns of `raw_df` and its `malformed_columns`.
    """
    cells = get_cells(extract)
    parsed_df = with_columns_once(
        raw_df, {f"typed {cell.name}": cell.value for cell in cells}
    )
    values = {cell.name: col(identifier(f"typed {cell.name}")) for cell in cells}
    malformed = {
        c.name: isnull(values[c.name]) & ~c.missing for c in get_typed_cells(extract)
    }
    malformed_columns = names_where(malformed).alias("malformed_columns")
    rejected_record = struct(*map(identifier, raw_df.columns), malformed_columns)
    is_rejected = any_of(malformed.values()) | is_corrupt
    return parsed_df.filter(
        all_of(map(isnotnull, values.values())) | is_rejected
    ).select(
        *(value.alias(name) for name, value in values.items()),
        when(is_rejected, rejected_record).alias(REJECTED),
    )


def with_load_date(df: DataFrame, load_date: date | None = None) -> DataFrame:
    """Add `date_chargement`, set to `load_date` or the current date by default."""
    return df.withColumn(LOAD_DATE, lit(load_date) if load_date else current_date())


def clean_table(df: DataFrame, load_date: date | None = None) -> DataFrame:
    """Clean a typed table of any schema: drop rows with null or NaN, deduplicate, add a load date.

    An existing load date is overwritten. Deduplication ignores it and the order of map entries.
    """
    complete_df = with_load_date(
        df.dropna(subset=[identifier(name) for name in df.columns]), load_date
    )
    columns = [
        (col(identifier(field.name)), field.dataType) for field in complete_df.schema
    ]
    if not _contains_map(complete_df.schema):
        return complete_df.dropDuplicates()
    row = any_value(struct(*(column for column, _ in columns))).alias("row")
    dedup_key = struct(*(_to_comparable(*column) for column in columns)).alias("alike")
    return complete_df.groupBy(dedup_key).agg(row).select("row.*")


def is_unreadable(raw_df: DataFrame) -> Column:
    """Check whether a row came from a CSV line with broken quotes or the wrong number of fields."""
    return (
        col(UNREADABLE_LINE).isNotNull()
        if UNREADABLE_LINE in raw_df.columns
        else lit(False)
    )


def _contains_map(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return any(_contains_map(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return _contains_map(data_type.elementType)
    return isinstance(data_type, MapType)


def _to_comparable(value: Column, data_type: DataType) -> Column:
    """Recursively replace each map in `value` with a sorted array of its entries."""
    if not _contains_map(data_type):
        return value
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _to_comparable(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        entry_type = (
            StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        )
        return sort_array(_to_comparable(map_entries(value), ArrayType(entry_type)))
    fields = (
        _to_comparable(value[field.name], field.dataType).alias(field.name)
        for field in data_type
    )
    return when(isnotnull(value), struct(*fields))
