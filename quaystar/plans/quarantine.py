"""What becomes of rows that cannot be typed: they are set aside, or they fail the load."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from quaystar.model import LOAD_NUMBER, Extract
from quaystar.operators.cleaning import get_rejected_rows
from quaystar.sinks.store import Store, align_to_schema
from quaystar.sources.extracts import ExtractError


def quarantine_table(extract: Extract) -> str:
    """Return the table name for an extract's rejected rows."""
    return f"rejected_{extract.name}"


def append_to_quarantine(store: Store, extract: Extract, raw_df: DataFrame) -> None:
    """Append an incremental load's rejected rows, skipping those already quarantined."""
    table = quarantine_table(extract)
    rejected_df = get_rejected_rows(raw_df, extract)
    load_numbers = list(map(int, store.partition_values(table, LOAD_NUMBER)))
    if load_numbers:
        existing_df = store.read(table).drop(LOAD_NUMBER)
        rejected_df = align_to_schema(rejected_df, table, existing_df.schema).exceptAll(
            existing_df
        )
    batch_df = rejected_df.withColumn(
        LOAD_NUMBER, lit(max(load_numbers, default=0) + 1)
    )
    store.replace_partitions(table, batch_df, LOAD_NUMBER)


def fail_on_malformed_rows(extract: Extract, rejected_df: DataFrame) -> None:
    """Raise `ExtractError` if the extract has any rejected rows. Used for strict loads."""
    sample_row = rejected_df.first()
    if sample_row:
        error_detail = (
            ", ".join(sample_row.malformed_columns) or "its quotes or number of fields"
        )
        raise ExtractError(
            f"{extract.name} has rows that cannot be typed; one fails on {error_detail}"
        )
