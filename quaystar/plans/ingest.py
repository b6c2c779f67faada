"""Ingest files from a drop folder into the store."""

from pyspark.sql import DataFrame

from quaystar.model import Extract
from quaystar.operators.cleaning import REJECTED
from quaystar.sinks.store import Store
from quaystar.sources.drop_folder import validate_lines, split_into_cells


def ingested_table(extract: Extract) -> str:
    """Return the table name for an extract's clean rows from the drop folder."""
    return f"dropped_{extract.name}"


def rejected_lines_table(extract: Extract) -> str:
    """Return the table name for an extract's unreadable and malformed drop folder lines."""
    return f"rejected_lines_{extract.name}"


def ingest_files(store: Store, lines: DataFrame, extract: Extract, root: str) -> None:
    """Store the clean rows of the files under `root/<extract>/` and quarantine invalid lines."""
    validated_df = validate_lines(split_into_cells(lines, extract, root), extract)
    clean_snapshot, rejected_df = store.stage_sorting_out(
        ingested_table(extract), validated_df, REJECTED
    )
    store.replace(rejected_lines_table(extract), rejected_df)
    store.publish(clean_snapshot)
