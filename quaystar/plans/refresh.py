"""Batch job that reads five extracts, stores eight tables and exports five of them.

The job's only state is its tables, and each is replaced atomically. Rerunning an interrupted job
with the same settings produces the same tables as an uninterrupted run.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id

from quaystar.model import (
    DELIVERIES,
    EXTRACTS,
    MOVEMENTS,
    ORDERS,
    PRODUCTS,
    WAREHOUSES,
    Extract,
)
from quaystar.operators.cleaning import (
    REJECTED,
    is_unreadable,
    validate_rows,
    with_load_date,
)
from quaystar.operators.spreading import distinct_by_key
from quaystar.plans.facts import deliveries_fact, movements_fact, orders_fact
from quaystar.plans.quarantine import quarantine_table, fail_on_malformed_rows
from quaystar.plans.spelling import harmonize
from quaystar.runtime import create_scratch_namespace, shared_folder
from quaystar.sinks.database import Database
from quaystar.sinks.export import ExportTarget
from quaystar.sinks.store import SESSION_CATALOG, Listener, Snapshot, Store
from quaystar.sources.extracts import ExtractFolder, RawExtracts

log = logging.getLogger(__name__)

# Maps each fact table to its builder function and source staging table.
FACTS = {
    "fact_mouvement": (movements_fact, MOVEMENTS.table),
    "fact_livraison": (deliveries_fact, DELIVERIES.table),
    "fact_commandes": (orders_fact, ORDERS.table),
}
STORED_TABLES = (*(extract.table for extract in EXTRACTS), *FACTS)
EXPORTED_TABLES = (*FACTS, PRODUCTS.table, WAREHOUSES.table)


@dataclass(frozen=True)
class RefreshSettings:
    """Sources, targets and options for a refresh.

    With `strict`, a malformed cell fails the job instead of being quarantined. With `ignore_case`,
    the facts match ids, statuses and types ignoring case and trailing spaces. If `database` is set,
    the stored tables are also copied there. `extracts` can override the default missing-value
    tokens and separators. `elsewhere` maps the names of extracts located outside `base_folder` to
    their folders.

    By default, all extracts are staged before any is published, so an interruption discards the
    work on all unpublished ones. With `stepwise`, each is published before the next is cleaned, so
    a failure leaves the earlier ones refreshed. A `strict` refresh always validates all extracts
    first.
    """

    base_folder: str
    store: str
    export_project: str
    export_dataset: str
    load_date: date = field(default_factory=date.today)
    extract_format: str = "csv"
    multiline: bool = False
    export_format: str | None = "parquet"
    export_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    strict: bool = False
    ignore_case: bool = False
    database: Database | None = None
    extracts: Sequence[Extract] = EXTRACTS
    elsewhere: Mapping[str, str] | None = None
    stepwise: bool = False

    @classmethod
    def scratch(
        cls, spark: SparkSession, source: ExtractFolder, load_date: date
    ) -> Self:
        """Create settings for a trial run that stores and exports to the shared scratch folder."""
        return cls(
            base_folder=source.path,
            store=create_scratch_namespace(spark, "store"),
            export_project=SESSION_CATALOG,
            export_dataset=create_scratch_namespace(spark, "export"),
            load_date=load_date,
            extract_format=source.format,
            multiline=source.multiline,
            elsewhere=source.elsewhere,
        )


def refresh(
    spark: SparkSession,
    settings: RefreshSettings,
    on_stored: Listener | None = None,
    variant_of: RefreshSettings | None = None,
) -> tuple[Store, ExportTarget]:
    """Run the full refresh and return the store and export target.

    Settings and input files are validated before anything is written. `on_stored` is called with
    each table's name as it is published. The first failure is logged and re-raised, ending the job.

    To run a variant of a refresh that has just finished, pass that refresh's settings as
    `variant_of`. Tables with the same input files and rules are then copied from its store instead
    of being recomputed. Its input files and store must not have changed in the meantime.
    """
    try:
        log.info(
            "refreshing %s, with scratch files in %s",
            settings.store,
            shared_folder(spark),
        )
        folder = ExtractFolder(
            settings.base_folder,
            settings.extract_format,
            settings.multiline,
            settings.elsewhere,
        )
        store = Store(spark, settings.store)
        target = ExportTarget(
            spark,
            settings.export_project,
            settings.export_dataset,
            settings.export_format,
            settings.export_options,
        )
        if (target.project, target.dataset.lower()) == (
            SESSION_CATALOG,
            store.namespace.lower(),
        ):
            raise ValueError(
                "the export dataset must not be the store, which holds staging tables"
            )
        raw_extracts = folder.read_all(spark, settings.extracts)
        target.create()
        store.create()
        reusable = _reusable_tables(settings, variant_of) if variant_of else []
        pending = [
            (extract, raw_df)
            for extract, raw_df in raw_extracts
            if extract.table not in reusable
        ]
        batches = (
            [[item] for item in pending]
            if settings.stepwise and not settings.strict
            else [pending]
        )
        for batch in batches:
            load_extracts(store, batch, settings.load_date, settings.strict, on_stored)
        if variant_of:
            _copy_tables(Store(spark, variant_of.store), store, reusable, on_stored)
        facts = [table for table in FACTS if table not in reusable]
        build_facts(store, facts, settings.ignore_case, on_stored)
        if settings.database:
            copy_to_database(store, settings.database)
        export(store, target)
    except Exception:
        log.exception("the refresh failed")
        raise
    log.info("the refresh of %s is complete", settings.load_date)
    return store, target


def load_extracts(
    store: Store,
    raw_extracts: RawExtracts,
    load_date: date | None = None,
    strict: bool = False,
    on_stored: Listener | None = None,
) -> None:
    """Fully refresh each extract's clean table and quarantine table."""

    def stage_extract(extract: Extract, raw_df: DataFrame) -> list[Snapshot]:
        # Rejected rows keep a unique id so that only clean rows are deduplicated.
        numbered_df = raw_df.withColumn("serial", monotonically_increasing_id())
        validated_df = validate_rows(numbered_df, extract, is_unreadable(raw_df))
        key = (
            "id_produit" if "id_produit" in extract.columns else validated_df.columns[0]
        )
        validated_df = distinct_by_key(validated_df, key, raw_df)
        clean_snapshot, rejected_df = store.stage_sorting_out(
            extract.table, with_load_date(validated_df, load_date), REJECTED
        )
        if strict:
            fail_on_malformed_rows(extract, rejected_df)
        return [
            store.stage(quarantine_table(extract), rejected_df.drop("serial")),
            clean_snapshot,
        ]

    store.publish_together(
        (partial(stage_extract, *extract) for extract in raw_extracts), on_stored
    )


def build_facts(
    store: Store,
    tables: Iterable[str] = tuple(FACTS),
    ignore_case: bool = False,
    on_stored: Listener | None = None,
) -> None:
    """Fully refresh fact tables from the stored dimensions and staging tables."""

    def stage_fact(table: str) -> list[Snapshot]:
        build, staging = FACTS[table]
        inputs = map(store.read, (staging, PRODUCTS.table, WAREHOUSES.table))
        return [
            store.stage(table, build(*(harmonize(*inputs) if ignore_case else inputs)))
        ]

    store.publish_together((partial(stage_fact, table) for table in tables), on_stored)


def copy_to_database(store: Store, database: Database) -> None:
    """Copy the stored tables to a relational database; oversized rows go to `too_long_<table>`."""
    for table in STORED_TABLES:
        store.replace(f"too_long_{table}", database.refresh(table, store.read(table)))


def export(store: Store, target: ExportTarget) -> None:
    """Export the facts and dimensions to the analytics dataset, excluding staging tables."""
    target.replace_all({table: store.read(table) for table in EXPORTED_TABLES})


def _reusable_tables(current: RefreshSettings, previous: RefreshSettings) -> list[str]:
    """Return the stored and quarantine tables for which both refreshes produce the same rows."""

    def get_load_config(settings: RefreshSettings, extract: Extract) -> tuple:
        folder = ExtractFolder(
            settings.base_folder, settings.extract_format, elsewhere=settings.elsewhere
        )
        return (
            folder.location(extract),
            settings.multiline,
            settings.load_date,
            settings.strict,
        )

    tables = [
        table
        for extract in current.extracts
        if extract in previous.extracts
        and get_load_config(current, extract) == get_load_config(previous, extract)
        for table in (quarantine_table(extract), extract.table)
    ]
    same_dimensions = PRODUCTS.table in tables and WAREHOUSES.table in tables
    if same_dimensions and current.ignore_case == previous.ignore_case:
        tables += [fact for fact, (_, staging) in FACTS.items() if staging in tables]
    return tables


def _copy_tables(
    source: Store, target: Store, tables: Iterable[str], on_stored: Listener | None
) -> None:
    """Deep-copy tables between stores so that retention in one cannot delete the other's files."""

    def stage_copy(table: str) -> list[Snapshot]:
        return [target.stage(table, source.read(table))]

    target.publish_together((partial(stage_copy, table) for table in tables), on_stored)
