"""CLI command handlers. Each handler's docstring is used as the command's help text."""

import inspect
from argparse import Namespace
from collections.abc import Callable
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from quaystar.incremental import queries as incremental_queries
from quaystar.incremental.month_reload import reload_months
from quaystar.incremental.order_totals import OrderTotals
from quaystar.incremental.restatements import CurrentDeliveries, CurrentProducts
from quaystar.learning import delivery_models
from quaystar.learning import queries as learning_queries
from quaystar.model import (
    DELIVERIES,
    DELIVERY_UPDATES,
    EXTRACTS,
    MOVEMENTS,
    ORDERS,
    PRODUCT_UPDATES,
    PRODUCTS,
)
from quaystar.operators.cleaning import clean_rows
from quaystar.plans import queries as plan_queries
from quaystar.plans.ingest import ingest_files
from quaystar.plans.quarantine import append_to_quarantine
from quaystar.plans.refresh import STORED_TABLES, RefreshSettings, refresh
from quaystar.plans.undeclared import load_undeclared
from quaystar.quality import queries as quality_queries
from quaystar.quality.checks import preview, require_clean, require_published
from quaystar.quality.profiles import infer_column_types
from quaystar.quality.reconciliation import require_copied
from quaystar.quality.summaries import control_totals
from quaystar.reports import queries as report_queries
from quaystar.reports.stored import compute_report
from quaystar.sinks.database import Database
from quaystar.sinks.export import ExportTarget
from quaystar.sinks.store import Store
from quaystar.sources.drop_folder import audit_files, read_lines
from quaystar.sources.extracts import ExtractFolder, csv_options
from quaystar.streaming import jobs
from quaystar.streaming.runner import StreamRunner, await_queries

EXTRACTS_BY_NAME = {e.name: e for e in (*EXTRACTS, PRODUCT_UPDATES, DELIVERY_UPDATES)}

QUERY_MODULES = (
    plan_queries,
    quality_queries,
    incremental_queries,
    report_queries,
    learning_queries,
)
QUERIES = {
    name: function
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

# Maps each extract name to the function that incrementally loads its cleaned rows.
INCREMENTAL_LOADERS: dict[str, Callable[[Store, DataFrame, date], None]] = {
    PRODUCTS.name: lambda store, df, _: CurrentProducts(store).add_listings(df),
    PRODUCT_UPDATES.name: lambda store, df, _: CurrentProducts(store).merge(df),
    DELIVERIES.name: lambda store, df, _: CurrentDeliveries(store).add_listings(df),
    DELIVERY_UPDATES.name: lambda store, df, _: CurrentDeliveries(store).merge(df),
    ORDERS.name: lambda store, df, load_date: OrderTotals(store).add(df, load_date),
    MOVEMENTS.name: reload_months,
}

STREAMS = {
    "orders": jobs.stage_orders,
    "stock": jobs.track_stock,
    "weekly_revenue": jobs.track_weekly_revenue,
    "delivery_status": jobs.track_delivery_status,
    "slippage": jobs.alert_on_slippage,
}

# Maps each model name to its (fit, score) functions.
MODELS = {
    "late_risk": (delivery_models.fit_late_risk, delivery_models.score_late_risk),
    "delay": (delivery_models.fit_delay, delivery_models.estimate_delay),
}


def run_refresh(spark: SparkSession, options: Namespace) -> None:
    """Load the five extracts, build the three facts, and export facts and dimensions."""
    settings = RefreshSettings(
        base_folder=options.base_folder,
        store=options.store,
        export_project=options.export_project,
        export_dataset=options.export_dataset,
        load_date=options.load_date,
        extract_format=options.format,
        multiline=options.multiline,
        export_format=options.export_format or None,
        export_options=dict(options.export_option),
        strict=options.strict,
        stepwise=options.stepwise,
        ignore_case=options.ignore_case,
        database=Database.from_session(spark) if options.database else None,
    )
    refresh(spark, settings)


def run_check(spark: SparkSession, options: Namespace) -> None:
    """Fail unless the stored tables exist and the exported tables are non-empty."""
    store = Store(spark, options.store)
    require_published(store, _get_export_target(spark, options))
    if options.loaded_on:
        require_clean(store, options.loaded_on)
    if options.database:
        require_copied(store, Database.from_session(spark))


def run_totals(spark: SparkSession, options: Namespace) -> None:
    """Show the row count and control total of each stored and exported table."""
    _output_result(
        control_totals(Store(spark, options.store), _get_export_target(spark, options)),
        options,
    )


def run_preview(spark: SparkSession, options: Namespace) -> None:
    """Show one row from each given table (default: all star schema tables)."""
    _output_result(
        preview(Store(spark, options.store), options.tables or STORED_TABLES), options
    )


def run_sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL query against the stored tables or the relational database."""
    if not options.database:
        _output_result(
            Store(spark, options.store).sql(options.text, dict(options.set)), options
        )
    elif options.set:
        raise ValueError("a query for the database takes no parameters")
    else:
        _output_result(Database.from_session(spark).query(spark, options.text), options)


def run_report(spark: SparkSession, options: Namespace) -> None:
    """Compute a report from the stored tables."""
    _output_result(
        compute_report(Store(spark, options.store), options.name, **dict(options.set)),
        options,
    )


def run_query(spark: SparkSession, options: Namespace) -> None:
    """Compute a fact table, audit or report directly from the extracts, without a refresh."""
    _output_result(
        QUERIES[options.name](spark, options.base_folder, **dict(options.set)), options
    )


def run_infer(spark: SparkSession, options: Namespace) -> None:
    """Infer the database type of each column in a new CSV extract."""
    raw_df = spark.read.options(**csv_options(options.separator)).csv(options.path)
    _output_result(infer_column_types(raw_df), options)


def run_ingest(spark: SparkSession, options: Namespace) -> None:
    """Audit a drop folder of CSV files into `file_audit`, and load the files of one extract."""
    store = Store(spark, options.store).create()
    root = options.drop_folder.rstrip("/")
    lines = read_lines(spark, root)
    store.replace("file_audit", audit_files(lines, root))
    ingest_files(store, lines, EXTRACTS_BY_NAME[options.extract], root)


def run_adopt(spark: SparkSession, options: Namespace) -> None:
    """Load CSV files with undeclared schemas from a drop folder, one table per column layout."""
    store = Store(spark, options.store).create()
    root = options.drop_folder.rstrip("/")
    for table in load_undeclared(
        store, read_lines(spark, root), root, options.load_date
    ):
        print(
            table.name,
            *(f"{name}:{sql_type}" for name, sql_type in table.sql_types.items()),
        )


def run_increment(spark: SparkSession, options: Namespace) -> None:
    """Load one extract into an incrementally maintained store, without a full refresh."""
    store = Store(spark, options.store).create()
    extract = EXTRACTS_BY_NAME[options.extract]
    raw_df = _extracts(options).read(spark, extract)
    append_to_quarantine(store, extract, raw_df)
    INCREMENTAL_LOADERS[extract.name](
        store, clean_rows(raw_df, extract), options.load_date
    )


def run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates a table as files arrive."""
    store = Store(spark, options.store).create()
    runner = StreamRunner(
        _extracts(options),
        store,
        options.checkpoints,
        options.files_per_batch,
        options.interval,
    )
    await_queries(STREAMS[options.name](runner))


def run_train(spark: SparkSession, options: Namespace) -> None:
    """Fit a delivery model on the stored deliveries, and save it."""
    fit, _ = MODELS[options.name]
    fit(Store(spark, options.store).read(DELIVERIES.table), options.model)


def run_score(spark: SparkSession, options: Namespace) -> None:
    """Apply a saved delivery model to the stored deliveries that are still in transit."""
    _, score = MODELS[options.name]
    pending_df = delivery_models.filter_pending(
        Store(spark, options.store).read(DELIVERIES.table)
    )
    _output_result(score(PipelineModel.load(options.model), pending_df), options)


def run_superseded(spark: SparkSession, options: Namespace) -> None:
    """List folders no longer referenced by the given tables (default: all in the namespace)."""
    store = Store(spark, options.store)
    for table in options.tables or store.tables():
        for folder in store.superseded_folders(table):
            print(folder)


def _get_export_target(spark: SparkSession, options: Namespace) -> ExportTarget:
    return ExportTarget(spark, options.export_project, options.export_dataset)


def _extracts(options: Namespace) -> ExtractFolder:
    return ExtractFolder(options.base_folder, options.format, options.multiline)


def _output_result(df: DataFrame, options: Namespace) -> None:
    if options.into:
        Store(SparkSession.active(), options.store).create().replace(options.into, df)
    else:
        df.show(options.show, truncate=False)
