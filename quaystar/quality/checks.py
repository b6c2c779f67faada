"""Post-load data quality checks."""

import logging
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    struct,
    when,
    zeroifnull,
)

from quaystar.functions.measures import all_of
from quaystar.functions.quoting import identifier
from quaystar.model import EXTRACTS, LOAD_DATE, Extract
from quaystar.operators.cleaning import is_unreadable, with_load_date, cast_rows
from quaystar.operators.joins import union_all
from quaystar.plans.refresh import EXPORTED_TABLES, STORED_TABLES
from quaystar.runtime import run_concurrently
from quaystar.sinks.export import ExportTarget
from quaystar.sinks.namespace import Namespace
from quaystar.sinks.store import Store

log = logging.getLogger(__name__)


class CheckFailed(Exception):
    """Raised when published tables fail a data quality check."""


def table_states(store: Store, export: ExportTarget) -> DataFrame:
    """Report whether each table expected after a refresh is 'filled', 'empty' or 'absent'.

    `outcome` is 'ok' for a non-empty table, 'warn' for an empty store table, and 'fail' otherwise.
    Reads at most one row per table.
    """
    targets = (("store", store, STORED_TABLES), ("export", export, EXPORTED_TABLES))
    checks = (
        partial(_table_state, label, target, table)
        for label, target, names in targets
        for table in names
    )
    states = union_all(run_concurrently(store.spark, checks))
    is_warning = (col("state") == "empty") & (col("target") == "store")
    outcome = (
        when(col("state") == "filled", "ok").when(is_warning, "warn").otherwise("fail")
    )
    return states.withColumn("outcome", outcome)


def require_published(store: Store, export: ExportTarget) -> None:
    """Log warnings from `table_states` and raise `CheckFailed` if there are any failures."""
    failures = []
    for row in table_states(store, export).filter(col("outcome") != "ok").collect():
        message = f"{row.table_name} is {row.state} in the {row.target}"
        if row.outcome == "warn":
            log.warning(message)
        else:
            failures.append(message)
    if failures:
        raise CheckFailed("; ".join(failures))


def cleaning_checks(
    df: DataFrame, run_date: date, expected_count: Column | int | None = None
) -> DataFrame:
    """Run checks on a table of any schema in a single pass. A check passes if `observed` is 0.

    'load_date_column' is 1 if that column is missing, 'load_date' counts rows not loaded on
    `run_date`, and 'no_nulls' counts null cells. If `expected_count` is given, 'row_count' is the
    actual minus the expected row count.
    """
    metrics = _check_metrics(df.columns, lit(1), run_date, expected_count)
    return _evaluate_checks(df.agg(metrics.alias("findings")))


def checks_by_stage(raw: DataFrame, extract: Extract, run_date: date) -> DataFrame:
    """Run the cleaning checks on an extract at each `stage`, 'typed' and 'clean', in one scan.

    The 'typed' stage counts every row, including duplicates; the 'clean' stage counts each distinct
    valid row once. The expected row count for both stages is the number of clean rows.
    """
    columns = list(extract.columns)
    typed_df = cast_rows(
        raw.select(*columns, is_unreadable(raw).alias("is_unreadable")), extract
    )
    distinct_df = with_load_date(
        typed_df.groupBy(typed_df.columns).agg(count("*").alias("copies")), run_date
    )
    is_valid = all_of(map(isnotnull, columns)) & ~col("is_unreadable")
    stages = create_map(
        lit("typed"),
        _check_metrics(columns, col("copies"), run_date, count_if(is_valid)),
        lit("clean"),
        _check_metrics(
            [*columns, LOAD_DATE], is_valid.cast("int"), run_date, count_if(is_valid)
        ),
    )
    by_stage = explode("stages").alias("stage", "findings")
    return _evaluate_checks(distinct_df.agg(stages.alias("stages")).select(by_stage))


def require_clean(store: Store, run_date: date) -> None:
    """Raise unless the dimension and staging tables were loaded on `run_date` and have no nulls."""
    results = union_all(
        cleaning_checks(store.read(table), run_date).withColumn("name", lit(table))
        for table in (extract.table for extract in EXTRACTS)
    )
    if failures := results.filter(~col("passed")).collect():
        raise CheckFailed(
            "; ".join(f"{row.name} fails {row.check_name}" for row in failures)
        )


def preview(store: Store, tables: Iterable[str]) -> DataFrame:
    """Return one record from each table, cast to strings and unpivoted to one row per column."""

    def unpivot_first_row(table: str) -> DataFrame:
        df = store.read(table)
        cells = (
            struct(
                lit(name).alias("column_name"),
                lit(position).alias("column_position"),
                col(identifier(name)).cast("string").alias("cell"),
            )
            for position, name in enumerate(df.columns, 1)
        )
        return df.limit(1).select(lit(table).alias("table_name"), inline(array(*cells)))

    return union_all(map(unpivot_first_row, tables))


def _check_metrics(
    columns: Sequence[str],
    weight: Column,
    run_date: date,
    expected_count: Column | int | None,
) -> Column:
    """Build an aggregate mapping each check to its observed value, weighting rows by `weight`."""

    def weighted_sum(value: Column) -> Column:
        return zeroifnull(F.sum(value.cast("bigint") * weight))

    has_load_date = LOAD_DATE in columns
    is_current = (
        col(LOAD_DATE).eqNullSafe(lit(run_date)) if has_load_date else lit(False)
    )
    metrics = {
        "load_date_column": lit(int(not has_load_date)),
        "load_date": weighted_sum(~is_current),
        "no_nulls": weighted_sum(
            sum(isnull(identifier(name)).cast("int") for name in columns)
        ),
    }
    if expected_count is not None:
        metrics["row_count"] = weighted_sum(lit(1)) - expected_count
    return map_from_arrays(lit(list(metrics)), array(*metrics.values()))


def _evaluate_checks(metrics_df: DataFrame) -> DataFrame:
    checks = metrics_df.select("*", explode("findings").alias("check_name", "observed"))
    return checks.drop("findings").withColumn("passed", col("observed") == 0)


def _table_state(label: str, target: Namespace, table: str) -> DataFrame:
    if not target.exists(table):
        state = "absent"
    else:
        state = "empty" if target.read(table).isEmpty() else "filled"
    query = "VALUES (?, ?, ?) AS found(target, table_name, state)"
    return target.spark.sql(query, [label, table, state])
