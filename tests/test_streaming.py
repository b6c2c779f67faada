"""Tests for the streaming jobs, with input arriving in batches and a restart between batches.

The rows are synthetic, and a few are deliberately malformed.

Before each restart, the last batch's commit file is deleted from the checkpoint. This simulates
a crash just after the batch's write, so the batch is replayed.
"""

from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from quaystar.model import DELIVERIES, DELIVERY_UPDATES, MOVEMENTS, ORDERS, WAREHOUSES
from quaystar.plans.quarantine import quarantine_table
from quaystar.runtime import unique_name
from quaystar.sources.extracts import ExtractFolder, raw_schema
from quaystar.streaming import jobs
from quaystar.streaming.runner import StreamRunner, await_queries
from tests.support import as_text


@pytest.fixture
def runner(store, tmp_path):
    landing = ExtractFolder(str(tmp_path / "landing"))
    return StreamRunner(
        landing, store, str(tmp_path / "checkpoints"), state_partitions=2
    )


def write_landing_file(runner, extract, *rows):
    folder = Path(runner.landing.location(extract))
    folder.mkdir(parents=True, exist_ok=True)
    text = "\n".join(["|".join(raw_schema(extract).names), *rows]).replace(
        "|", extract.separator
    )
    temp_file = folder / "_unfinished"
    temp_file.write_text(text, encoding="utf-8")
    temp_file.rename(folder / f"{unique_name('part')}.csv")


def run_to_completion(runner, job):
    for commits_dir in Path(runner.checkpoints).glob("*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)
    await_queries(job(runner))


def delivery_line(id, shipped, due, status, received=""):
    return (
        f"{id}|K|A|01/01/2024|{shipped}/2024|{due}/2024|1|{status}|W|{received}".rstrip(
            "|"
        )
    )


def test_each_order_is_staged_or_quarantined_exactly_once(runner):
    job = partial(jobs.stage_orders, load_date=date(2025, 4, 1))
    write_landing_file(
        runner, ORDERS, *["O1|A|W|7|1|2024-06-01"] * 3, "O2|A|W|x|1|2024-06-01"
    )
    run_to_completion(runner, job)
    assert runner.store.read(ORDERS.table).count() == 1
    write_landing_file(
        runner,
        ORDERS,
        "O1|A|W|007|1.0|2024-06-01",
        "O1|A|W|8|1|2001-01-01",
        "O3||W|1|1|NA",
    )
    run_to_completion(runner, job)
    assert as_text(runner.store.read(ORDERS.table)) == [
        "O1|A|W|7|1.00|2024-06-01|2025-04-01",
        "O1|A|W|8|1.00|2001-01-01|2025-04-01",
    ]
    assert as_text(runner.store.read(quarantine_table(ORDERS)), "id_commande") == ["O2"]
    assert runner.store.superseded_folders(ORDERS.table) == []


def test_stock_ignores_duplicates_and_includes_late_movements(spark, runner):
    original_conf = spark.conf.getAll
    write_landing_file(
        runner, MOVEMENTS, "A|W|réception|10|01/06/2024", "B|W|stockage|3|02/06/2024"
    )
    run_to_completion(runner, jobs.track_stock)
    write_landing_file(
        runner, MOVEMENTS, "A|W|réception|10|01/06/2024", "A|W|expédition|14|01/01/2001"
    )
    run_to_completion(runner, jobs.track_stock)
    assert as_text(jobs.stock_levels_table(runner).read()) == [
        "A|W|10|14|-4|2024-06-01",
        "B|W|0|0|0|2024-06-02",
    ]
    assert spark.conf.getAll == original_conf


def test_late_order_updates_revenue_for_its_order_week(runner):
    write_landing_file(
        runner, WAREHOUSES, "W|a|b|Zélie|1|2020-01-01", "W|a|b|Valdorie|1|2020-01-01"
    )
    write_landing_file(runner, ORDERS, "O1|A|W|1|2|2024-01-07", "O2|A|V|1|2|2024-06-03")
    run_to_completion(runner, jobs.track_weekly_revenue)
    write_landing_file(
        runner, ORDERS, "O1|A|W|1|2|2024-01-07", "O3|A|W|4|-0.5|2024-01-01"
    )
    run_to_completion(runner, jobs.track_weekly_revenue)
    assert as_text(jobs.weekly_revenue_table(runner).read()) == [
        "2024-01-01|W|Valdorie|2|5|1.50",
        "2024-06-03|V|None|1|1|2.00",
    ]


def test_stale_update_does_not_overwrite_newer_status(runner):
    write_landing_file(
        runner,
        DELIVERY_UPDATES,
        delivery_line(1, "02/01", "09/01", "livré", "2024-01-09T08:00:00"),
    )
    run_to_completion(runner, jobs.track_delivery_status)
    stale_update = delivery_line(
        "01", "02/01", "12/01", "en retard", "2024-01-05T08:00:00"
    )
    write_landing_file(runner, DELIVERY_UPDATES, stale_update)
    run_to_completion(runner, jobs.track_delivery_status)
    assert as_text(jobs.delivery_status_table(runner).read()) == [
        "1|livré|2024-01-09|2024-01-05 08:00:00|2024-01-09 08:00:00|True"
    ]


def test_slippage_is_reported_once_regardless_of_arrival_order(runner):
    def make_update(id, due, received):
        return delivery_line(id, "02/01", due, "en transit", f"2024-{received}")

    write_landing_file(
        runner, DELIVERIES, delivery_line(1, "02/01", "05/01", "en transit")
    )
    write_landing_file(
        runner, DELIVERY_UPDATES, make_update(2, "08/01", "01-03T00:00:00")
    )
    run_to_completion(runner, jobs.alert_on_slippage)
    write_landing_file(
        runner,
        DELIVERIES,
        *(delivery_line(2, day, "05/01", "x") for day in ("02/01", "03/01")),
    )
    write_landing_file(
        runner,
        DELIVERY_UPDATES,
        make_update(1, "06/01", "02-01T23:59:59"),
        make_update(1, "07/01", "02-02T00:00:00"),
        make_update(1, "07/01", "01-01T23:59:59"),
        make_update(1, "05/01", "01-03T00:00:00"),
    )
    for _ in range(2):
        run_to_completion(runner, jobs.alert_on_slippage)
    assert as_text(runner.store.read(jobs.SLIPPAGE_TABLE)) == [
        "1|2024-02-01 23:59:59|2024-01-05|2024-01-06|1",
        "2|2024-01-03 00:00:00|2024-01-05|2024-01-08|3",
    ]


def test_job_with_trigger_interval_keeps_running_and_processes_new_files(runner):
    write_landing_file(runner, MOVEMENTS, "A|W|réception|10|01/06/2024")
    (query,) = jobs.track_stock(replace(runner, interval="100 milliseconds"))
    try:
        query.processAllAvailable()
        write_landing_file(runner, MOVEMENTS, *["A|W|expédition|4|02/06/2024"] * 30_000)
        query.processAllAvailable()
    finally:
        query.stop()
    assert as_text(jobs.stock_levels_table(runner).read(), "stock") == ["6"]


def test_job_fails_on_missing_table_instead_of_partially_rebuilding_it(spark, runner):
    write_landing_file(runner, MOVEMENTS, "A|W|réception|10|01/06/2024")
    await_queries(jobs.track_stock(runner))
    spark.sql(f"DROP TABLE {runner.store.qualified('stock_levels_parts')}")
    write_landing_file(runner, MOVEMENTS, "B|W|réception|10|01/06/2024")
    with pytest.raises(StreamingQueryException, match="stock_levels is gone"):
        await_queries(jobs.track_stock(runner))
