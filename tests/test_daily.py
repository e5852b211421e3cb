"""Tests for the daily load job in strict and quarantine modes."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pytest

from tallystar.jobs import loading
from tallystar.jobs.checking import CHECK_HISTORY
from tallystar.jobs.daily import DailyLoad, RetryPolicy, load_drops, run_daily_load
from tallystar.jobs.loading import QualityGate
from tallystar.jobs.quarantine import OUTCOMES, QUARANTINE, load_with_quarantine
from tallystar.jobs.staging import refresh_staging
from tallystar.schemas import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIMENSION_TABLES,
    FACT_SALES,
    ORDERS,
    STAGING_ORDERS,
    STAGING_TABLES,
    STAR_TABLES,
)
from tallystar.sources import csv_files
from tallystar.sources.archive import Archive
from tallystar.sources.drops import Drop, list_drops
from tallystar.warehouse import Warehouse
from tests.support import (
    DEFAULT_ORDER,
    to_multiset,
    batch_timestamp,
    to_csv_text,
    write_landing_files,
)

NO_DELAY_RETRY_POLICY = RetryPolicy(delay_seconds=0)

# Synthetic, intentionally invalid batches, keyed by a substring of the expected rejection reason.
INVALID_LANDING_FILES = {
    "customers.csv": {"customers": None},
    "1 records with invalid cells": {"orders": [{}, {"quantity": "5.0"}]},
    "unreadable dates": {"orders": [{}, {"ship_date": "2025-02-30"}]},
    "product ids": {"orders": [{}, {"product_name": "Renamed"}]},
    "customer ids": {"customers": [("C1", "Ann", "Retail"), ("C1", "Ann", "Trade")]},
}


def run(warehouse, landing_dir, loaded_at):
    """Run the daily load through its entry point, which relies only on persisted state."""
    spark = warehouse.spark
    location = warehouse.location
    prefix = warehouse.prefix
    return run_daily_load(
        spark, landing_dir, location, loaded_at, prefix, NO_DELAY_RETRY_POLICY
    )


def fail_fact_load(monkeypatch, times):
    original_replace_facts = loading.replace_facts
    attempts = []

    def flaky_replace_facts(*args, **kwargs):
        attempts.append(original_replace_facts(*args, **kwargs))
        if len(attempts) <= times:
            raise ConnectionError
        return attempts[-1]

    monkeypatch.setattr(loading, "replace_facts", flaky_replace_facts)
    return attempts


def test_daily_load_populates_marts(warehouse, tmp_path):
    order_lines = [
        {},
        {"sales": "19.995", "ship_mode": "By\nhand"},
        {"customer_id": "unknown"},
    ]
    report = run(
        warehouse,
        write_landing_files(tmp_path / "drop", order_lines),
        batch_timestamp(5),
    )
    assert report.ok
    line_counts = {Path(path).name: count for path, count in report.line_counts.items()}
    assert line_counts == {"orders.csv": 4, "customers.csv": 1}
    assert (warehouse.read(STAGING_ORDERS).count(), report.fact_rows) == (3, 2)
    actual = to_multiset(
        warehouse.view("customer_ltv"),
        "customer_name",
        "total_orders",
        "lifetime_revenue",
    )
    assert actual == to_multiset([("Ann", 1, Decimal("30.00"))])


def test_line_count_scan_runs_only_for_files_staging_cannot_read(
    spark, warehouse, tmp_path, monkeypatch
):
    original_scan, scanned_paths = csv_files._scan, []

    def recording_scan(spark, files, **kwargs):
        scanned_paths.extend(file.path for file in files.values())
        return original_scan(spark, files, **kwargs)

    monkeypatch.setattr(csv_files, "_scan", recording_scan)
    header = "customer_id,customer_name,segment\n"
    # Synthetic data; the last two files are intentionally malformed.
    texts = [
        f'{header}C1\n\nC1\nC2,"B\nob"',
        "",
        f'{header}C1,"open\nC2\nC3\n',
        "id\nC1\n",
    ]
    for day, text in enumerate(texts, 1):
        landing_dir = write_landing_files(
            tmp_path / f"2025-01-0{day}", [{}, {}], customers=None
        )
        Path(landing_dir, "customers.csv").write_text(text)
    line_counts = load_drops(
        warehouse, list_drops(spark, str(tmp_path)), NO_DELAY_RETRY_POLICY
    ).line_counts
    assert list(line_counts.values()) == [2, 5, 2, -1, 2, 3, 2, 1]
    assert [scanned_paths.count(path) for path in line_counts] == [
        1,
        1,
        1,
        0,
        1,
        2,
        1,
        1,
    ]


def test_zero_byte_files_are_accepted_with_no_lines(warehouse, tmp_path):
    for name in ("orders.csv", "customers.csv"):
        (tmp_path / name).touch()
    report = run(warehouse, str(tmp_path), batch_timestamp(5))
    assert (report.verdict.accepted, list(report.line_counts.values())) == (
        {batch_timestamp(5)},
        [-1, -1],
    )


def test_invalid_batches_are_reported_and_leave_star_tables_unchanged(
    spark, warehouse, tmp_path
):
    for day, content in enumerate(INVALID_LANDING_FILES.values(), 1):
        write_landing_files(tmp_path / f"2025-01-0{day}", **content)
    report = load_drops(
        warehouse, list_drops(spark, str(tmp_path)), NO_DELAY_RETRY_POLICY
    )
    for reason, rejection in zip(
        INVALID_LANDING_FILES, report.verdict.refusals, strict=True
    ):
        assert reason in rejection.reason
    assert all(warehouse.read(table).isEmpty() for table in STAR_TABLES)


def test_backfill_matches_sequential_loads(spark, warehouse, tmp_path):
    early_arriving_fact = {"customer_id": "C2"}
    renamed = {"product_name": "Renamed", "region": "South"}
    # This ship date is not in the date dimension until the last batch is loaded.
    shipped_early = {"ship_date": "2024-12-31"}
    ordered_early = {"order_date": "2024-12-30"}
    write_landing_files(
        tmp_path / "the shop's/2025-01-05",
        [{}, early_arriving_fact, {"city": None}, shipped_early],
    )
    write_landing_files(
        tmp_path / "the shop's/2025-01-06", [{"sales": "?"}], [("C3", "Cy", "Trade")]
    )
    later_lines = [
        renamed | line
        for line in (early_arriving_fact | ordered_early, {"customer_id": "C3"})
    ]
    write_landing_files(
        tmp_path / "the shop's/2025-01-07", later_lines, [("C2", "Bob", "")]
    )
    batches = list_drops(spark, str(tmp_path / "the shop's"))

    report = load_drops(warehouse, batches, NO_DELAY_RETRY_POLICY)
    assert (report.verdict.accepted, report.fact_rows) == (
        {batch_timestamp(5), batch_timestamp(7)},
        4,
    )
    assert list(report.line_counts.values()) == [4, 1, 1, 1, 2, 1]
    assert report.failed_checks == ["2025-01-05 ship_date_key: 1 rows, 1 new"]

    sequential_warehouse = Warehouse(
        spark, str(tmp_path / "other"), f"other_{warehouse.prefix}"
    )
    reports = [
        load_drops(sequential_warehouse, [batch], NO_DELAY_RETRY_POLICY)
        for batch in batches
    ]
    assert [
        check for batch_report in reports for check in batch_report.failed_checks
    ] == report.failed_checks
    for table in (*STAGING_TABLES, *STAR_TABLES, CHECK_HISTORY):
        actual_df, expected_df = (
            wh.read(table).drop("sale_key") for wh in (warehouse, sequential_warehouse)
        )
        assert to_multiset(actual_df) == to_multiset(expected_df)


def test_out_of_order_batch_keeps_its_facts(warehouse, tmp_path):
    landing_dir = write_landing_files(tmp_path / "drop")
    assert [
        run(warehouse, landing_dir, batch_timestamp(day)).fact_rows for day in (6, 5)
    ] == [1, 1]


def test_rejected_file_leaves_staging_unchanged(store, tmp_path):
    valid_batch = Drop(batch_timestamp(5), write_landing_files(tmp_path / "good"))
    # Synthetic, intentionally invalid quantity.
    invalid_batch = Drop(
        batch_timestamp(6),
        write_landing_files(tmp_path / "bad", [{}, {"quantity": ""}]),
    )
    incomplete_batch = Drop(
        batch_timestamp(7), write_landing_files(tmp_path / "absent", orders=None)
    )
    results = [
        refresh_staging(store, batch, ORDERS)
        for batch in (valid_batch, invalid_batch, incomplete_batch)
    ]
    assert [len(result.refusals) for result in results] == [0, 1, 1]
    assert to_multiset(store.read(STAGING_ORDERS), "_loaded_at") == to_multiset(
        [(batch_timestamp(5),)]
    )
    assert store.snapshot().version == 1


def test_reports_all_failed_checks_without_removing_rows(warehouse, tmp_path):
    order_lines = [{"sales": "-1"}, {"ship_date": "2024-12-31"}]
    report = run(
        warehouse,
        write_landing_files(tmp_path / "drop", order_lines),
        batch_timestamp(5),
    )
    check_names = "negative_sales", "ship_date_key"
    assert report.failed_checks == [
        f"2025-01-05 {name}: 1 rows, 1 new" for name in check_names
    ]
    assert warehouse.read(FACT_SALES).count() == 2


def test_prior_violation_is_reported_without_rescan_until_partition_is_deleted(
    warehouse, tmp_path
):
    run(
        warehouse,
        write_landing_files(tmp_path / "faulty", [{"sales": "-1"}]),
        batch_timestamp(5),
    )
    for file in warehouse.read(FACT_SALES).inputFiles():
        # Intentionally corrupt the file so that any rescan of the old partition fails.
        Path(file.removeprefix("file://")).write_bytes(b"unreadable")
    clean_dir = write_landing_files(tmp_path / "clean")
    failed_checks = run(warehouse, clean_dir, batch_timestamp(6)).failed_checks
    assert failed_checks == ["2025-01-06 negative_sales: 1 rows, 0 new"]
    with warehouse.transaction() as txn:
        txn.delete_partitions(FACT_SALES, [batch_timestamp(5).date()])
    assert run(warehouse, clean_dir, batch_timestamp(7)).ok


def test_empty_rerun_clears_only_its_own_partition(warehouse, tmp_path):
    populated_dir = write_landing_files(tmp_path / "full")
    empty_dir = write_landing_files(tmp_path / "empty", [], [])
    assert run(warehouse, empty_dir, batch_timestamp(4)).failed_checks == [
        "2025-01-04 not_empty: 0 rows, 0 new"
    ]
    run(warehouse, populated_dir, batch_timestamp(5))
    run(warehouse, populated_dir, batch_timestamp(6))
    same_utc_day_timestamp = datetime(
        2025, 1, 7, 1, tzinfo=timezone(timedelta(hours=5))
    )
    assert run(warehouse, empty_dir, same_utc_day_timestamp).ok
    assert to_multiset(warehouse.read(FACT_SALES), "_loaded_at") == to_multiset(
        [(batch_timestamp(5),)]
    )


def test_interrupted_run_resumes_from_persisted_tables_only(warehouse, tmp_path):
    landing_dir = write_landing_files(tmp_path / "drop")
    DailyLoad(warehouse, [Drop(batch_timestamp(5), landing_dir)]).run(
        dimensions_only=True
    )
    initial_dimensions = [
        to_multiset(warehouse.read(table)) for table in DIMENSION_TABLES
    ]
    assert warehouse.read(FACT_SALES).isEmpty()

    write_landing_files(tmp_path / "drop", [{"order_id": "corrected"}])
    for expected in ("O1", "corrected"):
        assert run(warehouse, landing_dir, batch_timestamp(5)).ok
        assert to_multiset(warehouse.read(FACT_SALES), "order_id") == to_multiset(
            [(expected,)]
        )
        assert [
            to_multiset(warehouse.read(table)) for table in DIMENSION_TABLES
        ] == initial_dimensions


def test_retries_failed_step_without_duplicating_rows(warehouse, tmp_path, monkeypatch):
    attempts = fail_fact_load(monkeypatch, times=2)
    assert run(warehouse, write_landing_files(tmp_path / "drop"), batch_timestamp(5)).ok
    assert (len(attempts), warehouse.read(FACT_SALES).count()) == (3, 1)


def test_catalog_failure_after_commit_preserves_all_partitions(
    spark, warehouse, tmp_path, monkeypatch
):
    warehouse.define()
    original_show = Warehouse._show
    failures = [ConnectionError]

    def flaky_show(self, table, directories):
        if table is FACT_SALES and failures:
            raise failures.pop()
        original_show(self, table, directories)

    monkeypatch.setattr(Warehouse, "_show", flaky_show)
    batches = [
        Drop(batch_timestamp(day), write_landing_files(tmp_path / f"drop {day}"))
        for day in (5, 6)
    ]
    assert load_drops(warehouse, batches, NO_DELAY_RETRY_POLICY).fact_rows == 2
    assert not failures and spark.table(warehouse.sql_name(FACT_SALES)).count() == 2


def test_run_fails_after_three_attempts(warehouse, tmp_path, monkeypatch):
    attempts = fail_fact_load(monkeypatch, times=3)
    with pytest.raises(ConnectionError):
        run(warehouse, write_landing_files(tmp_path / "drop"), batch_timestamp(5))
    assert (len(attempts), warehouse.read(FACT_SALES).count()) == (3, 0)


def test_invalid_records_are_quarantined_with_raw_text_until_corrected(
    spark, store, tmp_path
):
    # Synthetic, intentionally invalid order lines.
    invalid_cases = [
        ("invalid_cell", {"sales": "nan", "product_name": 'Two\n"lines"'}),
        ("unreadable_date", {"order_date": "soon"}),
        ("bad_key", {"product_id": "P2"}),
        ("bad_key", {"product_id": "P2", "category": ""}),
        ("unmatched", {"product_id": "P3", "customer_id": "C2"}),
    ]
    write_landing_files(
        tmp_path / "2025-01-05", [{}, *(line for _, line in invalid_cases)]
    )
    write_landing_files(
        tmp_path / "2025-01-06", orders=None, customers=[("C2", "Bob", "Retail")]
    )
    batches = list_drops(spark, str(tmp_path))
    expected = to_multiset(
        (outcome, to_csv_text([(DEFAULT_ORDER | line).values()])[:-1])
        for outcome, line in invalid_cases
    )
    for batches_to_load in (batches, batches[:1]):
        load_with_quarantine(store, Archive.scan(spark, batches_to_load))
        assert to_multiset(store.read(QUARANTINE), "outcome", "record_text") == expected
        assert sum(row.record_count for row in store.read(OUTCOMES).collect()) == 8
        assert [
            store.read(t).count() for t in (FACT_SALES, DIM_PRODUCT, DIM_CUSTOMER)
        ] == [1, 1, 2]

    write_landing_files(tmp_path / "2025-01-05", [{}, {}])
    load_with_quarantine(store, Archive.scan(spark, batches[:1]))
    assert (store.read(QUARANTINE).count(), store.read(FACT_SALES).count()) == (0, 2)


def test_record_truncated_before_customer_id_is_unmatched(spark, store, tmp_path):
    header = [*(name for name in DEFAULT_ORDER if name != "customer_id"), "customer_id"]
    record = [DEFAULT_ORDER[name] for name in header]
    write_landing_files(tmp_path / "2025-01-05", orders=None)
    (tmp_path / "2025-01-05" / ORDERS.file_name).write_text(
        to_csv_text([header, record, record[:-1]])
    )
    load_with_quarantine(store, Archive.scan(spark, list_drops(spark, str(tmp_path))))
    assert to_multiset(store.read(QUARANTINE), "outcome") == to_multiset(
        [("unmatched",)]
    )


def test_quality_gate_blocks_facts_until_source_is_corrected(warehouse, tmp_path):
    batches = [
        Drop(
            batch_timestamp(5),
            write_landing_files(tmp_path / "drop", [{}, {"ship_date": "2024-12-31"}]),
        )
    ]
    report = load_drops(warehouse, batches, NO_DELAY_RETRY_POLICY, QualityGate.ALL)
    assert not report.ok and "ship_date_key" in report.verdict.refusals[0].reason
    assert warehouse.read(FACT_SALES).isEmpty()
    write_landing_files(tmp_path / "drop")
    assert (
        load_drops(warehouse, batches, NO_DELAY_RETRY_POLICY, QualityGate.ALL).fact_rows
        == 1
    )
