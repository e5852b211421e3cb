"""Tests for streaming recovery from a crash between a micro-batch commit and its checkpoint."""

from decimal import Decimal
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from tallystar.jobs import loading
from tallystar.jobs.daily import RetryPolicy
from tallystar.plans.marts import MONTHLY_SALES
from tallystar.plans.star import StarSchema
from tallystar.schemas import DIM_CUSTOMER, FACT_SALES, STAGING_ORDERS
from tallystar.sources.extract import Extract
from tallystar.sources.store import Store
from tallystar.streaming import orders, sink
from tallystar.streaming.customers import LATEST_CUSTOMER_RECORDS, start_customer_upsert
from tallystar.streaming.drops import watch_drops
from tallystar.streaming.facts import ALERTS, start_monthly_sales, start_quality_alerts
from tallystar.streaming.inbox import read_inbox, replay_with_restart
from tests.support import (
    to_multiset,
    batch_timestamp,
    facts,
    make_staged_customers,
    make_staged_orders,
    write_landing_files,
)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a helper that sends rows to a job, crashes it after its commit, and restarts it."""
    inbox_path = str(tmp_path / "inbox")
    original_start_query = sink.start_query

    def crash_after_commit(stream, store, name, handle, interval):
        def failing_handler(batch_df, batch_id):
            handle(batch_df, batch_id)
            raise ConnectionError("power cut")

        return original_start_query(stream, store, name, failing_handler, interval)

    def run_with_restart(start_job, df):
        df.write.mode("append").parquet(inbox_path)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power"
        ):
            patch.setattr(sink, "start_query", crash_after_commit)
            start_job(read_inbox(spark, inbox_path, df.schema)).awaitTermination()
        start_job(read_inbox(spark, inbox_path, df.schema)).awaitTermination()

    return run_with_restart


@pytest.fixture(scope="module")
def dimensions(spark, tmp_path_factory):
    """Load the customer, product, geography and date dimensions for the default order line."""
    dimension_store = Store(spark, str(tmp_path_factory.mktemp("dimensions")))
    customers_df = make_staged_customers(
        spark, ("C1", "Ann", "Retail", batch_timestamp(5))
    )
    loading.catch_up(
        dimension_store, make_staged_orders(spark, {"category": None}), customers_df
    )
    return dimension_store


def test_each_order_line_is_loaded_or_rejected_exactly_once(
    spark, store, dimensions, feed
):
    start_job = partial(orders.start_fact_load, store=store, keys_from=dimensions)
    feed(
        start_job,
        make_staged_orders(spark, {}, {}, {"city": None, "ship_date": "soon"}),
    )
    feed(start_job, make_staged_orders(spark, {}, {"customer_id": "c1"}))
    assert sorted(to_multiset(store.read(FACT_SALES), "sale_key").values()) == [1, 1, 1]
    reasons = to_multiset(store.read(orders.STREAM_REJECTS), "reason")
    assert reasons == to_multiset([("no_place,unreadable_date",), ("no_customer",)])


def test_deduplicates_order_lines_within_and_across_batches(spark, store, feed):
    start_job = partial(orders.start_deduplication, store=store)
    feed(start_job, make_staged_orders(spark, {"city": None}, {"city": None}))
    feed(
        start_job,
        make_staged_orders(
            spark, {"city": None, "_loaded_at": batch_timestamp(9)}, {"city": ""}
        ),
    )
    assert to_multiset(store.read(orders.DISTINCT_LINES), "city") == to_multiset(
        [(None,), ("",)]
    )


def test_late_order_lines_are_counted_separately_and_stored(spark, store, feed):
    start_job = partial(orders.start_weekly_revenue, store=store)
    feed(
        start_job,
        make_staged_orders(
            spark, {"order_date": "2024-11-21"}, {"order_date": "2024-11-20"}
        ),
    )
    null_sales_line = {"order_date": "2024-11-24", "sales": None}
    feed(start_job, make_staged_orders(spark, null_sales_line, {"order_date": ""}))
    (week,) = store.read(orders.WEEKLY_REVENUE).collect()
    assert (str(week.week_start), *week[2:]) == (
        "2024-11-18",
        2,
        Decimal(10),
        1,
        Decimal(10),
    )
    assert to_multiset(store.read(orders.LATE_LINES), "order_date") == to_multiset(
        [("2024-11-20",)]
    )


def test_customer_upsert_ignores_stale_records_and_preserves_surrogate_keys(
    spark, store, feed
):
    start_job = partial(start_customer_upsert, store=store)
    feed(
        start_job,
        make_staged_customers(
            spark,
            ("C2", "newer", "", batch_timestamp(9)),
            ("C3", "old", "", batch_timestamp(1)),
        ),
    )
    late_records = [
        ("C2", "older", "", batch_timestamp(8)),
        ("C3", None, "", batch_timestamp(2)),
        ("C1", "Ann", "", batch_timestamp(1)),
    ]
    feed(start_job, make_staged_customers(spark, *late_records))
    actual = to_multiset(
        store.read(DIM_CUSTOMER), "customer_key", "customer_id", "customer_name"
    )
    assert actual == to_multiset(
        [(1, "C3", None), (2, "C2", "newer"), (3, "C1", "Ann")]
    )


def test_order_split_across_batches_is_counted_once(spark, store, dimensions, feed):
    start_job = partial(start_monthly_sales, store=store, star=StarSchema(dimensions))
    feed(start_job, facts(spark, {}, {"order_id": None}))
    feed(start_job, facts(spark, {}, {"order_id": "O2"}, {"geo_key": 99}))
    actual = to_multiset(
        store.read(MONTHLY_SALES.table), "category", "orders_count", "total_revenue"
    )
    assert actual == to_multiset([(None, 2, Decimal(40))])


def test_fact_raises_one_alert_per_failed_check(spark, store, dimensions, feed):
    start_job = partial(start_quality_alerts, store=store, star=StarSchema(dimensions))
    feed(
        start_job,
        facts(spark, {}, {"geo_key": 99, "ship_date_key": 0, "customer_key": None}),
    )
    actual = to_multiset(store.read(ALERTS), "sale_key", "check_name")
    assert actual == to_multiset([(2, "null_keys"), (2, "orphan_key")])


def test_processed_drops_are_not_reloaded_after_crash(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    write_landing_files(landing_dir / "2025-01-05", [{}, {"customer_id": "C2"}])
    write_landing_files(landing_dir / "2025-01-06", customers=[("C2", "Bob", "Retail")])
    write_landing_files(landing_dir / "2025-01-07", customers=None)
    reports = []

    def crash_once(report):
        reports.append(report)
        if len(reports) == 1:
            raise ConnectionError("power cut")

    start_job = partial(
        watch_drops, warehouse, str(landing_dir), None, RetryPolicy(0), crash_once
    )
    with pytest.raises(StreamingQueryException, match="power"):
        start_job().awaitTermination()
    version = warehouse.snapshot().version
    start_job().awaitTermination()
    start_job().awaitTermination()
    assert warehouse.snapshot().version == version
    (validation_result,) = (report.verdict for report in reports)
    assert validation_result.accepted == {batch_timestamp(5), batch_timestamp(6)}
    assert [rejection.loaded_at for rejection in validation_result.refusals] == [
        batch_timestamp(7)
    ]
    assert to_multiset(warehouse.read(FACT_SALES), "_loaded_at") == to_multiset(
        [(batch_timestamp(5),), (batch_timestamp(6),)]
    )

    write_landing_files(landing_dir / "2025-01-07", orders=None)
    start_job().awaitTermination()
    assert to_multiset(warehouse.read(FACT_SALES), "_loaded_at") == to_multiset(
        (batch_timestamp(n),) for n in (5, 6, 7)
    )


def test_missing_checkpoint_fails_instead_of_skipping_batches(spark, store, tmp_path):
    with store.transaction() as txn:
        txn.marks["streams.weekly_revenue"] = 3
    orders_df = make_staged_orders(spark, {})
    inbox_path = str(tmp_path / "inbox")
    orders_df.write.parquet(inbox_path)
    with pytest.raises(StreamingQueryException, match="behind its tables"):
        orders.start_weekly_revenue(
            read_inbox(spark, inbox_path, orders_df.schema), store
        ).awaitTermination()


@pytest.mark.parametrize("files", [1, 3])
def test_replay_processes_each_row_exactly_once_across_restart(
    spark, store, tmp_path, files
):
    extract = Extract(spark, str(tmp_path / "extract"))
    orders_df = make_staged_orders(spark, *({"quantity": n} for n in range(30)))
    orders_df.repartition(files).write.parquet(extract.path(STAGING_ORDERS))
    batches = []

    def start_job(stream):
        return sink.start_query(
            stream,
            store,
            "replay",
            lambda batch_df, _: batches.append(to_multiset(batch_df)),
        )

    replay_with_restart(extract, STAGING_ORDERS, start_job)
    first_batch, second_batch = batches
    assert (
        first_batch
        and second_batch
        and first_batch + second_batch == to_multiset(orders_df)
    )


def test_single_row_micro_batch_rewrites_one_bucket_per_table(spark, store, feed):
    start_job = partial(start_customer_upsert, store=store)
    feed(
        start_job,
        make_staged_customers(
            spark, *((f"C{n}", "old", "", batch_timestamp(1)) for n in range(100))
        ),
    )
    snapshot_before = store.snapshot()
    feed(start_job, make_staged_customers(spark, ("C7", "new", "", batch_timestamp(2))))
    for table in (DIM_CUSTOMER, LATEST_CUSTOMER_RECORDS):
        assert store.snapshot().read_unshared(table, snapshot_before).count() < 30
        assert to_multiset(store.read(table), "customer_name") == to_multiset(
            [("old",)] * 99 + [("new",)]
        )
