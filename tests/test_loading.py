"""Tests for loading staged batches into dimension and fact tables."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallystar.functions.dates import in_batches
from tallystar.jobs import loading, rejects
from tallystar.jobs.loading import QualityGate
from tallystar.jobs.screening import BatchRejection, validate_staging_tables
from tallystar.plans import quality
from tallystar.plans.constraints import check_constraints
from tallystar.plans.facts import drop_reload_duplicates
from tallystar.plans.marts import MONTHLY_SALES
from tallystar.plans.star import StarSchema, customer, product
from tallystar.queries.facts import load_fact_sales
from tallystar.queries.scratch import copy_to_scratch_store
from tallystar.schemas import (
    CUSTOMER,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_GEOGRAPHY,
    FACT_SALES,
    STAGING_CUSTOMERS,
    STAGING_ORDERS,
    STAR_TABLES,
)
from tallystar.sources.extract import Extract
from tests.support import (
    PAST_TIMESTAMP,
    to_multiset,
    batch_timestamp,
    facts,
    make_staged_customers,
    make_staged_orders,
    make_stored_customers,
)


@pytest.fixture
def with_customers(spark, store):
    existing_customers = [
        (7, "C1", "Ann", "Retail", True),
        (9, "C2", "Bob", "Retail", False),
    ]
    with store.transaction() as txn:
        txn.replace(DIM_CUSTOMER, make_stored_customers(spark, *existing_customers))
    return store


def run_in_transaction(store, load_fn, *args):
    with store.transaction() as txn:
        return load_fn(txn, *args)


def merge(store, *order_lines, gate=QualityGate.OFF):
    orders = make_staged_orders(store.spark, *order_lines)
    customers = make_staged_customers(
        store.spark, ("C1", "Ann", "Retail", batch_timestamp(1))
    )
    return loading.catch_up(store, orders, customers, gate)


def test_bulk_load_matches_sequential_batch_loads(spark, awkward):
    extract = Extract(spark, awkward)
    orders = extract.read(STAGING_ORDERS)
    customers = extract.read(STAGING_CUSTOMERS)
    bulk_store, sequential_store = (
        copy_to_scratch_store(extract, *STAR_TABLES) for _ in range(2)
    )
    validation = run_in_transaction(
        bulk_store, loading.merge_batches, orders, customers
    ).verdict
    for batch in sorted(validation.batches):
        batch_filter = in_batches([batch])
        run_in_transaction(
            sequential_store,
            loading.merge_batches,
            orders.filter(batch_filter),
            customers.filter(batch_filter),
        )
    assert len(validation.refusals) == 3
    for table in STAR_TABLES:
        actual, expected = (
            store.read(table).drop("sale_key")
            for store in (bulk_store, sequential_store)
        )
        assert to_multiset(actual) == to_multiset(expected)


def test_upsert_overwrites_with_nulls_and_preserves_unmatched_rows(
    spark, with_customers
):
    staged = make_staged_customers(
        spark,
        ("C2", None, "", batch_timestamp(1)),
        ("C3", "Cy", "Trade", batch_timestamp(1)),
    )
    for _ in range(2):
        run_in_transaction(with_customers, loading.load_entity, staged, CUSTOMER)
        assert to_multiset(with_customers.read(DIM_CUSTOMER)) == to_multiset(
            [
                (7, "C1", "Ann", "Retail", PAST_TIMESTAMP, None, True),
                (9, "C2", None, "", PAST_TIMESTAMP, None, False),
                (10, "C3", "Cy", "Trade", batch_timestamp(1), None, True),
            ]
        )


def test_null_or_conflicting_id_rejects_entire_batch(spark, store):
    staged = make_staged_customers(
        spark,
        *[
            ("C1", "Ann", None, batch_timestamp(1)),
            ("C1", "Ann", "", batch_timestamp(1)),
            ("C2", "Bob", "", batch_timestamp(1)),
        ],
        *[
            (None, "Cy", None, batch_timestamp(2)),
            ("C4", "Di", None, batch_timestamp(3)),
            ("C4", "Di", None, batch_timestamp(3)),
        ],
    )
    validation = run_in_transaction(store, loading.load_entity, staged, CUSTOMER)
    reason = "1 customer ids are null or conflicting"
    assert validation.refusals == (
        BatchRejection(batch_timestamp(1), reason),
        BatchRejection(batch_timestamp(2), reason),
    )
    assert to_multiset(store.read(DIM_CUSTOMER), "customer_id") == to_multiset(
        [("C4",)]
    )


def test_scd2_load_tracks_every_change_and_is_idempotent(spark, with_customers):
    staged = make_staged_customers(
        spark,
        *[
            ("C1", "Ann", "Retail", batch_timestamp(1)),
            ("C1", "Ann", None, batch_timestamp(2)),
        ],
        *[
            ("C1", "Ann", "Retail", batch_timestamp(3)),
            ("C2", "Bob", "Retail", batch_timestamp(4)),
        ],
        *[
            ("C1", "Ann", "this", batch_timestamp(4)),
            ("C1", "Ann", "that", batch_timestamp(4)),
        ],
    )
    for _ in range(2):
        conflicts = run_in_transaction(
            with_customers, loading.load_history, staged, CUSTOMER
        )
        assert to_multiset(conflicts, "business_id", "_loaded_at") == to_multiset(
            [("C1", batch_timestamp(4))]
        )
        assert to_multiset(
            with_customers.read(DIM_CUSTOMER).drop("customer_name")
        ) == to_multiset(
            [
                (7, "C1", "Retail", PAST_TIMESTAMP, batch_timestamp(2), False),
                (10, "C1", None, batch_timestamp(2), batch_timestamp(3), False),
                (11, "C1", "Retail", batch_timestamp(3), None, True),
                (9, "C2", "Retail", PAST_TIMESTAMP, None, False),
                (12, "C2", "Retail", batch_timestamp(4), None, True),
            ]
        )


def test_date_dimension_spans_first_order_to_last_shipment_per_batch(spark, store):
    orders = make_staged_orders(
        spark,
        {"order_date": "2023-01-01", "ship_date": None},
        {"order_date": "2023-1-9", "ship_date": "2023-01-07"},
        {
            "order_date": "2024-05-09",
            "ship_date": "2024-05-01",
            "_loaded_at": batch_timestamp(6),
        },
        {"ship_date": None, "_loaded_at": batch_timestamp(7)},
    )
    run_in_transaction(store, loading.load_calendar, orders)
    assert to_multiset(store.read(DIM_DATE), "full_date") == to_multiset(
        (date(2023, 1, n),) for n in range(1, 8)
    )


def test_geography_keeps_first_region_and_reinserts_incomplete_locations(spark, store):
    regions = ({"region": region} for region in ("South", None, "East"))
    first_batch = make_staged_orders(spark, *regions, {"city": None})
    run_in_transaction(store, loading.load_geography, first_batch)
    run_in_transaction(
        store,
        loading.load_geography,
        make_staged_orders(spark, {"region": "Alps"}, {"city": None}),
    )
    actual = to_multiset(store.read(DIM_GEOGRAPHY), "geo_key", "city", "region")
    assert actual == to_multiset(
        [(1, None, "North"), (2, "Ayton", "East"), (3, None, "North")]
    )


def test_reload_overwrites_on_same_day_and_duplicates_on_later_day(store):
    def get_monthly_metrics():
        mart = MONTHLY_SALES.over(StarSchema(store.snapshot()))
        return tuple(
            mart.select("orders_count", "total_revenue", "profit_margin_pct").first()
        )

    merge(store, {})
    merge(store, {"_loaded_at": batch_timestamp(5, hour=9)})
    assert get_monthly_metrics() == (1, Decimal(10), Decimal(20))
    merge(store, {"_loaded_at": batch_timestamp(6)})
    assert get_monthly_metrics() == (1, Decimal(20), Decimal(20))


def test_batch_without_matches_still_clears_its_partition(store):
    # The first batch contains only the customer record.
    assert merge(store, {}).failed_checks == ["2025-01-01 not_empty: 0 rows, 0 new"]
    report = merge(store, {"customer_id": "unknown"})
    assert report.failed_checks == ["2025-01-05 not_empty: 0 rows, 0 new"]


def test_foreign_key_gate_rejects_only_batches_with_orphans(store):
    orphan = {"ship_date": "2024-12-31"}
    batches = [
        (batch_timestamp(5), [{"sales": Decimal(-1)}]),
        (batch_timestamp(5, hour=9), [{}, orphan]),
        (batch_timestamp(6), [{}, orphan]),
        (batch_timestamp(7), [{"order_date": "2024-12-30"}, orphan]),
    ]
    order_lines = [
        line | {"_loaded_at": loaded_at}
        for loaded_at, batch_lines in batches
        for line in batch_lines
    ]
    report = merge(store, *order_lines, gate=QualityGate.FOREIGN_KEYS)
    assert [rejection.loaded_at for rejection in report.verdict.refusals] == [
        batch_timestamp(5, 9),
        batch_timestamp(6),
    ]
    assert to_multiset(store.read(FACT_SALES), "_loaded_at") == to_multiset(
        [(batch_timestamp(5),), *[(batch_timestamp(7),)] * 2]
    )
    assert report.fact_rows == 3


def test_unparseable_date_rejects_fact_batch_only_on_matched_line(spark, store):
    merge(store, {})
    orders = make_staged_orders(
        spark,
        {"_loaded_at": batch_timestamp(6)},
        {
            "_loaded_at": batch_timestamp(6),
            "order_date": "soon",
            "customer_id": "unknown",
        },
        {"_loaded_at": batch_timestamp(7), "ship_date": "soon"},
    )
    assert run_in_transaction(store, loading.load_facts, orders).accepted == {
        batch_timestamp(6)
    }
    assert to_multiset(store.read(FACT_SALES), "_loaded_at") == to_multiset(
        [(batch_timestamp(5),), (batch_timestamp(6),)]
    )


def test_new_customer_does_not_reuse_orphaned_foreign_key(spark, store):
    with store.transaction() as txn:
        txn.replace(
            FACT_SALES, facts(spark, {"customer_key": 1, "_loaded_at": PAST_TIMESTAMP})
        )
    merge(store, {})
    assert to_multiset(store.read(DIM_CUSTOMER), "customer_key") == to_multiset([(2,)])


def test_retained_facts_keep_surrogate_keys_and_new_facts_get_higher_keys(
    spark, awkward
):
    existing_by_key = {
        row.sale_key: row[:-1]
        for row in StarSchema.open(spark, awkward).facts.collect()
    }
    high_watermark = max(row[-1] for row in existing_by_key.values())
    loaded = load_fact_sales(spark, awkward).collect()
    assert len({row.sale_key for row in loaded}) == len(loaded)
    for row in loaded:
        if row._loaded_at > high_watermark:
            assert row.sale_key > max(existing_by_key)
        else:
            assert tuple(row) == existing_by_key[row.sale_key]


def test_reload_deduplication_keeps_all_orders_and_is_idempotent(spark, awkward):
    original = StarSchema.open(spark, awkward).facts
    deduplicated = drop_reload_duplicates(original)
    assert deduplicated.count() < original.count()
    assert (
        to_multiset(deduplicated, "order_id").keys()
        == to_multiset(original, "order_id").keys()
    )
    assert to_multiset(drop_reload_duplicates(deduplicated)) == to_multiset(
        deduplicated
    )


def test_pending_line_is_released_once_for_late_arriving_customer(
    spark, with_customers
):
    store = with_customers
    customer_ids = ("C2", "late", "never", None)
    orders = make_staged_orders(
        spark, *({"customer_id": customer_id} for customer_id in customer_ids)
    )
    no_customers = make_staged_customers(spark)
    late_customer = make_staged_customers(spark, ("late", "Lu", "", batch_timestamp(9)))
    run_in_transaction(
        store, rejects.hold_and_release, orders, no_customers, store.read(DIM_CUSTOMER)
    )
    assert to_multiset(
        store.read(rejects.PENDING_ORDERS), "customer_id"
    ) == to_multiset([("late",), ("never",)])
    for _ in range(2):
        run_in_transaction(
            store,
            rejects.hold_and_release,
            orders,
            late_customer,
            store.read(DIM_CUSTOMER),
        )
    released = store.read(rejects.RELEASED_ORDERS)
    assert to_multiset(released, "customer_id", "held_at") == to_multiset(
        [("late", batch_timestamp(5))]
    )
    assert to_multiset(
        store.read(rejects.PENDING_ORDERS), "customer_id"
    ) == to_multiset([("never",)])

    loading.catch_up(store, released, late_customer)
    assert to_multiset(store.read(FACT_SALES), "_loaded_at") == to_multiset(
        [(batch_timestamp(9),)]
    )


def test_facts_reference_scd2_versions_effective_at_load_time(spark, store):
    run_in_transaction(store, loading.keep_history)
    customers = make_staged_customers(
        spark,
        ("C1", "Ann", "Retail", batch_timestamp(2)),
        ("C1", "Ann", "Trade", batch_timestamp(4)),
    )
    order_lines = [
        {"_loaded_at": batch_timestamp(day), "category": f"{day // 3}"}
        for day in (1, 2, 3, 4)
    ]
    for _ in range(2):
        loading.catch_up(store, make_staged_orders(spark, *order_lines), customers)
        joined = StarSchema(store.snapshot()).lines(
            customer("segment"), product("category")
        )
        assert to_multiset(joined, "_loaded_at", "segment", "category") == to_multiset(
            [
                (batch_timestamp(2), "Retail", "0"),
                (batch_timestamp(3), "Retail", "1"),
                (batch_timestamp(4), "Trade", "1"),
            ]
        )
    quality.enforce_checks(check_constraints(StarSchema(store.snapshot())))


def test_regular_load_preserves_scd2_history(spark, with_customers):
    first_batch, second_batch = (
        make_staged_customers(spark, ("C1", "Ann", f"{n}", batch_timestamp(n)))
        for n in (1, 2)
    )
    run_in_transaction(with_customers, loading.load_history, first_batch, CUSTOMER)
    run_in_transaction(with_customers, loading.load_entity, second_batch, CUSTOMER)
    versions = with_customers.read(DIM_CUSTOMER).filter("customer_id = 'C1'")
    expected = [("Retail", False), ("1", False), ("2", True)]
    assert to_multiset(versions, "segment", "is_current") == to_multiset(expected)


def test_corrected_batch_rerun_updates_its_scd2_version_in_place(spark, with_customers):
    for segment in ("Tarde", "Trade"):
        staged = make_staged_customers(
            spark, ("C1", "Ann", segment, batch_timestamp(1))
        )
        run_in_transaction(with_customers, loading.load_history, staged, CUSTOMER)
    versions = with_customers.read(DIM_CUSTOMER).filter("customer_id = 'C1'")
    expected = [(7, "Retail", False), (10, "Trade", True)]
    assert to_multiset(
        versions, "customer_key", "segment", "is_current"
    ) == to_multiset(expected)


def test_loading_all_dimensions_scans_order_lines_twice(spark, store):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row():
        rows_read.add(1)
        return True

    orders = make_staged_orders(spark, {}, {}, {"city": "Deeford"}).coalesce(1)
    customers = make_staged_customers(
        spark, ("C1", "Ann", "Retail", batch_timestamp(5))
    )
    validated_batches, _ = validate_staging_tables(
        orders.filter(count_row.asNondeterministic()()), customers
    )
    run_in_transaction(store, loading.load_dimensions, validated_batches)
    assert rows_read.value == 2 * 3


def test_dimension_load_distinguishes_null_dates_from_null_locations(spark, store):
    null_location = dict.fromkeys(("city", "state", "country", "region"))
    null_dates = {
        "order_date": None,
        "ship_date": None,
        "_loaded_at": batch_timestamp(6),
    }
    # Synthetic row with a deliberately malformed date.
    invalid_date = {
        "order_date": "soon",
        "city": "Deeford",
        "_loaded_at": batch_timestamp(7),
    }
    orders = make_staged_orders(
        spark, null_location, null_location, null_dates, invalid_date, invalid_date
    )
    validated_batches, validation = validate_staging_tables(
        orders, make_staged_customers(spark)
    )
    assert validation.refusals == (
        BatchRejection(batch_timestamp(7), "2 order lines have unreadable dates"),
    )
    expected_date_ranges = [
        (date(2025, 1, 5), date(2025, 1, 1), date(2025, 1, 3)),
        (date(2025, 1, 6), None, None),
    ]
    assert to_multiset(
        run_in_transaction(store, loading.load_dimensions, validated_batches).spans
    ) == to_multiset(expected_date_ranges)
    expected_locations = [(1, None, None), (2, "Ayton", "North")]
    assert to_multiset(
        store.read(DIM_GEOGRAPHY), "geo_key", "city", "region"
    ) == to_multiset(expected_locations)


def test_customer_only_batch_adds_no_date_or_geography_rows(spark, store):
    customers = make_staged_customers(
        spark, ("C1", "Ann", "Retail", batch_timestamp(5))
    )
    assert run_in_transaction(
        store, loading.merge_batches, make_staged_orders(spark), customers
    ).ok
    assert [store.read(t).count() for t in (DIM_CUSTOMER, DIM_DATE, DIM_GEOGRAPHY)] == [
        1,
        0,
        0,
    ]
