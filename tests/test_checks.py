"""Tests for star schema constraints and source data quality checks, using invalid rows."""

from decimal import Decimal

from tallystar.jobs.loading import merge_batches
from tallystar.plans.constraints import check_constraints
from tallystar.plans.source_faults import find_near_miss_keys, classify_resent_orders
from tallystar.plans.star import StarSchema
from tallystar.schemas import DIM_CUSTOMER, DIM_GEOGRAPHY, FACT_SALES
from tests.support import (
    DEFAULT_ORDER,
    to_multiset,
    batch_timestamp,
    facts,
    make_table_df,
    make_staged_customers,
    make_staged_orders,
    make_stored_customers,
)


def test_counts_violations_per_constraint(spark, store):
    customers_df = make_stored_customers(
        spark,
        *[
            (1, "twice", "", "", True),
            (2, "twice", "", "", True),
            (3, None, "", "x" * 51, True),
        ],
        *[(4, "versioned", "", "", False), (5, "versioned", "", "", True)],
    )
    geography_rows = [
        DEFAULT_ORDER | {"geo_key": n, "city": city}
        for n, city in enumerate([None, None, "", ""])
    ]
    tables = {
        DIM_CUSTOMER: customers_df,
        DIM_GEOGRAPHY: make_table_df(spark, DIM_GEOGRAPHY, geography_rows),
        FACT_SALES: facts(spark, *[{"sale_key": 1}] * 3, *[{"sale_key": None}] * 2),
    }
    failed_df = (
        check_constraints(StarSchema(store, tables)).filter("NOT passed").drop("passed")
    )
    assert to_multiset(failed_df) == to_multiset(
        [
            ("dim_customer", "business_key", 2),
            ("dim_customer", "not_null", 1),
            ("dim_customer", "text_length", 1),
            ("dim_geography", "business_key", 2),
            ("fact_sales", "not_null", 2),
            ("fact_sales", "primary_key", 3),
        ]
    )


def test_resent_order_is_compared_with_previous_delivery_ignoring_line_order(spark):
    other_line = {"product_id": "P2"}
    deliveries = {
        1: [{}, other_line],
        2: [other_line, {}],
        3: [other_line, {}, {}],
        4: [{"customer_id": None}],
    }
    lines = [
        line | {"_loaded_at": batch_timestamp(day)}
        for day, batch_lines in deliveries.items()
        for line in batch_lines
    ]
    report_df = classify_resent_orders(
        make_staged_orders(spark, *lines, {"order_id": None})
    )
    assert to_multiset(
        report_df, "_loaded_at", "delivery", "superseded_sales"
    ) == to_multiset(
        [
            (batch_timestamp(1), "new", Decimal(0)),
            (batch_timestamp(2), "repeated", Decimal(20)),
            (batch_timestamp(3), "corrected", Decimal(20)),
            (batch_timestamp(4), "new", Decimal(0)),
        ]
    )


def test_superseded_sales_include_only_double_counted_revenue(spark, store):
    sales = {
        batch_timestamp(1): 7,
        batch_timestamp(1, hour=9): 10,
        batch_timestamp(2): 20,
        batch_timestamp(2, hour=9): 40,
        batch_timestamp(3): 80,
    }
    lines = (
        {"_loaded_at": loaded_at, "sales": Decimal(amount)}
        for loaded_at, amount in sales.items()
    )
    orders_df = make_staged_orders(spark, *lines)
    superseded_sales = dict(
        classify_resent_orders(orders_df)
        .select("_loaded_at", "superseded_sales")
        .collect()
    )
    assert [superseded_sales[loaded_at] for loaded_at in sales] == [0, 0, 0, 10, 40]
    with store.transaction() as txn:
        merge_batches(
            txn,
            orders_df,
            make_staged_customers(spark, ("C1", "Ann", "", batch_timestamp(1))),
        )
    stored_sales = sum(row.sales for row in store.read(FACT_SALES).collect())
    assert sum(superseded_sales.values()) == stored_sales - sales[batch_timestamp(3)]


def test_rejected_batch_does_not_supersede_order_or_overwrite_partition(spark, store):
    sales = {
        batch_timestamp(1): 7,
        batch_timestamp(1, hour=9): 10,
        batch_timestamp(2): 20,
        batch_timestamp(3): 80,
    }
    invalid_values = {
        batch_timestamp(1, hour=9): {"product_id": None},
        batch_timestamp(2): {"ship_date": "2025-02-30"},
    }
    lines = (
        {"_loaded_at": loaded_at, "sales": Decimal(sales[loaded_at])}
        | invalid_values.get(loaded_at, {})
        for loaded_at in sales
    )
    orders_df = make_staged_orders(spark, *lines)
    with store.transaction() as txn:
        load_result = merge_batches(
            txn,
            orders_df,
            make_staged_customers(spark, ("C1", "Ann", "", batch_timestamp(1))),
        )
    report_df = classify_resent_orders(orders_df, load_result.verdict.accepted)
    superseded_sales = dict(
        report_df.select("_loaded_at", "superseded_sales").collect()
    )
    assert [superseded_sales[loaded_at] for loaded_at in sales] == [0, 0, 0, 7]
    assert (
        sum(row.sales for row in store.read(FACT_SALES).collect())
        == 7 + sales[batch_timestamp(3)]
    )


def test_near_miss_reports_matching_dimension_business_key(spark, store):
    customers_df = make_stored_customers(
        spark, (1, "C1", "", "", True), (2, "C1 ", "", "", True)
    )
    customer_ids = ("C1", " c1", " c1", "C2", None)
    orders_df = make_staged_orders(
        spark, *({"customer_id": customer_id} for customer_id in customer_ids)
    )
    near_misses_df = find_near_miss_keys(
        orders_df, StarSchema(store, {DIM_CUSTOMER: customers_df})
    )
    assert to_multiset(near_misses_df) == to_multiset(
        [("customer", " c1", "C1", 2, 2, Decimal(20))]
    )
