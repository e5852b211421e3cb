"""Tests for quality gates, audits, materialized marts and exports."""

from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tallystar.errors import QualityError
from tallystar.jobs import publishing
from tallystar.jobs.flat_export import FLAT_SALES, export_flat
from tallystar.plans import quality, staging_checks
from tallystar.plans.marts import CUSTOMER_LTV, MONTHLY_SALES
from tallystar.plans.star import StarSchema
from tallystar.schemas import FACT_SALES
from tests.support import to_multiset, batch_timestamp, facts, make_staged_orders


@pytest.fixture
def star(spark, awkward):
    return StarSchema.open(spark, awkward)


def test_quality_gate_reports_all_failed_checks_in_one_error(spark, star):
    df = facts(
        spark,
        {"customer_key": None, "product_key": None},
        *[{"sales": Decimal(-1)}] * 2,
    )
    fk_results = quality.run_foreign_key_checks(star.with_table(FACT_SALES, df))
    with pytest.raises(QualityError) as exc_info:
        quality.enforce_checks(quality.run_fact_checks(df), fk_results)
    for fragment in (
        "null_keys, row_count=1",
        "negative_sales, row_count=2",
        "geo_key, null_rows=0",
    ):
        assert fragment in str(exc_info.value)
    assert "not_empty" not in str(exc_info.value)


def test_quality_gate_allows_negative_profit_and_unshipped_lines(spark):
    df = facts(spark, {"profit": Decimal(-5), "sales": None, "ship_date_key": None})
    quality.enforce_checks(quality.run_fact_checks(df))


def test_error_lists_missing_required_columns(spark):
    with pytest.raises(QualityError, match="order_date, sales$"):
        staging_checks.check_required_fields(
            make_staged_orders(spark, {}).drop("sales", "order_date")
        )


def test_invalid_load_is_quarantined_with_failed_checks_until_corrected(spark, store):
    invalid_row = {
        "_loaded_at": batch_timestamp(6),
        "sales": Decimal(-1),
        "product_key": None,
    }
    with store.transaction() as txn:
        candidates = facts(spark, {}, invalid_row, {"_loaded_at": batch_timestamp(6)})
        publishing.publish_checked_loads(txn, candidates)
    assert to_multiset(store.read(FACT_SALES), "load_date") == to_multiset(
        [(date(2025, 1, 5),)]
    )
    failed_checks = [
        row.failed_checks for row in store.read(publishing.HELD_FACTS).collect()
    ]
    assert failed_checks == [["null_keys", "negative_sales"]] * 2

    with store.transaction() as txn:
        publishing.publish_checked_loads(
            txn, facts(spark, {"_loaded_at": batch_timestamp(6)})
        )
    assert (
        store.read(FACT_SALES).count(),
        store.read(publishing.HELD_FACTS).count(),
    ) == (2, 0)


def test_monthly_refresh_rewrites_only_affected_partitions(store, star):
    delete_predicate = "order_date_key BETWEEN 20230301 AND 20230415"
    updated_star = star.with_table(
        FACT_SALES, star.facts.filter(f"NOT {delete_predicate}")
    )
    with store.transaction() as txn:
        publishing.store_marts(txn, star, (MONTHLY_SALES,))
    partitions_before = store.snapshot().partitions(MONTHLY_SALES.table)
    for _ in range(2):
        with store.transaction() as txn:
            publishing.refresh_months(
                txn, updated_star, star.facts.filter(delete_predicate)
            )
        assert to_multiset(store.read(MONTHLY_SALES.table)) == to_multiset(
            MONTHLY_SALES.over(updated_star)
        )
    partitions_after = store.snapshot().partitions(MONTHLY_SALES.table)
    rewritten = {
        month
        for month in partitions_before
        if partitions_before[month] != partitions_after.get(month)
    }
    assert rewritten == {"year=2023/month=3", "year=2023/month=4"}


def test_customer_refresh_removes_customers_without_facts_and_is_idempotent(
    store, star
):
    delete_predicate = "mod(customer_key, 4) = 1 OR quantity = 2"
    updated_star = star.with_table(
        FACT_SALES, star.facts.filter(f"({delete_predicate}) IS NOT TRUE")
    )
    with store.transaction() as txn:
        publishing.store_marts(txn, star, (CUSTOMER_LTV,))
    initial_customer_count = store.read(CUSTOMER_LTV.table).count()
    for _ in range(2):
        with store.transaction() as txn:
            publishing.refresh_customers(
                txn, updated_star, star.facts.filter(delete_predicate)
            )
        assert to_multiset(store.read(CUSTOMER_LTV.table)) == to_multiset(
            CUSTOMER_LTV.over(updated_star)
        )
    assert store.read(CUSTOMER_LTV.table).count() < initial_customer_count


def test_export_overwrites_previous_export_and_is_plain_parquet(spark, store, star):
    export_flat(store, star)
    filtered_star = star.with_table(FACT_SALES, star.facts.filter("quantity = 1"))
    export_dir = export_flat(store, filtered_star)
    expected = filtered_star.facts.count()
    assert (
        store.read(FLAT_SALES).count()
        == spark.read.parquet(export_dir).count()
        == expected
    )
    assert Path(export_dir.removeprefix("file:"), "year=2023", "month=6").is_dir()
