"""Tests for physical plan properties and result ordering that matter at scale."""

import re

import pytest

from tallystar.jobs import publishing, upsert
from tallystar.models.recommendations import get_purchases
from tallystar.operators.lookup import Dimension, lookup
from tallystar.operators.merge import find_new_rows
from tallystar.plans import facts as fact_plans
from tallystar.plans.marts import MONTHLY_SALES, Mart
from tallystar.plans.star import StarSchema
from tallystar.queries import daily, ingest, marts, quality, reports
from tallystar.schemas import DIM_CUSTOMER, DIM_PRODUCT, FACT_SALES, Table
from tallystar.session import checkpoint, materialize
from tests.support import (
    to_multiset,
    batch_timestamp,
    facts,
    make_table_df,
    make_stored_customers,
)


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def sample(data_root):
    return f"{data_root}/sf0.001"


def test_monthly_mart_shuffles_twice_and_prunes_columns(spark, sample, capsys):
    plan = get_query_plan(marts.monthly_sales(spark, sample), capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 2
    assert "partial_sum" in plan
    assert not any(
        name in plan for name in ("customer_key", "ship_mode", "product_name")
    )


def test_is_current_filter_is_pushed_down_to_dimension_scan(spark, sample, capsys):
    assert "EqualTo(is_current,true)" in get_query_plan(
        marts.customer_ltv(spark, sample), capsys
    )


def test_load_date_filter_prunes_partitions(spark, store, capsys):
    with store.transaction() as txn:
        txn.replace(FACT_SALES, facts(spark, {}))
    plan = get_query_plan(
        store.read(FACT_SALES).filter("load_date = '2025-01-05'"), capsys
    )
    assert re.search(r"PartitionFilters: .*load_date#\d+ = 2025-01-05", plan)


@pytest.mark.parametrize("query", [quality.dq_report, quality.fk_violations])
def test_quality_checks_scan_fact_table_once(spark, sample, capsys, query):
    assert get_query_plan(query(spark, sample), capsys).count("fact_sales.parquet") == 1


@pytest.mark.parametrize(
    "query",
    [
        ingest.validate_drops,
        reports.daily_sales_trend,
        reports.open_order_backlog,
        reports.product_abc,
        reports.revenue_by_segment_as_of,
    ],
)
def test_plan_has_no_nested_loop_joins_or_python_udfs(
    spark, sample, as_if_large, capsys, query
):
    plan = get_query_plan(query(spark, sample), capsys)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)


@pytest.mark.parametrize(
    "query",
    [
        reports.monthly_revenue_by_region,
        reports.best_selling_categories,
        reports.top_customers,
    ],
)
def test_ranked_reports_are_sorted_by_rank(spark, awkward, as_if_large, query):
    ranks = [row.sort_rank for row in query(spark, awkward).collect()]
    assert ranks == sorted(ranks) and ranks[0] == 1


def test_small_batch_prefilters_large_table_with_broadcast_semi_join(spark, capsys):
    new_rows = find_new_rows(spark.range(-2, 2), spark.range(5_000_000), ["id"])
    assert "BroadcastHashJoin LeftSemi" in get_query_plan(new_rows, capsys)
    assert to_multiset(new_rows) == to_multiset([(-2,), (-1,)])


def test_upsert_uses_at_most_one_hash_aggregate_per_stage(
    spark, store, capsys, monkeypatch
):
    stages = []

    def checkpoint_spy(df):
        df.explain()
        stages.extend(re.split("Exchange|Range", capsys.readouterr().out))
        return checkpoint(df)

    monkeypatch.setattr(upsert, "checkpoint", checkpoint_spy)
    table = Table(
        "test", "sold", {"item": "bigint", "day": "bigint", "count": "bigint"}
    )
    order_lines = spark.range(100).selectExpr("id % 20 AS item", "id % 3 AS day")
    totals = order_lines.groupBy("item", "day").count()
    with store.transaction() as txn:
        assert upsert.upsert(txn, table, totals, ["item"], sequence_by="day") == 60
    assert max(stage.count("HashAggregate") for stage in stages) == 1


def test_filters_are_pushed_down_through_salted_joins(
    spark, sample, as_if_large, capsys
):
    star = StarSchema.open(spark, sample)
    plan = get_query_plan(get_purchases(star), capsys)
    assert "_salt" in plan and "GreaterThan(quantity,0)" in plan
    assert "EqualTo(year,2023)" in get_query_plan(
        MONTHLY_SALES.over(star).filter("year = 2023"), capsys
    )


def test_long_strings_are_not_broadcast_despite_small_compressed_size(spark, capsys):
    names = materialize(
        spark.range(30_000).selectExpr("id", "repeat('x', 4000) AS product_name")
    )
    df = spark.range(5_000_000, numPartitions=4)
    assert "Broadcast" not in get_query_plan(
        lookup(df, Dimension(names, ["id"])), capsys
    )
    assert "Broadcast" in get_query_plan(
        lookup(df, Dimension(names.select("id"), ["id"])), capsys
    )


def test_refresh_aggregates_only_facts_of_affected_customers(
    spark, sample, store, as_if_large, monkeypatch
):
    star = StarSchema.open(spark, sample)
    aggregated_keys = []
    original_over = Mart.over

    def over_spy(mart, filtered_star):
        aggregated_keys.extend(to_multiset(filtered_star.facts, "customer_key"))
        return original_over(mart, filtered_star)

    monkeypatch.setattr(Mart, "over", over_spy)
    changed_facts = materialize(star.facts.limit(5))
    with store.transaction() as txn:
        publishing.refresh_customers(txn, star, changed_facts)
    assert (
        aggregated_keys
        and set(aggregated_keys) <= to_multiset(changed_facts, "customer_key").keys()
    )


def test_duplicate_detection_compares_only_reloaded_orders(spark, as_if_large):
    other_orders = ({"order_id": f"other {n}"} for n in range(20))
    df = materialize(
        facts(spark, {}, {"_loaded_at": batch_timestamp(6)}, *other_orders)
    )
    duplicates = fact_plans.find_reload_duplicates(df)
    assert to_multiset(duplicates, "sale_key") == to_multiset([(2,)])
    candidates = spark.read.parquet(*duplicates.inputFiles())
    assert to_multiset(candidates, "_line.order_id").keys() == {("O1",)}


def test_daily_sales_are_aggregated_before_customer_join(
    spark, store, as_if_large, capsys
):
    unmatched = [
        {key: value} for key in ("customer_key", "product_key") for value in (None, 9)
    ]
    order_lines = [
        {},
        {},
        {"order_id": None, "product_key": 2, "sales": None},
        {"_loaded_at": batch_timestamp(6)},
    ]
    products = [{"product_key": n, "product_id": f"P{n}"} for n in (1, 2)]
    tables = {
        FACT_SALES: facts(spark, *order_lines, *unmatched),
        DIM_CUSTOMER: make_stored_customers(
            spark, (1, "C1", "", None, True), (2, "C2", "", "", True)
        ),
        DIM_PRODUCT: make_table_df(spark, DIM_PRODUCT, products),
    }
    report = daily._aggregate_sales_by_day_and_customer(StarSchema(store, tables))
    plan = get_query_plan(report, capsys)
    assert plan.index("Join") < plan.index("Aggregate")
    totals_by_day = {5: (3, 1, 2, 20), 6: (1, 1, 1, 10)}
    expected = [
        (batch_timestamp(day).date(), "C1", None, *totals)
        for day, totals in totals_by_day.items()
    ]
    assert to_multiset(report.drop("customer_since")) == to_multiset(expected)
