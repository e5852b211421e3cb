"""Data mart queries: on-demand computation, SQL access, materialization and refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.jobs import publishing
from tallystar.plans.facts import get_latest_load_date
from tallystar.plans.marts import (
    CUSTOMER_LTV,
    MONTHLY_SALES,
    PRODUCT_PERFORMANCE,
    query_marts,
)
from tallystar.plans.star import StarSchema
from tallystar.queries.scratch import create_scratch_store
from tallystar.schemas import FACT_SALES

MONTHLY_SALES_PREVIEW_SQL = """
    SELECT * FROM monthly_sales
    ORDER BY year, month, month_name, category NULLS LAST, region NULLS LAST
    LIMIT 10
"""


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units, revenue, profit, discount and margin by month, category and region."""
    return MONTHLY_SALES.over(StarSchema.open(spark, data_dir))


def customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders, units, revenue, profit and tenure for each current customer."""
    return CUSTOMER_LTV.over(StarSchema.open(spark, data_dir))


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units, revenue, profit, discount and margin for current products by name."""
    return PRODUCT_PERFORMANCE.over(StarSchema.open(spark, data_dir))


def monthly_sales_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the first ten rows of the monthly sales view with SQL."""
    return query_marts(StarSchema.open(spark, data_dir), MONTHLY_SALES_PREVIEW_SQL)


def publish_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the three marts and report each mart's totals and the revenue it excludes."""
    star = StarSchema.open(spark, data_dir)
    store = create_scratch_store(spark)
    with store.transaction() as txn:
        publishing.store_marts(txn, star)
    return publishing.reconcile_marts(store.snapshot(), star)


def refresh_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the monthly mart without the latest load, then apply that load incrementally."""
    star = StarSchema.open(spark, data_dir)
    previous_star, latest_load_df = _split_off_latest_load(star)
    store = create_scratch_store(spark)
    with store.transaction() as txn:
        publishing.store_marts(txn, previous_star, (MONTHLY_SALES,))
    with store.transaction() as txn:
        refreshed_keys_df = publishing.refresh_months(txn, star, latest_load_df)
    return _flag_refreshed(store.read(MONTHLY_SALES.table), refreshed_keys_df)


def refresh_customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the lifetime value mart, then refresh it with the latest load rolled back."""
    star = StarSchema.open(spark, data_dir)
    previous_star, latest_load_df = _split_off_latest_load(star)
    store = create_scratch_store(spark)
    with store.transaction() as txn:
        publishing.store_marts(txn, star, (CUSTOMER_LTV,))
    with store.transaction() as txn:
        refreshed_keys_df = publishing.refresh_customers(
            txn, previous_star, latest_load_df
        )
    return _flag_refreshed(store.read(CUSTOMER_LTV.table), refreshed_keys_df)


def _split_off_latest_load(star: StarSchema) -> tuple[StarSchema, DataFrame]:
    facts_df = star.facts
    is_latest = F.col("load_date") == F.lit(get_latest_load_date(facts_df))
    return star.with_table(FACT_SALES, facts_df.filter(~is_latest)), facts_df.filter(
        is_latest
    )


def _flag_refreshed(mart_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    flagged_df = mart_df.join(
        keys_df.withColumn("refreshed", F.lit(True)), keys_df.columns, "left"
    )
    return flagged_df.fillna({"refreshed": False})
