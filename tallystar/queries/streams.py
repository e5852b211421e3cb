"""Streaming queries that each replay a full table, with a stop and restart halfway through."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallystar.plans.marts import MONTHLY_SALES
from tallystar.plans.star import StarSchema
from tallystar.queries.scratch import create_scratch_store, copy_to_scratch_store
from tallystar.schemas import (
    CUSTOMER,
    DIM_CUSTOMER,
    FACT_SALES,
    LOADED_AT,
    STAGING_CUSTOMERS,
    STAGING_ORDERS,
)
from tallystar.sources.extract import Extract
from tallystar.streaming import customers, facts, orders
from tallystar.streaming.inbox import replay_with_restart


def stream_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staged order lines into the fact table and return the loaded facts."""
    extract = Extract(spark, data_dir)
    store = create_scratch_store(spark)
    start_query = partial(orders.start_fact_load, store=store, keys_from=extract)
    replay_with_restart(extract, STAGING_ORDERS, start_query)
    return store.read(FACT_SALES).drop("sale_key", "load_date")


def stream_order_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream of staged order lines and return the distinct rows."""
    store = create_scratch_store(spark)
    start_query = partial(orders.start_deduplication, store=store)
    replay_with_restart(Extract(spark, data_dir), STAGING_ORDERS, start_query)
    return store.read(orders.DISTINCT_LINES)


def stream_weekly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the order stream into weekly revenue by region, counting late rows separately."""
    store = create_scratch_store(spark)
    start_query = partial(orders.start_weekly_revenue, store=store)
    replay_with_restart(Extract(spark, data_dir), STAGING_ORDERS, start_query)
    return store.read(orders.WEEKLY_REVENUE)


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert an out-of-order stream of staged customers and return the resulting dimension."""
    extract = Extract(spark, data_dir)
    store = copy_to_scratch_store(extract, DIM_CUSTOMER)
    replay_with_restart(
        extract,
        STAGING_CUSTOMERS,
        partial(customers.start_customer_upsert, store=store),
    )
    latest_df = store.read(customers.LATEST_CUSTOMER_RECORDS).select(
        CUSTOMER.id, LOADED_AT
    )
    return (
        store.read(DIM_CUSTOMER)
        .join(
            latest_df.withColumnRenamed(LOADED_AT, "last_loaded_at"),
            CUSTOMER.id,
            "left",
        )
        .select(
            CUSTOMER.key,
            CUSTOMER.id,
            *CUSTOMER.attributes,
            "is_current",
            "last_loaded_at",
        )
    )


def stream_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all facts and return the materialized monthly sales mart."""
    extract = Extract(spark, data_dir)
    store = create_scratch_store(spark)
    start_query = partial(
        facts.start_monthly_sales, store=store, star=StarSchema(extract)
    )
    replay_with_restart(extract, FACT_SALES, start_query)
    return store.read(MONTHLY_SALES.table)


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all facts and return the data quality alerts raised."""
    extract = Extract(spark, data_dir)
    store = create_scratch_store(spark)
    start_query = partial(
        facts.start_quality_alerts, store=store, star=StarSchema(extract)
    )
    replay_with_restart(extract, FACT_SALES, start_query)
    return store.read(facts.ALERTS)
