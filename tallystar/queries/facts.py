"""Queries that load, repair and export facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.amounts import total
from tallystar.jobs import loading, rejects, repairs
from tallystar.jobs.flat_export import FLAT_SALES, export_flat
from tallystar.plans import facts
from tallystar.plans.star import StarSchema, customer, order_date, place, product
from tallystar.queries.scratch import create_scratch_store, copy_to_scratch_store
from tallystar.schemas import (
    DIM_CUSTOMER,
    FACT_SALES,
    LOADED_AT,
    PLACE_COLUMNS,
    STAGING_CUSTOMERS,
    STAGING_ORDERS,
    STAR_TABLES,
)
from tallystar.sources.extract import Extract

_ORDER_LINE_ID_COLUMNS = ("order_id", "customer_id", "product_id")


def load_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table after each staged batch has overwritten its load date partition."""
    extract = Extract(spark, data_dir)
    store = copy_to_scratch_store(extract, FACT_SALES)
    with store.transaction() as txn:
        loading.load_facts(txn, extract.read(STAGING_ORDERS), keys_from=extract)
    return store.read(FACT_SALES).drop("load_date")


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic, consecutive keys to staged lines, starting after the max stored key."""
    extract = Extract(spark, data_dir)
    (max_key,) = extract.read(FACT_SALES).agg(F.max("sale_key")).first()
    lines_df = extract.read(STAGING_ORDERS).select(LOADED_AT, "order_id", "product_id")
    return facts.assign_sale_keys(lines_df, max_key or 0)


def rejected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged lines that the fact load would reject, with flags for the failed lookups."""
    extract = Extract(spark, data_dir)
    store = create_scratch_store(spark)
    with store.transaction() as txn:
        rejects.store_rejects(txn, extract.read(STAGING_ORDERS), keys_from=extract)
    rejected_df = store.read(rejects.REJECTED_ORDERS)
    return rejected_df.select(
        LOADED_AT,
        *_ORDER_LINE_ID_COLUMNS,
        *PLACE_COLUMNS,
        "sales",
        *facts.UNMATCHED_FLAGS.values(),
    )


def replay_late_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines held for late-arriving customers, with their wait time in days."""
    extract = Extract(spark, data_dir)
    store = create_scratch_store(spark)
    with store.transaction() as txn:
        tables = (STAGING_ORDERS, STAGING_CUSTOMERS, DIM_CUSTOMER)
        rejects.hold_and_release(txn, *map(extract.read, tables))
    released_df = store.read(rejects.RELEASED_ORDERS).withColumnRenamed(
        LOADED_AT, "released_at"
    )
    pending_df = store.read(rejects.PENDING_ORDERS).withColumnRenamed(
        LOADED_AT, "held_at"
    )
    wait_days = F.datediff(F.to_date("released_at"), F.to_date("held_at")).alias(
        "wait_days"
    )
    held_df = released_df.unionByName(pending_df, allowMissingColumns=True)
    return held_df.select(
        *_ORDER_LINE_ID_COLUMNS, "sales", "held_at", "released_at", wait_days
    )


def delete_load_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the latest load date partition and summarize the remaining partitions."""
    extract = Extract(spark, data_dir)
    store = copy_to_scratch_store(extract, FACT_SALES)
    with store.transaction() as txn:
        txn.delete_partitions(
            FACT_SALES, [facts.get_latest_load_date(extract.read(FACT_SALES))]
        )
    return (
        store.read(FACT_SALES)
        .groupBy("load_date")
        .agg(
            F.count("*").alias("fact_rows"),
            total("sales").alias("total_revenue"),
            F.min("sale_key").alias("min_sale_key"),
            F.max("sale_key").alias("max_sale_key"),
        )
    )


def remove_reloaded_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fact table without rows that duplicate a fact from an earlier load."""
    store = create_scratch_store(spark)
    with store.transaction() as txn:
        txn.replace(
            FACT_SALES,
            facts.drop_reload_duplicates(StarSchema.open(spark, data_dir).facts),
        )
    return store.read(FACT_SALES).drop("load_date")


def replace_corrected_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each order's facts with its latest staged version and return the fact table."""
    extract = Extract(spark, data_dir)
    store = copy_to_scratch_store(extract, FACT_SALES)
    with store.transaction() as txn:
        repairs.replace_orders(txn, extract.read(STAGING_ORDERS), keys_from=extract)
    return store.read(FACT_SALES).drop("load_date")


def repair_orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair orphans with placeholders, then total all facts by year, segment, category and region."""
    store = copy_to_scratch_store(Extract(spark, data_dir), *STAR_TABLES)
    with store.transaction() as txn:
        repairs.repair_orphaned_facts(txn)
    joins = (
        order_date("year"),
        customer("segment"),
        product("category"),
        place("region"),
    )
    return (
        StarSchema(store.snapshot())
        .lines(*joins, how="left")
        .groupBy("year", "segment", "category", "region")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("customer_key").alias("customer_count"),
            F.count_distinct("product_key").alias("product_count"),
            F.count_distinct("geo_key").alias("place_count"),
            total("sales").alias("total_revenue"),
        )
    )


def export_flat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as a denormalized table partitioned by order month and read it back."""
    store = create_scratch_store(spark)
    export_flat(store, StarSchema.open(spark, data_dir))
    return store.read(FLAT_SALES)
