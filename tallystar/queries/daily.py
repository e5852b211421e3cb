"""Queries that load archived file drops into a warehouse using each supported ingestion mode."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.amounts import total
from tallystar.functions.dates import date_from_key
from tallystar.jobs.checking import CHECK_HISTORY
from tallystar.jobs.daily import DailyLoad, RetryPolicy, load_drops, run_daily_load
from tallystar.jobs.quarantine import OUTCOMES, load_with_quarantine
from tallystar.plans.drop_checks import count_drop_errors
from tallystar.plans.facts import MEASURES
from tallystar.plans.marts import MONTHLY_SALES
from tallystar.plans.star import StarSchema, customer, place, product
from tallystar.queries.scratch import (
    create_scratch_store,
    create_scratch_warehouse,
    restored_drops,
)
from tallystar.schemas import CUSTOMER, PLACE_COLUMNS, PRODUCT, STAR_TABLES
from tallystar.session import run_concurrently, new_scratch_path
from tallystar.sources.archive import Archive
from tallystar.sources.drops import Drop
from tallystar.sources.extract import Extract
from tallystar.sources.files import FileSystem
from tallystar.streaming.drops import watch_drops
from tallystar.warehouse import Warehouse, copy_tables

# These queries run interactively, so retry failed steps without a delay.
RETRY_POLICY = RetryPolicy(delay_seconds=0)


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for every drop and return the stored facts with their final attributes."""
    warehouse = _load_all_drops(create_scratch_warehouse(spark), data_dir)
    joins = (
        customer(CUSTOMER.id, *CUSTOMER.attributes),
        product(PRODUCT.id, *PRODUCT.attributes),
        place(*PLACE_COLUMNS, "region"),
    )
    return (
        StarSchema(warehouse.snapshot())
        .lines(*joins)
        .select(
            "load_date",
            "order_id",
            date_from_key("order_date_key").alias("order_date"),
            date_from_key("ship_date_key").alias("ship_date"),
            *(name for join in joins for name in join.columns),
            "ship_mode",
            *MEASURES,
        )
    )


def daily_load_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for every drop and return the monthly sales view."""
    return _load_all_drops(create_scratch_warehouse(spark), data_dir).view(
        MONTHLY_SALES.name
    )


def daily_check_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on a populated warehouse and return the full-table fact checks per drop."""
    warehouse = create_scratch_warehouse(spark)
    copy_tables(Extract(spark, data_dir), warehouse, STAR_TABLES)
    return _load_all_drops(warehouse, data_dir).read(CHECK_HISTORY)


def daily_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery: stop the last valid drop before its fact load, then resume and rerun it.

    Returns fact totals per load date and customer, which must match an uninterrupted run.
    """
    archive = Archive.open(Extract(spark, data_dir))
    valid_days, drops = run_concurrently(
        spark,
        [
            count_drop_errors(archive).filter("sound").select("drop_date").collect,
            partial(archive.restore, new_scratch_path(spark, "landing")),
        ],
    )
    last_valid_day = max((day for (day,) in valid_days), default=date.max)
    warehouse = create_scratch_warehouse(spark)
    load_drops(
        warehouse, [drop for drop in drops if drop.day < last_valid_day], RETRY_POLICY
    )
    for drop in drops:
        if drop.day == last_valid_day:
            _stop_resume_and_rerun(warehouse, drop)
    load_drops(
        warehouse, [drop for drop in drops if drop.day > last_valid_day], RETRY_POLICY
    )
    return _aggregate_sales_by_day_and_customer(StarSchema(warehouse.snapshot()))


def daily_load_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each drop's valid records, quarantine the rest and return record counts per outcome."""
    store = create_scratch_store(spark)
    load_with_quarantine(store, Archive.open(Extract(spark, data_dir)))
    return store.read(OUTCOMES)


def stream_ingest_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest drops as a stream, restarting midway, and return sales per load date and product."""
    warehouse = create_scratch_warehouse(spark)
    landing_dir = new_scratch_path(spark, "watched")
    drops = restored_drops(spark, data_dir)
    fs = FileSystem(spark, landing_dir)
    midpoint = len(drops) // 2
    for new_drops in filter(None, (drops[:midpoint], drops[midpoint:])):
        for drop in new_drops:
            fs.rename(drop.folder, f"{landing_dir}/{drop.day}")
        watch_drops(warehouse, landing_dir, retry=RETRY_POLICY).awaitTermination()
    return (
        StarSchema(warehouse.snapshot())
        .lines(product("product_id", "product_name", "category"))
        .groupBy("load_date", "product_id", "product_name", "category")
        .agg(
            F.count("*").alias("fact_rows"),
            F.sum("quantity").alias("units_sold"),
            total("sales").alias("total_revenue"),
        )
    )


def _load_all_drops(warehouse: Warehouse, data_dir: str) -> Warehouse:
    restore = partial(restored_drops, warehouse.spark, data_dir)
    drops, _ = run_concurrently(warehouse.spark, [restore, warehouse.define])
    load_drops(warehouse, drops, RETRY_POLICY)
    return warehouse


def _stop_resume_and_rerun(warehouse: Warehouse, drop: Drop) -> None:
    DailyLoad(warehouse, [drop], RETRY_POLICY).run(dimensions_only=True)
    # Both runs rely only on persisted state: the first resumes the load, the second reruns it.
    spark = warehouse.spark
    location = warehouse.location
    prefix = warehouse.prefix
    for _ in range(2):
        run_daily_load(
            spark, drop.folder, location, drop.loaded_at, prefix, RETRY_POLICY
        )


def _aggregate_sales_by_day_and_customer(star: StarSchema) -> DataFrame:
    """Aggregate sales per load date and customer, assuming one key per customer (SCD Type 1).

    Aggregating before the customer join leaves one row per day and key, which avoids join skew.
    """
    totals_df = (
        star.lines(product("product_id"))
        .groupBy("load_date", CUSTOMER.key)
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("order_id").alias("orders_count"),
            F.count_distinct("product_id").alias("product_count"),
            total("sales").alias("total_revenue"),
        )
    )
    customer_join = customer(
        "customer_id", "segment", "to_date(valid_from) AS customer_since"
    )
    return totals_df.join(star.dimension(customer_join).rows, CUSTOMER.key).select(
        "load_date", "customer_id", "segment", "customer_since", *totals_df.columns[2:]
    )
