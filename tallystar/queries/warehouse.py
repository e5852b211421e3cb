"""Warehouse-level operations: initialization, merging and publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.amounts import row_hash, total
from tallystar.jobs import loading, publishing
from tallystar.jobs.change_feed import change_counts
from tallystar.jobs.upsert import upsert
from tallystar.operators.frames import union_all
from tallystar.plans.marts import MARTS
from tallystar.plans.star import StarSchema, customer, product
from tallystar.queries.scratch import (
    create_scratch_store,
    create_scratch_warehouse,
    copy_to_scratch_store,
)
from tallystar.schemas import (
    FACT_SALES,
    LOADED_AT,
    MONEY_TYPE,
    STAGING_CUSTOMERS,
    STAGING_ORDERS,
    STAR_TABLES,
    Table,
)
from tallystar.sources.extract import Extract
from tallystar.sources.store import Store
from tallystar.warehouse import TABLES, copy_tables

ORDER_TOTALS = Table(
    "reporting",
    "order_totals",
    {
        "order_id": "string",
        "product_id": "string",
        "first_loaded_at": "timestamp_ntz",
        "last_loaded_at": "timestamp_ntz",
        "quantity": "bigint",
        "sales": MONEY_TYPE,
    },
)


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Define, populate and redefine a warehouse, then count each table's and view's rows via SQL."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.define()
    copy_tables(Extract(spark, data_dir), warehouse, TABLES)
    warehouse.define()
    catalog_objects = [(table.layer, table.name, "table") for table in TABLES]
    catalog_objects += [("datamart", mart.name, "view") for mart in MARTS]
    return union_all(
        spark.sql(
            f"SELECT '{layer}' AS layer, '{name}' AS object_name, '{kind}' AS kind, "
            f"count(*) AS row_count FROM {warehouse.database(layer)}.{name}"
        )
        for layer, name, kind in catalog_objects
    )


def warehouse_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all staged batches and summarize the facts by load date, segment and category."""
    extract = Extract(spark, data_dir)
    return _merge_and_summarize(copy_to_scratch_store(extract, *STAR_TABLES), extract)


def warehouse_merge_with_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge and summarize with SCD Type 2, so facts keep their segment and category at load time."""
    extract = Extract(spark, data_dir)
    store = copy_to_scratch_store(extract, *STAR_TABLES)
    with store.transaction() as txn:
        loading.keep_history(txn)
    return _merge_and_summarize(store, extract)


def warehouse_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all staged batches and count the inserted, updated and deleted rows per table."""
    extract = Extract(spark, data_dir)
    store = copy_to_scratch_store(extract, *STAR_TABLES)
    initial_snapshot = store.snapshot()
    with store.transaction() as txn:
        loading.merge_batches(
            txn, *map(extract.read, (STAGING_ORDERS, STAGING_CUSTOMERS))
        )
    return change_counts(initial_snapshot, store.snapshot())


def atomic_warehouse_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read catalog tables from a separate session before, during and after merging all batches.

    The "during" phase has all new files written but nothing committed, so it is also the state
    a crash would leave. Its row count and checksum must match those of the "before" phase.
    """
    extract = Extract(spark, data_dir)
    orders_df = extract.read(STAGING_ORDERS)
    customers_df = extract.read(STAGING_CUSTOMERS)
    warehouse = create_scratch_warehouse(spark)
    reader_session = spark.newSession()
    copy_tables(extract, warehouse, STAR_TABLES)
    warehouse.define()

    def read_row_hashes(phase: str) -> list[DataFrame]:
        return [
            reader_session.table(warehouse.sql_name(table)).select(
                F.lit(table.name).alias("table_name"),
                F.lit(phase).alias("moment"),
                F.lit(warehouse.snapshot().version).alias("version"),
                row_hash(table.columns).alias("row_hash"),
            )
            for table in STAR_TABLES
        ]

    row_hash_dfs = read_row_hashes("before")
    with warehouse.transaction() as txn:
        loading.merge_batches(txn, orders_df, customers_df)
        row_hash_dfs += read_row_hashes("during")
    row_hash_dfs += read_row_hashes("after")
    by_phase = union_all(row_hash_dfs).groupBy("table_name", "moment", "version")
    return by_phase.agg(
        F.count("*").alias("row_count"), F.sum("row_hash").alias("checksum")
    )


def audit_then_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish only load dates that pass their checks; return the audit with visible row counts."""
    store = create_scratch_store(spark)
    with store.transaction() as txn:
        audit_df = publishing.publish_checked_loads(
            txn, StarSchema.open(spark, data_dir).facts
        )
    visible_counts_df = (
        store.read(FACT_SALES)
        .groupBy("load_date")
        .agg(F.count("*").alias("visible_rows"))
    )
    report_df = audit_df.drop("failed_checks").join(
        visible_counts_df, "load_date", "left"
    )
    return report_df.fillna({"visible_rows": 0}).withColumnRenamed(
        "null_keys_rows", "null_key_rows"
    )


def upsert_by_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert batches in load order and return the latest totals for each order and product."""
    merge_keys = ["order_id", "product_id"]
    totals_df = (
        Extract(spark, data_dir)
        .read(STAGING_ORDERS)
        .groupBy(*merge_keys, F.col(LOADED_AT).alias("last_loaded_at"))
        .agg(F.sum("quantity").alias("quantity"), total("sales").alias("sales"))
    )
    store = create_scratch_store(spark)
    with store.transaction() as txn:
        defaults = {"first_loaded_at": F.col("last_loaded_at")}
        upsert(
            txn,
            ORDER_TOTALS,
            totals_df,
            merge_keys,
            defaults,
            sequence_by="last_loaded_at",
        )
    return store.read(ORDER_TOTALS)


def _merge_and_summarize(store: Store, extract: Extract) -> DataFrame:
    loading.catch_up(
        store, extract.read(STAGING_ORDERS), extract.read(STAGING_CUSTOMERS)
    )
    return (
        StarSchema(store.snapshot())
        .lines(customer("segment"), product("category"), how="left")
        .groupBy("load_date", "segment", "category")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("order_id").alias("orders_count"),
            F.sum("quantity").alias("units_sold"),
            total("sales").alias("total_revenue"),
        )
    )
