"""Queries that apply staged batches to scratch copies of the dimension tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallystar.jobs import loading
from tallystar.queries.scratch import copy_to_scratch_store
from tallystar.schemas import (
    CUSTOMER,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    PRODUCT,
    STAGING_CUSTOMERS,
    STAGING_ORDERS,
    Table,
)
from tallystar.sources.extract import Extract


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the date dimension to cover the staged orders."""
    return _run_dimension_load(
        Extract(spark, data_dir), DIM_DATE, loading.load_calendar, STAGING_ORDERS
    )


def load_dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new locations from the staged orders into the geography dimension."""
    return _run_dimension_load(
        Extract(spark, data_dir), DIM_GEOGRAPHY, loading.load_geography, STAGING_ORDERS
    )


def load_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest staged customer attributes into the customer dimension."""
    extract = Extract(spark, data_dir)
    return _run_dimension_load(
        extract, DIM_CUSTOMER, loading.load_entity, STAGING_CUSTOMERS, entity=CUSTOMER
    )


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest product attributes from staged order lines into the product dimension."""
    extract = Extract(spark, data_dir)
    return _run_dimension_load(
        extract, DIM_PRODUCT, loading.load_entity, STAGING_ORDERS, entity=PRODUCT
    )


def customer_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension as SCD Type 2, versioning staged name and segment changes."""
    extract = Extract(spark, data_dir)
    return _run_dimension_load(
        extract, DIM_CUSTOMER, loading.load_history, STAGING_CUSTOMERS, entity=CUSTOMER
    )


def product_history_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the product dimension as SCD Type 2, versioning staged name and category changes."""
    extract = Extract(spark, data_dir)
    return _run_dimension_load(
        extract, DIM_PRODUCT, loading.load_history, STAGING_ORDERS, entity=PRODUCT
    )


def _run_dimension_load(
    extract: Extract,
    dimension_table: Table,
    load_fn: Callable,
    staging_table: Table,
    **options,
) -> DataFrame:
    store = copy_to_scratch_store(extract, dimension_table)
    with store.transaction() as txn:
        load_fn(txn, extract.read(staging_table), **options)
    return store.read(dimension_table)
