"""Approximate queries with stated error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators.heavy_hitters import find_heavy_hitters
from tallystar.plans import estimates
from tallystar.plans.star import StarSchema
from tallystar.queries.scratch import create_scratch_store
from tallystar.schemas import STAGING_ORDERS
from tallystar.sources.extract import Extract


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers by merging stored sketches per month and year."""
    star = StarSchema.open(spark, data_dir)
    store = create_scratch_store(spark)
    with store.transaction() as txn:
        txn.replace(estimates.BUYER_SKETCHES, estimates.build_buyer_sketches(star))
    return estimates.estimate_distinct_buyers(store.read(estimates.BUYER_SKETCHES))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of order value per customer segment."""
    return estimates.estimate_order_value_quantiles(StarSchema.open(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, products and cities that account for at least 1% of the staged lines."""
    orders_df = Extract(spark, data_dir).read(STAGING_ORDERS)
    heavy_hitters_df = find_heavy_hitters(
        orders_df, ["customer_id", "product_id", "city"], share=0.01
    )
    return heavy_hitters_df.withColumnRenamed("key_rows", "approx_rows")
