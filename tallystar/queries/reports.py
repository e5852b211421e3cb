"""Reports for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.operators.frames import union_all
from tallystar.plans import customer_reports, product_reports, sales_reports
from tallystar.plans.star import StarSchema
from tallystar.schemas import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    STAGING_CUSTOMERS,
    STAGING_ORDERS,
)
from tallystar.sources.extract import Extract


def monthly_revenue_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly mart's revenue and margin, by descending revenue within each month."""
    return sales_reports.ranked_monthly_revenue(StarSchema.open(spark, data_dir))


def sales_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales subtotals and exact distinct counts by year, quarter, category and region."""
    return sales_reports.subtotals(StarSchema.open(spark, data_dir))


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-on-month, year-on-year and year-to-date revenue by category and region."""
    return sales_reports.growth(StarSchema.open(spark, data_dir))


def discount_profitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report margin and losses by discount level."""
    return sales_reports.profitability_by_discount(StarSchema.open(spark, data_dir))


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report shipping lead times by ship mode and region."""
    return sales_reports.lead_times(StarSchema.open(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily backlog of unshipped order lines and their revenue."""
    return sales_reports.backlog(StarSchema.open(spark, data_dir))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily revenue, rolling seven-day revenue and active customers by region."""
    return sales_reports.daily_trend(StarSchema.open(spark, data_dir))


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by lifetime revenue."""
    return customer_reports.best_customers(StarSchema.open(spark, data_dir), count=10)


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) scores for each current customer."""
    return customer_reports.rfm_scores(StarSchema.open(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer retention and spend by monthly acquisition cohort."""
    return customer_reports.cohorts(StarSchema.open(spark, data_dir))


def revenue_by_segment_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate staged revenue by the customer's segment at order time."""
    source_dfs = map(
        Extract(spark, data_dir).read, (STAGING_ORDERS, STAGING_CUSTOMERS, DIM_CUSTOMER)
    )
    return customer_reports.revenue_by_segment_at_order_time(*source_dfs)


def best_selling_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product mart rows ordered by revenue, showing category and sub-category."""
    return product_reports.best_sellers(StarSchema.open(spark, data_dir))


def top_products_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling current products for each region and year."""
    return product_reports.regional_best_sellers(
        StarSchema.open(spark, data_dir), count=5
    )


def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to current products by revenue share."""
    return product_reports.abc_classes(StarSchema.open(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return product_reports.bought_together(
        StarSchema.open(spark, data_dir), min_orders=3
    )


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IDs that refer to the same product, linked by shared current or historical names."""
    source_dfs = map(Extract(spark, data_dir).read, (STAGING_ORDERS, DIM_PRODUCT))
    product_names_df = union_all(
        df.select("product_id", "product_name") for df in source_dfs
    )
    return product_reports.build_identity_groups(product_names_df)
