"""Data quality reports for the fact table and staged batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallystar.jobs.screening import validate_staging_tables
from tallystar.operators.frames import union_all
from tallystar.plans import quality, source_faults, staging_checks
from tallystar.plans.constraints import check_constraints
from tallystar.plans.dimensions import find_key_conflicts, summarize_business_keys
from tallystar.plans.facts import resolve_dimension_keys
from tallystar.plans.star import StarSchema
from tallystar.schemas import (
    DIM_CUSTOMER,
    DIM_GEOGRAPHY,
    FEEDS,
    ORDERS,
    STAGING_CUSTOMERS,
    STAGING_ORDERS,
)
from tallystar.sources.extract import Extract


def dq_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the fact table is empty or contains null keys or negative sales."""
    return quality.run_fact_checks(StarSchema.open(spark, data_dir).facts)


def fk_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and orphaned values for the five foreign keys."""
    return quality.run_foreign_key_checks(StarSchema.open(spark, data_dir))


def constraint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key, not-null and length constraint violations for each star schema table."""
    return check_constraints(StarSchema.open(spark, data_dir))


def load_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each load's volume with that of the previous load."""
    return quality.compare_load_volumes(StarSchema.open(spark, data_dir).facts)


def row_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations of the sales, quantity and discount rules per batch."""
    return staging_checks.check_row_rules(Extract(spark, data_dir).read(STAGING_ORDERS))


def required_fields_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report order lines with a null or blank required field per batch."""
    return staging_checks.check_required_fields(
        Extract(spark, data_dir).read(STAGING_ORDERS)
    )


def safe_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each staged date string to its date key, or null if it is not a valid date."""
    return staging_checks.profile_date_strings(
        Extract(spark, data_dir).read(STAGING_ORDERS)
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the arrival delay of each batch's order lines and the past months they affect."""
    return staging_checks.summarize_late_arrivals(
        Extract(spark, data_dir).read(STAGING_ORDERS)
    )


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile staged order string columns: missing values, cardinality, longest value and mode."""
    string_columns = [
        name for name, sql_type in ORDERS.columns.items() if sql_type == "string"
    ]
    return staging_checks.profile_text_columns(
        Extract(spark, data_dir).read(STAGING_ORDERS), string_columns
    )


def business_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or conflicting business keys that would make a dimension load reject the batch."""
    extract = Extract(spark, data_dir)
    return union_all(
        find_key_conflicts(
            summarize_business_keys(extract.read(feed.staging), feed.entity),
            feed.entity,
        )
        for feed in FEEDS
    )


def place_region_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find locations whose staged region conflicts with the geography dimension."""
    extract = Extract(spark, data_dir)
    orders_df = extract.read(STAGING_ORDERS)
    geography_df = extract.read(DIM_GEOGRAPHY)
    return staging_checks.find_region_conflicts(orders_df, geography_df)


def customer_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes that upserting the staged customers would make."""
    extract = Extract(spark, data_dir)
    staged_df = extract.read(STAGING_CUSTOMERS)
    dimension_df = extract.read(DIM_CUSTOMER)
    return staging_checks.detect_customer_changes(staged_df, dimension_df)


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's staged rows and amounts as loadable or dropped by dimension lookups."""
    extract = Extract(spark, data_dir)
    return staging_checks.reconcile(
        resolve_dimension_keys(extract.read(STAGING_ORDERS), extract)
    )


def resent_order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each batch's resent orders and the sales that loading them would double-count."""
    extract = Extract(spark, data_dir)
    orders_df = extract.read(STAGING_ORDERS)
    _, validation_result = validate_staging_tables(
        orders_df, extract.read(STAGING_CUSTOMERS)
    )
    return source_faults.classify_resent_orders(orders_df, validation_result.accepted)


def near_miss_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged IDs and locations that fail dimension lookups only due to case or padding."""
    extract = Extract(spark, data_dir)
    return source_faults.find_near_miss_keys(extract.read(STAGING_ORDERS), extract)
