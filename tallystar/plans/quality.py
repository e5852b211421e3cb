"""Run data quality checks on the fact table and raise an error for failed checks."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.errors import QualityError
from tallystar.functions.amounts import percent, total_or_zero
from tallystar.operators.frames import create_literal_df, union_all
from tallystar.plans.star import FOREIGN_KEYS, StarSchema
from tallystar.schemas import LOADED_AT
from tallystar.session import run_concurrently

# Row-level SQL failure conditions, keyed by check name.
FACT_FAILURE_CONDITIONS = {
    "null_keys": "isnull(order_date_key) OR isnull(customer_key) OR isnull(product_key)",
    "negative_sales": "sales < 0",
}


def run_fact_checks(facts: DataFrame) -> DataFrame:
    """Run the row-level and non-empty checks in one scan.

    Returns `check_name`, `row_count` and `passed`.
    """
    failure_counts = (
        f"count_if({condition}) AS {name}"
        for name, condition in FACT_FAILURE_CONDITIONS.items()
    )
    counts = facts.selectExpr(*failure_counts, "count(*) AS not_empty")
    passed = F.expr("if(check_name = 'not_empty', row_count > 0, row_count = 0)")
    report = counts.unpivot([], counts.columns, "check_name", "row_count")
    return report.withColumn("passed", passed)


def run_foreign_key_checks(star: StarSchema) -> DataFrame:
    """Count nulls and orphans for each fact foreign key. Null keys do not fail the check.

    The facts are scanned once and aggregated to counts per key before joining the dimensions.
    """
    key_columns = [fk.fact_key for fk in FOREIGN_KEYS]
    key_counts = (
        star.facts.unpivot([], key_columns, "key_column", "key")
        .groupBy("key_column", "key")
        .count()
    )
    unmatched = key_counts.join(
        get_dimension_keys(star), ["key_column", "key"], "left"
    ).filter("known IS NULL")
    zero_counts = create_literal_df(
        key_counts.sparkSession,
        "key_column string, count bigint",
        [(name, 0) for name in key_columns],
    )
    return (
        unmatched.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("key_column")
        .agg(
            F.expr("sum(if(key IS NULL, count, 0)) AS null_rows"),
            F.expr("sum(if(key IS NULL, 0, count)) AS orphan_rows"),
            F.count("key").alias("orphan_keys"),
            F.min("key").alias("smallest_orphan"),
        )
        .withColumn("passed", F.col("orphan_rows") == 0)
    )


def get_dimension_keys(star: StarSchema) -> DataFrame:
    """Return `key_column`, `key` and a `known` flag for every valid foreign key value."""
    return union_all(
        star.dimension(fk).rows.selectExpr(
            f"'{fk.fact_key}' AS key_column", f"{fk.fact_key} AS key", "true AS known"
        )
        for fk in FOREIGN_KEYS
    )


def build_fact_alerts(star: StarSchema) -> DataFrame:
    """Return one row per fact and failed check. One `orphan_key` check covers all foreign keys."""
    joins = [fk.as_flag() for fk in FOREIGN_KEYS]
    orphan_conditions = (
        f"(isnotnull({fk.fact_key}) AND isnull({fk.flag}))" for fk in joins
    )
    conditions = FACT_FAILURE_CONDITIONS | {
        "orphan_key": " OR ".join(orphan_conditions)
    }
    return star.lines(*joins, how="left").select(
        "sale_key",
        F.explode(matching_condition_names(conditions)).alias("check_name"),
        "order_id",
        LOADED_AT,
    )


def audit_loads(facts: DataFrame) -> DataFrame:
    """Return `fact_rows`, failure counts per check and `failed_checks` for each `load_date`."""
    counts = (
        F.expr(f"count_if({condition}) AS {name}_rows")
        for name, condition in FACT_FAILURE_CONDITIONS.items()
    )
    failed_checks = matching_condition_names(
        {name: f"{name}_rows > 0" for name in FACT_FAILURE_CONDITIONS}
    )
    loads = facts.groupBy("load_date").agg(F.count("*").alias("fact_rows"), *counts)
    return loads.withColumn("failed_checks", failed_checks)


def compare_load_volumes(facts: DataFrame) -> DataFrame:
    """Compare each load date's volume with the previous one to detect partial or duplicate loads."""
    loads = facts.groupBy("load_date").agg(
        F.count("*").alias("fact_rows"), total_or_zero("sales").alias("total_revenue")
    )
    # An unpartitioned window is safe here because there is at most one row per day.
    date_window = Window.orderBy("load_date")
    volume = F.struct("fact_rows", "total_revenue")
    return loads.withColumn(
        "previous_rows", F.lag("fact_rows").over(date_window)
    ).withColumns(
        {
            "change_pct": percent("fact_rows - previous_rows", "previous_rows"),
            "same_as_previous": volume.eqNullSafe(F.lag(volume).over(date_window)),
        }
    )


def matching_condition_names(conditions: dict[str, str]) -> Column:
    """Return an array of the names whose SQL condition is true for the row."""
    names_sql = ", ".join(
        f"if({sql}, '{name}', NULL)" for name, sql in conditions.items()
    )
    return F.expr(f"array_compact(array({names_sql}))")


def failures(*reports: DataFrame) -> list[str]:
    """Return one message, including all counts, for each report row where `passed` is false."""
    collect_tasks = [
        report.filter("NOT passed").drop("passed").collect for report in reports
    ]
    failed_rows = chain.from_iterable(
        run_concurrently(reports[0].sparkSession, collect_tasks)
    )
    return sorted(
        ", ".join(f"{k}={v}" for k, v in row.asDict().items()) for row in failed_rows
    )


def enforce_checks(*reports: DataFrame) -> None:
    """Raise a single `QualityError` listing every failed check in the reports, if any."""
    if messages := failures(*reports):
        raise QualityError.listing(messages)
