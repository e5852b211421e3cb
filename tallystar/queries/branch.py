"""Queries that import a branch's unvalidated star schema using each supported strategy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallystar.jobs import takeover
from tallystar.jobs.checking import KEY_CHECKS
from tallystar.jobs.takeover import BranchExport
from tallystar.operators.frames import create_literal_df
from tallystar.plans.star import StarSchema, customer, place, product
from tallystar.queries.scratch import create_scratch_store, copy_to_scratch_store
from tallystar.schemas import (
    CUSTOMER,
    FACT_SALES,
    LOADED_AT,
    MONEY_TYPE,
    PLACE_COLUMNS,
    STAR_TABLES,
)
from tallystar.sources.extract import Extract
from tallystar.sources.write_checks import Violations


def consolidate_warehouses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the branch into the warehouse and return the added facts with merged attributes."""
    extract = Extract(spark, data_dir)
    store = copy_to_scratch_store(extract, *STAR_TABLES)
    with store.transaction() as txn:
        takeover.merge_branch(txn, BranchExport(extract))
    snapshot = store.snapshot()
    added_star = StarSchema(snapshot).with_table(
        FACT_SALES, snapshot.read_unshared(FACT_SALES, txn.base)
    )
    joins = (
        customer(CUSTOMER.id, *CUSTOMER.attributes),
        product("product_id", "category", "sub_category"),
        place(*PLACE_COLUMNS, "region"),
    )
    attributes = (name for join in joins for name in join.columns)
    return added_star.lines(*joins).select(
        "order_id", "order_date_key", "sales", LOADED_AT, *attributes
    )


def foreign_key_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy branch loads without orphans and return orphan counts and stored totals per load."""
    store = create_scratch_store(spark)
    with store.transaction() as txn:
        audit_df = takeover.copy_with_foreign_key_checks(
            txn, BranchExport(Extract(spark, data_dir))
        )
    aggregates = F.count("*").alias("rows"), F.sum("sales").alias("sales")
    stored_totals_df = store.read(FACT_SALES).groupBy(LOADED_AT).agg(*aggregates)
    # One row per load remains, so the unpartitioned window stays small.
    running_window = Window.orderBy(LOADED_AT)
    running_rows, running_sales = (
        F.coalesce(F.sum(name).over(running_window), F.lit(0))
        for name in ("rows", "sales")
    )
    return audit_df.join(stored_totals_df, LOADED_AT, "left").select(
        LOADED_AT,
        "fact_rows",
        *(F.col(key).alias(key.replace("_key", "_orphans")) for key in KEY_CHECKS),
        "accepted",
        running_rows.alias("table_rows"),
        running_sales.cast(MONEY_TYPE).alias("table_sales"),
    )


def constrained_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy branch loads with table constraints enforced and return violation counts per write."""
    outcomes = takeover.copy_with_constraint_checks(
        create_scratch_store(spark), BranchExport(Extract(spark, data_dir))
    )
    violations_ddl = ", ".join(f"{name} bigint" for name in Violations._fields)
    return create_literal_df(
        spark,
        f"table_name string, {LOADED_AT} timestamp_ntz, {violations_ddl}, "
        "accepted boolean, table_rows bigint",
        [
            (o.table.name, o.load, *o.violations, o.accepted, o.table_rows)
            for o in outcomes
        ],
    )
