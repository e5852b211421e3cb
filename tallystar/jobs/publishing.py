"""Publish validated facts, and materialize and refresh the data marts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.amounts import total_or_zero
from tallystar.operators.frames import union_all
from tallystar.operators.layout import can_write_without_shuffle
from tallystar.operators.lookup import Dimension, lookup
from tallystar.plans.marts import CUSTOMER_LTV, MARTS, MONTHLY_SALES, Mart
from tallystar.plans.quality import audit_loads
from tallystar.plans.star import StarSchema, TableSource
from tallystar.schemas import DIM_CUSTOMER, DIM_DATE, FACT_SALES, Table
from tallystar.session import run_concurrently, materialize
from tallystar.sources.store import Transaction

HELD_FACTS = Table(
    "audit",
    "held_facts",
    FACT_SALES.columns | {"failed_checks": "array<string>"},
    partition_by=("load_date",),
)

_LTV_INPUTS = (
    "sale_key order_id order_date_key customer_key quantity sales profit".split()
)


def publish_checked_loads(txn: Transaction, candidates: DataFrame) -> DataFrame:
    """Audit candidate facts by load date before publishing them.

    A date that passes overwrites its partition in the fact table. A date that fails is written to
    `HELD_FACTS` with all its failed checks, and stays there until a corrected load passes.

    Returns:
        The audit results, with one row per load date and a `published` flag.
    """
    audit_df = materialize(audit_loads(candidates))
    audit_df = audit_df.withColumn("published", F.size("failed_checks") == 0)
    published_by_day = dict(audit_df.select("load_date", "published").collect())
    passed_days = [day for day in published_by_day if published_by_day[day]]
    has_passed = F.col("load_date").isin(passed_days)
    # Safe to broadcast because the audit has only one row per day.
    reasons_df = F.broadcast(audit_df.select("load_date", "failed_checks"))
    passed_df = candidates.filter(has_passed)
    failed_df = candidates.filter(~has_passed).join(reasons_df, "load_date")
    skip_shuffle = can_write_without_shuffle(candidates, FACT_SALES.partition_by)
    run_concurrently(
        txn.spark,
        [
            lambda: txn.replace_partitions(
                FACT_SALES, passed_df, passed_days, skip_shuffle
            ),
            lambda: txn.replace_partitions(
                HELD_FACTS, failed_df, published_by_day, skip_shuffle
            ),
        ],
    )
    return audit_df


def store_marts(
    txn: Transaction, star: StarSchema, marts: tuple[Mart, ...] = MARTS
) -> None:
    """Recompute the marts from `star` and overwrite their tables."""
    run_concurrently(
        txn.spark, [partial(txn.replace, m.table, m.over(star)) for m in marts]
    )


def reconcile_marts(mart_source: TableSource, star: StarSchema) -> DataFrame:
    """Return each stored mart's totals and the revenue of the facts it excludes.

    Mart revenue and excluded revenue are computed independently and must sum to total sales.
    """
    totals_df = union_all(_compute_mart_totals(mart_source, mart) for mart in MARTS)
    match_flags = dict.fromkeys(link.as_flag() for mart in MARTS for link in mart.links)
    uncovered_aggs = []
    for mart in MARTS:
        is_covered = F.expr(
            " AND ".join(f"{link.flag} IS NOT NULL" for link in mart.links)
        )
        uncovered_aggs.append(
            total_or_zero(F.when(~is_covered, F.col("sales"))).alias(mart.name)
        )
    uncovered_df = star.lines(*match_flags, how="left").agg(*uncovered_aggs)
    return totals_df.join(
        uncovered_df.unpivot([], uncovered_df.columns, "mart", "uncovered_revenue"),
        "mart",
    )


def refresh_months(
    txn: Transaction, star: StarSchema, changed_facts: DataFrame
) -> DataFrame:
    """Recompute the monthly mart partitions affected by inserted or deleted facts.

    Distinct order counts are not additive, so each affected month is rebuilt from all its facts
    in `star`. Other partitions are not rewritten.

    Returns:
        `year` and `month` of the rebuilt months.
    """
    partition_cols = list(MONTHLY_SALES.partition_by)
    changed_df = star.with_table(FACT_SALES, changed_facts).lines(*MONTHLY_SALES.links)
    affected_months = materialize(changed_df.select(*partition_cols).distinct())
    dates_df = star.read(DIM_DATE).join(affected_months, partition_cols, "left_semi")
    key_ranges = (
        dates_df.groupBy(*partition_cols)
        .agg(F.min("date_key"), F.max("date_key"))
        .collect()
    )
    if key_ranges:
        # Literal key ranges enable predicate pushdown, so the scan skips files for other months.
        predicate = " OR ".join(
            f"order_date_key BETWEEN {low} AND {high}" for *_, low, high in key_ranges
        )
        filtered_star = star.with_table(DIM_DATE, dates_df).with_table(
            FACT_SALES, star.facts.filter(predicate)
        )
        partitions = [(row.year, row.month) for row in key_ranges]
        txn.replace_partitions(
            MONTHLY_SALES.table, MONTHLY_SALES.over(filtered_star), partitions
        )
    return affected_months


def refresh_customers(
    txn: Transaction, star: StarSchema, changed_facts: DataFrame
) -> DataFrame:
    """Recompute the stored lifetime value of customers affected by inserted or deleted facts.

    Affected customers with no facts in `star` are removed. Unaffected customers are kept as is.

    Returns:
        `customer_id` of the recomputed customers.
    """
    changed_df = star.with_table(FACT_SALES, changed_facts).lines(*CUSTOMER_LTV.links)
    affected_ids = materialize(changed_df.select("customer_id").distinct())
    # Materialize so the actual size determines whether a broadcast join can filter the facts.
    customers = materialize(
        star.read(DIM_CUSTOMER).join(affected_ids, "customer_id", "left_semi")
    )
    keys = Dimension(customers.select("customer_key"), ["customer_key"])
    customer_facts = materialize(
        lookup(star.facts.select(*_LTV_INPUTS), keys, spread_by="sale_key")
    )
    filtered_star = star.with_table(DIM_CUSTOMER, customers).with_table(
        FACT_SALES, customer_facts
    )
    recomputed_df = CUSTOMER_LTV.over(filtered_star)
    unchanged_df = txn.read(CUSTOMER_LTV.table).join(
        affected_ids, "customer_id", "left_anti"
    )
    txn.replace(CUSTOMER_LTV.table, unchanged_df.unionByName(recomputed_df))
    return affected_ids


def _compute_mart_totals(mart_source: TableSource, mart: Mart) -> DataFrame:
    column_by_measure = {sql: name for name, _, sql in mart.measures}
    return mart_source.read(mart.table).agg(
        F.lit(mart.name).alias("mart"),
        F.count("*").alias("row_count"),
        F.coalesce(F.sum(column_by_measure["units"]), F.lit(0)).alias("units"),
        total_or_zero(column_by_measure["revenue"]).alias("revenue"),
        total_or_zero(column_by_measure["earnings"]).alias("profit"),
    )
