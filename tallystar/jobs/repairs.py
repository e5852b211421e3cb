"""Fact table repair jobs. Each rewrites only the affected load date partitions."""

from __future__ import annotations

import logging
import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import calendar_columns, date_from_key, in_batches
from tallystar.operators.frames import create_literal_df
from tallystar.operators.lookup import Dimension, lookup
from tallystar.plans import facts, quality
from tallystar.plans.star import FOREIGN_KEYS, StarSchema, TableSource
from tallystar.schemas import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_GEOGRAPHY,
    DIM_PRODUCT,
    FACT_SALES,
    LOADED_AT,
    STAGING_ORDERS,
    Table,
)
from tallystar.session import run_concurrently, materialize
from tallystar.sources.store import Transaction

log = logging.getLogger(__name__)

REJECTED_CORRECTIONS = Table(
    "audit", "rejected_corrections", STAGING_ORDERS.columns | {"reason": "string"}
)
UNKNOWN = "Unknown"
# The attribute that reports group by for each dimension.
GROUPING_COLUMNS = {
    DIM_CUSTOMER: "segment",
    DIM_PRODUCT: "category",
    DIM_GEOGRAPHY: "region",
}

_DATE_KEYS = [link.fact_key for link in FOREIGN_KEYS if link.table is DIM_DATE]


def deduplicate_reloaded_facts(txn: Transaction) -> None:
    """Delete facts that duplicate a row from an earlier load."""
    _delete_facts(txn, facts.find_reload_duplicates(txn.read(FACT_SALES)))


def replace_orders(txn: Transaction, orders: DataFrame, keys_from: TableSource) -> int:
    """Load staged lines, replacing each order's earlier facts with those from its latest batch.

    An order is identified by its order ID and customer. Facts without an order ID are never
    superseded. Lines that cannot be loaded as facts replace nothing and are written to
    `REJECTED_CORRECTIONS` with their rejection reasons. Reloading a batch replaces the facts
    previously loaded from it.

    Returns:
        The number of rejected lines.
    """
    resolved_df = materialize(facts.resolve_and_flag_rejects(orders, keys_from))
    batches = [batch for (batch,) in resolved_df.select(LOADED_AT).distinct().collect()]
    existing_facts = txn.read(FACT_SALES)
    new_facts = facts.to_facts(resolved_df.filter("reject IS NULL"))
    # Wrap the join key in a struct for null-safe equality on the customer key.
    order_key = F.struct("order_id", "customer_key").alias("_order")
    all_facts = existing_facts.filter(~in_batches(batches)).unionByName(
        new_facts, allowMissingColumns=True
    )
    redelivered_orders = materialize(
        all_facts.filter("order_id <> ''")
        .groupBy(order_key)
        .agg(F.min(LOADED_AT).alias("_first"), F.max(LOADED_AT).alias("_latest"))
        .filter("_first < _latest")
        .drop("_first")
    )

    def with_latest_batch(df: DataFrame) -> DataFrame:
        return lookup(
            df.select("*", order_key),
            Dimension(redelivered_orders, ["_order"]),
            how="left",
        )

    is_outdated = F.expr(f"({LOADED_AT} < _latest) IS TRUE")
    _delete_facts(
        txn, with_latest_batch(existing_facts).filter(is_outdated | in_batches(batches))
    )
    latest_facts = (
        with_latest_batch(new_facts).filter(~is_outdated).select(*new_facts.columns)
    )
    txn.append(FACT_SALES, latest_facts, checked=False)
    rejected_df = resolved_df.filter("reject IS NOT NULL").select("reject.*")
    if rejected_count := txn.replace(REJECTED_CORRECTIONS, rejected_df):
        log.warning(
            "%d lines were set aside in %s",
            rejected_count,
            REJECTED_CORRECTIONS.full_name,
        )
    return rejected_count


def repair_orphaned_facts(txn: Transaction) -> None:
    """Restore referential integrity without deleting any facts.

    Each orphaned customer, product or geography key gets a placeholder dimension row, and null
    keys share one additional placeholder per dimension. Missing dates are added to the date
    dimension, and invalid date keys are set to null. Raises `QualityError` if a foreign key check
    still fails.
    """
    star = StarSchema(txn)
    fact_keys = star.facts.unpivot(
        [], [link.fact_key for link in FOREIGN_KEYS], "key_column", "key"
    )
    joined_df = fact_keys.distinct().join(
        quality.get_dimension_keys(star), ["key_column", "key"], "left"
    )
    missing = materialize(joined_df.filter("known IS NULL").drop("known"))
    has_nulls_by_column = dict(
        missing.groupBy("key_column").agg(F.bool_or(F.isnull("key"))).collect()
    )
    affected_dims = [
        table for table in GROUPING_COLUMNS if table.primary_key in has_nulls_by_column
    ]
    default_keys = {
        key: txn.last_key(key) + 1
        for table in affected_dims
        if has_nulls_by_column[key := table.primary_key]
    }
    missing_dates = missing.filter(
        F.col("key_column").isin(_DATE_KEYS) & F.isnotnull("key")
    )
    missing_dates = missing_dates.select(
        "key", date_from_key("key").alias("day")
    ).distinct()
    calendar_rows = missing_dates.filter("day IS NOT NULL").select(
        *calendar_columns("day")
    )
    invalid_date_keys = materialize(
        missing_dates.filter("day IS NULL").select("key", F.lit(True).alias("flag"))
    )
    run_concurrently(
        txn.spark,
        [
            partial(txn.append, DIM_DATE, calendar_rows, checked=False),
            partial(_update_foreign_keys, txn, default_keys, invalid_date_keys),
            *(
                partial(_add_placeholders, txn, table, missing, default_keys)
                for table in affected_dims
            ),
        ],
    )
    quality.enforce_checks(quality.run_foreign_key_checks(StarSchema(txn)))


def _delete_facts(txn: Transaction, facts_to_delete: DataFrame) -> None:
    keys = materialize(facts_to_delete.select("sale_key", "load_date"))
    if load_dates := [day for (day,) in keys.select("load_date").distinct().collect()]:
        remaining_df = txn.read(FACT_SALES, load_dates).join(
            keys, "sale_key", "left_anti"
        )
        txn.replace_partitions(FACT_SALES, remaining_df, load_dates)


def _add_placeholders(
    txn: Transaction, table: Table, missing: DataFrame, default_keys: dict[str, int]
) -> None:
    key = table.primary_key
    keys = missing.filter((F.col("key_column") == key) & F.isnotnull("key")).select(
        "key"
    )
    if key in default_keys:
        keys = keys.union(
            create_literal_df(txn.spark, "key bigint", [(default_keys[key],)])
        )
    # The random component prevents collisions with real business keys.
    placeholder_id = F.concat(F.lit(f"unknown-{uuid.uuid4().hex[:12]}-"), "key")
    values = {key: F.col("key"), GROUPING_COLUMNS[table]: F.lit(UNKNOWN)}
    values |= dict.fromkeys(table.unique, placeholder_id)
    if "is_current" in table.columns:
        values |= {"valid_from": F.localtimestamp(), "is_current": F.lit(True)}
    txn.append(table, keys.withColumns(values).drop("key"), checked=False)


def _update_foreign_keys(
    txn: Transaction, default_keys: dict[str, int], invalid_date_keys: DataFrame
) -> None:
    """Fill null foreign keys from `default_keys` and set invalid date keys to null."""
    date_lookups = [
        Dimension(invalid_date_keys.toDF(key, f"_no_{key}"), [key])
        for key in _DATE_KEYS
    ]
    repaired_cols = {
        key: F.coalesce(key, F.lit(value)) for key, value in default_keys.items()
    }
    repaired_cols |= {
        key: F.when(F.isnull(f"_no_{key}"), F.col(key)) for key in _DATE_KEYS
    }
    is_unchanged = F.array(*repaired_cols) == F.array(*repaired_cols.values())

    def flag_invalid_dates(df: DataFrame) -> DataFrame:
        return lookup(df, *date_lookups, how="left", spread_by="sale_key")

    affected_partitions = (
        flag_invalid_dates(txn.read(FACT_SALES))
        .filter(~is_unchanged)
        .select("load_date")
        .distinct()
    )
    if load_dates := [day for (day,) in affected_partitions.collect()]:
        repaired_df = flag_invalid_dates(txn.read(FACT_SALES, load_dates)).withColumns(
            repaired_cols
        )
        txn.replace_partitions(
            FACT_SALES, repaired_df.select(*FACT_SALES.columns), load_dates
        )
