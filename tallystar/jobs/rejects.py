"""Persist order lines that cannot be loaded as facts, so they are not silently dropped."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import timestamp
from tallystar.operators.lookup import Dimension, lookup
from tallystar.plans.dimensions import find_late_arriving_customers
from tallystar.plans.facts import UNMATCHED_FLAGS, resolve_dimension_keys, to_rejects
from tallystar.plans.star import TableSource
from tallystar.schemas import CUSTOMER, LOADED_AT, STAGING_ORDERS, Table
from tallystar.session import materialize
from tallystar.sources.store import Transaction

REJECTED_ORDERS = Table(
    "audit",
    "rejected_orders",
    STAGING_ORDERS.columns | dict.fromkeys(UNMATCHED_FLAGS.values(), "boolean"),
)
PENDING_ORDERS = Table("pending", "waiting_orders", STAGING_ORDERS.columns)
RELEASED_ORDERS = Table(
    "pending", "released_orders", STAGING_ORDERS.columns | {"held_at": "timestamp_ntz"}
)

_WATERMARK_KEY = "late_customers.examined_until"


def store_rejects(txn: Transaction, orders: DataFrame, keys_from: TableSource) -> int:
    """Overwrite `REJECTED_ORDERS` with lines that fail a dimension lookup; return the row count."""
    return txn.replace(
        REJECTED_ORDERS, to_rejects(resolve_dimension_keys(orders, keys_from))
    )


def hold_and_release(
    txn: Transaction,
    orders: DataFrame,
    staged_customers: DataFrame,
    customer_dim: DataFrame,
) -> None:
    """Hold order lines for late-arriving customers and release them once the customer arrives.

    Released lines are appended to `RELEASED_ORDERS` under the batch in which their customer
    arrived, ready for that batch's fact load. `held_at` records their original batch. The rest
    stay in `PENDING_ORDERS`. A watermark skips previously processed batches, so no line is
    released twice.
    """
    if watermark := txn.marks.get(_WATERMARK_KEY):
        orders = orders.filter(
            F.col(LOADED_AT) > timestamp(datetime.fromisoformat(watermark))
        )
    (latest_batch,) = orders.agg(F.max(LOADED_AT)).first()
    if latest_batch is not None:
        txn.marks[_WATERMARK_KEY] = latest_batch.isoformat()

    pending_df = txn.read(PENDING_ORDERS).withColumn("was_waiting", F.lit(True))
    order_lines = orders.withColumn("was_waiting", F.lit(False)).unionByName(pending_df)
    # Release pending lines even if the customer record has an earlier load timestamp.
    effective_ts = F.when(F.col("was_waiting"), timestamp(datetime.min)).otherwise(
        F.col(LOADED_AT)
    )
    late_customers = find_late_arriving_customers(
        order_lines.withColumn(LOADED_AT, effective_ts), staged_customers, customer_dim
    )
    held_df = materialize(
        lookup(order_lines, Dimension(materialize(late_customers), [CUSTOMER.id]))
        .filter(F.isnull("known_since") | (F.col("known_since") > effective_ts))
        .drop("was_waiting")
    )
    released_df = (
        held_df.filter("known_since IS NOT NULL")
        .withColumnRenamed(LOADED_AT, "held_at")
        .withColumnRenamed("known_since", LOADED_AT)
    )
    txn.append(RELEASED_ORDERS, released_df)
    txn.replace(
        PENDING_ORDERS, held_df.filter("known_since IS NULL").drop("known_since")
    )
