"""Streaming data quality alerts and monthly aggregation for incoming facts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystar.operators.frames import create_literal_df
from tallystar.operators.merge import find_new_rows
from tallystar.plans.facts import MEASURES
from tallystar.plans.marts import MONTHLY_SALES
from tallystar.plans.quality import build_fact_alerts
from tallystar.plans.star import FOREIGN_KEYS, StarSchema
from tallystar.schemas import FACT_SALES, LOADED_AT, MONEY_TYPE, Table
from tallystar.session import checkpoint, run_concurrently, materialize
from tallystar.sources.store import Store, Transaction
from tallystar.streaming.sink import start_transactional

ALERTS = Table(
    "audit",
    "fact_alerts",
    {
        "sale_key": "bigint",
        "check_name": "string",
        "order_id": "string",
        LOADED_AT: "timestamp_ntz",
    },
)

# Unrounded running totals for the monthly mart, updated by each micro-batch.
MONTHLY_TOTALS = Table(
    "streamed",
    "monthly_totals",
    MONTHLY_SALES.grain
    | dict.fromkeys(("orders", "units", "discount_count"), "bigint")
    | dict.fromkeys(("revenue", "earnings", "discount_sum"), MONEY_TYPE),
)
# The order IDs already counted in each row of the mart.
COUNTED_ORDERS = Table(
    "streamed",
    "counted_orders",
    MONTHLY_SALES.grain | {"order_id": "string"},
    partition_by=MONTHLY_SALES.partition_by,
)


def start_quality_alerts(
    facts: DataFrame, store: Store, star: StarSchema, interval: str | None = None
) -> StreamingQuery:
    """Append a row to `ALERTS` for each quality check that an incoming fact fails."""

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(ALERTS, build_fact_alerts(star.with_table(FACT_SALES, batch_df)))

    key_cols = (fk.fact_key for fk in FOREIGN_KEYS)
    projected_df = facts.select("sale_key", "order_id", *key_cols, "sales", LOADED_AT)
    return start_transactional(
        projected_df, store, "quality_alerts", write_batch, interval
    )


def start_monthly_sales(
    facts: DataFrame, store: Store, star: StarSchema, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update the monthly mart, keeping it exact however late the facts arrive.

    Batch sums are added to the stored totals, and each order is counted once per group. Counted
    orders are tracked in a table partitioned by month, as streaming state could never be evicted.
    Each micro-batch reads the counted orders and rewrites the mart only for the affected months.
    """
    sum_exprs = [
        F.expr(f"{sql} AS {n}")
        for n, sql in MONTHLY_SALES.totals.items()
        if n != "orders"
    ]

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        lines_df = star.with_table(FACT_SALES, batch_df).lines(*MONTHLY_SALES.links)
        order_totals_df = materialize(
            lines_df.groupBy(*COUNTED_ORDERS.columns).agg(*sum_exprs)
        )
        months = [
            tuple(row)
            for row in order_totals_df.select("year", "month").distinct().collect()
        ]
        new_orders_df = checkpoint(
            _find_uncounted_orders(order_totals_df, txn.read(COUNTED_ORDERS, months))
        )
        run_concurrently(
            txn.spark,
            [
                partial(txn.append, COUNTED_ORDERS, new_orders_df),
                partial(_add_to_mart, txn, order_totals_df, new_orders_df, months),
            ],
        )

    projected_df = facts.select(
        "order_id", *(fk.fact_key for fk in MONTHLY_SALES.links), *MEASURES
    )
    return start_transactional(
        projected_df, store, "monthly_sales", write_batch, interval
    )


def _find_uncounted_orders(
    order_totals_df: DataFrame, counted_df: DataFrame
) -> DataFrame:
    # Use a struct as the join key so that category and region comparisons are null-safe.
    join_key = F.struct(*COUNTED_ORDERS.columns).alias("identity")
    orders_df = order_totals_df.filter("order_id IS NOT NULL").select(join_key)
    return find_new_rows(orders_df, counted_df.select(join_key), ["identity"]).select(
        "identity.*"
    )


def _add_to_mart(
    txn: Transaction,
    order_totals_df: DataFrame,
    new_orders_df: DataFrame,
    months: list[tuple],
) -> None:
    totals_df = (
        txn.read(MONTHLY_TOTALS)
        .unionByName(
            order_totals_df.withColumn("orders", F.lit(0)), allowMissingColumns=True
        )
        .unionByName(
            new_orders_df.withColumn("orders", F.lit(1)), allowMissingColumns=True
        )
        .groupBy(*MONTHLY_SALES.grain)
        .agg(*(F.sum(name).alias(name) for name in MONTHLY_SALES.totals))
    )
    txn.replace(MONTHLY_TOTALS, totals_df)
    months_df = create_literal_df(txn.spark, "year int, month int", months)
    updated_df = txn.read(MONTHLY_TOTALS).join(
        months_df, months_df.columns, "left_semi"
    )
    txn.replace_partitions(
        MONTHLY_SALES.table, MONTHLY_SALES.finish(updated_df), months
    )
