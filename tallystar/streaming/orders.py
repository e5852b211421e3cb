"""Streaming jobs that load, deduplicate and aggregate incoming order lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystar.functions.dates import parse_date
from tallystar.plans.facts import resolve_and_flag_rejects, to_facts
from tallystar.plans.star import TableSource
from tallystar.schemas import (
    FACT_SALES,
    LOADED_AT,
    MONEY_TYPE,
    ORDERS,
    STAGING_ORDERS,
    Table,
)
from tallystar.session import checkpoint, run_concurrently, session_settings
from tallystar.sources.store import Store, Transaction
from tallystar.streaming.sink import start_transactional

MAX_LATENESS_DAYS = 45

# Use RocksDB for state that may exceed memory. Each micro-batch checkpoints only its changelog
# and skips counting state rows.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

STREAM_REJECTS = Table(
    "audit", "stream_rejects", STAGING_ORDERS.columns | {"reason": "string"}
)
DISTINCT_LINES = Table("streamed", "distinct_order_lines", ORDERS.columns)
LATE_LINES = Table("streamed", "late_order_lines", STAGING_ORDERS.columns)
WEEKLY_REVENUE = Table(
    "streamed",
    "weekly_revenue",
    {
        "week_start": "date",
        "region": "string",
        "line_count": "bigint",
        "revenue": MONEY_TYPE,
        "late_lines": "bigint",
        "late_revenue": MONEY_TYPE,
    },
)


def start_fact_load(
    orders: DataFrame, store: Store, keys_from: TableSource, interval: str | None = None
) -> StreamingQuery:
    """Append valid lines to the fact table, and rejected lines with reasons to `STREAM_REJECTS`.

    The dimensions are reloaded for every micro-batch.
    """

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        lines_df = checkpoint(resolve_and_flag_rejects(batch_df, keys_from))
        facts_df = to_facts(lines_df.filter("reject IS NULL"))
        rejected_df = lines_df.filter("reject IS NOT NULL").select("reject.*")
        run_concurrently(
            txn.spark,
            [
                partial(txn.append, FACT_SALES, facts_df, checked=False),
                partial(txn.append, STREAM_REJECTS, rejected_df),
            ],
        )

    return start_transactional(orders, store, "fact_load", write_batch, interval)


def start_deduplication(
    orders: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate order lines into `DISTINCT_LINES`, however late the duplicates arrive.

    An aggregation is used because it combines duplicates before the shuffle, whereas
    `dropDuplicates` would send all copies of a line to one task. The state holds each line's first
    and latest batch timestamps, and a line is new if the two are equal. The state is stored in
    RocksDB because it grows with the number of distinct lines.
    """
    new_lines_df = (
        orders.withColumn("batch_time", F.current_timestamp())
        .groupBy(*ORDERS.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.append(DISTINCT_LINES, batch_df)

    with session_settings(orders.sparkSession, ROCKSDB_STATE_CONFIG):
        return start_transactional(
            new_lines_df, store, "deduplication", write_batch, interval
        )


def start_weekly_revenue(
    orders: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Update `WEEKLY_REVENUE`, aggregating late lines separately and saving them to `LATE_LINES`.

    Lateness is based on each line's load timestamp rather than a watermark, so the totals do not
    depend on processing order. Lines without an order date are ignored.
    """
    is_late = F.datediff(F.to_date(LOADED_AT), "ordered_on") > MAX_LATENESS_DAYS
    flagged_df = (
        orders.withColumn("ordered_on", parse_date("order_date"))
        .filter("ordered_on IS NOT NULL")
        .withColumn("late", is_late)
    )

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        increments_df = batch_df.selectExpr(
            "date_sub(ordered_on, weekday(ordered_on)) AS week_start",
            "region",
            "if(late, 0, 1) AS line_count",
            "if(late, 0, coalesce(sales, 0)) AS revenue",
            "if(late, 1, 0) AS late_lines",
            "if(late, coalesce(sales, 0), 0) AS late_revenue",
        )
        group_cols = ["week_start", "region"]
        sum_exprs = (
            F.sum(name).alias(name)
            for name in WEEKLY_REVENUE.columns
            if name not in group_cols
        )
        totals_df = (
            increments_df.unionByName(txn.read(WEEKLY_REVENUE))
            .groupBy(*group_cols)
            .agg(*sum_exprs)
        )
        late_lines_df = batch_df.filter("late").selectExpr(*LATE_LINES.columns)
        run_concurrently(
            txn.spark,
            [
                partial(txn.replace, WEEKLY_REVENUE, totals_df),
                partial(txn.append, LATE_LINES, late_lines_df),
            ],
        )

    return start_transactional(
        flagged_df, store, "weekly_revenue", write_batch, interval
    )
