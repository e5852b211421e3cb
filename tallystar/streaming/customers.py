"""Streaming upserts into the customer dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystar.jobs.loading import merge_dimension_rows
from tallystar.jobs.portions import TableSlice
from tallystar.schemas import CUSTOMER, LOADED_AT, STAGING_CUSTOMERS, Table
from tallystar.session import run_concurrently, materialize
from tallystar.sources.store import Store, Transaction
from tallystar.streaming.sink import start_transactional

# The latest record seen so far for each customer.
LATEST_CUSTOMER_RECORDS = Table(
    "streamed", "newest_customer_records", STAGING_CUSTOMERS.columns
)


def start_customer_upsert(
    records: DataFrame, store: Store, interval: str | None = None
) -> StreamingQuery:
    """Upsert incoming records into the dimension. Late records never overwrite newer ones.

    The record with the latest `_loaded_at` is kept. Ties are broken by the greatest name and then
    the greatest segment, so the result is independent of arrival order. Each micro-batch
    rewrites only the key buckets that contain its customers.
    """
    valid_df = records.filter(F.isnotnull(CUSTOMER.id))
    return start_transactional(
        valid_df, store, "customer_upsert", _upsert_customer_batch, interval
    )


def _upsert_customer_batch(txn: Transaction, batch_df: DataFrame) -> None:
    incoming_df = materialize(_get_latest_records(batch_df))
    tables = LATEST_CUSTOMER_RECORDS, CUSTOMER.dimension
    latest_slice, dim_slice = (
        TableSlice.concerning(txn, t, incoming_df, [CUSTOMER.id]) for t in tables
    )
    existing_df = latest_slice.read().join(incoming_df, CUSTOMER.id, "left_semi")
    latest_df = materialize(_get_latest_records(incoming_df.unionByName(existing_df)))
    unchanged_df = latest_slice.read().join(latest_df, CUSTOMER.id, "left_anti")
    run_concurrently(
        txn.spark,
        [
            lambda: latest_slice.replace(unchanged_df.unionByName(latest_df)),
            lambda: dim_slice.replace(
                merge_dimension_rows(txn, dim_slice.read(), latest_df, CUSTOMER)
            ),
        ],
    )


def _get_latest_records(records: DataFrame) -> DataFrame:
    latest_record = F.max(F.struct(LOADED_AT, *CUSTOMER.attributes)).alias("winner")
    return (
        records.groupBy(CUSTOMER.id).agg(latest_record).select(CUSTOMER.id, "winner.*")
    )
