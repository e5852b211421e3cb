"""Exactly-once delivery of micro-batches to a store."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallystar.session import temporary_scratch
from tallystar.sources.store import Store, Transaction


def start_query(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that checkpoints to the store so it can resume after a restart.

    Args:
        stream: The input, with only the columns that `process_batch` needs. Spark cannot prune
            columns through `foreachBatch`.
        interval: The trigger interval, such as "1 minute". If omitted, the query processes all
            available input and then stops.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(store.spark):
            process_batch(batch_df, batch_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(process_batch_with_cleanup)
        .outputMode("update")
        .option("checkpointLocation", f"{store.location}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )


def start_transactional(
    stream: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[Transaction, DataFrame], object],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch exactly once, in its own transaction.

    Spark replays a batch if the query stopped before checkpointing its completion. The batch ID
    is committed atomically with the data, so replays are detected and skipped. An ID below the
    last committed one means the checkpoint was lost; the query fails, as skipping would lose rows.
    """
    progress_key = f"streams.{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.transaction() as txn:
            last_batch_id = txn.marks.get(progress_key, -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"The checkpoint of {name} is behind its tables ({last_batch_id})"
                )
            if batch_id > last_batch_id:
                write_batch(txn, batch_df)
                txn.marks[progress_key] = batch_id
            else:
                # Stateful operators commit their state only if the batch is consumed.
                batch_df.write.format("noop").mode("append").save()

    return start_query(stream, store, name, process_batch, interval)
