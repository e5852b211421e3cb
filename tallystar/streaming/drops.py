"""Watch a landing folder and run the daily load for new file drops."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallystar.jobs.daily import DEFAULT_RETRY, DailyLoad, RetryPolicy
from tallystar.jobs.loading import QualityGate, LoadReport
from tallystar.sources.drops import DROP_FOLDER_PATTERN, Drop
from tallystar.streaming.inbox import FILE_STREAM_OPTIONS
from tallystar.streaming.sink import start_query
from tallystar.warehouse import Warehouse

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def watch_drops(
    warehouse: Warehouse,
    landing: str,
    interval: str | None = None,
    retry: RetryPolicy = DEFAULT_RETRY,
    on_report: Callable[[LoadReport], object] | None = None,
    gate: QualityGate = QualityGate.OFF,
) -> StreamingQuery:
    """Load each drop exactly once. Drops must be moved atomically to `landing/YYYY-MM-DD`.

    The stream only discovers file paths. The daily load reads the files and maps columns using
    each file's header, whereas a CSV stream would map them by position. Drops in the same
    micro-batch are loaded in one run. Invalid drops are listed in the run's report, which is
    logged and passed to `on_report`. Neither invalid drops nor `gate` rejections stop the stream.
    """
    drop_dates_df = (
        warehouse.spark.readStream.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**FILE_STREAM_OPTIONS)
        .load(f"{landing}/{DROP_FOLDER_PATTERN}")
        .select(
            F.regexp_extract("path", f".*/({DROP_FOLDER_PATTERN})/", 1).alias("day")
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        drops = [
            Drop.dated(f"{landing}/{day}") for (day,) in batch_df.distinct().collect()
        ]
        load = DailyLoad(warehouse, drops, retry, f"micro-batch {batch_id}", gate)
        if load.has_finished:
            return
        report = load.run()
        if on_report is not None:
            on_report(report)

    return start_query(drop_dates_df, warehouse, "drops", process_batch, interval)
