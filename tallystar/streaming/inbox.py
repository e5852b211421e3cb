"""Read Parquet files as a stream and replay stored files through a streaming job."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tallystar.schemas import Table
from tallystar.session import new_scratch_path
from tallystar.sources.extract import Extract
from tallystar.sources.files import FileSystem
from tallystar.sources.store import conform_to_schema

# Approximate input size of each micro-batch when processing a backlog.
BYTES_PER_BATCH = 64 * 1024**3
# The first run of a replay processes half of the files, up to this limit.
FILES_BEFORE_STOP = 200

# By default, Spark ignores files more than a week older than the newest file it has seen.
FILE_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


def read_inbox(
    spark: SparkSession, path: str, schema: StructType | str, file_pattern: str = "*"
) -> DataFrame:
    """Stream the Parquet files that are moved into `path` or its subfolders."""
    return (
        spark.readStream.schema(schema)
        .options(**FILE_STREAM_OPTIONS)
        .options(maxBytesPerTrigger=BYTES_PER_BATCH, pathGlobFilter=file_pattern)
        .parquet(path)
    )


def replay_with_restart(
    extract: Extract, table: Table, start_job: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Replay an exported table through a streaming job, restarting the job partway through.

    The first run reads a subset of the files that excludes the earliest. The second resumes from
    the checkpoint and reads the rest, so the job also receives out-of-order data.
    """
    spark = extract.spark
    path = _ensure_multiple_files(extract, table)
    file_names = [file.name for file in FileSystem(spark, path).data_files(path)]
    first_run_files = ",".join(file_names[1::2][:FILES_BEFORE_STOP])
    for pattern in (f"{{{first_run_files}}}", "*"):
        start_job(
            conform_to_schema(read_inbox(spark, path, table.ddl, pattern), table)
        ).awaitTermination()


def _ensure_multiple_files(extract: Extract, table: Table) -> str:
    """Return the table's path, or the path of a split copy if the table has only one file.

    A replay needs multiple files because a stream cannot stop partway through a file.
    """
    path = extract.path(table)
    if len(FileSystem(extract.spark, path).data_files(path)) > 1:
        return path
    df = extract.read(table)
    scratch_path = new_scratch_path(extract.spark, "inbox")
    df.write.option("maxRecordsPerFile", math.ceil(df.count() / 2)).parquet(
        scratch_path
    )
    return scratch_path
