"""Repartition data for partitioned writes to avoid small files and skewed tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Minimum number of write tasks for a table partition that receives rows from many input tasks.
WRITE_SALT_BUCKETS = 8
# Data counts as clustered if it produces at most this many times as many files as sorted data.
MAX_FILE_COUNT_FACTOR = 2


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance rows so that small partitions get few files and large ones many write tasks."""
    if not partition_by:
        return df.hint("rebalance")
    # Spark splits partitions by compressed size, which underestimates repetitive data.
    salt = F.pmod(F.spark_partition_id(), WRITE_SALT_BUCKETS)
    return (
        df.withColumn("_lane", salt)
        .hint("rebalance", *partition_by, "_lane")
        .drop("_lane")
    )


def can_write_without_shuffle(scan_df: DataFrame, partition_by: Sequence[str]) -> bool:
    """Check whether a scan is already clustered for a partitioned write that uses all cores.

    This is common for incrementally loaded tables and avoids a full shuffle. The check reads
    only the partition columns.
    """
    if not partition_by:
        return True
    task_partitions_df = scan_df.select(F.spark_partition_id(), *partition_by)
    num_tasks = task_partitions_df.rdd.getNumPartitions()
    if num_tasks < scan_df.sparkSession.sparkContext.defaultParallelism:
        return False
    file_counts_df = task_partitions_df.distinct().groupBy(*partition_by).count()
    num_partitions, num_files = file_counts_df.agg(F.count("*"), F.sum("count")).first()
    return (num_files or 0) <= MAX_FILE_COUNT_FACTOR * (num_tasks + num_partitions)
