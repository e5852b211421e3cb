"""Find heavy hitters: values that account for a large share of a table's rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.operators.frames import create_literal_df
from tallystar.session import get_shuffle_partitions


def find_heavy_hitter_candidates(df: DataFrame, share: float) -> list[list]:
    """Return up to 1 / `share` candidates per column, including every value above that share.

    Uses one scan with a fixed-size sketch per task; no rows are shuffled. A single task merges the
    sketches, so the input is coalesced to make their number scale with the cluster, not the table.
    """
    spark = df.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return list(df.coalesce(num_partitions).freqItems(df.columns, share).first())


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], share: float
) -> DataFrame:
    """Find values that account for at least `share` of a string column's non-null rows.

    The first scan finds candidates and the second counts them. All other values are grouped into
    one bucket, so the long tail of rare values is never shuffled.

    Returns `column_name`, `key_value`, `key_rows` and `total_rows`.
    """
    df = df.select(*columns)
    # At most 2 / share candidates per column, which bounds the broadcast size.
    column_candidates = zip(
        columns, find_heavy_hitter_candidates(df, share / 2), strict=True
    )
    candidates_df = create_literal_df(
        df.sparkSession,
        "column_name string, value string, key_value string",
        [
            (name, value, value)
            for name, values in column_candidates
            for value in values
        ],
    )
    counts_df = (
        df.unpivot([], list(columns), "column_name", "value")
        .filter("value IS NOT NULL")
        .join(F.broadcast(candidates_df), ["column_name", "value"], "left")
        .groupBy("column_name", "key_value")
        .agg(F.count("*").alias("key_rows"))
        .withColumn(
            "total_rows", F.sum("key_rows").over(Window.partitionBy("column_name"))
        )
    )
    return counts_df.filter(
        f"key_value IS NOT NULL AND key_rows >= total_rows * {share:.9f}"
    )
