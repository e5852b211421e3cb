"""Distributed prefix sums within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.session import materialize


def with_prefix_sum(
    df: DataFrame,
    value_col: str,
    output_col: str,
    order_by: Sequence[str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the sum of `value_col` over the preceding rows of the same group.

    A window over the group would process all of it in one task. Instead, rows are range-partitioned,
    which may split a group anywhere, and per-partition subtotals give each chunk its offset.
    The partitions are materialized because their sampled bounds could change between the two reads.
    """
    partitioned = df.repartitionByRange(*within, *order_by)
    chunk_key = F.struct(F.spark_partition_id().alias("range"), *within)
    chunks = materialize(partitioned.withColumn("_piece", chunk_key))
    subtotals = chunks.groupBy("_piece").agg(F.sum(value_col).alias(value_col))
    group_cols = [f"_piece.{column}" for column in within]
    offsets = subtotals.select(
        "_piece",
        _sum_preceding(value_col, group_cols, ["_piece.range"]).alias("_start"),
    )
    prefix_sum = F.col("_start") + _sum_preceding(value_col, ["_piece"], order_by)
    return chunks.join(offsets, "_piece").select(
        *df.columns, prefix_sum.alias(output_col)
    )


def _sum_preceding(
    value_col: str, group_cols: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(value_col).over(window), F.lit(0))
