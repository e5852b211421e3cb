"""Global row numbers, ranks and running totals without a single-partition window.

The table is range-partitioned, and each partition is processed independently and offset by the
subtotals of the preceding partitions. The partitions are checkpointed because their sampled
boundaries could otherwise change between computing the offsets and applying them.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.operators.lookup import Dimension, lookup
from tallystar.session import checkpoint

SortOrder = Sequence[Column | str]

# `monotonically_increasing_id` stores the row index within a partition in its lowest 33 bits.
_ROW_IN_PARTITION_MASK = (1 << 33) - 1


def add_row_numbers(
    df: DataFrame, order_by: SortOrder, output_col: str, after: int = 0
) -> DataFrame:
    """Add consecutive row numbers sorted by `order_by`, starting at `after` + 1.

    Tied rows get adjacent numbers. Large groups of ties are split across partitions to avoid
    overloading a single task.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_IN_PARTITION_MASK)
    partitioned_df = checkpoint(
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .select(
            *df.columns,
            F.spark_partition_id().alias("_range"),
            row_index.alias(output_col),
        )
    )
    offset = _compute_range_offset(partitioned_df, F.count("*"))
    return partitioned_df.withColumn(
        output_col, offset + F.col(output_col) + (after + 1)
    ).drop("_range")


def rank_rows(
    df: DataFrame, order_by: SortOrder, sort_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a one-based rank with gaps after ties, like SQL `RANK`, and sort by it.

    Args:
        sort_cols: Names of the columns in `order_by`, used to identify ties.
    """
    numbered_df = add_row_numbers(df, order_by, "_number").withColumn(
        "_tie", F.struct(*sort_cols)
    )
    ranks_df = numbered_df.groupBy("_tie").agg(F.min("_number").alias(output_col))
    return (
        lookup(numbered_df, Dimension(ranks_df, ["_tie"]))
        .select(*df.columns, output_col)
        .orderBy(output_col)
    )


def add_running_total(
    df: DataFrame, order_by: SortOrder, amount_col: str, output_col: str
) -> DataFrame:
    """Add the cumulative sum of the non-null column `amount_col`, including the current row.

    `order_by` must not have ties; aggregate by its columns first.
    """
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = checkpoint(partitioned_df)
    cumulative_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    offset = _compute_range_offset(partitioned_df, F.sum(amount_col))
    return partitioned_df.withColumn(
        output_col, offset + F.sum(amount_col).over(cumulative_window)
    ).drop("_range")


def _compute_range_offset(partitioned_df: DataFrame, subtotal_expr: Column) -> Column:
    num_partitions = partitioned_df.rdd.getNumPartitions()
    if num_partitions < 2:
        return F.lit(0)
    subtotals_df = partitioned_df.groupBy("_range").agg(subtotal_expr.alias("subtotal"))
    subtotals = dict(subtotals_df.collect())
    offsets = accumulate(
        (subtotals.get(index, 0) for index in range(num_partitions - 1)), initial=0
    )
    dtype = dict(subtotals_df.dtypes)["subtotal"]
    return F.expr(
        f"CAST(array({', '.join(map(str, offsets))}) AS array<{dtype}>)[_range]"
    )
