"""Aggregations with exact distinct counts that shuffle less data than the naive plan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.operators.lookup import Dimension, fits_broadcast, lookup
from tallystar.session import materialize


def aggregate_by_dimension(
    df: DataFrame, dimension: Dimension, *agg_exprs: Column, also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the rows that match a dimension, grouped by the dimension's non-key columns.

    If the dimension is too large to broadcast, the rows are aggregated by key before the join.
    This avoids shuffling all rows for the join, salting hot keys and carrying wide attributes
    through the aggregation. Keys with identical attributes are first mapped to a canonical key,
    because distinct counts are not additive.

    Args:
        dimension: Must have a single key column.
        also_by: Additional columns of `df` to group by. Must be low-cardinality, such as months.
    """
    (key,) = dimension.keys
    attribute_cols = [name for name in dimension.rows.columns if name != key]
    if fits_broadcast(dimension.rows):
        joined_df = df.join(F.broadcast(dimension.rows), key)
        return joined_df.groupBy(*attribute_cols, *also_by).agg(*agg_exprs)

    # Wrap the attributes in a struct to make the join null-safe.
    members_df = dimension.rows.select(key, F.struct(*attribute_cols).alias("_group"))
    groups_df = materialize(
        members_df.groupBy("_group").agg(
            F.min(key).alias("_first"), F.count("*").alias("_keys")
        )
    )
    multi_key_groups_df = groups_df.filter("_keys > 1")
    canonical_key = F.col(key)
    if not multi_key_groups_df.isEmpty():
        multi_key_members_df = lookup(
            members_df, Dimension(materialize(multi_key_groups_df), ["_group"])
        )
        key_mapping_df = materialize(
            multi_key_members_df.filter(f"{key} <> _first").select(key, "_first")
        )
        df = lookup(df, Dimension(key_mapping_df, [key]), how="left")
        canonical_key = F.coalesce("_first", key)
    totals_df = df.groupBy(canonical_key.alias("_first"), *also_by).agg(*agg_exprs)
    # Force a sort-merge join, or Spark may broadcast the oversized table based on compressed size.
    return (
        groups_df.hint("merge")
        .join(totals_df, "_first")
        .select("_group.*", *totals_df.columns[1:])
    )


def rollup_with_distinct_counts(
    df: DataFrame,
    levels: Sequence[str],
    id_cols: Sequence[str],
    amount_cols: Sequence[str],
) -> DataFrame:
    """Roll up by `levels`, computing distinct counts of `id_cols` and sums of `amount_cols`.

    Spark's built-in plan shuffles every row once per depth and distinct count. This sorts each
    ID's finest-grained groups instead. The first level at which a group differs from the previous
    one is the minimum depth at which it is counted, so only a small table of partial aggregates
    is rolled up. Regardless of skew, an ID's window has no more rows than the result has groups.

    Returns:
        The rollup with `depth`, the number of levels a row is grouped by. Other levels are null.
    """
    sum_exprs = [F.sum(name).alias(name) for name in amount_cols]
    per_id_df = df.groupingSets(
        [[*levels, id_col] for id_col in id_cols], *levels, *id_cols
    ).agg(
        *(
            F.when(F.grouping(id_cols[0]) == 0, F.sum(name)).alias(name)
            for name in amount_cols
        )
    )
    id_window = Window.partitionBy(*id_cols).orderBy(*levels)
    min_depth = F.when(F.row_number().over(id_window) == 1, 0)
    for depth, level in enumerate(levels, 1):
        min_depth = min_depth.when(
            ~F.lag(level).over(id_window).eqNullSafe(F.col(level)), depth
        )
    partial_agg_df = (
        per_id_df.withColumn("_counts_from", min_depth)
        .groupBy(*levels, "_counts_from")
        .agg(*(F.count(name).alias(name) for name in id_cols), *sum_exprs)
        .withColumn("depth", F.expr(f"explode(sequence(0, {len(levels)}))"))
    )
    level_exprs = (
        F.expr(f"if(depth > {i}, {level}, NULL) AS {level}")
        for i, level in enumerate(levels)
    )
    count_exprs = (
        F.expr(f"sum(if(depth >= _counts_from, {name}, 0)) AS {name}")
        for name in id_cols
    )
    return partial_agg_df.groupBy("depth", *level_exprs).agg(*count_exprs, *sum_exprs)
