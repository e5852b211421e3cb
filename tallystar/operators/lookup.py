"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.operators.heavy_hitters import find_heavy_hitter_candidates
from tallystar.schemas import MAX_STRING_LENGTHS
from tallystar.session import get_shuffle_partitions

# Keys with more than this share of the rows are salted across multiple tasks.
HOT_KEY_SHARE = 0.002
# The broadcast threshold applies to compressed bytes. Allow the decoded size this multiple of it.
DECODED_SIZE_FACTOR = 8


class Dimension(NamedTuple):
    """The "one" side of a many-to-one join: a DataFrame that is unique on its join keys."""

    rows: DataFrame
    keys: Sequence[str]


def lookup(
    df: DataFrame,
    *dimensions: Dimension,
    how: str = "inner",
    spread_by: str | None = None,
) -> DataFrame:
    """Join each dimension to `df` on key columns with the same names.

    Dimensions within the session's broadcast threshold are broadcast. Larger ones use a salted
    shuffle join: one extra scan of the key columns finds the hot keys, whose rows are spread over
    all tasks with their dimension row replicated to each. Adaptive query execution cannot handle
    this skew, because it does not split a join whose other side is an aggregate.

    Args:
        how: "inner" drops unmatched rows and "left" keeps them. Null keys never match.
        spread_by: A column to salt by that varies within a hot key, such as the primary key.
            If omitted, the salt uses the input partition ID, which blocks predicate pushdown.
    """
    salt_source = F.spark_partition_id() if spread_by is None else F.xxhash64(spread_by)
    broadcast_dims, shuffle_dims = [], []
    for dimension in dimensions:
        (broadcast_dims if fits_broadcast(dimension.rows) else shuffle_dims).append(
            dimension
        )
    hot_hashes_per_dim = _find_hot_key_hashes(df, shuffle_dims)
    for dimension in broadcast_dims:
        df = df.join(F.broadcast(dimension.rows), list(dimension.keys), how)
    for dimension, hot_hashes in zip(shuffle_dims, hot_hashes_per_dim, strict=True):
        df = _salted_join(df, dimension, hot_hashes, salt_source, how)
    return df


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within `spark.sql.autoBroadcastJoinThreshold`.

    Spark's estimate comes from file sizes, in which long, repetitive values take almost no room.
    So columns without a length limit are also measured.
    """
    if not _is_estimate_within_threshold(df):
        return False
    size_exprs = [
        f"coalesce(sum(octet_length(CAST(`{name}` AS string))), 0)"
        for name, dtype in df.dtypes
        if name not in MAX_STRING_LENGTHS and re.search("string|array|map", dtype)
    ]
    decoded_bytes = (
        sum(df.coalesce(1).selectExpr(*size_exprs).first()) if size_exprs else 0
    )
    return decoded_bytes <= DECODED_SIZE_FACTOR * _get_broadcast_threshold(df)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate shown by `explain("cost")`; PySpark has no public API for it."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def _is_estimate_within_threshold(df: DataFrame) -> bool:
    return estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return df.sparkSession._jconf.autoBroadcastJoinThreshold()


def _find_hot_key_hashes(
    df: DataFrame, dimensions: Sequence[Dimension]
) -> list[list[int]]:
    if not dimensions:
        return []
    hash_exprs = (
        F.xxhash64(*dim.keys).alias(f"key_{i}") for i, dim in enumerate(dimensions)
    )
    return find_heavy_hitter_candidates(df.select(*hash_exprs), HOT_KEY_SHARE)


def _salted_join(
    df: DataFrame,
    dimension: Dimension,
    hot_hashes: Sequence[int],
    salt_source: Column,
    how: str,
) -> DataFrame:
    keys = list(dimension.keys)
    # Force a sort-merge join, or Spark would broadcast a dimension that is too large once decoded.
    dim_df = (
        dimension.rows.hint("merge")
        if _is_estimate_within_threshold(dimension.rows)
        else dimension.rows
    )
    if not hot_hashes:
        return df.join(dim_df, keys, how)
    num_partitions = get_shuffle_partitions(df.sparkSession)
    keys_sql = ", ".join(f"`{key}`" for key in keys)
    is_hot = F.expr(
        f"xxhash64({keys_sql}) IN ({', '.join(f'{value}L' for value in hot_hashes)})"
    )
    salt = F.when(is_hot, F.pmod(salt_source, num_partitions)).otherwise(0)
    salt_values = F.sequence(F.lit(0), F.when(is_hot, num_partitions - 1).otherwise(0))
    replicated_df = dim_df.withColumn("_salt", F.explode(salt_values))
    return (
        df.withColumn("_salt", salt)
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )
