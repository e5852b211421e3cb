"""Upsert helpers: update matched rows and find new rows to insert.

As with a unique constraint, a key that contains a null never matches. Such rows bypass the
joins, where they would all be shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.operators.lookup import fits_broadcast


def has_non_null_key(keys: Sequence[str]) -> Column:
    """Return a predicate that is true when all key columns are non-null."""
    return F.expr(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))


def update_matched_rows(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return all target rows, updated with the source's non-key columns where the keys match.

    Nulls in `source_df` also overwrite existing values. `source_df` must not have duplicate keys.
    """
    update_cols = [name for name in source_df.columns if name not in keys]
    if not update_cols:
        return target_df
    updates_df = source_df.select(*keys, F.struct(*update_cols).alias("_update"))
    update = F.col("_update")
    update_exprs = {
        c: F.when(update.isNull(), F.col(c)).otherwise(update[c]) for c in update_cols
    }
    updated_df = (
        target_df.filter(has_non_null_key(keys))
        .join(updates_df, list(keys), "left")
        .withColumns(update_exprs)
    )
    return updated_df.select(*target_df.columns).unionByName(
        target_df.filter(~has_non_null_key(keys))
    )


def find_new_rows(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the source rows that have no match in the target."""
    non_null_key_df = source_df.filter(has_non_null_key(keys))
    existing_keys_df = prefilter_stored_rows(
        target_df.select(*keys), non_null_key_df, keys
    )
    return source_df.filter(~has_non_null_key(keys)).unionByName(
        non_null_key_df.join(existing_keys_df, list(keys), "left_anti")
    )


def prefilter_stored_rows(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return a superset of the target rows that match a source row.

    If the source is small and the target is large, filter the target with a broadcast semi join
    so that a subsequent anti join or aggregation does not shuffle its unmatched rows.
    """
    source_keys_df = source_df.select(*keys)
    if not fits_broadcast(target_df.select(*keys)) and fits_broadcast(source_keys_df):
        return target_df.join(F.broadcast(source_keys_df), list(keys), "left_semi")
    return target_df
