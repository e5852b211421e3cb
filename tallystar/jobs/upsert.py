"""Upsert rows into any stored table, matching on the given key columns."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.errors import RejectedInputError
from tallystar.jobs.portions import TableSlice
from tallystar.operators.merge import (
    find_new_rows,
    has_non_null_key,
    update_matched_rows,
)
from tallystar.schemas import Table
from tallystar.session import checkpoint
from tallystar.sources.store import Transaction, conform_to_schema
from tallystar.sources.write_checks import enforce_constraints


def upsert(
    txn: Transaction,
    table: Table,
    rows: DataFrame,
    keys: Sequence[str],
    defaults: Mapping[str, Column] | None = None,
    sequence_by: str | None = None,
) -> int:
    """Update the supplied columns of matched rows, insert the rest and return the input row count.

    A row with a null in a key column never matches. If only key columns are supplied, missing rows
    are inserted and nothing else changes. Only the affected partitions or key buckets are
    rewritten.

    Args:
        keys: The merge key columns.
        defaults: Values, computed from the input row, for columns that are not supplied. They
            apply on insert only; other columns that are not supplied are inserted as null.
        sequence_by: A column that divides the input into successive batches. The result is the
            same as upserting them in ascending order, but the table is rewritten only once.

    Raises:
        RejectedInputError: If a column is unknown, a key column is missing, a batch contains
            duplicate keys, or a row with a non-null key has a null `sequence_by` value.
        ConstraintError: If the rows would violate a table constraint.
    """
    input_cols = rows.columns
    if not keys or not set(keys) <= set(input_cols):
        raise RejectedInputError(
            f"An upsert needs key columns that the input supplies, not {list(keys)}"
        )
    insert_defaults = {
        name: value
        for name, value in (defaults or {}).items()
        if name not in input_cols
    }
    rows = (
        conform_to_schema(rows, table).select(*input_cols).withColumns(insert_defaults)
    )
    deduped = checkpoint(
        _deduplicate_by_key(rows, keys, sequence_by, keep_first=insert_defaults)
    )

    row_count, duplicate_count, null_sequence_count = deduped.agg(
        F.sum("_rows"), F.count_if("_is_repeated"), F.count_if("_is_unplaced")
    ).first()
    if not row_count:
        return 0
    table_slice = TableSlice.concerning(txn, table, deduped, keys)
    stored = table_slice.read()
    latest = deduped.select(*rows.columns)
    if table.primary_key:
        # Check every row of a single batch so that duplicate keys count as constraint violations.
        to_validate = _fill_missing_columns(
            table, latest if sequence_by else rows, input_cols, stored, keys
        )
        enforce_constraints(
            table, to_validate, find_new_rows(txn.read(table), latest, keys)
        )
    if duplicate_count:
        raise RejectedInputError(
            f"The input has {duplicate_count} values of {list(keys)} more than once"
        )
    if null_sequence_count:
        raise RejectedInputError(
            f"The input has {null_sequence_count} values of {list(keys)} without {sequence_by}"
        )

    updated = update_matched_rows(stored, latest.select(*input_cols), keys)
    table_slice.replace(
        updated.unionByName(
            conform_to_schema(find_new_rows(latest, stored, keys), table)
        )
    )
    return row_count


def _fill_missing_columns(
    table: Table,
    rows: DataFrame,
    input_cols: Sequence[str],
    stored: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Fill missing columns from the matching stored row, or with insert values if unmatched."""
    if set(input_cols) == table.columns.keys():
        return rows
    existing_values = stored.drop(*(name for name in input_cols if name not in keys))
    updated = rows.select(*input_cols).join(existing_values, list(keys))
    return checkpoint(
        updated.unionByName(conform_to_schema(find_new_rows(rows, stored, keys), table))
    )


def _deduplicate_by_key(
    rows: DataFrame,
    keys: Sequence[str],
    sequence_by: str | None,
    keep_first: Collection[str],
) -> DataFrame:
    """Return one row per key, with the last batch's values and the first batch's defaults.

    Each key's row count and error flags are included so that validation needs no extra shuffle.
    """
    keyed_rows = rows.filter(has_non_null_key(keys))
    if sequence_by is None:
        deduped = _deduplicate_single_batch(keyed_rows, keys)
    else:
        deduped = _deduplicate_across_batches(keyed_rows, keys, sequence_by, keep_first)
    null_key_rows = rows.filter(~has_non_null_key(keys)).withColumn("_rows", F.lit(1))
    return deduped.unionByName(null_key_rows, allowMissingColumns=True)


def _deduplicate_single_batch(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(F.any_value(name).alias(name) for name in rows.columns if name not in keys),
        F.count("*").alias("_rows"),
        (F.count("*") > 1).alias("_is_repeated"),
        F.lit(False).alias("_is_unplaced"),
    )


def _deduplicate_across_batches(
    rows: DataFrame, keys: Sequence[str], sequence_by: str, keep_first: Collection[str]
) -> DataFrame:
    """Keep the latest row per key. Valid input has at most one row per key in each batch.

    This uses a window because grouping by batch and then by key would barely reduce the row count,
    and a task would hold every row several times, once in each aggregation's hash table.
    """
    window = Window.partitionBy(*keys).orderBy(sequence_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    row_number = F.row_number().over(window)
    ranked = rows.select(
        *(
            F.first(c).over(running_window).alias(c) if c in keep_first else c
            for c in rows.columns
        ),
        row_number.alias("_rows"),
        (F.dense_rank().over(window) < row_number).alias("_is_repeated"),
        F.bool_or(F.isnull(sequence_by)).over(running_window).alias("_is_unplaced"),
        F.lead(F.lit(False), default=True).over(window).alias("_is_last"),
    )
    return ranked.filter("_is_last").drop("_is_last")
