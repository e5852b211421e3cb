"""Enforce not-null, length and uniqueness constraints on write, as a relational database does."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.errors import RejectedInputError
from tallystar.functions.cells import has_invalid_values
from tallystar.operators.lookup import Dimension, lookup
from tallystar.operators.merge import has_non_null_key, prefilter_stored_rows
from tallystar.schemas import Table


class Violations(NamedTuple):
    """Input row count and violation counts by constraint type. A row may violate several types."""

    input_rows: int
    null_rows: int = 0
    long_rows: int = 0
    clash_rows: int = 0


class ConstraintError(RejectedInputError):
    """Raised to reject an entire write. The message lists each violated constraint type."""

    def __init__(self, table: Table, violations: Violations):
        self.violations = violations
        total, *counts = violations
        reasons = (
            "lack a required value",
            "have text over its limit",
            "share a unique key",
        )
        details = (
            f"{count} {reason}"
            for count, reason in zip(counts, reasons, strict=True)
            if count
        )
        super().__init__(f"Of {total} rows for {table.full_name}, {', '.join(details)}")


def has_null_required_column(table: Table) -> Column:
    """Return a predicate for rows with a null in the primary key or another required column."""
    return ~has_non_null_key([table.primary_key, *table.required])


def exceeds_max_length(table: Table) -> Column:
    """Return a predicate for rows with a string that exceeds its column's maximum length."""
    string_cols = {
        name: dtype for name, dtype in table.columns.items() if dtype == "string"
    }
    return has_invalid_values(string_cols) if string_cols else F.lit(False)


def enforce_constraints(
    table: Table,
    new_df: DataFrame,
    existing_df: DataFrame,
    keys_generated: bool = False,
) -> None:
    """Raise `ConstraintError` if adding `new_df` to `existing_df` would violate a constraint.

    Args:
        new_df: The rows as they would be stored, with all of the table's columns.
        keys_generated: Whether the primary keys were just generated. If so, their uniqueness
            check is skipped, which saves a scan of `existing_df`.
    """
    keys = [
        key
        for key in (() if keys_generated else (table.primary_key,), table.unique)
        if key
    ]
    duplicates = [
        _find_duplicate_keys(new_df, existing_df, key, f"_clash_{i}")
        for i, key in enumerate(keys)
    ]
    is_duplicate = F.coalesce(*(f"_clash_{i}" for i in range(len(keys))), F.lit(False))
    count_exprs = map(
        F.count_if,
        (has_null_required_column(table), exceeds_max_length(table), is_duplicate),
    )
    violations = Violations(
        *lookup(new_df, *duplicates, how="left").agg(F.count("*"), *count_exprs).first()
    )
    if any(violations[1:]):
        raise ConstraintError(table, violations)


def _find_duplicate_keys(
    new_df: DataFrame, existing_df: DataFrame, key: Sequence[str], flag_col: str
) -> Dimension:
    new_keys, existing_keys = (
        df.filter(has_non_null_key(key)).select(*key) for df in (new_df, existing_df)
    )
    key_counts = (
        new_keys.unionByName(prefilter_stored_rows(existing_keys, new_keys, key))
        .groupBy(*key)
        .count()
    )
    return Dimension(
        key_counts.filter("count > 1").select(*key, F.lit(True).alias(flag_col)), key
    )
