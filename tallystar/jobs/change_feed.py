"""Change data feed: row-level differences between two commits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.frames import union_all
from tallystar.schemas import STAR_TABLES, Table
from tallystar.sources.store import Snapshot


def row_changes(before: Snapshot, after: Snapshot, table: Table) -> DataFrame:
    """Return the primary key, `change` type, and `old` and `new` values of each changed row.

    Folders shared by both commits are skipped, so the cost scales with the data loaded between
    them rather than with the size of the fact table.
    """
    primary_key = table.primary_key
    row_struct = F.struct(*table.columns)
    old_df = before.read_unshared(table, after).select(
        primary_key, row_struct.alias("old")
    )
    new_df = after.read_unshared(table, before).select(
        primary_key, row_struct.alias("new")
    )
    change_type = F.when(F.isnull("old"), "inserted").when(F.isnull("new"), "deleted")
    changed_df = old_df.join(new_df, primary_key, "full").filter("NOT old <=> new")
    return changed_df.select(
        primary_key, change_type.otherwise("updated").alias("change"), "old", "new"
    )


def change_counts(before: Snapshot, after: Snapshot) -> DataFrame:
    """Count the inserted, updated and deleted rows in each star schema table."""
    changes_df = union_all(
        row_changes(before, after, table).select(
            F.lit(table.name).alias("table_name"), "change"
        )
        for table in STAR_TABLES
    )
    return changes_df.groupBy("table_name", "change").agg(
        F.count("*").alias("row_count")
    )
