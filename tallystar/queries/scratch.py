"""Scratch stores, warehouses and landing directories for a single run."""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

from tallystar.schemas import FEEDS, Feed, Table
from tallystar.session import new_scratch_path
from tallystar.sources.archive import Archive
from tallystar.sources.drops import Drop
from tallystar.sources.extract import Extract
from tallystar.sources.store import Store
from tallystar.warehouse import Warehouse, copy_tables


def create_scratch_store(spark: SparkSession) -> Store:
    return Store(spark, new_scratch_path(spark, "store"))


def copy_to_scratch_store(extract: Extract, *tables: Table) -> Store:
    """Create a scratch store seeded with copies of the given tables from the extract."""
    store = create_scratch_store(extract.spark)
    copy_tables(extract, store, tables)
    return store


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse with a unique database prefix to avoid name collisions."""
    return Warehouse(
        spark, new_scratch_path(spark, "warehouse"), f"run_{uuid.uuid4().hex[:12]}_"
    )


def restored_drops(
    spark: SparkSession, data_dir: str, feeds: Iterable[Feed] = FEEDS
) -> list[Drop]:
    """Restore archived drops as CSV files in a new landing directory and return them oldest first."""
    return Archive.open(Extract(spark, data_dir)).restore(
        new_scratch_path(spark, "landing"), feeds
    )
