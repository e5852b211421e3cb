"""The warehouse: a store whose tables and marts can be queried by name from SQL."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallystar.errors import RejectedInputError
from tallystar.operators.layout import can_write_without_shuffle
from tallystar.plans.marts import MARTS
from tallystar.plans.star import TableSource
from tallystar.schemas import STAGING_TABLES, STAR_TABLES, Table
from tallystar.session import run_concurrently
from tallystar.sources.store import WRITE_ID, Store, Transaction

TABLES = (*STAGING_TABLES, *STAR_TABLES)


class Warehouse(Store):
    """A store that syncs the `staging`, `dwh` and `datamart` databases with its committed folders.

    The storage location is the source of truth and the catalog only mirrors it, so `define` can
    rebuild the catalog in any session, with or without a metastore.

    Each table has two catalog entries. A backing table such as `dwh.fact_sales__files` has a
    partition for every folder ever registered, and the view `dwh.fact_sales` selects the active
    ones. New folders stay hidden until a single view update atomically swaps them in.

    Args:
        prefix: A database name prefix, so that one catalog can hold several warehouses.
    """

    def __init__(self, spark: SparkSession, location: str, prefix: str = ""):
        super().__init__(spark, location)
        self.prefix = prefix
        self._shown: dict[Table, list[str]] = {}

    @property
    def is_defined(self) -> bool:
        return self._shown.keys() >= set(TABLES)

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def sql_name(self, table: Table) -> str:
        return f"{self.database(table.layer)}.{table.name}"

    def view(self, name: str) -> DataFrame:
        """Read a mart view by name."""
        return self.spark.table(f"{self.database('datamart')}.{name}")

    def define(self) -> None:
        """Create any missing databases and tables, and create or replace the mart views."""
        self.expose(*TABLES)
        self._define_layer("datamart")
        for mart in MARTS:
            view = f"{self.database('datamart')}.{mart.name}"
            query = mart.view_text(self.database("dwh"))
            self.spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query}")

    def expose(self, *tables: Table) -> None:
        """Register stored tables, such as published marts, in the catalog and keep them in sync."""
        for layer in sorted({table.layer for table in tables}):
            self._define_layer(layer)
        committed_folders = self.snapshot().manifest.folders
        for table in tables:
            self._define_files(table)
            self._show(table, committed_folders.get(table.full_name, []))

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        with super().transaction() as txn:
            yield txn
        committed_folders = self.snapshot().manifest.folders
        for table, view_folders in list(self._shown.items()):
            if (
                active_folders := committed_folders.get(table.full_name, [])
            ) != view_folders:
                self._show(table, active_folders)

    def _define_layer(self, layer: str) -> None:
        name = self.database(layer)
        folder = f"{self.location}/{layer}"
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {name} COMMENT {_quote_sql_string(folder)} LOCATION {_quote_sql_string(folder)}"
        )
        if self.spark.catalog.getDatabase(name).description != folder:
            raise RejectedInputError(
                f"Database {name} does not belong to {self.location}; use a prefix"
            )

    def _define_files(self, table: Table) -> None:
        self.files.make_folder(self.folder(table))
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.sql_name(table)}__files "
            f"({table.ddl}, {WRITE_ID} string) USING parquet "
            f"PARTITIONED BY ({', '.join((WRITE_ID, *table.partition_by))}) "
            f"LOCATION {_quote_sql_string(self.folder(table))}"
        )

    def _show(self, table: Table, folders: list[str]) -> None:
        name = self.sql_name(table)
        if new_folders := sorted(set(folders) - set(self._shown.get(table, ()))):
            partition_specs = " ".join(map(_format_partition_spec, new_folders))
            self.spark.sql(
                f"ALTER TABLE {name}__files ADD IF NOT EXISTS {partition_specs}"
            )
        segment_exprs = ", ".join(
            f"concat('{c}=', {c})" for c in (WRITE_ID, *table.partition_by)
        )
        is_active = f"concat_ws('/', {segment_exprs}) IN ({', '.join(map(_quote_sql_string, folders))})"
        # "CREATE OR REPLACE" drops the view first, so concurrent readers could find it missing.
        view_exists = table in self._shown or self.spark.catalog.tableExists(name)
        self.spark.sql(
            f"{'ALTER VIEW' if view_exists else 'CREATE VIEW IF NOT EXISTS'} {name} AS "
            f"SELECT {', '.join(f'`{column}`' for column in table.columns)} "
            f"FROM {name}__files WHERE {is_active if folders else 'false'}"
        )
        self._shown[table] = folders


def copy_tables(source: TableSource, store: Store, tables: Iterable[Table]) -> None:
    """Overwrite the given tables in `store` with data from `source` in a single commit."""

    def copy_table(txn: Transaction, table: Table) -> None:
        df = source.read(table)
        txn.replace(
            table, df, grouped=can_write_without_shuffle(df, table.partition_by)
        )

    with store.transaction() as txn:
        run_concurrently(
            store.spark, [partial(copy_table, txn, table) for table in tables]
        )


def _quote_sql_string(value: str) -> str:
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def _format_partition_spec(name: str) -> str:
    pairs = (segment.split("=") for segment in name.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {_quote_sql_string(value)}' for column, value in pairs)})"
