"""Parquet tables with atomic commits and snapshot isolation.

Plain Parquet cannot be overwritten safely: readers see partial output, and a crash loses the
table. Each write therefore goes to a new folder, and a versioned JSON manifest then commits the
list of folders for each table. Committed folders are immutable, so a running query keeps reading
the snapshot it started with. A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import asdict, dataclass, field
from datetime import date
from itertools import chain

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallystar.errors import RejectedInputError
from tallystar.operators.frames import create_literal_df
from tallystar.operators.layout import repartition_for_write
from tallystar.schemas import Table
from tallystar.sources.files import FileSystem
from tallystar.sources.write_checks import enforce_constraints

# The value of a table's partition column, or a tuple of values if it has several.
Partition = date | int | tuple

# Write folders use Hive-style partition names so that one scan can read many writes.
WRITE_ID = "write_id"
_WRITE_FOLDER = f"{WRITE_ID}="


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer commits while this transaction is open."""


@dataclass
class Manifest:
    """The store metadata saved with each commit.

    Attributes:
        folders: The active folders of each table, relative to the table's root folder.
        last_keys: The high-water mark of each surrogate key column.
        marks: Job progress markers, committed atomically with the rows that the jobs wrote.
    """

    folders: dict[str, list[str]] = field(default_factory=dict)
    last_keys: dict[str, int] = field(default_factory=dict)
    marks: dict[str, object] = field(default_factory=dict)


class Snapshot:
    """A consistent view of all tables in a store as of one commit."""

    def __init__(self, store: Store, version: int, manifest: Manifest):
        self.store = store
        self.spark = store.spark
        self.version = version
        self.manifest = manifest
        self.marks = manifest.marks

    def read(
        self, table: Table, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Read the table or the given partitions. A table that was never written is empty."""
        return self.read_folders(table, self.folders_of(table, partitions))

    def folders_of(
        self, table: Table, partitions: Iterable[Partition] | None = None
    ) -> list[str]:
        """Return the active folder paths of the table or the given partitions."""
        by_partition = self.partitions(table)
        names = (
            by_partition
            if partitions is None
            else _format_partition_names(table, partitions)
        )
        return [path for name in sorted(names) for path in by_partition.get(name, [])]

    def read_unshared(self, table: Table, other: Snapshot) -> DataFrame:
        """Read the table's folders that are in this snapshot but not in `other`."""
        paths, other_paths = (
            set(chain(*s.partitions(table).values())) for s in (self, other)
        )
        return self.read_folders(table, sorted(paths - other_paths))

    def partitions(self, table: Table) -> dict[str, list[str]]:
        """Group active folders by partition, e.g. `load_date=2025-01-21` ("" if unpartitioned)."""
        paths: dict[str, list[str]] = {}
        for folder in self.manifest.folders.get(table.full_name, []):
            path = f"{self.store.folder(table)}/{folder}"
            paths.setdefault(_parse_partition(folder), []).append(path)
        return paths

    def pieces(self, table: Table) -> dict[str, list[str]]:
        """Group active folders by write label ("" if unlabelled)."""
        paths: dict[str, list[str]] = {}
        for folder in self.manifest.folders.get(table.full_name, []):
            paths.setdefault(_parse_label(folder), []).append(
                f"{self.store.folder(table)}/{folder}"
            )
        return paths

    def last_key(self, column: str) -> int:
        """Return the high-water mark of a surrogate key without scanning the table."""
        return self.manifest.last_keys.get(column, 0)

    def read_folders(self, table: Table, paths: Collection[str]) -> DataFrame:
        """Read the given folders using the table's schema."""
        if not paths:
            return create_literal_df(self.spark, table.ddl)
        reader = self.spark.read.schema(table.ddl).option(
            "basePath", self.store.folder(table)
        )
        return reader.parquet(*paths).selectExpr(
            *(f"`{name}`" for name in table.columns)
        )


class Transaction(Snapshot):
    """Pending changes, visible only through this object until they are committed atomically.

    Columns are matched by name: missing columns become null, and unknown columns are rejected.
    Multi-partition writes are shuffled first, unless the caller marks them as already `grouped`.
    Different tables may be written from different threads.
    """

    def __init__(self, base: Snapshot):
        super().__init__(base.store, base.version + 1, deepcopy(base.manifest))
        self.base = base
        self._lock = threading.Lock()

    def append(self, table: Table, df: DataFrame, checked: bool = True) -> int:
        """Append `df` to the table and return the number of rows written.

        Raises:
            ConstraintError: If `checked` is true and the rows violate a table constraint.
        """
        folders, row_count = self._write(table, df, regroup=bool(table.partition_by))
        if not folders:
            return 0
        if checked and table.primary_key:
            written_df = self.read_folders(
                table, [f"{self.store.folder(table)}/{f}" for f in folders]
            )
            keys_generated = (
                table.identity == table.primary_key and table.identity not in df.columns
            )
            enforce_constraints(table, written_df, self.read(table), keys_generated)
        self.manifest.folders.setdefault(table.full_name, []).extend(folders)
        return row_count

    def replace(self, table: Table, df: DataFrame, grouped: bool = False) -> int:
        """Overwrite the table and return the row count. `df` may read from the same table."""
        folders, row_count = self._write(
            table, df, regroup=bool(table.partition_by) and not grouped
        )
        self.manifest.folders[table.full_name] = folders
        return row_count

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        partitions: Iterable[Partition],
        grouped: bool = False,
    ) -> int:
        """Overwrite the given partitions, clearing any that have no rows in `df`."""
        partitions = set(partitions)
        folders, row_count = self._write(
            table, df, regroup=len(partitions) > 1 and not grouped
        )
        if unexpected := {
            _parse_partition(f) for f in folders
        } - _format_partition_names(table, partitions):
            raise RejectedInputError(
                f"Rows for {table.full_name} also fall in {sorted(unexpected)}"
            )
        self.delete_partitions(table, partitions)
        self.manifest.folders[table.full_name].extend(folders)
        return row_count

    def replace_folders(
        self,
        table: Table,
        df: DataFrame,
        paths: Collection[str],
        label: Column | None = None,
    ) -> int:
        """Replace the given folders with `df`, leaving the rest of the table unchanged.

        Args:
            label: Splits the output into one folder per value. Values must be alphanumeric.
        """
        folders, row_count = self._write(table, df, bool(table.partition_by), label)
        self.delete_folders(table, paths)
        self.manifest.folders[table.full_name].extend(folders)
        return row_count

    def delete_folders(self, table: Table, paths: Collection[str]) -> None:
        """Remove folders from the table. This is a metadata-only operation."""
        removed = {path.removeprefix(f"{self.store.folder(table)}/") for path in paths}
        active = self.manifest.folders.get(table.full_name, [])
        self.manifest.folders[table.full_name] = [
            folder for folder in active if folder not in removed
        ]

    def delete_partitions(self, table: Table, partitions: Iterable[Partition]) -> None:
        """Remove partitions from the table. This is a metadata-only operation."""
        names = _format_partition_names(table, partitions)
        active = self.manifest.folders.get(table.full_name, [])
        self.manifest.folders[table.full_name] = [
            f for f in active if _parse_partition(f) not in names
        ]

    def revert(self, table: Table) -> None:
        """Roll back this transaction's changes to one table."""
        self.manifest.folders.pop(table.full_name, None)
        if (folders := self.base.manifest.folders.get(table.full_name)) is not None:
            self.manifest.folders[table.full_name] = list(folders)

    def revert_partitions(
        self, table: Table, partitions: Collection[Partition]
    ) -> None:
        """Roll back this transaction's changes to the given partitions."""
        self.delete_partitions(table, partitions)
        names = _format_partition_names(table, partitions)
        base_folders = self.base.manifest.folders.get(table.full_name, [])
        self.manifest.folders[table.full_name] += [
            f for f in base_folders if _parse_partition(f) in names
        ]

    def compact(self, table: Table) -> None:
        """Compact each partition that spans multiple folders into a single folder."""
        fragmented = {
            name: paths for name, paths in self.partitions(table).items() if paths[1:]
        }
        if not fragmented:
            return
        fragmented_df = self.read_folders(table, list(chain(*fragmented.values())))
        folders, _ = self._write(table, fragmented_df, regroup=True)
        active = self.manifest.folders[table.full_name]
        unchanged = [
            folder for folder in active if _parse_partition(folder) not in fragmented
        ]
        self.manifest.folders[table.full_name] = unchanged + folders

    def _write(
        self, table: Table, df: DataFrame, regroup: bool, label: Column | None = None
    ) -> tuple[list[str], int]:
        needs_identity = table.identity is not None and table.identity not in df.columns
        df = conform_to_schema(df, table)
        if regroup:
            df = repartition_for_write(df, table.partition_by)
        if needs_identity:
            # Keys are generated in the write task, whose output is committed once despite retries.
            next_key = self.last_key(table.identity) + 1
            df = df.withColumn(
                table.identity, F.monotonically_increasing_id() + next_key
            )

        observation = Observation()
        max_key_exprs = (F.max(key).alias(key) for key in table.surrogate_keys)
        df = df.observe(observation, F.count("*").alias("rows"), *max_key_exprs)
        write_id = f"{self.version}-{uuid.uuid4().hex[:12]}"
        output_path = f"{self.store.folder(table)}/{_WRITE_FOLDER}{write_id}"
        if label is None:
            df.write.partitionBy(*table.partition_by).parquet(output_path)
        else:
            labelled_df = df.withColumn(
                WRITE_ID, F.concat(F.lit(f"{write_id}_"), label)
            )
            writer = labelled_df.write.partitionBy(WRITE_ID, *table.partition_by)
            writer.parquet(self.store.folder(table), mode="append")
            output_path += "_*"

        metrics = observation.get
        with self._lock:
            for key in table.surrogate_keys:
                self.manifest.last_keys[key] = max(
                    self.last_key(key), metrics[key] or 0
                )
        if metrics["rows"] == 0:
            return [], 0
        depth = 1 + len(table.partition_by)
        leaf_folders = self.store.files.glob(
            output_path + "/*=*" * len(table.partition_by)
        )
        return [
            "/".join(leaf.path.split("/")[-depth:]) for leaf in leaf_folders
        ], metrics["rows"]


class Store:
    """A collection of versioned Parquet tables under one root location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.files = FileSystem(spark, location)
        self.location = self.files.absolute(location)
        commits = self.files.glob(f"{self.location}/_commits/*.json")
        latest_version = max(
            (int(commit.name.removesuffix(".json")) for commit in commits), default=0
        )
        self._latest = self.snapshot_at(latest_version)

    def folder(self, table: Table) -> str:
        return f"{self.location}/{table.layer}/{table.name}"

    def snapshot(self) -> Snapshot:
        """Return the latest committed snapshot. Use it for consistent reads across tables."""
        version = self._latest.version
        while self.files.exists(self._commit_file(version + 1)):
            version += 1
        if version != self._latest.version:
            self._latest = self.snapshot_at(version)
        return self._latest

    def snapshot_at(self, version: int) -> Snapshot:
        """Return the snapshot at the given version. Version 0 is the empty store."""
        content = (
            json.loads(self.files.read_text(self._commit_file(version)))
            if version
            else {}
        )
        return Snapshot(self, version, Manifest(**content))

    def read(
        self, table: Table, partitions: Iterable[Partition] | None = None
    ) -> DataFrame:
        """Read the table from the latest snapshot. Later commits do not affect the result."""
        return self.snapshot().read(table, partitions)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on exit, or is discarded if the block raises."""
        base = self.snapshot()
        txn = Transaction(base)
        yield txn
        if txn.manifest != base.manifest:
            self._publish(txn)

    def retired_folders(self, keep_versions: int) -> list[str]:
        """List superseded and orphaned write folders that no retained version references.

        The store never deletes data; the list is intended for a retention job.
        """
        latest_version = self.snapshot().version
        oldest_version = max(latest_version - max(keep_versions, 1) + 1, 0)
        referenced = {
            f"{self.location}/{table.replace('.', '/')}/{folder.partition('/')[0]}"
            for version in range(oldest_version, latest_version + 1)
            for table, folders in self.snapshot_at(version).manifest.folders.items()
            for folder in folders
        }
        writes = self.files.glob(f"{self.location}/*/*/{_WRITE_FOLDER}*")
        # Skip newer writes, which may belong to a transaction that is still open.
        return [
            w.path
            for w in writes
            if _parse_version(w.name) <= oldest_version and w.path not in referenced
        ]

    def _publish(self, txn: Transaction) -> None:
        temp_path = f"{self.location}/_commits/{uuid.uuid4().hex}.draft"
        self.files.create(temp_path, json.dumps(asdict(txn.manifest), indent=1))
        try:
            self.files.rename(temp_path, self._commit_file(txn.version))
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.location} changed during the transaction"
            ) from error

    def _commit_file(self, version: int) -> str:
        return f"{self.location}/_commits/{version:010d}.json"


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the columns of `df` to match the table's schema and column order."""
    input_cols = set(df.columns)
    if unknown_cols := input_cols - table.columns.keys():
        raise RejectedInputError(
            f"{table.full_name} has no column {', '.join(sorted(unknown_cols))}"
        )
    exprs = {name: f"`{name}`" for name in input_cols} | table.generated
    return df.selectExpr(
        *(
            f"CAST({exprs.get(c, 'NULL')} AS {dtype}) AS `{c}`"
            for c, dtype in table.columns.items()
        )
    )


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]


def _parse_label(folder: str) -> str:
    return folder.partition("/")[0].removeprefix(_WRITE_FOLDER).partition("_")[2]


def _parse_version(write_folder: str) -> int:
    return int(write_folder.removeprefix(_WRITE_FOLDER).partition("-")[0])


def _format_partition_names(table: Table, partitions: Iterable[Partition]) -> set[str]:
    partition_values = (p if isinstance(p, tuple) else (p,) for p in partitions)
    return {
        "/".join(
            f"{name}={value}"
            for name, value in zip(table.partition_by, values, strict=True)
        )
        for values in partition_values
    }
