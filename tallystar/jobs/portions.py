"""Prune a table to the partitions or buckets for a set of keys, to avoid a full rewrite."""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.operators.lookup import estimate_size_bytes
from tallystar.operators.merge import has_non_null_key
from tallystar.schemas import Table
from tallystar.sources.store import Transaction

# Approximate maximum bucket size. Unpartitioned tables are hash-bucketed by key.
BUCKET_BYTES = 256 * 1024 * 1024
MIN_BUCKETS = 8


@dataclass(frozen=True)
class TableSlice:
    """A subset of a table's directories that includes every row matching the given keys."""

    changes: Transaction
    table: Table
    paths: list[str]
    bucket: Column | None = None

    @classmethod
    def concerning(
        cls, txn: Transaction, table: Table, source_df: DataFrame, keys: Sequence[str]
    ) -> TableSlice:
        """Select the partitions matching `source_df`, or its buckets if the table is unpartitioned.

        Directories that are not bucketed by these keys are also included. The first update
        therefore rewrites the whole table, as does the first one after it outgrows its buckets.
        """
        target_df = txn.read(table)
        if table.partition_by:
            matched_df = target_df.filter(has_non_null_key(keys)).join(
                source_df, list(keys), "left_semi"
            )
            partitions = matched_df.select(*table.partition_by).distinct().collect()
            return cls(txn, table, txn.folders_of(table, map(tuple, partitions)))

        num_buckets = MIN_BUCKETS
        size_bytes = estimate_size_bytes(target_df)
        while num_buckets * BUCKET_BYTES < size_bytes:
            num_buckets *= 4
        prefix = f"{zlib.crc32(','.join(keys).encode()):x}x{num_buckets}n"
        # Rows with null keys are never looked up, so hash all their columns to avoid bucket skew.
        row_hash = F.when(has_non_null_key(keys), F.xxhash64(*keys)).otherwise(
            F.xxhash64(*table.columns)
        )
        bucket = F.concat(F.lit(prefix), F.pmod(row_hash, num_buckets))
        bucket_ids = (
            source_df.filter(has_non_null_key(keys))
            .select(F.pmod(F.xxhash64(*keys), num_buckets))
            .distinct()
        )
        affected_buckets = {
            f"{prefix}{bucket_id}" for (bucket_id,) in bucket_ids.collect()
        }
        paths_by_label = txn.pieces(table)
        labels = [
            label
            for label in paths_by_label
            if label in affected_buckets or not label.startswith(prefix)
        ]
        return cls(txn, table, list(chain(*map(paths_by_label.get, labels))), bucket)

    def read(self) -> DataFrame:
        return self.changes.read_folders(self.table, self.paths)

    def replace(self, df: DataFrame) -> None:
        """Overwrite this slice with `df`, which must contain all of the table's columns."""
        if self.bucket is not None:
            df = df.withColumn("_bucket", self.bucket).hint("rebalance", "_bucket")
        self.changes.replace_folders(
            self.table, df.drop("_bucket"), self.paths, self.bucket
        )
