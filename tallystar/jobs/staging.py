"""Full refresh of a staging table from CSV files."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime, timedelta
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallystar.functions.cells import has_invalid_values, cast_columns
from tallystar.functions.dates import timestamp
from tallystar.jobs.screening import ValidationResult, validate_batches
from tallystar.schemas import LOADED_AT, Feed
from tallystar.sources.csv_files import (
    CsvFile,
    format_parse_errors,
    collect_parse_errors,
    get_observed_line_counts,
    read_cells,
)
from tallystar.sources.drops import Drop
from tallystar.sources.store import Store, Transaction

# Each batch's folder is labelled with its load time in microseconds since this epoch.
_EPOCH = datetime(1970, 1, 1)


class StagingResult(NamedTuple):
    """The validation result and the line counts of fully read files, keyed by path."""

    verdict: ValidationResult
    line_counts: dict[str, int]


def stage_files(
    txn: Transaction, feed: Feed, sources: Mapping[datetime, CsvFile]
) -> StagingResult:
    """Overwrite the feed's staging table from CSV files, one batch per file.

    An entire file is rejected if it is malformed, its header is missing a column or a value is
    invalid for its column. If no file is accepted, the table is left unchanged.

    The files are parsed and written in a single pass that also counts lines and errors. Each batch
    is written to its own folder, so a rejected batch can be dropped without rewriting the others.

    Args:
        sources: The files, keyed by batch load time.
    """
    readable, result = validate_batches(
        sources, lambda source: source.require(feed.columns)
    )
    content_result, line_counts = (
        _write(txn, feed, readable) if readable else (ValidationResult(), {})
    )
    result |= content_result
    if result.accepted:
        keep_batches(txn, feed, result.accepted)
    else:
        txn.revert(feed.staging)
    return StagingResult(result, line_counts)


def keep_batches(txn: Transaction, feed: Feed, batches: Collection[datetime]) -> None:
    """Drop everything except `batches` from a table written by `stage_files`. No data is moved."""
    retained_labels = {
        str((batch - _EPOCH) // timedelta(microseconds=1)) for batch in batches
    }
    to_delete = (
        paths
        for label, paths in txn.pieces(feed.staging).items()
        if label not in retained_labels
    )
    txn.delete_folders(feed.staging, list(chain(*to_delete)))


def refresh_staging(store: Store, drop: Drop, feed: Feed) -> ValidationResult:
    """Stage one file from a drop. A missing or rejected file is reported and changes nothing."""
    paths = {drop.loaded_at: drop.path(feed)}
    sources, result = validate_batches(
        paths, lambda path: CsvFile.open(store.spark, path)
    )
    with store.transaction() as txn:
        return result | stage_files(txn, feed, sources).verdict


def _write(
    txn: Transaction, feed: Feed, sources: Mapping[datetime, CsvFile]
) -> StagingResult:
    """Cast all records to the staging schema, write them and validate each file's contents."""
    batches = list(sources)
    files = list(sources.values())
    lineage = {
        LOADED_AT: F.get(
            F.array(*map(timestamp, batches)), F.col("file_id").cast("int")
        ),
        "_source_file": F.lit(feed.file_name),
    }
    lineage_cols = (
        value.alias(name)
        for name, value in lineage.items()
        if name in feed.staging.columns
    )
    invalid_sql = ", ".join(
        f"count_if(invalid AND file_id = {i})" for i in range(len(files))
    )
    line_metrics = Observation()
    error_metrics = Observation()
    df = (
        read_cells(txn.spark, files, feed.columns, lines=line_metrics)
        .select("file_id", "fault", *cast_columns(feed.columns), *lineage_cols)
        .withColumn("invalid", has_invalid_values(feed.columns))
        .observe(
            error_metrics,
            F.expr(f"array({invalid_sql}) AS invalid"),
            collect_parse_errors().alias("malformed"),
        )
        .select(*feed.staging.columns)
    )
    label = F.expr(
        f"string(timestampdiff(MICROSECOND, TIMESTAMP_NTZ '{_EPOCH}', {LOADED_AT}))"
    )
    txn.replace_folders(feed.staging, df, txn.folders_of(feed.staging), label)

    invalid_counts = enumerate(error_metrics.get["invalid"])
    reasons = {
        i: f"{count} records with invalid cells in {feed.file_name}"
        for i, count in invalid_counts
        if count
    }
    reasons |= format_parse_errors(error_metrics.get["malformed"], files)
    result = ValidationResult.reach(
        batches, {batches[i]: reason for i, reason in reasons.items()}
    )
    return StagingResult(result, get_observed_line_counts(line_metrics, files))
