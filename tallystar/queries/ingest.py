"""CSV ingestion and export: validating, reading, staging and writing CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.functions.cells import cast_columns
from tallystar.jobs.screening import ValidationResult, validate_batches
from tallystar.jobs.staging import refresh_staging
from tallystar.operators.frames import create_literal_df, union_all
from tallystar.plans import drop_checks
from tallystar.queries.scratch import create_scratch_store, restored_drops
from tallystar.schemas import CUSTOMERS, ORDERS, STAGING_CUSTOMERS, STAGING_ORDERS
from tallystar.session import new_scratch_path
from tallystar.sources.archive import Archive
from tallystar.sources.csv_files import (
    CsvFile,
    format_parse_errors,
    collect_parse_errors,
    read_cells,
    write_csv,
)
from tallystar.sources.extract import Extract


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each drop contains both files, along with their line and record counts."""
    return drop_checks.count_file_rows(Archive.open(Extract(spark, data_dir)))


def validate_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which drops the daily load would reject, with counts by error type."""
    return drop_checks.count_drop_errors(Archive.open(Extract(spark, data_dir)))


def invalid_cell_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every cell that staging would reject, so the source can be fixed in one pass."""
    return drop_checks.find_invalid_cells(Archive.open(Extract(spark, data_dir)))


def read_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw values from all order files. Rejected files are logged and skipped."""
    drops = restored_drops(spark, data_dir, [ORDERS])
    paths = {drop.loaded_at: drop.path(ORDERS) for drop in drops}
    files_by_batch, _ = validate_batches(
        paths, lambda path: CsvFile.open(spark, path).require(ORDERS.columns)
    )
    batches = list(files_by_batch)
    csv_files = list(files_by_batch.values())
    raw_df = read_cells(spark, csv_files, ORDERS.columns)
    parse_errors = format_parse_errors(
        raw_df.agg(collect_parse_errors()).first()[0], csv_files
    )
    ValidationResult.reach(
        batches, {batches[file_id]: reason for file_id, reason in parse_errors.items()}
    )
    drop_dates = F.lit([batch.date() for batch in batches]).cast("array<date>")
    return raw_df.filter(~F.col("file_id").isin(list(parse_errors))).select(
        F.get(drop_dates, F.col("file_id").cast("int")).alias("drop_date"),
        *ORDERS.columns,
    )


def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each drop's orders in sequence and union the snapshots after each accepted file."""
    store = create_scratch_store(spark)
    snapshots = [store.read(STAGING_ORDERS)]
    for drop in restored_drops(spark, data_dir, [ORDERS]):
        if refresh_staging(store, drop, ORDERS).accepted:
            snapshots.append(store.read(STAGING_ORDERS))
    return union_all(snapshots)


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage customers drop by drop and union the snapshots after each, accepted or rejected."""
    store = create_scratch_store(spark)
    snapshots = [create_literal_df(spark, f"after_drop date, {STAGING_CUSTOMERS.ddl}")]
    for drop in restored_drops(spark, data_dir, [CUSTOMERS]):
        refresh_staging(store, drop, CUSTOMERS)
        snapshots.append(
            store.read(STAGING_CUSTOMERS).withColumn("after_drop", F.lit(drop.day))
        )
    return union_all(snapshots)


def export_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the staged orders in the loader's CSV format and read them back."""
    export_path = f"{new_scratch_path(spark, 'export')}/{ORDERS.file_name}"
    orders_df = Extract(spark, data_dir).read(STAGING_ORDERS).select(*ORDERS.columns)
    well_formed = write_csv(orders_df, export_path)
    exported_file = CsvFile.open(spark, export_path, well_formed)
    return exported_file.cells(ORDERS.columns).select(*cast_columns(ORDERS.columns))
