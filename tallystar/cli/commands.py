"""CLI command handlers. Each returns whether its data was accepted and passed all checks."""

from __future__ import annotations

import os
from argparse import Namespace as Arguments
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallystar.cli.choices import (
    QUALITY_GATES,
    MODELS,
    REPORTS,
    AUXILIARY_TABLES,
    STREAMS,
)
from tallystar.errors import RejectedInputError
from tallystar.jobs import daily, loading, publishing, repairs, takeover
from tallystar.jobs.change_feed import change_counts
from tallystar.jobs.database_sync import sync_database
from tallystar.jobs.flat_export import export_flat
from tallystar.jobs.quarantine import OUTCOMES, load_with_quarantine
from tallystar.plans import drop_checks, quality
from tallystar.plans.constraints import check_constraints
from tallystar.plans.marts import MARTS
from tallystar.plans.star import StarSchema
from tallystar.schemas import FACT_SALES, STAGING_ORDERS, STAGING_TABLES, STAR_TABLES
from tallystar.session import checkpoint
from tallystar.sources.archive import Archive
from tallystar.sources.drops import Drop, list_drops
from tallystar.sources.extract import Extract
from tallystar.sources.jdbc import Database
from tallystar.sources.store import Store
from tallystar.streaming.drops import watch_drops
from tallystar.streaming.inbox import read_inbox
from tallystar.warehouse import Warehouse, copy_tables

PASSWORD_VARIABLE = "TALLYSTAR_JDBC_PASSWORD"


def init(spark: SparkSession, args: Arguments) -> bool:
    """Create the tables and views, optionally importing a star schema from files or a database."""
    warehouse = _open_warehouse(spark, args)
    if args.extract or args.url:
        source = (
            Extract(spark, args.extract) if args.extract else _get_database(spark, args)
        )
        copy_tables(source, warehouse, STAR_TABLES)
    if args.keep_history:
        with warehouse.transaction() as txn:
            loading.keep_history(txn)
    return True


def load(spark: SparkSession, args: Arguments) -> bool:
    """Run the daily job on a folder that holds orders.csv and customers.csv."""
    loaded_at = args.loaded_at or datetime.now(UTC)
    retry = daily.RetryPolicy(delay_seconds=args.retry_delay)
    return daily.run_daily_load(
        spark,
        args.source,
        args.location,
        loaded_at,
        args.prefix,
        retry,
        QUALITY_GATES[args.gate],
    ).ok


def backfill(spark: SparkSession, args: Arguments) -> bool:
    """Run the daily job for the dated drops in a landing folder, oldest first."""
    retry = daily.RetryPolicy(delay_seconds=args.retry_delay)
    return daily.load_drops(
        _open_warehouse(spark, args),
        _list_drops(spark, args),
        retry,
        QUALITY_GATES[args.gate],
    ).ok


def quarantine(spark: SparkSession, args: Arguments) -> bool:
    """Load valid records from dated drops and quarantine the invalid ones."""
    warehouse = _open_warehouse(spark, args)
    archive = Archive.scan(spark, _list_drops(spark, args))
    load_with_quarantine(warehouse, archive)
    outcomes_df = warehouse.read(OUTCOMES, archive.days)
    _show(outcomes_df.orderBy("drop_date", "file_name", "outcome"), args)
    return True


def watch(spark: SparkSession, args: Arguments) -> bool:
    """Load each new drop in a landing folder exactly once."""
    retry = daily.RetryPolicy(delay_seconds=args.retry_delay)
    reports = []
    warehouse = _open_warehouse(spark, args)
    gate = QUALITY_GATES[args.gate]
    query = watch_drops(
        warehouse, args.landing, args.interval, retry, reports.append, gate
    )
    query.awaitTermination()
    return all(load_report.ok for load_report in reports)


def validate(spark: SparkSession, args: Arguments) -> bool:
    """Report invalid cells and the dated drops that would be rejected, without loading data."""
    archive = Archive.scan(spark, _list_drops(spark, args))
    error_counts_df = checkpoint(drop_checks.count_drop_errors(archive))
    _show(error_counts_df.orderBy("drop_date"), args)
    _show(drop_checks.find_invalid_cells(archive).drop("record_id"), args)
    return error_counts_df.filter("NOT sound").isEmpty()


def catch_up(spark: SparkSession, args: Arguments) -> bool:
    """Apply all batches from exported staging tables in one commit."""
    staging_dfs = map(Extract(spark, args.extract).read, STAGING_TABLES)
    return loading.catch_up(
        _open_warehouse(spark, args), *staging_dfs, QUALITY_GATES[args.gate]
    ).ok


def correct(spark: SparkSession, args: Arguments) -> bool:
    """Load exported order lines, replacing each order with its latest version."""
    orders_df = Extract(spark, args.extract).read(STAGING_ORDERS)
    with _open_warehouse(spark, args).transaction() as txn:
        rejected = repairs.replace_orders(txn, orders_df, keys_from=txn)
    return not rejected


def consolidate(spark: SparkSession, args: Arguments) -> bool:
    """Merge another branch's exported star schema into the warehouse."""
    branch = takeover.BranchExport(Extract(spark, args.extract), args.table_prefix)
    with _open_warehouse(spark, args).transaction() as txn:
        print(f"Added {takeover.merge_branch(txn, branch)} facts")
    return True


def stream(spark: SparkSession, args: Arguments) -> bool:
    """Run a streaming job that processes each Parquet file arriving in a folder exactly once."""
    job = STREAMS[args.job]
    store = Store(spark, args.output or args.location)
    job_args = [read_inbox(spark, args.inbox, job.table.ddl), store]
    if job.needs_star:
        job_args.append(StarSchema(Store(spark, args.location)))
    job.start(*job_args, interval=args.interval).awaitTermination()
    return True


def withdraw(spark: SparkSession, args: Arguments) -> bool:
    """Delete the fact table partition for one load date."""
    with _open_warehouse(spark, args).transaction() as txn:
        txn.delete_partitions(FACT_SALES, [args.day])
    return True


def remove_reloads(spark: SparkSession, args: Arguments) -> bool:
    """Remove fact rows that duplicate rows from an earlier load."""
    with _open_warehouse(spark, args).transaction() as txn:
        repairs.deduplicate_reloaded_facts(txn)
    return True


def repair_orphans(spark: SparkSession, args: Arguments) -> bool:
    """Add placeholder dimension members and missing dates to restore referential integrity."""
    with _open_warehouse(spark, args).transaction() as txn:
        repairs.repair_orphaned_facts(txn)
    return True


def compact(spark: SparkSession, args: Arguments) -> bool:
    """Compact the folders that streams and appends have added to each fact table partition."""
    with _open_warehouse(spark, args).transaction() as txn:
        txn.compact(FACT_SALES)
    return True


def check(spark: SparkSession, args: Arguments) -> bool:
    """Run quality and foreign key checks on all facts, and constraint checks on all tables."""
    star = _read_star(spark, args)
    quality.enforce_checks(
        quality.run_fact_checks(star.facts),
        quality.run_foreign_key_checks(star),
        check_constraints(star),
    )
    return True


def diff(spark: SparkSession, args: Arguments) -> bool:
    """Count the star schema rows inserted, updated and deleted by the latest commits."""
    store = Store(spark, args.location)
    latest = store.snapshot()
    baseline = store.snapshot_at(max(latest.version - args.commits, 0))
    _show(change_counts(baseline, latest).orderBy("table_name", "change"), args)
    return True


def sql(spark: SparkSession, args: Arguments) -> bool:
    """Run a SQL query against the staging, dwh and datamart databases or the auxiliary tables."""
    referenced_tables = (
        table for table in AUXILIARY_TABLES if table.full_name in args.query.lower()
    )
    _open_warehouse(spark, args).expose(*referenced_tables)
    _show_or_write(spark.sql(args.query), args)
    return True


def report(spark: SparkSession, args: Arguments) -> bool:
    """Generate a sales, customer, product, load or prediction report."""
    _show_or_write(REPORTS[args.name](_read_star(spark, args)), args)
    return True


def train(spark: SparkSession, args: Arguments) -> bool:
    """Train a customer model and save it in a new folder."""
    train_model, _ = MODELS[args.name]
    train_model(_read_star(spark, args), args.model)
    return True


def score(spark: SparkSession, args: Arguments) -> bool:
    """Score the current customer data with a saved model."""
    _, score_customers = MODELS[args.name]
    _show_or_write(score_customers(_read_star(spark, args), args.model), args)
    return True


def publish(spark: SparkSession, args: Arguments) -> bool:
    """Materialize the marts as tables and reconcile them against the fact table."""
    warehouse = _open_warehouse(spark, args)
    warehouse.expose(*(mart.table for mart in MARTS))
    with warehouse.transaction() as txn:
        publishing.store_marts(txn, StarSchema(txn))
    _show(publishing.reconcile_marts(txn, StarSchema(txn)), args)
    return True


def export(spark: SparkSession, args: Arguments) -> bool:
    """Export the star schema as one denormalized table and print the output path."""
    warehouse = _open_warehouse(spark, args)
    print(
        export_flat(warehouse, StarSchema(warehouse.snapshot()))
        or "There are no facts to export"
    )
    return True


def sync(spark: SparkSession, args: Arguments) -> bool:
    """Incrementally sync the star schema and marts to a relational database."""
    _show(sync_database(_read_star(spark, args), _get_database(spark, args)), args)
    return True


def retired(spark: SparkSession, args: Arguments) -> bool:
    """List the data folders that recent commits no longer reference, for a retention job."""
    for folder in Store(spark, args.location).retired_folders(args.keep):
        print(folder)
    return True


def _open_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    warehouse = Warehouse(spark, args.location, args.prefix)
    warehouse.define()
    return warehouse


def _read_star(spark: SparkSession, args: Arguments) -> StarSchema:
    snapshot = Store(spark, args.location).snapshot()
    # Don't treat a mistyped location as an empty warehouse: a sync would wipe the target database.
    if snapshot.version == 0:
        raise RejectedInputError(f"Nothing has been loaded into {args.location}")
    return StarSchema(snapshot)


def _get_database(spark: SparkSession, args: Arguments) -> Database:
    credentials = {"user": args.user, "password": os.environ.get(PASSWORD_VARIABLE)}
    properties = {
        name: value for name, value in credentials.items() if value is not None
    }
    return Database(spark, args.url, properties, args.connections)


def _list_drops(spark: SparkSession, args: Arguments) -> list[Drop]:
    drops = list_drops(spark, args.landing)
    return [drop for drop in drops if args.since <= drop.day <= args.until]


def _show(df: DataFrame, args: Arguments) -> None:
    df.show(args.rows, truncate=False)


def _show_or_write(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show(df, args)
