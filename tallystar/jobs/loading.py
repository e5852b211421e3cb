"""Load staged batches into the dimension and fact tables, individually or together."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable
from dataclasses import dataclass, field
from datetime import datetime
from enum import Enum

from pyspark.sql import DataFrame

from tallystar.functions.dates import has_invalid_dates, in_batches
from tallystar.jobs.checking import (
    CHECKS,
    KEY_CHECKS,
    CalendarExtension,
    run_daily_checks,
    record_checks,
)
from tallystar.jobs.screening import (
    BatchSummaries,
    ValidationResult,
    validate_dates,
    validate_staging_tables,
    validate_ids,
)
from tallystar.plans import dimensions, facts
from tallystar.plans.star import TableSource
from tallystar.schemas import (
    CUSTOMER,
    DIM_DATE,
    DIM_GEOGRAPHY,
    ENTITIES,
    FACT_SALES,
    LOADED_AT,
    ORDERS,
    PRODUCT,
    Entity,
    Table,
)
from tallystar.session import checkpoint, run_concurrently
from tallystar.sources.store import Store, Transaction

log = logging.getLogger(__name__)

# Metadata key listing the entities whose dimensions keep SCD Type 2 history.
_VERSIONED_ENTITIES_KEY = "versioned_entities"


class QualityGate(Enum):
    """Checks a batch's own facts must pass to be published. Dimensions are not rolled back."""

    OFF = ()
    FOREIGN_KEYS = KEY_CHECKS
    ALL = CHECKS


@dataclass
class LoadReport:
    """Summary of a load and the outcome of its batches.

    Attributes:
        verdict: The accepted batches and the rejection reasons for the rest.
        fact_rows: Number of fact rows written.
        failed_checks: Failed table-wide fact checks after each load day. These do not remove rows.
        line_counts: Number of lines in each source file, excluding the header, keyed by path.
    """

    verdict: ValidationResult = field(default_factory=ValidationResult)
    fact_rows: int = 0
    failed_checks: list[str] = field(default_factory=list)
    line_counts: dict[str, int] = field(default_factory=dict)

    @property
    def ok(self) -> bool:
        return not self.verdict.refusals and not self.failed_checks

    def log(self) -> None:
        for path, count in self.line_counts.items():
            log.info("%s has %d lines", path, count)
        accepted_count = len(self.verdict.accepted)
        batch_count = len(self.verdict.batches)
        log.info(
            "Loaded %d facts from %d of %d batches",
            self.fact_rows,
            accepted_count,
            batch_count,
        )
        if self.failed_checks:
            log.warning("Quality checks failed: %s", "; ".join(self.failed_checks))


def catch_up(
    store: Store,
    orders: DataFrame,
    customers: DataFrame,
    gate: QualityGate = QualityGate.OFF,
) -> LoadReport:
    """Load staged batches in a single commit and run quality checks for each day."""
    summaries, verdict = validate_staging_tables(orders, customers)
    report = LoadReport(verdict)
    if verdict.accepted:
        with store.transaction() as txn:
            calendar_extension = load_dimensions(txn, summaries)
            report = load_checked_facts(txn, orders, verdict, calendar_extension, gate)
    report.log()
    return report


def merge_batches(
    txn: Transaction, orders: DataFrame, customers: DataFrame
) -> LoadReport:
    """Load dimensions and then facts for all valid batches, without running quality checks."""
    summaries, verdict = validate_staging_tables(orders, customers)
    if not verdict.accepted:
        return LoadReport(verdict)
    load_dimensions(txn, summaries)
    return LoadReport(verdict, replace_facts(txn, orders, verdict.accepted))


def load_dimensions(txn: Transaction, delivery: BatchSummaries) -> CalendarExtension:
    """Write all four dimensions concurrently."""
    calendar = txn.read(DIM_DATE)
    spans, *_ = run_concurrently(
        txn.spark,
        [
            delivery.calendar_spans,
            lambda: _write_calendar(txn, delivery.spans),
            lambda: upsert_dimension(txn, delivery.seen[CUSTOMER], CUSTOMER),
            lambda: upsert_dimension(txn, delivery.seen[PRODUCT], PRODUCT),
            lambda: load_geography(txn, delivery.places),
        ],
    )
    return CalendarExtension(calendar, spans)


def load_checked_facts(
    txn: Transaction,
    orders: DataFrame,
    verdict: ValidationResult,
    growth: CalendarExtension,
    gate: QualityGate,
) -> LoadReport:
    """Write facts for the accepted batches, run daily quality checks and record the results.

    If a batch fails the quality gate, its day falls back to that day's previous batch, or else to
    its existing facts. Other days are not blocked.
    """
    applied = pending_batches = verdict.accepted
    results = []
    while latest_by_day := {batch.date(): batch for batch in sorted(verdict.accepted)}:
        if pending_batches:
            replace_facts(txn, orders, pending_batches, applied=applied)
        results, failures = run_daily_checks(txn, latest_by_day, growth), {}
        for result in results:
            if result.is_own_fault and result.check_name in gate.value:
                failures.setdefault(result.load_date, []).append(str(result))
        if not failures:
            record_checks(txn, results)
            break
        txn.revert_partitions(FACT_SALES, failures)
        verdict |= ValidationResult.reach(
            (), {latest_by_day[day]: "; ".join(failures[day]) for day in failures}
        )
        pending_batches, results = [
            batch for batch in verdict.accepted if batch.date() in failures
        ], []
    rows_written = sum(
        result.new_rows for result in results if result.check_name == "not_empty"
    )
    return LoadReport(
        verdict, rows_written, [str(result) for result in results if not result.passed]
    )


def load_calendar(txn: Transaction, orders: DataFrame) -> ValidationResult:
    """Extend the date dimension to cover the batches that have no invalid dates."""
    spans, verdict = validate_dates(orders)
    _write_calendar(txn, verdict.keep_accepted(spans))
    return verdict


def load_geography(txn: Transaction, orders: DataFrame) -> None:
    """Insert new locations into the geography dimension."""
    stored = txn.read(DIM_GEOGRAPHY)
    last_key = txn.last_key("geo_key")
    txn.replace(DIM_GEOGRAPHY, dimensions.extend_geography(stored, orders, last_key))


def load_entity(
    txn: Transaction, staged_df: DataFrame, entity: Entity
) -> ValidationResult:
    """Upsert customers or products from the batches that have no null or conflicting IDs."""
    updates_df, verdict = validate_ids(staged_df, entity)
    upsert_dimension(txn, verdict.keep_accepted(updates_df), entity)
    return verdict


def upsert_dimension(txn: Transaction, updates_df: DataFrame, entity: Entity) -> None:
    """Upsert staged rows into a dimension. IDs must be non-null and unique within each batch."""
    stored = txn.read(entity.dimension)
    txn.replace(entity.dimension, merge_dimension_rows(txn, stored, updates_df, entity))


def merge_dimension_rows(
    txn: Transaction, stored: DataFrame, updates_df: DataFrame, entity: Entity
) -> DataFrame:
    """Return the result of merging `updates_df` into the dimension rows in `stored`.

    Incoming IDs must be non-null and unique within each batch. `stored` may be the full dimension
    or a subset that includes all existing rows for those IDs.
    """
    is_versioned = entity in _get_versioned_entities(txn)
    merge_fn = (
        dimensions.add_versions if is_versioned else dimensions.overwrite_attributes
    )
    return merge_fn(stored, updates_df, entity, txn.last_key(entity.key))


def keep_history(txn: Transaction, entities: Iterable[Entity] = ENTITIES) -> None:
    """Make all later loads add versions (SCD Type 2) instead of overwriting attributes (Type 1).

    Facts then retain the segment and category they had at load time. The setting is persisted
    with the tables so that no job can accidentally overwrite the history.
    """
    names = {entity.name for entity in (*_get_versioned_entities(txn), *entities)}
    txn.marks[_VERSIONED_ENTITIES_KEY] = sorted(names)


def load_history(txn: Transaction, staged_df: DataFrame, entity: Entity) -> DataFrame:
    """Load customers or products as SCD Type 2, and enable history for all later loads.

    Null and conflicting IDs do not fail their batch. They are quarantined in an `audit` table,
    whose contents are returned.
    """
    keep_history(txn, [entity])
    key_summary_df = checkpoint(dimensions.summarize_business_keys(staged_df, entity))
    valid_df = key_summary_df.filter(~dimensions.has_key_conflict(entity))
    upsert_dimension(txn, valid_df.select(LOADED_AT, entity.id, "attributes.*"), entity)

    conflicts_df = dimensions.find_key_conflicts(key_summary_df, entity)
    quarantine_table = Table.like("audit", f"{entity.name}_ids_set_aside", conflicts_df)
    if count := txn.replace(quarantine_table, conflicts_df):
        log.warning(
            "%d %s ids were set aside in %s",
            count,
            entity.name,
            quarantine_table.full_name,
        )
    return txn.read(quarantine_table)


def load_facts(
    txn: Transaction, orders: DataFrame, keys_from: TableSource | None = None
) -> ValidationResult:
    """Load facts, rejecting batches with an invalid date on a line that matches its dimensions."""
    invalid_counts = dict(
        dimensions.compute_date_ranges(orders).select(LOADED_AT, "unreadable").collect()
    )
    verdict = ValidationResult.reach(invalid_counts, {})
    if batches_to_check := [batch for batch, count in invalid_counts.items() if count]:
        invalid_df = orders.filter(
            in_batches(batches_to_check) & has_invalid_dates(ORDERS.date_columns)
        )
        matched_df = facts.resolve_dimension_keys(invalid_df, keys_from or txn).filter(
            facts.is_matched()
        )
        counts_df = matched_df.groupBy(LOADED_AT).count()
        verdict |= ValidationResult.from_counts(
            counts_df, "matching order lines have unreadable dates"
        )
    replace_facts(txn, orders, verdict.accepted, keys_from)
    return verdict


def replace_facts(
    txn: Transaction,
    orders: DataFrame,
    batches: Collection[datetime],
    keys_from: TableSource | None = None,
    applied: Collection[datetime] = (),
) -> int:
    """Overwrite each batch's daily fact partition with its matched lines; return the row count.

    Only the latest batch of each day is read, since it would overwrite the earlier ones. Other
    partitions are neither read nor rewritten.

    Args:
        keys_from: Source of the dimension tables. Defaults to `txn`, whose dimensions are
            assumed to be up to date with all the batches.
        applied: Additional batches applied to those dimensions in the same pass.
    """
    latest_by_day = {batch.date(): batch for batch in sorted(batches)}
    order_lines = orders.filter(in_batches(latest_by_day.values()))
    if keys_from is None:
        resolved_df = facts.resolve_dimension_keys(
            order_lines, txn, {*batches, *applied}, _get_versioned_entities(txn)
        )
    else:
        resolved_df = facts.resolve_dimension_keys(order_lines, keys_from)
    return txn.replace_partitions(
        FACT_SALES, facts.to_facts(resolved_df), latest_by_day
    )


def _get_versioned_entities(txn: Transaction) -> list[Entity]:
    return [
        entity
        for entity in ENTITIES
        if entity.name in txn.marks.get(_VERSIONED_ENTITIES_KEY, ())
    ]


def _write_calendar(txn: Transaction, spans: DataFrame) -> None:
    txn.replace(DIM_DATE, dimensions.extend_calendar(txn.read(DIM_DATE), spans))
