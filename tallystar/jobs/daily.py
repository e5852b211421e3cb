"""Daily job that loads CSV drops through staging into the star schema.

A run processes a single drop or a backlog. The result is the same as loading the drops
sequentially, but each table is written only once, so a backlog costs about as much as one large
drop.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import SparkSession

from tallystar.errors import DataError
from tallystar.jobs import loading
from tallystar.jobs.checking import CalendarExtension
from tallystar.jobs.loading import QualityGate, LoadReport
from tallystar.jobs.screening import (
    ValidationResult,
    validate_staging_tables,
    validate_batches,
)
from tallystar.jobs.staging import StagingResult, keep_batches, stage_files
from tallystar.schemas import DIM_DATE, FEEDS, STAGING_ORDERS, STAGING_TABLES, Feed
from tallystar.session import run_concurrently
from tallystar.sources.csv_files import count_lines
from tallystar.sources.drops import Drop, open_sources
from tallystar.sources.store import Transaction
from tallystar.warehouse import Warehouse

log = logging.getLogger(__name__)

# Metadata key for the currently staged run: its identity, validation result and completed phase.
_PROGRESS_KEY = "daily_load"


@dataclass(frozen=True)
class RetryPolicy:
    """Retry settings for failed steps. A `DataError` is never retried."""

    retries: int = 2
    delay_seconds: float = 300

    def run(self, step: Callable[[], None]) -> None:
        for _ in range(self.retries):
            try:
                return step()
            except DataError:
                raise
            except Exception:
                log.exception(
                    "A step failed; trying again in %s seconds", self.delay_seconds
                )
                time.sleep(self.delay_seconds)
        return step()


DEFAULT_RETRY = RetryPolicy()


class DailyLoad:
    """A single run of the daily load. Each step is atomic and idempotent.

    Invalid drops are reported and do not affect dimensions or facts. Valid drops are still loaded.

    Args:
        name: Distinguishes this run from other runs on the same drops.
        gate: The checks that a drop's facts must pass to be published. Other check failures
            are only reported.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        drops: Iterable[Drop],
        retry: RetryPolicy = DEFAULT_RETRY,
        name: str = "",
        gate: QualityGate = QualityGate.OFF,
    ):
        drops = sorted(drops)
        self.warehouse = warehouse
        self.retry = retry
        self.gate = gate
        self.report = LoadReport()
        self._last_staged: dict[str, str] = {}
        self._folders = {drop.loaded_at: drop.folder for drop in drops}
        self._identity = [
            name,
            *(f"{drop.folder} at {drop.loaded_at}" for drop in drops),
        ]
        if len(self._folders) < len(drops):
            raise ValueError("Each drop needs a load time of its own")

    @property
    def has_finished(self) -> bool:
        """Whether this run is the most recent one to have committed its facts."""
        return self._progress().get("stored") == "facts"

    def run(self, dimensions_only: bool = False) -> LoadReport:
        """Run the load, resuming from staging if it previously stopped before the fact load.

        Args:
            dimensions_only: Stop after the dimensions and defer the facts to a later run.
        """
        steps = [] if self.warehouse.is_defined else [self.warehouse.define]
        progress = self._progress()
        if progress.get("stored") == "dimensions":
            self.report.verdict = ValidationResult.from_json(progress["verdict"])
            self._last_staged = progress["last_staged"]
        else:
            steps += [self._stage, self._load_dimensions]
        if not dimensions_only:
            steps.append(self._load_facts)
        for step in steps:
            self.retry.run(step)
        self.report.log()
        return self.report

    def _stage(self) -> None:
        spark = self.warehouse.spark
        sources, presence_validation = validate_batches(
            self._folders, partial(open_sources, spark)
        )
        files = [file for by_feed in sources.values() for file in by_feed.values()]
        with self.warehouse.transaction() as txn:

            def stage_feed(feed: Feed) -> StagingResult:
                return stage_files(
                    txn,
                    feed,
                    {batch: by_feed[feed] for batch, by_feed in sources.items()},
                )

            txn.marks.pop(_PROGRESS_KEY, None)
            results = run_concurrently(
                spark, [partial(stage_feed, feed) for feed in FEEDS]
            )
            observed_counts = {
                path: n for result in results for path, n in result.line_counts.items()
            }
            counts = count_lines(spark, files, observed_counts)
        self.report.line_counts = {
            file.path: n for file, n in zip(files, counts, strict=True)
        }
        self.report.verdict = presence_validation
        for feed, (verdict, _) in zip(FEEDS, results, strict=True):
            self.report.verdict |= verdict
            if verdict.accepted:
                self._last_staged[feed.file_name] = max(verdict.accepted).isoformat()

    def _load_dimensions(self) -> None:
        verdict = self.report.verdict
        if not verdict.accepted or self._was_published("dimensions"):
            return
        with self.warehouse.transaction() as txn:
            staged_dfs = (
                verdict.keep_accepted(txn.read(table)) for table in STAGING_TABLES
            )
            summaries, content_validation = validate_staging_tables(*staged_dfs)
            self.report.verdict = verdict | content_validation
            if self.report.verdict.accepted:
                spans = filter(all, loading.load_dimensions(txn, summaries).spans)
                iso_spans = [[day.isoformat() for day in span] for span in spans]
                self._note(txn, "dimensions", before=txn.base.version, spans=iso_spans)

    def _load_facts(self) -> None:
        if self._was_published("facts"):
            return
        with self.warehouse.transaction() as txn:
            if progress := self._progress():
                verdict = ValidationResult.from_json(progress["verdict"])
                calendar_extension = self._growth(progress)
                orders = txn.read(STAGING_ORDERS)
                report = loading.load_checked_facts(
                    txn, orders, verdict, calendar_extension, self.gate
                )
                self.report = replace(report, line_counts=self.report.line_counts)
                self._note(txn, "facts")
            # Keep only the latest batch, since sequential loads would each overwrite staging.
            for feed in FEEDS:
                if latest_batch := self._last_staged.get(feed.file_name):
                    keep_batches(txn, feed, [datetime.fromisoformat(latest_batch)])

    def _was_published(self, phase: str) -> bool:
        """Return whether an earlier attempt committed `phase`, and repair the catalog if so."""
        if is_published := self._progress().get("stored") == phase:
            self.warehouse.define()
        return is_published

    def _growth(self, progress: dict) -> CalendarExtension:
        spans = [tuple(map(date.fromisoformat, span)) for span in progress["spans"]]
        return CalendarExtension(
            self.warehouse.snapshot_at(progress["before"]).read(DIM_DATE), spans
        )

    def _note(self, txn: Transaction, phase: str, **details: object) -> None:
        txn.marks[_PROGRESS_KEY] = details | {
            "run": self._identity,
            "verdict": self.report.verdict.to_json(),
            "last_staged": self._last_staged,
            "stored": phase,
        }

    def _progress(self) -> dict:
        progress = self.warehouse.snapshot().marks.get(_PROGRESS_KEY, {})
        return progress if progress.get("run") == self._identity else {}


def run_daily_load(
    spark: SparkSession,
    source_folder: str,
    location: str,
    loaded_at: datetime,
    prefix: str = "",
    retry: RetryPolicy = DEFAULT_RETRY,
    gate: QualityGate = QualityGate.OFF,
) -> LoadReport:
    """Load the `orders.csv` and `customers.csv` of a folder into the warehouse at `location`.

    Missing tables and views are created first. Running again with a load time on the same day
    replaces that day's facts. A load time with a zone is stored in UTC.
    """
    if loaded_at.tzinfo is not None:
        loaded_at = loaded_at.astimezone(UTC).replace(tzinfo=None)
    warehouse = Warehouse(spark, location, prefix)
    drop = Drop(loaded_at, source_folder)
    return DailyLoad(warehouse, [drop], retry, gate=gate).run()


def load_drops(
    warehouse: Warehouse,
    drops: Iterable[Drop],
    retry: RetryPolicy = DEFAULT_RETRY,
    gate: QualityGate = QualityGate.OFF,
) -> LoadReport:
    """Run the daily job for a backlog of drops."""
    return DailyLoad(warehouse, drops, retry, gate=gate).run()
