"""Decide which staged batches may be applied, before anything is written."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.errors import RejectedInputError
from tallystar.functions.dates import in_batches
from tallystar.operators.frames import create_literal_df
from tallystar.plans.dimensions import (
    compute_date_ranges,
    extract_dates_and_places,
    has_key_conflict,
    count_attribute_variants,
)
from tallystar.schemas import CUSTOMER, LOADED_AT, PRODUCT, Entity
from tallystar.session import checkpoint, run_concurrently

log = logging.getLogger(__name__)


class BatchRejection(NamedTuple):
    """Why a batch was not applied."""

    loaded_at: datetime
    reason: str


@dataclass(frozen=True)
class ValidationResult:
    """The batches that were examined, and the refusals among them."""

    batches: frozenset[datetime] = frozenset()
    refusals: tuple[BatchRejection, ...] = ()

    @classmethod
    def reach(
        cls, batches: Iterable[datetime], reasons: Mapping[datetime, str]
    ) -> ValidationResult:
        """Refuse those of the batches for which there is a reason, and log it."""
        refusals = tuple(BatchRejection(*each) for each in sorted(reasons.items()))
        for refusal in refusals:
            log.warning("Batch %s is refused: %s", *refusal)
        return cls(frozenset(batches), refusals)

    @classmethod
    def from_counts(cls, counts: DataFrame, fault: str) -> ValidationResult:
        """Judge by one row per batch, of `_loaded_at` and a count of faults."""
        faults = dict(counts.collect())
        return cls.reach(
            faults, {at: f"{count} {fault}" for at, count in faults.items() if count}
        )

    @classmethod
    def from_json(cls, stored: dict[str, list[str]]) -> ValidationResult:
        reasons = {datetime.fromisoformat(at): texts for at, texts in stored.items()}
        refusals = (
            BatchRejection(at, text) for at, texts in reasons.items() for text in texts
        )
        return cls(frozenset(reasons), tuple(refusals))

    def to_json(self) -> dict[str, list[str]]:
        """The reasons against each batch."""
        reasons = {at.isoformat(): [] for at in sorted(self.batches)}
        for at, reason in self.refusals:
            reasons[at.isoformat()].append(reason)
        return reasons

    def __or__(self, other: ValidationResult) -> ValidationResult:
        return ValidationResult(
            self.batches | other.batches, tuple(sorted(self.refusals + other.refusals))
        )

    @property
    def accepted(self) -> frozenset[datetime]:
        return self.batches - {refusal.loaded_at for refusal in self.refusals}

    def keep_accepted(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~in_batches(self.batches - self.accepted))


@dataclass(frozen=True)
class BatchSummaries:
    """The summaries of the accepted batches from which the dimensions are loaded.

    Attributes:
        places: The places that each batch names, with their regions. Repeats do no harm.
        spans: The first and last day of each batch.
        seen: The variants of each entity.
    """

    places: DataFrame
    spans: DataFrame
    seen: dict[Entity, DataFrame]

    def calendar_spans(self) -> list[tuple[date, date | None, date | None]]:
        """The load day of each batch, with its first and last day."""
        spans = self.spans.select(F.to_date(LOADED_AT), "first_day", "last_day")
        return list(map(tuple, spans.collect()))


def validate_batches[Given, Opened](
    inputs: Mapping[datetime, Given], attempt: Callable[[Given], Opened]
) -> tuple[dict[datetime, Opened], ValidationResult]:
    """The result of `attempt` for each batch, and a verdict against those that it refuses."""
    results, reasons = {}, {}
    for batch, given in inputs.items():
        try:
            results[batch] = attempt(given)
        except RejectedInputError as refusal:
            reasons[batch] = str(refusal)
    return results, ValidationResult.reach(inputs, reasons)


def validate_dates(
    orders: DataFrame, counted: bool = False
) -> tuple[DataFrame, ValidationResult]:
    """The `date_spans` of all batches, and a verdict against those with unreadable dates."""
    found = compute_date_ranges(orders, counted)
    # One row per batch, like the verdict. Held in the plan, they are read again without a job.
    spans = create_literal_df(
        orders.sparkSession, found.schema.toDDL(), found.collect()
    )
    counts = spans.select(LOADED_AT, "unreadable")
    return spans, ValidationResult.from_counts(
        counts, "order lines have unreadable dates"
    )


def validate_ids(
    staged: DataFrame, entity: Entity
) -> tuple[DataFrame, ValidationResult]:
    """The variants of all batches, and a verdict against those with null or conflicting ids."""
    seen = checkpoint(count_attribute_variants(staged, entity))
    ids = seen.groupBy(LOADED_AT, entity.id).agg(F.count("*").alias("variant_count"))
    counts = ids.groupBy(LOADED_AT).agg(F.count_if(has_key_conflict(entity)))
    return seen, ValidationResult.from_counts(
        counts, f"{entity.name} ids are null or conflicting"
    )


def validate_staging_tables(
    orders: DataFrame, customers: DataFrame
) -> tuple[BatchSummaries, ValidationResult]:
    """Screen both staging tables together: a batch with a fault in either is left out of both."""

    def places_and_spans() -> tuple[DataFrame, DataFrame, ValidationResult]:
        dates, places = extract_dates_and_places(orders)
        return places, *validate_dates(dates, counted=True)

    (places, spans, on_dates), (people, on_customers), (products, on_products) = (
        run_concurrently(
            orders.sparkSession,
            [
                places_and_spans,
                lambda: validate_ids(customers, CUSTOMER),
                lambda: validate_ids(orders, PRODUCT),
            ],
        )
    )
    verdict = on_dates | on_customers | on_products
    places, spans, people, products = map(
        verdict.keep_accepted, (places, spans, people, products)
    )
    return BatchSummaries(places, spans, {CUSTOMER: people, PRODUCT: products}), verdict
