"""Check the whole fact table after each load date without rescanning unchanged partitions.

Violation counts are computed once per partition and stored. Later checks sum these counts, so a
violation is reported until it is fixed. Orphaned rows are counted by key, because the date
dimension may later include them. Counts are recomputed whenever any job modifies their partition.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallystar.functions.dates import date_from_key
from tallystar.operators.frames import create_literal_df
from tallystar.plans.quality import FACT_FAILURE_CONDITIONS, get_dimension_keys
from tallystar.plans.star import FOREIGN_KEYS, StarSchema
from tallystar.schemas import DIM_DATE, FACT_SALES, Table
from tallystar.sources.store import Snapshot, Transaction

KEY_CHECKS = tuple(fk.fact_key for fk in FOREIGN_KEYS)
CHECKS = (*FACT_FAILURE_CONDITIONS, "not_empty", *KEY_CHECKS)

FACT_COUNTS = Table(
    "audit",
    "fact_tallies",
    {"check_name": "string", "key": "bigint", "facts": "bigint", "load_date": "date"},
)
CHECK_HISTORY = Table(
    "audit",
    "check_history",
    {
        "load_date": "date",
        "check_name": "string",
        "row_count": "bigint",
        "new_rows": "bigint",
        "passed": "boolean",
    },
)

# Commit metadata key for the fact folders that each load date's counts were computed from.
_COUNTED_FACTS_KEY = "tallied_facts"


class CheckResult(NamedTuple):
    """A check's row count as of a load date, and how many of those rows that load added."""

    load_date: date
    check_name: str
    row_count: int
    new_rows: int

    @property
    def passed(self) -> bool:
        return (self.row_count > 0) == (self.check_name == "not_empty")

    @property
    def is_own_fault(self) -> bool:
        """Whether the check fails because of this date's load, rather than only earlier loads."""
        return not self.passed and (self.new_rows > 0 or self.check_name == "not_empty")

    def __str__(self) -> str:
        return f"{self.load_date} {self.check_name}: {self.row_count} rows, {self.new_rows} new"


class CalendarExtension(NamedTuple):
    """The date dimension before a run, plus each batch's load date and the date range it adds."""

    before: DataFrame
    spans: Collection[tuple[date, date | None, date | None]]


def run_daily_checks(
    txn: Transaction,
    load_dates: Collection[date],
    calendar_extension: CalendarExtension,
) -> list[CheckResult]:
    """Evaluate all checks as of each date loaded by this transaction.

    Even if several dates were written in one pass, each is evaluated against the date dimension
    and facts as of that date, so that later loads cannot mask earlier failures.
    """
    star = StarSchema(txn).with_table(DIM_DATE, calendar_extension.before)
    folders = _folders_by_day(txn)
    counted_folders = txn.marks.get(_COUNTED_FACTS_KEY, {})
    unchanged_dates = [
        date.fromisoformat(day)
        for day in folders
        if folders[day] == counted_folders.get(day)
    ]
    new_counts_df = _count_facts(
        txn.read(
            FACT_SALES, set(map(date.fromisoformat, folders)) - set(unchanged_dates)
        )
    )
    unchanged_counts_df = txn.read(FACT_COUNTS).filter(
        F.col("load_date").isin(unchanged_dates)
    )
    txn.replace(
        FACT_COUNTS,
        _exclude_matched_keys(new_counts_df.unionByName(unchanged_counts_df), star),
    )
    txn.marks[_COUNTED_FACTS_KEY] = folders

    counts_df = txn.read(FACT_COUNTS).withColumn("is_replaced", F.lit(False))
    # Facts overwritten by a later load in this run still count towards the earlier load dates.
    base_folders = _folders_by_day(txn.base)
    if replaced_dates := [
        day for day in sorted(load_dates)[1:] if str(day) in base_folders
    ]:
        replaced_counts_df = _exclude_matched_keys(
            _count_facts(txn.base.read(FACT_SALES, replaced_dates)), star
        )
        counts_df = counts_df.unionByName(
            replaced_counts_df.withColumn("is_replaced", F.lit(True))
        )
    totals = _aggregate_by_resolution_date(counts_df, calendar_extension).collect()
    totals_by_check = {
        name: [row for row in totals if row.check_name == name] for name in CHECKS
    }
    return [
        _build_check_result(day, name, totals_by_check[name], load_dates)
        for day in sorted(load_dates)
        for name in CHECKS
    ]


def record_checks(txn: Transaction, results: Collection[CheckResult]) -> None:
    """Write the results to `CHECK_HISTORY`, replacing existing results for the same load dates."""
    results_df = create_literal_df(
        txn.spark, CHECK_HISTORY.ddl, [(*r, r.passed) for r in results]
    )
    load_dates = list({result.load_date for result in results})
    retained_df = txn.read(CHECK_HISTORY).filter(~F.col("load_date").isin(load_dates))
    # The table grows by only a few rows per day, so a single partition is enough.
    txn.replace(CHECK_HISTORY, retained_df.unionByName(results_df).coalesce(1))


def _folders_by_day(snapshot: Snapshot) -> dict[str, list[str]]:
    return {
        name.partition("=")[2]: [path.split("/")[-2] for path in paths]
        for name, paths in snapshot.partitions(FACT_SALES).items()
    }


def _count_facts(facts_df: DataFrame) -> DataFrame:
    """Count fact rows by load date, check and foreign key value in a single scan."""
    conditions = FACT_FAILURE_CONDITIONS | {"not_empty": "true"}
    flag_exprs = (
        f"if({condition}, 0L, NULL) AS {name}" for name, condition in conditions.items()
    )
    flagged_df = facts_df.selectExpr("load_date", *flag_exprs, *KEY_CHECKS)
    unpivoted_df = flagged_df.unpivot("load_date", CHECKS, "check_name", "key").filter(
        "key IS NOT NULL"
    )
    return unpivoted_df.groupBy("check_name", "key", "load_date").agg(
        F.count("*").alias("facts")
    )


def _exclude_matched_keys(counts_df: DataFrame, star: StarSchema) -> DataFrame:
    # Avoid an anti join: Spark could push it below the aggregation, where hot keys cause skew.
    dimension_keys_df = get_dimension_keys(star).withColumnRenamed(
        "key_column", "check_name"
    )
    joined_df = counts_df.join(dimension_keys_df, ["check_name", "key"], "left")
    return joined_df.filter("known IS NULL").drop("known")


def _aggregate_by_resolution_date(
    counts_df: DataFrame, calendar_extension: CalendarExtension
) -> DataFrame:
    """Sum the counts by `cured_on`, the first load date that added the missing date key."""
    is_date_check = F.col("check_name").isin(
        [fk.fact_key for fk in FOREIGN_KEYS if fk.table is DIM_DATE]
    )
    when_clauses = " ".join(
        f"WHEN day BETWEEN DATE '{start_date}' AND DATE '{end_date}' THEN DATE '{load_date}'"
        for load_date, start_date, end_date in sorted(
            span for span in calendar_extension.spans if all(span)
        )
    )
    resolution_date = F.expr(
        f"CASE {when_clauses} END" if when_clauses else "CAST(NULL AS date)"
    ).alias("cured_on")
    dated_df = counts_df.withColumn("day", F.when(is_date_check, date_from_key("key")))
    grouped = dated_df.groupBy(
        "check_name", "load_date", "is_replaced", resolution_date
    )
    return grouped.agg(F.sum("facts").alias("facts"))


def _build_check_result(
    as_of_date: date,
    check_name: str,
    totals: Iterable[Row],
    load_dates: Collection[date],
) -> CheckResult:
    def should_count(row: Row) -> bool:
        is_later_load = row.load_date > as_of_date and row.load_date in load_dates
        is_resolved = row.cured_on is not None and row.cured_on <= as_of_date
        return row.is_replaced == is_later_load and not is_resolved

    included_totals = list(filter(should_count, totals))
    new_rows = sum(row.facts for row in included_totals if row.load_date == as_of_date)
    return CheckResult(
        as_of_date, check_name, sum(row.facts for row in included_totals), new_rows
    )
