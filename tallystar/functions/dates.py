"""Column expressions for date parsing, date keys, calendar attributes and load timestamps."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.schemas import LOADED_AT

# A cast alone would also accept a bare year, a time component, padding and five-digit years.
_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_SATURDAY = 5


def parse_date(column: str) -> Column:
    """Parse a year-month-day string as a date. Invalid input returns null instead of raising."""
    date_str = F.col(column)
    return F.when(date_str.rlike(_DATE_PATTERN), date_str.try_cast("date"))


def has_invalid_dates(columns: Iterable[str]) -> Column:
    """Flag rows where any of the columns contains an unparseable date. Nulls are allowed."""
    conditions = (F.isnotnull(name) & parse_date(name).isNull() for name in columns)
    return reduce(or_, conditions, F.lit(False))


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return (
        F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)
    ).cast("bigint")


def date_from_key(key_col: str) -> Column:
    """Convert a YYYYMMDD key to a date without a date dimension lookup; null if it is invalid."""
    year = f"{key_col} div 10000"
    month = f"mod({key_col} div 100, 100)"
    day = f"mod({key_col}, 100)"
    return F.expr(
        f"""CASE WHEN {year} NOT BETWEEN 1 AND 9999 OR {month} NOT BETWEEN 1 AND 12 THEN NULL
                 WHEN {day} BETWEEN 1 AND day(last_day(make_date({year}, {month}, 1)))
                 THEN make_date({year}, {month}, {day}) END"""
    )


def month_index(date_col: Column | str) -> Column:
    """Return the months since the start of year 0, so that consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def calendar_columns(date_col: str) -> list[Column]:
    """Build the date dimension columns. Weeks follow ISO 8601, and Monday is day 0."""
    return [
        date_key(date_col).alias("date_key"),
        F.col(date_col).alias("full_date"),
        F.year(date_col).alias("year"),
        F.quarter(date_col).alias("quarter"),
        F.month(date_col).alias("month"),
        F.date_format(date_col, "MMMM").alias("month_name"),
        F.weekofyear(date_col).alias("week"),
        F.weekday(date_col).alias("day_of_week"),
        F.date_format(date_col, "EEEE").alias("day_name"),
        (F.weekday(date_col) >= _SATURDAY).alias("is_weekend"),
    ]


def timestamp(moment: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal. `lit` would shift it from the system to the session zone."""
    return F.expr(_timestamp_sql(moment))


def in_batches(batch_timestamps: Iterable[datetime], column: str = LOADED_AT) -> Column:
    """Build a predicate matching rows where `column` is one of the batch load timestamps."""
    literals = ", ".join(map(_timestamp_sql, sorted(batch_timestamps)))
    return F.expr(f"{column} IN ({literals})" if literals else "false")


def _timestamp_sql(moment: datetime) -> str:
    return f"TIMESTAMP_NTZ '{moment.isoformat()}'"
