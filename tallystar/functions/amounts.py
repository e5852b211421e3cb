"""Exact sums and ratios of decimal amounts."""

from __future__ import annotations

from collections.abc import Collection
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.schemas import MONEY_TYPE


def total(amount: Column | str) -> Column:
    """Return the sum as `MONEY_TYPE`, or null if there are no non-null values."""
    return F.sum(amount).cast(MONEY_TYPE)


def total_or_zero(amount: Column | str) -> Column:
    """Return the sum as `MONEY_TYPE`, or zero if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TYPE)


def ratio_sql(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for a ratio rounded once, half away from zero; null if the denominator is zero.

    Decimal division and `avg` already round their result, which can cause double rounding errors:
    0.51 / 101 becomes 0.005050 and then 0.0051 instead of 0.0050. Subtracting the remainder
    first truncates the quotient to `scale + 1` decimal places, so the division is exact.
    """
    step = Decimal(1).scaleb(-scale - 1)
    dividend = f"CAST({numerator} AS decimal(32,2))"
    divisor = f"nullif(CAST({denominator} AS decimal(26,2)), 0)"
    quotient = f"({dividend} - mod({dividend}, {divisor} * {step:f})) / {divisor}"
    return f"CAST(round({quotient}, {scale}) AS decimal(38,{scale}))"


def percent_sql(numerator: str, denominator: str) -> str:
    """Build SQL for `numerator` as a percentage of `denominator`, to two decimal places."""
    return ratio_sql(f"100 * ({numerator})", denominator, 2)


def ratio(numerator: str, denominator: str, scale: int) -> Column:
    """Return `ratio_sql` as a column expression."""
    return F.expr(ratio_sql(numerator, denominator, scale))


def percent(numerator: str, denominator: str) -> Column:
    """Return `percent_sql` as a column expression."""
    return F.expr(percent_sql(numerator, denominator))


def row_hash(columns: Collection[str]) -> Column:
    """Return a row hash in a type wide enough to be summed into a table checksum."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    return F.expr(f"CAST(xxhash64({hash_inputs}) AS decimal(28,0))")
