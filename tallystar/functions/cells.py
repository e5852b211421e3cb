"""Cast and validate CSV cells against the staging schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallystar.schemas import MAX_STRING_LENGTHS

# Casts alone would also accept "nan", "12.5f", tabs and non-ASCII digits.
_INTEGER = r"[+-]?[0-9]+"
_FRACTION = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_EXPONENT = r"([eE][+-]?[0-9]+)"


def cast_columns(columns: Mapping[str, str]) -> list[Column]:
    """Cast columns to their declared types. Invalid numeric values become null."""
    return [
        F.expr(f"{_cast_sql(name, data_type)} AS {name}")
        for name, data_type in columns.items()
    ]


def has_invalid_values(columns: Mapping[str, str]) -> Column:
    """Flag rows that have a null numeric value or an over-length string after `cast_columns`."""
    conditions = (
        _exceeds_max_length_sql(name) if data_type == "string" else f"{name} IS NULL"
        for name, data_type in columns.items()
    )
    return F.expr(" OR ".join(conditions))


def validation_error(name: str, data_type: str) -> Column:
    """Return the validation error code for a raw string value, or null if it is valid."""
    if data_type == "string":
        return F.expr(f"CASE WHEN {_exceeds_max_length_sql(name)} THEN 'too_long' END")
    pattern = _INTEGER if data_type == "int" else f"{_FRACTION}{_EXPONENT}?"
    return F.expr(f"""CASE WHEN {name} IS NULL THEN 'missing'
                 WHEN NOT {_matches_sql(name, pattern)} THEN 'not_a_number'
                 WHEN {_cast_sql(name, data_type)} IS NULL THEN 'out_of_range' END""")


def _cast_sql(name: str, data_type: str) -> str:
    if data_type == "string":
        return name
    cast_expr = f"try_cast({name} AS {data_type})"
    if data_type == "int":
        return f"CASE WHEN {_matches_sql(name, _INTEGER)} THEN {cast_expr} END"
    # Check the magnitude first so that extreme exponents like 1e-999999999 are never expanded.
    magnitude = f"abs(try_cast({name} AS double))"
    return f"""CASE WHEN {_matches_sql(name, _FRACTION)} THEN {cast_expr}
                    WHEN NOT {_matches_sql(name, _FRACTION + _EXPONENT)} THEN NULL
                    WHEN {magnitude} < 1e-38 THEN CAST(0 AS {data_type})
                    WHEN {magnitude} < 1e38 THEN {cast_expr} END"""


def _matches_sql(name: str, pattern: str) -> str:
    return rf"({name} RLIKE r'^ *{pattern} *\z')"


def _exceeds_max_length_sql(name: str) -> str:
    if (max_length := MAX_STRING_LENGTHS.get(name)) is None:
        return "false"
    # Byte length is O(1), so check it first and count code points only for the rare long values.
    return f"((octet_length({name}) > {max_length} AND length({name}) > {max_length}) IS TRUE)"
