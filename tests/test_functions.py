"""Tests for date functions, exact ratios, and field validation and casting."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tallystar.functions.amounts import percent, ratio, row_hash
from tallystar.functions.cells import has_invalid_values, validation_error, cast_columns
from tallystar.functions.dates import (
    calendar_columns,
    date_key,
    date_from_key,
    parse_date,
    timestamp,
)
from tallystar.operators.frames import create_literal_df
from tallystar.schemas import ORDERS
from tallystar.session import session_settings


def evaluate_column(spark, ddl, values, column):
    """Evaluate an expression on a single-column DataFrame and map each input to its result."""
    return dict(
        create_literal_df(spark, ddl, [(v,) for v in values])
        .select("*", column)
        .collect()
    )


def test_date_string_parses_to_date_key_or_null(spark):
    expected = {
        "2023-06-15": 20230615,
        "2021-01-01": 20210101,
        "2023-12-31": 20231231,
        "2023-6-5": 20230605,
        "2024-02-29": 20240229,
        "0001-01-01": 10101,
        "1582-10-10": 15821010,
    } | dict.fromkeys(
        [
            None,
            "",
            "not-a-date",
            "2023-02-30",
            "20230-1-1",
            "0000-01-01",
            "2023-06",
            "2023-06-15x",
        ]
        + [
            " 2023-06-15",
            "2023-06-15\n",
            "2023-06-15 10:00:00",
            "２０２３-06-15",
            "2023-006-15",
        ]
    )
    assert (
        evaluate_column(spark, "text string", expected, date_key(parse_date("text")))
        == expected
    )


def test_calendar_columns_match_python_in_non_utc_time_zone(spark):
    days = [date(2018, 10, 1) + timedelta(n) for n in range(2300)]
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        calendar = evaluate_column(
            spark, "day date", days, F.struct(*calendar_columns("day"))
        )
    for day, row in calendar.items():
        assert row.asDict() == {
            "date_key": int(f"{day:%Y%m%d}"),
            "full_date": day,
            "year": day.year,
            "quarter": (day.month + 2) // 3,
            "month": day.month,
            "month_name": f"{day:%B}",
            "week": int(f"{day:%V}"),
            "day_of_week": day.isoweekday() - 1,
            "day_name": f"{day:%A}",
            "is_weekend": f"{day:%a}" in ("Sat", "Sun"),
        }


def test_converts_date_key_to_date(spark):
    expected = {20240229: date(2024, 2, 29), 10101: date(1, 1, 1), None: None}
    assert (
        evaluate_column(spark, "key bigint", expected, date_from_key("key")) == expected
    )


def test_timestamp_literal_ignores_session_time_zone(spark):
    dst_gap_timestamp = datetime(2025, 3, 9, 2, 30, 0, 123)
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        (actual,) = spark.range(1).select(timestamp(dst_gap_timestamp)).first()
    assert actual == dst_gap_timestamp


def test_ratio_avoids_double_rounding(spark):
    discounts_df = create_literal_df(
        spark, "d decimal(5,2)", [(Decimal("0.51"),)] + [(Decimal(0),)] * 100
    )
    assert discounts_df.agg(ratio("sum(d)", "count(d)", 4)).first()[0] == Decimal(
        "0.0050"
    )


def test_percent_matches_exact_fractions(spark):
    rng = random.Random(1)
    cents = [(4000, 20000), (1, 20000), (-1, 20000), (1, -20001)]
    cents += [(10**18 - 1, 2 * 10**22), (10**22, 1)]
    cents += [(rng.randint(-(10**9), 10**9), rng.randint(1, 10**7)) for _ in range(500)]
    rows = [
        (Decimal(numerator).scaleb(-2), Decimal(denominator).scaleb(-2))
        for numerator, denominator in cents
    ]
    amounts_df = create_literal_df(
        spark, "part decimal(38,2), whole decimal(38,2)", rows
    )
    for numerator, denominator, actual in amounts_df.select(
        "*", percent("part", "whole")
    ).collect():
        exact_bps = 10_000 * Fraction(numerator) / Fraction(denominator)
        rounded_half_up = int(abs(exact_bps) + Fraction(1, 2)) * (
            1 if exact_bps > 0 else -1
        )
        assert Fraction(actual) * 100 == rounded_half_up


def test_percent_is_null_for_zero_or_null_denominator(spark):
    actual = evaluate_column(spark, "whole int", [0, None], percent("5", "whole"))
    assert actual == {0: None, None: None}


def test_row_hash_is_sensitive_to_null_position(spark):
    df = create_literal_df(spark, "a string, b string", [("x", None), (None, "x")])
    assert df.select(row_hash(["a", "b"])).distinct().count() == 2


CELL_PARSING_CASES = {
    "sales": {
        "1.005": Decimal("1.01"),
        "-0.125": Decimal("-0.13"),
        "1.00499999999999999999": Decimal("1.00"),
        "1250e-2": Decimal("12.50"),
        " +.5 ": Decimal("0.50"),
        "5.": Decimal("5.00"),
        "0e999": Decimal(0),
        "1e-999999999": Decimal(0),
        "9999999999.994": Decimal("9999999999.99"),
        None: "missing",
        **dict.fromkeys(["9999999999.995", "1e10", "1e2147483647"], "out_of_range"),
        **dict.fromkeys(
            ["", ".", "nan", "-inf", "12.5f", "1,204.50", "1_000"], "not_a_number"
        ),
        **dict.fromkeys(["\t1", "1\n", "١", "1e", "0x1"], "not_a_number"),
    },
    "quantity": {
        "+2": 2,
        " 007 ": 7,
        "-2147483648": -(2**31),
        "2147483648": "out_of_range",
        **dict.fromkeys(["5.0", "", "abc", "1e2"], "not_a_number"),
    },
    "region": {None: None, "": "", "🧰" * 50: "🧰" * 50, "x" * 50 + " ": "too_long"},
    "product_name": {"x" * 5000: "x" * 5000},
}


@pytest.mark.parametrize("name", CELL_PARSING_CASES)
def test_casts_values_or_reports_validation_error(spark, name):
    column_types = {name: ORDERS.columns[name]}
    raw_df = create_literal_df(
        spark, f"{name} string", [(text,) for text in CELL_PARSING_CASES[name]]
    )
    validated_df = raw_df.select(
        F.col(name).alias("text"),
        validation_error(name, column_types[name]),
        *cast_columns(column_types),
    ).withColumn("invalid", has_invalid_values(column_types))
    for text, error, value, is_invalid in validated_df.collect():
        assert (error or value) == CELL_PARSING_CASES[name][text]
        assert is_invalid == (error is not None)
