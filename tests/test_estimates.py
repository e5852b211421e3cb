"""Tests for approximate aggregations, compared with exact results from DuckDB."""

from bisect import bisect_left, bisect_right

import pytest

from tallystar.plans.estimates import QUANTILES
from tallystar.queries import estimates
from tallystar.queries.expected import load_expected_sql
from tests.support import run_sql

FACTS_SUBQUERY = f"({load_expected_sql('linked_facts')})"


@pytest.fixture(params=["sample", "awkward", "empty"])
def folder(request, data_root):
    is_sample = request.param == "sample"
    return f"{data_root}/sf0.1" if is_sample else request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, folder):
    _, rows = run_sql(
        folder,
        f"""SELECT ['month_region', 'month', NULL, 'year'][grouping(month, region) + 1],
                   year, month, region,
                   count(*), count(DISTINCT order_id), count(DISTINCT customer_key)
            FROM {FACTS_SUBQUERY} WHERE has_date AND has_place GROUP BY year, ROLLUP (month, region)""",
    )
    expected = {row[:4]: row[4:] for row in rows}
    actual = {
        row[:4]: row[4:]
        for row in estimates.approx_distinct_buyers(spark, folder).collect()
    }
    assert actual.keys() == expected.keys()
    for group, counts in actual.items():
        assert counts[0] == expected[group][0]
        assert counts == pytest.approx(expected[group], rel=0.05)


def test_quantiles_are_order_values_within_rank_tolerance(spark, folder):
    _, rows = run_sql(
        folder,
        f"""SELECT segment, list(amount ORDER BY amount) FROM (
                SELECT segment, sum(sales) AS amount FROM {FACTS_SUBQUERY}
                WHERE has_customer AND order_id IS NOT NULL AND sales IS NOT NULL
                GROUP BY segment, order_id, customer_key
            ) GROUP BY segment""",
    )
    quantiles_df = estimates.approx_order_value_quantiles(spark, folder)
    actual = {row.segment: row for row in quantiles_df.collect()}
    assert actual.keys() == dict(rows).keys()
    for segment, values in rows:
        assert actual[segment].order_count == len(values)
        tolerance = 0.001 * len(values) + 1
        for name, probability in QUANTILES.items():
            value = actual[segment][name]
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * len(values)
                <= max_rank + tolerance
            )
