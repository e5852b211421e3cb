"""Approximate distinct counts and quantiles, computed from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.plans.star import StarSchema, customer, order_date, place
from tallystar.schemas import MONEY_TYPE, Table

# 2**14 registers: at most 16 KB per sketch and a standard error of 0.8 percent.
SKETCH_PRECISION = 14
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

BUYER_SKETCHES = Table(
    "reporting",
    "buyer_sketches",
    {
        "year": "int",
        "month": "int",
        "region": "string",
        "line_count": "bigint",
        "orders": "binary",
        "customers": "binary",
    },
)


def build_buyer_sketches(star: StarSchema) -> DataFrame:
    """Build mergeable HyperLogLog sketches of orders and customers per month and region."""
    return (
        star.lines(order_date("year", "month"), place("region"))
        .groupBy("year", "month", "region")
        .agg(
            F.count("*").alias("line_count"),
            _build_hll_sketch("order_id").alias("orders"),
            _build_hll_sketch("customer_key").alias("customers"),
        )
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers per month and region, per month and per year."""
    levels = ["year", "month", "region"]
    grain = F.elt(
        F.bit_count(F.grouping_id()) + 1, *map(F.lit, ["month_region", "month", "year"])
    )
    estimates = sketches.groupingSets([levels, levels[:2], levels[:1]], *levels).agg(
        grain.alias("grain"),
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("orders")).alias("approx_orders"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
    )
    return estimates.select(
        "grain", *levels, "line_count", "approx_orders", "approx_customers"
    )


def estimate_order_value_quantiles(star: StarSchema) -> DataFrame:
    """Return the order count and approximate order value quantiles per customer segment."""
    orders = (
        star.lines(customer("segment"))
        .filter("order_id IS NOT NULL AND sales IS NOT NULL")
        .groupBy("order_id", "customer_key", "segment")
        .agg(F.sum("sales").alias("value"))
    )
    estimates = F.percentile_approx(
        "value", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return orders.groupBy("segment").agg(
        F.count("*").alias("order_count"),
        *(
            estimates[i].cast(MONEY_TYPE).alias(name)
            for i, name in enumerate(QUANTILES)
        ),
    )


def _build_hll_sketch(column: str) -> Column:
    # Hash first, because the sketch would otherwise skip empty strings as if they were null.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), SKETCH_PRECISION
    )
