"""Reports on revenue and fulfilment over time, by region and by category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from tallystar.functions.amounts import percent, ratio, total, total_or_zero
from tallystar.operators.grouping import rollup_with_distinct_counts
from tallystar.plans.marts import MONTHLY_SALES
from tallystar.plans.star import (
    StarSchema,
    customer,
    order_date,
    place,
    product,
    ship_date,
)
from tallystar.schemas import DIM_DATE, DIM_GEOGRAPHY, MONEY_TYPE
from tallystar.session import checkpoint

SUBTOTAL_LEVELS = ("year", "quarter", "category", "region")
REVENUE_TREND_DAYS = 7
ACTIVE_CUSTOMER_DAYS = 28

DISCOUNT_BAND = """CASE WHEN discount IS NULL OR discount NOT BETWEEN 0 AND 1 THEN 'invalid'
                        WHEN discount = 0 THEN 'none'
                        WHEN discount <= 0.15 THEN 'low'
                        WHEN discount <= 0.35 THEN 'medium'
                        ELSE 'high' END"""


def ranked_monthly_revenue(star: StarSchema) -> DataFrame:
    """Return monthly sales sorted by month and descending revenue, with a global `sort_rank`."""
    month_cols = ["year", "month"]
    monthly_df = checkpoint(
        MONTHLY_SALES.over(star).select(
            *month_cols, "region", "total_revenue", "profit_margin_pct"
        )
    )
    # One row per month, so both the unpartitioned window and the broadcast stay small.
    rank_offset = F.sum("count").over(Window.orderBy(*month_cols)) - F.col("count")
    offsets_df = (
        monthly_df.groupBy(*month_cols)
        .count()
        .select(*month_cols, rank_offset.alias("earlier_rows"))
    )
    month_window = Window.partitionBy(*month_cols).orderBy(
        F.desc_nulls_first("total_revenue")
    )
    rank = (F.col("earlier_rows") + F.rank().over(month_window)).alias("sort_rank")
    return (
        monthly_df.join(F.broadcast(offsets_df), month_cols)
        .select(*monthly_df.columns, rank)
        .orderBy("sort_rank")
    )


def subtotals(star: StarSchema) -> DataFrame:
    """Roll up sales by year, quarter, category and region, with a subtotal at every `depth`."""
    lines_df = star.lines(
        order_date("year", "quarter"), product("category"), place("region")
    )
    rollup_df = rollup_with_distinct_counts(
        lines_df,
        SUBTOTAL_LEVELS,
        ["order_id", "customer_key"],
        ["quantity", "sales", "profit"],
    )
    return rollup_df.selectExpr(
        "depth",
        *SUBTOTAL_LEVELS,
        "order_id AS orders_count",
        "customer_key AS customer_count",
        "quantity AS units_sold",
        f"CAST(sales AS {MONEY_TYPE}) AS total_revenue",
        f"CAST(profit AS {MONEY_TYPE}) AS total_profit",
    )


def growth(star: StarSchema) -> DataFrame:
    """Compute month-over-month and year-over-year revenue growth per category and region."""
    monthly_df = (
        star.lines(order_date("year", "month"), product("category"), place("region"))
        .groupBy("category", "region", "year", "month")
        .agg(total_or_zero("sales").alias("revenue"))
    )
    month_window = Window.partitionBy("category", "region").orderBy(
        F.expr("year * 12 + month")
    )
    ytd_window = Window.partitionBy("category", "region", "year").orderBy("month")

    def percent_change(baseline_col: str) -> Column:
        return percent(f"revenue - {baseline_col}", f"abs({baseline_col})")

    return monthly_df.withColumns(
        {
            "ytd_revenue": F.sum("revenue").over(ytd_window),
            "previous_month_revenue": F.max("revenue").over(
                month_window.rangeBetween(-1, -1)
            ),
            "previous_year_revenue": F.max("revenue").over(
                month_window.rangeBetween(-12, -12)
            ),
        }
    ).withColumns(
        {
            "mom_pct": percent_change("previous_month_revenue"),
            "yoy_pct": percent_change("previous_year_revenue"),
        }
    )


def profitability_by_discount(star: StarSchema) -> DataFrame:
    """Compute margin and count loss-making lines per category, segment and discount band."""
    return (
        star.lines(product("category"), customer("segment"))
        .groupBy("category", "segment", F.expr(DISCOUNT_BAND).alias("discount_band"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("profit") < 0).alias("loss_lines"),
            total("sales").alias("total_revenue"),
            total("profit").alias("total_profit"),
        )
        .withColumn("profit_margin_pct", percent("total_profit", "total_revenue"))
    )


def lead_times(star: StarSchema) -> DataFrame:
    """Summarize order-to-ship days per ship mode and region, with exact percentiles.

    Percentiles are computed from a histogram with one row per lead time, which avoids sorting
    or collecting each group's fact rows.
    """
    group_cols = ["ship_mode", "region"]
    ship_dates_df = star.dimension(ship_date("full_date AS shipped_on")).rows
    histogram_df = (
        star.lines(order_date("full_date AS ordered_on"), place("region"))
        .groupBy(*group_cols, "ordered_on", "ship_date_key")
        .count()
        .join(ship_dates_df, "ship_date_key", "left")
        .groupBy(*group_cols, F.datediff("shipped_on", "ordered_on").alias("days"))
        .agg(F.sum("count").alias("lines"))
        .withColumn("timed", F.expr("if(days >= 0, lines, NULL)"))
    )
    group_window = Window.partitionBy(*group_cols)
    cumulative_df = histogram_df.withColumns(
        {
            "up_to_here": F.sum("timed").over(group_window.orderBy("days")),
            "all_timed": F.sum("timed").over(group_window),
        }
    )

    def percentile(rank: int) -> Column:
        return F.expr(
            f"min(days) FILTER (WHERE 100 * up_to_here >= {rank} * all_timed)"
        )

    return cumulative_df.groupBy(*group_cols).agg(
        F.sum("lines").alias("line_count"),
        F.expr("sum(if(days IS NULL, lines, 0)) AS unshipped_lines"),
        F.expr("sum(if(days < 0, lines, 0)) AS negative_lines"),
        ratio("sum(days * timed)", "sum(timed)", 2).alias("avg_days"),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
        percentile(100).alias("max_days"),
    )


def backlog(star: StarSchema) -> DataFrame:
    """Return the count and revenue of ordered but unshipped lines for every calendar day.

    Each line adds a positive delta on its order date and a negative one on its ship date, so a
    running sum gives the daily backlog without a range join to the calendar.
    """
    ship_dates_df = star.dimension(ship_date("full_date AS shipped_on")).rows
    intervals_df = (
        star.lines(order_date("full_date AS ordered_on"))
        .groupBy("ordered_on", "ship_date_key")
        .agg(F.count("*").alias("lines"), F.sum("sales").alias("sales"))
        .join(ship_dates_df, "ship_date_key", "left")
        .filter("shipped_on IS NULL OR shipped_on > ordered_on")
    )
    deltas_df = intervals_df.selectExpr("""stack(2, ordered_on, lines, sales,
                    shipped_on, -lines, -sales) AS (full_date, lines, sales)""").filter(
        "full_date IS NOT NULL"
    )
    date_spine_df = star.read(DIM_DATE).selectExpr("full_date", "0L AS lines")
    daily_df = _union_and_group(["full_date"], deltas_df, date_spine_df).agg(
        F.sum("lines").alias("lines"), total_or_zero("sales").alias("sales")
    )
    # One row per day remains, so the unpartitioned window stays small.
    running_window = Window.orderBy("full_date")
    return daily_df.select(
        "full_date",
        F.sum("lines").over(running_window).alias("open_lines"),
        F.sum("sales").over(running_window).alias("open_revenue"),
    )


def daily_trend(star: StarSchema) -> DataFrame:
    """Return gap-filled daily revenue per region, with rolling revenue and active customers.

    Each purchase starts an activity interval that ends after `ACTIVE_CUSTOMER_DAYS` or at the
    customer's next purchase, if sooner. A customer's intervals never overlap, so a running sum of
    starts and ends gives the exact distinct count without exploding facts across later days.
    """
    purchases_df = (
        star.lines(order_date("unix_date(full_date) AS day"), place("region"))
        .groupBy("region", "customer_key", "day")
        .agg(F.sum("sales").alias("sales"))
    )
    next_purchase_day = F.lead("day").over(
        Window.partitionBy("region", "customer_key").orderBy("day")
    )
    deltas_df = purchases_df.withColumns(
        {
            "until": F.least(F.col("day") + ACTIVE_CUSTOMER_DAYS, next_purchase_day),
            "known": F.isnotnull("customer_key").cast("bigint"),
        }
    ).selectExpr(
        "region",
        "stack(2, day, known, sales, until, -known, NULL) AS (day, active, sales)",
    )

    calendar_df = (
        star.read(DIM_DATE)
        .groupBy("full_date")
        .agg(F.max("is_weekend").alias("is_weekend"))
        .withColumn("day", F.unix_date("full_date"))
    )
    all_days = calendar_df.agg(F.sequence(F.min("day"), F.max("day"))).scalar()
    regions_df = (
        star.read(DIM_GEOGRAPHY)
        .select("region")
        .distinct()
        .withColumn("days", all_days)
    )
    date_spine_df = regions_df.selectExpr(
        "region", "explode(days) AS day", "0L AS active"
    )

    daily_df = _union_and_group(["region", "day"], deltas_df, date_spine_df).agg(
        F.sum("active").alias("active"), total_or_zero("sales").alias("revenue")
    )
    region_window = Window.partitionBy("region").orderBy("day")
    trend_df = daily_df.withColumns(
        {
            "revenue_7d": F.sum("revenue").over(
                region_window.rangeBetween(1 - REVENUE_TREND_DAYS, 0)
            ),
            "customers_28d": F.sum("active").over(region_window),
        }
    )
    return trend_df.join(calendar_df, "day").select(
        "full_date", "region", "is_weekend", "revenue", "revenue_7d", "customers_28d"
    )


def _union_and_group(
    keys: list[str], left_df: DataFrame, right_df: DataFrame
) -> GroupedData:
    """Union two DataFrames and group by `keys`, emulating a null-safe full outer join."""
    return left_df.unionByName(right_df, allowMissingColumns=True).groupBy(*keys)
