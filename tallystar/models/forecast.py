"""Monthly revenue forecasts from a per-category linear trend and shared seasonal indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.amounts import total_or_zero
from tallystar.functions.dates import month_index
from tallystar.plans.star import StarSchema, order_date, product
from tallystar.session import checkpoint

MONTHS_PER_YEAR = 12
_YEAR_MONTH_EXPRS = (
    f"int(period div {MONTHS_PER_YEAR}) AS year",
    f"pmod(period, {MONTHS_PER_YEAR}) + 1 AS month",
)


def aggregate_monthly_revenue(star: StarSchema) -> DataFrame:
    """Aggregate `revenue` by `category` and `period` (the order date's `month_index`)."""
    return (
        star.lines(order_date("full_date"), product("category"))
        .groupBy("category", month_index("full_date").alias("period"))
        .agg(total_or_zero("sales").alias("revenue"))
    )


def forecast_periods(
    revenue_df: DataFrame, first_period: int, months: int
) -> DataFrame:
    """Compute `forecast_revenue` per category for `months` periods, using only earlier data.

    Categories peak at the same time of year but are individually noisy, so seasonality is
    estimated from their total. Each category's linear trend is fitted to its last twelve
    seasonally adjusted months and extrapolated. The data has one row per category and month.
    """
    history_df = checkpoint(_build_zero_filled_history(revenue_df, first_period))
    # Safe to broadcast: at most twelve rows.
    seasonal_df = F.broadcast(checkpoint(_compute_seasonal_indices(history_df)))

    def add_seasonal_index(df: DataFrame) -> DataFrame:
        with_month_df = df.withColumn("month", F.pmod("period", MONTHS_PER_YEAR))
        return with_month_df.join(seasonal_df, "month", "left").fillna({"season": 1.0})

    trends_df = (
        add_seasonal_index(
            history_df.filter(F.col("period") >= first_period - MONTHS_PER_YEAR)
        )
        .withColumn("adjusted", F.expr("revenue / season"))
        .groupBy("category")
        .agg(
            F.avg("period").alias("middle"),
            F.avg("adjusted").alias("level"),
            F.expr("coalesce(regr_slope(adjusted, period), 0) AS slope"),
        )
    )
    periods = F.sequence(F.lit(first_period), F.lit(first_period + months - 1))
    return add_seasonal_index(
        trends_df.withColumn("period", F.explode(periods))
    ).selectExpr(
        "category",
        "period",
        "(level + slope * (period - middle)) * season AS forecast_revenue",
    )


def forecast_next_periods(revenue_df: DataFrame, months: int) -> DataFrame:
    """Forecast the `months` periods that follow the latest one, which must be complete."""
    revenue_df = checkpoint(revenue_df)
    forecast_df = forecast_periods(
        revenue_df, _get_latest_period(revenue_df) + 1, months
    )
    return forecast_df.selectExpr("category", *_YEAR_MONTH_EXPRS, "forecast_revenue")


def backtest(revenue_df: DataFrame, months: int) -> DataFrame:
    """Hold out the latest `months` periods and return their forecast and actual revenue."""
    revenue_df = checkpoint(revenue_df)
    first_period = _get_latest_period(revenue_df) - months + 1
    # Use a struct key to make the join null-safe on category.
    join_key = F.struct("category", "period").alias("key")
    forecast_df = forecast_periods(revenue_df, first_period, months).select(
        join_key, "forecast_revenue"
    )
    joined_df = forecast_df.join(
        revenue_df.select(join_key, "revenue"), "key", "left"
    ).select("key.*", "*")
    return joined_df.selectExpr(
        "category",
        *_YEAR_MONTH_EXPRS,
        "coalesce(revenue, 0) AS actual_revenue",
        "forecast_revenue",
    )


def _get_latest_period(revenue_df: DataFrame) -> int:
    return revenue_df.agg(F.max("period")).first()[0] or 0


def _build_zero_filled_history(revenue_df: DataFrame, end_period: int) -> DataFrame:
    """Return zero-filled revenue from each category's first month to `end_period` (exclusive)."""
    history_df = revenue_df.filter(F.col("period") < end_period)
    zeros_df = (
        history_df.groupBy("category")
        .agg(F.min("period").alias("start"))
        .selectExpr(
            "category",
            f"explode(sequence(start, {end_period - 1})) AS period",
            "0 AS revenue",
        )
    )
    grouped = history_df.unionByName(zeros_df).groupBy("category", "period")
    return grouped.agg(F.sum("revenue").cast("double").alias("revenue"))


def _compute_seasonal_indices(history_df: DataFrame) -> DataFrame:
    """Return each calendar month's median ratio of total revenue to its centred 12-month mean."""
    totals_df = history_df.groupBy("period").agg(F.sum("revenue").alias("revenue"))
    # Unpartitioned windows are safe here because there is only one row per month.
    early_window, late_window = (
        Window.orderBy("period").rangeBetween(-n, MONTHS_PER_YEAR - 1 - n)
        for n in (6, 5)
    )
    return (
        totals_df.withColumns(
            {
                "trend": (
                    F.avg("revenue").over(early_window)
                    + F.avg("revenue").over(late_window)
                )
                / 2,
                "span": F.least(
                    F.count("*").over(early_window), F.count("*").over(late_window)
                ),
            }
        )
        .filter(f"span = {MONTHS_PER_YEAR} AND trend > 0 AND revenue > 0")
        .groupBy(F.pmod("period", MONTHS_PER_YEAR).alias("month"))
        .agg(F.expr("median(revenue / trend) AS season"))
    )
