"""Customer reports: lifetime value, RFM scores, cohort retention and revenue by segment."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.amounts import percent, total, total_or_zero
from tallystar.functions.dates import month_index, parse_date
from tallystar.operators.as_of import join_as_of
from tallystar.operators.grouping import aggregate_by_dimension
from tallystar.operators.ordered import add_running_total
from tallystar.plans.marts import CUSTOMER_LTV
from tallystar.plans.star import StarSchema, customer, order_date
from tallystar.schemas import LOADED_AT, MONEY_TYPE
from tallystar.session import checkpoint

MAX_RFM_SCORE = 5

# Input expression for each score. Higher values are better.
RFM_SCORE_INPUTS = {
    "r_score": "-recency_days",
    "f_score": "total_orders",
    "m_score": "revenue",
}


def best_customers(star: StarSchema, count: int) -> DataFrame:
    """Return the top `count` customers by lifetime revenue. Null revenue sorts first."""
    sort_order = [F.desc_nulls_first("lifetime_revenue"), F.asc("customer_id")]
    top_customers = CUSTOMER_LTV.over(star).orderBy(*sort_order).limit(count)
    rank = (
        F.row_number()
        .over(Window.orderBy(*sort_order))
        .cast("bigint")
        .alias("sort_rank")
    )
    return top_customers.select(
        rank, "customer_name", "segment", "total_orders", "lifetime_revenue"
    )


def compute_rfm_metrics(star: StarSchema) -> DataFrame:
    """Compute `recency_days`, `total_orders` and `revenue` per current customer with orders."""
    customers = checkpoint(
        aggregate_by_dimension(
            star.lines(order_date("full_date")),
            star.dimension(customer("customer_id", current_only=True)),
            F.max("full_date").alias("last_order"),
            F.count_distinct("order_id").alias("total_orders"),
            total_or_zero("sales").alias("revenue"),
        )
    )
    (latest_order_date,) = customers.agg(F.max("last_order")).first()
    recency = F.datediff(F.lit(latest_order_date), "last_order").alias("recency_days")
    return customers.select("customer_id", recency, "total_orders", "revenue")


def rfm_scores(star: StarSchema) -> DataFrame:
    """Assign RFM quintile scores (1 to 5) by the share of customers who rank strictly lower.

    Exact score thresholds are computed from a histogram of the distinct values. Comparing
    customers with these fifteen thresholds avoids sorting or joining them on heavily skewed
    values.
    """
    customers = compute_rfm_metrics(star)
    score_inputs = customers.selectExpr(
        *(
            f"CAST({sql} AS {MONEY_TYPE}) AS {score}"
            for score, sql in RFM_SCORE_INPUTS.items()
        )
    )
    histogram = (
        score_inputs.select(
            F.posexplode(F.array(*RFM_SCORE_INPUTS)).alias("measure", "value")
        )
        .groupBy("measure", "value")
        .count()
    )
    customer_count = customers.count()
    # One running total spans all three histograms, so subtract `customer_count` per earlier one.
    lower_count_sql = f"so_far - count - measure * {customer_count}L"
    thresholds = (
        add_running_total(histogram, ["measure", "value"], "count", "so_far")
        .groupBy(
            "measure",
            F.expr(
                f"1 + {MAX_RFM_SCORE} * ({lower_count_sql}) div {customer_count}"
            ).alias("score"),
        )
        .agg(F.min("value").alias("lowest"))
        .collect()
    )
    scores = {}
    for measure, (name, sql) in enumerate(RFM_SCORE_INPUTS.items()):
        candidate_scores = (
            F.when(F.expr(sql) >= t.lowest, t.score)
            for t in thresholds
            if t.measure == measure
        )
        scores[name] = F.array_max(F.array(F.lit(1), *candidate_scores))
    return customers.withColumns(scores)


def cohorts(star: StarSchema) -> DataFrame:
    """Compute retention and revenue by first-order month and months since that month."""
    activity = aggregate_by_dimension(
        star.lines(order_date("trunc(full_date, 'month') AS order_month")),
        star.dimension(customer("customer_id", current_only=True)),
        F.sum("sales").alias("sales"),
        also_by=["order_month"],
    ).withColumn(
        "cohort_month", F.min("order_month").over(Window.partitionBy("customer_id"))
    )
    months_since = month_index("order_month") - month_index("cohort_month")
    cohort_totals = activity.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(
        F.count("*").alias("active_customers"), total_or_zero("sales").alias("revenue")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("months_since")
    return cohort_totals.withColumn(
        "cohort_size", F.first("active_customers").over(cohort_window)
    ).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        percent("active_customers", "cohort_size").alias("retention_pct"),
        "revenue",
        F.sum("revenue").over(cohort_window).alias("cumulative_revenue"),
    )


def revenue_by_segment_at_order_time(
    orders: DataFrame, staged_customers: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Compute monthly revenue of staged orders by customer segment as of the order date.

    Uses the latest unambiguous staged segment up to that date, falling back to the dimension.
    """
    segment = F.struct("segment").alias("state")
    staged_segments = (
        staged_customers.select("customer_id", LOADED_AT, segment)
        .groupBy("customer_id", LOADED_AT)
        .agg(F.min("state").alias("state"), F.max("state").alias("other"))
        .filter("state <=> other")
        .groupBy("customer_id", F.to_date(LOADED_AT).alias("day"))
        .agg(F.max_by("state", LOADED_AT).alias("state"))
    )
    initial_segments = dimension.select("customer_id", segment)
    segment_history = staged_segments.unionByName(
        initial_segments, allowMissingColumns=True
    )
    daily_sales = (
        orders.groupBy("customer_id", parse_date("order_date").alias("day"))
        .agg(F.count("*").alias("lines"), F.sum("sales").alias("sales"))
        .filter("day IS NOT NULL")
    )
    return (
        join_as_of(
            daily_sales, segment_history, key="customer_id", time="day", value="state"
        )
        .groupBy(
            F.year("day").alias("year"),
            F.month("day").alias("month"),
            F.isnotnull("state").alias("customer_known"),
            F.col("state.segment").alias("segment"),
        )
        .agg(
            F.sum("lines").alias("line_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            total("sales").alias("total_revenue"),
        )
    )
