"""Registries of the tables, quality gates, models, reports and streaming jobs the CLI exposes."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallystar.jobs.checking import CHECK_HISTORY
from tallystar.jobs.loading import QualityGate
from tallystar.jobs.quarantine import OUTCOMES, QUARANTINE
from tallystar.jobs.repairs import REJECTED_CORRECTIONS
from tallystar.jobs.takeover import REJECTED_BRANCH_ROWS
from tallystar.models import forecast, recommendations, repeat_purchase, saved
from tallystar.plans import (
    customer_reports,
    product_reports,
    quality,
    sales_reports,
    source_faults,
    staging_checks,
)
from tallystar.plans.facts import resolve_dimension_keys, to_rejects
from tallystar.plans.marts import MARTS
from tallystar.plans.star import StarSchema
from tallystar.schemas import FACT_SALES, STAGING_CUSTOMERS, STAGING_ORDERS, Table
from tallystar.streaming import customers, facts, orders

# Tables that commands write in addition to the staging and star schema tables.
AUXILIARY_TABLES = (
    *(mart.table for mart in MARTS),
    QUARANTINE,
    OUTCOMES,
    CHECK_HISTORY,
    REJECTED_CORRECTIONS,
    REJECTED_BRANCH_ROWS,
    orders.STREAM_REJECTS,
    orders.DISTINCT_LINES,
    orders.WEEKLY_REVENUE,
    orders.LATE_LINES,
    facts.ALERTS,
)

QUALITY_GATES = {
    "off": QualityGate.OFF,
    "foreign-keys": QualityGate.FOREIGN_KEYS,
    "all": QualityGate.ALL,
}

# Model name -> (training function, scoring function).
MODELS = {
    "clusters": (saved.train_clusters, saved.score_clusters),
    "repeat-purchases": (saved.train_repeat_purchases, saved.score_repeat_purchases),
}

REPORTS: dict[str, Callable[[StarSchema], DataFrame]] = {
    # Sales, customers and products
    "revenue-by-region": sales_reports.ranked_monthly_revenue,
    "subtotals": sales_reports.subtotals,
    "growth": sales_reports.growth,
    "daily-trend": sales_reports.daily_trend,
    "discounts": sales_reports.profitability_by_discount,
    "lead-times": sales_reports.lead_times,
    "backlog": sales_reports.backlog,
    "top-customers": partial(customer_reports.best_customers, count=10),
    "rfm": customer_reports.rfm_scores,
    "cohorts": customer_reports.cohorts,
    "best-sellers": product_reports.best_sellers,
    "top-products": partial(product_reports.regional_best_sellers, count=5),
    "abc": product_reports.abc_classes,
    "bought-together": partial(product_reports.bought_together, min_orders=3),
    # Predictions
    "forecast": lambda star: forecast.forecast_next_periods(
        forecast.aggregate_monthly_revenue(star), months=3
    ),
    "repeat-purchases": lambda star: repeat_purchase.predict_repeat_purchases(
        repeat_purchase.get_order_history(star)
    ),
    "recommendations": lambda star: recommendations.recommend(
        recommendations.get_purchases(star), 10
    ),
    # Load volumes and data quality of the currently staged order lines
    "load-volumes": lambda star: quality.compare_load_volumes(star.facts),
    "rejected-lines": lambda star: to_rejects(
        resolve_dimension_keys(star.read(STAGING_ORDERS), star)
    ),
    "near-misses": lambda star: source_faults.find_near_miss_keys(
        star.read(STAGING_ORDERS), star
    ),
    "row-rules": lambda star: staging_checks.check_row_rules(star.read(STAGING_ORDERS)),
    "required-fields": lambda star: staging_checks.check_required_fields(
        star.read(STAGING_ORDERS)
    ),
}


class StreamJob(NamedTuple):
    """A streaming job's start function, its input table and whether it needs the star schema."""

    start: Callable[..., StreamingQuery]
    table: Table
    needs_star: bool = False


STREAMS = {
    "fact-load": StreamJob(orders.start_fact_load, STAGING_ORDERS, needs_star=True),
    "deduplication": StreamJob(orders.start_deduplication, STAGING_ORDERS),
    "weekly-revenue": StreamJob(orders.start_weekly_revenue, STAGING_ORDERS),
    "customer-upsert": StreamJob(customers.start_customer_upsert, STAGING_CUSTOMERS),
    "monthly-sales": StreamJob(facts.start_monthly_sales, FACT_SALES, needs_star=True),
    "quality-alerts": StreamJob(
        facts.start_quality_alerts, FACT_SALES, needs_star=True
    ),
}
