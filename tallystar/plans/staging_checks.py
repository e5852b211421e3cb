"""Data quality checks and profiles of staged rows that preview the effect of a load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.errors import QualityError
from tallystar.functions.amounts import total, total_or_zero
from tallystar.functions.dates import date_key, parse_date
from tallystar.operators.frames import create_literal_df
from tallystar.plans.dimensions import places, summarize_business_keys
from tallystar.plans.facts import is_matched
from tallystar.schemas import CUSTOMER, LOADED_AT, ORDERS, PLACE_COLUMNS

REQUIRED_FIELDS = ("order_id", "customer_id", "order_date", "product_id", "sales")

# Maps each rule name to a column and the SQL condition its values must satisfy.
ROW_RULES = {
    "sales_not_negative": ("sales", ">= 0"),
    "quantity_positive": ("quantity", "> 0"),
    "discount_in_range": ("discount", "BETWEEN 0 AND 1"),
}


def check_row_rules(orders_df: DataFrame) -> DataFrame:
    """Count violations per batch and rule. Nulls neither pass nor fail and are counted separately."""
    checks = {
        rule: {
            "null_rows": f"{column} IS NULL",
            "failed_rows": f"NOT {column} {condition}",
        }
        for rule, (column, condition) in ROW_RULES.items()
    }
    report_df = _count_per_batch(orders_df, "rule_name", checks)
    return report_df.withColumn("passed", F.expr("failed_rows = 0"))


def check_required_fields(
    orders_df: DataFrame, fields: Sequence[str] = REQUIRED_FIELDS
) -> DataFrame:
    """Count null and blank values per batch and required field.

    Raises:
        QualityError: If any required columns are missing. The message lists them.
    """
    dtypes = dict(orders_df.dtypes)
    if missing_cols := [name for name in fields if name not in dtypes]:
        raise QualityError(f"Required columns are missing: {', '.join(missing_cols)}")
    checks = {
        name: {
            "null_rows": f"{name} IS NULL",
            "blank_rows": f"trim({name}) = ''" if dtypes[name] == "string" else "false",
        }
        for name in fields
    }
    report_df = _count_per_batch(orders_df, "field_name", checks)
    return report_df.withColumn("passed", F.expr("null_rows = 0 AND blank_rows = 0"))


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact null, empty and distinct counts, maximum length and mode per string column."""
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value")
    zero_counts_df = create_literal_df(
        df.sparkSession,
        "column_name string, value string, count bigint",
        [(name, None, 0) for name in columns],
    )
    return (
        unpivoted_df.groupBy("column_name", "value")
        .count()
        .unionByName(zero_counts_df)
        .groupBy("column_name")
        .agg(
            F.expr("sum(if(value IS NULL, count, 0)) AS null_rows"),
            F.expr("sum(if(value = '', count, 0)) AS empty_rows"),
            F.expr("count(value) AS distinct_values"),
            F.expr("max(length(value)) AS max_length"),
            F.expr(
                "min_by(value, (-count, value)) FILTER (WHERE value IS NOT NULL) AS top_value"
            ),
            F.expr("max(count) FILTER (WHERE value IS NOT NULL) AS top_rows"),
        )
    )


def profile_date_strings(orders_df: DataFrame) -> DataFrame:
    """Return each distinct raw date string with its row count and, if it parses, its date key."""
    return (
        orders_df.unpivot([], list(ORDERS.date_columns), "column_name", "date_text")
        .groupBy("column_name", "date_text")
        .agg(
            date_key(parse_date("date_text")).alias("date_key"),
            F.count("*").alias("row_count"),
        )
    )


def summarize_late_arrivals(orders_df: DataFrame) -> DataFrame:
    """Summarize arrival delays per batch and order month, flagging months seen in earlier batches."""
    parsed_df = orders_df.withColumn("ordered_on", parse_date("order_date")).dropna(
        subset="ordered_on"
    )
    delay_days = F.datediff(F.to_date(LOADED_AT), "ordered_on")
    monthly_df = parsed_df.groupBy(
        LOADED_AT, F.trunc("ordered_on", "month").alias("order_month")
    ).agg(
        F.count("*").alias("line_count"),
        total("sales").alias("total_revenue"),
        F.min(delay_days).alias("min_delay_days"),
        F.max(delay_days).alias("max_delay_days"),
    )
    first_batch = F.min(LOADED_AT).over(Window.partitionBy("order_month"))
    return monthly_df.withColumn("reopens_month", F.col(LOADED_AT) > first_batch)


def reconcile(resolved_df: DataFrame) -> DataFrame:
    """Total matched and rejected rows and sales per batch, and count partially rejected orders."""
    order_totals_df = resolved_df.groupBy(LOADED_AT, "order_id").agg(
        F.count_if(is_matched()).alias("matched"),
        F.count_if(~is_matched()).alias("rejected"),
        F.sum("sales").alias("sales"),
        F.sum(F.when(is_matched(), F.col("sales"))).alias("matched_sales"),
        F.sum(F.when(~is_matched(), F.col("sales"))).alias("rejected_sales"),
    )
    return order_totals_df.groupBy(LOADED_AT).agg(
        F.expr("sum(matched + rejected) AS staged_rows"),
        F.sum("matched").alias("matched_rows"),
        F.sum("rejected").alias("rejected_rows"),
        total_or_zero("sales").alias("staged_sales"),
        total_or_zero("matched_sales").alias("matched_sales"),
        total_or_zero("rejected_sales").alias("rejected_sales"),
        F.expr(
            "count_if(order_id IS NOT NULL AND matched > 0 AND rejected > 0) AS split_orders"
        ),
    )


def find_region_conflicts(orders_df: DataFrame, geography_df: DataFrame) -> DataFrame:
    """Find locations whose staged region differs from the stored one, which loads do not update."""
    staged_df = orders_df.groupBy(
        *PLACE_COLUMNS, F.col("region").alias("staged_region")
    ).agg(
        F.count("*").alias("line_count"),
        total("sales").alias("total_revenue"),
        F.min(LOADED_AT).alias("first_seen"),
    )
    stored_df = places(geography_df).withColumnRenamed("region", "stored_region")
    conflicts_df = staged_df.join(stored_df, list(PLACE_COLUMNS)).filter(
        "NOT staged_region <=> stored_region"
    )
    metric_cols = ("line_count", "total_revenue", "first_seen")
    return conflicts_df.select(
        "geo_key", "staged_region", *PLACE_COLUMNS, "stored_region", *metric_cols
    )


def detect_customer_changes(staged_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Compare each customer's latest staged attributes with the dimension and classify the change."""
    latest_df = (
        summarize_business_keys(staged_df.filter("customer_id IS NOT NULL"), CUSTOMER)
        .groupBy("customer_id")
        .agg(
            F.max(LOADED_AT).alias("staged_at"),
            F.expr(
                f"max_by(if(variant_count = 1, attributes, NULL), {LOADED_AT}) AS new"
            ),
        )
    )
    stored_df = dimension_df.select(
        "customer_id", F.struct(*CUSTOMER.attributes).alias("old")
    )
    return latest_df.join(stored_df, "customer_id", "full").selectExpr(
        "customer_id",
        """CASE WHEN staged_at IS NULL THEN 'not_staged'
                WHEN new IS NULL THEN 'conflict'
                WHEN old IS NULL THEN 'new'
                WHEN new <=> old THEN 'unchanged'
                ELSE 'changed' END AS change_type""",
        "staged_at",
        "old.customer_name AS old_name",
        "new.customer_name AS new_name",
        "old.segment AS old_segment",
        "new.segment AS new_segment",
    )


def _count_per_batch(
    df: DataFrame, label_col: str, checks: dict[str, dict[str, str]]
) -> DataFrame:
    """Count matches for all conditions in one aggregation, returning one row per batch and check."""
    structs = []
    for name, conditions in checks.items():
        fields = ", ".join(
            f"count_if({condition}) AS {column}"
            for column, condition in conditions.items()
        )
        structs.append(
            f"struct('{name}' AS {label_col}, count(*) AS total_rows, {fields})"
        )
    wide_df = df.groupBy(LOADED_AT).agg(
        F.expr(f"array({', '.join(structs)}) AS results")
    )
    return wide_df.select(LOADED_AT, F.inline("results"))
