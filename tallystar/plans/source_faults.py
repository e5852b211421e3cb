"""Source data quality issues that pass load validation but overstate or understate revenue."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.amounts import row_hash, total_or_zero
from tallystar.functions.dates import in_batches
from tallystar.operators.frames import union_all
from tallystar.operators.merge import has_non_null_key
from tallystar.plans.star import TableSource
from tallystar.schemas import (
    CUSTOMER,
    DIM_GEOGRAPHY,
    LOADED_AT,
    ORDERS,
    PLACE_COLUMNS,
    PRODUCT,
)

# The dimension table and join columns used to look up each surrogate key of an order line.
LOOKUPS = {
    CUSTOMER.name: (CUSTOMER.dimension, (CUSTOMER.id,)),
    PRODUCT.name: (PRODUCT.dimension, (PRODUCT.id,)),
    "place": (DIM_GEOGRAPHY, PLACE_COLUMNS),
}


def classify_resent_orders(
    orders_df: DataFrame, accepted_batches: Collection[datetime] | None = None
) -> DataFrame:
    """Count orders per batch that are `new`, `repeated` unchanged or `corrected` since last sent.

    A load overwrites only its own load date, so an order resent on a later day is double-counted.
    `superseded_sales` is the sales total of those orders in their previous stored version. Only
    the last batch of each day is retained, so a same-day rerun does not double-count.

    Orders are keyed by order ID and customer ID. Versions are compared by a checksum of their
    lines, which avoids collecting the lines and limits each window partition to one row per batch.

    Args:
        accepted_batches: The batches that a load would apply. Defaults to all. A rejected batch
            is reported, but it neither supersedes an earlier version nor is superseded.
    """
    if accepted_batches is None:
        accepted_batches = [
            batch for (batch,) in orders_df.select(LOADED_AT).distinct().collect()
        ]
    order_key_cols = ["order_id", "customer_id"]
    versions_df = (
        orders_df.filter("order_id <> ''")
        .groupBy(*order_key_cols, LOADED_AT)
        .agg(
            F.count("*").alias("lines"),
            F.sum("sales").alias("sales"),
            F.sum(row_hash(ORDERS.columns)).alias("checksum"),
        )
    )
    order_window = Window.partitionBy(*order_key_cols).orderBy(LOADED_AT)
    previous_checksum = F.lag("checksum").over(order_window)
    is_stored = in_batches(
        {batch.date(): batch for batch in sorted(accepted_batches)}.values()
    )
    preceding_window = order_window.rowsBetween(Window.unboundedPreceding, -1)
    last_stored = F.last(F.when(is_stored, F.struct("sales")), ignorenulls=True).over(
        preceding_window
    )
    last_sales = F.when(is_stored, last_stored["sales"])
    delivery_type = (
        F.when(previous_checksum.isNull(), "new")
        .when(previous_checksum == F.col("checksum"), "repeated")
        .otherwise("corrected")
    )
    return (
        versions_df.withColumns({"delivery": delivery_type, "last_sales": last_sales})
        .groupBy(LOADED_AT, "delivery")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("lines").alias("line_count"),
            total_or_zero("sales").alias("delivered_sales"),
            total_or_zero("last_sales").alias("superseded_sales"),
        )
    )


def find_near_miss_keys(orders_df: DataFrame, dimensions: TableSource) -> DataFrame:
    """Find staged business keys that match a dimension only after trimming and lowercasing.

    A load drops the lines of such a customer and duplicates such a product or location. Each staged
    value is returned with the minimum matching stored value, the number of stored variants, and the
    affected line count and sales. Location key columns are concatenated with " | ".
    """
    return union_all(
        _find_dimension_near_misses(
            orders_df, dimensions.read(table), key_cols
        ).selectExpr(f"'{name}' AS entity", "*")
        for name, (table, key_cols) in LOOKUPS.items()
    )


def _find_dimension_near_misses(
    orders_df: DataFrame, dimension_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    display_key = F.concat_ws(" | ", *key_cols)
    normalized_key = F.array(*(F.lower(F.trim(name)) for name in key_cols)).alias(
        "plain"
    )
    stored_keys_df = (
        dimension_df.filter(has_non_null_key(key_cols)).select(*key_cols).distinct()
    )
    stored_variants_df = stored_keys_df.groupBy(normalized_key).agg(
        F.min(display_key).alias("stored_value"), F.count("*").alias("stored_spellings")
    )
    # Avoid an anti join: Spark could push it below the aggregation, where keys are still skewed.
    unmatched_df = (
        orders_df.filter(has_non_null_key(key_cols))
        .groupBy(*key_cols)
        .agg(
            F.count("*").alias("line_count"),
            total_or_zero("sales").alias("total_revenue"),
        )
        .join(
            stored_keys_df.withColumn("is_known", F.lit(True)), list(key_cols), "left"
        )
        .filter("is_known IS NULL")
        .withColumns({"plain": normalized_key, "staged_value": display_key})
    )
    return unmatched_df.join(stored_variants_df, "plain").select(
        "staged_value",
        "stored_value",
        "stored_spellings",
        "line_count",
        "total_revenue",
    )
