"""Merge staged rows into the dimension tables.

A batch is the set of rows with the same `_loaded_at`. Every function accepts any number of batches
and returns the result of applying them oldest first, using one pass over the data and one over the
dimension. Backfilling a year of batches therefore costs about as much as one large batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.dates import has_invalid_dates, calendar_columns, parse_date
from tallystar.operators.frames import union_all
from tallystar.operators.merge import (
    find_new_rows,
    has_non_null_key,
    update_matched_rows,
)
from tallystar.operators.ordered import add_row_numbers
from tallystar.schemas import LOADED_AT, ORDERS, PLACE_COLUMNS, Entity
from tallystar.session import checkpoint


def count_attribute_variants(staged: DataFrame, entity: Entity) -> DataFrame:
    """Return the `row_count` for each combination of `_loaded_at`, business key and attributes."""
    grouped = staged.groupBy(LOADED_AT, entity.id, *entity.attributes)
    return grouped.agg(F.count("*").alias("row_count"))


def summarize_business_keys(staged: DataFrame, entity: Entity) -> DataFrame:
    """Aggregate staged rows to one row per batch and business key.

    Returns `_loaded_at`, the business key, `row_count`, `variant_count` (distinct attribute
    combinations) and the `attributes` struct, which is only meaningful if there is one variant.
    """
    grouped = count_attribute_variants(staged, entity).groupBy(LOADED_AT, entity.id)
    return grouped.agg(
        F.sum("row_count").alias("row_count"),
        F.count("*").alias("variant_count"),
        F.min(F.struct(*entity.attributes)).alias("attributes"),
    )


def has_key_conflict(entity: Entity) -> Column:
    """Return whether a summarized business key is null or has conflicting attributes."""
    return F.expr(f"{entity.id} IS NULL OR variant_count > 1")


def find_key_conflicts(seen: DataFrame, entity: Entity) -> DataFrame:
    """Return null and conflicting business keys in a schema shared by all entities."""
    return seen.filter(has_key_conflict(entity)).selectExpr(
        f"'{entity.name}' AS entity",
        LOADED_AT,
        f"{entity.id} AS business_id",
        f"if({entity.id} IS NULL, 'null_id', 'conflict') AS problem",
        "row_count",
        "variant_count",
    )


def find_late_arriving_customers(
    orders: DataFrame, staged: DataFrame, dimension: DataFrame
) -> DataFrame:
    """Find customers with an order line loaded before they appeared in the dimension or a batch.

    The result is usually small, so it can be joined to the order lines without shuffling them.

    Returns `customer_id` and `known_since`, which is null if the customer never appeared.
    """
    customer_events = [
        orders.selectExpr("customer_id", f"{LOADED_AT} AS ordered", "NULL AS listed"),
        staged.selectExpr("customer_id", "NULL AS ordered", f"{LOADED_AT} AS listed"),
        dimension.selectExpr("customer_id", "NULL AS ordered", "valid_from AS listed"),
    ]
    return (
        union_all(customer_events)
        .groupBy("customer_id")
        .agg(F.min("ordered").alias("ordered"), F.min("listed").alias("known_since"))
        .filter("known_since IS NULL OR known_since > ordered")
        .drop("ordered")
    )


def overwrite_attributes(
    dimension: DataFrame, seen: DataFrame, entity: Entity, last_key: int
) -> DataFrame:
    """Apply an SCD Type 1 upsert, using the latest attributes for each business key.

    Existing rows keep their other columns. New rows are valid from their first batch and are
    assigned surrogate keys in batch order.

    Args:
        seen: `_loaded_at`, business key and attributes, with no null keys or conflicts within
            a batch.
    """
    latest_attributes = F.max_by(F.struct(*entity.attributes), LOADED_AT)
    latest_rows = checkpoint(
        seen.groupBy(entity.id)
        .agg(F.min(LOADED_AT).alias("valid_from"), latest_attributes.alias("last"))
        .select(entity.id, "last.*", "valid_from")
    )
    new_rows = find_new_rows(latest_rows, dimension, [entity.id]).withColumn(
        "is_current", F.lit(True)
    )
    inserts = add_row_numbers(
        new_rows, ["valid_from", entity.id], entity.key, after=last_key
    )
    updated = update_matched_rows(
        dimension, latest_rows.drop("valid_from"), [entity.id]
    )
    return updated.unionByName(inserts, allowMissingColumns=True)


def add_versions(
    dimension: DataFrame, seen: DataFrame, entity: Entity, last_key: int
) -> DataFrame:
    """Apply SCD Type 2: each change expires the current row and adds a version with a new key.

    Reloading a batch updates the versions it created and preserves their surrogate keys. Its
    other rows are skipped unless they are newer than the current version, so reapplying the same
    batches is idempotent. Each business key's window partition has one row per batch.

    Args:
        seen: `_loaded_at`, business key and attributes; one row per batch and non-null key.
    """
    version_updates = seen.select(
        entity.id, F.col(LOADED_AT).alias("valid_from"), *entity.attributes
    )
    dimension = checkpoint(
        update_matched_rows(dimension, version_updates, [entity.id, "valid_from"])
    )
    current = dimension.filter("is_current")
    state_exprs = (entity.id, f"struct({', '.join(entity.attributes)}) AS attributes")
    stored = current.selectExpr(*state_exprs, "valid_from", "true AS stored")
    staged = seen.selectExpr(
        *state_exprs, f"{LOADED_AT} AS valid_from", "false AS stored"
    )

    id_window = Window.partitionBy(entity.id)
    history_window = id_window.orderBy("valid_from")
    stored_since = F.max(F.when(F.col("stored"), F.col("valid_from"))).over(id_window)
    changes = (
        stored.unionByName(staged)
        .withColumn("stored_since", stored_since)
        .filter("stored OR stored_since IS NULL OR valid_from > stored_since")
        .withColumn("previous", F.lag("attributes").over(history_window))
        .filter("NOT stored AND NOT attributes <=> previous")
        .withColumn("valid_to", F.lead("valid_from").over(history_window))
        .selectExpr(
            entity.id,
            "attributes.*",
            "valid_from",
            "valid_to",
            "valid_to IS NULL AS is_current",
        )
    )
    new_versions = add_row_numbers(
        changes, ["valid_from", entity.id], entity.key, after=last_key
    )
    expirations = new_versions.groupBy(entity.id).agg(
        F.min("valid_from").alias("valid_to"), F.lit(False).alias("is_current")
    )
    historical = dimension.filter("is_current IS NOT TRUE")
    return union_all(
        [
            historical,
            update_matched_rows(current, expirations, [entity.id]),
            new_versions,
        ]
    )


def extract_dates_and_places(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each batch's distinct dates (with `count`) and distinct places (with `region`).

    Both have low cardinality, so they share one scan. Products can have high cardinality and are
    better aggregated separately.
    """
    date_columns = ORDERS.date_columns
    geo_columns = (*PLACE_COLUMNS, "region")
    grouping_sets = [[LOADED_AT, *date_columns], [LOADED_AT, *geo_columns]]
    aggregated = checkpoint(
        orders.groupingSets(grouping_sets, LOADED_AT, *date_columns, *geo_columns).agg(
            F.count("*").alias("count"), (F.grouping("region") == 0).alias("is_place")
        )
    )
    return (
        aggregated.filter("NOT is_place").select(LOADED_AT, *date_columns, "count"),
        aggregated.filter("is_place").select(LOADED_AT, *geo_columns),
    )


def compute_date_ranges(orders: DataFrame, pre_aggregated: bool = False) -> DataFrame:
    """Compute the date range of each batch.

    Returns the earliest order date (`first_day`), the latest ship date (`last_day`) and the
    number of rows with invalid dates (`unreadable`).

    Args:
        pre_aggregated: Whether `orders` is already grouped by batch and dates, with a `count`.
    """
    # There are few distinct dates, so it is cheaper to group the strings before parsing them.
    date_counts = (
        orders
        if pre_aggregated
        else orders.groupBy(LOADED_AT, *ORDERS.date_columns).count()
    )
    invalid_count = F.when(
        has_invalid_dates(ORDERS.date_columns), F.col("count")
    ).otherwise(0)
    return date_counts.groupBy(LOADED_AT).agg(
        F.min(parse_date("order_date")).alias("first_day"),
        F.max(parse_date("ship_date")).alias("last_day"),
        F.sum(invalid_count).alias("unreadable"),
    )


def extend_calendar(calendar: DataFrame, date_ranges: DataFrame) -> DataFrame:
    """Add each range's missing dates to the calendar, ignoring open-ended or reversed ranges."""
    days = (
        date_ranges.filter("first_day <= last_day")
        .selectExpr(
            "explode(sequence(unix_date(first_day), unix_date(last_day))) AS day"
        )
        .selectExpr("date_from_unix_date(day) AS day")
        .distinct()
        .select(*calendar_columns("day"))
    )
    return calendar.unionByName(days.join(calendar, "date_key", "left_anti"))


def extend_geography(
    geography: DataFrame, orders: DataFrame, last_key: int
) -> DataFrame:
    """Append new places to the geography dimension. Existing rows are never updated.

    A new place gets the minimum region from the first batch it appears in. A place with a null
    join key column never matches, even against itself, so each batch inserts its variants again.
    """
    has_null_key = ~has_non_null_key(PLACE_COLUMNS)
    staged_places = orders.groupBy(
        *PLACE_COLUMNS, "region", F.when(has_null_key, F.col(LOADED_AT))
    ).agg(F.min(LOADED_AT).alias(LOADED_AT))
    variant_key = F.when(has_null_key, F.struct(LOADED_AT, "region"))
    # Within a batch, null regions sort last.
    first_occurrence = F.min(F.struct(LOADED_AT, F.isnull("region"), "region")).alias(
        "first"
    )
    new_places = (
        staged_places.groupBy(*PLACE_COLUMNS, variant_key)
        .agg(first_occurrence)
        .select(f"first.{LOADED_AT}", *PLACE_COLUMNS, "first.region")
        .join(geography, list(PLACE_COLUMNS), "left_anti")
    )
    inserts = add_row_numbers(
        new_places, [LOADED_AT, *PLACE_COLUMNS, "region"], "geo_key", after=last_key
    )
    return geography.unionByName(inserts.drop(LOADED_AT))


def places(geography: DataFrame) -> DataFrame:
    """Deduplicate places, keeping the row with the smallest `geo_key`."""
    return geography.groupBy(*PLACE_COLUMNS).agg(
        F.min("geo_key").alias("geo_key"), F.min_by("region", "geo_key").alias("region")
    )
