"""Transform staged order lines into fact rows."""

from __future__ import annotations

from collections.abc import Collection, Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.functions.dates import (
    has_invalid_dates,
    date_key,
    in_batches,
    parse_date,
)
from tallystar.operators.lookup import Dimension, lookup
from tallystar.operators.merge import has_non_null_key
from tallystar.operators.ordered import add_row_numbers
from tallystar.plans.dimensions import places
from tallystar.plans.star import TableSource
from tallystar.schemas import (
    CUSTOMER,
    DIM_GEOGRAPHY,
    LOADED_AT,
    ORDERS,
    PLACE_COLUMNS,
    PRODUCT,
    Entity,
)
from tallystar.session import materialize

# Maps each surrogate key to the flag column that marks a failed lookup.
UNMATCHED_FLAGS = {
    "customer_key": "no_customer",
    "product_key": "no_product",
    "geo_key": "no_place",
}
MEASURES = ("quantity", "sales", "discount", "profit")
# The columns of a resolved line that `to_facts` needs.
FACT_INPUT_COLUMNS = (
    "order_id",
    *ORDERS.date_columns,
    *UNMATCHED_FLAGS,
    "ship_mode",
    *MEASURES,
    LOADED_AT,
)


def resolve_dimension_keys(
    orders: DataFrame,
    dimensions: TableSource,
    applied_batches: Iterable[datetime] = (),
    versioned_entities: Collection[Entity] = (),
) -> DataFrame:
    """Add `customer_key`, `product_key` and `geo_key` to each order line; null if unmatched.

    By default, only current customer and product rows are matched.

    Args:
        applied_batches: Batches that were applied to the dimensions together. A customer
            inserted by one of them does not match order lines from an earlier batch.
        versioned_entities: Entities with an SCD Type 2 dimension. Each order line gets the
            version that was current at its load time.
    """

    def build_key_lookup(entity: Entity, *extra_aggregates: Column) -> Dimension:
        # Aggregate to one row per join key so the join cannot duplicate order lines.
        aggregates = (F.min(entity.key).alias(entity.key), *extra_aggregates)
        dimension = dimensions.read(entity.dimension)
        if entity not in versioned_entities:
            current = dimension.filter("is_current")
            return Dimension(current.groupBy(entity.id).agg(*aggregates), [entity.id])
        lookup_keys = orders.select(entity.id, LOADED_AT).distinct()
        candidates = lookup_keys.join(dimension, entity.id).filter(
            f"is_current OR {LOADED_AT} < valid_to"
        )
        earliest_versions = candidates.groupBy(*lookup_keys.columns).agg(*aggregates)
        return Dimension(materialize(earliest_versions), lookup_keys.columns)

    customers = build_key_lookup(CUSTOMER, F.min("valid_from").alias("_known_from"))
    geography = Dimension(
        places(dimensions.read(DIM_GEOGRAPHY)).drop("region"), PLACE_COLUMNS
    )
    joined = lookup(orders, customers, build_key_lookup(PRODUCT), geography, how="left")
    predates_customer = in_batches(applied_batches, "_known_from") & F.expr(
        f"{LOADED_AT} < _known_from"
    )
    resolved = joined.withColumn(
        "customer_key", F.when(~predates_customer, F.col("customer_key"))
    )
    return resolved.selectExpr(*orders.columns, *UNMATCHED_FLAGS)


def is_matched() -> Column:
    """Return whether all three dimension lookups succeeded for a resolved order line."""
    return has_non_null_key(list(UNMATCHED_FLAGS))


def to_facts(resolved: DataFrame) -> DataFrame:
    """Project matched order lines to the fact table columns, without `sale_key`."""
    # Parse in a separate step, or Spark would parse each date once per component of its key.
    parsed = resolved.withColumns(
        {name: parse_date(name) for name in ORDERS.date_columns}
    )
    return parsed.filter(is_matched()).select(
        "order_id",
        date_key("order_date").alias("order_date_key"),
        date_key("ship_date").alias("ship_date_key"),
        *UNMATCHED_FLAGS,
        "ship_mode",
        *MEASURES,
        LOADED_AT,
    )


def to_rejects(resolved: DataFrame) -> DataFrame:
    """Return unmatched order lines, replacing each surrogate key with a lookup failure flag."""
    flags = {flag: F.isnull(key) for key, flag in UNMATCHED_FLAGS.items()}
    return resolved.filter(~is_matched()).withColumns(flags).drop(*UNMATCHED_FLAGS)


def resolve_and_flag_rejects(orders: DataFrame, dimensions: TableSource) -> DataFrame:
    """Return `FACT_INPUT_COLUMNS` for each order line, plus a `reject` struct if it is invalid.

    The struct holds the full source row and a `reason` listing failed lookups and invalid dates.
    Only rejects need the descriptive columns, so it is null for valid lines.
    """
    conditions = {flag: F.isnull(key) for key, flag in UNMATCHED_FLAGS.items()}
    conditions["unreadable_date"] = has_invalid_dates(ORDERS.date_columns)
    reason = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
    reject = F.when(F.col("reason") != "", F.struct(*orders.columns, "reason")).alias(
        "reject"
    )
    return (
        resolve_dimension_keys(orders, dimensions)
        .withColumn("reason", reason)
        .select(*FACT_INPUT_COLUMNS, reject)
    )


def assign_sale_keys(orders: DataFrame, last_key: int) -> DataFrame:
    """Add a consecutive `sale_key`, ordered by batch, order and product with nulls last."""
    sort_order = [
        F.asc_nulls_last(name) for name in (LOADED_AT, "order_id", "product_id")
    ]
    numbered = add_row_numbers(orders, sort_order, "sale_key", after=last_key)
    return numbered.select("sale_key", *orders.columns)


def get_latest_load_date(facts: DataFrame) -> date | None:
    """Return the latest load date, or None if there are no facts."""
    return facts.agg(F.max("load_date")).first()[0]


def find_reload_duplicates(facts: DataFrame) -> DataFrame:
    """Return `sale_key` and `load_date` for facts that duplicate a fact from an earlier load.

    Identical facts within one load are not duplicates, since an order may contain a line twice.
    Facts with a null order id are ignored, and only orders that occur in multiple loads are
    compared. The first load is found by aggregation, so heavily duplicated lines are reduced early.
    """
    metadata_columns = ("sale_key", LOADED_AT, "load_date")
    dedup_key = F.struct(
        *(c for c in facts.columns if c not in metadata_columns)
    ).alias("_line")
    reloaded_orders = _find_keys_in_multiple_loads(
        facts.filter("order_id IS NOT NULL"), "order_id"
    )
    candidates = materialize(
        lookup(facts, reloaded_orders, spread_by="sale_key").select(
            *metadata_columns, dedup_key
        )
    )
    with_first_load = lookup(
        candidates,
        _find_keys_in_multiple_loads(candidates, "_line"),
        spread_by="sale_key",
    )
    return with_first_load.filter(f"{LOADED_AT} > _first_load").select(
        "sale_key", "load_date"
    )


def drop_reload_duplicates(facts: DataFrame) -> DataFrame:
    """Remove the facts identified by `find_reload_duplicates`."""
    duplicate_keys = materialize(find_reload_duplicates(facts).select("sale_key"))
    return facts.join(duplicate_keys, "sale_key", "left_anti").select(*facts.columns)


def _find_keys_in_multiple_loads(df: DataFrame, key: str) -> Dimension:
    load_bounds = F.min(LOADED_AT).alias("_first_load"), F.max(LOADED_AT).alias(
        "_last_load"
    )
    repeated_keys = df.groupBy(key).agg(*load_bounds).filter("_first_load < _last_load")
    return Dimension(materialize(repeated_keys.drop("_last_load")), [key])
