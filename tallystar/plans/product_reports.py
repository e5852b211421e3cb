"""Product reports: best sellers, ABC classes, market basket analysis and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.functions.amounts import total
from tallystar.operators.components import find_connected_components
from tallystar.operators.cooccurrence import find_frequent_pairs
from tallystar.operators.lookup import Dimension, lookup
from tallystar.operators.ordered import rank_rows, add_running_total
from tallystar.plans.marts import PRODUCT_PERFORMANCE
from tallystar.plans.star import StarSchema, order_date, place, product
from tallystar.schemas import MONEY_TYPE
from tallystar.session import checkpoint, materialize

# A product qualifies if the cumulative revenue share of higher-ranked products is below the cutoff.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def best_sellers(star: StarSchema) -> DataFrame:
    """Rank all product mart rows by revenue, adding `sort_rank`. Null revenue sorts first."""
    columns = ("category", "sub_category", "units_sold", "total_revenue")
    products = PRODUCT_PERFORMANCE.over(star).select(*columns)
    return rank_rows(
        products, [F.desc_nulls_first("total_revenue")], ["total_revenue"], "sort_rank"
    )


def regional_best_sellers(star: StarSchema, count: int) -> DataFrame:
    """Return the top `count` current products by revenue for each year and region.

    Spark also applies the row number limit before the shuffle, so each task shuffles only its
    top products, even for a large region.
    """
    sales_by_key = (
        star.lines(order_date("year"), place("region"))
        .filter("sales IS NOT NULL")
        .groupBy("year", "region", "product_key")
        .agg(F.sum("sales").alias("sales"))
    )
    products = star.dimension(
        product("product_id", "product_name", current_only=True)
    ).rows
    revenues = checkpoint(
        sales_by_key.join(products, "product_key")
        .groupBy(F.struct("year", "region").alias("market"), "product_id")
        .agg(
            F.min("product_name").alias("product_name"),
            total("sales").alias("total_revenue"),
        )
    )
    market_totals = revenues.groupBy("market").agg(
        F.sum("total_revenue").alias("region_revenue")
    )
    rank_window = Window.partitionBy("market").orderBy(
        F.desc("total_revenue"), "product_id"
    )
    return (
        revenues.withColumn("sort_rank", F.row_number().over(rank_window))
        .filter(F.col("sort_rank") <= count)
        .join(market_totals, "market")
        .select(
            "market.*",
            "sort_rank",
            "product_id",
            "product_name",
            "total_revenue",
            "region_revenue",
        )
    )


def abc_classes(star: StarSchema) -> DataFrame:
    """Assign ABC classes to current products with positive revenue by cumulative revenue share."""
    products = star.dimension(product("product_id", current_only=True)).rows
    revenues = (
        star.facts.groupBy("product_key")
        .agg(F.sum("sales").alias("sales"))
        .join(products, "product_key")
        .groupBy("product_id")
        .agg(total("sales").alias("revenue"))
        .filter("revenue > 0")
    )
    sort_order = [F.desc("revenue"), F.asc("product_id")]
    running_totals = add_running_total(
        revenues, sort_order, "revenue", "cumulative_revenue"
    )
    total_revenue = running_totals.agg(F.sum("revenue")).scalar()
    scaled_prior_revenue = "100 * (cumulative_revenue - revenue)"
    return running_totals.withColumn("overall", total_revenue).selectExpr(
        "product_id",
        "revenue",
        f"CAST(cumulative_revenue AS {MONEY_TYPE}) AS cumulative_revenue",
        f"""CASE WHEN {scaled_prior_revenue} < {CLASS_A_PERCENT} * overall THEN 'A'
                 WHEN {scaled_prior_revenue} < {CLASS_B_PERCENT} * overall THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )


def bought_together(star: StarSchema, min_orders: int) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders, with their lift."""
    basket_items = materialize(
        star.lines(product("product_id"))
        .filter("quantity > 0 AND order_id <> ''")
        .selectExpr("order_id AS basket", "product_id")
        .distinct()
    )
    # Encode product ids as integers, which makes counting pairs much cheaper than with strings.
    frequent_products = materialize(
        basket_items.groupBy("product_id")
        .count()
        .filter(F.col("count") >= min_orders)
        .withColumn("item", F.monotonically_increasing_id())
    )
    encoded_items = lookup(
        basket_items, Dimension(frequent_products, ["product_id"])
    ).select("basket", "item")
    pairs = materialize(find_frequent_pairs(encoded_items, min_orders))
    item_details = frequent_products.select("item", F.struct("product_id", "count"))
    item_lookups = (
        Dimension(item_details.toDF(f"item_{side}", side), [f"item_{side}"])
        for side in "ab"
    )
    total_orders = basket_items.agg(F.count_distinct("basket")).scalar()
    return (
        lookup(pairs, *item_lookups)
        .withColumns(
            {
                "a": F.least("a", "b"),
                "b": F.greatest("a", "b"),
                "all_orders": total_orders,
            }
        )
        .selectExpr(
            "a.product_id AS product_a",
            "b.product_id AS product_b",
            "shared AS pair_orders",
            "a.count AS orders_a",
            "b.count AS orders_b",
            "double(shared) * all_orders / (double(a.count) * b.count) AS lift",
        )
    )


def build_identity_groups(listings: DataFrame) -> DataFrame:
    """Group product ids that are transitively connected by shared names.

    Each id is linked only to the smallest id for each of its names. This yields the same
    connected components as linking every pair, but with one edge per listing.

    Args:
        listings: `product_id` and `product_name`, from any number of sources.
    """
    listings = materialize(listings.filter("product_id IS NOT NULL").distinct())
    named_listings = listings.filter("product_name <> ''")
    shared_names = materialize(
        named_listings.groupBy("product_name")
        .agg(F.min("product_id").alias("first_id"), F.count("*").alias("ids"))
        .filter("ids > 1")
    )
    matched_listings = lookup(named_listings, Dimension(shared_names, ["product_name"]))
    edges = matched_listings.select("product_id", "first_id")
    roots = find_connected_components(edges).toDF("product_id", "root")
    members = (
        listings.select("product_id")
        .distinct()
        .join(roots, "product_id", "left")
        .select("product_id", F.coalesce("root", "product_id").alias("group_id"))
    )
    non_root_counts = roots.groupBy(F.col("root").alias("group_id")).agg(
        F.count("*").alias("others")
    )
    return lookup(
        members, Dimension(non_root_counts, ["group_id"]), how="left"
    ).selectExpr("product_id", "group_id", "1 + coalesce(others, 0) AS group_size")
