"""Product recommendations based on popularity and each customer's sub-category affinity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.operators.lookup import Dimension, lookup
from tallystar.operators.ordered import add_row_numbers
from tallystar.plans.star import StarSchema, customer, order_date, product
from tallystar.session import materialize

# Number of purchased products at which a customer's history has the same weight as the prior.
PRIOR_PURCHASES = 5.0
# Rankings are paginated so that a customer's purchased ranks on a page fit in a bigint bitmask.
RANKS_PER_PAGE = 64


def get_purchases(star: StarSchema) -> DataFrame:
    """Return `customer_id`, `product_id`, `shelf` (sub-category) and `day` per sold line item."""
    lines_df = star.lines(
        order_date("full_date AS day"),
        customer("customer_id"),
        product("product_id", "coalesce(sub_category, '') AS shelf"),
    )
    return lines_df.filter("quantity > 0").select(
        "customer_id", "product_id", "shelf", "day"
    )


def recommend(history_df: DataFrame, count: int) -> DataFrame:
    """Return the top `count` unpurchased products for each customer.

    A product's score is its share of the buyers in its sub-category, times the customer's
    purchases in that sub-category smoothed towards the global prior. Scores follow sub-category
    popularity where the customer has purchases, and overall popularity elsewhere, so only the top
    `count` unpurchased products of those rankings are needed as candidates. The result is exact,
    and the cost scales with the purchase history rather than customers times products.
    """
    pairs_df = history_df.groupBy("customer_id", "product_id").agg(
        F.max("shelf").alias("shelf")
    )
    pairs_df = materialize(pairs_df)
    products_df, subcategories_df = _rank_products(pairs_df)
    (total_buyers,) = subcategories_df.agg(F.sum("shelf_buyers")).first()
    # If a product has changed sub-category, use the same one for all customers.
    purchased_df = lookup(
        pairs_df.drop("shelf"), Dimension(products_df, ["product_id"])
    )
    candidates_df = materialize(
        _find_top_unpurchased_ranks(_places(purchased_df, "customer_id"), count)
    )
    rankings_dim = Dimension(
        _places(products_df, "product_id", "buyers"), ["ranking", "place"]
    )
    affinity = F.expr("if(ranking.overall, 0, bought / shelf_buyers)")
    score = F.col("buyers") * (affinity + PRIOR_PURCHASES / (total_buyers or 1))
    scored_df = lookup(candidates_df, rankings_dim).select(
        "customer_id", "product_id", score.alias("score")
    )

    # A product can appear in two rankings. The first rank filter is applied before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    )
    return (
        scored_df.withColumn("sort_rank", rank)
        .filter(F.col("sort_rank") <= 2 * count)
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .select("customer_id", rank.alias("sort_rank"), "product_id")
        .filter(F.col("sort_rank") <= count)
    )


def _rank_products(pairs_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return products with zero-based overall and sub-category ranks, and sub-category totals."""
    buyer_counts_df = (
        pairs_df.groupBy("product_id", "shelf")
        .count()
        .groupBy("product_id")
        .agg(F.max("shelf").alias("shelf"), F.sum("count").alias("buyers"))
    )
    popularity_order = [F.desc("buyers"), "product_id"]
    ranked_df = add_row_numbers(
        buyer_counts_df, popularity_order, "overall_place", after=-1
    )
    ranked_df = materialize(
        add_row_numbers(ranked_df, ["shelf", *popularity_order], "slot")
    )
    subcategories_df = ranked_df.groupBy("shelf").agg(
        F.sum("buyers").alias("shelf_buyers"), F.min("slot").alias("first_slot")
    )
    joined_df = lookup(ranked_df, Dimension(subcategories_df, ["shelf"]))
    return (
        materialize(joined_df.withColumn("shelf_place", F.expr("slot - first_slot"))),
        subcategories_df,
    )


def _places(products_df: DataFrame, *columns: str) -> DataFrame:
    """Explode each row into two, with the overall and the sub-category `ranking` and `place`."""
    rankings_sql = """array(
        struct(struct(true AS overall, '' AS shelf) AS ranking, overall_place AS place),
        struct(struct(false AS overall, shelf) AS ranking, shelf_place AS place))"""
    return products_df.selectExpr(*columns, "shelf_buyers", f"inline({rankings_sql})")


def _find_top_unpurchased_ranks(purchased_df: DataFrame, count: int) -> DataFrame:
    """Find at least the top `count` unpurchased ranks in each ranking a customer has bought from.

    A page can contain one only if it is the first page or the previous page has fewer than
    `count` unpurchased ranks. Each page therefore depends only on itself and its predecessor, so
    a customer who has bought most of the catalogue is spread across tasks without causing skew.

    Returns `customer_id`, `ranking`, `place` and `bought` (the ranking's purchased product count).
    """
    group_keys = ["customer_id", "ranking"]
    pages_df = materialize(
        purchased_df.groupBy(
            *group_keys, F.expr(f"place div {RANKS_PER_PAGE} AS page")
        ).agg(
            F.expr(f"bit_or(shiftleft(1L, int(mod(place, {RANKS_PER_PAGE})))) AS owned")
        )
    )
    first_pages_df = materialize(
        pages_df.groupBy(*group_keys).agg(
            F.expr("0L AS page"),
            F.expr("bit_or(if(page = 0, owned, 0L)) AS owned"),
            F.expr("sum(bit_count(owned)) AS bought"),
        )
    )
    dense_pages_df = pages_df.filter(f"{RANKS_PER_PAGE} - bit_count(owned) < {count}")
    next_pages_df = materialize(
        dense_pages_df.selectExpr(*group_keys, "page + 1 AS page", "0L AS owned")
    )
    later_pages_df = materialize(
        pages_df.join(next_pages_df, [*group_keys, "page"], "left_semi")
        .unionByName(next_pages_df)
        .groupBy(*group_keys, "page")
        .agg(F.bit_or("owned").alias("owned"))
    )
    totals_dim = Dimension(first_pages_df.select(*group_keys, "bought"), group_keys)
    max_offset_sql = f"least({count} + bit_count(owned), {RANKS_PER_PAGE}) - 1"
    return (
        first_pages_df.unionByName(lookup(later_pages_df, totals_dim))
        .selectExpr("*", f"explode(sequence(0, {max_offset_sql})) AS line")
        .filter("bit_get(owned, line) = 0")
        .selectExpr(*group_keys, f"page * {RANKS_PER_PAGE} + line AS place", "bought")
    )
