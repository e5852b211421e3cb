"""Exact co-occurrence counts for item pairs that meet a minimum support threshold."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.operators.lookup import Dimension, lookup
from tallystar.session import materialize, get_shuffle_partitions

# Baskets with more items than this are probed or chunked instead of exploded directly into pairs.
ITEMS_PER_CHUNK = 256


def find_frequent_pairs(
    basket_items_df: DataFrame, min_support: int, chunk_size: int = ITEMS_PER_CHUNK
) -> DataFrame:
    """Count co-occurrences for every item pair that shares at least `min_support` baskets.

    Uses prefix filtering, as in set similarity joins. A frequent pair must share a basket that
    is not among the `min_support` - 1 largest of either item. Each item's largest oversized
    baskets are therefore deferred during candidate generation and only probed for candidates
    found elsewhere. A very large basket then costs one lookup per candidate instead of being
    quadratic in its size, and the result is still exact.

    Args:
        basket_items_df: Distinct, non-null `basket` and `item` rows. Scanned multiple times.

    Returns:
        `item_a`, `item_b` and their `shared` basket count, where `item_a` < `item_b`.
    """
    basket_sizes_df = basket_items_df.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets_df = materialize(basket_sizes_df.filter(F.col("size") > chunk_size))
    with_size_df = lookup(
        basket_items_df, Dimension(large_baskets_df, ["basket"]), how="left"
    )
    if large_baskets_df.isEmpty():
        counts_df = _count_pairs(
            _generate_intra_chunk_pairs(_chunk_baskets(with_size_df, chunk_size))
        )
    else:
        counts_df = _count_with_large_baskets(with_size_df, min_support, chunk_size)
    return counts_df.filter(F.col("shared") >= min_support)


def _count_with_large_baskets(
    with_size_df: DataFrame, min_support: int, chunk_size: int
) -> DataFrame:
    large_basket_items_df = materialize(with_size_df.filter("size IS NOT NULL"))
    size_window = Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    deferred_df = materialize(
        large_basket_items_df.withColumn("place", F.row_number().over(size_window))
        .filter(F.col("place") < min_support)
        .select("basket", "item")
    )
    small_chunks_df = _chunk_baskets(with_size_df.filter("size IS NULL"), chunk_size)
    large_chunks_df = _chunk_baskets(
        large_basket_items_df.join(deferred_df, ["basket", "item"], "left_anti"),
        chunk_size,
    )
    pairs_df = _generate_intra_chunk_pairs(small_chunks_df.unionByName(large_chunks_df))
    candidates_df = materialize(
        _count_pairs(pairs_df.unionByName(_generate_cross_chunk_pairs(large_chunks_df)))
    )
    return _add_deferred_counts(
        candidates_df, deferred_df, large_basket_items_df, min_support
    )


def _chunk_baskets(with_size_df: DataFrame, chunk_size: int) -> DataFrame:
    """Split each basket into sorted arrays of up to roughly `chunk_size` items."""
    num_chunks = F.ceil(F.coalesce("size", F.lit(1)) / chunk_size)
    chunk_id = F.pmod(F.xxhash64("item"), num_chunks)
    return with_size_df.groupBy(
        "basket", num_chunks.alias("chunks"), chunk_id.alias("chunk")
    ).agg(F.sort_array(F.collect_list("item")).alias("items"))


def _generate_intra_chunk_pairs(chunks_df: DataFrame) -> DataFrame:
    exploded_df = chunks_df.select(
        "items", F.posexplode("items").alias("position", "item_a")
    )
    later_items = F.slice("items", F.col("position") + 2, F.size("items"))
    return exploded_df.select("item_a", F.explode(later_items).alias("item_b"))


def _generate_cross_chunk_pairs(chunks_df: DataFrame) -> DataFrame:
    """Generate item pairs across a basket's chunks, using a separate join key per chunk pair."""
    num_partitions = get_shuffle_partitions(chunks_df.sparkSession)
    join_keys = ["basket", "lower", "upper"]
    lower_df = chunks_df.filter("chunk < chunks - 1").selectExpr(
        "basket",
        "chunk AS lower",
        "explode(sequence(chunk + 1, chunks - 1)) AS upper",
        "items",
    )
    upper_df = chunks_df.filter("chunk > 0").selectExpr(
        "basket",
        "explode(sequence(0L, chunk - 1)) AS lower",
        "chunk AS upper",
        "items AS others",
    )
    return (
        lower_df.repartition(num_partitions, *join_keys)
        .join(upper_df, join_keys)
        .select(F.explode("items").alias("one"), "others")
        .select("one", F.explode("others").alias("other"))
        .select(
            F.least("one", "other").alias("item_a"),
            F.greatest("one", "other").alias("item_b"),
        )
    )


def _count_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.groupBy("item_a", "item_b").agg(F.count("*").alias("shared"))


def _add_deferred_counts(
    candidates_df: DataFrame,
    deferred_df: DataFrame,
    large_basket_items_df: DataFrame,
    min_support: int,
) -> DataFrame:
    """Add to each candidate pair's count the shared baskets that were deferred for either item."""
    pair_cols = ["item_a", "item_b"]
    deferred_baskets_df = deferred_df.groupBy("item").agg(F.collect_list("basket"))
    deferred_dims = (
        Dimension(deferred_baskets_df.toDF(c, f"{c}_baskets"), [c]) for c in pair_cols
    )
    baskets = F.array_union(*(F.coalesce(f"{c}_baskets", F.array()) for c in pair_cols))
    probes_df = materialize(
        lookup(candidates_df, *deferred_dims, how="left")
        .filter(F.col("shared") + F.size(baskets) >= min_support)
        .select(*pair_cols, F.explode(baskets).alias("basket"))
    )
    membership_df = large_basket_items_df.select("basket", "item")
    matches_df = lookup(
        probes_df,
        *(Dimension(membership_df.toDF("basket", c), ["basket", c]) for c in pair_cols),
    )
    combined_df = candidates_df.unionByName(_count_pairs(matches_df))
    return combined_df.groupBy(*pair_cols).agg(F.sum("shared").alias("shared"))
