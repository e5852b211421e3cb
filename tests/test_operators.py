"""Tests comparing the generic operators with brute-force results on skewed input."""

import random
from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tallystar.operators.as_of import join_as_of
from tallystar.operators.components import find_connected_components
from tallystar.operators.cooccurrence import find_frequent_pairs
from tallystar.operators.frames import create_literal_df
from tallystar.operators.grouping import (
    aggregate_by_dimension,
    rollup_with_distinct_counts,
)
from tallystar.operators.heavy_hitters import find_heavy_hitters
from tallystar.operators.layout import can_write_without_shuffle, repartition_for_write
from tallystar.operators.lookup import Dimension, fits_broadcast, lookup
from tallystar.operators.ordered import add_row_numbers, rank_rows, add_running_total
from tests.support import to_multiset

SKEWED_ROW_COUNT = 24_000


def max_partition_size(df):
    return max(
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 7, a third are null and the rest vary."""
    key = F.expr(
        "CASE mod(id, 3) WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE mod(id, 2000) END"
    )
    return spark.range(SKEWED_ROW_COUNT, numPartitions=16).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_shuffle_lookup_matches_join_and_distributes_hot_keys(
    spark, as_if_large, skewed, how
):
    names = spark.range(1500).selectExpr("id AS key", "string(id) AS name")
    actual = lookup(skewed, Dimension(names, ["key"]), how=how)
    assert to_multiset(actual) == to_multiset(skewed.join(names, "key", how))
    assert max_partition_size(actual) < SKEWED_ROW_COUNT / 4


def test_only_small_tables_are_broadcast(spark):
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**9))


@pytest.mark.parametrize("label", ["string(id)", "string(nullif(mod(id, 40), 0))"])
def test_pre_aggregation_matches_aggregation_after_join(
    spark, as_if_large, skewed, label
):
    df = skewed.selectExpr(
        "key", "mod(id, 5) AS visit", "mod(id, 2) AS half", "id AS amount"
    )
    labels = spark.range(1500).selectExpr("id AS key", f"{label} AS label")
    aggregates = (
        F.count_distinct("visit").alias("visits"),
        F.sum("amount").alias("amount"),
    )
    actual = aggregate_by_dimension(
        df, Dimension(labels, ["key"]), *aggregates, also_by=["half"]
    )
    assert to_multiset(actual) == to_multiset(
        df.join(labels, "key").groupBy("label", "half").agg(*aggregates)
    )


def test_rollup_distinct_counts_match_builtin_rollup(skewed):
    levels = ("nullif(mod(id, 4), 0) AS a", "nullif(mod(id, 7), 1) AS b")
    df = skewed.selectExpr(
        *levels, "key", "nullif(id div 9, 5) AS visit", "id AS amount"
    )
    expected = df.rollup("a", "b").agg(
        F.count_distinct("key"),
        F.count_distinct("visit"),
        F.sum("amount"),
        F.grouping_id(),
    )
    actual = rollup_with_distinct_counts(df, ["a", "b"], ["key", "visit"], ["amount"])
    assert to_multiset(actual) == to_multiset(
        (2 - row[-1].bit_count(), *row[:-1]) for row in expected.collect()
    )


def test_row_numbers_are_consecutive_and_ordered_with_ties_split_across_partitions(
    as_if_large, skewed
):
    numbered = add_row_numbers(skewed, [F.asc_nulls_last("key")], "number", after=2**40)
    rows = sorted(numbered.collect(), key=lambda row: row.number)
    assert [row.number for row in rows] == list(
        range(2**40 + 1, 2**40 + 1 + SKEWED_ROW_COUNT)
    )
    keys = [(row.key is None, row.key) for row in rows]
    assert keys == sorted(keys)
    assert max_partition_size(numbered) < SKEWED_ROW_COUNT / 4


def test_tied_rows_share_rank_across_range_partitions(as_if_large, skewed):
    ranked = rank_rows(skewed, [F.desc_nulls_first("key")], ["key"], "rank")
    expected = skewed.withColumn(
        "rank", F.expr("rank() OVER (ORDER BY key DESC NULLS FIRST)")
    )
    rows = ranked.collect()
    assert to_multiset(rows) == to_multiset(expected)
    assert [row.rank for row in rows] == sorted(row.rank for row in rows)


def test_running_total_continues_across_range_partitions(spark, as_if_large):
    amount_expr = "CAST((mod(id * 37, 101) - 50) / 100 AS decimal(12,2)) AS amount"
    amounts = spark.range(3000).selectExpr("id", amount_expr)
    totals = add_running_total(amounts, [F.desc("id")], "amount", "so_far")
    rows = sorted(totals.collect(), reverse=True)
    assert [row.so_far for row in rows] == list(accumulate(row.amount for row in rows))


def test_as_of_join_uses_latest_change_at_or_before_event(spark):
    event_rows = [("a", 1), ("a", 5), ("a", 9), ("b", 1), (None, 5)]
    events = create_literal_df(spark, "k string, t int", event_rows)
    changes = create_literal_df(
        spark,
        "k string, t int, v string",
        [("a", None, "always"), ("a", 5, "fifth"), ("a", 10, "late")]
        + [("b", 2, "b"), (None, 1, "no")],
    )
    assert to_multiset(join_as_of(events, changes, "k", "t", "v")) == to_multiset(
        [
            ("a", 1, "always"),
            ("a", 5, "fifth"),
            ("a", 9, "fifth"),
            ("b", 1, None),
            (None, 5, None),
        ]
    )


def test_heavy_hitter_threshold_is_relative_to_non_null_count(spark):
    df = spark.range(100_000, numPartitions=7).selectExpr(
        "CASE WHEN id < 98000 THEN NULL WHEN id < 98020 THEN '' WHEN id < 98039 THEN 'nearly' "
        "ELSE string(id) END AS sparse",
        "if(mod(id, 3) = 0, 'hot', string(id)) AS dense",
    )
    assert to_multiset(find_heavy_hitters(df, df.columns, 0.01)) == to_multiset(
        [("sparse", "", 20, 2000), ("dense", "hot", 33_334, 100_000)]
    )


def test_connected_components_of_chains_stars_and_cycles(spark):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 1060), 60)
    components = [range(200), shuffled_nodes, range(2000, 2300), range(3000, 3004)]
    edges = [(n + 1, n) for n in range(199)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:], strict=False)
    )
    edges += [(2299, n) for n in range(2000, 2299)] + list(
        combinations(range(3000, 3004), 2)
    )
    edges += [(5000, 5000), (0, 1), (None, 6000)]
    roots = find_connected_components(create_literal_df(spark, "a int, b int", edges))
    assert to_multiset(roots) == to_multiset(
        (n, min(nodes)) for nodes in components for n in nodes if n != min(nodes)
    )


@pytest.mark.parametrize("min_shared, chunk_items", [(3, 256), (3, 6), (1, 6)])
def test_frequent_pairs_match_brute_force_counts(spark, min_shared, chunk_items):
    rng = random.Random(4)
    sizes = [60, 45, 45, 30, 12, 7, *rng.choices(range(1, 7), k=150)]
    baskets = [sorted(rng.sample(range(60), size)) for size in sizes]
    basket_items = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    basket_items = create_literal_df(spark, "basket int, item int", basket_items)
    actual = find_frequent_pairs(basket_items, min_shared, chunk_items)
    assert to_multiset(actual) == to_multiset(
        (*pair, n) for pair, n in pair_counts.items() if n >= min_shared
    )


def test_large_baskets_are_counted_without_pair_explosion(spark):
    # Expanding the two large baskets would generate ten billion pairs.
    large_baskets = spark.range(200_000).selectExpr(
        "mod(id, 2) AS basket", "id div 2 AS item"
    )
    small_basket = create_literal_df(
        spark, "basket bigint, item bigint", [(2, 5), (2, 6), (2, -1)]
    )
    assert to_multiset(
        find_frequent_pairs(large_baskets.union(small_basket), 3)
    ) == to_multiset([(5, 6, 3)])


@pytest.mark.parametrize(
    "day, expected", [("id div 100", True), ("mod(id, 50)", False)]
)
def test_write_skips_shuffle_only_when_clustered_by_partition_column(
    spark, day, expected
):
    num_partitions = 2 * spark.sparkContext.defaultParallelism + 2
    df = spark.range(5000, numPartitions=num_partitions).selectExpr(f"{day} AS day")
    assert can_write_without_shuffle(df, ["day"]) == expected


def test_repartition_for_write_splits_skewed_partition(as_if_large, skewed):
    assert (
        max_partition_size(repartition_for_write(skewed, ["key"]))
        < SKEWED_ROW_COUNT / 3
    )
