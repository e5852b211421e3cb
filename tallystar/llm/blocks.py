"""Group shingle sets into families and blocks, the upper signature tree levels handled by Spark.

Sets with the same anchor form a family, which is hash-partitioned into blocks of bounded size. In
an oversized family, sets close to the common core are guaranteed to be similar to each other.
They form a separate family, a clique, that needs no pairwise comparisons internally.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.operators.lookup import Dimension, lookup
from tallystar.session import materialize

# Shingles per block. Each set counts as at least `MIN_SET_WEIGHT`, which limits the sets per block.
BLOCK_SHINGLES = 1 << 17
MIN_SET_WEIGHT = 1 << 8


def assign_blocks(
    sets: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Add each set's `family`, the family's `is_clique` flag and `blocks` count, and its `block`."""
    weight = F.sum(F.greatest(F.size("shingles"), F.lit(MIN_SET_WEIGHT)))

    def find_oversized_groups(df: DataFrame, key: str) -> Dimension:
        sizes = F.count("*").alias("members"), F.ceil(weight / block_shingles).alias(
            "blocks"
        )
        return Dimension(
            materialize(df.groupBy(key).agg(*sizes).filter("blocks > 1")), [key]
        )

    cores = _compute_core_shingles(
        lookup(sets, find_oversized_groups(sets, "anchor"), spread_by="class_no")
    )
    families = (
        lookup(sets, cores, how="left", spread_by="class_no")
        .select(*sets.columns, _is_close_to_core(threshold).alias("is_clique"))
        .withColumn("family", F.xxhash64("anchor", "is_clique"))
    )
    return (
        lookup(
            families,
            find_oversized_groups(families, "family"),
            how="left",
            spread_by="class_no",
        )
        .fillna({"blocks": 1})
        .withColumn(
            "block", F.xxhash64("family", F.pmod(F.xxhash64("class_no"), "blocks"))
        )
    )


def find_candidate_family_pairs(
    blocked_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return pairs of families in which sets of comparable size share a prefix shingle.

    A multi-block family is also paired with itself; only these self-pairs can be `is_clique`.
    """
    prefix = F.explode(F.slice("shingles", 1, F.col("n_prefix"))).alias("shingle")
    grouped = blocked_sets.select("*", prefix).groupBy(
        "shingle", "family", "blocks", "is_clique"
    )
    left = grouped.agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))
    right = left.toDF("shingle", *(f"other_{name}" for name in left.columns[1:]))
    max_overlap = F.least("largest", "other_largest")
    min_union = F.greatest("smallest", "other_smallest")
    return (
        left.join(right, "shingle")
        .filter("family < other_family OR (family = other_family AND blocks > 1)")
        .filter(max_overlap * threshold.denominator >= min_union * threshold.numerator)
        .withColumn("is_clique", F.expr("is_clique AND family = other_family"))
        .select("family", "blocks", "other_family", "other_blocks", "is_clique")
        .distinct()
    )


def block_pairs(family_pairs: DataFrame) -> DataFrame:
    """Expand family pairs into (`block`, `other`) pairs of different blocks."""
    return (
        family_pairs.withColumn("piece", F.expr("explode(sequence(0L, blocks - 1))"))
        .withColumn("block", F.xxhash64("family", "piece"))
        .repartition("block")
        .withColumn("other_piece", F.expr("explode(sequence(0L, other_blocks - 1))"))
        .filter("family <> other_family OR piece < other_piece")
        .select("block", F.xxhash64("other_family", "other_piece").alias("other"))
    )


def _compute_core_shingles(oversized_groups: DataFrame) -> Dimension:
    """Return the shingles that occur in more than half of each anchor's sets.

    A core is always smaller than twice the average set size.
    """
    exploded = oversized_groups.select(
        "anchor", "members", F.explode("shingles").alias("shingle")
    )
    common = exploded.groupBy(*exploded.columns).count().filter("2 * count > members")
    cores = common.groupBy("anchor").agg(F.collect_list("shingle").alias("core"))
    return Dimension(materialize(cores), ["anchor"])


def _is_close_to_core(threshold: Fraction) -> Column:
    """Check whether a set is close enough to its core to belong to the clique.

    The overlap of two sets is at least the core size minus the core shingles each one lacks. The
    Jaccard threshold condition is linear in this bound and in the set sizes. It therefore holds
    for any two sets that would each meet it against a set of the same size and core overlap.
    """
    min_overlap = 2 * F.size(F.array_intersect("shingles", "core")).cast(
        "long"
    ) - F.size("core")
    is_close = (
        min_overlap * threshold.denominator
        >= (2 * F.col("size") - min_overlap) * threshold.numerator
    )
    return F.isnotnull("core") & is_close
