"""Connected components by hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.operators.lookup import Dimension, lookup
from tallystar.session import materialize


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map nodes to the smallest node in their connected component.

    Each iteration hooks every node to its smallest smaller neighbour, compresses the paths and
    contracts each tree to one node, until no edges remain. Path compression halves the depth per
    step, so a long chain takes a logarithmic number of steps. No step collects a node's
    neighbours or component into a single task.

    Args:
        edges_df: Two columns containing the endpoints of each undirected edge.

    Returns:
        `node` and `root` for every node that is not the smallest in its component.
    """
    edges_df = _orient_edges(edges_df)
    roots_df = None
    while not edges_df.isEmpty():
        parents_df = edges_df.groupBy(F.col("high").alias("node")).agg(
            F.min("low").alias("root")
        )
        roots_df = _compress_paths(
            parents_df if roots_df is None else roots_df.unionByName(parents_df)
        )
        edges_df = _orient_edges(_contract_edges(edges_df, roots_df))
    return edges_df.toDF("node", "root") if roots_df is None else roots_df


def _orient_edges(edges_df: DataFrame) -> DataFrame:
    endpoint_cols = edges_df.columns
    oriented_df = edges_df.select(
        F.greatest(*endpoint_cols).alias("high"), F.least(*endpoint_cols).alias("low")
    )
    return materialize(oriented_df.filter("high <> low").distinct())


def _compress_paths(forest_df: DataFrame) -> DataFrame:
    forest_df = materialize(forest_df)
    while True:
        grandparents_dim = Dimension(forest_df.toDF("root", "above"), ["root"])
        joined_df = materialize(lookup(forest_df, grandparents_dim, how="left"))
        if joined_df.filter("above IS NOT NULL").isEmpty():
            return forest_df
        forest_df = joined_df.select("node", F.coalesce("above", "root").alias("root"))


def _contract_edges(edges_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    endpoint_cols = edges_df.columns
    root_dims = (Dimension(roots_df.toDF(c, f"{c}_root"), [c]) for c in endpoint_cols)
    labelled_df = lookup(edges_df, *root_dims, how="left")
    return labelled_df.select(
        *(F.coalesce(f"{c}_root", c).alias(c) for c in endpoint_cols)
    )
