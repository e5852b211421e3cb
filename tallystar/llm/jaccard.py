"""Exact Jaccard similarity self-join of documents on their word shingles.

Documents with identical shingle sets form an equivalence class and are compared once. Candidate
classes are the leaves of signature trees, with near-duplicates in the same tree. Spark pairs the
roots whose rare shingles and size ranges allow a match and expands them into size-bounded blocks.
A task then traverses the two subtrees of each block pair. Any two classes are compared at most
once, so matches can be counted without deduplication.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.blocks import (
    BLOCK_SHINGLES,
    block_pairs,
    find_candidate_family_pairs,
    assign_blocks,
)
from tallystar.llm.documents import (
    select_id_and_text,
    exclude_ids,
    drop_duplicate_documents,
)
from tallystar.llm.shingles import (
    SimilarityConfig,
    find_shared_shingles,
    summarize_shingle_sets,
)
from tallystar.llm.signature_tree import Block, Pairs, find_similar_pairs
from tallystar.llm.tasks import Batches, map_batches, materialize_and_cleanup
from tallystar.operators.components import find_connected_components
from tallystar.operators.lookup import Dimension, lookup
from tallystar.session import materialize, get_shuffle_partitions

NEAR_DUPLICATES = SimilarityConfig(width=5, threshold=0.8)

PairReporter = Callable[[pa.StructArray, Pairs], pa.RecordBatch]


class JaccardJoin:
    """Similarity graph over a table of documents. The constructor builds the blocks eagerly.

    Rows with the same id are one node of the graph. Rows with a null id, null text or no words
    never match. Columns other than `doc_id` and `text` are ignored.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = NEAR_DUPLICATES,
        block_shingles: int = BLOCK_SHINGLES,
    ):
        spark, docs = docs.sparkSession, select_id_and_text(docs)
        self._ratio = similarity.ratio
        self._documents = materialize_and_cleanup(
            spark, lambda: summarize_shingle_sets(docs, similarity)
        )
        self._classes = materialize(_classes(self._documents))
        shingle_sets = materialize_and_cleanup(
            spark, lambda: find_shared_shingles(docs, self._classes, similarity)
        )
        assigned = assign_blocks(shingle_sets, self._ratio, block_shingles)
        self._family_pairs = materialize(
            find_candidate_family_pairs(assigned, self._ratio)
        )
        # Sort by rarest shingle so that the most similar sets become adjacent leaves.
        rarest = F.col("shingles")[0].alias("rarest")
        member = F.struct(rarest, "size", "class_no", "doc_id", "copies", "shingles")
        members = F.sort_array(F.collect_list(member)).alias("members")
        self._blocks = materialize(
            assigned.groupBy("block", "family", "is_clique").agg(members)
        )

    def pairs(self) -> DataFrame:
        """Return matching class pairs: `class_a` < `class_b`, `intersection` and `union`.

        The output is quadratic in the size of a near-duplicate group; `groups` avoids listing pairs.
        """
        schema = "class_a long, class_b long, intersection long, union long"
        return self._compare(_list_edges, schema, within_cliques=True)

    def groups(self) -> DataFrame:
        """Assign each input row to its connected component.

        Returns:
            One row per input row: `doc_id`, `n_shingles`, `component_id` (the smallest id in the
            component), `class_id` (the smallest id with the same shingle set) and `n_links` (the
            number of other rows it matches, including duplicates).
        """
        schema = "class_no long, doc_id long, root long, partners long"
        forests = self._compare(
            _find_local_components, schema, within_cliques=False
        ).union(self._cliques())
        grouped = forests.groupBy("class_no", "doc_id", "root")
        forests = materialize(grouped.agg(F.sum("partners").alias("partners")))
        match_counts = forests.groupBy("class_no").agg(
            F.sum("partners").alias("partners")
        )
        classes = self._classes.join(match_counts, "class_no", "left").selectExpr(
            "digest",
            "doc_id AS class_id",
            "copies - 1 + coalesce(partners, 0) AS n_links",
        )
        members = lookup(
            self._documents, Dimension(materialize(classes), ["digest"]), how="left"
        )
        link_cols = (
            F.when(F.col("may_link"), F.col(c)).alias(c)
            for c in ("class_id", "n_links")
        )
        members = materialize(members.select("doc_id", "size", *link_cols))
        edges = forests.select("doc_id", "root").union(
            members.select("doc_id", "class_id")
        )
        roots = Dimension(
            find_connected_components(edges.dropna()).toDF("doc_id", "root"), ["doc_id"]
        )
        return lookup(members, roots, how="left").selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(root, doc_id) AS component_id",
            "coalesce(class_id, doc_id) AS class_id",
            "coalesce(n_links, 0) AS n_links",
        )

    def _cliques(self) -> DataFrame:
        """Compute the `_find_local_components` output for cliques without comparing pairs."""
        members = self._blocks.filter("is_clique").select("family", F.inline("members"))
        aggregates = F.min("doc_id").alias("root"), F.sum("copies").alias("total")
        cliques = Dimension(
            materialize(members.groupBy("family").agg(*aggregates)), ["family"]
        )
        return lookup(members, cliques).selectExpr(
            "class_no", "doc_id", "root", "total - copies"
        )

    def _compare(
        self, report: PairReporter, schema: str, within_cliques: bool
    ) -> DataFrame:
        should_compare = F.lit(within_cliques) | ~F.col("is_clique")
        blocks = self._blocks.select("block", "members")
        pairs = block_pairs(self._family_pairs.filter(should_compare))
        cross_block = pairs.join(blocks, "block").join(
            blocks.toDF("other", "others"), "other"
        )
        # Repartition to avoid skew, since one block can appear in many pairs.
        cross_block = cross_block.repartition(
            get_shuffle_partitions(cross_block.sparkSession), "block", "other"
        )
        comparisons = self._blocks.filter(should_compare).unionByName(
            cross_block, allowMissingColumns=True
        )
        compare = partial(_compare_blocks, self._ratio, report)
        return map_batches(comparisons.select("members", "others"), compare, schema)


def deduplicate(
    docs: DataFrame, similarity: SimilarityConfig = NEAR_DUPLICATES
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows with the same id and text are also deduplicated.
    """

    def find_duplicate_ids() -> DataFrame:
        groups = JaccardJoin(docs, similarity).groups()
        return groups.filter("component_id < doc_id").select("doc_id").distinct()

    return exclude_ids(
        drop_duplicate_documents(docs),
        materialize_and_cleanup(docs.sparkSession, find_duplicate_ids),
    )


def _classes(documents: DataFrame) -> DataFrame:
    representative = F.min(F.struct("doc_id", "text_hash")).alias("first")
    classes = documents.filter("may_link").groupBy("digest", "size")
    return classes.agg(representative, F.count("*").alias("copies")).select(
        F.monotonically_increasing_id().alias("class_no"),
        "digest",
        "size",
        "first.*",
        "copies",
    )


def _compare_blocks(ratio: Fraction, report: PairReporter, batches: Batches) -> Batches:
    for batch in batches:
        buffer, buffered_rows = [], 0
        for left, right in zip(batch["members"], batch["others"], strict=True):
            members = left.values
            right_block = _to_block(right.values) if right.is_valid else None
            pairs = find_similar_pairs(_to_block(members), right_block, ratio)
            if right.is_valid:
                pairs = pairs._replace(right=pairs.right + len(members))
                members = pa.concat_arrays([members, right.values.cast(members.type)])
            buffer.append(report(members, pairs))
            if (buffered_rows := buffered_rows + len(buffer[-1])) > BLOCK_SHINGLES:
                yield pa.concat_batches(buffer)
                buffer, buffered_rows = [], 0
        if buffer:
            yield pa.concat_batches(buffer)


def _to_block(members: pa.StructArray) -> Block:
    shingle_sets = members.field("shingles")
    arrays = shingle_sets.flatten(), shingle_sets.value_lengths(), members.field("size")
    return Block(*(array.to_numpy() for array in arrays))


def _list_edges(members: pa.StructArray, pairs: Pairs) -> pa.RecordBatch:
    ids = members.field("doc_id").to_numpy()
    sizes = members.field("size").to_numpy()
    return pa.record_batch(
        {
            "class_a": np.minimum(ids[pairs.left], ids[pairs.right]),
            "class_b": np.maximum(ids[pairs.left], ids[pairs.right]),
            "intersection": pairs.overlap,
            "union": sizes[pairs.left] + sizes[pairs.right] - pairs.overlap,
        }
    )


def _find_local_components(members: pa.StructArray, pairs: Pairs) -> pa.RecordBatch:
    """Return each matched class with its local component's minimum id and its neighbor row count."""
    ids = members.field("doc_id").to_numpy()
    copies = members.field("copies").to_numpy()
    src = np.append(pairs.left, pairs.right)
    dst = np.append(pairs.right, pairs.left)
    roots = ids.copy()
    match_counts = np.zeros(len(ids), np.int64)
    while (roots[pairs.left] != roots[pairs.right]).any():
        np.minimum.at(roots, src, roots[dst])
    np.add.at(match_counts, src, copies[dst])
    columns = [members.field("class_no"), ids, roots, match_counts]
    return pa.record_batch(columns, ["class_no", "doc_id", "root", "partners"]).filter(
        match_counts > 0
    )
