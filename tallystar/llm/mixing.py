"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Each source gets a target word count, which sets the expected number of copies of its documents.
A prefix sum of these values, shifted by one random offset per source, assigns each document an
interval, and the document is sampled once per integer in that interval. Documents are sorted by
size, so the sampled word count differs from the target by at most the source's longest document.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.documents import drop_duplicate_documents
from tallystar.llm.prefix_sums import with_prefix_sum
from tallystar.llm.words import Splitter
from tallystar.operators.lookup import Dimension, lookup
from tallystar.session import materialize

# Copy counts are fixed-point numbers with this many fractional bits, so that all sums are exact.
_DECIMAL_PLACES = 24


@dataclass(frozen=True)
class MixConfig:
    """Sampling weights and limits for a mix of sources.

    Attributes:
        weights: A mapping from source to weight, where unlisted sources get zero; or a sequence
            assigned cyclically to the sources in code point order, nulls last.
        share: The size of the mix as a multiple of the total word count.
        max_epochs: The maximum number of passes over a source. Any shortfall is redistributed.
        seed: The same seed gives the same mix, regardless of input partitioning.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_epochs) < 0:
            raise ValueError(
                "A recipe needs weights, and none of its figures may be negative"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute how many times to sample each document.

    Every row counts as a document, including duplicates and rows with a null id. Null is treated
    as a separate source. Documents with null text or no words have size 0 and are never sampled.
    Columns other than `doc_id`, `source` and `text` are ignored. Empty input gives an empty plan.

    Returns:
        One row per input row: `doc_id`, `size` in words, its source's `source_size` and `target`,
        `taken` (the sampled word count), the number of `copies`, `source` and `text_hash`.
    """
    size = F.size(Splitter().column(F.col("text"))).cast("long")
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("origin")
    doc_sizes = materialize(docs.select(*_identity(), size.alias("size"))).select(
        "*", source_key
    )
    sources = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    targets = _with_targets(materialize(_with_weights(sources, config.weights)), config)

    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(
        0
    )
    expected_copies = lookup(doc_sizes, Dimension(targets, ["origin"])).withColumns(
        {
            "expected": F.round(rate * (1 << _DECIMAL_PLACES)).cast("long"),
            "lot": F.xxhash64(F.lit(config.seed), "doc_id", "text_hash"),
        }
    )
    intervals = with_prefix_sum(
        expected_copies, "expected", "before", ["size", "lot"], within=["source"]
    )
    offset = F.pmod(F.xxhash64(F.lit(config.seed), "source"), 1 << _DECIMAL_PLACES)
    start = F.col("before") + offset
    copies = F.shiftright(start + F.col("expected"), _DECIMAL_PLACES) - F.shiftright(
        start, _DECIMAL_PLACES
    )
    return intervals.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
        "text_hash",
    )


def mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows of `docs` with all their columns, repeated as specified by `plan_mix`.

    For rows with the same id, source and text, one representative gets their total copy count.
    """
    join_key = F.struct("doc_id", "source", "text_hash").alias("key")
    plan = plan_mix(docs, config).filter("copies > 0")
    copy_counts = materialize(
        plan.groupBy(join_key).agg(F.sum("copies").alias("copies"))
    )
    unique_docs = drop_duplicate_documents(docs, "source")
    keyed_docs = unique_docs.select(
        F.struct(*_identity()).alias("key"), F.struct("*").alias("row")
    )
    sampled = keyed_docs.join(copy_counts, "key")
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _identity() -> list[Column]:
    return [F.col("doc_id"), F.col("source"), F.xxhash64("text").alias("text_hash")]


def _with_weights(sources: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    source = F.col("origin.source")
    if isinstance(weights, Mapping):
        cases = (
            F.when(source.eqNullSafe(name), float(w)) for name, w in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    rank_input = sources.withColumns({"is_null": source.isNull(), "one": F.lit(1)})
    ranked = with_prefix_sum(rank_input, "one", "rank", ["is_null", "origin"])
    weight_array = F.lit([float(weight) for weight in weights])
    weight = weight_array[(F.col("rank") % len(weights)).cast("int")]
    return ranked.select(*sources.columns, weight.alias("weight"))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's target word count, allocated by weighted water-filling.

    The words per unit of weight increase until the budget is spent or every source is capped. Each
    iteration splits the remaining budget among uncapped sources and collects only four aggregates.
    """
    capacity = F.col("source_size") * float(config.max_epochs)
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight > capacity
        total_words, n_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, capacity).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(capacity, F.col("weight") * words_per_weight)
            )
        words_per_weight = (total_words * config.share - capped_words) / uncapped_weight
        prev_n_capped = n_capped
