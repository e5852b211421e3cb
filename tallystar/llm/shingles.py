"""Document shingling and lossless prefix filtering for Jaccard similarity.

Two sets with a Jaccard similarity of at least t overlap by at least t times the size of either. So,
under any global ordering of shingles, their prefixes must intersect. The filter is applied twice:
in hash order on all documents, then in ascending frequency order on the remaining candidates.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm import ragged
from tallystar.llm.documents import prefilter_by_key
from tallystar.llm.tasks import map_chunks
from tallystar.llm.words import Splitter, window_hashes
from tallystar.session import materialize

# The first filter extends the minimum prefix by this fraction of the set size, so that one
# incidental shared phrase is not enough to pass.
PREFIX_MARGIN_RATIO = Fraction(1, 12)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are similar if their sets of `width`-word shingles reach a Jaccard `threshold`.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than `width` words
    forms one shingle, and a text with no words never matches.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.ratio <= 1:
            raise ValueError(
                "The width must be positive and the threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)


def summarize_shingle_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_id`, `text_hash`, shingle set `size` and `digest`, and `may_link`.

    `may_link` is true only if enough of the set's prefix (its smallest shingle hashes) also appears
    in the prefixes of other rows.
    """
    schema = "doc_id long, text_hash long, size long, digest binary, front array<long>"
    hashed = docs.withColumn("text_hash", F.xxhash64("text"))
    prefixes = map_chunks(hashed, partial(_summarize_chunk, similarity), schema)
    prefixes = materialize(prefixes.withColumn("row", F.monotonically_increasing_id()))
    unshared_counts = (
        prefixes.select("row", F.explode("front").alias("shingle"))
        .groupBy("shingle")
        .agg(F.count("*").alias("uses"), F.min("row").alias("row"))
        .filter("uses = 1")
        .groupBy("row")
        .agg(F.count("*").alias("unshared"))
    )
    size = F.col("size")
    min_overlap = _ceil_fraction(size, similarity.ratio)
    prefix_len = F.least(
        size - min_overlap + _ceil_fraction(size, PREFIX_MARGIN_RATIO), size
    )
    # A similar set has at least `min_overlap` shingles, so its prefix margin is at least this large.
    has_overlap = prefix_len - F.coalesce("unshared", F.lit(0)) >= _ceil_fraction(
        min_overlap, PREFIX_MARGIN_RATIO
    )
    is_candidate = has_overlap & (size > 0) & F.isnotnull("doc_id")
    return prefixes.join(unshared_counts, "row", "left").select(
        "doc_id", "text_hash", "size", "digest", is_candidate.alias("may_link")
    )


def find_shared_shingles(
    docs: DataFrame, classes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the classes that share enough shingles with others, dropping unshared shingles.

    Args:
        classes: One row per distinct shingle set: a unique `class_no`, its `size`, and the `doc_id`
            and `text_hash` of a representative document.

    Returns:
        The columns of `classes`, plus `shingles` (rarest first), `n_prefix` and `anchor`. Similar
        sets share a shingle within their first `n_prefix`. Near-duplicates usually share an `anchor`.
    """
    join_keys = ["doc_id", "text_hash"]
    texts = prefilter_by_key(docs, classes, "doc_id").withColumn(
        "text_hash", F.xxhash64("text")
    )
    class_docs = texts.join(
        classes.select(*join_keys, "class_no"), join_keys
    ).dropDuplicates(join_keys)
    shingle_fn = partial(_shingle_chunk, similarity.width)
    sets = map_chunks(
        class_docs.select("class_no", "text"),
        shingle_fn,
        "class_no long, set array<long>",
    )
    postings = materialize(sets).select("class_no", F.explode("set").alias("shingle"))
    # Materialize so that adaptive query execution can split a join skewed by a frequent shingle.
    shared = materialize(
        postings.groupBy("shingle").agg(F.count("*").alias("uses")).filter("uses > 1")
    )
    ranked = F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("ranked")
    candidates = (
        postings.join(shared, "shingle")
        .groupBy("class_no")
        .agg(ranked)
        .join(classes, "class_no")
    )

    n_prefix = F.size("ranked") - _ceil_fraction(F.col("size"), similarity.ratio) + 1
    candidates = candidates.withColumn("n_prefix", n_prefix.cast("int")).filter(
        "n_prefix > 0"
    )
    # Shingles much rarer than the last prefix shingle are edits; much more frequent ones are boilerplate.
    ref_freq = F.element_at("ranked", F.col("n_prefix"))["uses"]
    core_shingles = F.filter(
        "ranked", lambda entry: entry["uses"].between(ref_freq / 2, ref_freq * 2)
    )
    return candidates.select(
        *classes.columns,
        F.col("ranked.shingle").alias("shingles"),
        "n_prefix",
        F.array_min(core_shingles["shingle"]).alias("anchor"),
    )


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in ascending order, and their offsets."""
    words = Splitter(fold_case=True).split(texts)
    # Pad short texts to one full shingle.
    lengths = np.where(words.counts > 0, np.maximum(words.counts, width), 0)
    starts = ragged.lengths_to_offsets(lengths)
    hashes = np.zeros(starts[-1], np.uint64)
    hashes[ragged.concat_ranges(starts[:-1], words.counts)] = words.hashes()[0][
        words.codes
    ]
    counts = np.maximum(lengths - (width - 1), 0)
    shingles = window_hashes(hashes, width)[
        ragged.concat_ranges(starts[:-1], counts)
    ].view(np.int64)
    offsets = ragged.lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    distinct_idx = np.flatnonzero(
        ragged.run_starts(ragged.parent_indices(counts), shingles)
    )
    return shingles[distinct_idx], np.searchsorted(distinct_idx, offsets)


def _ceil_fraction(count: Column, ratio: Fraction) -> Column:
    """Return `ceil(count * ratio)` using integer arithmetic."""
    scaled = count * ratio.numerator + (ratio.denominator - 1)
    return F.call_function("div", scaled, F.lit(ratio.denominator))


def _summarize_chunk(
    similarity: SimilarityConfig, chunk: pa.RecordBatch
) -> pa.RecordBatch:
    shingles, offsets = compute_shingle_sets(chunk["text"], similarity.width)
    sizes = np.diff(offsets)
    ratios = similarity.ratio, PREFIX_MARGIN_RATIO
    min_overlap, margin = (
        -(-sizes * ratio.numerator // ratio.denominator) for ratio in ratios
    )
    prefix_len = np.minimum(sizes - min_overlap + margin, sizes)
    digests = [
        xxhash.xxh3_128_digest(shingles[a:b].tobytes()) for a, b in pairwise(offsets)
    ]
    return pa.record_batch(
        {
            "doc_id": chunk["doc_id"],
            "text_hash": chunk["text_hash"],
            "size": sizes,
            "digest": pa.array(digests, pa.binary()),
            "front": pa.ListArray.from_arrays(
                ragged.lengths_to_offsets(prefix_len),
                shingles[ragged.concat_ranges(offsets[:-1], prefix_len)],
            ),
        }
    )


def _shingle_chunk(width: int, chunk: pa.RecordBatch) -> pa.RecordBatch:
    shingles, offsets = compute_shingle_sets(chunk["text"], width)
    sets = pa.ListArray.from_arrays(offsets, shingles)
    return pa.record_batch({"class_no": chunk["class_no"], "set": sets})
