"""Deduplicate passages across documents, using a count-min sketch as a prefilter.

Documents are partitioned once and then read in three passes:

1. Each partition emits a sparse sketch of its word windows, four bytes per window. The sketches are
   merged into count-min counters, which flag the windows that may occur in other partitions.
2. Only those candidates are grouped exactly, by 128-bit fingerprint, to find their first document.
3. Each partition removes the windows that occur in an earlier document in any partition.

Count-min never underestimates, so there are no false negatives. The counters are sharded by window
hash. They scale with the corpus and are never collected on one node. Each partition deduplicates
its windows before the shuffle, which keeps frequent passages from skewing a shard.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm import ragged
from tallystar.llm.documents import select_id_and_text, split_duplicate_ids
from tallystar.llm.tasks import prepare_workers
from tallystar.llm.words import Splitter, window_hashes
from tallystar.session import materialize, get_shuffle_partitions

# Target bytes of input text per partition and per sketch shard.
PARTITION_BYTES = 3 << 20
SHARD_BYTES = 10 << 20
# Minimum number of counters in each sketch row per inserted window.
COUNTERS_PER_WINDOW = 3
# Odd 32-bit multipliers: one multiply-shift hash for each row of the sketch.
SKETCH_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)

_MESSAGE_SCHEMA = "part int, shard int, body binary"
_RESULT_SCHEMA = (
    "doc_id long, n_words long, n_removed long, text string, "
    "removed array<struct<start: long, end: long>>"
)
_CANDIDATE_DTYPE = np.dtype(
    [("high", "<u8"), ("low", "<u8"), ("doc_id", "<i8"), ("slot", "<u4")]
)
_MAX_DOC_ID = np.iinfo(np.int64).max


def remove_repeated_passages(docs: DataFrame, width: int = 13) -> DataFrame:
    """Remove every `width`-word window that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared verbatim. Windows are matched on the original
    text, before any removal. Null text is treated as empty. Rows with the same id are not
    deduplicated against each other, and null ids sort last. Other columns are ignored.

    Returns:
        Per row: `doc_id`, `n_words`, `n_removed`, `text` (the remaining words, joined by one space)
        and `removed`, the `start` and exclusive `end` of each removed span, as word offsets.
    """
    if width < 1:
        raise ValueError("A window has at least one word")
    spark = docs.sparkSession
    docs = select_id_and_text(docs)
    prepare_workers(spark)
    total_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0]
        or 0
    )
    n_partitions = max(
        ceil(total_bytes / PARTITION_BYTES), get_shuffle_partitions(spark)
    )
    n_shards = max(ceil(total_bytes / SHARD_BYTES), get_shuffle_partitions(spark))
    partitions = assign_partitions(docs, n_partitions).groupBy("part")

    sketches = partitions.applyInArrow(
        lambda rows: _build_sketch(rows, width, n_shards), _MESSAGE_SCHEMA
    )
    estimates = sketches.groupBy("shard").applyInArrow(
        _merge_and_estimate, _MESSAGE_SCHEMA
    )
    candidates = partitions.cogroup(estimates.groupBy("part")).applyInArrow(
        lambda rows, replies: _list_candidates(rows, replies, width, n_shards),
        _MESSAGE_SCHEMA,
    )
    duplicates = candidates.groupBy("shard").applyInArrow(
        _find_duplicate_windows, _MESSAGE_SCHEMA
    )
    return partitions.cogroup(duplicates.groupBy("part")).applyInArrow(
        lambda rows, replies: _remove_duplicate_spans(rows, replies, width),
        _RESULT_SCHEMA,
    )


def assign_partitions(docs: DataFrame, parts: int) -> DataFrame:
    """Return `doc_id`, `text` and an evenly distributed `part`, even if most rows are duplicates."""
    unique, duplicates = split_duplicate_ids(docs)
    keyed = unique.withColumn("lot", F.col("doc_id"))
    if not duplicates.isEmpty():
        # Materialize the generated ids so that partitioning is stable across passes and retries.
        keyed = keyed.union(
            materialize(duplicates.withColumn("lot", F.monotonically_increasing_id()))
        )
    return keyed.select(
        "doc_id", "text", F.pmod(F.xxhash64("lot"), parts).cast("int").alias("part")
    )


def estimate_counts(hashes: np.ndarray) -> np.ndarray:
    """Return a count-min estimate (an upper bound) of each 32-bit hash's frequency."""
    bits = min(max(COUNTERS_PER_WINDOW * len(hashes), 1).bit_length(), 32)
    estimates = np.full(len(hashes), np.iinfo(np.uint32).max, np.uint32)
    counters = np.empty(1 << bits, np.uint32)
    for multiplier in SKETCH_HASH_MULTIPLIERS:
        buckets = (hashes * np.uint32(multiplier)) >> np.uint32(32 - bits)
        counters.fill(0)
        np.add.at(counters, buckets, np.uint32(1))
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


class _Windows:
    """All sliding word windows in a partition's documents."""

    def __init__(self, docs: pa.Table, width: int):
        self.words = Splitter().split(docs["text"])
        counts = np.maximum(self.words.counts - (width - 1), 0)
        self.starts = ragged.concat_ranges(self.words.offsets[:-1], counts)
        self.doc_ids = np.repeat(
            docs["doc_id"].fill_null(_MAX_DOC_ID).to_numpy(), counts
        )
        self._word_hashes = self.words.hashes()
        self._width = width

    def hashes(self, half: int) -> np.ndarray:
        return window_hashes(self._word_hashes[half][self.words.codes], self._width)[
            self.starts
        ]

    def distinct(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct windows with their minimum `doc_id`, and the inverse indices (slots).

        Windows are sorted by fingerprint, so slots are stable across passes regardless of row order.
        """
        high, low = self.hashes(0), self.hashes(1)
        order, is_first = _group(high, low)
        group_starts = np.flatnonzero(is_first)
        windows = np.empty(len(group_starts), _CANDIDATE_DTYPE)
        windows["high"], windows["low"] = (
            high[order[group_starts]],
            low[order[group_starts]],
        )
        windows["doc_id"] = np.minimum.reduceat(self.doc_ids[order], group_starts)
        windows["slot"] = np.arange(len(group_starts))
        slots = np.empty(len(order), np.int64)
        slots[order] = np.cumsum(is_first) - 1
        return windows, slots


def _group(high: np.ndarray, low: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the fingerprints, and a mask of group starts in that order."""
    order = np.argsort(high)
    sorted_high = high[order]
    is_first = ragged.run_starts(sorted_high, low[order])
    # The high 64 bits rarely collide, and sorting by them alone is several times faster.
    if (is_first != ragged.run_starts(sorted_high)).any():
        order = np.lexsort((low, high))
        is_first = ragged.run_starts(sorted_high, low[order])
    return order, is_first


def _to_shards(
    docs: pa.Table, sorted_high: np.ndarray, body: np.ndarray, n_shards: int
) -> pa.Table:
    shard_ids = ((sorted_high >> np.uint64(32)) * np.uint64(n_shards)) >> np.uint64(32)
    shard_starts = np.flatnonzero(ragged.run_starts(shard_ids))
    return pa.table(
        {
            "part": pa.repeat(docs["part"][0], len(shard_starts)),
            "shard": shard_ids[shard_starts].astype(np.int32),
            "body": ragged.to_blobs(body, np.append(shard_starts, len(body))),
        }
    )


def _build_replies(
    messages: pa.Table, body: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    return messages.drop_columns("body").append_column(
        "body", ragged.to_blobs(body, offsets)
    )


def _build_sketch(docs: pa.Table, width: int, n_shards: int) -> pa.Table:
    high = np.sort(_Windows(docs, width).hashes(0))
    high = high[ragged.run_starts(high)]
    return _to_shards(docs, high, high.astype("<u4"), n_shards)


def _merge_and_estimate(sketches: pa.Table) -> pa.Table:
    hashes, offsets = ragged.from_blobs(sketches["body"], "<u4")
    return _build_replies(sketches, estimate_counts(hashes) > 1, offsets)


def _list_candidates(
    docs: pa.Table, estimates: pa.Table, width: int, n_shards: int
) -> pa.Table:
    windows, _ = _Windows(docs, width).distinct()
    is_candidate, _ = ragged.from_blobs(estimates.sort_by("shard")["body"], bool)
    candidates = windows[
        is_candidate[np.cumsum(ragged.run_starts(windows["high"])) - 1]
    ]
    return _to_shards(docs, candidates["high"], candidates, n_shards)


def _find_duplicate_windows(candidates: pa.Table) -> pa.Table:
    """Return, per partition, the slots of windows found in an earlier document in another one."""
    windows, offsets = ragged.from_blobs(candidates["body"], _CANDIDATE_DTYPE)
    order, is_first = _group(windows["high"], windows["low"])
    doc_ids = windows["doc_id"][order]
    min_doc_ids = np.minimum.reduceat(doc_ids, np.flatnonzero(is_first))
    dup_idx = np.sort(order[doc_ids > min_doc_ids[np.cumsum(is_first) - 1]])
    return _build_replies(
        candidates, windows["slot"][dup_idx], np.searchsorted(dup_idx, offsets)
    )


def _remove_duplicate_spans(
    docs: pa.Table, duplicates: pa.Table, width: int
) -> pa.Table:
    windows = _Windows(docs, width)
    distinct, slots = windows.distinct()
    is_remote_duplicate = np.zeros(len(distinct), bool)
    is_remote_duplicate[ragged.from_blobs(duplicates["body"], "<u4")[0]] = True
    is_duplicate = is_remote_duplicate[slots] | (
        windows.doc_ids > distinct["doc_id"][slots]
    )

    words = windows.words
    dup_starts = windows.starts[is_duplicate]
    rows = np.searchsorted(words.offsets, dup_starts, "right") - 1
    is_start = ragged.run_starts(rows) | (np.diff(dup_starts, prepend=0) > width)
    starts = dup_starts[is_start]
    ends = dup_starts[np.roll(is_start, -1)] + width
    rows = rows[is_start]
    removed_spans = pa.StructArray.from_arrays(
        [starts - words.offsets[rows], ends - words.offsets[rows]], ["start", "end"]
    )

    kept_idx = np.delete(
        np.arange(len(words.codes)), ragged.concat_ranges(starts, ends - starts)
    )
    kept_offsets = np.searchsorted(kept_idx, words.offsets)
    kept_words = pa.ListArray.from_arrays(
        kept_offsets, words.vocabulary.take(words.codes[kept_idx])
    )
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": words.counts,
            "n_removed": words.counts - np.diff(kept_offsets),
            "text": pc.binary_join(kept_words, " "),
            "removed": pa.ListArray.from_arrays(
                np.searchsorted(starts, words.offsets), removed_spans
            ),
        }
    )
