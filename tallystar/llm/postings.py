"""A positional inverted index over a corpus, for exact phrase and proximity search.

The corpus is indexed in segments of bounded size, so building needs no shuffle and even the
posting list of the most common term is bounded. A search fetches only the posting lists of its
query terms. In each segment it starts from a phrase's rarest term, shifts those positions to the
phrase start, and intersects them with the other posting lists in order of increasing frequency.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm import ragged
from tallystar.llm.documents import select_id_and_text
from tallystar.llm.prefix_sums import with_prefix_sum
from tallystar.llm.tasks import Batches, iter_chunks, map_batches
from tallystar.llm.words import NON_ALPHANUMERIC, Splitter
from tallystar.operators.frames import create_literal_df, union_all
from tallystar.session import materialize

# Terms are runs of ASCII letters (lowercased), digits and non-ASCII characters.
TERM_SPLITTER = Splitter(NON_ALPHANUMERIC, fold_case=True)

SEGMENT_BYTES = 6 << 20
# Each write task buffers this much of the index in memory.
ROW_GROUP_BYTES = 16 << 20
# Phrases are broadcast in blocks of about this many words, with one index scan per block.
BLOCK_WORDS = 1 << 20
# The number of candidate phrase start positions that a task evaluates at once.
MAX_CANDIDATES = 1 << 19

# Sentinel term for the row that lists a segment's documents. Real terms are never empty.
_DIRECTORY_TERM = ""
_POSTINGS_SCHEMA = "segment long, term string, gaps binary, documents array<struct<doc_id: long, n_words: long>>"
_MATCHES_SCHEMA = (
    "segment long, ordinal int, doc_id long, query_id long, start long, end long"
)
_POSITION_BITS = 32


class PositionalIndex:
    """A positional index stored as a Parquet table, with one row per segment and term.

    Every row of the corpus is a document, even if its id is null or duplicated; `segment` and
    `ordinal` identify it uniquely. Null text is treated as empty.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.postings = spark.read.schema(_POSTINGS_SCHEMA).parquet(location)

    @classmethod
    def build(
        cls, docs: DataFrame, location: str, segment_bytes: int = SEGMENT_BYTES
    ) -> Self:
        """Index all words of all documents and write the index to a new directory."""
        index_partition = partial(_index_segments, segment_bytes)
        postings = map_batches(
            select_id_and_text(docs), index_partition, _POSTINGS_SCHEMA
        )
        postings.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(location)
        return cls(docs.sparkSession, location)

    def documents(self) -> DataFrame:
        """Return `segment`, `ordinal`, `doc_id` and `n_words` for every document."""
        directories = self.postings.filter(F.col("term") == _DIRECTORY_TERM)
        entries = directories.select(
            "segment", F.posexplode("documents").alias("ordinal", "entry")
        )
        return entries.select("segment", "ordinal", "entry.*")

    def search(
        self,
        phrases: DataFrame,
        slop: int = 0,
        merge: bool = False,
        block_words: int = BLOCK_WORDS,
    ) -> DataFrame:
        """Find all occurrences of each phrase in the indexed documents.

        Args:
            phrases: An integer `query_id` and an array of `words` tokenized by `TERM_SPLITTER`.
                Several phrases may share an id. An empty phrase matches nothing.
            slop: The maximum total number of extra words between the phrase's terms, which must
                appear in order. Each match ends at the earliest possible position.
            merge: Allow overlapping matches with the same query id to be merged into one span.

        Returns:
            `segment`, `ordinal`, `doc_id`, `query_id`, and `start` and exclusive `end` in words.
        """
        with_lengths = phrases.selectExpr(
            "CAST(query_id AS long)", "words", "size(words) AS length"
        )
        with_offsets = with_prefix_sum(
            with_lengths.filter("length > 0").distinct(),
            "length",
            "before",
            ["query_id", "words"],
        )
        blocks = materialize(
            with_offsets.selectExpr("*", f"before div {block_words} AS block")
        )
        block_matches = [
            self._search_block(blocks.filter(F.col("block") == block_id), slop, merge)
            for (block_id,) in blocks.select("block").distinct().collect()
        ]
        return union_all(
            [create_literal_df(self.spark, _MATCHES_SCHEMA), *block_matches]
        )

    def _search_block(self, block: DataFrame, slop: int, merge: bool) -> DataFrame:
        table = block.select("query_id", "words").toArrow()
        word_lists = table["words"].combine_chunks()
        words = word_lists.flatten().dictionary_encode(null_encoding="encode")
        query_ids = (
            table["query_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        lengths = word_lists.value_lengths().to_numpy()
        phrases = _Phrases(query_ids, words.indices.to_numpy(), lengths, slop, merge)
        phrases_bc = self.spark.sparkContext.broadcast(phrases)

        codes = pa.table(
            {"term": words.dictionary, "code": np.arange(len(words.dictionary))}
        )
        query_terms = self.spark.createDataFrame(codes).filter(
            F.col("term") != _DIRECTORY_TERM
        )
        query_postings = (
            self.postings.join(F.broadcast(query_terms), "term", "left")
            .filter(F.isnotnull("code") | (F.col("term") == _DIRECTORY_TERM))
            .select("segment", "code", "gaps", "documents")
            .repartition("segment")
            .sortWithinPartitions("segment", F.asc_nulls_first("code"))
        )
        matches = materialize(
            map_batches(
                query_postings, partial(_search_segments, phrases_bc), _MATCHES_SCHEMA
            )
        )
        phrases_bc.unpersist()
        return matches


@dataclass(frozen=True)
class _Phrases:
    """A block of phrases, stored as a flat array of term codes and the length of each phrase."""

    ids: pa.DictionaryArray
    terms: np.ndarray
    lengths: np.ndarray
    slop: int
    merge: bool


def _index_segments(segment_bytes: int, batches: Batches) -> Batches:
    for chunk_idx, chunk in enumerate(iter_chunks(batches, segment_bytes)):
        yield _build_postings(
            chunk, segment=TaskContext.get().partitionId() << 32 | chunk_idx
        )


def _build_postings(docs: pa.RecordBatch, segment: int) -> pa.RecordBatch:
    words = TERM_SPLITTER.split(docs["text"])
    keys = words.codes.astype(np.int64) << _POSITION_BITS | np.arange(len(words.codes))
    positions = np.sort(keys).astype("<u4")
    offsets = ragged.lengths_to_offsets(np.bincount(words.codes))
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]

    entries = pa.StructArray.from_arrays(
        [docs["doc_id"], words.counts], ["doc_id", "n_words"]
    )
    directory = pa.ListArray.from_arrays([0, len(entries)], entries)
    null_padding = pa.nulls(len(words.vocabulary), directory.type)
    return pa.record_batch(
        {
            "segment": np.full(len(offsets), segment),
            "term": pa.concat_arrays([pa.array([_DIRECTORY_TERM]), words.vocabulary]),
            "gaps": ragged.to_blobs(gaps, np.append(0, offsets)),
            "documents": pa.concat_arrays([directory, null_padding]),
        }
    )


def _search_segments(phrases: Broadcast, batches: Batches) -> Batches:
    """Search rows sorted by segment, buffering one segment at a time."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        segment_starts = np.flatnonzero(
            batch["code"].is_null().to_numpy(zero_copy_only=False)
        )
        offset = 0
        for segment_start in segment_starts:
            buffer.append(batch[offset:segment_start])
            if any(map(len, buffer)):
                yield from _Segment(pa.Table.from_batches(buffer)).search(phrases.value)
            buffer, offset = [], segment_start
        buffer.append(batch[offset:])
    if buffer:
        yield from _Segment(pa.Table.from_batches(buffer)).search(phrases.value)


class _Segment:
    """The posting lists fetched for one segment, as sorted keys packing a term code and position."""

    def __init__(self, rows: pa.Table):
        self.number = rows["segment"][0]
        self.doc_ids, n_words = rows["documents"][0].values.flatten()
        self.doc_starts = ragged.lengths_to_offsets(n_words.to_numpy())
        gaps, offsets = ragged.from_blobs(rows["gaps"][1:], "<u4")
        gap_sums = ragged.lengths_to_offsets(gaps)
        bases = (rows["code"][1:].to_numpy() << _POSITION_BITS) - gap_sums[offsets[:-1]]
        self.keys = np.append(
            np.repeat(bases, np.diff(offsets)) + gap_sums[1:], np.iinfo(np.int64).max
        )

    def search(self, phrases: _Phrases) -> Batches:
        terms = phrases.terms.astype(np.int64)
        posting_offsets = np.searchsorted(
            self.keys, np.arange(terms.max() + 2) << _POSITION_BITS
        )
        term_freqs = np.diff(posting_offsets)[terms]
        phrase_offsets = ragged.lengths_to_offsets(phrases.lengths)[:-1]
        min_freqs = np.minimum.reduceat(term_freqs, phrase_offsets)
        candidates = np.flatnonzero(min_freqs)
        for chunk in ragged.slice_by_weight(
            min_freqs[candidates] * (phrases.slop + 1), MAX_CANDIDATES
        ):
            chunk_phrases = candidates[chunk]
            lengths = phrases.lengths[chunk_phrases]
            term_idx = ragged.concat_ranges(phrase_offsets[chunk_phrases], lengths)
            phrase_idx, starts = self._intersect(
                terms[term_idx], lengths, posting_offsets, phrases.slop
            )
            ends = starts + lengths[phrase_idx]
            if phrases.slop:
                max_ends = ends + phrases.slop
                ends = self._earliest_ends(terms[term_idx], lengths, phrase_idx, starts)
                within_slop = ends <= max_ends
                phrase_idx = phrase_idx[within_slop]
                starts = starts[within_slop]
                ends = ends[within_slop]
            yield self._report(phrases, chunk_phrases[phrase_idx], starts, ends)

    def _intersect(
        self,
        terms: np.ndarray,
        lengths: np.ndarray,
        posting_offsets: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return phrase indices and starts with every term at most `slop` past its exact position."""
        phrase_offsets = ragged.lengths_to_offsets(lengths)[:-1]
        parents = ragged.parent_indices(lengths)
        term_freqs = np.diff(posting_offsets)[terms]
        rarest_first = np.lexsort((term_freqs, parents))
        terms = terms[rarest_first]
        term_offsets = rarest_first - phrase_offsets[parents]

        min_freqs = term_freqs[rarest_first[phrase_offsets]]
        phrase_idx = ragged.parent_indices(min_freqs)
        positions = self.keys[
            ragged.concat_ranges(posting_offsets[terms[phrase_offsets]], min_freqs)
        ].astype(np.uint32)
        starts = (positions - term_offsets[phrase_offsets][phrase_idx])[
            :, None
        ] - np.arange(slop + 1)
        candidates = np.unique(
            (phrase_idx[:, None] << _POSITION_BITS | starts)[starts >= 0]
        )
        phrase_idx, starts = np.divmod(candidates, 1 << _POSITION_BITS)
        for step in range(1, lengths.max()):
            term_idx = phrase_offsets[phrase_idx] + np.minimum(
                step, lengths[phrase_idx] - 1
            )
            expected = starts + term_offsets[term_idx]
            within_slop = (
                self._next_position(terms[term_idx], expected) <= expected + slop
            )
            phrase_idx = phrase_idx[within_slop]
            starts = starts[within_slop]
        return phrase_idx, starts

    def _earliest_ends(
        self,
        terms: np.ndarray,
        lengths: np.ndarray,
        phrase_idx: np.ndarray,
        starts: np.ndarray,
    ) -> np.ndarray:
        """Return the earliest in-order match end for each start, or an out-of-range value if none."""
        sentinel = 1 << (_POSITION_BITS - 1)
        phrase_offsets = ragged.lengths_to_offsets(lengths)[phrase_idx]
        phrase_lengths = lengths[phrase_idx]
        ends = np.where(
            self._next_position(terms[phrase_offsets], starts) == starts,
            starts + 1,
            sentinel,
        )
        for step in range(1, lengths.max()):
            active = phrase_lengths > step
            next_positions = self._next_position(
                terms[phrase_offsets[active] + step], ends[active]
            )
            ends[active] = np.minimum(next_positions, sentinel) + 1
        return ends

    def _next_position(self, terms: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each term's first occurrence at or after a position; out of range if none."""
        bases = terms << _POSITION_BITS
        return self.keys[np.searchsorted(self.keys, bases + positions)] - bases

    def _report(
        self,
        phrases: _Phrases,
        phrase_idx: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
    ) -> pa.RecordBatch:
        ordinals = np.searchsorted(self.doc_starts, starts, "right") - 1
        queries = phrases.ids.indices.to_numpy().astype(np.int64)[phrase_idx]
        order = np.lexsort((starts, queries))
        order = order[(ends <= self.doc_starts[ordinals + 1])[order]]
        queries, ordinals, starts, ends = (
            a[order] for a in (queries, ordinals, starts, ends)
        )
        if phrases.merge and len(order):
            running_max_end = np.maximum.accumulate(queries << _POSITION_BITS | ends)
            is_new_span = np.append(
                True, (queries << _POSITION_BITS | starts)[1:] >= running_max_end[:-1]
            )
            ends = np.maximum.reduceat(ends, np.flatnonzero(is_new_span))
            queries, ordinals, starts = (
                queries[is_new_span],
                ordinals[is_new_span],
                starts[is_new_span],
            )
        return pa.record_batch(
            {
                "segment": pa.repeat(self.number, len(starts)),
                "ordinal": ordinals.astype(np.int32),
                "doc_id": self.doc_ids.take(ordinals),
                "query_id": phrases.ids.dictionary.take(queries),
                "start": starts - self.doc_starts[ordinals],
                "end": ends - self.doc_starts[ordinals],
            }
        )
