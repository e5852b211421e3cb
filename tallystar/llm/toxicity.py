"""Score documents for multi-label toxicity with a chain of linear classifiers.

The lexical features (`cues`) are words and prefix stems that are strongly overrepresented in a
category's positive examples. They are learned, so the training data may be in any language.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm import ragged
from tallystar.llm.chain import MIN_EVIDENCE, Features, fit_chain, predict_chain
from tallystar.llm.documents import select_id_and_text
from tallystar.llm.tasks import iter_chunks, map_chunks, prepare_workers
from tallystar.llm.words import NON_ALPHANUMERIC, Splitter, Words
from tallystar.session import materialize, get_shuffle_partitions, temporary_scratch
from tallystar.sources.files import FileSystem

# Lengths of the prefix stems used as features, written like "idio*".
STEM_LENGTHS = (3, 4, 5, 6, 7)
# Added to each text's word count when computing term frequency per 100 words, because a single
# word in a very short text is a weak signal.
SMOOTHING_WORDS = 50

_WORD_SPLITTER = Splitter(NON_ALPHANUMERIC, fold_case=True)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier chain with one weight vector per category, in prediction order."""

    categories: list[str]
    cues: list[str]
    links: list[list[float]]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        categories: Sequence[str],
        max_rows: int = 20_000,
        max_features: int = 2_000,
        num_folds: int = 5,
    ) -> Self:
        """Fit the classifier chain on a deterministic sample of the labelled documents.

        A null label excludes the document from training for that category only. Duplicate labels
        for an id resolve to the maximum, and documents are deduplicated by id. A category with no
        positive labels never gets a probability above 0.5.

        Args:
            labels: `doc_id` and one 0/1 column per category.
            categories: Category names in chain order; each is conditioned on the preceding ones.
            max_rows: Maximum sample size. Feature vectors are collected to the driver, not texts.
            max_features: Maximum number of lexical features selected per category.
        """
        with temporary_scratch(docs.sparkSession):
            sample = materialize(
                _sample_training_data(
                    select_id_and_text(docs), labels, categories, max_rows
                )
            )
            terms = _select_features(sample, len(categories), max_features)
            schema = "lot long, labels array<double>, cues binary, values binary, dense binary"
            table = map_chunks(
                sample, partial(_featurize_chunk, terms), schema
            ).toArrow()
        table = table.sort_by("lot")
        term_ids, offsets = ragged.from_blobs(table["cues"], np.int32)
        values, dense = (
            ragged.from_blobs(table[name], float)[0] for name in ("values", "dense")
        )
        rows = ragged.parent_indices(np.diff(offsets))
        features = Features(rows, term_ids, values, len(terms), dense.reshape(-1, 3))
        targets = (
            pc.list_flatten(table["labels"]).to_numpy().reshape(-1, len(categories))
        )
        chain_weights = fit_chain(
            features, targets, table["lot"].to_numpy() % num_folds
        )
        return cls(
            list(categories), terms, [weights.tolist() for weights in chain_weights]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**json.loads(FileSystem(spark, path).read_text(path)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new JSON file."""
        FileSystem(spark, path).create(path, json.dumps(asdict(self)))

    def probabilities(self, text: Column) -> Column:
        """Return a struct of per-category probabilities for the full text. Null counts as empty."""
        prepare_workers(SparkSession.active())

        def predict(texts: pa.Array) -> pa.Array:
            chain_weights = [np.array(weights) for weights in self.links]
            chunks = iter_chunks([pa.record_batch({"text": texts})])
            scores = [
                predict_chain(chain_weights, _extract_features(c["text"], self.cues))
                for c in chunks
            ]
            return pa.StructArray.from_arrays(
                list(np.concatenate(scores).T), self.categories
            )

        fields = ", ".join(f"`{name}`: double" for name in self.categories)
        return F.arrow_udf(predict, f"struct<{fields}>")(text.cast("string"))

    def filter(
        self, docs: DataFrame, category: str, threshold: float = 0.5
    ) -> DataFrame:
        """Keep rows whose `category` probability is at most `threshold`, preserving all columns."""
        return docs.filter(self.probabilities(F.col("text"))[category] <= threshold)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, categories: Sequence[str], max_rows: int
) -> DataFrame:
    max_labels = F.array(
        *(F.max(F.col(name).cast("double")) for name in categories)
    ).alias("labels")
    doc_labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        max_labels
    )
    matched = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled = (
        matched.withColumn("lot", F.xxhash64("doc_id")).orderBy("lot").limit(max_rows)
    )
    joined = docs.join(F.broadcast(sampled), "doc_id")
    return joined.repartition(
        get_shuffle_partitions(docs.sparkSession), "lot"
    ).dropDuplicates(["lot"])


def _select_features(
    sample: DataFrame, num_categories: int, max_features: int
) -> list[str]:
    """Return the top terms per category by G-test score. Each classifier then selects a subset."""
    labels = (F.col("labels")[i] for i in range(num_categories))
    base_rates = sample.agg(*(F.avg(label) for label in labels)).first()
    count_cols = [
        f"{prefix}_{i}" for i in range(num_categories) for prefix in ("uses", "hits")
    ]
    schema = ", ".join(["cue string", *(f"{name} int" for name in count_cols)])
    counts = map_chunks(sample, partial(_count_chunk, count_cols), schema)
    totals = counts.groupBy("cue").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )

    def g_statistic(index: int, base_rate: float | None) -> Column:
        if not base_rate or base_rate == 1:
            return F.lit(0.0)
        total = F.col(f"uses_{index}")
        positives = F.col(f"hits_{index}")
        cells = (positives, total * base_rate), (
            total - positives,
            total * (1 - base_rate),
        )
        summands = (
            F.coalesce(obs * F.ln(obs / expected), F.lit(0.0))
            for obs, expected in cells
        )
        return F.when(positives > total * base_rate, 2 * sum(summands)).otherwise(0.0)

    scores = F.array(*(g_statistic(*args) for args in enumerate(base_rates)))
    # Use half the usual threshold, since a term may score higher in a fold than in the full sample.
    scored = totals.select("cue", scores.alias("scores"))
    scored = materialize(scored.filter(F.array_max("scores") >= MIN_EVIDENCE / 2))
    rankings = (
        scored.orderBy(F.col("scores")[i].desc(), "cue") for i in range(num_categories)
    )
    return sorted(
        {row.cue for ranked in rankings for row in ranked.limit(max_features).collect()}
    )


def _expand_with_stems(words: Words) -> list[pa.Array]:
    """Return the lowercased vocabulary followed by one array of stems per stem length.

    A stem is null unless the word is strictly longer, since a harmless word may be a prefix of
    toxic ones.
    """
    vocabulary = pc.utf8_lower(words.vocabulary)
    lengths = pc.utf8_length(vocabulary)
    variants = [vocabulary]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(vocabulary, 0, length)
        stems = pc.binary_join_element_wise(stems, "*", "")
        variants.append(pc.if_else(pc.greater(lengths, length), stems, None))
    return variants


def _count_features(
    words: Words, term_ids: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse (row, term id, count) arrays, given a term id or null per word and stem."""
    ids_by_variant = (
        term_ids.fill_null(-1).to_numpy().reshape(1 + len(STEM_LENGTHS), -1)
    )
    positions = np.flatnonzero((ids_by_variant >= 0).any(axis=0)[words.codes])
    matched_ids = ids_by_variant[:, words.codes[positions]]
    pairs = (ragged.parent_indices(words.counts)[positions] << 32 | matched_ids)[
        matched_ids >= 0
    ]
    pairs, counts = np.unique(pairs, return_counts=True)
    return pairs >> 32, pairs.astype(np.int32), counts


def _count_chunk(count_cols: Sequence[str], chunk: pa.RecordBatch) -> pa.RecordBatch:
    """Count the labelled and positive documents containing each candidate term, per category."""
    words = _WORD_SPLITTER.split(chunk["text"])
    terms = pa.concat_arrays(_expand_with_stems(words)).dictionary_encode()
    rows, term_ids, _ = _count_features(words, terms.indices)
    labels = (
        chunk["labels"].flatten().to_numpy(zero_copy_only=False).reshape(len(chunk), -1)
    )
    columns = [
        np.bincount(term_ids[mask[rows]], minlength=len(terms.dictionary)).astype(
            np.int32
        )
        for label in labels.T
        for mask in (~np.isnan(label), label == 1)
    ]
    return pa.record_batch([terms.dictionary, *columns], ["cue", *count_cols])


def _extract_features(texts: pa.Array, terms: Sequence[str]) -> Features:
    """Compute square-root term frequencies plus intercept, inverse length and repetition rate.

    Square-root scaling gives several distinct terms more weight than one repeated term.
    """
    words = _WORD_SPLITTER.split(texts)
    term_ids = pc.index_in(
        pa.concat_arrays(_expand_with_stems(words)), pa.array(terms, pa.string())
    )
    rows, matched_ids, counts = _count_features(words, term_ids)
    lengths = words.counts + SMOOTHING_WORDS
    pairs = np.sort(ragged.parent_indices(words.counts) << 32 | words.codes)
    repeats = np.bincount(
        pairs[~ragged.run_starts(pairs)] >> 32, minlength=len(lengths)
    )
    dense = np.column_stack(
        [np.ones(len(lengths)), SMOOTHING_WORDS / lengths, repeats / lengths]
    )
    return Features(
        rows, matched_ids, np.sqrt(100 * counts / lengths[rows]), len(terms), dense
    )


def _featurize_chunk(cues: Sequence[str], chunk: pa.RecordBatch) -> pa.RecordBatch:
    features = _extract_features(chunk["text"], cues)
    bounds = np.arange(len(chunk) + 1)
    offsets = np.searchsorted(features.rows, bounds)
    return pa.record_batch(
        {
            "lot": chunk["lot"],
            "labels": chunk["labels"],
            "cues": ragged.to_blobs(features.cues, offsets),
            "values": ragged.to_blobs(features.values, offsets),
            "dense": ragged.to_blobs(features.dense, bounds * features.dense.shape[1]),
        }
    )
