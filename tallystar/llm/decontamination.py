"""Detect and remove training documents that contain benchmark passages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallystar.llm.documents import exclude_ids
from tallystar.llm.postings import TERM_SPLITTER, PositionalIndex
from tallystar.llm.tasks import materialize_and_cleanup
from tallystar.session import new_scratch_path

_DOCUMENT_KEY = ["segment", "ordinal"]


def measure_contamination(
    index: PositionalIndex, benchmark: DataFrame, width: int = 13, min_percent: int = 5
) -> DataFrame:
    """Count the words in each indexed document that are covered by a benchmark n-gram.

    An n-gram is `width` consecutive words; a shorter item is a single n-gram, and an item with no
    words or null text has none. Duplicate items count once. An item with a null id still matches
    words but is omitted from `item_ids`. The index can be reused across benchmarks.

    Args:
        benchmark: Items with an integer `item_id` and a `text` column. Other columns are ignored.
        min_percent: The minimum percentage of matched words for a document to be contaminated.

    Returns:
        One row per document: `doc_id`, `n_words`, `n_hit`, sorted `item_ids` and `contaminated`.
    """
    items = benchmark.select(
        "item_id", TERM_SPLITTER.column(F.col("text")).alias("words")
    )
    start_positions = F.sequence(
        F.lit(1), F.greatest(F.size("words") - (width - 1), F.lit(1))
    )
    ngrams = items.withColumn("first", F.explode(start_positions)).select(
        F.col("item_id").alias("query_id"),
        F.slice("words", F.col("first"), width).alias("words"),
    )
    matches = index.search(ngrams, merge=True)

    window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    new_words = F.greatest(F.col("end") - F.greatest("start", prev_max_end), F.lit(0))
    hits = (
        matches.withColumn("new_words", new_words)
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.sum("new_words").alias("n_hit"),
            F.collect_set("query_id").alias("item_ids"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    documents = index.documents().join(hits, _DOCUMENT_KEY, "left")
    return documents.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.sort_array(F.coalesce("item_ids", F.array())).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * F.col("n_words"))).alias(
            "contaminated"
        ),
    )


def decontaminate(docs: DataFrame, benchmark: DataFrame, **criteria: int) -> DataFrame:
    """Drop every row of `docs` that has the id of a contaminated row, preserving all columns.

    A temporary index is built for the search and deleted afterwards.

    Args:
        criteria: `width` and `min_percent`, passed to `measure_contamination`.
    """
    spark = docs.sparkSession

    def find_contaminated_ids() -> DataFrame:
        index = PositionalIndex.build(docs, new_scratch_path(spark, "index"))
        report = measure_contamination(index, benchmark, **criteria)
        return report.filter("contaminated").select("doc_id").distinct()

    return exclude_ids(docs, materialize_and_cleanup(spark, find_contaminated_ids))
