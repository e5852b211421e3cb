"""Filter and deduplicate document DataFrames that may have arbitrary extra columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.session import materialize

# Number of 64-bit words in the `prefilter_by_key` Bloom filter, which caps its broadcast size.
BLOOM_FILTER_WORDS = 1 << 20


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with intermediate columns."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` is not in `ids`, using a null-safe anti join.

    Args:
        ids: A materialized table of distinct ids, so that Spark knows its size and can split
            skewed partitions. It does neither when joining against an aggregate.
    """
    return _join_ids(docs, ids, "left_anti")


def split_duplicate_ids(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows by unique versus duplicated `doc_id`. Only ids are read to find duplicates."""
    duplicate_ids = materialize(
        docs.groupBy("doc_id").count().filter("count > 1").drop("count")
    )
    if duplicate_ids.isEmpty():
        return docs, docs.limit(0)
    return exclude_ids(docs, duplicate_ids), _join_ids(docs, duplicate_ids, "left_semi")


def drop_duplicate_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate rows by id, text and `columns`, preserving all columns.

    Only rows that share an id are grouped, so no text is shuffled when ids are unique.
    """
    unique_docs, duplicate_docs = split_duplicate_ids(docs)
    key = F.struct("doc_id", F.xxhash64("text"), *columns).alias("key")
    keyed_rows = duplicate_docs.select(key, F.struct("*").alias("row"))
    return unique_docs.union(keyed_rows.dropDuplicates(["key"]).select("row.*"))


def prefilter_by_key(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose key is in `keys_df`, plus some false positives, without shuffling `df`.

    Apply this before an exact join to keep most text out of its shuffle. The keys are hashed into a
    Bloom filter of bounded size, whose false positive rate rises as it fills up.
    """
    word_index = F.expr(
        f"pmod(shiftright(xxhash64({key}), 6), {BLOOM_FILTER_WORDS})"
    ).alias("_word")
    bit_mask = F.expr(f"shiftleft(1L, int(xxhash64({key}) & 63))")
    bitmap = keys_df.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    probed = df.select("*", word_index).join(F.broadcast(bitmap), "_word")
    return probed.filter(F.col("_bits").bitwiseAND(bit_mask) != 0).select(*df.columns)


def _join_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return docs.alias("docs").join(
        ids.alias("ids"), F.expr("docs.doc_id <=> ids.doc_id"), how
    )
