"""Tests for filtering and deduplicating documents without shuffling their text."""

from tallystar.llm.documents import drop_duplicate_documents
from tallystar.llm.mixing import MixConfig, mix
from tallystar.session import materialize
from tests.llm.corpus import documents, with_clashing_columns
from tests.support import to_multiset


def count_shuffles(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
    )


def test_deduplicates_only_rows_matching_on_all_key_columns(spark, as_if_large):
    distinct_rows = [
        (1, "x", "a"),
        (1, "y", "a"),
        (1, "x", None),
        (None, "x", "a"),
        (None, None, "a"),
    ]
    docs_df = with_clashing_columns(
        documents(spark, [*distinct_rows * 3, (2, "x", "a")])
    )
    deduped_df = drop_duplicate_documents(docs_df, "source")
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_multiset(deduped_df, "doc_id", "text", "source") == to_multiset(
        [*distinct_rows, (2, "x", "a")]
    )


def test_deduplication_avoids_shuffle_when_ids_are_unique(spark):
    docs_df = materialize(documents(spark, [(n, "the same text") for n in range(20)]))
    assert count_shuffles(docs_df.distinct()) == 1
    assert (
        count_shuffles(drop_duplicate_documents(docs_df))
        == count_shuffles(mix(docs_df, MixConfig([1])))
        == 0
    )
