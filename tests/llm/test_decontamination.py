"""Tests for the positional index and benchmark decontamination."""

import random

import pytest

from tallystar.llm.decontamination import decontaminate, measure_contamination
from tallystar.llm.postings import PositionalIndex
from tallystar.operators.frames import create_literal_df
from tests.llm import brute_force
from tests.llm.corpus import documents, make_edge_case_rows, with_clashing_columns
from tests.support import to_multiset

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("slop, block_words", [(0, 50), (2, 1000)])
def test_phrase_and_proximity_search_matches_brute_force(
    spark, tmp_path, slop, block_words
):
    rng = random.Random(slop)
    rows = [
        (n, " ".join(rng.choices("aaaBcé", k=rng.randrange(30)))) for n in range(60)
    ]
    phrases = [(n, rng.choices("aabcéz", k=rng.randint(1, 5))) for n in range(30)]
    PositionalIndex.build(
        documents(spark, rows), str(tmp_path / "index"), segment_bytes=200
    )
    query_rows = [*phrases, (98, []), (99, None)]
    queries_df = create_literal_df(
        spark, "query_id int, words array<string>", query_rows
    )
    index = PositionalIndex(spark, str(tmp_path / "index"))
    expected = to_multiset(
        (doc_id, query_id, *span)
        for doc_id, text in rows
        for query_id, phrase in phrases
        for span in brute_force.find_phrase_matches(text, phrase, slop)
    )
    matches_df = index.search(queries_df, slop, block_words=block_words)
    assert to_multiset(matches_df, "doc_id", "query_id", "start", "end") == expected


def test_contamination_matches_brute_force(spark, tmp_path, as_if_large):
    rows = make_edge_case_rows()
    texts = [text for _, text, _ in rows if text and len(text) > 150]
    items = [
        (n, text[20:140].upper().replace(" ", "; "))
        for n, text in enumerate(texts[::9], 8)
    ]
    items += [
        items[0],
        (8, "two words"),
        (1, None),
        (2, "?!"),
        (3, "same " * 20),
        (None, "one"),
    ]
    rows += [(None, texts[0], None), (None, "clean", None), rows[0]]
    docs_df = with_clashing_columns(documents(spark, rows))
    index = PositionalIndex.build(docs_df, str(tmp_path / "index"), segment_bytes=5000)
    report_df = measure_contamination(
        index, with_clashing_columns(create_literal_df(spark, ITEMS_SCHEMA, items))
    )
    actual = to_multiset(
        (*row[:3], tuple(row.item_ids), row.contaminated) for row in report_df.collect()
    )
    assert actual == to_multiset(brute_force.find_contamination(rows, items))


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    rows = [(1, "quiz " + "x " * 19), (2, "quiz " + "x " * 20), (None, None)]
    docs_df = with_clashing_columns(documents(spark, rows))
    clean_df = decontaminate(
        docs_df, create_literal_df(spark, ITEMS_SCHEMA, [(1, "Quiz!")])
    )
    assert clean_df.columns == docs_df.columns
    assert to_multiset(clean_df, "doc_id", "text") == to_multiset(rows[1:])


@pytest.mark.parametrize("rows, items", [([], [(1, "quiz")]), ([(1, "quiz")], [])])
def test_empty_tables(spark, rows, items):
    clean_df = decontaminate(
        documents(spark, rows), create_literal_df(spark, ITEMS_SCHEMA, items)
    )
    assert clean_df.count() == len(rows)
