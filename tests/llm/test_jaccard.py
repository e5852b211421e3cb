"""Tests for the Jaccard similarity join and its signature trees."""

import random
from fractions import Fraction
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallystar.llm import jaccard, signature_tree
from tallystar.llm.blocks import MIN_SET_WEIGHT
from tallystar.llm.jaccard import JaccardJoin, deduplicate
from tallystar.llm.shingles import SimilarityConfig, summarize_shingle_sets
from tallystar.llm.signature_tree import Block, find_similar_pairs
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    random_words,
    with_clashing_columns,
)
from tests.support import to_multiset

token_sets_strategy = st.lists(
    st.frozensets(st.integers(-4, 4), min_size=1), min_size=1, max_size=25
)


def make_block(token_sets):
    sizes = np.array([len(token_set) for token_set in token_sets])
    return Block(
        np.array([token for token_set in token_sets for token in token_set]),
        sizes,
        sizes,
    )


@given(
    token_sets_strategy,
    st.none() | token_sets_strategy,
    st.sampled_from(["0.3", "0.8", "1"]).map(Fraction),
)
def test_signature_tree_pairs_match_brute_force(left, right, threshold):
    indexed_left = list(enumerate(left))
    pairs = (
        product(indexed_left, enumerate(right))
        if right
        else combinations(indexed_left, 2)
    )
    expected = [
        (i, j, len(a & b))
        for (i, a), (j, b) in pairs
        if len(a & b) >= threshold * len(a | b)
    ]
    actual = find_similar_pairs(
        make_block(left), right and make_block(right), threshold
    )
    assert sorted(zip(*actual, strict=True)) == expected


def test_prunes_dissimilar_subtrees(monkeypatch):
    comparison_counts = []
    original_promising = signature_tree._promising

    def spy_promising(left, right, a, b, threshold):
        comparison_counts.append(len(a))
        return original_promising(left, right, a, b, threshold)

    monkeypatch.setattr(signature_tree, "_promising", spy_promising)
    duplicated_sets = [
        {-1, -2, *range(n // 2 * 10, n // 2 * 10 + 10)} for n in range(512)
    ]
    assert (
        len(find_similar_pairs(make_block(duplicated_sets), None, Fraction(4, 5)).left)
        == 256
    )
    assert sum(comparison_counts) < 4 * len(duplicated_sets)


def test_groups_and_pairs_match_brute_force_with_split_blocks(spark, as_if_large):
    rows = make_edge_case_rows()
    # Add a chain in which only adjacent documents are similar, and a pair exactly at the threshold.
    rows += [
        (1000 - n, " ".join(map(str, range(3 * n, 3 * n + 40))), "a") for n in range(12)
    ]
    rows += [(2000 + n, " ".join("abcdefghijklm"[:n]), "a") for n in (8, 9, 12)]
    docs_df = with_clashing_columns(documents(spark, rows))
    join = JaccardJoin(docs_df, SimilarityConfig(3, 0.7), block_shingles=600)
    expected_groups, expected_pairs = brute_force.cluster_near_duplicates(rows, 3, 0.7)
    assert (2009, 2012, 7, 10) in expected_pairs
    assert to_multiset(join.pairs()) == to_multiset(expected_pairs)
    assert to_multiset(join.groups()) == to_multiset(expected_groups)


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(0)
    base_words, rows = random_words(rng, 150), []
    for doc_id in range(400):
        words = list(base_words)
        for _ in range(1 if doc_id % 20 else 3):
            words[rng.randrange(len(words))] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words)))
    comparison_counts = []
    original_block_pairs = jaccard.block_pairs

    def spy_block_pairs(df):
        comparison_counts.append(original_block_pairs(df).count())
        return original_block_pairs(df)

    monkeypatch.setattr(jaccard, "block_pairs", spy_block_pairs)
    join = JaccardJoin(documents(spark, rows), block_shingles=10 * MIN_SET_WEIGHT)
    assert to_multiset(join.groups()) == to_multiset(
        brute_force.cluster_near_duplicates(rows, 5, 0.8)[0]
    )
    # An all-pairs comparison of 40 blocks would produce 780 pairs.
    assert sum(comparison_counts) < 200


def test_prefilter_excludes_documents_sharing_only_boilerplate(spark):
    rng = random.Random(0)
    rows = [
        (n, " ".join(["all rights are reserved here", *random_words(rng, 200)]))
        for n in range(50)
    ]
    rows.append((50, rows[0][1] + " more"))
    summary_df = summarize_shingle_sets(
        documents(spark, rows).drop("source"), SimilarityConfig()
    )
    assert to_multiset(summary_df.filter("may_link"), "doc_id") == to_multiset(
        [(0,), (50,)]
    )


def test_deduplicate_keeps_one_document_per_cluster(spark):
    text = " ".join(map(str, range(60)))
    expected_rows = [
        (2, text),
        (7, "other"),
        (8, ""),
        (9, ""),
        (10, None),
        (None, text),
    ]
    rows = [
        *expected_rows,
        expected_rows[0],
        (3, f"{text} more"),
        (4, text),
        (11, "OTHER"),
        (11, "unique"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    deduped_df = deduplicate(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df, "doc_id", "text") == to_multiset(expected_rows)


@pytest.mark.parametrize("width, threshold", [(0, 0.8), (5, 0), (5, 1.1)])
def test_similarity_config_rejects_invalid_values(width, threshold):
    with pytest.raises(ValueError, match="threshold"):
        SimilarityConfig(width, threshold)
