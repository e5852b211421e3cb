"""Tests for substring deduplication."""

import numpy as np
import pytest

from tallystar.llm import substrings
from tallystar.llm.substrings import (
    assign_partitions,
    estimate_counts,
    remove_repeated_passages,
)
from tests.llm.brute_force import remove_repeated_spans
from tests.llm.corpus import documents, make_edge_case_rows, with_clashing_columns
from tests.support import to_multiset


@pytest.mark.parametrize(
    "width, partition_bytes", [(13, substrings.PARTITION_BYTES), (2, 5000)]
)
def test_removed_spans_match_brute_force(spark, monkeypatch, width, partition_bytes):
    monkeypatch.setattr(substrings, "PARTITION_BYTES", partition_bytes)
    rows = make_edge_case_rows()
    deduped_rows = remove_repeated_passages(
        with_clashing_columns(documents(spark, rows)), width
    ).collect()
    removed = [
        frozenset(n for span in row.removed for n in range(*span))
        for row in deduped_rows
    ]
    actual = to_multiset(
        (r.doc_id, r.n_words, positions, r.text)
        for r, positions in zip(deduped_rows, removed, strict=True)
    )
    assert actual == to_multiset(remove_repeated_spans(rows, width))
    assert [row.n_removed for row in deduped_rows] == list(map(len, removed))


def test_same_id_rows_are_not_deduplicated_and_null_ids_sort_last(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (None, "a b c d"),
        (None, "x y z"),
        (9, "x y z"),
    ]
    deduped_df = remove_repeated_passages(documents(spark, rows), width=3)
    expected = [*rows[:2], (None, "d"), (None, ""), rows[4]]
    assert to_multiset(deduped_df, "doc_id", "text") == to_multiset(expected)


def test_all_three_passes_share_one_document_shuffle(spark, data_root, capsys):
    deduped_df = remove_repeated_passages(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    )
    deduped_df.collect()
    deduped_df.explain()
    final_plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (final_plan.count("FileScan"), final_plan.count("ReusedExchange")) == (1, 2)


def test_empty_input_returns_empty_result(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()


def test_sketch_never_underestimates_and_has_low_false_positive_rate():
    rng = np.random.default_rng(0)
    probes = rng.integers(2**32, size=100_000, dtype=np.uint32)
    probes = np.concatenate([probes, probes[:5000], np.repeat(probes[0], 70_000)])
    _, inverse, counts = np.unique(probes, return_inverse=True, return_counts=True)
    estimates = estimate_counts(probes)
    true_counts = counts[inverse]
    assert (estimates >= true_counts).all()
    assert (estimates[true_counts == 1] > 1).mean() < 0.03


def test_partition_assignment_is_balanced_and_deterministic_with_duplicate_rows(spark):
    rows = [
        *[(None, "no id")] * 400,
        *[(7, "repeated")] * 400,
        *((n, "") for n in range(400)),
    ]
    partitioned_df = assign_partitions(documents(spark, rows), parts=12)
    assert to_multiset(partitioned_df, "doc_id", "text") == to_multiset(rows)
    sizes = to_multiset(partitioned_df, "part")
    assert max(sizes.values()) < 150 and sizes == to_multiset(
        partitioned_df.coalesce(1), "part"
    )
