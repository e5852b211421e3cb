"""Tests for mixing sources to target weights."""

from collections import Counter
from dataclasses import replace

import pytest

from tallystar.llm.mixing import MixConfig, mix, plan_mix
from tallystar.llm.queries import DEFAULT_MIX_CONFIG
from tests.llm import brute_force
from tests.llm.corpus import documents, make_edge_case_rows, with_clashing_columns
from tests.support import to_multiset


def assert_plan_matches_targets(plan, rows):
    targets = brute_force.compute_source_targets(
        rows,
        DEFAULT_MIX_CONFIG.weights,
        DEFAULT_MIX_CONFIG.share,
        DEFAULT_MIX_CONFIG.max_epochs,
    )
    expected_sizes = to_multiset(
        (doc_id, len(brute_force.words(text))) for doc_id, text, _ in rows
    )
    assert to_multiset((row.doc_id, row.size) for row in plan) == expected_sizes
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        assert all(row.taken == row.copies * row.size for row in source_rows)
        assert all(
            abs(row.copies - target / row.source_size) < 1
            for row in source_rows
            if row.size
        )


def test_each_source_is_within_one_document_of_target(spark, as_if_large):
    rows = [
        *make_edge_case_rows(),
        (None, "no id", "a"),
        *[(7000, "a repeated row", "B")] * 3,
    ]
    rows += [(7001, None, "without words")]
    plan = plan_mix(
        with_clashing_columns(documents(spark, rows)), DEFAULT_MIX_CONFIG
    ).collect()
    assert_plan_matches_targets(plan, rows)


def test_mix_matches_plan_regardless_of_partitioning(spark):
    rows = [(n % 90 or None, "word " * (n % 9), "ab"[n % 2]) for n in range(120)]
    config = MixConfig({"a": 3, "b": 1}, share=1.1, max_epochs=3)
    planned_copies = Counter()
    for row in plan_mix(documents(spark, rows[::-1], partitions=7), config).collect():
        planned_copies[(row.doc_id,)] += row.copies
    docs_df = with_clashing_columns(documents(spark, rows))
    mixed_df = mix(docs_df, config)
    assert mixed_df.columns == docs_df.columns
    assert to_multiset(mixed_df, "doc_id") == +planned_copies


def test_seed_breaks_ties_and_unlisted_sources_are_excluded(spark):
    docs_df = documents(
        spark, [(n, "tied", None if n < 100 else "unnamed") for n in range(200)]
    )
    config = MixConfig({None: 1}, share=0.25)
    first_sample, second_sample = (
        to_multiset(
            plan_mix(docs_df, replace(config, seed=seed)).filter("copies > 0"), "doc_id"
        )
        for seed in (1, 2)
    )
    assert (
        first_sample != second_sample
        and first_sample.total() == second_sample.total() == 50
    )
    assert max(first_sample | second_sample) < (100,)


def test_empty_input_returns_empty_mix(spark):
    assert mix(documents(spark, []), DEFAULT_MIX_CONFIG).isEmpty()


@pytest.mark.parametrize("weights", [(), (1, -1), {"a": -2}])
def test_mix_config_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        MixConfig(weights)
