"""Tests for document quality metrics and host-level filtering."""

import numpy as np
import pytest

from tallystar.llm.quality import PRIOR_WEIGHTS, fit_prior, evaluate_documents
from tallystar.operators.frames import create_literal_df
from tests.llm import brute_force
from tests.llm.corpus import documents, make_edge_case_rows, with_clashing_columns
from tests.support import to_multiset

VALID_TEXT = "one two three four five six seven eight nine ten"
COUNTS_SCHEMA = "documents long, failures long"


def test_quality_metrics_match_brute_force(spark, as_if_large):
    boundary_text = " ".join(["a b c d e", *map(str, range(40)), "a b c d e"])
    rows = [
        *make_edge_case_rows(),
        (None, "<&|$%*#>", None),
        *[(7000, boundary_text, "a")] * 2,
    ]
    rows.append((7001, boundary_text.replace(" 7 ", " "), "a"))
    quality_df = evaluate_documents(with_clashing_columns(documents(spark, rows)))
    expected = to_multiset(
        (doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text, _ in rows
    )
    assert to_multiset(quality_df, *quality_df.columns[:7]) == expected


def test_drops_valid_documents_only_for_hosts_with_enough_failures(spark):
    host_counts = {"spam": (90, 10), "unlucky": (2, 1), None: (30, 1)}
    host_counts |= {f"decent {n}": (n % 4, 40) for n in range(60)}
    records = [
        (text, host)
        for host, (n_failed, n_valid) in host_counts.items()
        for text in ["x"] * n_failed + [VALID_TEXT] * n_valid
    ]
    quality_df = evaluate_documents(
        documents(spark, [(n, *record) for n, record in enumerate(records)])
    )
    rows = quality_df.collect()
    assert {row.host for row in rows if not row.kept and not row.base_failed} == {
        "spam"
    }
    assert not any(row.kept for row in rows if row.failed_rules == ["too_short"])
    assert 0.1 < next(row.shrunk_rate for row in rows if row.host == "unlucky") < 0.5


def test_fit_prior_recovers_beta_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 5000)
    failures = rng.binomial(sizes, rng.beta(2, 18, len(sizes)))
    prior = fit_prior(
        create_literal_df(spark, COUNTS_SCHEMA, zip(sizes, failures, strict=True))
    )
    assert prior == pytest.approx((2, 18), rel=0.1)


def test_identical_failure_rates_yield_max_prior_weight(spark):
    prior = fit_prior(create_literal_df(spark, COUNTS_SCHEMA, [(100, 10)] * 5))
    assert sum(prior) == pytest.approx(max(PRIOR_WEIGHTS))


def test_custom_rules_replace_defaults(spark):
    docs_df = documents(spark, [(1, "# # #"), (2, "short")])
    quality_df = evaluate_documents(docs_df, rules={"symbols": "n_symbols >= n_words"})
    assert to_multiset(quality_df, "doc_id", "kept") == to_multiset(
        [(1, False), (2, True)]
    )


def test_empty_input_returns_empty_result(spark):
    assert evaluate_documents(documents(spark, [])).isEmpty()
