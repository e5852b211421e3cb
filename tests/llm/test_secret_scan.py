"""Tests for secret scanning and the scan ledger. All credentials in this file are fake."""

from dataclasses import replace

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallystar.llm.secret_scan import BASE_RULES, LEDGER, SecretLedger, SecretRule
from tallystar.operators.frames import create_literal_df
from tests.llm.brute_force import find_base_secrets, sha256
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import to_multiset

AWS_ACCESS_KEY = "AKIA" + "EXAMPLE0" * 2
TEXT_FRAGMENTS = [
    "token",
    "API_key",
    "ſecret",
    "=",
    ": '",
    " ",
    "abcde",
    "0" * 12,
    "AKIA",
    "Z" * 8,
    "🧰",
]


@pytest.fixture
def ledger(spark, tmp_path):
    return SecretLedger(spark, str(tmp_path / "ledger"))


def findings(report_df, *key_cols):
    return to_multiset(
        (*(row[c] for c in key_cols), *map(tuple, row.findings))
        for row in report_df.collect()
    )


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join))
def test_base_rules_match_reference_patterns(text):
    actual = [(rule.kind, *span) for rule in BASE_RULES for span in rule.spans(text)]
    assert sorted(actual) == sorted(find_base_secrets(text))


def test_scan_reports_findings_for_every_row(spark, ledger, as_if_large):
    secret_texts = [
        f"🧰é Password = '{'ab12' * 6}' {AWS_ACCESS_KEY}",
        "token=token: abcdefg",
        "words " * 50_000 + f"secret:{AWS_ACCESS_KEY}",
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS + secret_texts + secret_texts[:1] * 30),
        *[(None, secret_texts[0])] * 2,
    ]
    report_df = ledger.scan(with_clashing_columns(documents(spark, rows)))
    expected = to_multiset(
        (doc_id, sha256(text or ""), *find_base_secrets(text)) for doc_id, text in rows
    )
    assert findings(report_df, "doc_id", "blob") == expected
    assert ledger.store.read(LEDGER).count() == len({text or "" for _, text in rows})


def test_scans_only_new_content_rule_pairs(spark, ledger):
    def run_scan(history, rules):
        previous_snapshot = ledger.store.snapshot()
        versions_df = create_literal_df(
            spark, "path string, commit int, text string", history
        )
        report = findings(
            ledger.scan(versions_df, ["path", "commit"], rules), "path", "commit"
        )
        new_rows = (
            ledger.store.snapshot().read_unshared(LEDGER, previous_snapshot).collect()
        )
        return report, {
            (row.blob.hex(), rule) for row in new_rows for rule in row.rules
        }

    access_rule = BASE_RULES[1]
    pin_rule = SecretRule("pin", "pin [0-9]{4}")
    history = [
        ("a", 1, AWS_ACCESS_KEY),
        ("a", 2, "pin 123"),
        ("copy", 2, AWS_ACCESS_KEY),
    ]
    first_report, scanned_pairs = run_scan(history, [access_rule, pin_rule])
    assert len(scanned_pairs) == 4
    assert run_scan(history, [access_rule, pin_rule]) == (first_report, set())

    relaxed_rule = replace(pin_rule, pattern="pin [0-9]{3}")
    report, scanned_pairs = run_scan(
        [*history[1:], ("b", 3, "new")], [access_rule, relaxed_rule]
    )
    expected_pairs = [
        (AWS_ACCESS_KEY, relaxed_rule),
        ("pin 123", relaxed_rule),
        ("new", relaxed_rule),
        ("new", access_rule),
    ]
    assert scanned_pairs == {
        (sha256(text), rule.version) for text, rule in expected_pairs
    }
    assert report == to_multiset(
        [("a", 2, ("pin", 0, 7)), ("copy", 2, ("access", 0, 20)), ("b", 3)]
    )
    assert run_scan(history[:1], [relaxed_rule]) == (to_multiset([("a", 1)]), set())


def test_known_token_format_adds_a_finding(spark, ledger):
    report_df = ledger.scan(documents(spark, [(1, "token: ghp_" + "x" * 36)]))
    assert findings(report_df) == to_multiset([[("assign", 0, 47), ("github", 7, 47)]])


def test_empty_input_leaves_ledger_empty(spark, ledger):
    assert ledger.scan(documents(spark, [])).isEmpty()
    assert ledger.store.snapshot().version == 0
