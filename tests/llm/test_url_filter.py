"""Tests for rule-based URL filtering."""

import random

import pytest

from tallystar.errors import RejectedInputError
from tallystar.llm.queries import URL_RULES
from tallystar.llm.url_filter import apply_url_rules
from tallystar.operators.frames import create_literal_df
from tests.llm.brute_force import get_url_verdict
from tests.llm.corpus import with_clashing_columns
from tests.support import to_multiset

RULES_SCHEMA = "host string, path string, verdict string"
# Synthetic URLs that are never requested.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://EXAMPLE.Org/es/É?x#y",
    "http://É.example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://example.org./es/",
    "http://example.org?/es/",
    "http://example.org/en/1\n2",
    "http://com/fr/a://example.org/es/",
    f"http://{'a.' * 3000}example.com/de/{'x' * 500_000}",
]


def assert_verdicts_match_brute_force(spark, urls, rules, default="allow"):
    pages_df = with_clashing_columns(
        create_literal_df(spark, "url string", zip(urls)).repartition(3)
    )
    verdicts_df = apply_url_rules(
        pages_df, create_literal_df(spark, RULES_SCHEMA, rules), default
    )
    expected = to_multiset(
        (url, *get_url_verdict(url, rules, default), "key") for url in urls
    )
    assert (
        to_multiset(verdicts_df, "url", "host", "path", "rule", "verdict", "key")
        == expected
    )


def test_edge_case_and_duplicate_urls(spark, as_if_large):
    assert_verdicts_match_brute_force(spark, EDGE_CASE_URLS * 2, URL_RULES)


def test_nested_and_tied_rules_apply_across_range_partitions(spark, as_if_large):
    rng = random.Random(0)

    def make_host_and_path(max_labels, path_length):
        host = ".".join(
            rng.choices(["a", "ab", "a-", "🧰", "～"], k=rng.randint(1, max_labels))
        )
        return (
            host,
            f"/{''.join(rng.choices('/a!', k=path_length))}"[
                : rng.randint(0, path_length + 1)
            ],
        )

    rules = [
        (*make_host_and_path(2, 3), rng.choice(["allow", "block"])) for _ in range(70)
    ]
    urls = ["x://" + "".join(make_host_and_path(4, 5)) for _ in range(2000)]
    assert_verdicts_match_brute_force(
        spark, urls + urls[:1] * 1000, rules, default="block"
    )


@pytest.mark.parametrize("urls, rules", [([], URL_RULES), (EDGE_CASE_URLS, [])])
def test_empty_tables(spark, urls, rules):
    assert_verdicts_match_brute_force(spark, urls, rules)


@pytest.mark.parametrize(
    "rule", [(None, "/", "block"), ("org", "/", None), ("org", "/", "deny")]
)
def test_rejects_invalid_rule(spark, rule):
    with pytest.raises(RejectedInputError, match="needs a host and a verdict"):
        apply_url_rules(
            create_literal_df(spark, "url string"),
            create_literal_df(spark, RULES_SCHEMA, [rule]),
        )
