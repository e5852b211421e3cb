"""Document-level and host-level quality filtering, using only DataFrame operations.

If most of a host's documents fail, the host is blocked and its other documents are rejected too.
Its failure rate is first shrunk toward the global rate, using a beta prior fitted to all hosts, so
that a few bad documents do not block a small host.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from types import MappingProxyType
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.llm.words import Splitter
from tallystar.operators.lookup import Dimension, lookup
from tallystar.session import materialize

# SQL predicates on the fields of `compute_text_metrics`. A document fails if any is true.
BASE_RULES = MappingProxyType(
    {
        "too_short": "n_words < 10",
        "repetitive": "100 * n_repeat_words > 20 * n_words",
    }
)
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 5
# Minimum and maximum weight of the prior, as a pseudo-count of documents.
PRIOR_WEIGHTS = (2.0, 1000.0)


class BetaPrior(NamedTuple):
    """Beta prior on a host's failure rate, expressed as pseudo-counts."""

    failures: float
    passes: float


def evaluate_documents(
    docs: DataFrame,
    host: Column | str = "source",
    rules: Mapping[str, str] = BASE_RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Evaluate each document against the quality rules and check whether its host is blocked.

    Every row is evaluated and counts toward its host, including duplicates and rows with a null id.
    Null text is treated as empty. Documents with a null host are evaluated by the rules alone.
    Other columns are ignored.

    Returns:
        One row per input row: `doc_id`, the fields of `compute_text_metrics`, `base_failed`,
        `kept`, `failed_rules`, `host` and its `shrunk_rate`.
    """
    host = F.col(host) if isinstance(host, str) else host
    metrics = F.inline(F.array(compute_text_metrics(F.col("text"))))
    doc_metrics = materialize(
        docs.select("doc_id", host.cast("string").alias("host"), metrics)
    )
    rule_checks = (F.when(F.expr(condition), name) for name, condition in rules.items())
    failed_rules = F.array_compact(F.array(*rule_checks))
    rule_results = doc_metrics.withColumns(
        {"failed_rules": failed_rules, "base_failed": F.size(failed_rules) > 0}
    )
    hosts = evaluate_hosts(rule_results, max_failure_rate).select(
        "host", "shrunk_rate", "blocked"
    )
    should_keep = ~F.col("base_failed") & ~F.coalesce("blocked", F.lit(False))
    return lookup(rule_results, Dimension(hosts, ["host"]), how="left").select(
        *doc_metrics.drop("host").columns,
        "base_failed",
        should_keep.alias("kept"),
        "failed_rules",
        "host",
        "shrunk_rate",
    )


def evaluate_hosts(rule_results: DataFrame, max_failure_rate: float = 0.5) -> DataFrame:
    """Aggregate `base_failed` by `host` into `documents`, `failures`, `shrunk_rate` and `blocked`.

    A host is blocked only if both its shrunk and observed rates exceed `max_failure_rate`, so the
    prior can prevent a block but failures on other hosts cannot cause one on their own.
    """
    counts = F.count("*").alias("documents"), F.count_if("base_failed").alias(
        "failures"
    )
    hosts = materialize(
        rule_results.filter("host IS NOT NULL").groupBy("host").agg(*counts)
    )
    prior = fit_prior(hosts)
    documents = F.col("documents")
    failures = F.col("failures")
    shrunk_rate = (failures + prior.failures) / (documents + sum(prior))
    is_blocked = F.least(shrunk_rate, failures / documents) > max_failure_rate
    return hosts.withColumns({"shrunk_rate": shrunk_rate, "blocked": is_blocked})


def fit_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model to the hosts by the method of moments.

    The more overdispersed their failure rates are, the weaker the prior.
    """
    n_hosts, n_docs, n_failures, sum_sq_sizes, weighted_sq_rates = hosts.selectExpr(
        "count(*)",
        "sum(documents)",
        "sum(failures)",
        "sum(pow(documents, 2))",
        "sum(pow(failures, 2) / documents)",
    ).first()
    min_weight, max_weight = PRIOR_WEIGHTS
    mean = n_failures / n_docs if n_hosts else 0.0
    weight = min_weight
    if 1 < n_hosts < n_docs and 0 < mean < 1:
        overdispersion = (weighted_sq_rates - n_failures * mean) / (
            mean * (1 - mean)
        ) - (n_hosts - 1)
        correlation = overdispersion / (n_docs - sum_sq_sizes / n_docs - (n_hosts - 1))
        weight = (
            min(max(1 / correlation - 1, min_weight), max_weight)
            if overdispersion > 0
            else max_weight
        )
    return BetaPrior(mean * weight, (1 - mean) * weight)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of quality metrics for the full text, splitting words on ASCII whitespace.

    Its fields are `n_words`, `word_chars` (code points in words), `n_symbols`, `n_dup_lines`
    (non-blank lines that duplicate an earlier line) and `n_repeat_words` (words covered by a
    repeated n-gram of length `REPEAT_WINDOW`).
    """
    text, splitter = F.coalesce(text, F.lit("")), Splitter()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(splitter.pattern))

    def build_metrics(words: Column) -> Column:
        fields = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
            "n_dup_lines": _evaluate_once(lines, _count_duplicates),
            "n_repeat_words": _evaluate_once(
                _window_hashes(words), _count_words_in_repeated_windows
            ),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    return _evaluate_once(splitter.column(text), build_metrics)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and apply `func`. Inlined in a lambda, it would run for every element."""
    return F.transform(F.array(value), func)[0]


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _window_hashes(words: Column) -> Column:
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    )
    offsets = range(1, REPEAT_WINDOW)
    return F.transform(
        first_words, lambda word, i: F.xxhash64(word, *(words[i + n] for n in offsets))
    )


def _count_words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by repeated windows, sorting by hash to make duplicates adjacent."""

    def find_repeated_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_hash, next_hash = (
                F.get(sorted_entries, i + offset)["window"] for offset in (-1, 1)
            )
            return (entry["window"] == prev_hash) | (entry["window"] == next_hash)

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_new_words), F.lit(0), lambda total, n: total + n
        )

    entries = F.transform(
        windows, lambda w, i: F.struct(w.alias("window"), i.alias("start"))
    )
    count = _evaluate_once(
        _evaluate_once(F.sort_array(entries), find_repeated_starts), count_covered_words
    )
    return F.when(_count_duplicates(windows) > 0, count).otherwise(0)
