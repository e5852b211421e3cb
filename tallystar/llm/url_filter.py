"""Match URLs against allow and block rules with a sort-merge range join.

Reversing its host labels turns a rule into a key such as `org.example#/es/`, which is a prefix of
the keys of all matching URLs. In sorted order these form one interval right after the rule, and
intervals are either nested or disjoint. A single stack-based sweep therefore finds the longest
prefix match for each key. Neither the URLs nor the rules have to fit in memory.
"""

from __future__ import annotations

from collections import defaultdict
from functools import partial

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystar.errors import RejectedInputError
from tallystar.llm.tasks import Batches, map_batches
from tallystar.llm.words import lower_ascii
from tallystar.operators.lookup import Dimension, lookup
from tallystar.session import checkpoint, materialize

VERDICTS = ("allow", "block")

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_MATCH_COLUMNS = ["host", "path", "rule_host", "rule_path", "verdict"]


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add `host`, `path`, the best-matching `rule` and its `verdict` based on each row's `url`.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest rule takes precedence, with ties broken by longer host and then "block". If none
    matches, `rule` is null and the verdict is `default`. A null URL, or one without `://`, has an
    empty host and path. Duplicate rows are preserved, and existing output columns are overwritten.

    Args:
        rules: `host`, `path` and `verdict`. A null path is treated as empty and matches any path.

    Raises:
        RejectedInputError: If a rule has no host, or a verdict other than "allow" or "block".
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.drop("host", "path", "rule", "verdict").select(
        host.alias("host"), path.alias("path"), F.struct("*").alias("row")
    )
    events = _build_sorted_events(
        parsed.select("host", "path").distinct(), _normalize_rules(rules)
    )
    # Small enough to broadcast: at most one rule per character of each partition's first key.
    active_rules = pages.sparkSession.sparkContext.broadcast(
        _get_active_rules_by_partition(events)
    )
    schema = ", ".join(f"{name} string" for name in _MATCH_COLUMNS)
    matches = map_batches(events, partial(_sweep, active_rules), schema)

    rule = F.concat("rule_host", "rule_path")
    precedence = F.struct(
        F.length(rule), F.length("rule_host"), rule.alias("rule"), "verdict"
    )
    best_matches = matches.groupBy("host", "path").agg(
        F.max(precedence).alias("winner")
    )
    verdicts = materialize(
        best_matches.select("host", "path", "winner.rule", "winner.verdict")
    )
    return lookup(parsed, Dimension(verdicts, ["host", "path"]), how="left").select(
        "row.*",
        "host",
        "path",
        "rule",
        F.coalesce("verdict", F.lit(default)).alias("verdict"),
    )


def url_parts(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path, excluding the query and fragment."""
    url = F.coalesce(url, F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return lower_ascii(host), path


def _normalize_rules(rules: DataFrame) -> DataFrame:
    is_valid = (F.col("host") != "") & F.col("verdict").isin(*VERDICTS)
    if invalid := rules.filter(~F.coalesce(is_valid, F.lit(False))).first():
        raise RejectedInputError(
            f"A rule needs a host and a verdict of allow or block: {invalid}"
        )
    host = lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    grouped = rules.groupBy(host.alias("host"), path.alias("path"))
    return materialize(grouped.agg(F.max("verdict").alias("verdict")))


def _build_sorted_events(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Union the rules with a probe per parent domain of each URL, then range-partition and sort.

    A probe has a null verdict, so it sorts after a rule with the same key.
    """
    labels = F.reverse(F.split("host", r"\."))
    depths = rules.agg(F.collect_set(F.size(labels))).first()[0]

    def build_key(host_labels: Column) -> Column:
        # "#" is a safe delimiter because it cannot appear in a URL's host or path.
        return F.concat(F.array_join(host_labels, "."), F.lit("#"), "path").alias("key")

    probes = (
        urls.withColumn("depth", F.explode(F.lit(depths).cast("array<int>")))
        .filter(F.col("depth") <= F.size(labels))
        .select(build_key(F.slice(labels, 1, F.col("depth"))), "host", "path")
    )
    events = rules.select(build_key(labels), "*").unionByName(
        probes, allowMissingColumns=True
    )
    sort_cols = "key", F.asc_nulls_last("verdict"), "host"
    sorted_events = events.repartitionByRange(*sort_cols).sortWithinPartitions(
        *sort_cols
    )
    return checkpoint(sorted_events.withColumn("range", F.spark_partition_id()))


def _get_active_rules_by_partition(events: DataFrame) -> dict[int, list[tuple]]:
    """Return the rules whose intervals contain each partition's first key, outermost first."""
    min_keys = events.groupBy("range").agg(F.min("key").alias("first"))
    rules = events.filter("verdict IS NOT NULL").drop("range")
    lengths = F.lit(rules.agg(F.collect_set(F.length("key"))).first()[0]).cast(
        "array<int>"
    )
    prefixes = F.array_distinct(
        F.transform(lengths, lambda length: F.left("first", length))
    )
    active_rules = min_keys.select("range", F.explode(prefixes).alias("key")).join(
        rules, "key"
    )
    stacks = defaultdict(list)
    for partition_id, *rule in sorted(
        active_rules.select("range", *rules.columns).collect()
    ):
        stacks[partition_id].append(tuple(rule))
    return dict(stacks)


def _sweep(active_rules: Broadcast, batches: Batches) -> Batches:
    """Match each probe to the rule with the longest matching key prefix."""
    stack, current_id = [], None
    for batch in batches:
        matches = []
        for key, host, path, verdict, partition_id in zip(
            *batch.to_pydict().values(), strict=True
        ):
            if partition_id != current_id:
                stack = list(active_rules.value.get(partition_id, ()))
                current_id = partition_id
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if verdict is not None:
                stack.append((key, host, path, verdict))
            elif stack:
                matches.append((host, path, *stack[-1][1:]))
        if matches:
            yield pa.record_batch(list(zip(*matches, strict=True)), _MATCH_COLUMNS)
