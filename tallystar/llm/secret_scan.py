"""Scan every version of every file for credentials, deduplicating by content.

Blobs are identified by their SHA-256 and rules by a hash of their definition. A ledger records the
scanned (blob, rule) pairs and their findings. Scans are incremental: new blobs are scanned in full,
and known blobs only with new or changed rules. The ledger never stores the secrets themselves.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import cached_property, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.documents import prefilter_by_key
from tallystar.llm.tasks import map_chunks
from tallystar.operators.lookup import Dimension, lookup
from tallystar.schemas import Table
from tallystar.session import materialize
from tallystar.sources.store import Store

LEDGER = Table(
    "secrets",
    "ledger",
    {
        "blob": "binary",
        "rules": "array<string>",
        "findings": "array<struct<rule: string, start: bigint, end: bigint>>",
    },
)
_FINDINGS_TYPE = pa.list_(
    pa.struct({"rule": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretRule:
    """A regex detection rule that finds leftmost non-overlapping matches in ASCII mode.

    A match is reported only if its capture `group` has at least `min_length` characters.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @cached_property
    def version(self) -> str:
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return the start and exclusive end of each full match, in code points."""
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            m.span() for m in matches if len(m[self.group] or "") >= self.min_length
        ]


# Assignments to secret-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
# Credentials whose documented formats have a fixed prefix.
FORMAT_RULES = (
    SecretRule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
)


class SecretLedger:
    """Scan history stored at one location. Each run commits its results atomically."""

    def __init__(self, spark: SparkSession, location: str):
        self.store = Store(spark, location)

    def scan(
        self,
        versions: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    ) -> DataFrame:
        """Run an incremental scan and return the findings of `rules` for every row.

        Null text is treated as empty. Keys may be null or duplicated; each row is reported
        separately. Other columns are ignored.

        Args:
            versions: `text` and the `keys` that identify its source, such as path and commit.

        Returns:
            The keys, `blob` (the text's SHA-256 in hex) and `findings`: the `kind`, `start` and
            `end` of each match, sorted by start and then by rule order.
        """
        blob = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("blob")
        hashed = versions.select(F.struct(*keys).alias("place"), blob, "text")
        # Read each blob from just one source, so its duplicates are not shuffled together.
        hashed = hashed.withColumn("supplier", F.xxhash64("place"))
        blob_refs = materialize(hashed.drop("text"))
        pending = materialize(self._unseen(blob_refs, rules))
        if not pending.isEmpty():
            if self.store.snapshot().folders_of(LEDGER):
                hashed = prefilter_by_key(hashed, pending, "supplier")
            to_scan = hashed.join(pending, ["blob", "supplier"]).select(
                "blob", "rules", "text"
            )
            scanned = map_chunks(to_scan, partial(_scan_chunk, rules), LEDGER.ddl)
            with self.store.transaction() as txn:
                txn.append(LEDGER, scanned.dropDuplicates(["blob"]))

        findings_dim = Dimension(materialize(self._findings(rules)), ["blob"])
        return lookup(blob_refs, findings_dim, how="left").select(
            "place.*",
            F.lower(F.hex("blob")).alias("blob"),
            F.coalesce("findings", F.array()).alias("findings"),
        )

    def _unseen(self, blob_refs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return the blobs that need scanning, with the rule versions not yet applied to each."""
        entries = self.store.read(LEDGER)
        seen = entries.groupBy("blob").agg(
            F.flatten(F.collect_list("rules")).alias("seen")
        )
        blobs = blob_refs.groupBy("blob").agg(F.min("supplier").alias("supplier"))
        requested = F.lit([rule.version for rule in rules]).cast("array<string>")
        missing = F.array_except(requested, F.coalesce("seen", F.array())).alias(
            "rules"
        )
        blob_rules = blobs.join(seen, "blob", "left").select(
            "blob", "supplier", missing
        )
        return blob_rules.filter("size(rules) > 0")

    def _findings(self, rules: Sequence[SecretRule]) -> DataFrame:
        versions = F.lit([rule.version for rule in rules]).cast("array<string>")
        kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")
        current = (
            self.store.read(LEDGER)
            .select("blob", F.inline("findings"))
            .withColumn(
                "rank", F.array_position(versions, F.col("rule")).cast("int") - 1
            )
            .filter("rank >= 0")
        )
        findings = F.transform(
            F.sort_array(F.collect_list(F.struct("start", "rank", "end"))),
            lambda f: F.struct(
                kinds[f["rank"]].alias("kind"),
                f["start"].alias("start"),
                f["end"].alias("end"),
            ),
        )
        return current.groupBy("blob").agg(findings.alias("findings"))


def _scan_chunk(rules: Sequence[SecretRule], chunk: pa.RecordBatch) -> pa.RecordBatch:
    by_version = {rule.version: rule for rule in rules}
    findings = [
        [
            (version, *span)
            for version in pending
            for span in by_version[version].spans(text or "")
        ]
        for pending, text in zip(
            chunk["rules"].to_pylist(), chunk["text"].to_pylist(), strict=True
        )
    ]
    return chunk.select(["blob", "rules"]).append_column(
        "findings", pa.array(findings, _FINDINGS_TYPE)
    )
