"""Predefined queries that run the operators on a directory of Parquet tables.

Each query takes `(spark, data_dir)`, processes a whole table and returns a compact report, with
texts and spans reduced to digests. The directory contains `documents`, `pages`, `benchmark` and
`labels`. Any files an operator writes go to a new scratch directory.
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm import secret_scan, warc
from tallystar.llm.decontamination import measure_contamination
from tallystar.llm.jaccard import JaccardJoin
from tallystar.llm.mixing import MixConfig, plan_mix
from tallystar.llm.postings import PositionalIndex
from tallystar.llm.quality import evaluate_documents
from tallystar.llm.shingles import SimilarityConfig
from tallystar.llm.substrings import remove_repeated_passages
from tallystar.llm.tasks import materialize_and_cleanup
from tallystar.llm.token_files import read_tokens, write_tokens
from tallystar.llm.toxicity import ToxicityModel
from tallystar.llm.url_filter import apply_url_rules
from tallystar.llm.warc_format import PAGE_ID_FIELD
from tallystar.operators.frames import create_literal_df
from tallystar.session import new_scratch_path

DEFAULT_MIX_CONFIG = MixConfig(weights=(5, 2, 1), share=1.5, max_epochs=2)
# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
TOXICITY_THRESHOLD = 0.5
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
# Placeholder, since the `pages` table has no fetch timestamp.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under the default mix."""
    return plan_mix(read_table(spark, data_dir, "documents"), DEFAULT_MIX_CONFIG).drop(
        "text_hash"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read back each page's record metadata."""
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, UNKNOWN_CAPTURE_TIME
    )
    captures = warc.assemble_captures(
        warc.read_records(spark, archive_dir, with_payloads=False)
    )

    def get_page_id(metadata_col: str) -> Column:
        return warc.get_field_value(F.col(metadata_col), PAGE_ID_FIELD).cast("long")

    def get_payload_field(field: str) -> Column:
        return F.coalesce(f"original.response.{field}", f"response.{field}")

    return warc.resolve_revisits(captures.drop("requests", "others")).select(
        get_page_id("metadata").alias("page_id"),
        get_payload_field("payload_bytes").alias("payload_bytes"),
        get_payload_field("payload_sha1").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        get_page_id("original.metadata").alias("refers_to"),
        "response.target_uri",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule applied to each page's URL. Pages that match no rule are allowed."""
    rules = create_literal_df(
        spark, "host string, path string, verdict string", URL_RULES
    )
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    docs = read_table(spark, data_dir, "documents")
    index = PositionalIndex.build(docs, new_scratch_path(spark, "index"))
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return measure_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents")
    similarity = SimilarityConfig(4, 0.85)
    return materialize_and_cleanup(
        spark, lambda: JaccardJoin(docs, similarity).groups()
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using its source as the host."""
    return evaluate_documents(read_table(spark, data_dir, "documents")).drop(
        "failed_rules"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a classifier chain fitted to the labels."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.select(
        "doc_id", model.probabilities(F.col("text")).alias("scores")
    ).select(
        "doc_id",
        (F.col("scores.toxic") > TOXICITY_THRESHOLD).alias("toxic"),
        F.col("scores.toxic").alias("toxic_score"),
        F.col("scores.junk").alias("junk_score"),
    )


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files, then read back each one's offset, length and checksum."""
    return write_and_read_tokens(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document and summarize the remaining text."""
    deduped = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), width=13
    )
    return deduped.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and spans of suspected credentials in each document."""
    ledger = secret_scan.SecretLedger(spark, new_scratch_path(spark, "ledger"))
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return ledger.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a classifier chain to the labels that predicts `junk` first, then `toxic`."""
    categories = labels.selectExpr("doc_id", "1 - quality AS junk", "toxic")
    return ToxicityModel.fit(docs, categories, ["junk", "toxic"])


def write_and_read_tokens(docs: DataFrame, location: str | None = None) -> DataFrame:
    """Write token files with the default tokenizer in `$TOKENIZER_DIR`, and read them back."""
    spark = docs.sparkSession
    location = location or new_scratch_path(spark, "tokens")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_tokens(docs, location, tokenizer_path, END_OF_DOCUMENT)
    tokens = read_tokens(spark, location, as_bytes=True)
    return tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
