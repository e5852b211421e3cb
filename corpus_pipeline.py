"""Pipeline that turns raw documents into packed training tokens.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains the `documents`, `labels` and
`benchmark` tables. Every stage but the last returns rows of its input with the schema unchanged.
Null text is treated as empty, and empty input produces empty output. See the operators for other
edge cases. Run it with `spark-submit corpus_pipeline.py <tables> <output>`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallystar.llm.decontamination import decontaminate
from tallystar.llm.jaccard import NEAR_DUPLICATES, deduplicate
from tallystar.llm.mixing import mix
from tallystar.llm.queries import (
    DEFAULT_MIX_CONFIG,
    TOXICITY_THRESHOLD,
    fit_toxicity,
    write_and_read_tokens,
    read_table,
)
from tallystar.session import build_session, materialize, temporary_scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a classifier chain on the labelled documents and drop documents classified as toxic."""
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return model.filter(docs, "toxic", TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at a shingle Jaccard similarity of 0.8, keeping the first document per group."""
    return deduplicate(docs, NEAR_DUPLICATES)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their id."""
    return mix(docs, DEFAULT_MIX_CONFIG)


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return each document's position in them."""
    return write_and_read_tokens(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("token_output", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents`, materializing the output of each stage."""
    return _apply_stages(spark, sf_dir, STAGES)


def _apply_stages(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training tokens."
    )
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the token files")
    args = parser.parse_args(argv)
    spark = build_session()
    with temporary_scratch(spark):
        write_and_read_tokens(
            _apply_stages(spark, args.tables, STAGES[:-1]), args.output
        )


if __name__ == "__main__":
    main()
