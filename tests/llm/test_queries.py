"""Tests for the built-in queries and the pipeline on sample, edge-case, all-null and empty tables."""

import os
import zlib
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallystar.llm import queries
from tallystar.session import materialize
from tests.llm import brute_force
from tests.llm.corpus import make_edge_case_rows, tokenizer_path, with_clashing_columns
from tests.llm.test_mixing import assert_plan_matches_targets
from tests.llm.test_url_filter import EDGE_CASE_URLS
from tests.llm.test_warc import digest
from tests.support import to_multiset

TABLE_SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()},
    "pages": {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
}


def read_table_rows(data_dir, table):
    arrow_table = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(TABLE_SCHEMAS[table])
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def write_tables(output_dir, **rows):
    for table, columns in TABLE_SCHEMAS.items():
        records = [dict(zip(columns, row, strict=True)) for row in rows.get(table, [])]
        arrow_table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(arrow_table, output_dir / f"{table}.parquet")
    return str(output_dir)


def check_source_mix(spark, data_dir):
    plan = queries.source_mix(spark, data_dir).collect()
    assert_plan_matches_targets(plan, read_table_rows(data_dir, "documents"))


def check_archived_pages(spark, data_dir):
    payloads = {
        page_id: (html or "").encode()
        for page_id, _, html in read_table_rows(data_dir, "pages")
    }
    max_id_by_payload = {payloads[page_id]: page_id for page_id in sorted(payloads)}
    expected = to_multiset(
        (
            page_id,
            len(p),
            digest(p),
            *(
                ("response", None)
                if page_id == max_id_by_payload[p]
                else ("revisit", max_id_by_payload[p])
            ),
        )
        for page_id, p in payloads.items()
    )
    assert (
        to_multiset(queries.archived_pages(spark, data_dir).drop("target_uri"))
        == expected
    )


def check_url_verdicts(spark, data_dir):
    pages = read_table_rows(data_dir, "pages")
    expected = to_multiset(
        (page_id, *brute_force.get_url_verdict(url, queries.URL_RULES))
        for page_id, url, _ in pages
    )
    assert to_multiset(queries.url_verdicts(spark, data_dir)) == expected


def check_benchmark_overlap(spark, data_dir):
    report = brute_force.find_contamination(
        read_table_rows(data_dir, "documents"), read_table_rows(data_dir, "benchmark")
    )
    expected = to_multiset(
        (
            *counts,
            len(item_ids),
            brute_force.sha256(",".join(sorted(map(str, item_ids)))),
            is_contaminated,
        )
        for *counts, item_ids, is_contaminated in report
    )
    assert to_multiset(queries.benchmark_overlap(spark, data_dir)) == expected


def check_similar_documents(spark, data_dir):
    groups, _ = brute_force.cluster_near_duplicates(
        read_table_rows(data_dir, "documents"), 4, 0.85
    )
    assert to_multiset(queries.similar_documents(spark, data_dir)) == to_multiset(
        groups
    )


def check_document_quality(spark, data_dir):
    rows = read_table_rows(data_dir, "documents")
    quality_df = queries.document_quality(spark, data_dir)
    expected = to_multiset(
        (doc_id, *brute_force.compute_quality_metrics(text)) for doc_id, text, _ in rows
    )
    assert to_multiset(quality_df, *quality_df.columns[:7]) == expected


def check_toxicity_scores(spark, data_dir):
    predictions = dict(
        queries.toxicity_scores(spark, data_dir).select("doc_id", "toxic").collect()
    )
    labels = [
        (doc_id, toxic)
        for doc_id, _, toxic in read_table_rows(data_dir, "labels")
        if toxic is not None
    ]
    assert predictions.keys() == {
        doc_id for doc_id, *_ in read_table_rows(data_dir, "documents")
    }
    assert sum(predictions[doc_id] == toxic for doc_id, toxic in labels) >= 0.95 * len(
        labels
    )


def check_packed_tokens(spark, data_dir):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    offset = 0
    expected = []
    for doc_id, text, _ in sorted(read_table_rows(data_dir, "documents")):
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        checksum = zlib.crc32(
            b"".join(token_id.to_bytes(4, "little") for token_id in token_ids)
        )
        expected.append((doc_id, offset, len(token_ids), checksum))
        offset += len(token_ids)
    assert to_multiset(queries.packed_tokens(spark, data_dir)) == to_multiset(expected)


def check_repeated_passages(spark, data_dir):
    deduped_rows = brute_force.remove_repeated_spans(
        read_table_rows(data_dir, "documents"), 13
    )
    expected = to_multiset(
        (doc_id, n_words, len(removed), brute_force.sha256(text))
        for doc_id, n_words, removed, text in deduped_rows
    )
    assert to_multiset(queries.repeated_passages(spark, data_dir)) == expected


def check_leaked_secrets(spark, data_dir):
    expected = []
    for doc_id, text, _ in read_table_rows(data_dir, "documents"):
        spans = brute_force.find_base_secrets(text)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append((doc_id, *counts, brute_force.sha256(serialized_spans)))
    assert to_multiset(
        queries.leaked_secrets(spark, data_dir).drop("spans")
    ) == to_multiset(expected)


def check_pipeline(spark, data_dir):
    """Check that each stage correctly processes the output of the previous stage."""
    docs_df = queries.read_table(spark, data_dir, "documents").select(
        *TABLE_SCHEMAS["documents"]
    )
    stage_dfs = [with_clashing_columns(docs_df)]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, non_toxic, deduped, decontaminated, mixed, packed = (
        [row[:3] for row in df.collect()] for df in stage_dfs
    )

    def get_ids(rows):
        return to_multiset(row[:1] for row in rows)

    toxic_ids = get_ids(
        row for row in read_table_rows(data_dir, "labels") if row[2] == 1
    )
    assert to_multiset(non_toxic) <= to_multiset(raw) and len(non_toxic) >= 0.8 * len(
        raw
    )
    assert (get_ids(non_toxic) & toxic_ids).total() <= toxic_ids.total() / 2
    groups, _ = brute_force.cluster_near_duplicates(non_toxic, 5, 0.8)
    assert get_ids(deduped) == get_ids(
        group for group in groups if group[0] == group[2]
    )
    report = brute_force.find_contamination(
        deduped, read_table_rows(data_dir, "benchmark")
    )
    assert get_ids(decontaminated) == get_ids(row for row in report if not row[-1])
    assert to_multiset(mixed) <= to_multiset(decontaminated * 2)
    assert len(mixed) >= sum(
        bool(brute_force.words(text)) for _, text, _ in decontaminated
    )
    assert get_ids(packed) == get_ids(mixed)


CHECKS = [
    check_pipeline,
    check_similar_documents,
    check_source_mix,
    check_archived_pages,
    check_url_verdicts,
    check_benchmark_overlap,
    check_document_quality,
    check_toxicity_scores,
    check_packed_tokens,
    check_repeated_passages,
    check_leaked_secrets,
]


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, tmp_path_factory):
    """Run the selected test cases concurrently and yield their futures.

    On small tables, a single case would leave most cores idle.
    """
    doc_rows = make_edge_case_rows(seed=1)
    edge_case_tables = {
        "documents": doc_rows,
        "pages": [
            (n, url, doc_rows[n % 5][1] if n else None)
            for n, url in enumerate(EDGE_CASE_URLS)
        ],
        "benchmark": [(9, doc_rows[0][1]), (10, doc_rows[0][1]), (11, None)],
        "labels": [(doc_id, None, 0) for doc_id, *_ in doc_rows[::3]],
    }
    id_only_tables = {
        table: [(n, *[None] * (len(columns) - 1)) for n in range(3)]
        for table, columns in TABLE_SCHEMAS.items()
    }
    data_dirs = {
        "sample": f"{data_root}/sf0.001",
        "odd": write_tables(tmp_path_factory.mktemp("odd"), **edge_case_tables),
        "null": write_tables(tmp_path_factory.mktemp("null"), **id_only_tables),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
    cases = (item for item in request.session.items if item.module is request.module)
    selected = [
        (item.callspec.params["check"], item.callspec.params["tables"])
        for item in cases
    ]
    pool = ThreadPoolExecutor(min(os.cpu_count(), 8))
    yield {
        (check, name): pool.submit(check, spark.newSession(), data_dirs[name])
        for check, name in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "null", "empty"])
@pytest.mark.parametrize(
    "check", CHECKS, ids=lambda check: check.__name__.removeprefix("check_")
)
def test_result_matches_brute_force(outcomes, check, tables):
    outcomes[check, tables].result()
