"""Tests for WARC archives and capture assembly. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import random
from datetime import UTC, datetime

from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallystar.llm import warc
from tallystar.llm.warc_format import (
    PAGE_ID_FIELD,
    Page,
    RecordReader,
    serialize_capture,
)
from tallystar.operators.frames import create_literal_df
from tests.llm.corpus import with_clashing_columns
from tests.support import to_multiset

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 1, 2, 3, tzinfo=UTC)


def make_warc_record(record_type, record_id, *concurrent_to, block="x"):
    concurrent_headers = "".join(
        f"warc-concurrent-to:\r\n <{other_id}>\r\n" for other_id in concurrent_to
    )
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\nWARC-Record-ID: <{record_id}>\r\n{concurrent_headers}"
    return f"{header}Content-Length: {len(block)}\r\n\r\n{block}\r\n\r\n"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@given(
    st.lists(st.sampled_from([b"\r", b"\n", b"\xff", b"WARC/1.1\r\n"])),
    st.integers(1, 400),
)
def test_payload_round_trips_for_any_content_and_chunk_size(fragments, chunk_size):
    payload = b"".join(fragments)
    page = Page(1, "http://a.example/\r\nWARC-Type: x", hashlib.sha1(payload).digest())
    data = gzip.decompress(
        serialize_capture(page, payload, None, "2025-01-02T03:00:00Z")
    )
    reader = RecordReader("file")
    records = [
        r
        for offset in range(0, len(data), chunk_size)
        for r in reader.feed(data[offset : offset + chunk_size])
    ]
    assert not list(reader.feed(b"", is_last=True))
    assert [record.type for record in records] == ["response", "request", "metadata"]
    assert records[0].payload == payload
    assert records[0].declared_digest == f"sha1:{records[0].payload_sha1}"
    assert records[0].target_uri == "http://a.example/%0D%0AWARC-Type:%20x"


def test_reader_reports_corrupt_bytes_and_resumes_at_next_record():
    # Deliberately corrupted input: a wrong Content-Length, garbage bytes and a truncated record.
    bad_length_record = make_warc_record("response", "b").replace(
        "Length: 1", "Length: 9"
    )
    text = (
        make_warc_record("response", "a")
        + bad_length_record
        + make_warc_record("response", "c")
        + "noise"
    )
    text += (
        make_warc_record("response", "d")
        + make_warc_record("response", "e", block="long" * 9)[:-20]
    )
    records = RecordReader("file").feed(text.encode(), is_last=True)
    assert [record.type for record in records] == ["response", "damaged"] * 3


def test_pages_round_trip_and_duplicate_payloads_become_revisits(
    spark, tmp_path, as_if_large
):
    rng = random.Random(0)
    bodies = [
        None,
        "",
        "é🧰\x00",
        "\ufeff\r\n",
        make_warc_record("response", "inner"),
        "long " * 700_000,
    ]
    bodies += ["".join(rng.choices("\r\nx", k=3000)) for _ in range(60)] + ["hot"] * 40
    pages = [
        (n, f"http://a.example/{n}" if n % 7 else None, html)
        for n, html in enumerate(bodies)
    ]
    pages.append((None, "http://a.example/", "hot"))
    pages_df = with_clashing_columns(
        create_literal_df(spark, PAGES_SCHEMA, [*pages, pages[2]])
    )
    files_df = warc.write_archives(
        pages_df, str(tmp_path), CAPTURED_AT, min_revisit_bytes=1
    )
    assert to_multiset(files_df, "file", "size") == to_multiset(
        (f.name, f.stat().st_size) for f in tmp_path.iterdir()
    )

    captures_df = warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    actual_df = warc.resolve_revisits(captures_df).select(
        warc.get_field_value(F.col("metadata"), PAGE_ID_FIELD).cast("long"),
        "response.target_uri",
        F.coalesce("original.response.payload", "response.payload").cast("string"),
        "response.type",
        warc.get_field_value(F.col("original.metadata"), PAGE_ID_FIELD).cast("long"),
        F.size("requests"),
    )
    original_id = len(bodies) - 1
    type_and_original = {True: ("revisit", original_id), False: ("response", None)}
    expected = [
        (n, url, h or "", *type_and_original[h == "hot" and n != original_id], 1)
        for n, url, h in pages
    ]
    assert to_multiset(actual_df) == to_multiset(expected)


def test_capture_assembly_follows_links_in_both_directions_across_files(
    spark, tmp_path
):
    records = [
        make_warc_record("warcinfo", "info"),
        *(
            make_warc_record("response", "a"),
            make_warc_record("request", "a1", "a"),
            make_warc_record("metadata", "a2", "a"),
        ),
        *(
            make_warc_record("request", "b1"),
            make_warc_record("response", "b", "b1"),
            make_warc_record("metadata", "b2", "b1"),
        ),
        *(
            make_warc_record("response", "c", "a"),
            make_warc_record("metadata", "both", "c", "b"),
        ),
        *(
            make_warc_record("request", "unanswered", "lost"),
            make_warc_record("request", "a1", "a"),
        ),
        *(
            make_warc_record("response", "d"),
            *(make_warc_record("metadata", f"d{n}", "d") for n in range(50)),
        ),
    ]
    for file_index in range(2):
        content = "".join(records[file_index::2]).encode()
        (tmp_path / f"{file_index}.warc.gz").write_bytes(gzip.compress(content))
    rows = warc.assemble_captures(
        warc.read_records(spark, str(tmp_path)), per_row=10
    ).collect()

    def get_record_ids(row):
        nested_records = [row.response, *row.requests, *row.metadata, *row.others]
        return tuple(
            record and record.record_id.strip("<>") for record in nested_records
        )

    large_capture_rows = [row for row in rows if row.capture_id == "<d>"]
    assert to_multiset(
        get_record_ids(row) for row in rows if row not in large_capture_rows
    ) == to_multiset(
        [
            ("a", "a1", "a2"),
            ("b", "b1", "b2", "both"),
            ("c",),
            (None, "unanswered"),
            (None, "info"),
        ]
    )
    assert sum(len(row.metadata) for row in large_capture_rows) == 50
    assert max(len(row.metadata) for row in large_capture_rows) < 20
    assert [row.part for row in large_capture_rows if row.response] == [0]
