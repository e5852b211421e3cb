"""Write pages as WARC archives, read archives, and assemble their records into captures."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallystar.llm import ragged
from tallystar.llm.tasks import (
    Batches,
    iter_chunks,
    map_batches,
    create_output_folder,
    published_file,
)
from tallystar.llm.warc_format import (
    BLANK_LINE,
    Page,
    Record,
    RecordReader,
    serialize_capture,
)
from tallystar.operators.lookup import Dimension, lookup
from tallystar.session import materialize

# A capture with more request and metadata records than this is split across multiple rows.
RELATED_RECORDS_PER_ROW = 1000
# Record types that can be the primary record of a capture.
RESPONSE_TYPES = ("response", "revisit", "resource")

_RECORD_SCHEMA = (
    "record_id string, type string, target_uri string, date string, concurrent_to array<string>, "
    "refers_to string, declared_digest string, head string, payload_bytes long, "
    "payload_sha1 string, payload binary"
)


def write_archives(
    pages: DataFrame, location: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Write a response, a request and a metadata record for each `page_id`, `url` and `html`.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the largest id, then
    the largest URL, keeps the payload and the others become revisit records. Null HTML is treated
    as empty, a null URL or id is omitted from the records, and null ids sort first. Rows equal in
    all three columns represent one capture and get the same record ids. Other columns are ignored.

    Args:
        location: A new or empty directory on storage shared by all executors.

    Returns:
        The `file` name, number of `captures` and `size` of each partition's archive.
    """
    output_dir = create_output_folder(pages.sparkSession, location)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    page = F.struct(F.col("page_id").cast("long").alias("page_id"), "url")
    hashed = pages.select(
        page.alias("page"), payload.alias("text"), F.sha1(payload).alias("sha1")
    )
    by_digest = hashed.filter(F.length("text") >= min_revisit_bytes).groupBy("sha1")
    originals = by_digest.agg(
        F.max("page").alias("original"), F.count("*").alias("pages")
    )
    originals = materialize(originals.filter("pages > 1").drop("pages"))

    is_revisit = F.isnotnull("original") & ~F.col("original").eqNullSafe(F.col("page"))
    captures = lookup(hashed, Dimension(originals, ["sha1"]), how="left").select(
        "page.*",
        F.unhex("sha1").alias("sha1"),
        F.when(is_revisit, F.col("original")).alias("original"),
        F.when(~is_revisit, F.col("text")).alias("text"),
    )
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write = partial(_write_partition, output_dir, date)
    return materialize(
        map_batches(captures, write, "file string, captures long, size long")
    )


def read_records(
    spark: SparkSession, location: str, with_payloads: bool = True
) -> DataFrame:
    """Read a directory's `*.warc.gz` files into one row per record, with the fields of `Record`.

    Spark decompresses each file as a stream, so a task never holds a whole archive in memory.

    Args:
        with_payloads: If false, `payload` is null; its size and digest are still populated.
    """
    reader = spark.read.options(lineSep=BLANK_LINE.decode(), pathGlobFilter="*.warc.gz")
    segments = reader.text(location).select(
        "_metadata.file_name", F.col("value").cast("binary").alias("text")
    )
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))
    return map_batches(
        segments, partial(_parse_partition, schema, with_payloads), _RECORD_SCHEMA
    )


def assemble_captures(
    records: DataFrame, per_row: int = RELATED_RECORDS_PER_ROW
) -> DataFrame:
    """Group the records of each transaction into one nested row, even across archives.

    Crawlers differ in which record carries WARC-Concurrent-To, so links are treated as undirected,
    and metadata may link to its response through the request. A record linked to several responses
    is assigned to the one with the fewest hops, with ties broken by smallest id. A record linked to
    none becomes its own capture. Records are deduplicated by id.

    Returns:
        `capture_id`; `response`, which may be a revisit or null; the arrays `requests`, `metadata`
        and `others`; and `part`, which is 0 unless a capture has more than `per_row` records.
    """
    records = materialize(records.select(*Record._fields))
    warc_type = F.coalesce("type", F.lit(""))
    is_response = warc_type.isin(*RESPONSE_TYPES)
    assignments = materialize(_link_to_nearest_response(records, is_response))
    sizes = assignments.groupBy("capture_id").agg(
        F.ceil(F.count("*") / per_row).alias("parts")
    )
    oversized = Dimension(materialize(sizes.filter("parts > 1")), ["capture_id"])
    deduplicated = records.dropDuplicates(["record_id"])
    joined = deduplicated.join(
        lookup(assignments, oversized, how="left"), "record_id", "left"
    )

    capture_id = F.coalesce(F.when(~is_response, F.col("capture_id")), "record_id")
    part = F.coalesce(
        F.when(~is_response, F.pmod(F.xxhash64("record_id"), "parts")), F.lit(0)
    )
    record = F.struct(*Record._fields)

    def collect_records(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, record)))

    return joined.groupBy(capture_id.alias("capture_id"), part.alias("part")).agg(
        F.get(collect_records(is_response), 0).alias("response"),
        collect_records(warc_type == "request").alias("requests"),
        collect_records(warc_type == "metadata").alias("metadata"),
        collect_records(~warc_type.isin(*RESPONSE_TYPES, "request", "metadata")).alias(
            "others"
        ),
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add `original`: the `response` and `metadata` a revisit refers to, or null if not found."""
    captures = materialize(captures.drop("original"))
    keyed = captures.withColumn("_refers_to", F.col("response.refers_to"))
    originals = captures.filter("response IS NOT NULL").select(
        F.col("capture_id").alias("_refers_to"),
        F.struct("response", "metadata").alias("original"),
    )
    referenced = originals.join(
        keyed.select("_refers_to").distinct(), "_refers_to", "left_semi"
    )
    resolved = lookup(
        keyed, Dimension(materialize(referenced), ["_refers_to"]), how="left"
    )
    return resolved.drop("_refers_to")


def get_field_value(records: Column, name: str) -> Column:
    """Return the first value of a metadata field or HTTP header in an array of records, or null."""
    headers = F.array_join(records["head"], "\r\n")
    values = F.regexp_extract_all(
        headers, F.lit(rf"(?im)^\Q{name}\E:[ \t]*([^\r\n]*)"), 1
    )
    return F.get(values, 0)


def _link_to_nearest_response(records: DataFrame, is_response: Column) -> DataFrame:
    """Map `record_id` to `capture_id` for records within two hops of a response."""
    refs = records.select(
        "record_id", is_response.alias("is_answer"), F.explode("concurrent_to")
    )
    responses = records.filter(is_response).selectExpr(
        "record_id AS col", "true AS to_answer"
    )
    edges = materialize(
        lookup(refs, Dimension(responses.distinct(), ["col"]), how="left")
    )

    def select_edges(condition: str, src_col: str, dst_col: str) -> DataFrame:
        return edges.filter(condition).select(src_col, dst_col).toDF("record_id", "via")

    direct = select_edges("NOT is_answer AND to_answer", "record_id", "col").union(
        select_edges("is_answer AND to_answer IS NULL", "col", "record_id")
    )
    paths = direct.selectExpr("record_id", "1 AS hops", "via AS capture_id")
    non_response_edges = select_edges(
        "NOT is_answer AND to_answer IS NULL", "record_id", "col"
    )
    if not non_response_edges.isEmpty():
        assignments = (
            direct.groupBy("record_id").agg(F.min("via")).toDF("via", "capture_id")
        )
        undirected = non_response_edges.union(
            non_response_edges.select("via", "record_id")
        )
        indirect = lookup(undirected, Dimension(assignments, ["via"]))
        paths = paths.union(indirect.selectExpr("record_id", "2", "capture_id"))
    nearest = F.min(F.struct("hops", "capture_id"))["capture_id"].alias("capture_id")
    return paths.groupBy("record_id").agg(nearest)


def _write_partition(output_dir: str, date: str, batches: Batches) -> Batches:
    def encode(row: dict) -> bytes:
        original = row["original"] and Page(**row["original"], sha1=row["sha1"])
        page = Page(row["page_id"], row["url"], row["sha1"])
        return serialize_capture(page, row["text"], original, date)

    captures = map(
        encode, chain.from_iterable(chunk.to_pylist() for chunk in iter_chunks(batches))
    )
    if first := next(captures, None):
        name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        with published_file(f"{output_dir}/{name}") as file:
            sizes = np.fromiter(map(file.write, chain([first], captures)), np.int64)
        yield pa.record_batch(
            {"file": [name], "captures": [len(sizes)], "size": [sizes.sum()]}
        )


def _parse_partition(
    schema: pa.Schema, with_payloads: bool, batches: Batches
) -> Batches:
    """Reassemble and parse each file's segments. Gzip files are never split across tasks."""

    def to_batches(records: Iterable[Record]) -> Batches:
        if columns := list(zip(*records, strict=True)):
            if not with_payloads:
                columns[-1] = [None] * len(columns[-1])
            yield pa.record_batch(columns, schema=schema)

    reader = RecordReader("")
    for chunk in iter_chunks(batches):
        files = chunk["file_name"].to_numpy(zero_copy_only=False)
        segments = chunk["text"].to_numpy(zero_copy_only=False)
        for start, end in pairwise(
            [*np.flatnonzero(ragged.run_starts(files)), len(files)]
        ):
            if files[start] != reader.file:
                yield from to_batches(reader.feed(b"", is_last=True))
                reader = RecordReader(files[start])
            yield from to_batches(
                reader.feed(BLANK_LINE.join([*segments[start:end], b""]))
            )
    yield from to_batches(reader.feed(b"", is_last=True))
