"""Tests for CSV reading and writing, using Python's csv module as the reference."""

import csv
import io
import random
import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tallystar.errors import RejectedInputError
from tallystar.jobs.staging import refresh_staging
from tallystar.operators.frames import create_literal_df
from tallystar.queries import ingest
from tallystar.schemas import CUSTOMERS, ORDERS
from tallystar.session import session_settings
from tallystar.sources import archive, csv_files, csv_records
from tallystar.sources.archive import Archive
from tallystar.sources.csv_files import (
    MAX_SINGLE_TASK_BYTES,
    CsvFile,
    count_lines,
    get_observed_line_counts,
    read_cells,
    write_csv,
)
from tallystar.sources.csv_records import with_cells
from tallystar.sources.drops import Drop, list_drops, open_sources
from tallystar.sources.extract import Extract
from tests.support import (
    DEFAULT_ORDER,
    to_multiset,
    batch_timestamp,
    to_csv_text,
    make_staged_orders,
    write_landing_files,
)

COLUMNS = ["a", "b", "c"]
HEADER = ["c", "unknown", "A", "a", "b"]
SPECIAL_CHARACTERS = 'xé🧰 ,"\n\\#\t'

parametrize_readers = pytest.mark.parametrize(
    "limit", [MAX_SINGLE_TASK_BYTES, 0], ids=["by_part", "by_block"]
)


def open_csv_from_text(spark, directory, text):
    path = directory / "file.csv"
    path.write_bytes(text.encode())
    return CsvFile.open(spark, str(path))


def read_with_python(text):
    csv.field_size_limit(max(csv.field_size_limit(), len(text)))
    records = csv.DictReader(io.StringIO(text, newline=""))
    return to_multiset([record[name] for name in COLUMNS] for record in records)


@parametrize_readers
@settings(max_examples=10, deadline=None, derandomize=True, database=None)
@given(
    records=st.lists(
        st.lists(st.text(SPECIAL_CHARACTERS, max_size=4), max_size=7), max_size=40
    ),
    line_end=st.sampled_from(["\n", "\r\n"]),
)
def test_well_formed_csv_matches_python_reader(
    spark, tmp_path_factory, limit, records, line_end
):
    text = to_csv_text([HEADER, *records], line_end)
    source = open_csv_from_text(spark, tmp_path_factory.mktemp("csv"), text)
    assert to_multiset(source.cells(COLUMNS, limit)) == read_with_python(text)


@parametrize_readers
def test_reads_records_across_block_and_buffer_boundaries(spark, tmp_path, limit):
    rng = random.Random(2)

    def make_random_field():
        return "".join(rng.choices(SPECIAL_CHARACTERS, k=rng.choice([0, 0, 3, 150])))

    records = [
        [make_random_field() for _ in range(rng.randrange(8))] for _ in range(12_000)
    ]
    records.insert(5000, ["longer than a block\n" * 9000, "", "", ""])
    text = to_csv_text([HEADER, *records]).removesuffix("\n")
    source = open_csv_from_text(spark, tmp_path, text)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "65536"}):
        assert spark.read.text(source.path).rdd.getNumPartitions() > 20
        assert to_multiset(source.cells(COLUMNS, limit)) == read_with_python(text)


@parametrize_readers
def test_empty_fields_stay_empty_and_missing_fields_are_null(spark, tmp_path, limit):
    source = open_csv_from_text(spark, tmp_path, 'a,b,c\n,"",NULL\n\n1,\n \n')
    expected = [("", "", "NULL"), ("1", "", None), (" ", None, None)]
    assert to_multiset(source.cells(COLUMNS, limit)) == to_multiset(expected)


@pytest.mark.parametrize(
    "text, lines, records",
    [("", -1, 0), ("a,b,c", 0, 0), ("a,b,c\n", 0, 0), ('a,b,c\n\n"1\n2"\n', 3, 1)],
)
def test_counts_lines_and_records_separately(spark, tmp_path, text, lines, records):
    source = open_csv_from_text(spark, tmp_path, text)
    assert (count_lines(spark, [source]), source.cells(COLUMNS).count()) == (
        [lines],
        records,
    )


@parametrize_readers
@pytest.mark.parametrize("cell", ["é", '"x\n\r\n🧰"'], ids=["one_line", "three_lines"])
def test_observed_line_counts_match_full_scan(spark, tmp_path, limit, cell):
    bodies = [
        [""],
        ["\n"],
        ["\n\n"],
        [f"\r\n{cell}\r\n\r\n,"],
        [f"\n{cell}\n\n", f"\n{cell}", ""],
    ]
    files = []
    for file_index, parts in enumerate(bodies):
        (directory := tmp_path / str(file_index)).mkdir()
        for part_index, body in enumerate(parts):
            (directory / f"part-{part_index}").write_bytes(f"a,b,c{body}".encode())
        files.append(CsvFile.open(spark, str(directory)))
    observation = Observation()
    assert len(read_cells(spark, files, COLUMNS, limit, observation).collect()) == 4
    assert list(get_observed_line_counts(observation, files).values()) == count_lines(
        spark, files
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_large_file_without_multiline_fields_is_split_in_place(
    spark, tmp_path, line_end
):
    records = [
        ['a "b", c', "", str(n), "x", "", "more"][: n % 7] for n in range(20_000)
    ]
    text = to_csv_text([HEADER, *records], line_end)
    source = open_csv_from_text(spark, tmp_path, text)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "65536"}):
        df = source.cells(COLUMNS, one_task_bytes=0)
        assert df.rdd.getNumPartitions() > 4
        assert [path.rsplit("/", 1)[-1] for path in df.inputFiles()] == ["file.csv"]
        assert to_multiset(df) == read_with_python(text)


def test_file_lookup_is_constant_folded_without_broadcast(spark, tmp_path, capsys):
    open_csv_from_text(spark, tmp_path, "a,b,c\n1,2,3\n").cells(COLUMNS).explain()
    assert not re.search("from_json|Exchange", capsys.readouterr().out)


@parametrize_readers
def test_multi_file_read_tracks_source_file_per_row(spark, tmp_path, limit):
    texts = ["a,b,c\n1,2,3\n", "c,b,a\n4,5,6\n\n", "", "a,b,c\n7,8,9\n7,8,9\n"]
    files = []
    for file_index, text in enumerate(texts):
        directory = tmp_path / f"café {file_index} + 100%"
        directory.mkdir()
        files.append(open_csv_from_text(spark, directory, text))
    expected = [(0, "1", "2", "3"), (1, "6", "5", "4"), *[(3, "7", "8", "9")] * 2]
    assert to_multiset(
        read_cells(spark, files, COLUMNS, limit).drop("fault")
    ) == to_multiset(expected)
    assert count_lines(spark, files) == [1, 2, -1, 2]


def test_rejection_error_lists_missing_columns(spark, tmp_path):
    with pytest.raises(RejectedInputError, match="lacks the columns a, c$"):
        open_csv_from_text(spark, tmp_path, "A,b, c\n1,2,3\n").cells(COLUMNS)


@parametrize_readers
def test_rejects_part_files_with_mismatched_headers(spark, tmp_path, limit):
    (tmp_path / "one").write_text("a,b,c\n")
    (tmp_path / "two").write_text("c,b,a\n")
    with pytest.raises(RejectedInputError, match="different headers"):
        CsvFile.open(spark, str(tmp_path)).cells(COLUMNS, limit)


@pytest.mark.parametrize("marks", [1, 2, 3000])
def test_all_readers_match_python_on_unescaped_quotes(spark, tmp_path, marks):
    rng = random.Random(marks)
    lines = [f"{n},x,y,z,w\n" for n in range(3000)] + [",".join(HEADER) + "\n"]
    edge_case_fields = [
        '24" screen',
        'a""b"',
        '"ab"c"d',
        ' "x',
        '"p\n"q"',
        '""x',
        '"1,""\n,2" ',
    ]
    for line_index in rng.sample(range(3000), marks):
        fields = (
            rng.choices(edge_case_fields, k=rng.randint(1, 6))
            if marks > 2
            else edge_case_fields[:1]
        )
        lines[line_index] = ",".join(fields) + "\n"
    text = ",".join(HEADER) + "\n" + "".join(lines)
    (tmp_path / CUSTOMERS.file_name).write_text(text)
    source = CsvFile.open(spark, str(tmp_path / CUSTOMERS.file_name))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "8192"}):
        for limit in (MAX_SINGLE_TASK_BYTES, 0):
            assert to_multiset(source.cells(COLUMNS, limit)) == read_with_python(text)
        archived_df = with_cells(
            Archive.scan(spark, [Drop(batch_timestamp(5), str(tmp_path))]).records
        )
    expected = list(csv.reader(io.StringIO(text, newline="")))[1:]
    assert to_multiset(row.cells for row in archived_df.collect()) == to_multiset(
        expected
    )


# Synthetic, intentionally malformed records.
@pytest.mark.parametrize(
    "record, reason",
    [('1,"open', "never closed"), ('1,"' + "long\n" * 50 + '"', "too long")],
    ids=["unclosed", "long"],
)
def test_all_readers_reject_malformed_file(
    spark, store, tmp_path, monkeypatch, record, reason
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 200)
    batch = Drop(batch_timestamp(5), str(tmp_path))
    lines = [",".join(CUSTOMERS.columns), "1,2,3", record, *["4,5,6"] * 100]
    (tmp_path / CUSTOMERS.file_name).write_text("\n".join(lines))
    for limit in (MAX_SINGLE_TASK_BYTES, 0):
        with pytest.raises(RejectedInputError, match=reason):
            CsvFile.open(spark, batch.path(CUSTOMERS)).cells(CUSTOMERS.columns, limit)
    with pytest.raises(RejectedInputError, match=reason):
        Archive.scan(spark, [batch])
    assert reason in refresh_staging(store, batch, CUSTOMERS).refusals[0].reason
    assert store.snapshot().version == 0


def test_missing_file_error_includes_path(spark, tmp_path):
    with pytest.raises(RejectedInputError, match=r"not found: \S+/customers.csv$"):
        open_sources(spark, write_landing_files(tmp_path, customers=None))


def test_csv_round_trip_preserves_values_except_nulls(spark, tmp_path):
    rows = [(" padded ", '"', "a,b"), ("\\", "x\ny", "x\r\ny"), ("#", "🧰", "end\r")]
    rows.append(("", None, None))
    export_dir = tmp_path / "export"
    write_csv(
        create_literal_df(spark, "a string, b string, c string", rows).repartition(3),
        str(export_dir),
    )
    expected = to_multiset([*rows[:3], ("", "", "")])
    assert to_multiset(CsvFile.open(spark, str(export_dir)).cells(COLUMNS)) == expected
    parts = (
        read_with_python(part.read_bytes().decode())
        for part in export_dir.glob("*.csv")
    )
    assert sum(parts, to_multiset([])) == expected


def export_orders(spark, data_dir, *order_lines):
    make_staged_orders(spark, *order_lines).write.parquet(
        str(data_dir / "staging_orders.parquet")
    )
    return ingest.export_orders_csv(spark, str(data_dir))


def test_export_is_read_lazily(spark, tmp_path, monkeypatch):
    original_scan = csv_files._scan
    read_count = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_read():
        read_count.add(1)
        return True

    def counting_scan(*args, **kwargs):
        return original_scan(*args, **kwargs).filter(count_read.asNondeterministic()())

    monkeypatch.setattr(csv_files, "_scan", counting_scan)
    exported_df = export_orders(spark, tmp_path, {})
    assert read_count.value == 0
    assert to_multiset(exported_df) == to_multiset([DEFAULT_ORDER.values()])
    assert read_count.value == len(exported_df.inputFiles())


@pytest.mark.parametrize("copies", [0, 2])
def test_export_keeps_null_duplicate_and_special_character_rows(
    spark, tmp_path, copies
):
    names = ['"', '"open', 'a,"\n', '\\"', "\r", '\0"', ",".join(ORDERS.columns)]
    order_lines = [DEFAULT_ORDER | {"order_id": name, "region": name} for name in names]
    blank_row = [
        "" if data_type == "string" else None for data_type in ORDERS.columns.values()
    ]
    exported_df = export_orders(
        spark, tmp_path, *[dict.fromkeys(DEFAULT_ORDER), *order_lines] * copies
    )
    assert to_multiset(exported_df) == to_multiset(
        [blank_row, *(line.values() for line in order_lines)] * copies
    )


def test_export_is_rejected_only_when_escaped_record_exceeds_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 5000)
    assert (
        export_orders(
            spark, tmp_path / "letters", {}, {"product_name": "x" * 3000}
        ).count()
        == 2
    )
    with pytest.raises(RejectedInputError, match="too long"):
        export_orders(
            spark, tmp_path / "quotes", {}, {"product_name": '"' * 3000, "region": None}
        )


@parametrize_readers
def test_file_corrupted_after_write_fails_on_read(spark, tmp_path, limit):
    export_dir = tmp_path / "export"
    well_formed = write_csv(
        create_literal_df(spark, "a int, b int, c int", [(1, 2, 3)]), str(export_dir)
    )
    # Synthetic, intentionally malformed part file.
    (export_dir / "part-late.csv").write_text('a,b,c\n1,"open\n')
    df = CsvFile.open(spark, str(export_dir), well_formed).cells(COLUMNS, limit)
    with pytest.raises(SparkRuntimeException, match="was damaged"):
        df.collect()


def test_list_drops_ignores_undated_directories(spark, tmp_path):
    for name in ("2025-02-01", "2025-01-31", "uploading"):
        write_landing_files(tmp_path / name)
    batch_dates = [batch.day for batch in list_drops(spark, str(tmp_path))]
    assert batch_dates == [date(2025, 1, 31), date(2025, 2, 1)]


def test_multipart_restore_preserves_archive_contents(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive, "LARGEST_PART_BYTES", 1500)
    original = Archive.open(Extract(spark, awkward))
    restored = Archive.scan(spark, original.restore(str(tmp_path)))

    def collect_contents(source_archive):
        files = {file.file_id: file[1:] for file in source_archive.files}
        records = source_archive.records.select("file_id", "record_text").collect()
        return set(files.values()), to_multiset(
            (files[file_id], text) for file_id, text in records
        )

    assert len(list(tmp_path.glob("*/orders.csv/part-*"))) > len(original.files)
    assert collect_contents(restored) == collect_contents(original)
    assert restored.cells(CUSTOMERS).count() == original.cells(CUSTOMERS).count()
