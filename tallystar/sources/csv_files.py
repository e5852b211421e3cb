"""Read and write CSV files, resolving columns by header name.

A "file" is either a single file or a folder of part files that all have the same header.
"""

from __future__ import annotations

import csv
import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallystar.errors import RejectedInputError
from tallystar.operators.frames import create_literal_df, union_all
from tallystar.sources.csv_records import (
    RECORD_SCHEMA,
    parse_records_from_lines,
    parse_records_from_parts,
    may_exceed_record_limit,
    with_cells,
)
from tallystar.sources.files import FileEntry, FileSystem

# Part files up to this size are parsed by a single task; larger ones are parsed block by block.
# Both strategies produce the same records.
MAX_SINGLE_TASK_BYTES = 64 * 1024 * 1024
RECORDS_PER_PART = 250_000

# Escape quotes by doubling them, treat backslashes as literals and preserve whitespace.
_CSV_WRITE_OPTIONS = {
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}


def parse_header(header_text: str | None) -> list[str]:
    """Parse a header line into column names."""
    return next(csv.reader([header_text or ""]))


def find_missing_columns(header_text: str | None, required: Iterable[str]) -> list[str]:
    """Return the required columns missing from the header, or [] for a zero-byte file."""
    header = parse_header(header_text)
    return (
        [] if header_text is None else [name for name in required if name not in header]
    )


@dataclass(frozen=True)
class CsvFile:
    """A lazy handle to a CSV file. Opening it only lists the parts and reads the first header.

    Attributes:
        well_formed: Whether `write_csv` reported the file as valid, so that upfront validation
            can be skipped.
    """

    spark: SparkSession
    path: str
    parts: tuple[FileEntry, ...]
    header_text: str | None
    line_end: str
    well_formed: bool = False

    @classmethod
    def open(cls, spark: SparkSession, path: str, well_formed: bool = False) -> CsvFile:
        """Open the file at `path`. Raises `RejectedInputError` if it does not exist."""
        fs = FileSystem(spark, path)
        if not fs.exists(path):
            raise RejectedInputError(f"Source file not found: {path}")
        parts = tuple(part for part in fs.data_files(path) if part.size)
        if not parts:
            return cls(spark, path, parts, None, "\n", well_formed)
        header_line = fs.first_line(parts[0].path)
        line_end = "\r\n" if header_line.endswith("\r\n") else "\n"
        return cls(
            spark,
            path,
            parts,
            header_line.removesuffix(line_end),
            line_end,
            well_formed,
        )

    def require(self, columns: Iterable[str]) -> CsvFile:
        """Return self, or raise `RejectedInputError` listing the columns missing from the header."""
        if missing := find_missing_columns(self.header_text, columns):
            raise RejectedInputError(
                f"{self.path} lacks the columns {', '.join(missing)}"
            )
        return self

    def cells(
        self, columns: Iterable[str], one_task_bytes: int = MAX_SINGLE_TASK_BYTES
    ) -> DataFrame:
        """Read this file with `read_cells`. Raises `RejectedInputError` if it is malformed."""
        df = read_cells(self.spark, [self], columns, one_task_bytes)
        raise_if_malformed(df, [self])
        return df.drop("file_id", "fault")

    @property
    def uri(self) -> str:
        """The file or folder URI as a Spark scan reports it. Requires at least one part."""
        first_part = self.parts[0]
        is_single_file = first_part.path == FileSystem(self.spark, self.path).absolute(
            self.path
        )
        return first_part.uri if is_single_file else first_part.uri.rpartition("/")[0]


def read_records(
    spark: SparkSession,
    files: Sequence[CsvFile],
    one_task_bytes: int = MAX_SINGLE_TASK_BYTES,
) -> DataFrame:
    """Read the files as `RECORD_SCHEMA` rows, skipping headers. `file_id` is the index in `files`.

    A row with a non-null `fault` reports a parse error instead of a record. The files are read
    in at most two scans, so the query plan does not grow with the number of files.
    """
    small_files, large_files = {}, {}
    for file_id, file in enumerate(files):
        if file.parts:
            is_large = any(part.size > one_task_bytes for part in file.parts)
            (large_files if is_large else small_files)[file_id] = file
    dfs = []
    if small_files:
        dfs.append(parse_records_from_parts(_scan(spark, small_files, wholetext=True)))
    if large_files:
        dfs.append(parse_records_from_lines(_scan(spark, large_files)))
    return union_all(dfs or [create_literal_df(spark, RECORD_SCHEMA)])


def read_cells(
    spark: SparkSession,
    files: Sequence[CsvFile],
    columns: Iterable[str],
    one_task_bytes: int = MAX_SINGLE_TASK_BYTES,
    lines: Observation | None = None,
) -> DataFrame:
    """Read the given columns of each non-blank record as raw strings, with `file_id` and `fault`.

    Empty cells are empty strings, and cells missing from a short record are null. The caller must
    reject any file with a non-null `fault`; see `read_records`. A fault in a `well_formed` file
    means it was corrupted after being written, and reading that row's cells raises an error.

    Args:
        lines: Collects per-file line counts during the read; see `get_observed_line_counts`.

    Raises:
        RejectedInputError: If a header is missing any of the columns.
    """
    columns = list(columns)
    headers = [parse_header(file.require(columns).header_text) for file in files]

    def build_cell_expr(name: str) -> str:
        positions = ", ".join(
            str(header.index(name) if header else 0) for header in headers
        )
        return f"get(cells, array({positions or 0})[int(file_id)]) AS {name}"

    records = read_records(spark, files, one_task_bytes)
    if lines is not None:
        records = records.observe(
            lines,
            _count_lines_by_file(len(files)),
            collect_parse_errors().alias("faults"),
        )
    non_blank_df = records.filter("NOT record_text <=> ''")
    if validated_ids := [i for i, file in enumerate(files) if file.well_formed]:
        # `record_text` is null only for parse errors. Checking `fault` instead would recompute it.
        corruption_error = F.raise_error("A CSV file was damaged after it was written")
        text = F.coalesce(
            "record_text",
            F.when(F.col("file_id").isin(validated_ids), corruption_error),
        )
        non_blank_df = non_blank_df.withColumn("record_text", text)
    return with_cells(non_blank_df).selectExpr(
        "file_id", "fault", *map(build_cell_expr, columns)
    )


def collect_parse_errors() -> Column:
    """Return an aggregate that collects distinct (`file_id`, `fault`) pairs from parsed rows."""
    return F.sort_array(
        F.collect_set(F.when(F.isnotnull("fault"), F.struct("file_id", "fault")))
    )


def format_parse_errors(
    errors: Iterable[Sequence], files: Sequence[CsvFile]
) -> dict[int, str]:
    """Format the result of `collect_parse_errors` as one error message per file ID."""
    return {file_id: f"{files[file_id].path} has {error}" for file_id, error in errors}


def raise_if_malformed(rows: DataFrame, files: Sequence[CsvFile]) -> None:
    """Raise a `RejectedInputError` listing every file with a non-null `fault` in `rows`.

    Files marked `well_formed` are skipped.
    """
    needs_validation = F.col("file_id").isin(
        [i for i, file in enumerate(files) if not file.well_formed]
    )
    if errors := format_parse_errors(
        rows.filter(needs_validation).agg(collect_parse_errors()).first()[0], files
    ):
        raise RejectedInputError("; ".join(errors.values()))


def get_observed_line_counts(
    lines: Observation, files: Sequence[CsvFile]
) -> dict[str, int]:
    """Return the line counts observed by `read_cells`, by path, once all its rows have been read.

    Malformed files are omitted because their records do not cover all of their lines.
    """
    metrics = lines.get
    malformed_ids = {file_id for file_id, _ in metrics["faults"]}
    return {
        files[i].path: count
        for i, count in enumerate(metrics["lines"])
        if i not in malformed_ids
    }


def count_lines(
    spark: SparkSession,
    files: Sequence[CsvFile],
    observed_counts: Mapping[str, int] | None = None,
) -> list[int]:
    """Count each file's lines, including blank lines but not headers; -1 for a zero-byte file.

    Args:
        observed_counts: Counts from `get_observed_line_counts`. These files are not scanned again.
    """
    counts = dict(observed_counts or {})
    files_to_scan = {
        i: file
        for i, file in enumerate(files)
        if file.parts and file.path not in counts
    }
    if files_to_scan:
        for file_id, line_count in (
            _scan(spark, files_to_scan).groupBy("file_id").count().collect()
        ):
            counts[files[file_id].path] = line_count - len(files[file_id].parts)
    return [counts[file.path] if file.parts else -1 for file in files]


def write_csv(rows: DataFrame, folder: str) -> bool:
    """Write a new folder of part files readable by `CsvFile`. Nulls are written as empty cells.

    Returns whether the output is guaranteed to be well formed. The writer always closes quotes and
    uses the same header for every part, so only record length needs checking during the write.
    """
    observation = Observation()
    flagged_df = rows.withColumn("_is_long", may_exceed_record_limit(rows.schema))
    rows = flagged_df.observe(observation, F.count_if("_is_long").alias("long")).drop(
        "_is_long"
    )
    writer = rows.write.options(
        **_CSV_WRITE_OPTIONS, header=True, maxRecordsPerFile=RECORDS_PER_PART
    )
    writer.csv(folder)
    return observation.get["long"] == 0


def _count_lines_by_file(files: int) -> Column:
    """Return an aggregate that sums the records' line counts into an array indexed by file ID."""
    line_count_expr = (
        r"1 + octet_length(record_text) - octet_length(replace(record_text, '\n'))"
    )
    sum_exprs = (
        f"coalesce(sum(if(file_id = {i}, {line_count_expr}, 0)), 0)"
        for i in range(files)
    )
    return F.expr(f"array({', '.join(sum_exprs)}) AS lines")


def _scan(
    spark: SparkSession, files: dict[int, CsvFile], wholetext: bool = False
) -> DataFrame:
    """Read the files as text with source metadata. The plan has one entry per file, not per part."""
    paths = [part.path for file in files.values() for part in file.parts]
    metadata_by_uri = {
        file.uri: {
            "file_id": file_id,
            "header": file.header_text,
            "crlf": file.line_end == "\r\n",
        }
        for file_id, file in files.items()
    }
    if len(metadata_by_uri) < len(files):
        raise ValueError("A file can be read only once in a scan")
    lookup_schema = (
        "map<string, struct<file_id: bigint, header: string, crlf: boolean>>"
    )
    lookup = F.from_json(F.lit(json.dumps(metadata_by_uri)), lookup_schema)
    part_uri = F.col("_metadata.file_path")
    folder_uri = F.left(
        part_uri, F.length(part_uri) - F.length("_metadata.file_name") - 1
    )
    # If the scan reports a path in a different format, fail instead of silently dropping its rows.
    lookup_error = F.raise_error(
        F.concat(F.lit("Read a part that was not listed: "), part_uri)
    )
    metadata = F.coalesce(
        F.try_element_at(lookup, part_uri),
        F.try_element_at(lookup, folder_uri),
        lookup_error,
    )
    return spark.read.text(paths, wholetext, lineSep="\n").select(
        metadata["file_id"].alias("file_id"),
        metadata["header"].alias("header"),
        metadata["crlf"].alias("crlf"),
        part_uri.alias("part"),
        F.col("_metadata.file_block_start").alias("block"),
        "value",
    )
