"""Multiple drops stored as one table of raw records, so they can be queried in a single scan."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.operators.frames import create_literal_df
from tallystar.schemas import FEEDS, Feed, Table
from tallystar.session import materialize
from tallystar.sources.csv_files import (
    CsvFile,
    parse_header,
    find_missing_columns,
    read_records,
    raise_if_malformed,
)
from tallystar.sources.csv_records import with_cells
from tallystar.sources.drops import Drop
from tallystar.sources.extract import Extract
from tallystar.sources.files import FileSystem

DROP_FILES = Table(
    "archive",
    "drop_files",
    {
        "file_id": "bigint",
        "drop_date": "date",
        "file_name": "string",
        "header_text": "string",
    },
)
DROP_RECORDS = Table(
    "archive",
    "drop_records",
    {"record_id": "bigint", "file_id": "bigint", "record_text": "string"},
)

MIN_PART_BYTES = 1024 * 1024
LARGEST_PART_BYTES = 48 * 1024 * 1024


class ArchivedFile(NamedTuple):
    """Metadata for an archived source file. `header_text` is None for a zero-byte file."""

    file_id: int
    drop_date: date
    file_name: str
    header_text: str | None


@dataclass(frozen=True)
class Archive:
    """Metadata for the archived files and a DataFrame of their raw records.

    There are at most two files per day, so the file metadata stays small enough to broadcast.
    """

    files: tuple[ArchivedFile, ...]
    records: DataFrame

    @classmethod
    def open(cls, extract: Extract) -> Archive:
        """Load the archive from the `drop_files` and `drop_records` tables."""
        files = tuple(ArchivedFile(*row) for row in extract.read(DROP_FILES).collect())
        return cls(files, extract.read(DROP_RECORDS))

    @classmethod
    def scan(cls, spark: SparkSession, drops: Iterable[Drop]) -> Archive:
        """Build an archive from the given drop folders, skipping missing files.

        Raises:
            RejectedInputError: If a file cannot be parsed into records.
        """
        files, sources = [], []
        for drop in drops:
            for feed in FEEDS:
                if not FileSystem(spark, drop.folder).exists(drop.path(feed)):
                    continue
                sources.append(source := CsvFile.open(spark, drop.path(feed)))
                files.append(
                    ArchivedFile(
                        len(files), drop.day, feed.file_name, source.header_text
                    )
                )
        records = materialize(read_records(spark, sources))
        raise_if_malformed(records, sources)
        return cls(tuple(files), records.select(*DROP_RECORDS.columns))

    @property
    def spark(self) -> SparkSession:
        return self.records.sparkSession

    @property
    def days(self) -> list[date]:
        return sorted({file.drop_date for file in self.files})

    def files_of(self, feed: Feed) -> dict[date, ArchivedFile]:
        return {
            file.drop_date: file
            for file in self.files
            if file.file_name == feed.file_name
        }

    def cells(self, feed: Feed) -> DataFrame:
        """Parse a feed's non-blank records into string columns, resolved by header name.

        The result also includes `record_id`, `drop_date`, `record_text` and `header_complete`,
        which is false if the source file is missing any of the feed's columns.
        """
        layouts = []
        for file in self.files_of(feed).values():
            header = parse_header(file.header_text)
            positions = [
                header.index(name) if name in header else None for name in feed.columns
            ]
            header_complete = not find_missing_columns(file.header_text, feed.columns)
            layouts.append((file.file_id, file.drop_date, header_complete, positions))
        ddl = "file_id bigint, drop_date date, header_complete boolean, positions array<int>"
        records = (
            self._records_of(self.files_of(feed).values())
            .filter("record_text <> ''")
            .join(F.broadcast(create_literal_df(self.spark, ddl, layouts)), "file_id")
        )
        return with_cells(records).selectExpr(
            "record_id",
            "drop_date",
            "record_text",
            "header_complete",
            *(
                f"get(cells, positions[{i}]) AS {name}"
                for i, name in enumerate(feed.columns)
            ),
        )

    def restore(self, landing: str, feeds: Iterable[Feed] = FEEDS) -> list[Drop]:
        """Write the drops as CSV files to a new landing folder and return them oldest first.

        Large files are split into part files so that no single task writes or reads a whole file.
        """
        temp_dir = f"{landing}/_restoring"
        selected_files = [
            file for feed in feeds for file in self.files_of(feed).values()
        ]
        writer = self._lines_by_part(selected_files).write.option(
            "maxRecordsPerFile", 0
        )
        writer.partitionBy("file_id").text(temp_dir)
        fs = FileSystem(self.spark, landing)
        for file in selected_files:
            path = f"{landing}/{file.drop_date}/{file.file_name}"
            if file.header_text is None:
                fs.create(path)
            else:
                fs.rename(f"{temp_dir}/file_id={file.file_id}", path)
        return [Drop.dated(f"{landing}/{day}") for day in self.days]

    def _records_of(self, files: Iterable[ArchivedFile]) -> DataFrame:
        # A join would return the same rows, but only a literal predicate is pushed down to the scan.
        return self.records.filter(
            F.col("file_id").isin([file.file_id for file in files])
        )

    def _lines_by_part(self, selected_files: list[ArchivedFile]) -> DataFrame:
        """Build one partition per part file: the header, then its records in source order."""
        files = [file for file in selected_files if file.header_text is not None]
        line_bytes = F.sum(F.octet_length("record_text") + 1)
        file_sizes = dict(
            self._records_of(files).groupBy("file_id").agg(line_bytes).collect()
        )
        part_counts = [
            self._part_count(file_sizes.get(file.file_id, 0)) for file in files
        ]
        layout_df = create_literal_df(
            self.spark,
            "file_id bigint, header_text string, parts int, first_part int",
            [
                (file.file_id, file.header_text, count, offset)
                for file, count, offset in zip(
                    files, part_counts, accumulate(part_counts, initial=0)
                )
            ],
        )
        headers = layout_df.selectExpr(
            "file_id",
            "explode(sequence(first_part, first_part + parts - 1)) AS part",
            "CAST(NULL AS bigint) AS record_id",
            "header_text AS line",
        )
        records = (
            self._records_of(files)
            .join(F.broadcast(layout_df), "file_id")
            .selectExpr(
                "file_id",
                "first_part + pmod(hash(record_id), parts) AS part",
                "record_id",
                "record_text AS line",
            )
        )
        return (
            headers.unionByName(records)
            .repartitionById(max(sum(part_counts), 1), "part")
            .sortWithinPartitions("file_id", F.asc_nulls_first("record_id"))
            .select("file_id", "line")
        )

    def _part_count(self, size: int) -> int:
        parallelism = min(
            self.spark.sparkContext.defaultParallelism, size // MIN_PART_BYTES
        )
        return max(1, parallelism, math.ceil(size / LARGEST_PART_BYTES))
