"""Validate delivered CSV files across all drops in an archive at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.functions.cells import has_invalid_values, validation_error, cast_columns
from tallystar.functions.dates import has_invalid_dates
from tallystar.operators.frames import create_literal_df, union_all
from tallystar.plans.dimensions import has_key_conflict
from tallystar.schemas import FEEDS, Feed
from tallystar.sources.archive import Archive
from tallystar.sources.csv_files import find_missing_columns

# Count column and SQL type for each kind of error that invalidates a drop.
ERROR_COUNT_COLUMNS = {
    "missing_files": "int",
    "missing_columns": "int",
    "invalid_records": "bigint",
    "bad_date_records": "bigint",
    "bad_customer_ids": "bigint",
    "bad_product_ids": "bigint",
}


def count_file_rows(archive: Archive) -> DataFrame:
    """Report presence, line count and non-blank record count per drop and expected file."""
    expected_files = []
    for feed in FEEDS:
        files = archive.files_of(feed)
        for day in archive.days:
            file_id, _, _, header_text = files.get(day, (None,) * 4)
            expected_files.append((day, feed.file_name, file_id, header_text))
    ddl = "drop_date date, file_name string, file_id bigint, header_text string"
    counts = archive.records.groupBy("file_id").agg(
        F.sum(F.regexp_count("record_text", F.lit("\n")) + 1).alias("lines"),
        F.count_if(F.col("record_text") != "").alias("records"),
    )
    files = create_literal_df(archive.spark, ddl, expected_files).join(
        counts, "file_id", "left"
    )
    return files.withColumn("present", F.isnotnull("file_id")).selectExpr(
        "drop_date",
        "file_name",
        "present",
        "if(present, if(header_text IS NULL, -1, coalesce(lines, 0)), NULL) AS physical_rows",
        "if(present, coalesce(records, 0), NULL) AS parsed_rows",
    )


def count_drop_errors(archive: Archive) -> DataFrame:
    """Count each kind of error per drop. `sound` is true if the drop has no errors."""
    error_counts = [
        _count_file_errors(archive),
        *(_count_record_errors(archive, feed) for feed in FEEDS),
    ]
    zero_filled = (
        df.withColumns(
            {name: F.lit(0) for name in ERROR_COUNT_COLUMNS if name not in df.columns}
        )
        for df in error_counts
    )
    sums = (
        F.sum(name).cast(data_type).alias(name)
        for name, data_type in ERROR_COUNT_COLUMNS.items()
    )
    is_valid = F.greatest(*ERROR_COUNT_COLUMNS) == 0
    return (
        union_all(zero_filled)
        .groupBy("drop_date")
        .agg(*sums)
        .withColumn("sound", is_valid)
    )


def find_invalid_cells(archive: Archive) -> DataFrame:
    """Return every cell that would cause staging to reject its file, with the validation error."""
    return union_all(_find_invalid_feed_cells(archive, feed) for feed in FEEDS)


def _count_file_errors(archive: Archive) -> DataFrame:
    rows = []
    for feed in FEEDS:
        headers = {
            day: file.header_text for day, file in archive.files_of(feed).items()
        }
        for day in archive.days:
            missing_columns = find_missing_columns(headers.get(day), feed.columns)
            rows.append((day, int(day not in headers), len(missing_columns)))
    ddl = "drop_date date, missing_files int, missing_columns int"
    return create_literal_df(archive.spark, ddl, rows)


def _count_record_errors(archive: Archive, feed: Feed) -> DataFrame:
    """Count invalid records and key conflicts in one pass, so records are parsed only once."""
    entity = feed.entity
    cells = archive.cells(feed).filter("header_complete")
    variants = (
        cells.select("drop_date", *cast_columns(feed.columns))
        .groupBy("drop_date", entity.id, *entity.attributes)
        .agg(
            F.count_if(has_invalid_values(feed.columns)).alias("invalid_records"),
            F.count_if(has_invalid_dates(feed.date_columns)).alias("bad_date_records"),
        )
    )
    error_sums = [
        F.sum(name).alias(name) for name in ("invalid_records", "bad_date_records")
    ]
    variant_count = F.count("*").alias("variant_count")
    counts_by_id = variants.groupBy("drop_date", entity.id).agg(
        *error_sums, variant_count
    )
    bad_id_count = F.count_if(has_key_conflict(entity)).alias(f"bad_{entity.name}_ids")
    return counts_by_id.groupBy("drop_date").agg(*error_sums, bad_id_count)


def _find_invalid_feed_cells(archive: Archive, feed: Feed) -> DataFrame:
    validation_results = (
        F.struct(
            F.col(c).alias("cell_text"), validation_error(c, data_type).alias("problem")
        ).alias(c)
        for c, data_type in feed.columns.items()
    )
    return (
        archive.cells(feed)
        .filter("header_complete")
        .select("record_id", "drop_date", *validation_results)
        .unpivot(
            ["record_id", "drop_date"], list(feed.columns), "column_name", "verdict"
        )
        .filter("verdict.problem IS NOT NULL")
        .withColumn("file_name", F.lit(feed.file_name))
        .select("record_id", "column_name", "drop_date", "file_name", "verdict.*")
    )
