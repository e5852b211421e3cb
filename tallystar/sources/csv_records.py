"""Parse CSV text of any size into records, and records into cells, using a single grammar.

A quote starts a quoted cell only as the cell's first character; elsewhere it is a literal. Inside
quotes, commas and line breaks are literals and a doubled quote is an escaped quote. Any text after
the closing quote is appended to the cell verbatim. This matches Python's `csv` module.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from tallystar.session import materialize

RECORD_SCHEMA = "record_id bigint, file_id bigint, record_text string, fault string"
# Longer records are assumed to be quoting errors and are rejected before being fully assembled.
MAX_RECORD_BYTES = 16 * 1024 * 1024
# Per-cell allowance for a serialized number or a string's enclosing quotes, plus the delimiter.
_CELL_BYTES = 64

HEADER_MISMATCH_ERROR = "parts with different headers"
UNCLOSED_QUOTE_ERROR = "a quote that is never closed"
RECORD_TOO_LONG_ERROR = "a record that is too long"

_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_CELL_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,\n]*+'
_UNTIL_QUOTE_PATTERN = '(?>[^"\n]*)'
# Matches comma-separated cells from quote to quote, which is cheaper than matching cell by cell.
_RECORD_PATTERN = f'{_UNTIL_QUOTE_PATTERN}(?:(?:(?<=^|[,\n])"{_QUOTED_CONTENT_PATTERN}"|(?<!^|[,\n])"){_UNTIL_QUOTE_PATTERN})*+'


def with_cells(records: DataFrame) -> DataFrame:
    """Add a `cells` array column with the unquoted values parsed from `record_text`."""

    def unquote(cell: Column) -> Column:
        content, suffix = (
            F.regexp_extract(cell, f'(?s)^"({_QUOTED_CONTENT_PATTERN})"(.*)', i)
            for i in (1, 2)
        )
        unescaped = F.concat(F.replace(content, F.lit('""'), F.lit('"')), suffix)
        return F.when(cell.startswith('"'), unescaped).otherwise(cell)

    text = F.col("record_text")
    raw_cells = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(rf"\G({_CELL_PATTERN}),"), 1
    )
    cells = F.when(text.contains('"'), F.transform(raw_cells, unquote)).otherwise(
        F.split(text, ",")
    )
    return records.withColumn("cells", cells)


def may_exceed_record_limit(schema: StructType) -> Column:
    """Return whether a row could exceed `MAX_RECORD_BYTES` as CSV, assuming worst-case escaping."""
    text_columns = (
        f.name.replace("`", "``")
        for f in schema
        if not isinstance(f.dataType, NumericType)
    )
    size_exprs = (
        f"2L * coalesce(octet_length(string(`{name}`)), 0)" for name in text_columns
    )
    return (
        F.expr(" + ".join([str(_CELL_BYTES * len(schema)), *size_exprs]))
        > MAX_RECORD_BYTES
    )


def parse_records_from_parts(parts: DataFrame) -> DataFrame:
    """Parse whole part files into `RECORD_SCHEMA` rows.

    Each input row has `file_id`, `header`, `crlf` and the full text of one part file in `value`.
    """
    # A failed record match means an unclosed quote, so the remainder becomes one malformed record.
    raw_records = F.regexp_extract_all(
        "value", F.lit(rf"(?s)\G(?!\z)({_RECORD_PATTERN}|.+)(?:\n|\z)"), 1
    )
    df = parts.select(
        "file_id", "header", "crlf", F.posexplode(raw_records).alias("row", "value")
    )
    df = df.withColumn("position", F.monotonically_increasing_id())
    return _build_records(
        df,
        F.col("row") == 0,
        _has_unclosed_quote(F.col("value")),
        F.octet_length("value"),
    )


def parse_records_from_lines(lines: DataFrame) -> DataFrame:
    """Parse single lines in `value`, tagged with `part` and `block`, into `RECORD_SCHEMA` rows.

    Whether a given line ends inside quotes depends only on whether it starts inside them, so each
    line either sets, toggles or preserves the quote state. These transitions are aggregated per
    block and then propagated across blocks, so no task needs to process more than one block.
    """
    lines = lines.withColumn("position", F.monotonically_increasing_id())
    value = F.col("value")
    size = F.octet_length("value")
    if _has_one_record_per_line(lines):
        return _build_records(lines, _equals_header(), F.lit(False), size)

    state_if_unquoted = _has_unclosed_quote(value)
    state_if_quoted = _has_unclosed_quote(F.concat(F.lit('"'), value))
    transitions = {
        "settles": F.when(
            state_if_unquoted == state_if_quoted, state_if_unquoted.cast("int")
        ),
        "flips": (state_if_unquoted & ~state_if_quoted).cast("int"),
    }
    # Materialize so that all downstream steps see the same blocks and positions.
    lines = materialize(_with_quote_state(materialize(lines.withColumns(transitions))))
    is_header = F.expr("block = 0 AND row = 1")
    is_single_line = ~F.col("starts_inside") & ~F.col("ends_inside")
    single_line_df = _build_records(
        lines.filter(is_single_line), is_header, F.lit(False), size
    )
    multiline_df = _assemble_multiline_records(lines.filter(~is_single_line))
    return single_line_df.unionByName(
        _build_records(multiline_df, is_header, F.col("is_open"), F.col("size"))
    )


def _has_unclosed_quote(text: Column) -> Column:
    return text.contains('"') & ~text.rlike(rf"^{_RECORD_PATTERN}\z")


def _strip_line_ending() -> Column:
    return F.expr(
        r"if(crlf AND endswith(value, '\r'), left(value, length(value) - 1), value)"
    )


def _equals_header() -> Column:
    # The line reader strips the byte order mark (BOM), so ignore it in both read modes.
    bom = F.lit("\ufeff")
    return F.ltrim(_strip_line_ending(), bom) == F.ltrim(F.col("header"), bom)


def _build_records(
    raw_df: DataFrame, is_header: Column, has_unclosed_quote: Column, size: Column
) -> DataFrame:
    parse_error = (
        F.when(has_unclosed_quote, UNCLOSED_QUOTE_ERROR)
        .when(size > MAX_RECORD_BYTES, RECORD_TOO_LONG_ERROR)
        .when(is_header & ~_equals_header(), HEADER_MISMATCH_ERROR)
    )
    flagged_df = raw_df.withColumn("fault", parse_error).filter(
        ~is_header | F.isnotnull("fault")
    )
    text = F.when(F.isnull("fault"), _strip_line_ending()).alias("record_text")
    return flagged_df.select(
        F.col("position").alias("record_id"), "file_id", text, "fault"
    )


def _has_one_record_per_line(lines: DataFrame) -> bool:
    """Return whether no quoted cell spans lines and each part has the header as its first line only.

    If so, every line is already a complete record and the lines do not need to be shuffled.
    """
    header_position = F.when(_equals_header(), F.struct("block", "position"))
    first_position = F.min(F.struct("block", "position"))
    is_line_delimited = ~F.bool_or(_has_unclosed_quote(F.col("value"))) & F.max(
        header_position
    ).eqNullSafe(first_position)
    return (
        lines.groupBy("part")
        .agg(is_line_delimited.alias("is_plain"))
        .filter("NOT is_plain")
        .isEmpty()
    )


def _cumulative_window(group: list[str], order: str) -> WindowSpec:
    window = Window.partitionBy(*group).orderBy(order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _accumulate_quote_state(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Accumulate quote state transitions within each group, up to and including the current row."""
    window = _cumulative_window(group, order)
    cumulative_df = rows.withColumn("flips", F.sum("flips").over(window))
    state_offset = F.last(F.col("settles") + F.col("flips"), ignorenulls=True).over(
        window
    )
    return cumulative_df.withColumn("settles", (state_offset + F.col("flips")) % 2)


def _with_quote_state(lines: DataFrame) -> DataFrame:
    """Add each line's quote state (`starts_inside`, `ends_inside`) and `row` number in its block."""
    block_keys = ["part", "block"]
    lines = _accumulate_quote_state(lines, block_keys, "position")
    block_transition = F.max_by(F.struct("settles", "flips"), "position").alias("last")
    blocks_df = _accumulate_quote_state(
        lines.groupBy(block_keys).agg(block_transition).select(*block_keys, "last.*"),
        ["part"],
        "block",
    )
    end_state = F.coalesce("settles", F.col("flips") % 2)
    start_state = F.lag(end_state, default=0).over(
        Window.partitionBy("part").orderBy("block")
    )
    block_window = Window.partitionBy(block_keys).orderBy("position")
    starts_in_quotes = F.coalesce(
        F.lag("ends_inside").over(block_window), F.col("carried") == 1
    )
    return (
        lines.join(
            blocks_df.select(*block_keys, start_state.alias("carried")), block_keys
        )
        .withColumn(
            "ends_inside", F.expr("coalesce(settles, (carried + flips) % 2) = 1")
        )
        .withColumns(
            {
                "starts_inside": starts_in_quotes,
                "row": F.row_number().over(block_window),
            }
        )
        .drop("settles", "flips", "carried")
    )


def _assemble_multiline_records(lines: DataFrame) -> DataFrame:
    """Return one row per multiline record, with its `size` and an `is_open` unclosed-quote flag.

    Records are checked first, so unterminated or oversized ones are never assembled across blocks.
    """
    block_keys = ["part", "block"]
    record_keys = ["part", "number"]
    starts_record = (~F.col("starts_inside")).cast("int")
    block_counts_df = lines.groupBy(block_keys).agg(
        F.sum(starts_record).alias("opened")
    )
    record_offset = F.sum("opened").over(_cumulative_window(["part"], "block")) - F.col(
        "opened"
    )
    numbered_df = lines.join(
        block_counts_df.select(*block_keys, record_offset.alias("earlier")), block_keys
    ).withColumn(
        "number",
        F.col("earlier")
        + F.sum(starts_record).over(_cumulative_window(block_keys, "position")),
    )
    # Concatenate lines within each block first, producing one fragment per record and block.
    fragments_df = numbered_df.groupBy(
        *record_keys, "block", "file_id", "header", "crlf"
    ).agg(
        F.min("row").alias("row"),
        F.min("position").alias("position"),
        F.bool_and("ends_inside").alias("is_open"),
        _concat_lines_in_order("position"),
    )
    fragments_df = materialize(fragments_df)
    record_stats_df = fragments_df.groupBy(record_keys).agg(
        F.bool_and("is_open").alias("is_open"),
        (F.sum(F.octet_length("value") + 1) - 1).alias("size"),
        F.collect_list("block").alias("blocks"),
    )
    exploded_stats_df = record_stats_df.select(
        *record_keys, F.explode("blocks").alias("block"), "is_open", "size"
    )
    is_valid = ~F.col("is_open") & (F.col("size") <= MAX_RECORD_BYTES)
    return (
        fragments_df.drop("is_open")
        .join(exploded_stats_df, [*record_keys, "block"])
        .withColumn("value", F.when(is_valid, F.col("value")))
        .groupBy(*record_keys, "file_id", "header", "crlf", "is_open", "size")
        .agg(
            F.min(F.struct("block", "row", "position")).alias("first"),
            _concat_lines_in_order("block"),
        )
        .select("*", "first.*")
    )


def _concat_lines_in_order(place: str) -> Column:
    sorted_lines = F.sort_array(F.collect_list(F.struct(place, "value")))
    return F.array_join(sorted_lines["value"], "\n").alias("value")
