"""Parse semicolon-delimited files into records and cells, in parallel even within a single file.

Spark's CSV reader does not suit the feeds. It maps the columns of all files by position from one
header, silently drops extra cells, and reads each file in a single task in multiline mode. Instead,
files are read as plain text, which is splittable, and lines are numbered in scan order.

A quote opens a quoted cell only as the cell's first character; elsewhere it is literal, as in
``24" LED``. Every line has one of three effects on the quote state (inside or outside a quoted
cell): it preserves it, toggles it, or resets it to a fixed value. The same holds for a whole input
split, so each split's initial state can be derived. Only splits that contain multiline cells then
need to be sorted and reassembled.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starflow.runtime.scratch import materialize
from starflow.runtime.sizing import fits_broadcast

DELIMITER = ";"
BYTE_ORDER_MARK = "\ufeff"

# Split lines on line feeds only, to preserve carriage returns inside cells.
TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

_CELL = rf'(?:"[^"]*+")++|(?!")[^{DELIMITER}]*+'
_WELL_QUOTED = rf"\A(?:{_CELL})(?:{DELIMITER}(?:{_CELL}))*+\z"
# Text after a closing quote makes a record malformed, but does not keep its cell open.
_CLOSED_CELL = rf'(?:"[^"]*+")*+(?!")[^{DELIMITER}]*+'
_ALL_CLOSED = rf"\A{_CLOSED_CELL}(?:{DELIMITER}{_CLOSED_CELL})*+\z"
_SPLIT_KEY = ["path", "split_start"]


def split_cells(record: Column) -> Column:
    """Split a record into unquoted cells. Returns null if its quoting is malformed."""

    def unquote(cell: Column) -> Column:
        unquoted = F.regexp_replace(cell, r'\A"|"\z|"(")', "$1")
        return F.when(cell.startswith('"'), unquoted).otherwise(cell)

    fast_path = F.when(_has_no_quoted_cell(record), F.split(record, DELIMITER, -1))
    return fast_path.otherwise(F.transform(_extract_raw_cells(record), unquote))


def count_cells(record: Column) -> Column:
    """Return the size of ``split_cells``, without building the array if no cell is quoted."""
    delimiter_count = F.octet_length(record) - F.octet_length(
        F.replace(record, F.lit(DELIMITER))
    )
    fast_path = F.when(_has_no_quoted_cell(record), delimiter_count + 1)
    return fast_path.otherwise(F.array_size(_extract_raw_cells(record)))


def _has_no_quoted_cell(record: Column) -> Column:
    return ~record.startswith('"') & ~record.contains(f'{DELIMITER}"')


def _extract_raw_cells(record: Column) -> Column:
    cells = F.regexp_extract_all(
        F.concat(record, F.lit(DELIMITER)), F.lit(f"({_CELL}){DELIMITER}")
    )
    return F.when(record.rlike(_WELL_QUOTED), cells)


def without_byte_order_mark(header: Column) -> Column:
    return F.regexp_replace(header, rf"\A{BYTE_ORDER_MARK}", "")


def lines_with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return the lines of a text scan or stream with their source path and split offset."""
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
        "value AS line",
    )


def assemble_records(
    lines_df: DataFrame, file_key_exprs: Mapping[str, Column]
) -> DataFrame:
    """Assemble records from lines with file metadata, which must still be in scan order.

    ``file_key_exprs`` derives the file key columns from ``path``. Paths with the same key are parts
    of one file, ordered by name. Returns the key columns, text, and record_no, which is 0 for the
    header. Empty lines are kept as empty text so that every file appears in the output.
    """
    annotated_df = materialize(_annotate_lines(lines_df))
    splits_df = materialize(_describe_splits(annotated_df, file_key_exprs))
    multiline_splits_df = splits_df.filter("spans_lines").select(
        *_SPLIT_KEY, "starts_inside"
    )
    quote_state_df = materialize(
        _propagate_quote_state(annotated_df.join(multiline_splits_df, _SPLIT_KEY))
    )
    offsets_df = materialize(
        _with_split_offsets(splits_df, quote_state_df, list(file_key_exprs))
    )

    record_key = [*file_key_exprs, "record_no"]
    fast_path_df = annotated_df.join(
        offsets_df.filter("NOT spans_lines"), _SPLIT_KEY
    ).selectExpr(
        *file_key_exprs,
        "records_before + text_no - first_text_no AS record_no",
        "line AS text",
    )
    numbered_df = quote_state_df.join(offsets_df, _SPLIT_KEY).withColumn(
        "record_no", F.expr("records_before + records_so_far - 1")
    )
    single_line_df = numbered_df.filter("NOT is_fragment").selectExpr(
        *record_key, "line AS text"
    )
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("split_no", "line_no", "line"))
    )
    multiline_df = (
        numbered_df.filter("is_fragment")
        .groupBy(*record_key)
        .agg(F.array_join(sorted_fragments["line"], "\n").alias("text"))
    )
    strip_cr_expr = (
        r"IF(endswith(text, '\r'), left(text, length(text) - 1), text) AS text"
    )
    records_df = (
        fast_path_df.unionByName(single_line_df)
        .unionByName(multiline_df)
        .selectExpr(*record_key, strip_cr_expr)
    )
    # With too many splits to broadcast, the joins shuffle. Materialize to avoid recomputing them.
    return records_df if fits_broadcast(offsets_df) else materialize(records_df)


def _annotate_lines(lines_df: DataFrame) -> DataFrame:
    """Number all lines and non-empty lines separately, and add each line's quote state effect."""
    line = F.col("line")
    next_id = F.monotonically_increasing_id
    has_quote = line.contains('"')
    flagged_df = lines_df.select(
        "*",
        next_id().alias("line_no"),
        # This counter advances only for the rows in which it is evaluated.
        F.when(~line.isin("", "\r"), next_id()).alias("text_no"),
        (has_quote & ~line.rlike(_ALL_CLOSED)).alias("opens"),
        (has_quote & F.concat(F.lit('"'), line).rlike(_ALL_CLOSED)).alias("closes"),
    )
    return flagged_df.selectExpr(
        "*",
        "INT(opens AND closes) AS flips",
        "IF(opens != closes, INT(opens), NULL) AS settles",
    )


def _with_quote_state(
    transitions_df: DataFrame,
    window: WindowSpec,
    initial_state: Column,
    output_column: str,
) -> DataFrame:
    """Flag rows that start inside quotes. Resets (``settles``) apply before toggles (``flips``)."""
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    toggle_counts_df = transitions_df.withColumn(
        "flips_before", F.zeroifnull(F.sum("flips").over(preceding_window))
    )
    base_state = F.last(F.expr("settles - flips_before"), ignorenulls=True).over(
        preceding_window
    )
    state = F.coalesce(base_state, initial_state.cast("int")) + F.col("flips_before")
    return toggle_counts_df.withColumn(output_column, state % 2 != 0)


def _file_order_window(file_key: list[str]) -> WindowSpec:
    return Window.partitionBy(*file_key).orderBy(F.length("path"), *_SPLIT_KEY)


def _describe_splits(
    annotated_df: DataFrame, file_key_exprs: Mapping[str, Column]
) -> DataFrame:
    """Return each split's non-empty line count, initial quote state and multiline flag."""
    encoded_reset = F.when(
        F.isnotnull("settles"), 2 * F.col("line_no") + F.col("settles")
    )
    # Each task aggregates its lines to one row, plus one per line that toggles the state (rare).
    splits_df = (
        annotated_df.groupBy(
            *_SPLIT_KEY, F.expr("IF(flips = 1, line_no, NULL) AS flip_no")
        )
        .agg(
            F.count("text_no").alias("texts"),
            F.min("text_no").alias("first_text_no"),
            F.some("opens").alias("opens"),
            F.max(encoded_reset).alias("settling"),
        )
        .withColumn("settling", F.max("settling").over(Window.partitionBy(*_SPLIT_KEY)))
        .groupBy(*_SPLIT_KEY)
        .agg(
            F.sum("texts").alias("texts"),
            F.min("first_text_no").alias("first_text_no"),
            F.some("opens").alias("opens"),
            F.expr("max(settling) % 2 AS settles"),
            F.expr("count_if(2 * flip_no > coalesce(settling, -1)) AS flips"),
        )
        .withColumns(dict(file_key_exprs))
    )
    window = _file_order_window(list(file_key_exprs))
    full_file_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ends_outside_quotes = F.expr(
        "(coalesce(settles, INT(starts_inside)) + flips) % 2 = 0"
    )
    # An unterminated quote must not merge the rest of the file into one record.
    spans_lines = F.expr("starts_inside OR opens") & F.last(ends_outside_quotes).over(
        full_file_window
    )
    split_states_df = _with_quote_state(
        splits_df, window, F.lit(False), "starts_inside"
    )
    return split_states_df.withColumn("spans_lines", spans_lines)


def _propagate_quote_state(lines_df: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_SPLIT_KEY).orderBy("line_no")
    record_start_count = F.expr("count_if(text_no IS NOT NULL AND NOT is_inside)")
    return _with_quote_state(
        lines_df, window, F.col("starts_inside"), "is_inside"
    ).select(
        *_SPLIT_KEY,
        "line_no",
        "line",
        F.expr("is_inside OR opens AS is_fragment"),
        record_start_count.over(window.rowsBetween(Window.unboundedPreceding, 0)).alias(
            "records_so_far"
        ),
    )


def _with_split_offsets(
    splits_df: DataFrame, quote_state_df: DataFrame, file_key: list[str]
) -> DataFrame:
    """Add each split's position in its file and the number of records that start before it."""
    window = _file_order_window(file_key)
    counts_df = quote_state_df.groupBy(*_SPLIT_KEY).agg(
        F.max("records_so_far").alias("records")
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return splits_df.join(counts_df, _SPLIT_KEY, "left").select(
        *_SPLIT_KEY,
        *file_key,
        "spans_lines",
        "first_text_no",
        F.row_number().over(window).alias("split_no"),
        F.zeroifnull(
            F.sum(F.coalesce("records", "texts")).over(preceding_window)
        ).alias("records_before"),
    )
