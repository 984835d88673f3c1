"""Parse file records into raw rows: validate files and deliveries, and map fields by header."""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow import rules
from starflow.functions.cells import null_if_missing
from starflow.operators.frames import sum_where
from starflow.operators.joins import lookup_join
from starflow.runtime.scratch import materialize
from starflow.sources.delimited import count_cells, split_cells, without_byte_order_mark
from starflow.sources.feeds import arrival
from starflow.sources.landing import FILE_KEY, file_id

log = logging.getLogger(__name__)

_REQUIRED_HEADERS = sorted(
    name
    for name, column in rules.HEADER_COLUMNS.items()
    if column not in rules.OPTIONAL_COLUMNS
)


def describe_files(records: DataFrame) -> DataFrame:
    """Return each file's header names, record count and malformed record count.

    A record is malformed if it has more fields than the header or has invalid quoting.
    """
    has_text = F.col("text") != ""
    # Pre-aggregating by field count leaves only a few rows per file, regardless of file size.
    field_count = count_cells(F.col("text")).alias("width")
    line_counts = records.groupBy(*FILE_KEY, field_count).agg(
        F.count_if(has_text).alias("lines"),
        F.min(F.when(has_text, F.struct("record_no", "text"))).alias("first"),
    )
    header_line = F.min("first").over(Window.partitionBy(*FILE_KEY))
    record_counts = line_counts.select(
        *FILE_KEY,
        "width",
        (F.col("lines") - F.when(header_line == F.col("first"), 1).otherwise(0)).alias(
            "records"
        ),
        split_cells(without_byte_order_mark(header_line["text"])).alias("header"),
    )
    is_malformed = F.expr("(width <= array_size(header)) IS NOT TRUE")
    return record_counts.groupBy(*FILE_KEY, "header").agg(
        F.sum("records").alias("records"),
        sum_where(is_malformed, F.col("records")).alias("malformed_records"),
    )


def check_deliveries(file_stats: DataFrame) -> DataFrame:
    """Summarize ``describe_files`` output per delivery, with a status that is 'ok' if readable."""
    is_feed = F.col("feed").isin(*rules.FEEDS)
    file_counts = {f"{feed.lower()}_files": feed for feed in rules.FEEDS}
    header = F.when(is_feed, F.col("header"))
    missing_headers = (
        F.when(F.count_if(F.array_contains(header, name)) == 0, name)
        for name in _REQUIRED_HEADERS
    )
    status = (
        F.when(F.least(*file_counts) == 0, "missing_feed")
        .when(F.col("malformed_records") > 0, "malformed")
        .when(F.col("records") == 0, "empty")
        .when(F.col("missing_columns") != "", "missing_columns")
        .otherwise("ok")
    )
    deliveries = file_stats.groupBy("delivered_on").agg(
        *(
            F.count_if(F.col("feed") == feed).alias(name)
            for name, feed in file_counts.items()
        ),
        sum_where(is_feed, F.col("records")).alias("records"),
        sum_where(is_feed, F.col("malformed_records")).alias("malformed_records"),
        F.concat_ws(",", *missing_headers).alias("missing_columns"),
    )
    return deliveries.withColumn("status", status)


def parse_records(records: DataFrame, file_stats: DataFrame) -> DataFrame:
    """Parse the records of the files in ``file_stats`` into raw rows, using each file's header.

    Missing columns, missing values and the trailing fields of short records become null.
    """
    positions_sql = ", ".join(
        f"INT(array_position(header, '{name}')) - 1" for name in rules.HEADER_COLUMNS
    )
    feed_window = Window.partitionBy("delivered_on", "feed").orderBy(
        file_id().asc_nulls_last(), "file"
    )
    layouts = file_stats.filter(F.col("feed").isin(*rules.FEEDS)).select(
        *FILE_KEY,
        file_id().alias("file_id"),
        F.row_number().over(feed_window).alias("file_no"),
        F.expr(f"array({positions_sql}) AS positions"),
    )
    key_columns = [*FILE_KEY, "file_id", "file_no", "record_no"]
    field_exprs = (
        f"get(cells, positions[{i}]) AS {name}"
        for i, name in enumerate(rules.SALES_COLUMNS)
    )
    return (
        lookup_join(
            records.filter("record_no > 0 AND text != ''"), layouts, FILE_KEY, "inner"
        )
        .withColumn("cells", split_cells(F.col("text")))
        .selectExpr(*key_columns, *field_exprs)
        .select(
            *key_columns,
            *(null_if_missing(name).alias(name) for name in rules.SALES_COLUMNS),
        )
        .withColumn("arrival", arrival("file_no", "record_no"))
        .drop("file_no")
    )


def extract(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the raw rows of readable deliveries and the validation results of all deliveries.

    A delivery whose status is not 'ok' is logged and skipped entirely, including its valid files.
    """
    file_stats = materialize(describe_files(records))
    checks = materialize(check_deliveries(file_stats))
    # Safe to collect: there is at most one delivery per day.
    failed_checks = checks.filter("status != 'ok'").collect()
    for check in failed_checks:
        log.warning("Delivery %s cannot be read: %s", check.delivered_on, check.status)
    readable_files = file_stats.filter(
        ~F.col("delivered_on").isin([c.delivered_on for c in failed_checks])
    )
    return parse_records(records, readable_files).drop("file"), checks
