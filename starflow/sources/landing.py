"""Readers for the landing folder, where deliveries arrive as ``<yyyy-MM-dd>/<feed>/<file>``.

A file is either a regular file or a folder of consecutive part files. Folder names may also use the
Hive-style ``delivered_on=``, ``feed=`` and ``file_id=`` prefixes. Files with numeric names, such as
``7.csv``, are loaded first in numeric order, followed by all others in name order.

Every reader returns file records: delivered_on, feed, file (its path), record_no and text.
"""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.operators.frames import empty_frame, union_all
from starflow.operators.numbering import position_in_partition
from starflow.runtime import files
from starflow.sources.delimited import (
    BYTE_ORDER_MARK,
    TEXT_OPTIONS,
    assemble_records,
    lines_with_file_metadata,
)
from starflow.sources.feeds import ANY_FILE_AGE

FILE_KEY = ("delivered_on", "feed", "file")

_LANDING_PATH_PATTERN = (
    r"(.*/(?:delivered_on=)?(\d{4}-\d\d-\d\d)/(?:feed=)?([^/]+)/[^/]+)(?:/[^/]+)?\z"
)


def file_id() -> Column:
    """Parse the name in ``file`` as a number, or null. It orders files but need not be unique."""
    number = F.regexp_extract(
        "file", r"(?:\A|/)(?:file_id=)?(-?\d+)(?:\.csv(?:\.\w+)?)?\z", 1
    )
    return number.try_cast("bigint")


def _decode_path(path: Column) -> Column:
    """URL-decode a path. Spark reports URIs, whose escapes sort differently from the file names."""
    return F.coalesce(F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))), path)


def _scan(spark: SparkSession, paths: list[str]) -> DataFrame:
    if not paths:
        return empty_frame(spark, "path string, split_start bigint, line string")
    return lines_with_file_metadata(spark.read.options(**TEXT_OPTIONS).text(paths))


def parse_landing_records(lines_df: DataFrame) -> DataFrame:
    """Parse lines with file metadata into records, ignoring paths outside the landing layout."""
    file, delivery_date, feed = (
        F.regexp_extract("path", _LANDING_PATH_PATTERN, group) for group in (1, 2, 3)
    )
    file_key_exprs = dict(
        zip(FILE_KEY, (delivery_date.try_cast("date"), feed, _decode_path(file)))
    )
    return assemble_records(lines_df, file_key_exprs).filter("delivered_on IS NOT NULL")


def read_landing(
    spark: SparkSession, landing_dir: str, skip: Collection[date] = ()
) -> DataFrame:
    """Read the records of all deliveries except those in ``skip``, whose folders are not listed."""
    skipped_dates = {day.isoformat() for day in skip}
    folders = [
        f"{landing_dir}/{name}"
        for name in files.list_names(spark, landing_dir)
        if not name.startswith(("_", "."))
        and name.removeprefix("delivered_on=") not in skipped_dates
    ]
    return parse_landing_records(_scan(spark, folders))


def read_delivery(
    spark: SparkSession, paths: Mapping[str, str], delivered_on: date
) -> DataFrame:
    """Read one delivery's records from one path per feed. A missing path means a missing feed."""
    delivery_date = F.lit(delivered_on)
    file = _decode_path(F.col("path"))
    feed_dfs = (
        assemble_records(
            _scan(spark, [path]),
            dict(zip(FILE_KEY, (delivery_date, F.lit(feed), file))),
        )
        for feed, path in paths.items()
        if files.exists(spark, path)
    )
    # A placeholder row with no feed ensures the delivery is checked and reported even without files.
    placeholder_df = spark.range(1).select(
        delivery_date, F.lit(""), F.lit(""), "id", F.lit("")
    )
    return union_all([placeholder_df.toDF(*FILE_KEY, "record_no", "text"), *feed_dfs])


def stream_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream lines with file metadata. Files and folders of part files must arrive atomically."""
    return lines_with_file_metadata(
        spark.readStream.options(**TEXT_OPTIONS, **ANY_FILE_AGE).text(landing_dir)
    )


def archived_records(archive_df: DataFrame) -> DataFrame:
    """Convert archived file text to file records. Here record_no is only a sort key."""
    records_df = archive_df.selectExpr(
        "delivered_on", "feed", "STRING(file_id)", "line_id", "line_text"
    )
    return records_df.toDF(*FILE_KEY, "record_no", "text")


def restore_landing(archive_df: DataFrame, landing_dir: str) -> None:
    """Atomically write archived file text to a new landing folder.

    Large files are written in parallel as multiple part files.
    """
    partition_columns = ["delivered_on", "feed", "file_id"]
    text = F.col("line_text")
    # Readers strip a BOM at the start of a part file. Prepend an empty line to keep one that is data.
    has_leading_bom = (position_in_partition() == 0) & text.startswith(BYTE_ORDER_MARK)
    with files.publishing_folder(archive_df.sparkSession, landing_dir) as staging_dir:
        (
            archive_df.repartitionByRange(*partition_columns, "line_id")
            .sortWithinPartitions(*partition_columns, "line_id")
            .select(
                *partition_columns,
                F.concat(F.when(has_leading_bom, "\n").otherwise(""), text),
            )
            .write.partitionBy(*partition_columns)
            .text(staging_dir, lineSep="\n")
        )
