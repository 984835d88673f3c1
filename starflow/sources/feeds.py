"""Read feed tables and union them into raw rows.

Every source passes raw rows to the cleaning step: feed, delivered_on, the columns that identify a
row in its source, the 21 sales columns as strings, and ``arrival``, a struct that sorts rows in
arrival order. It determines the first or last row for a key, so results are deterministic
regardless of how Spark partitions or orders the data.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow import rules
from starflow.operators.frames import union_all
from starflow.runtime.parallel import map_parallel

FEED_SCHEMA = ", ".join(
    [
        "row_id bigint",
        "delivered_on date",
        *(f"{name} string" for name in rules.SALES_COLUMNS),
    ]
)

# By default a file stream silently skips files over a week older than the newest it has seen.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


class MissingColumnsError(ValueError):
    """Raised when required sales columns are missing from every feed."""

    def __init__(self, columns: list[str]):
        super().__init__(f"No feed has the sales columns: {', '.join(columns)}")
        self.columns = columns


def arrival(*position_columns: str) -> Column:
    """Build the arrival sort key: delivery date, feed, then ``position_columns`` within the feed."""
    rank_cases = " ".join(
        f"WHEN '{feed}' THEN {rank}" for rank, feed in enumerate(rules.FEEDS)
    )
    return F.struct(
        "delivered_on",
        F.expr(f"CASE feed {rank_cases} END AS feed_rank"),
        *position_columns,
    )


def union_feeds(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Union batch or streaming DataFrames, keyed by feed name, into raw rows.

    Unknown columns are dropped, and sales columns missing from a feed are filled with nulls.
    Raises ``MissingColumnsError`` if a required column is missing from every feed.
    """
    columns_by_feed = {feed: set(df.columns) for feed, df in feeds.items()}
    covered_columns = set(rules.OPTIONAL_COLUMNS).union(*columns_by_feed.values())
    if missing_columns := [
        name for name in rules.SALES_COLUMNS if name not in covered_columns
    ]:
        raise MissingColumnsError(missing_columns)
    combined_df = union_all(
        df.selectExpr(
            f"'{feed}' AS feed",
            "row_id",
            "delivered_on",
            *(
                f"STRING({c if c in columns_by_feed[feed] else 'NULL'}) AS {c}"
                for c in rules.SALES_COLUMNS
            ),
        )
        for feed, df in feeds.items()
    )
    return combined_df.withColumn("arrival", arrival("row_id"))


def read_feeds(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Read raw rows from one Parquet table per feed."""
    return union_feeds(
        map_parallel(spark, paths, lambda feed: spark.read.parquet(paths[feed]))
    )


def stream_feeds(
    spark: SparkSession, paths: Mapping[str, str], bytes_per_batch: int = 256 * 2**30
) -> DataFrame:
    """Stream raw rows from Parquet files as they arrive in each feed's table."""

    def read_stream(path: str) -> DataFrame:
        reader = spark.readStream.schema(FEED_SCHEMA).option(
            "maxBytesPerTrigger", bytes_per_batch
        )
        # A literal path must be a directory, whereas a glob can also match a single file.
        folder, separator, name = path.rstrip("/").rpartition("/")
        return reader.options(**ANY_FILE_AGE).parquet(f"{folder}{separator}{{{name}}}")

    return union_feeds({feed: read_stream(path) for feed, path in paths.items()})
