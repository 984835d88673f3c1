"""Detect duplicate sales reported in both feeds.

A stream-stream join without a watermark would have unbounded state, with all rows for a key in one
task. Instead, past rows are stored in a narrow Parquet table. Each micro-batch is joined only with
the rows delivered within the matching window, using Parquet statistics to skip the rest.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.operators.joins import tiled_join
from starflow.plans.cleaning import clean_rows
from starflow.streaming.runner import StreamJob
from starflow.streaming.tables import AppendTable

_SEEN_SCHEMA = "feed string, row_id bigint, delivered_on date, chave_negocio string"
_PAIRS_SCHEMA = (
    "mon_row_id bigint, mob_row_id bigint, chave_negocio string, days_apart int,"
    " winning_feed string"
)


def cross_feed_pairs(
    mon_source_df: DataFrame, mob_source_df: DataFrame, max_days: int
) -> DataFrame:
    """Join the MON rows of one DataFrame to the MOB rows of another on the business key.

    Delivery dates are binned, so each row is compared with at most two bins within ``max_days``.
    """

    def bin_feed_rows(df: DataFrame, feed: str, tolerance_days: int) -> DataFrame:
        first_bin, last_bin = (
            f"floor((unix_date(delivered_on) + {days}) / {2 * max_days + 1})"
            for days in (-tolerance_days, tolerance_days)
        )
        return df.filter(F.col("feed") == feed.upper()).selectExpr(
            "chave_negocio",
            f"explode(sequence({first_bin}, {last_bin})) AS period",
            f"row_id AS {feed}_row_id",
            f"delivered_on AS {feed}_day",
        )

    mon_df = bin_feed_rows(mon_source_df, "mon", 0)
    mob_df = bin_feed_rows(mob_source_df, "mob", max_days)
    return (
        tiled_join(mon_df, mob_df, ["chave_negocio", "period"])
        .selectExpr(
            "mon_row_id",
            "mob_row_id",
            "chave_negocio",
            "datediff(mob_day, mon_day) AS days_apart",
            "IF(mob_day < mon_day, 'MON', 'MOB') AS winning_feed",
        )
        .filter(F.abs("days_apart") <= max_days)
    )


def track_cross_feed_duplicates(
    raw_df: DataFrame, job: StreamJob, max_days: int = 28
) -> DataFrame:
    """Return all MON/MOB pairs so far with the same key, delivered at most ``max_days`` apart."""
    seen_table = AppendTable(
        raw_df.sparkSession, f"{job.folder}/seen_keys", _SEEN_SCHEMA
    )
    duplicates_table = AppendTable(
        raw_df.sparkSession, f"{job.folder}/duplicates", _PAIRS_SCHEMA
    )
    tolerance = timedelta(days=max_days)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_table.write(batch_df, batch_id)
        new_df = seen_table.read_batch(batch_id)
        min_date, max_date = new_df.agg(
            F.min("delivered_on"), F.max("delivered_on")
        ).first()
        if min_date is None:
            return
        history_df = seen_table.read(batch_id).filter(
            F.col("delivered_on").between(min_date - tolerance, max_date + tolerance)
        )
        pairs_df = cross_feed_pairs(new_df, history_df.unionByName(new_df), max_days)
        if not history_df.isEmpty():
            pairs_df = pairs_df.unionByName(
                cross_feed_pairs(history_df, new_df, max_days)
            )
        duplicates_table.write(pairs_df, batch_id)

    keys_df = clean_rows(raw_df).select(
        "feed", "row_id", "delivered_on", "chave_negocio"
    )
    job.run(keys_df.filter("chave_negocio IS NOT NULL"), process_batch)
    return duplicates_table.read()
