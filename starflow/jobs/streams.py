"""Streaming jobs that process the files currently available in the data directory.

Rerunning a job with the same ``output_dir`` processes only files added since the previous run.
"""

from pyspark.sql import DataFrame, SparkSession

from starflow.jobs import inputs
from starflow.model import FACTS, RESELLERS
from starflow.plans.changes import SALE_COLUMNS
from starflow.plans.star import facts_with_natural_keys
from starflow.sources.feeds import stream_feeds
from starflow.sources.tables import feed_paths
from starflow.streaming import monitors
from starflow.streaming.duplicates import track_cross_feed_duplicates
from starflow.streaming.ingest import ingest_landing
from starflow.streaming.load import load_stream
from starflow.streaming.runner import StreamJob
from starflow.streaming.spells import track_purchase_sessions


def stream_ingest_feed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append each landed file to a raw table exactly once and return a per-file summary."""
    job = _create_stream_job(spark, output_dir, "ingest")
    return ingest_landing(
        spark, inputs.init_landing_copy(spark, data_dir, job.folder), job
    ).summary()


def stream_load_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream both feeds into a copy of the stored tables and return the resulting fact table."""
    job = _create_stream_job(spark, output_dir, "load")
    warehouse = inputs.init_warehouse_copy(spark, data_dir, job.folder)
    facts_df = facts_with_natural_keys(
        load_stream(_read_raw_stream(spark, data_dir), warehouse, job).star()
    )
    is_new = inputs.is_new_row(spark, data_dir, FACTS).alias("is_new")
    return facts_df.select("chave_negocio", "fato_id", is_new, *SALE_COLUMNS)


def stream_daily_units(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track units per sales date and distributor, deduplicating re-sent lines."""
    return monitors.track_daily_units(
        _read_raw_stream(spark, data_dir),
        _create_stream_job(spark, output_dir, "units"),
    )


def stream_new_resellers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect resellers that appear in the feeds but not in the stored dimension."""
    stored_df = inputs.read_stored_table(spark, data_dir, RESELLERS)
    job = _create_stream_job(spark, output_dir, "resellers")
    return monitors.track_new_resellers(
        _read_raw_stream(spark, data_dir), stored_df, job
    )


def stream_reject_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track each distributor's reject rate over sliding four-week windows, with alerts."""
    return monitors.track_rejects(
        _read_raw_stream(spark, data_dir),
        _create_stream_job(spark, output_dir, "rejects"),
    )


def stream_cross_feed_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect sales reported by both feeds within four weeks of each other."""
    return track_cross_feed_duplicates(
        _read_raw_stream(spark, data_dir),
        _create_stream_job(spark, output_dir, "duplicates"),
    )


def stream_reseller_buying_spells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group each reseller's purchases into sessions, split by gaps of more than two weeks."""
    return track_purchase_sessions(
        _read_raw_stream(spark, data_dir),
        _create_stream_job(spark, output_dir, "spells"),
    )


def _read_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_feeds(spark, feed_paths(data_dir))


def _create_stream_job(
    spark: SparkSession, output_dir: str | None, name: str
) -> StreamJob:
    return StreamJob(f"{inputs.resolve_output_dir(spark, output_dir)}/{name}")
