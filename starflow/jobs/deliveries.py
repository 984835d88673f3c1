"""Jobs that process delivered files, archived in the data directory's feed_lines table."""

from pyspark.sql import DataFrame, SparkSession

from starflow.jobs import inputs
from starflow.plans.extract import check_deliveries, describe_files, extract
from starflow.plans.restore import restore_backups
from starflow.plans.star import facts_with_natural_keys
from starflow.plans.weekly_run import (
    RunResult,
    back_up_deliveries,
    transform_deliveries,
    run_landing,
)
from starflow.quality.feeds import header_changes
from starflow.runtime.parallel import run_parallel
from starflow.sources.landing import archived_records, read_landing
from starflow.sources.tables import ARCHIVED_LINES, read_input


def check_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each delivery's files are complete, well formed and have the required columns."""
    records = archived_records(read_input(spark, data_dir, ARCHIVED_LINES))
    return check_deliveries(describe_files(records))


def feed_header_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's schema drift: columns added, dropped or moved since the prior delivery."""
    records = archived_records(read_input(spark, data_dir, ARCHIVED_LINES))
    return header_changes(describe_files(records))


def extract_feed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract records from the files of all readable deliveries as 21 string columns."""
    landing_dir = inputs.init_landing_copy(
        spark, data_dir, inputs.resolve_output_dir(spark, output_dir)
    )
    raw_df, _ = extract(read_landing(spark, landing_dir))
    return raw_df.drop("arrival")


def etl_files_to_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the weekly load on the files of all valid deliveries and return the fact table."""
    return facts_with_natural_keys(
        _run_weekly_load(spark, data_dir, output_dir).snapshot.star()
    )


def etl_run_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the weekly load and return its log, with each delivery's status and key counts."""
    return _run_weekly_load(spark, data_dir, output_dir).run_log.drop("reason")


def restore_from_backups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test recovery: back up each delivery, then rebuild the fact table from backups alone."""
    output_root = inputs.resolve_output_dir(spark, output_dir)

    def write_backups() -> None:
        raw_df, _ = extract(
            read_landing(spark, inputs.init_landing_copy(spark, data_dir, output_root))
        )
        back_up_deliveries(transform_deliveries(raw_df), f"{output_root}/backups")

    warehouse, _ = run_parallel(
        spark,
        lambda: inputs.init_warehouse_copy(spark, data_dir, output_root),
        write_backups,
    )
    snapshot, _ = restore_backups(f"{output_root}/backups", warehouse)
    return facts_with_natural_keys(snapshot.star())


def _run_weekly_load(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> RunResult:
    output_root = inputs.resolve_output_dir(spark, output_dir)
    landing_dir, warehouse = run_parallel(
        spark,
        lambda: inputs.init_landing_copy(spark, data_dir, output_root),
        lambda: inputs.init_warehouse_copy(spark, data_dir, output_root),
    )
    return run_landing(spark, landing_dir, warehouse.root, f"{output_root}/backups")
