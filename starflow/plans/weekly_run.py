"""End-to-end weekly pipeline: read delivered files and write the warehouse, backups and run log.

Each delivery is a separate batch, accepted or rejected atomically. All pending deliveries are
transformed in the same passes over the data, and the accepted ones are loaded in one commit, which
is equivalent to loading them sequentially in date order. A corrected delivery loaded out of order
inserts its new keys without overwriting data from later deliveries.
"""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.model import FACTS
from starflow.operators.frames import union_all
from starflow.plans.cleaning import clean_rows
from starflow.plans.extract import extract
from starflow.plans.load import plan_load, write_changes
from starflow.plans.star import Batch, build_star, prepare_batch, merge_delivery_batches
from starflow.plans.validation import (
    cell_violations,
    reasons_by_delivery,
    unkeyed_tables,
)
from starflow.runtime.parallel import run_parallel
from starflow.runtime.scratch import materialize
from starflow.sinks.backups import write_backup
from starflow.sinks.warehouse import Snapshot, Warehouse
from starflow.sources.landing import read_landing

log = logging.getLogger(__name__)

RUN_LOG = "run_log"
RUN_LOG_SCHEMA = (
    "delivered_on date, status string, extracted_rows bigint, clean_rows bigint,"
    " inserted_keys bigint, matched_keys bigint, reason string"
)

# Builds a human-readable failure reason from a delivery's file checks.
_CHECK_REASON = """CASE status
    WHEN 'missing_feed' THEN format_string('%d MON and %d MOB files', mon_files, mob_files)
    WHEN 'malformed' THEN format_string('malformed records: %d', malformed_records)
    WHEN 'empty' THEN 'no records'
    WHEN 'missing_columns' THEN missing_columns
END"""


@dataclass(frozen=True)
class RunResult:
    """The warehouse snapshot and delivery statuses after a run."""

    snapshot: Snapshot

    @property
    def run_log(self) -> DataFrame:
        """One row per delivery ever seen, from its latest attempt."""
        return self.snapshot.read_or_empty(RUN_LOG, RUN_LOG_SCHEMA)

    @property
    def failures(self) -> dict[date, str]:
        """The status and failure reason of each delivery that was not loaded."""
        failed = sorted(self.run_log.filter("status != 'loaded'").collect())
        return {run.delivered_on: f"{run.status}: {run.reason}" for run in failed}


def run_landing(
    spark: SparkSession, landing_dir: str, warehouse_dir: str, backup_dir: str
) -> RunResult:
    """Process a landing directory, skipping loaded deliveries and retrying failed ones."""
    warehouse = Warehouse(spark, warehouse_dir)
    loaded = (
        warehouse.snapshot()
        .read_or_empty(RUN_LOG, RUN_LOG_SCHEMA)
        .filter("status = 'loaded'")
    )
    records = read_landing(
        spark, landing_dir, skip=[run.delivered_on for run in loaded.collect()]
    )
    return run_deliveries(records, warehouse, backup_dir)


def run_deliveries(
    records: DataFrame, warehouse: Warehouse, backup_dir: str
) -> RunResult:
    """Extract, transform, validate, load and back up the deliveries in ``records``.

    A failed delivery does not modify star tables, consume surrogate keys or block other deliveries.
    Every readable delivery is backed up, even if it is rejected or the load fails.
    """
    spark = warehouse.spark
    raw, checks = extract(records)
    if checks.isEmpty():
        return RunResult(warehouse.snapshot())
    batches = transform_deliveries(raw)
    snapshot, _ = run_parallel(
        spark,
        lambda: _load_valid_deliveries(batches, checks, warehouse),
        lambda: back_up_deliveries(batches, backup_dir),
    )
    return RunResult(snapshot)


def transform_deliveries(raw: DataFrame) -> Batch:
    return prepare_batch(materialize(clean_rows(raw)), split_by=["delivered_on"])


def back_up_deliveries(batches: Batch, backup_dir: str) -> None:
    write_backup(
        batches.rows.sparkSession, build_star(batches), backup_dir, batches.split_by
    )


def _load_valid_deliveries(
    batches: Batch, checks: DataFrame, warehouse: Warehouse
) -> Snapshot:
    rejections = reasons_by_delivery(
        cell_violations(unkeyed_tables(batches), batches.split_by)
    )
    for day, reason in rejections.items():
        log.warning("Delivery %s is refused: %s", day, reason)
    accepted = merge_delivery_batches(batches, but=rejections)

    def write_run_log() -> None:
        existing = txn.read_or_empty(RUN_LOG, RUN_LOG_SCHEMA)
        entries = _build_run_log(checks, rejections, batches.rows, changes[FACTS])
        txn.replace(
            RUN_LOG, existing.join(checks, "delivered_on", "anti").unionByName(entries)
        )

    with warehouse.begin("deliveries") as txn:
        changes = plan_load(accepted, txn)
        run_parallel(
            warehouse.spark, lambda: write_changes(changes, txn), write_run_log
        )
        return txn.commit()


def _build_run_log(
    checks: DataFrame, rejections: dict[date, str], clean: DataFrame, facts: DataFrame
) -> DataFrame:
    """Build one run log row per checked delivery from all clean rows and the written facts."""
    keys = clean.groupBy("delivered_on", FACTS.natural_key).agg(
        F.count("*").alias("clean_rows")
    )
    inserts = facts.filter("is_new").selectExpr("first_arrival.delivered_on", "is_new")
    counts = (
        union_all([keys, inserts], fill_absent=True)
        .groupBy("delivered_on")
        .agg(
            F.sum("clean_rows").alias("clean_rows"),
            F.count(FACTS.natural_key).alias("keys"),
            F.count("is_new").alias("inserted_keys"),
        )
    )
    rejection_reason = F.coalesce(
        *(
            F.when(F.col("delivered_on") == day, reason)
            for day, reason in rejections.items()
        ),
        F.lit(None).cast("string"),
    )
    return (
        checks.join(counts, "delivered_on", "left")
        .fillna(0)
        .withColumn("refusal", rejection_reason)
        .selectExpr(
            "delivered_on",
            "IF(status != 'ok', status, IF(refusal IS NULL, 'loaded', 'refused')) AS status",
            "IF(status = 'ok', records, 0) AS extracted_rows",
            "clean_rows",
            "inserted_keys",
            "IF(refusal IS NULL, keys - inserted_keys, 0) AS matched_keys",
            f"coalesce(refusal, {_CHECK_REASON}) AS reason",
        )
    )
