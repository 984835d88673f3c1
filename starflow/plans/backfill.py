"""Backfill pending deliveries and record each one's change counts in a ledger.

Loading deliveries one at a time would repeatedly rewrite the same files. Keys are assigned in order
of first appearance and values come from the latest record, so a single combined load produces the
same warehouse. The ledger is built by comparing each delivery's version of a sale with the
previous version.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.model import FACTS, Star
from starflow.operators.picking import last_per_key
from starflow.plans.arrivals import applied_since, is_superseded
from starflow.plans.changes import sale_values_struct, select_stored_sales
from starflow.plans.cleaning import clean_rows
from starflow.plans.load import quarantine_and_prepare_batch, write_batch
from starflow.runtime.parallel import run_parallel
from starflow.sinks.warehouse import Warehouse

LEDGER = "delivery_ledger"
LEDGER_SCHEMA = (
    "delivered_on date, loadable_rows bigint, inserted_keys bigint, updated_keys bigint,"
    " unchanged_keys bigint, facts_after bigint"
)


def count_delivery_changes(
    loadable_df: DataFrame, stored: Star, applied_keys: DataFrame
) -> DataFrame:
    """Count loadable rows and inserted, updated and unchanged keys per delivery.

    A key counts as unchanged if ``applied_keys`` shows that a later delivery already applied it.
    """
    versions = last_per_key(
        loadable_df.select(
            "chave_negocio",
            "delivered_on",
            "arrival",
            sale_values_struct().alias("sale"),
        ),
        ["chave_negocio", "delivered_on"],
        "arrival",
        F.count("*").alias("copies"),
    )
    # After deduplication, each key has at most one row per delivery, however often it was sent.
    history_window = Window.partitionBy("chave_negocio").orderBy("delivered_on")
    previous_sale = F.coalesce(F.lag("sale").over(history_window), "stored")
    return (
        versions.join(select_stored_sales(stored), "chave_negocio", "left")
        .join(applied_keys, "chave_negocio", "left")
        .withColumn(
            "before", F.when(is_superseded(), F.col("sale")).otherwise(previous_sale)
        )
        .groupBy("delivered_on")
        .agg(
            F.sum("copies").alias("loadable_rows"),
            F.count_if(F.isnull("before")).alias("inserted_keys"),
            F.count_if(F.col("before") != F.col("sale")).alias("updated_keys"),
            F.count_if(F.col("before") == F.col("sale")).alias("unchanged_keys"),
        )
    )


def backfill(
    raw_df: DataFrame, warehouse: Warehouse, deliveries_per_commit: int | None = None
) -> DataFrame:
    """Load the deliveries not yet in the ledger, oldest first, and return the ledger.

    Ledger rows are committed with their load, so a restart resumes from the last commit.
    ``deliveries_per_commit`` limits the work lost on failure; the default is a single commit.
    """
    ledger = warehouse.snapshot().read_or_empty(LEDGER, LEDGER_SCHEMA)
    pending = (
        raw_df.select("delivered_on")
        .distinct()
        .join(ledger, "delivered_on", "left_anti")
    )
    delivery_dates = sorted(day for (day,) in pending.collect())
    batch_size = deliveries_per_commit or max(len(delivery_dates), 1)
    for start in range(0, len(delivery_dates), batch_size):
        _load_deliveries(raw_df, delivery_dates[start : start + batch_size], warehouse)
    return warehouse.snapshot().read_or_empty(LEDGER, LEDGER_SCHEMA)


def _load_deliveries(
    raw_df: DataFrame, delivery_dates: list[date], warehouse: Warehouse
) -> None:
    transaction = warehouse.begin(f"backfill-{delivery_dates[0]}")
    base_snapshot = warehouse.snapshot(transaction.version - 1)
    cleaned_df = clean_rows(raw_df.filter(F.col("delivered_on").isin(delivery_dates)))
    batch = quarantine_and_prepare_batch(
        cleaned_df, warehouse.quarantine_path(transaction.load_id)
    )

    def write_ledger() -> None:
        applied_keys = applied_since(base_snapshot, delivery_dates[0])
        change_counts = count_delivery_changes(
            batch.rows, base_snapshot.star(batch.months), applied_keys
        )
        date_spine = warehouse.spark.range(1).select(
            F.explode(F.lit(delivery_dates)).alias("delivered_on")
        )
        # An unpartitioned window is safe here because there is only one row per delivery.
        cumulative_inserts = F.sum("inserted_keys").over(Window.orderBy("delivered_on"))
        entries = date_spine.join(change_counts, "delivered_on", "left").fillna(0)
        base_fact_count = base_snapshot.read(FACTS.name).count()
        transaction.append(
            LEDGER,
            entries.withColumn("facts_after", cumulative_inserts + base_fact_count),
        )

    with transaction:
        run_parallel(
            warehouse.spark, lambda: write_batch(batch, transaction), write_ledger
        )
        transaction.commit()
