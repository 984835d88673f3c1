"""Rebuild a warehouse from the weekly run's backups when the feed files are no longer available."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.model import DIMENSIONS, FACT_DIMENSIONS, FACTS, Star
from starflow.operators.frames import union_all
from starflow.operators.joins import lookup_join
from starflow.plans.load import load_batch
from starflow.plans.star import Batch, stack_members, merge_delivery_batches
from starflow.plans.validation import (
    cell_violations,
    key_violations,
    reasons_by_delivery,
)
from starflow.runtime.scratch import materialize
from starflow.sinks.backups import read_delivery_backups
from starflow.sinks.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)

_DAY = "delivered_on"

# Backups do not preserve row order, so deduplication within a delivery keeps the row that sorts
# last by these columns for each business key.
_FACT_ORDER = (_DAY, "projeto", "salestype", "pn", "invoice_number", "chave_negocio")


def restore_backups(
    backup_dir: str, warehouse: Warehouse
) -> tuple[Snapshot, dict[date, str]]:
    """Load all valid backups, oldest first, in one commit. Restoring is idempotent.

    Members are added in backup key order, so they get the same surrogate keys as in the weekly
    run. Returns the new snapshot and the reason each invalid backup was skipped.
    """
    backup = read_delivery_backups(warehouse.spark, backup_dir)
    facts = backup[FACTS]
    for table in FACT_DIMENSIONS:
        join_keys = [_DAY, table.key]
        facts = lookup_join(
            facts, backup[table].select(*join_keys, table.natural_key), join_keys
        )
        # Set orphaned foreign keys to null so they fail validation like missing keys.
        facts = facts.withColumn(
            table.key, F.nvl2(table.natural_key, table.key, F.lit(None))
        )
    facts = materialize(facts).withColumn("arrival", F.struct(*_FACT_ORDER))

    skipped = reasons_by_delivery(_find_backup_violations({**backup, FACTS: facts}))
    for delivery_date, reason in skipped.items():
        log.warning("The backup of %s is skipped: %s", delivery_date, reason)
    members = union_all(
        stack_members(backup[d], d, F.struct(_DAY, F.col(d.key).alias("key")))
        for d in DIMENSIONS
    )
    sales = facts.drop(*(table.key for table in FACT_DIMENSIONS))
    batch = merge_delivery_batches(Batch(sales, members), but=skipped)
    return load_batch(batch, warehouse, load_id="restore"), skipped


def _find_backup_violations(backup: Star) -> DataFrame:
    """Find violations that failed the weekly load or indicate a corrupt or incomplete backup."""
    dimensions = {table: backup[table] for table in DIMENSIONS}
    expected_tables = F.lit([table.name for table in backup])
    missing_tables = (
        union_all(
            df.select(_DAY, F.lit(t.name).alias("name")) for t, df in backup.items()
        )
        .groupBy(_DAY)
        .agg(F.array_except(expected_tables, F.collect_set("name")).alias("names"))
        .selectExpr(
            _DAY, "explode(names) table_name", "'*' column_name", "'absent' problem"
        )
    )
    duplicate_keys = (
        key_violations(dimensions, surrogate, [_DAY]) for surrogate in (False, True)
    )
    return union_all(
        [cell_violations(backup, [_DAY]), *duplicate_keys, missing_tables],
        fill_absent=True,
    )
