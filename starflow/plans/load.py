"""Load a batch: append dimension members, upsert facts, commit and write backups."""

import logging
from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.model import DIMENSIONS, FACTS, TABLES, Star, Table
from starflow.operators.picking import first_per_key
from starflow.plans.arrivals import applied_since, record_arrivals
from starflow.plans.changes import LoadTarget, find_new_members, plan_changes
from starflow.plans.cleaning import clean_rows, with_load_violation
from starflow.plans.star import (
    MEMBER_KEY,
    Batch,
    build_star,
    find_members,
    first_members,
)
from starflow.runtime.parallel import map_parallel, run_parallel
from starflow.runtime.scratch import materialize
from starflow.sinks.backups import write_backup
from starflow.sinks.database import Database
from starflow.sinks.journal import Journal
from starflow.sinks.quarantine import Rejects, set_aside
from starflow.sinks.warehouse import FILE_COLUMN, Draft, Snapshot, Warehouse

log = logging.getLogger(__name__)

Result = TypeVar("Result")


def plan_load(batch: Batch, draft: Draft, by_row: bool = False) -> Star:
    """Compute a batch's changes to a draft. Raises ``ConstraintError`` if any are invalid."""
    tables = {**draft.star(months=()), FACTS: draft.located_facts(batch.months)}
    applied = applied_since(draft, batch.first_delivery)
    return plan_changes(batch, LoadTarget(tables, draft.last_fact_id, applied), by_row)


def write_changes(changes: Star, draft: Draft) -> None:
    run_parallel(
        draft.warehouse.spark,
        *(
            partial(draft.append, dimension.name, changes[dimension])
            for dimension in DIMENSIONS
        ),
        partial(draft.upsert, changes[FACTS].filter("is_changed")),
        partial(record_arrivals, changes[FACTS], draft),
    )
    log.info("Load %s has written version %d", draft.load_id, draft.version)


def write_batch(
    batch: Batch, draft: Draft, by_row: bool = False, journal: Journal | None = None
) -> None:
    """Write a batch to a draft. Nothing is written if the batch violates a constraint."""
    changes = plan_load(batch, draft, by_row)
    if journal and not journal.has_changes(draft):
        journal.record_changes(changes, draft)
    write_changes(changes, draft)


def quarantine_and_prepare_batch(clean_df: DataFrame, quarantine_dir: str) -> Batch:
    """Quarantine clean rows that violate a warehouse constraint and build a batch from the rest.

    A single pass extracts the members of valid and invalid rows for both the load and its backup.
    """
    checked = materialize(with_load_violation(clean_df), dense=True)
    flagged = checked.withColumn("is_loadable", F.isnull("problem"))
    members, _ = run_parallel(
        clean_df.sparkSession,
        lambda: materialize(find_members(flagged, ["is_loadable"])),
        lambda: set_aside(
            checked.filter("problem IS NOT NULL"), quarantine_dir, Rejects.UNLOADABLE
        ),
    )
    all_members = first_per_key(members.drop("is_loadable"), MEMBER_KEY, "arrival")
    return Batch(
        flagged.filter("is_loadable").select(clean_df.columns),
        members.filter("is_loadable").drop("is_loadable"),
        before_quarantine=Batch(checked.select(clean_df.columns), all_members),
    )


def load_batch(
    batch: Batch,
    warehouse: Warehouse,
    backup_dir: str | None = None,
    load_id: str = "batch",
    journal: Journal | None = None,
) -> Snapshot:
    """Load a batch atomically, or raise ``ConstraintError`` and leave the warehouse unchanged.

    The backup is written even if the load fails. Reloading the same batch writes no facts.
    A ``journal`` stores an extra copy of the changes so that ``resume_load`` can finish an
    interrupted load.
    """

    def load() -> Snapshot:
        with warehouse.begin(load_id) as draft:
            write_batch(batch, draft, journal=journal)
            return draft.commit()

    return _with_backup(load, batch, backup_dir, journal)


def resume_load(
    journal: Journal,
    warehouse: Warehouse,
    load_id: str = "batch",
    needs_backup: bool = True,
) -> Snapshot | None:
    """Resume an interrupted ``load_batch`` from its journal, without the original batch.

    Returns None if the batch must be reloaded: the journaled changes or a required backup are
    incomplete, or the warehouse has a newer commit.
    """
    with warehouse.begin(load_id) as draft:
        if not journal.has_changes(draft) or (
            needs_backup and not journal.has_backup()
        ):
            return None
        write_changes(journal.changes(draft), draft)
        return draft.commit()


def load_feeds(
    raw_df: DataFrame, warehouse: Warehouse, load_id: str, backup_dir: str | None = None
) -> Snapshot:
    """Clean raw rows, quarantine those that violate a constraint, and load the rest.

    Safe to retry with the same ``load_id`` after a failure at any point.
    """
    batch = quarantine_and_prepare_batch(
        clean_rows(raw_df), warehouse.quarantine_path(load_id)
    )
    return load_batch(batch, warehouse, backup_dir, load_id)


def append_dimension(
    loadable: DataFrame, warehouse: Warehouse, dimension: Table
) -> Snapshot:
    """Append new members from ``loadable`` to one dimension. Existing members are never updated."""
    with warehouse.begin(dimension.name) as draft:
        members = first_members(loadable, dimension)
        stored = draft.read(dimension.name)
        draft.append(dimension.name, find_new_members(members, stored, dimension))
        return draft.commit()


def publish_batch(
    batch: Batch, database: Database, backup_dir: str | None = None
) -> None:
    """Load a batch like ``load_batch``, but into a database, creating its tables if needed.

    The database does not track arrival order, so the last batch published takes precedence.
    """

    def read_target_table(table: Table) -> DataFrame:
        if table is FACTS:
            return database.matching_facts(batch.rows).withColumn(
                FILE_COLUMN, F.lit(FACTS.name)
            )
        return materialize(database.read(table).select(table.key, table.natural_key))

    def publish() -> None:
        database.create_tables()
        _, last_fact_id = database.key_range(FACTS)
        changes = plan_changes(
            batch,
            LoadTarget(
                map_parallel(database.spark, TABLES, read_target_table), last_fact_id
            ),
        )
        database.apply({**changes, FACTS: changes[FACTS].filter("is_changed")})

    _with_backup(publish, batch, backup_dir)


def _with_backup(
    load: Callable[[], Result],
    batch: Batch,
    backup_dir: str | None,
    journal: Journal | None = None,
) -> Result:
    if backup_dir is None:
        return load()
    spark = batch.rows.sparkSession
    full_batch = batch.before_quarantine or batch

    def back_up() -> None:
        write_backup(spark, build_star(full_batch), backup_dir)
        if journal:
            journal.record_backup()

    return run_parallel(spark, load, back_up)[0]
