"""Compute the changes a load makes to a stored star schema, separately from writing them.

The same changes can be applied to a Parquet warehouse or a database. They are deterministic, so
retrying a failed load assigns the same surrogate keys.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.model import DIMENSIONS, FACT_VALUE_COLUMNS, FACTS, Star, Table
from starflow.operators.frames import differing_fields, get_max_value, union_all
from starflow.operators.joins import split_by_key_bitmap
from starflow.operators.numbering import number_rows
from starflow.plans.arrivals import is_superseded
from starflow.plans.cleaning import current_sales
from starflow.plans.star import (
    MEMBER_KEY,
    Batch,
    assign_surrogate_keys,
    with_attributes,
    with_fact_keys,
)
from starflow.plans.validation import cell_violations, raise_on_violations
from starflow.runtime.parallel import run_parallel
from starflow.sinks.warehouse import FILE_COLUMN

# The clean columns that define a fact, in the order in which changes are reported.
SALE_COLUMNS = ("salesdate", "salestype", "pn", "qty", "invoice_number", "projeto")


@dataclass(frozen=True)
class LoadTarget:
    """The target star schema of a load.

    Only the dimension keys and the candidate facts, with their file locations, are required.
    ``applied`` identifies the source row last applied to each of those facts, where known.
    """

    tables: Star
    last_fact_id: int | None
    applied: DataFrame | None = None


def find_new_members(
    members: DataFrame, stored: DataFrame, dimension: Table
) -> DataFrame:
    """Return members missing from ``stored``, keyed after its maximum key in arrival order."""
    new_members = members.join(
        stored.select(dimension.natural_key), dimension.natural_key, "left_anti"
    )
    max_key = get_max_value(stored, dimension.key) or 0
    return dimension.conform(
        number_rows(new_members, ["arrival"], dimension.key, after=max_key)
    )


def plan_members(batch: Batch, stored: Star) -> Star:
    """Return the batch's new members for all five dimensions, with surrogate keys assigned."""
    existing_keys = union_all(
        stored[d]
        .selectExpr(f"'{d.name}'", f"STRING({d.natural_key})", d.key)
        .toDF(*MEMBER_KEY, "id")
        for d in DIMENSIONS
    )
    max_keys, new_members = run_parallel(
        existing_keys.sparkSession,
        lambda: dict(existing_keys.groupBy("dimension").agg(F.max("id")).collect()),
        lambda: assign_surrogate_keys(
            batch.members.join(existing_keys, list(MEMBER_KEY), "left_anti")
        ),
    )
    return {
        d: d.conform(
            new_members[d].withColumn(d.key, F.col(d.key) + max_keys.get(d.name, 0))
        )
        for d in DIMENSIONS
    }


def match_facts(facts: DataFrame, target: LoadTarget, order_column: str) -> DataFrame:
    """Match facts to the target, adding fato_id, is_new, is_changed and the stored fact's file.

    ``facts`` must have one row per business key. Existing keys keep their ID. New keys are
    numbered after the last fact ID, ordered by ``order_column``.
    """
    stored = target.tables[FACTS].select(
        FACTS.natural_key,
        FACTS.key,
        FILE_COLUMN,
        F.struct(*FACT_VALUE_COLUMNS).alias("stored"),
    )
    is_new = F.isnull(FACTS.key)
    is_unchanged = F.expr(
        " AND ".join(f"{name} <=> stored.{name}" for name in FACT_VALUE_COLUMNS)
    )
    matched = (
        facts.join(stored, FACTS.natural_key, "left")
        .withColumns({"is_new": is_new, "is_changed": is_new | ~is_unchanged})
        .drop("stored")
    )
    # Sort new keys first so their IDs are contiguous and one materialized table can hold both
    # new and existing facts.
    order = [F.desc("is_new"), order_column]
    numbered = number_rows(matched, order, "_id", target.last_fact_id or 0, dense=True)
    return numbered.withColumn(FACTS.key, F.coalesce(FACTS.key, "_id")).drop("_id")


def plan_changes(batch: Batch, target: LoadTarget, by_row: bool = False) -> Star:
    """Return the dimension members to append and the batch's latest fact per business key.

    Keys already written by a later delivery are skipped. With ``by_row``, so are keys written by a
    later row of the same delivery. Facts include the ``match_facts`` columns, the row's arrival
    and the key's first_arrival. Raises ``ConstraintError`` if a row violates a constraint.
    """
    stored = target.tables
    new_members = plan_members(batch, stored)
    dimensions = {
        d: union_all([stored[d], new_members[d]], fill_absent=True) for d in DIMENSIONS
    }
    facts = current_sales(
        with_fact_keys(batch.rows, dimensions), *FACT_VALUE_COLUMNS
    ).drop("versions")
    if target.applied is not None:
        facts = facts.join(target.applied, FACTS.natural_key, "left").filter(
            ~is_superseded(by_row)
        )
    candidates, _ = split_by_key_bitmap(
        stored[FACTS], batch.rows, FACTS.natural_key, batch.row_count
    )
    target = replace(target, tables={FACTS: candidates})
    changes = {**new_members, FACTS: match_facts(facts, target, "first_arrival")}
    # Cell-level checks suffice: keys are already deduplicated and unmatched foreign keys are null.
    raise_on_violations(cell_violations(changes))
    return changes


def select_stored_sales(stored: Star) -> DataFrame:
    """Return stored facts as chave_negocio, fato_id and a ``stored`` struct of the sale columns."""
    denormalized = with_attributes(stored[FACTS], stored, SALE_COLUMNS)
    return denormalized.select(
        FACTS.natural_key, FACTS.key, sale_values_struct().alias("stored")
    )


def sale_values_struct() -> Column:
    """Return the sale columns as a struct. Struct comparison treats null fields as equal."""
    return F.struct(*SALE_COLUMNS)


def preview_changes(loadable: DataFrame, stored: Star) -> DataFrame:
    """Return each business key's action ('insert', 'update' or 'unchanged') and changed columns."""
    column_diff = F.when(
        F.isnotnull(FACTS.key), differing_fields("sale", "stored", SALE_COLUMNS)
    )
    action = (
        F.when(column_diff.isNull(), "insert")
        .when(column_diff == "", "unchanged")
        .otherwise("update")
    )
    return (
        current_sales(loadable, *SALE_COLUMNS)
        .withColumn("sale", sale_values_struct())
        .join(select_stored_sales(stored), FACTS.natural_key, "left")
        .select(
            FACTS.natural_key,
            action.alias("load_action"),
            FACTS.key,
            column_diff.alias("changed_columns"),
        )
    )
