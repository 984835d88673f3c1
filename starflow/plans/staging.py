"""Publish a staged fact batch whose foreign keys already reference the stored dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.model import FACT_DIMENSIONS, FACTS, Star
from starflow.operators.constraints import (
    ColumnConstraint,
    build_column_constraints,
    with_first_violation,
)
from starflow.operators.joins import lookup_join
from starflow.operators.picking import last_per_key
from starflow.plans.changes import LoadTarget, match_facts
from starflow.runtime.parallel import run_parallel
from starflow.runtime.scratch import materialize
from starflow.sinks.quarantine import Rejects, set_aside
from starflow.sinks.warehouse import Warehouse, collect_key_months

# Staged rows have every fact column except fato_id.
STAGED_RULES = build_column_constraints(FACTS.fields[1:])


def with_staging_violation(staged: DataFrame, dimensions: Star) -> DataFrame:
    """Add column_name and problem for the first fact table constraint that each row violates."""
    joined, rules = staged, list(STAGED_RULES)
    for table in FACT_DIMENSIONS:
        existing_keys = dimensions[table].selectExpr(
            table.key, f"true AS known_{table.key}"
        )
        joined = lookup_join(joined, existing_keys, [table.key])
        rules.append(
            ColumnConstraint(table.key, "unknown_key", f"known_{table.key} IS NULL")
        )
    return with_first_violation(joined, rules).select(
        *staged.columns, "column_name", "problem"
    )


def publish_staged(staged: DataFrame, warehouse: Warehouse, load_id: str) -> DataFrame:
    """Quarantine invalid rows and upsert the rest in one commit.

    Rows are deduplicated by business key, keeping the highest staged_id. Returns the written
    fact table, with a load_action of 'inserted', 'updated' or 'kept'.
    """
    draft = warehouse.begin(load_id)
    checked = materialize(with_staging_violation(staged, draft.star(months=())))
    valid_df = checked.filter("problem IS NULL").select(*staged.columns)
    invalid_df = checked.filter("problem IS NOT NULL")
    months, _ = run_parallel(
        warehouse.spark,
        lambda: collect_key_months(valid_df),
        lambda: set_aside(
            invalid_df, warehouse.quarantine_path(load_id), Rejects.STAGED
        ),
    )
    latest = last_per_key(
        valid_df,
        [FACTS.natural_key],
        "staged_id",
        F.min("staged_id").alias("first_staged_id"),
    )
    target = LoadTarget({FACTS: draft.located_facts(months)}, draft.last_fact_id)
    changes = match_facts(latest, target, "first_staged_id")
    with draft:
        draft.upsert(changes.filter("is_changed"))
        facts = draft.commit().read(FACTS.name)
    action = "CASE is_new WHEN true THEN 'inserted' WHEN false THEN 'updated' ELSE 'kept' END"
    return facts.join(
        changes.select(FACTS.key, "is_new"), FACTS.key, "left"
    ).selectExpr(*facts.columns, f"{action} AS load_action")
