"""Validate star schema tables against the warehouse constraints before writing."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starflow.model import DIMENSIONS, FACT_DIMENSIONS, FACTS, Star, Table
from starflow.operators.constraints import (
    find_violations,
    build_column_constraints,
    find_orphan_keys,
    find_duplicate_keys,
)
from starflow.operators.frames import union_all
from starflow.plans.star import Batch, select_dimension_members

_VIOLATION_COLUMNS = ("table_name", "column_name", "problem")


class ConstraintError(ValueError):
    """Raised when a load is rejected because of ``violations``. The warehouse is unchanged."""

    def __init__(self, violations: Sequence[Row]):
        details = (
            f"{v.table_name}.{v.column_name} {v.problem} ({v.bad_rows})"
            for v in violations
        )
        super().__init__(
            f"Rows break warehouse constraints: {'; '.join(sorted(details))}"
        )
        self.violations = list(violations)


def cell_violations(star: Star, split_by: Sequence[str] = ()) -> DataFrame:
    """Count not-null, length and integer range violations per table, column and problem.

    Declared columns that a table does not have yet, such as its surrogate key, are skipped.
    """

    def validate_table(table: Table, df: DataFrame) -> DataFrame:
        columns = set(df.columns)
        rules = build_column_constraints(
            field for field in table.fields if field.name in columns
        )
        return find_violations(df, rules, [*split_by, f"'{table.name}' AS table_name"])

    violations = union_all(validate_table(table, df) for table, df in star.items())
    return violations.groupBy(*split_by, *_VIOLATION_COLUMNS).agg(
        F.count("*").alias("bad_rows")
    )


def key_violations(
    star: Star, surrogate: bool = False, split_by: Sequence[str] = ()
) -> DataFrame:
    """Count rows per table with duplicate natural keys (surrogate keys if ``surrogate`` is set)."""
    key_columns = {
        table: table.key if surrogate else table.natural_key for table in star
    }
    key_values = union_all(
        star[table].selectExpr(
            *split_by,
            f"'{table.name}' AS table_name",
            f"'{key}' AS column_name",
            f"STRING({key}) AS value",
        )
        for table, key in key_columns.items()
    )
    duplicates = find_duplicate_keys(
        key_values, ["value", "table_name", "column_name", *split_by]
    )
    return (
        duplicates.withColumn("problem", F.lit("repeated"))
        .groupBy(*split_by, *_VIOLATION_COLUMNS)
        .agg(F.sum("copies").alias("bad_rows"))
    )


def orphan_facts(
    facts: DataFrame, dimensions: Star, id_col: str = FACTS.key
) -> DataFrame:
    """Return date, sales type and product keys in ``facts`` with no matching dimension row."""
    return find_orphan_keys(
        facts, {table.key: dimensions[table] for table in FACT_DIMENSIONS}, id_col
    )


def star_violations(star: Star, dimensions: Star) -> DataFrame:
    """Return column and natural key violations, plus foreign keys missing from ``dimensions``."""
    orphans = (
        orphan_facts(star[FACTS], dimensions)
        .withColumns({"table_name": F.lit(FACTS.name), "problem": F.lit("unknown_key")})
        .groupBy(*_VIOLATION_COLUMNS)
        .agg(F.sum("orphan_rows").alias("bad_rows"))
    )
    return union_all([cell_violations(star), key_violations(star), orphans])


def unkeyed_tables(batch: Batch) -> Star:
    """Return a batch's six tables without surrogate keys, which do not affect validation."""
    return {
        **{d: select_dimension_members(batch.members, d) for d in DIMENSIONS},
        FACTS: batch.rows,
    }


def batch_violations(batch: Batch) -> DataFrame:
    """Return a batch's violations and flag those that block the load.

    Only duplicate business keys are non-blocking, because the upsert resolves them.
    """
    tables = unkeyed_tables(batch)
    is_duplicate_fact = (F.col("table_name") == FACTS.name) & (
        F.col("problem") == "repeated"
    )
    violations = cell_violations(tables).unionByName(key_violations(tables))
    return violations.withColumn("blocks_load", ~is_duplicate_fact)


def reasons_by_delivery(violations: DataFrame) -> dict[date, str]:
    """Summarize violations by delivery, collecting at most one row per delivery and constraint."""
    reasons: dict[date, list[str]] = {}
    for day, *details in sorted(
        violations.select("delivered_on", *_VIOLATION_COLUMNS).collect()
    ):
        reasons.setdefault(day, []).append("{}.{} {}".format(*details))
    return {day: "; ".join(details) for day, details in reasons.items()}


def raise_on_violations(violations: DataFrame) -> None:
    """Raise ``ConstraintError`` on any violation, collecting at most one row per constraint."""
    if rows := violations.collect():
        raise ConstraintError(rows)
