"""Database-style constraint checks, implemented as queries that return the violations."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.model import Field
from starflow.operators.frames import union_all

INT_MIN, INT_MAX = -(2**31), 2**31 - 1


@dataclass(frozen=True)
class ColumnConstraint:
    """A single-column constraint. The last three attributes are row-level SQL expressions."""

    column: str
    problem: str
    is_broken: str
    measured: str = "NULL"
    allowed: str = "NULL"

    @property
    def finding(self) -> str:
        return (
            f"struct('{self.column}' AS column_name, '{self.problem}' AS problem,"
            f" BIGINT({self.measured}) AS measured, BIGINT({self.allowed}) AS allowed)"
        )


def build_column_constraints(fields: Iterable[Field]) -> list[ColumnConstraint]:
    """Build the 'is_null', 'too_long' and 'out_of_range' constraints for ``fields``, in order."""
    constraints = []
    for field in fields:
        name = field.name
        if field.required:
            constraints.append(ColumnConstraint(name, "is_null", f"{name} IS NULL"))
        if field.limit is not None:
            length = f"char_length({name})"
            limit = str(field.limit)
            # The cheap byte-length check avoids counting code points for nearly all values.
            too_long = f"(octet_length({name}) > {limit} AND {length} > {limit})"
            constraints.append(
                ColumnConstraint(name, "too_long", too_long, length, limit)
            )
        if field.type == "int":
            out_of_range = f"{name} NOT BETWEEN {INT_MIN} AND {INT_MAX}"
            bound = f"IF({name} < 0, {INT_MIN}, {INT_MAX})"
            constraints.append(
                ColumnConstraint(name, "out_of_range", out_of_range, name, bound)
            )
    return constraints


def any_violation_sql(constraints: Sequence[ColumnConstraint]) -> str:
    """Return a SQL predicate that is true if any constraint is violated, else false or null."""
    return " OR ".join(constraint.is_broken for constraint in constraints)


def find_violations(
    df: DataFrame,
    constraints: Sequence[ColumnConstraint],
    keep_cols: Sequence[str] = (),
) -> DataFrame:
    """Return one row per violation: ``keep_cols``, column_name, problem, measured and allowed."""
    violation_exprs = ", ".join(
        f"IF({c.is_broken}, {c.finding}, NULL)" for c in constraints
    )
    return (
        df.filter(any_violation_sql(constraints))
        .selectExpr(*keep_cols, f"inline(array({violation_exprs}))")
        .filter("problem IS NOT NULL")
    )


def with_first_violation(
    df: DataFrame, constraints: Sequence[ColumnConstraint]
) -> DataFrame:
    """Add column_name and problem for each row's first violation. Both are null for valid rows."""

    def build_case_expr(attribute: str) -> Column:
        cases = (
            f"WHEN {c.is_broken} THEN '{getattr(c, attribute)}'" for c in constraints
        )
        return F.expr(f"CASE {' '.join(cases)} END")

    return df.withColumns(
        {
            "column_name": build_case_expr("column"),
            "problem": build_case_expr("problem"),
        }
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys with their row count in ``copies``. Keys with nulls are ignored."""
    key_counts = (
        df.dropna(subset=list(keys)).groupBy(*keys).agg(F.count("*").alias("copies"))
    )
    return key_counts.filter("copies > 1")


def find_orphan_keys(
    df: DataFrame, parents: Mapping[str, DataFrame], row_id: str
) -> DataFrame:
    """Find foreign key values missing from ``parents``, a mapping of key column to parent table.

    Returns column_name, missing_key, orphan_rows and the lowest ``row_id`` as first_id. Rows are
    aggregated by value before the join, so one scan covers all keys and hot values cause no skew.
    """
    referenced_keys = (
        df.unpivot(row_id, list(parents), "column_name", "missing_key")
        .filter("missing_key IS NOT NULL")
        .groupBy("column_name", "missing_key")
        .agg(F.count("*").alias("orphan_rows"), F.min(row_id).alias("first_id"))
    )
    parent_keys = union_all(
        parent.selectExpr(f"'{key}' AS column_name", f"{key} AS missing_key")
        for key, parent in parents.items()
    )
    return referenced_keys.join(
        parent_keys, ["column_name", "missing_key"], "left_anti"
    )
