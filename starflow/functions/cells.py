"""Missing-value handling, numeric parsing and normalization for raw string columns."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from starflow import rules

# Spark's cast also accepts "5d", "0x1p3" and "Infinity", so validate against this pattern first.
NUMERIC_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"

_BIGINT_BOUND = float(2**63)


def to_sql_list(values: Iterable[str]) -> str:
    """Format strings as a parenthesized SQL list.

    Parsing one expression is much faster than making a JVM call per literal.
    """
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return "(" + ", ".join(f"'{value}'" for value in escaped) + ")"


def null_if_missing(name: str) -> Column:
    """Replace missing-value placeholders in the named string column with null."""
    return F.expr(
        f"IF(`{name}` IN {to_sql_list(rules.MISSING_SPELLINGS)}, NULL, `{name}`)"
    )


def parse_double(cell: Column) -> Column:
    """Parse decimal or scientific notation as a double; return null for anything else."""
    return F.when(cell.rlike(NUMERIC_PATTERN), cell.try_cast("double"))


def parse_bigint(cell: Column) -> Column:
    """Parse a bigint, truncating toward zero; return null if non-numeric or on 64-bit overflow."""
    number = parse_double(cell)
    return F.when(number < _BIGINT_BOUND, cell.try_cast("double").try_cast("bigint"))


def quantity(cell: Column) -> Column:
    """Parse units sold. Product returns stay negative, and unparseable values default to 0."""
    return F.coalesce(parse_bigint(cell), F.lit(0))


def fold_code(code: Column) -> Column:
    """Normalize a code by trimming regular and non-breaking spaces and uppercasing a-z."""
    return F.translate(
        F.btrim(code, F.lit(" \u00a0")), ascii_lowercase, ascii_uppercase
    )


def fold_name(name: Column) -> Column:
    """Trim and lowercase a name; return null if the result is empty."""
    return F.nullif(F.lower(F.trim(name)), F.lit(""))
