"""Small helpers for building, filtering and aggregating DataFrames."""

from collections.abc import Iterable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame], fill_absent: bool = False) -> DataFrame:
    """Union DataFrames by column name. With ``fill_absent``, missing columns become null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=fill_absent), dfs)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create a typed DataFrame that the optimizer knows is empty, so it can prune joins to it."""
    return spark.sql(
        f"SELECT CAST(NULL AS STRUCT<{schema}>) AS row WHERE false"
    ).select("row.*")


def filter_without_pushdown(df: DataFrame, condition: str) -> DataFrame:
    """Filter on expensive computed columns without triggering predicate pushdown.

    Spark pushes a plain filter down by inlining each column's expression at every reference, which
    makes cleansing four times slower. A generator that emits zero or one row is not pushed down.
    """
    return df.selectExpr(
        "*", f"explode(IF({condition}, array(0), NULL)) AS _kept"
    ).drop("_kept")


def get_max_value(df: DataFrame, column: str):
    """Return the maximum value of a column, or None if it has no non-null values."""
    return df.agg(F.max(column)).collect()[0][0]


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows that match ``condition``, counting other rows as 0."""
    return F.sum(F.when(condition, amount).otherwise(0))


def differing_fields(left: str, right: str, fields: Iterable[str]) -> Column:
    """Return the comma-separated names of the fields that differ between two struct columns."""
    diff_exprs = (
        f"IF({left}.{name} <=> {right}.{name}, NULL, '{name}')" for name in fields
    )
    return F.concat_ws(",", *map(F.expr, diff_exprs))
