"""Per-key deduplication and top-N. Rows are reduced map-side first, so hot keys cause no skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: str, *aggs: Column
) -> DataFrame:
    """Return the full row with the lowest ``order`` per key, nulls included, plus ``aggs``."""
    return _select_row_per_key(F.min, df, keys, order, aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: str, *aggs: Column
) -> DataFrame:
    """Return the full row with the highest ``order`` per key, nulls included, plus ``aggs``."""
    return _select_row_per_key(F.max, df, keys, order, aggs)


def _select_row_per_key(
    agg_func: Callable[[Column], Column],
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    aggs: Sequence[Column],
) -> DataFrame:
    # Structs compare field by field, so putting the order column first selects the whole row by it.
    row_struct = F.struct(
        order, *(name for name in df.columns if name not in (*keys, order))
    )
    aggregated = df.groupBy(*keys).agg(agg_func(row_struct).alias("_row"), *aggs)
    return aggregated.select("*", "_row.*").drop("_row")


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the row number filter within each task before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
