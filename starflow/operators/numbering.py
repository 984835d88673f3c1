"""Gapless row numbers and running totals over a whole table, without a single-partition window.

Rows are range-partitioned, and each partition is offset by the total of the preceding ones. Only
one total per partition is collected. Partitions are materialized because Spark picks range bounds
by sampling, and the totals and rows must come from the same partitioning.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow.operators.frames import union_all
from starflow.operators.joins import lookup_join
from starflow.runtime.scratch import materialize, materialize_partitions

# Rows whose IDs differ only in this many low bits are numbered by the same task.
_BLOCK_BITS = 16


def position_in_partition() -> Column:
    """Return the 0-based index in a partition: ``monotonically_increasing_id``'s low 33 bits."""
    return F.monotonically_increasing_id().bitwiseAND(2**33 - 1)


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str,
    after: int = 0,
    **storage_options: bool,
) -> DataFrame:
    """Add a row number column ``name``, starting at ``after`` + 1. ``order`` must have no ties.

    The sorted rows are materialized, with ``storage_options`` passed to ``materialize``.
    """
    partitioned = materialize(
        _range_partition_and_sort(df, order, name), **storage_options
    )
    sizes = dict(partitioned.groupBy("_slice").count().collect())
    return partitioned.withColumn(
        name, F.col(name) + _partition_offset(sizes, after + 1)
    ).drop("_slice")


def number_rows_by_part(
    df: DataFrame,
    part: str,
    order: Sequence[str],
    name: str,
    group_cols: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Return a materialized DataFrame per value of ``part``, each numbered from 1, using one sort.

    With ``group_cols``, numbering restarts in each group. The part and group columns must have low
    cardinality, as dates do.
    """
    parts = materialize_partitions(
        _range_partition_and_sort(df, [part, *group_cols, *order], name), part
    )
    if not parts:
        return {}
    group_key = F.concat_ws("/", *group_cols)
    labelled = union_all(
        part_df.withColumn(part, F.lit(label)) for label, part_df in parts.items()
    )
    group_stats = labelled.groupBy(part, "_slice", group_key.alias("group")).agg(
        F.min(name).alias("first"), F.count("*").alias("size")
    )
    offsets = defaultdict(dict)
    group_starts = defaultdict(dict)
    totals = Counter()
    for label, index, key, first_position, size in sorted(
        group_stats.collect(), key=itemgetter("_slice", "first")
    ):
        offsets[label].setdefault(index, totals[label] - first_position + 1)
        group_starts[label].setdefault(key, totals[label])
        totals[label] += size

    def build_row_number(label: str) -> Column:
        partition_offsets = (
            offsets[label].get(index, 0) for index in range(max(offsets[label]) + 1)
        )
        group_offsets = F.from_json(
            F.lit(json.dumps(group_starts[label])), "map<string, bigint>"
        )
        return (
            F.col(name)
            + _value_for_partition(partition_offsets)
            - group_offsets[group_key]
        )

    return {
        label: part_df.withColumn(name, build_row_number(label)).drop("_slice")
        for label, part_df in parts.items()
    }


def number_rows_by_group(
    df: DataFrame, group_cols: Sequence[str], order: Sequence[Column | str], name: str
) -> DataFrame:
    """Number rows like ``number_rows``, restarting at 1 per group. A group may span many tasks."""
    numbered = number_rows(df, [*group_cols, *order], name)
    group_starts = numbered.groupBy(*group_cols).agg(F.min(name).alias("_start"))
    joined = lookup_join(numbered, group_starts, group_cols, null_safe=True)
    return joined.withColumn(name, F.col(name) - F.col("_start") + 1).drop("_start")


def number_rows_by_id(
    df: DataFrame, leading_cols: Sequence[str], row_id: str, name: str
) -> DataFrame:
    """Number rows from 1 by ``leading_cols``, then by an integer ``row_id`` unique within them.

    ID ranges form blocks of bounded size without sampling, so wide rows are shuffled once and
    never materialized.
    """
    block_key = F.struct(
        *leading_cols, F.shiftright(row_id, _BLOCK_BITS).alias("high_bits")
    )
    with_block = df.withColumn("_block", block_key)
    block_sizes = with_block.groupBy("_block").count()
    offsets = running_totals(
        block_sizes, ["_block"], {"_end": F.col("count")}
    ).selectExpr("_block", "_end - count AS _start")
    position = F.row_number().over(Window.partitionBy("_block").orderBy(row_id))
    numbered = with_block.join(offsets, "_block").withColumn(
        name, F.col("_start") + position
    )
    return numbered.drop("_block", "_start")


def running_totals(
    df: DataFrame, order: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a cumulative sum, including the current row, for each named integer amount."""
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("_slice", F.spark_partition_id())
    )
    sum_exprs = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    totals = partitioned.groupBy("_slice").agg(*sum_exprs).collect()
    window = (
        Window.partitionBy("_slice")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_cols = {
        name: F.sum(amount).over(window)
        + _partition_offset({t["_slice"]: t[name] for t in totals})
        for name, amount in amounts.items()
    }
    return partitioned.withColumns(cumulative_cols).drop("_slice")


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str], name: str
) -> DataFrame:
    return (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({"_slice": F.spark_partition_id(), name: position_in_partition()})
    )


def _partition_offset(totals: Mapping[int, int], initial: int = 0) -> Column:
    preceding_totals = (
        totals.get(index) or 0 for index in range(max(totals, default=0))
    )
    return _value_for_partition(accumulate(preceding_totals, initial=initial))


def _value_for_partition(values: Iterable[int]) -> Column:
    return F.expr(f"array({', '.join(f'{value}L' for value in values)})[_slice]")
