"""Skew-resistant equi-joins that balance work across tasks for any key distribution."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow.operators.frames import union_all
from starflow.runtime.scratch import materialize
from starflow.runtime.sizing import fits_broadcast, needs_shuffle, shuffle_partitions

# Hot keys are found by counting rows in hash buckets: this many per shuffle partition, up to a cap.
_BUCKETS_PER_PARTITION = 32
_MAX_BUCKETS = 2**16

# Approximate number of rows from each side in one tile of a many-to-many join.
TILE_ROWS = 2_000

# The key filter is built from Spark's fixed-size bitmaps and is capped at 16 MiB.
_BITMAP_BITS = 2**15
_BITS_PER_KEY = 16
_MAX_BITMAPS = 2**12


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df``, which has few rows per key.

    The lookup table is broadcast if it is small enough. Otherwise, a first pass counts the keys in
    ``df``, which is materialized if it needs a shuffle so that the shuffle runs only once. Hot keys
    are then salted across several tasks, and only the lookup rows in those keys' hash buckets are
    replicated.

    ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. With ``null_safe``, null matches null.
    """
    join_keys = list(on)
    if fits_broadcast(lookup_df):
        lookup_df = F.broadcast(lookup_df)
    else:
        df = materialize(df) if needs_shuffle(df) else df
        if (num_salts := _salts_per_key(df, join_keys)) is not None:
            df = df.withColumn(
                "_salt", F.pmod(_row_hash(df, join_keys), num_salts).cast("int")
            )
            lookup_df = lookup_df.withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
            )
            join_keys.append("_salt")
    if not null_safe:
        return df.join(lookup_df, join_keys, how).drop("_salt")
    aliases = {key: f"_table_{key}" for key in join_keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        "_salt", *aliases.values()
    )


def _row_hash(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return a per-row hash for salting that, unlike a random number, is stable on task retry."""
    bigint_cols, string_cols = (
        [name for name, dtype in df.dtypes if dtype == target_type and name not in keys]
        for target_type in ("bigint", "string")
    )
    return F.xxhash64(F.spark_partition_id(), *(bigint_cols or string_cols))


def _salts_per_key(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return each key's salt count, proportional to its row count, or None if no key is hot."""
    num_partitions = shuffle_partitions(df)
    # Cast to string so that equal keys have the same hash even if one side has a wider type.
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
    bucket = F.pmod(
        key_hash, F.lit(min(_BUCKETS_PER_PARTITION * num_partitions, _MAX_BUCKETS))
    )
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    rows_per_salt = sum(bucket_sizes.values()) / num_partitions / 4
    hot_buckets = [
        f"{b}, {math.ceil(n / rows_per_salt)}"
        for b, n in bucket_sizes.items()
        if n > rows_per_salt
    ]
    if not hot_buckets:
        return None
    return F.coalesce(
        F.try_element_at(F.expr(f"map({', '.join(hot_buckets)})"), bucket), F.lit(1)
    )


def split_by_key_bitmap(
    df: DataFrame, keys_df: DataFrame, on: str, key_count: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``keys_df`` and rows that can't.

    Only the first result needs an exact join. Key hashes are broadcast as a bitmap filter of
    bounded size, so a very large key set only adds false positives. ``keys_df`` is read twice
    unless the caller passes ``key_count``, which is only used to size the filter.
    """
    if fits_broadcast(df):
        return df, df.filter("false")
    if key_count is None:
        key_count = keys_df.count()
    num_bitmaps = min(key_count * _BITS_PER_KEY // _BITMAP_BITS + 1, _MAX_BITMAPS)
    key_hash = F.xxhash64(F.col(on).cast("string"))
    position_cols = {
        "_bitmap": F.pmod(F.shiftright(key_hash, 32), F.lit(num_bitmaps)),
        "_bit": F.pmod(key_hash, F.lit(_BITMAP_BITS)),
    }
    bitmaps = (
        keys_df.withColumns(position_cols)
        .groupBy("_bitmap")
        .agg(F.expr("bitmap_construct_agg(_bit) _set"))
    )
    byte_expr = "INT(conv(hex(substring(_set, INT(_bit DIV 8) + 1, 1)), 16, 10))"
    is_set = F.expr(f"bit_get({byte_expr}, INT(_bit % 8)) <=> 1")
    joined = df.withColumns(position_cols).join(F.broadcast(bitmaps), "_bitmap", "left")
    return joined.filter(is_set).select(df.columns), joined.filter(~is_set).select(
        df.columns
    )


def join_range_partitioned(
    df: DataFrame, on: Sequence[str], *tables: DataFrame
) -> DataFrame:
    """Left-join tables with at most one row per key to ``df``, whose keys are nearly unique.

    All inputs share one range shuffle, so the output is range-partitioned and sorted by key.
    """
    row_struct = F.struct(*(name for name in df.columns if name not in on)).alias(
        "_row"
    )
    lookup_cols = [name for table in tables for name in table.columns if name not in on]
    inputs = [
        df.select(*on, row_struct),
        *(table.dropna(subset=list(on)) for table in tables),
    ]
    values = (
        F.any_value(name, True).over(Window.partitionBy(*on)).alias(name)
        for name in lookup_cols
    )
    return (
        union_all(inputs, fill_absent=True)
        .repartitionByRange(*on)
        .select(*on, "_row", *values)
        .filter("_row IS NOT NULL")
        .select(*on, "_row.*", *lookup_cols)
    )


def tiled_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Inner-join on keys that may have many distinct rows on either or both sides.

    The cross product for a hot key is split into a grid of tiles, processed by different tasks.
    Both inputs are read twice, so pass materialized or checkpointed DataFrames.
    """
    tagged_keys = left.select(*on, F.lit(True).alias("_is_left")).unionByName(
        right.select(*on, F.lit(False).alias("_is_left"))
    )
    tile_counts = materialize(
        tagged_keys.groupBy(*on)
        .agg(
            F.ceil(F.count_if("_is_left") / tile_rows).alias("_left_tiles"),
            F.ceil(F.count_if(~F.col("_is_left")) / tile_rows).alias("_right_tiles"),
        )
        .filter("_left_tiles > 1 OR _right_tiles > 1")
    )
    if tile_counts.isEmpty():
        return left.join(right, list(on))

    tile_keys = [*on, "_left_tile", "_right_tile"]

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        with_counts = lookup_join(df, tile_counts, on).fillna(
            1, ["_left_tiles", "_right_tiles"]
        )
        return (
            with_counts.filter(f"_{other_side}_tiles > 0").select(
                *df.columns,
                F.pmod(F.xxhash64(*df.columns), f"_{side}_tiles").alias(
                    f"_{side}_tile"
                ),
                F.expr(
                    f"explode(sequence(0, _{other_side}_tiles - 1)) AS _{other_side}_tile"
                ),
            )
            # A fixed count stops AQE from coalescing tiles, whose input is small but output large.
            .repartition(shuffle_partitions(df), *tile_keys)
        )

    joined = assign_tiles(left, "left", "right").join(
        assign_tiles(right, "right", "left").hint("merge"), tile_keys
    )
    return joined.drop("_left_tile", "_right_tile")
