"""Exact frequent item pair mining without a full self-join of each basket.

Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). Two items with ``n`` baskets in
common must share one that is not among the ``n - 1`` largest of either item. Each item's largest
baskets are therefore deferred, so a very large basket generates almost no candidate pairs. The few
deferred baskets are then checked only for the candidates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.operators.joins import lookup_join, tiled_join
from starflow.operators.numbering import number_rows
from starflow.operators.picking import top_n_per_key
from starflow.runtime.scratch import checkpoint, materialize


def find_frequent_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return pairs item_a < item_b whose count of shared ``baskets`` is at least ``min_baskets``.

    ``basket_items`` must be materialized and contain distinct (basket, item) rows.
    """
    sizes = (
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    # Replace each basket ID with its rank by size, which gives all items the same global order.
    ranked = lookup_join(
        basket_items, number_rows(sizes, ["size", "basket"], "no"), ["basket"], "inner"
    )
    item_baskets = materialize(ranked.selectExpr("item", "no AS basket"))
    deferred = materialize(
        top_n_per_key(item_baskets, ["item"], [F.desc("basket")], min_baskets, "rank")
        .groupBy("item")
        .agg(F.sort_array(F.collect_list("basket")).alias("largest"))
        .filter(F.size("largest") == min_baskets)
        .selectExpr(
            "item",
            "largest[0] AS last_paired",
            f"slice(largest, 2, {min_baskets}) AS held",
        )
    )
    prefixes = materialize(
        lookup_join(item_baskets, deferred, ["item"], "inner")
        .filter("basket <= last_paired")
        .select(item_baskets.columns)
    )
    candidates = checkpoint(
        tiled_join(
            _suffix_columns(prefixes, "a", "basket"),
            _suffix_columns(prefixes, "b", "basket"),
            ["basket"],
        )
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("found"))
    )
    pair_counts = _add_deferred_basket_counts(candidates, deferred, item_baskets)
    return checkpoint(pair_counts.filter(F.col("baskets") >= min_baskets))


def _add_deferred_basket_counts(
    candidates: DataFrame, deferred: DataFrame, item_baskets: DataFrame
) -> DataFrame:
    """Add shared deferred baskets to each candidate pair's count.

    Any shared basket not yet counted was deferred by the item whose prefix ends first.
    """
    for side in "ab":
        candidates = lookup_join(
            candidates, _suffix_columns(deferred, side), [f"item_{side}"], "inner"
        )
    a_prefix_ends_first = "last_paired_a <= last_paired_b"
    probes = candidates.selectExpr(
        "item_a",
        "item_b",
        "found",
        f"IF({a_prefix_ends_first}, item_b, item_a) AS item",
        f"explode_outer(IF({a_prefix_ends_first}, held_a, held_b)) AS basket",
    )
    return (
        lookup_join(
            probes,
            item_baskets.withColumn("is_shared", F.lit(True)),
            ["item", "basket"],
        )
        .groupBy("item_a", "item_b")
        .agg((F.max("found") + F.count("is_shared")).alias("baskets"))
    )


def _suffix_columns(df: DataFrame, suffix: str, *exclude: str) -> DataFrame:
    return df.withColumnsRenamed(
        {c: f"{c}_{suffix}" for c in df.columns if c not in exclude}
    )
