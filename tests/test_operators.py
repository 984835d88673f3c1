"""Test the generic operators against plain Python on skewed data, with and without broadcasts."""

import random
import statistics
from collections import Counter
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from starflow.model import SALES_TYPES
from starflow.operators import cooccurrence, joins
from starflow.operators.medians import medians
from starflow.operators.numbering import (
    number_rows_by_id,
    number_rows,
    number_rows_by_group,
    running_totals,
)
from starflow.operators.picking import first_per_key, last_per_key
from starflow.runtime.scratch import materialize
from tests.support import make_df, get_physical_plan, collect_sorted_rows


def largest_partition_share(df):
    sizes = [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_first_and_last_per_key_preserve_nulls(spark):
    rows = [
        ("a", 2, "x"),
        ("a", 1, None),
        ("a", 3, None),
        (None, 5, "y"),
        (None, 4, "z"),
    ]
    df = make_df(spark, rows, "key string, position int, value string")
    assert collect_sorted_rows(first_per_key(df, ["key"], "position")) == [
        (None, 4, "z"),
        ("a", 1, None),
    ]
    assert collect_sorted_rows(last_per_key(df, ["key"], "position")) == [
        (None, 5, "y"),
        ("a", 3, None),
    ]


def test_row_numbering_and_running_totals(session):
    rng = random.Random(2)
    ids = {
        rng.choice([rng.randrange(-(2**63), 2**63), rng.randrange(2**18)])
        for _ in range(500)
    }
    rows = sorted((rng.choice("aaaabc"), n, rng.randrange(-5, 50)) for n in ids)
    df = make_df(
        session, rng.sample(rows, len(rows)), "kind string, id bigint, amount int"
    )

    def collect_added_column(result_df):
        return [row[3] for row in collect_sorted_rows(result_df)]

    row_numbers = list(range(1, len(rows) + 1))
    assert (
        collect_added_column(number_rows_by_id(df, ["kind"], "id", "n")) == row_numbers
    )
    assert collect_added_column(number_rows(df, ["kind", "id"], "n", after=-7)) == [
        n - 7 for n in row_numbers
    ]
    group_sizes = Counter(kind for kind, _, _ in rows).values()
    assert collect_added_column(number_rows_by_group(df, ["kind"], ["id"], "n")) == [
        n for size in group_sizes for n in row_numbers[:size]
    ]
    totals_df = running_totals(df, ["kind", "id"], {"so_far": F.col("amount")})
    assert collect_added_column(totals_df) == list(
        accumulate(amount for _, _, amount in rows)
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("null_safe", [False, True])
def test_lookup_join(session, how, null_safe):
    keys = [1] * 200 + [None] * 50 + list(range(700))
    names = {key: f"name {key}" for key in [None, *range(1, 900, 2)]}
    df = make_df(session, list(enumerate(keys)), "id int, key int")
    lookup_df = make_df(session, names.items(), "key bigint, name string")

    matches = {
        n: names[k]
        for n, k in enumerate(keys)
        if k in names and (null_safe or k is not None)
    }
    expected = {
        "left": [(n, matches.get(n)) for n in range(len(keys))],
        "inner": list(matches.items()),
        "left_semi": [(n,) for n in matches],
        "left_anti": [(n,) for n in range(len(keys)) if n not in matches],
    }
    assert (
        collect_sorted_rows(
            joins.lookup_join(df, lookup_df, ["key"], how, null_safe).drop("key")
        )
        == expected[how]
    )


def test_lookup_join_mitigates_skew_without_broadcast(wide_spark):
    skewed_df = wide_spark.range(30_000, numPartitions=30).selectExpr(
        "IF(id % 10 > 0, 0, id) AS key"
    )
    lookup_df = wide_spark.range(30_000).selectExpr("id AS key", "-id AS value")
    joined_df = joins.lookup_join(skewed_df, lookup_df, ["key"], "inner")
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert (
        largest_partition_share(joined_df)
        < 0.7
        < largest_partition_share(skewed_df.join(lookup_df, "key"))
    )


def test_tiled_join_matches_inner_join_and_mitigates_skew(session):
    left_df = make_df(
        session, enumerate([0] * 90 + [1] * 30 + [2, 3] + [5] * 20), "a int, key int"
    )
    right_df = make_df(
        session, enumerate([0] * 70 + [1, 2, 4] + [3] * 25), "b int, key int"
    )
    joined_df = joins.tiled_join(left_df, right_df, ["key"], tile_rows=10)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert largest_partition_share(joined_df) < 0.5


def test_weighted_medians(spark):
    rng = random.Random(8)
    rows = [
        (key, rng.randrange(-9, 12), rng.randrange(1, 4))
        for key in range(60)
        for _ in range(key % 9)
    ]
    result_df = medians(
        make_df(spark, rows, "key int, value int, n int"), "key", "value", "n", "m"
    )
    assert dict(result_df.collect()) == {
        key: statistics.median(
            value for k, value, weight in rows if k == key for _ in range(weight)
        )
        for key, _, _ in rows
    }


@pytest.mark.parametrize("min_baskets", [1, 2, 3, 5])
def test_frequent_pairs(spark, min_baskets):
    rng = random.Random(min_baskets)
    baskets = [
        sorted(rng.sample(range(40), rng.choice([1, 2, 3, 3, 8, 35])))
        for _ in range(25)
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )

    pairs_df = cooccurrence.find_frequent_pairs(
        make_df(spark, basket_items, "basket int, item int"), min_baskets
    )
    assert collect_sorted_rows(pairs_df) == sorted(
        (*pair, n) for pair, n in pair_counts.items() if n >= min_baskets
    )


def test_large_baskets_are_counted_without_pair_explosion(spark):
    """Generating all pairs for these two 200,000-item baskets would produce 40 billion rows."""
    large_baskets_df = spark.range(400_000).selectExpr(
        "id % 2 AS basket", "id DIV 2 AS item"
    )
    basket_items_df = large_baskets_df.union(
        make_df(spark, [(2, 7), (2, 9), (3, 9), (3, -1)], "b bigint, i bigint")
    )
    assert collect_sorted_rows(
        cooccurrence.find_frequent_pairs(materialize(basket_items_df), 3)
    ) == [(7, 9, 3)]
