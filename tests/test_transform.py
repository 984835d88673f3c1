import pytest

from starflow.model import DIMENSIONS, FACTS, PRODUCTS, TABLES
from starflow.plans.cleaning import clean_rows, dropped_rows
from starflow.plans.star import transform
from starflow.quality.feeds import find_near_miss_rejects
from starflow.sources.feeds import (
    FEED_SCHEMA,
    MissingColumnsError,
    read_feeds,
    union_feeds,
)
from starflow.sources.tables import feed_paths
from tests.support import (
    feed_lines,
    make_df,
    make_raw_df,
    collect_sorted_rows,
    sql_result,
    collect_star_rows,
)

DIMENSION_STATEMENTS = ["date", "sales_type", "product", "reseller", "distributor"]


def test_missing_columns_error_lists_all_missing_columns(spark):
    feed_df = make_df(spark, [], FEED_SCHEMA)
    with pytest.raises(MissingColumnsError) as exc_info:
        union_feeds(
            {
                "MON": feed_df.drop("pn", "qty", "lfd", "projeto"),
                "MOB": feed_df.drop("qty", "pn"),
            }
        )
    assert exc_info.value.columns == ["pn", "qty"]


def test_union_feeds_fills_missing_columns_with_null(spark):
    feed_df = make_df(spark, feed_lines({"projeto": "X", "lfd": "Y"}), FEED_SCHEMA)
    union_df = union_feeds(
        {"MON": feed_df.drop("projeto"), "MOB": feed_df.select(feed_df.columns[::-1])}
    )
    assert collect_sorted_rows(union_df.select("feed", "projeto", "lfd")) == [
        ("MOB", "X", "Y"),
        ("MON", None, "Y"),
    ]


def test_empty_input_produces_empty_tables_with_same_schemas(spark):
    empty_star = transform(make_raw_df(spark))
    populated_star = transform(make_raw_df(spark, {}))
    assert [empty_star[table].dtypes for table in TABLES] == [
        populated_star[table].dtypes for table in TABLES
    ]
    assert all(df.isEmpty() for df in empty_star.values())


def test_null_product_becomes_dimension_member_and_null_distributor_is_kept(spark):
    star = transform(
        make_raw_df(spark, {"distributor": None}, {"pn": "NA"}, {"pn": None})
    )
    assert collect_sorted_rows(star[PRODUCTS].select("produto_key", "pn")) == [
        (1, "P1"),
        (2, None),
    ]
    facts_df = star[FACTS].select("row_id", "produto_key", "chave_negocio")
    assert collect_sorted_rows(facts_df) == [(1, 1, None), (2, 2, None), (3, 2, None)]


def test_every_row_is_either_clean_or_dropped(spark, odd_dir):
    raw_df = read_feeds(spark, feed_paths(odd_dir))
    clean_df, dropped_df = (
        df.select("feed", "row_id") for df in (clean_rows(raw_df), dropped_rows(raw_df))
    )
    assert collect_sorted_rows(clean_df.union(dropped_df)) == collect_sorted_rows(
        raw_df.select("feed", "row_id")
    )


def test_transform_is_independent_of_partitioning_and_row_order(spark, odd_dir):
    raw_df = read_feeds(spark, feed_paths(odd_dir))
    shuffled_star = transform(
        raw_df.repartition(7, "qty").sortWithinPartitions("pn", ascending=False)
    )
    assert collect_star_rows(shuffled_star) == collect_star_rows(transform(raw_df))
    for dimension, name in zip(DIMENSIONS, DIMENSION_STATEMENTS):
        assert collect_sorted_rows(shuffled_star[dimension]) == collect_sorted_rows(
            sql_result(odd_dir, f"build_{name}_dimension")
        )


def test_near_miss_lost_units_are_summed_without_overflow(spark):
    near_misses = [
        {"salestype": "sellout", "qty": qty}
        for qty in ("2147483648", "8e18", "8e18", "-1")
    ]
    rejects_df = find_near_miss_rejects(make_raw_df(spark, *near_misses)).select(
        "row_count", "lost_units"
    )
    assert collect_sorted_rows(rejects_df) == [(4, 16_000_000_002_147_483_647)]
