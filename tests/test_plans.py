"""Test the physical plan properties that determine whether a job scales to large data."""

import re

import pytest
from pyspark.sql import functions as F

from starflow.jobs.catalog import JOBS
from starflow.operators.joins import lookup_join
from starflow.streaming.duplicates import cross_feed_pairs
from tests.support import get_physical_plan, setting, count_shuffled_rows


@pytest.mark.parametrize(
    "name", ["clean_feed_rows", "resolve_reseller", "check_not_null", "check_domains"]
)
def test_row_level_jobs_do_not_shuffle(spark, large_data_dir, name):
    assert "Exchange" not in get_physical_plan(JOBS[name](spark, large_data_dir))


def test_cleaning_uses_predicate_pushdown_and_column_pruning(spark, data_dir):
    with setting(spark, "spark.sql.maxMetadataStringLength", "2000"):
        plan = get_physical_plan(JOBS["clean_feed_rows"](spark, data_dir).select("pn"))
    scans = re.findall(r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plan)
    assert len(scans) == 2
    for filters, schema in scans:
        assert "In(salestype" in filters and "In(product_type" in filters
        columns = set(re.findall(r"(\w+):", schema))
        assert columns == {
            "pn",
            "salesdate",
            "salestype",
            "distributor",
            "product_type",
        }


def test_filters_do_not_duplicate_parsing_expressions(spark, data_dir):
    with setting(spark, "spark.sql.debug.maxToStringFields", "500"):
        plan = get_physical_plan(JOBS["current_sales"](spark, data_dir))
    assert plan.count("RLIKE(qty") == plan.count("FileScan") == 2


def test_deduplication_uses_partial_aggregation_and_a_single_shuffle(
    spark, large_data_dir
):
    post_shuffle, pre_shuffle = get_physical_plan(
        JOBS["current_sales"](spark, large_data_dir)
    ).split("Exchange")
    assert "partial_max" in pre_shuffle and "Window" not in post_shuffle


@pytest.mark.parametrize("name", ["top_products_by_month", "audit_sample"])
def test_top_n_limit_is_applied_before_shuffle(spark, data_dir, name):
    assert re.search(
        "WindowGroupLimit .* Partial", get_physical_plan(JOBS[name](spark, data_dir))
    )


@pytest.mark.parametrize(
    "name",
    [
        "consolidate_feeds",
        "transform_star",
        "product_abc_classes",
        "load_change_preview",
    ],
)
def test_large_table_plans_avoid_broadcast_and_single_partition(
    wide_spark, odd_dir, name
):
    plan = get_physical_plan(JOBS[name](wide_spark, odd_dir))
    assert not re.search("Broadcast|SinglePartition|Cartesian|Python", plan)


def test_large_table_lookup_join_does_not_recompute_aggregation(wide_spark):
    totals_df = wide_spark.range(10_000).groupBy((F.col("id") + 1).alias("id")).count()
    lookup_df = wide_spark.range(10)
    assert (
        count_shuffled_rows(
            wide_spark, lambda: lookup_join(totals_df, lookup_df, ["id"]).collect()
        )
        < 21_000
    )


def test_duplicate_detection_includes_period_in_join_key(spark):
    columns = [
        "STRING(id) feed",
        "id row_id",
        "date_from_unix_date(INT(id)) delivered_on",
    ]
    df = spark.range(3).selectExpr(*columns, "STRING(id) chave_negocio")
    plan = get_physical_plan(cross_feed_pairs(df, df, 28))
    assert re.search(r"Join \[chave_negocio#\d+, period", plan)
