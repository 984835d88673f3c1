"""Skew tests: duplicates of one id and text make up half the table and must not go to one task."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from starflow.llm import jobs, line_dedup
from starflow.llm.columns import document_key
from starflow.llm.decisions import apply_copy_counts
from starflow.llm.mixing import plan_mix
from starflow.operators import numbering
from starflow.runtime.scratch import materialize
from tests.llm.corpus import make_documents, capture_materialized_tables
from tests.support import get_physical_plan

DUPLICATE_COUNT = 1200


@pytest.fixture
def table(wide_spark):
    return wide_spark.range(2 * DUPLICATE_COUNT, numPartitions=12).selectExpr(
        "IF(id % 2 = 0, NULL, id) AS doc_id",
        "'a line that all share' AS text",
        "'web' AS source",
    )


def make_copy_plan(df, copies):
    return df.select(
        document_key().alias("key"), copies.alias("copies"), F.expr("1 AS twins")
    )


def assert_spread_across_files(duplicates_df):
    counts_by_file = duplicates_df.groupBy(F.input_file_name()).count().collect()
    assert (
        len(counts_by_file) > 1
        and sum(count for _, count in counts_by_file) == DUPLICATE_COUNT
    )


def test_duplicates_are_numbered_across_multiple_tasks(table, monkeypatch):
    materialized = capture_materialized_tables(monkeypatch, numbering)
    result_df = apply_copy_counts(
        table, document_key(), make_copy_plan(table, F.expr("IF(doc_id > 1, 0, 2)"))
    )
    assert Counter(row.doc_id for row in result_df.collect()) == {
        None: 2 * DUPLICATE_COUNT,
        1: 2,
    }
    assert_spread_across_files(materialized[0])


def test_duplicates_are_sampled_across_multiple_tasks(table, monkeypatch):
    materialized = capture_materialized_tables(monkeypatch, numbering)
    plan_df = plan_mix(table, {"web": 1}, budget=1.5).filter("doc_id IS NULL")
    assert Counter(row.copies for row in plan_df.collect()) == {
        1: DUPLICATE_COUNT // 2,
        2: DUPLICATE_COUNT // 2,
    }
    assert_spread_across_files(materialized[-1].filter("doc_id IS NULL"))


def test_line_dedup_spreads_duplicates_across_multiple_tasks(table, monkeypatch):
    materialized = capture_materialized_tables(monkeypatch, line_dedup)
    rows = line_dedup.drop_repeated_lines(table).collect()
    assert len(rows) == 2 * DUPLICATE_COUNT and [
        row.doc_id for row in rows if row.text
    ] == [1]
    assert (
        materialized[-1]
        .filter(f"id > {2 * DUPLICATE_COUNT}")
        .select(F.input_file_name())
        .distinct()
        .count()
        > 1
    )


def test_duplicates_are_written_to_multiple_shards(table, tmp_path):
    written = jobs.tokenize_and_verify(table, f"{tmp_path}/tokens").collect()
    size = written[0].n_tokens
    assert sorted(row.start for row in written) == list(
        range(0, 2 * DUPLICATE_COUNT * size, size)
    )
    segments_df = table.sparkSession.read.parquet(f"{tmp_path}/tokens")
    assert_spread_across_files(
        segments_df.selectExpr("explode(doc_ids) AS doc_id").filter("doc_id IS NULL")
    )


def test_remainder_copies_go_to_first_duplicates_ordered_by_other_columns(spark):
    df = make_documents(
        spark, [(1, "text", lang, "web") for lang in ("fr", "de", "en")]
    )
    result_df = apply_copy_counts(
        df, document_key(), make_copy_plan(df, F.expr("IF(lang = 'fr', 2, 1)"))
    )
    assert Counter(row.lang for row in result_df.collect()) == {
        "de": 2,
        "en": 1,
        "fr": 1,
    }


def test_texts_are_not_shuffled_when_decisions_are_broadcast(spark):
    df = materialize(make_documents(spark, [(n, f"text {n}") for n in range(9)]))
    result_df = apply_copy_counts(
        df, document_key(), make_copy_plan(df, F.col("doc_id") % 3)
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(result_df)
    assert sorted(row.doc_id for row in result_df.collect()) == [
        1,
        2,
        2,
        4,
        5,
        5,
        7,
        8,
        8,
    ]
