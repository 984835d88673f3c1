"""Test the shuffle volume, scan volume and memory use of warehouse jobs. All sales are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from starflow.model import DISTRIBUTORS, FACTS, PLACEHOLDER_COLUMNS, PRODUCTS, RESELLERS
from starflow.operators.joins import join_range_partitioned, split_by_key_bitmap
from starflow.plans.cleaning import clean_rows
from starflow.plans.enrichment import fill_master_ids, fill_partner_ids
from starflow.plans.load import load_batch, load_feeds
from starflow.plans.star import find_members, prepare_batch, split_off_latest_delivery
from starflow.plans.upkeep import compact
from starflow.runtime.scratch import materialize
from starflow.sinks.warehouse import FILE_COLUMN, Warehouse
from tests.support import (
    SCHEMAS,
    make_df,
    make_raw_df,
    count_input_rows,
    collect_sorted_rows,
    count_shuffled_rows,
    collect_stage_metrics,
)

STORED_FACT_COUNT = 100_000


def make_facts(spark, start=0, end=STORED_FACT_COUNT):
    invoices_df = spark.range(start, end, numPartitions=1).selectExpr(
        "id", "hex(xxhash64(id)) AS invoice_number"
    )
    facts_df = invoices_df.selectExpr(
        "id + 1 AS fato_id",
        "concat('ALFA_', invoice_number, '_P1_2025', 10 + id % 2, '02_10') AS chave_negocio",
        *(f"1 AS {key}" for key in ("data_key", "tipo_venda_key", "produto_key")),
        *(f"0 AS {name}" for name in PLACEHOLDER_COLUMNS),
        "10 AS qty",
        "invoice_number",
    )
    return FACTS.conform(facts_df)


def with_null_file_column(df):
    return df.withColumn(FILE_COLUMN, F.lit(None).cast("string"))


def measure_shuffle_ratio(spark, action):
    """Return the shuffle write bytes of ``action`` relative to one shuffle of the stored facts."""
    baseline_action = (
        make_facts(spark)
        .repartition(FACTS.key)
        .write.format("noop")
        .mode("append")
        .save
    )
    action_bytes, baseline_bytes = (
        sum(s.shuffleWriteBytes() for s in collect_stage_metrics(spark, a))
        for a in (action, baseline_action)
    )
    return action_bytes / baseline_bytes


@pytest.fixture
def warehouse(wide_spark, tmp_path):
    return (
        Warehouse(wide_spark, str(tmp_path))
        .import_tables({FACTS: make_facts(wide_spark)})
        .warehouse
    )


def test_compaction_streams_each_month_in_separate_task(wide_spark, warehouse):
    with warehouse.begin() as draft:
        draft.upsert(
            with_null_file_column(
                make_facts(wide_spark, STORED_FACT_COUNT, STORED_FACT_COUNT + 2)
            )
        )
        draft.commit()

    stages = collect_stage_metrics(wide_spark, lambda: compact(warehouse))

    assert [s.outputRecords() for s in stages if s.outputRecords()] == [
        STORED_FACT_COUNT // 2 + 1
    ] * 2
    assert max(stage.peakExecutionMemory() for stage in stages) == 0
    compacted_df = warehouse.snapshot().read(FACTS.name)
    assert collect_sorted_rows(compacted_df) == collect_sorted_rows(
        make_facts(wide_spark, 0, STORED_FACT_COUNT + 2)
    )


def test_small_load_shuffles_few_stored_facts(wide_spark, warehouse):
    first_row, *other_rows = collect_sorted_rows(make_facts(wide_spark))
    raw_df = make_raw_df(
        wide_spark, {"invoice_number": first_row[-2], "projeto": "Z"}, {}
    )

    assert (
        count_shuffled_rows(wide_spark, lambda: load_feeds(raw_df, warehouse, "small"))
        < STORED_FACT_COUNT / 100
    )

    updated_row, *unchanged_rows, inserted_row = collect_sorted_rows(
        warehouse.snapshot().read(FACTS.name)
    )
    assert updated_row == (*first_row[:-1], "Z") and unchanged_rows == other_rows
    assert inserted_row[:2] == (STORED_FACT_COUNT + 1, "ALFA_1001_P1_20251002_10")


@pytest.mark.parametrize("undated, passes", [(0, 2), (3, 3)])
def test_upsert_counts_facts_in_single_pass(wide_spark, tmp_path, undated, passes):
    undated_df = make_facts(wide_spark, 0, undated).withColumn(
        FACTS.natural_key, F.lit(None).cast("string")
    )
    facts_df = materialize(
        with_null_file_column(
            make_facts(wide_spark).union(undated_df).union(undated_df)
        )
    )
    draft = Warehouse(wide_spark, str(tmp_path)).begin()

    assert (
        count_input_rows(wide_spark, lambda: draft.upsert(facts_df))
        <= passes * facts_df.count()
    )

    assert collect_sorted_rows(draft.commit().read(FACTS.name)) == collect_sorted_rows(
        facts_df.drop(FILE_COLUMN)
    )
    assert draft.last_fact_id == STORED_FACT_COUNT


def test_loading_split_deliveries_does_not_recount_keys(
    wide_spark, warehouse, monkeypatch
):
    update_row = {
        "invoice_number": make_facts(wide_spark).first().invoice_number,
        "projeto": "Z",
    }
    raw_df = make_raw_df(
        wide_spark, {}, {**update_row, "delivered_on": date(2025, 10, 13)}
    )
    batches = split_off_latest_delivery(prepare_batch(materialize(clean_rows(raw_df))))

    with monkeypatch.context() as patch:
        patch.setattr(
            type(raw_df), "count", lambda _: pytest.fail("A table was read to count it")
        )
        for batch in batches:
            load_batch(batch, warehouse)

    project_counts_df = warehouse.snapshot().read(FACTS.name).groupBy("projeto").count()
    assert collect_sorted_rows(project_counts_df) == [
        (None, STORED_FACT_COUNT),
        ("Z", 1),
    ]


@pytest.mark.parametrize(
    "days, counts", [([6, 13, 13, None], [2, 2]), ([None], [0, 1]), ([], [0, 0])]
)
def test_split_delivery_row_counts_with_null_dates_and_duplicate_ids(
    spark, days, counts
):
    rows = ({"delivered_on": day and date(2025, 10, day), "row_id": 1} for day in days)
    clean_df = materialize(clean_rows(make_raw_df(spark, *rows)))
    batches = split_off_latest_delivery(prepare_batch(clean_df))
    assert (
        [batch.rows.count() for batch in batches]
        == [batch.row_count for batch in batches]
        == counts
    )


@pytest.mark.parametrize("bitmaps", [1, 100])
def test_key_bitmap_has_no_false_negatives_even_when_saturated(
    wide_spark, monkeypatch, bitmaps
):
    monkeypatch.setattr("starflow.operators.joins._MAX_BITMAPS", bitmaps)
    split_dfs = split_by_key_bitmap(
        wide_spark.range(60_000), wide_spark.range(0, 60_000, 2), "id"
    )
    candidate_keys, unmatched_keys = (
        [key for (key,) in collect_sorted_rows(df)] for df in split_dfs
    )
    assert sorted(candidate_keys + unmatched_keys) == list(range(60_000))
    assert unmatched_keys and all(key % 2 for key in unmatched_keys)


def test_range_partitioned_join_matches_left_joins_with_duplicate_and_null_keys(
    session,
):
    left_df = make_df(
        session, [(1, "a"), (1, "a"), (2, None), (None, "c")], "id int, own string"
    )
    first_lookup_df = make_df(
        session, [(1, "x"), (3, "y"), (None, "z")], "id int, one string"
    )
    second_lookup_df = make_df(session, [(1, None), (2, 7)], "id int, two int")
    expected_df = left_df.join(first_lookup_df, "id", "left").join(
        second_lookup_df, "id", "left"
    )
    assert collect_sorted_rows(
        join_range_partitioned(left_df, ["id"], first_lookup_df, second_lookup_df)
    ) == collect_sorted_rows(expected_df)


def test_fill_master_ids_shuffles_full_fact_rows_once(wide_spark, warehouse):
    with warehouse.begin() as draft:
        draft.append(PRODUCTS.name, make_df(wide_spark, [(1, "P1")], PRODUCTS.schema))
        draft.commit()
    sales_df = make_facts(wide_spark, 0, 1).withColumn(
        "end_customer_code", F.lit("77777777000177")
    )
    customers_df = make_df(wide_spark, [(5, "77777777")], SCHEMAS["customer_master"])
    skus_df = make_df(wide_spark, [(1, "P1", 9)], SCHEMAS["sku_master"])

    def enrich():
        fill_master_ids(sales_df, customers_df, skus_df, warehouse)

    assert measure_shuffle_ratio(wide_spark, enrich) < 3
    snapshot = warehouse.snapshot()
    id_counts_df = snapshot.read(FACTS.name).groupBy("id_cf_raiz", "id_skus").count()
    assert collect_sorted_rows(id_counts_df) == [
        (0, 9, STORED_FACT_COUNT - 1),
        (5, 9, 1),
    ]
    enrich()
    assert warehouse.snapshot().folders == snapshot.folders


def test_fill_partner_ids_shuffles_facts_once(wide_spark, warehouse):
    with warehouse.begin() as draft:
        draft.append(RESELLERS.name, make_df(wide_spark, [(7, "22")], RESELLERS.schema))
        draft.append(
            DISTRIBUTORS.name, make_df(wide_spark, [(8, "ALFA")], DISTRIBUTORS.schema)
        )
        draft.commit()
    partner_exprs = ["'22' AS cnpj_revenda", "'ALFA' AS distributor"]
    sales_df = make_facts(wide_spark, 0, 10).selectExpr("chave_negocio", *partner_exprs)

    assert (
        count_shuffled_rows(wide_spark, lambda: fill_partner_ids(sales_df, warehouse))
        < 1.1 * STORED_FACT_COUNT
    )

    id_counts_df = (
        warehouse.snapshot().read(FACTS.name).groupBy("id_revenda", "id_dist").count()
    )
    assert collect_sorted_rows(id_counts_df) == [
        (0, 0, STORED_FACT_COUNT - 10),
        (7, 8, 10),
    ]


def test_fill_partner_ids_scans_matched_facts_twice(wide_spark, warehouse):
    undated_df = make_facts(wide_spark, 0, 1).withColumn(
        FACTS.natural_key, F.lit("undated")
    )
    with warehouse.begin() as draft:
        draft.upsert(with_null_file_column(undated_df))
        draft.append(
            DISTRIBUTORS.name, make_df(wide_spark, [(8, "ALFA")], DISTRIBUTORS.schema)
        )
        draft.commit()
    partner_exprs = ["'22' AS cnpj_revenda", "'ALFA' AS distributor"]
    sales_df = (
        make_facts(wide_spark, 0, 10)
        .union(undated_df)
        .selectExpr("chave_negocio", *partner_exprs)
    )

    # The upstream range shuffle also scans the stored facts twice.
    assert (
        count_input_rows(wide_spark, lambda: fill_partner_ids(sales_df, warehouse))
        < 4.5 * STORED_FACT_COUNT
    )

    id_counts_df = warehouse.snapshot().read(FACTS.name).groupBy("id_dist").count()
    assert collect_sorted_rows(id_counts_df) == [(0, STORED_FACT_COUNT - 10), (8, 11)]


def test_fill_partner_ids_preserves_null_keys_duplicate_ids_and_unchanged_files(
    spark, tmp_path
):
    matched_df = make_facts(spark, 0, 1)
    unmatched_df = make_facts(spark, 2, 3)
    null_key_df = matched_df.withColumn(FACTS.natural_key, F.lit(None).cast("string"))
    warehouse = Warehouse(spark, str(tmp_path))
    unchanged_files = (
        warehouse.import_tables({FACTS: unmatched_df}).read(FACTS.name).inputFiles()
    )
    with warehouse.begin() as draft:
        draft.upsert(
            with_null_file_column(matched_df.union(matched_df).union(null_key_df))
        )
        draft.append(
            DISTRIBUTORS.name, make_df(spark, [(8, "ALFA")], DISTRIBUTORS.schema)
        )
        draft.commit()
    partner_exprs = ["STRING(NULL) AS cnpj_revenda", "'ALFA' AS distributor"]
    sales_df = matched_df.union(null_key_df).selectExpr("chave_negocio", *partner_exprs)

    snapshot = fill_partner_ids(sales_df, warehouse)

    ids_df = snapshot.read(FACTS.name).select("fato_id", "id_revenda", "id_dist")
    assert collect_sorted_rows(ids_df) == [(1, 0, 0), (1, 0, 8), (1, 0, 8), (3, 0, 0)]
    assert set(unchanged_files) < set(ids_df.inputFiles())
    assert fill_partner_ids(sales_df, warehouse).folders == snapshot.folders


def test_finds_products_and_resellers_in_single_shuffle(wide_spark):
    rows = ({"pn": f"P{n}", "tier2_partnercode": str(n)} for n in range(1, 1001))
    members_df = find_members(clean_rows(make_raw_df(wide_spark, *rows)))
    assert count_shuffled_rows(wide_spark, members_df.collect) < 2100
    assert members_df.count() == 2003
