import pytest
from pyspark.sql import functions as F

from starflow.model import FACTS, PRODUCTS
from starflow.plans.star import transform
from starflow.sinks.export import export_sales
from starflow.sinks.warehouse import Warehouse, collect_key_months
from starflow.sources.tables import read_star
from tests.support import make_df, collect_sorted_rows, setting, collect_star_rows


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def make_product_df(spark, key):
    return make_df(spark, [(key, f"P{key}")], PRODUCTS.schema)


def test_new_warehouse_has_empty_tables_with_expected_schemas(warehouse):
    for table, df in warehouse.snapshot().star().items():
        assert df.dtypes == [(field.name, field.type) for field in table.fields]
        assert df.isEmpty()


def test_import_copies_tables_exactly_and_rejects_reimport(spark, warehouse, odd_dir):
    source_tables = read_star(spark, odd_dir)
    assert collect_star_rows(
        warehouse.import_tables(source_tables).star()
    ) == collect_star_rows(source_tables)
    with pytest.raises(FileExistsError):
        warehouse.import_tables(source_tables)


@pytest.mark.parametrize("loser_writes", ["first", "second", "after the commit"])
def test_first_commit_wins_for_concurrent_loads_with_same_id(
    spark, warehouse, loser_writes
):
    with warehouse.begin("weekly") as winner, warehouse.begin("weekly") as loser:
        steps = [
            lambda: winner.append(PRODUCTS.name, make_product_df(spark, 1)),
            winner.commit,
        ]
        step_index = ["first", "second", "after the commit"].index(loser_writes)
        steps.insert(
            step_index, lambda: loser.append(PRODUCTS.name, make_product_df(spark, 2))
        )
        for step in steps:
            step()
        with pytest.raises(FileExistsError):
            loser.commit()
    assert collect_sorted_rows(
        warehouse.snapshot().read(PRODUCTS.name).select("pn")
    ) == [("P1",)]
    assert len(warehouse.folders_on_disk(PRODUCTS.name)) == 1


def test_table_is_compacted_when_max_appends_is_exceeded(spark, warehouse, monkeypatch):
    monkeypatch.setattr("starflow.sinks.warehouse.MAX_APPENDS", 2)
    for key, expected_dir_count in enumerate([1, 2, 1, 2]):
        draft = warehouse.begin()
        draft.append(PRODUCTS.name, make_product_df(spark, key))
        assert len(draft.commit().folders[PRODUCTS.name]) == expected_dir_count
    assert [
        row[0] for row in collect_sorted_rows(warehouse.snapshot().read(PRODUCTS.name))
    ] == [0, 1, 2, 3]


def test_appends_in_same_load_do_not_overwrite_each_other(spark, warehouse):
    draft = warehouse.begin()
    for key in (1, 2):
        draft.append(PRODUCTS.name, make_product_df(spark, key))
    assert collect_sorted_rows(draft.commit().read(PRODUCTS.name).select("pn")) == [
        ("P1",),
        ("P2",),
    ]


def test_upsert_preserves_unchanged_facts_and_rejects_stale_rows(
    spark, warehouse, odd_dir
):
    facts_df = warehouse.import_tables(
        read_star(spark, odd_dir, [FACTS])
    ).located_facts()
    updates_df = facts_df.filter("qty = 1").withColumn("projeto", F.lit("Z"))
    draft = warehouse.begin()
    draft.upsert(updates_df)
    expected_df = updates_df.unionByName(facts_df.filter("qty != 1")).select(
        FACTS.columns
    )
    assert collect_sorted_rows(draft.commit().read(FACTS.name)) == collect_sorted_rows(
        expected_df
    )
    with pytest.raises(ValueError, match="not part of fsellout"):
        warehouse.begin().upsert(updates_df)


def test_keys_with_invalid_dates_map_to_undated_partition(spark):
    days = ["20240229", "20250229", "20251301", "99990101", "00010101", "12345678"]
    keys_df = make_df(
        spark, [(f"ALFA_1_P1_{day}_1",) for day in days], "chave_negocio string"
    )
    assert collect_key_months(keys_df) == ["202402", "undated"]


@pytest.mark.parametrize("load_id", ["..", "a/b", " ", "*"])
def test_path_unsafe_load_ids_are_rejected(warehouse, load_id):
    for method in (warehouse.begin, warehouse.quarantine_path):
        with pytest.raises(ValueError, match="load id"):
            method(load_id)


def test_export_removes_stale_month_partitions(spark, odd_dir, tmp_path):
    star = read_star(spark, odd_dir)
    export_sales(star, str(tmp_path))
    december_star = {**star, FACTS: star[FACTS].filter("data_key = 90")}
    with setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        assert (
            export_sales(december_star, str(tmp_path)).count()
            == december_star[FACTS].count()
        )
    partitions = [
        str(path.relative_to(tmp_path)) for path in tmp_path.glob("*/*/sales_month=*")
    ]
    assert partitions == ["flat_sales/sales_year=2024/sales_month=12"]
