"""Test incremental loads into a warehouse seeded with two sales."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from starflow.model import DATES, FACTS, PLACEHOLDER_COLUMNS, PRODUCTS
from starflow.plans.backfill import backfill
from starflow.plans.cleaning import clean_rows, current_sales
from starflow.plans.enrichment import fill_master_ids, fill_partner_ids
from starflow.plans.load import append_dimension, load_batch, load_feeds
from starflow.plans.staging import publish_staged
from starflow.plans.star import facts_with_natural_keys
from starflow.plans.upkeep import compact, vacuum, find_unused_paths
from starflow.sinks.warehouse import Draft, Warehouse
from tests.support import (
    SCHEMAS,
    make_df,
    make_raw_df,
    collect_sorted_rows,
    collect_star_rows,
)

SEPTEMBER = {"salesdate": "30/09/2025", "pn": "P0", "projeto": "X"}
OCTOBER = {"projeto": "Y"}


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("first")
    return load_feeds(
        make_raw_df(spark, SEPTEMBER, OCTOBER), Warehouse(spark, str(root)), "first"
    )


@pytest.fixture
def warehouse(spark, first_load, tmp_path):
    return Warehouse(
        spark, str(shutil.copytree(first_load.warehouse.root, tmp_path / "warehouse"))
    )


def collect_sales(snapshot):
    facts_df = facts_with_natural_keys(snapshot.star())
    return collect_sorted_rows(
        facts_df.select("fato_id", "produto_key", "pn", "qty", "projeto")
    )


def list_data_folders(warehouse):
    root = Path(warehouse.root)
    folders = {path.parent.relative_to(root) for path in root.rglob("*.parquet")}
    return {str(folder) for folder in folders if folder.parts[0] != "quarantine"}


def inject_draft_failure(monkeypatch, method_name):
    def raise_interrupted(*_):
        raise InterruptedError

    monkeypatch.setattr(Draft, method_name, raise_interrupted)


def list_fact_files(snapshot):
    return set(snapshot.read(FACTS.name).inputFiles())


def test_reload_is_idempotent_and_writes_no_facts(spark, warehouse, first_load):
    reloaded = load_feeds(make_raw_df(spark, SEPTEMBER, OCTOBER), warehouse, "again")
    assert collect_star_rows(reloaded.star()) == collect_star_rows(first_load.star())
    assert set(warehouse.folders_on_disk(FACTS.name).values()) == {1}


def test_second_batch_reuses_existing_surrogate_keys(spark, warehouse):
    batch_df = make_raw_df(
        spark,
        {"pn": "P5"},
        {"projeto": "overwritten", "product_type": "TABLET"},
        {"qty": "6"},
        {"projeto": None},
        {"pn": "P5", "projeto": "Z"},
    )
    snapshot = load_feeds(batch_df, warehouse, "second")

    assert collect_sales(snapshot) == [
        (1, 1, "P0", 10, "X"),
        (2, 2, "P1", 10, None),
        (3, 3, "P5", 10, "Z"),
        (4, 2, "P1", 6, None),
    ]
    assert (2, "P1", "MON", None) in collect_sorted_rows(snapshot.read(PRODUCTS.name))


def test_rewrites_only_files_with_updated_facts(spark, warehouse, first_load):
    initial_files = list_fact_files(warehouse.snapshot())
    files_after_insert = list_fact_files(
        load_feeds(make_raw_df(spark, {"pn": "P5"}), warehouse, "insert")
    )
    assert initial_files < files_after_insert

    update_df = make_raw_df(spark, OCTOBER, {"pn": "P5", "projeto": "Z"})
    files_after_update = list_fact_files(load_feeds(update_df, warehouse, "update"))
    assert files_after_update & files_after_insert == initial_files and len(
        files_after_update
    ) == len(files_after_insert)
    assert collect_sales(warehouse.snapshot(1)) == collect_sales(first_load)


def test_compact_and_vacuum_preserve_rows_and_delete_only_current_run_files(
    spark, warehouse
):
    initial_folders = list_data_folders(warehouse)
    snapshot = load_feeds(make_raw_df(spark, {"pn": "P5"}), warehouse, "second")
    rows_before = collect_star_rows(snapshot.star())
    files_before = list_fact_files(snapshot)
    assert compact(warehouse, target_bytes=100) == snapshot

    compacted = compact(warehouse)
    retained_paths = vacuum(warehouse)
    assert (
        collect_star_rows(compacted.star()) == rows_before
        and compact(warehouse) == compacted
    )
    assert (
        len(files_before),
        len(list_fact_files(compacted)),
        len(files_before & list_fact_files(compacted)),
    ) == (3, 2, 1)
    assert (
        retained_paths
        and all("-first-" in path for path in retained_paths)
        and initial_folders < list_data_folders(warehouse)
    )
    assert not any("-second-" in folder for folder in list_data_folders(warehouse))
    with pytest.raises(FileNotFoundError):
        warehouse.roll_back(snapshot.version)


@pytest.mark.parametrize("stop_at, is_killed", [("upsert", False), ("commit", True)])
def test_interrupted_load_is_atomic_and_restartable(
    spark, warehouse, first_load, monkeypatch, stop_at, is_killed
):
    batch_df = make_raw_df(spark, {"pn": "P5", "salesdate": "1/11/2025"})
    initial_folders = list_data_folders(warehouse)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        inject_draft_failure(patch, stop_at)
        if is_killed:
            inject_draft_failure(patch, "__exit__")
        load_feeds(batch_df, warehouse, "stopped")

    orphan_folders = list_data_folders(warehouse) - initial_folders
    assert (
        any(
            folder.startswith(f"{DATES.name}/00000002-stopped")
            for folder in orphan_folders
        )
        == is_killed
    )
    assert collect_star_rows(warehouse.snapshot().star()) == collect_star_rows(
        first_load.star()
    )

    snapshot = load_feeds(batch_df, Warehouse(spark, warehouse.root), "stopped")
    assert collect_sales(snapshot) == [
        *collect_sales(first_load),
        (3, 3, "P5", 10, None),
    ]
    committed_folders = {
        folder
        for table_folders in snapshot.folders.values()
        for folder in table_folders
    }
    assert list_data_folders(warehouse) == (
        committed_folders | orphan_folders if is_killed else committed_folders
    )
    assert find_unused_paths(warehouse) == sorted(
        f"{warehouse.root}/{folder}" for folder in orphan_folders
    )


def test_backfill_of_older_delivery_does_not_overwrite_facts(
    spark, warehouse, first_load
):
    older_row = {"delivered_on": date(2025, 9, 29), "projeto": "OLD"}
    ledger_df = backfill(
        make_raw_df(spark, older_row, {**older_row, "pn": "P5"}), warehouse
    )
    assert collect_sorted_rows(ledger_df) == [
        (older_row["delivered_on"], 2, 1, 0, 1, 3)
    ]
    assert collect_sales(warehouse.snapshot()) == [
        *collect_sales(first_load),
        (3, 3, "P5", 10, "OLD"),
    ]


def test_restarted_backfill_skips_deliveries_in_ledger(spark, warehouse):
    weeks = [date(2025, 10, day) for day in (6, 13, 20, 27)]
    rows = [OCTOBER, {"pn": "P5"}, {"salestype": "Stock"}, {"pn": "P5", "projeto": "Z"}]
    deliveries = [{**row, "delivered_on": week} for row, week in zip(rows, weeks)]
    backfill(make_raw_df(spark, *deliveries[:2]), warehouse)

    late_arriving_row = {"delivered_on": weeks[0], "pn": "NEVER LOADED"}
    raw_df = make_raw_df(spark, *deliveries, late_arriving_row)
    ledger_rows = collect_sorted_rows(
        backfill(raw_df, warehouse, deliveries_per_commit=1)
    )

    expected_counts = [
        (1, 0, 0, 1, 2),
        (1, 1, 0, 0, 3),
        (0, 0, 0, 0, 3),
        (1, 0, 1, 0, 3),
    ]
    assert ledger_rows == [(week, *row) for week, row in zip(weeks, expected_counts)]
    assert collect_sorted_rows(backfill(raw_df, warehouse)) == ledger_rows
    assert warehouse.snapshot().version == 4
    assert collect_sales(warehouse.snapshot())[2:] == [(3, 3, "P5", 10, "Z")]


def test_append_dimension_is_idempotent(spark, warehouse):
    clean_df = clean_rows(
        make_raw_df(spark, {"pn": "P9"}, {"pn": "P1", "lfd": "Y"}, {"pn": "P2"})
    )
    for _ in range(2):
        products_df = append_dimension(clean_df, warehouse, PRODUCTS).read(
            PRODUCTS.name
        )
        assert collect_sorted_rows(products_df) == [
            (n, f"P{p}", "MON", None) for n, p in enumerate("0192", 1)
        ]


def test_publish_staged_is_idempotent(spark, warehouse):
    base_row = {
        "data_key": 1,
        "tipo_venda_key": 1,
        "produto_key": 1,
        "qty": 1,
        "chave_negocio": "new",
    }
    rows = [
        {**base_row, "staged_id": 1, "projeto": "Z"},
        {**base_row, "staged_id": 2, "produto_key": 99},
    ]
    staged_df = make_df(spark, rows, SCHEMAS["fsellout_staging"])

    for action in ("inserted", "updated"):
        facts_df = publish_staged(staged_df, warehouse, "staged").select(
            "fato_id", "projeto", "load_action"
        )
        assert collect_sorted_rows(facts_df) == [
            (1, "X", "kept"),
            (2, "Y", "kept"),
            (3, "Z", action),
        ]
    quarantined_df = spark.read.parquet(
        warehouse.quarantine_path("staged") + "/staged_facts"
    )
    assert collect_sorted_rows(quarantined_df.select("staged_id", "problem")) == [
        (2, "unknown_key")
    ]


def test_enriched_ids_are_stable_across_loads(spark, warehouse):
    customer_rows = [(2**40, "77777777"), (6, "00000007"), (5, "00000007")]
    customers_df = make_df(spark, customer_rows, SCHEMAS["customer_master"])
    skus_df = make_df(spark, [(1, "P1", 9)], SCHEMAS["sku_master"])

    def enrich(*rows):
        sales_df = current_sales(
            clean_rows(make_raw_df(spark, *rows)),
            "cnpj_revenda",
            "distributor",
            "end_customer_code",
        )
        fill_partner_ids(sales_df, warehouse)
        facts_df = fill_master_ids(sales_df, customers_df, skus_df, warehouse)
        return collect_sorted_rows(
            facts_df.select(
                "fato_id", *PLACEHOLDER_COLUMNS, "customer_status", "sku_status"
            )
        )

    company_sale = {"endcustomer_code": "77.777.777/0001-77"}
    expected = [
        (1, 0, 0, 0, 0, "unknown", "unlisted"),
        (2, 1, 2**40, 9, 1, "filled", "filled"),
    ]
    assert enrich(company_sale) == expected

    variant_sale = {
        "pn": "p1 ",
        "tier2_partnercode": "5",
        "endcustomer_code": "00000007000111",
    }
    load_feeds(make_raw_df(spark, variant_sale), warehouse, "later")
    assert enrich(company_sale, variant_sale) == [
        *expected,
        (3, 2, 5, 9, 1, "ambiguous", "filled"),
    ]
