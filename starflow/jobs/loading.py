"""Warehouse load jobs. All except the initial load start from a copy of the stored tables."""

from contextlib import nullcontext, suppress
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.jobs import inputs
from starflow.model import (
    DATES,
    DISTRIBUTORS,
    FACT_DIMENSIONS,
    FACTS,
    PRODUCTS,
    RESELLERS,
    TABLES,
    Table,
)
from starflow.plans import load, upkeep
from starflow.plans.backfill import backfill
from starflow.plans.changes import preview_changes
from starflow.plans.cleaning import current_sales
from starflow.plans.enrichment import (
    fill_master_ids,
    fill_partner_ids,
    recover_distributors,
)
from starflow.plans.staging import publish_staged
from starflow.plans.star import (
    Batch,
    facts_with_natural_keys,
    split_off_latest_delivery,
)
from starflow.quality.warehouse import fact_changes, table_totals, undone_rows
from starflow.runtime.files import TemporaryFolder
from starflow.runtime.parallel import run_parallel
from starflow.runtime.scratch import materialize, get_checkpoint_dir
from starflow.sinks.database import Database, embedded_database
from starflow.sinks.export import export_sales
from starflow.sinks.journal import Journal
from starflow.sinks.warehouse import Snapshot, Warehouse
from starflow.sources.tables import (
    CUSTOMER_MASTER,
    SKU_MASTER,
    STAGED_FACTS,
    read_input,
)

_LOAD_ID = "feeds"


def load_initial_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feeds into an empty warehouse and return the fact table."""
    warehouse = Warehouse(
        spark, f"{inputs.resolve_output_dir(spark, output_dir)}/warehouse"
    )
    snapshot = load.load_feeds(
        inputs.read_raw_rows(spark, data_dir), warehouse, _LOAD_ID
    )
    return facts_with_natural_keys(snapshot.star())


def load_incremental_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feeds on top of the stored tables, with backups, and return the fact table."""
    snapshot = _load_with_backups(
        spark, data_dir, inputs.resolve_output_dir(spark, output_dir)
    )
    return facts_with_natural_keys(snapshot.star())


def load_resume_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Test recovery: interrupt a load before the fact write, resume, and return control totals."""

    def interrupt_fact_write(table_name: str) -> None:
        if table_name == FACTS.name:
            raise InterruptedError("The drill stops the load here")

    folder = inputs.resolve_output_dir(spark, output_dir)
    journal_dir = TemporaryFolder(spark, get_checkpoint_dir(spark), "journal")
    try:
        with suppress(InterruptedError):
            _resume_or_load(
                spark,
                data_dir,
                folder,
                journal_dir.path,
                before_write=interrupt_fact_write,
            )
        snapshot = _resume_or_load(spark, data_dir, folder, journal_dir.path)
    finally:
        journal_dir.remove()
    return table_totals(
        snapshot.star(), inputs.read_stored_tables(spark, data_dir)
    ).drop("with_project")


def roll_back_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feeds, roll back the latest delivery, and return every row before and after."""
    warehouse = _load_latest_delivery_separately(spark, data_dir, output_dir)
    snapshot = warehouse.snapshot()
    return undone_rows(
        snapshot.star(), warehouse.roll_back(snapshot.version - 1).star()
    )


def compact_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target_bytes: int = upkeep.TARGET_FILE_BYTES,
    keep_versions: int = 1,
) -> DataFrame:
    """Load the feeds in two batches, compact and vacuum the tables, and return control totals."""
    warehouse = _load_latest_delivery_separately(spark, data_dir, output_dir)

    def build_file_count_column() -> Column:
        map_entries = (
            f"'{t.name}', {upkeep.count_files(warehouse, t.name)}L" for t in TABLES
        )
        return F.expr(f"map({', '.join(map_entries)})[table_name]")

    files_before = build_file_count_column().alias("files_before")
    star = upkeep.compact(warehouse, target_bytes).star()
    upkeep.vacuum(warehouse, keep_versions)
    files_after = build_file_count_column().alias("files_after")
    totals_df = table_totals(star, star)
    return totals_df.select(
        "table_name", "row_count", "max_key", "units", files_before, files_after
    )


def backfill_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill pending deliveries and return the ledger of per-delivery results."""
    warehouse = inputs.init_warehouse_copy(
        spark, data_dir, inputs.resolve_output_dir(spark, output_dir)
    )
    return backfill(inputs.read_raw_rows(spark, data_dir), warehouse)


def load_change_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load: return the facts it would insert or update, with the changed columns."""
    star = inputs.read_stored_tables(spark, data_dir, FACTS, *FACT_DIMENSIONS)
    return preview_changes(inputs.read_loadable_rows(spark, data_dir), star)


def load_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feeds and return a change feed of fact inserts and updates to apply downstream."""
    folder = inputs.resolve_output_dir(spark, output_dir)
    warehouse, batch = _prepare_warehouse_and_batch(spark, data_dir, folder)
    previous_snapshot = warehouse.snapshot()
    return fact_changes(
        previous_snapshot, load.load_batch(batch, warehouse, load_id=_LOAD_ID)
    )


def append_product_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new products from the feeds and return the product dimension."""
    return _append_dimension(spark, data_dir, output_dir, PRODUCTS)


def append_reseller_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new resellers from the feeds and return the reseller dimension."""
    return _append_dimension(spark, data_dir, output_dir, RESELLERS)


def publish_staged_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the staged batch and return the fact table with each row's outcome."""
    folder = inputs.resolve_output_dir(spark, output_dir)
    warehouse = inputs.init_warehouse_copy(
        spark, data_dir, folder, FACTS, *FACT_DIMENSIONS
    )
    return publish_staged(
        read_input(spark, data_dir, STAGED_FACTS), warehouse, "staged"
    )


def publish_star_to_database(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    database: Database | None = None,
) -> DataFrame:
    """Publish the stored tables and then the feeds to a database, and return its control totals.

    ``database`` defaults to an embedded database, which is only accessible from a local session.
    """
    folder = inputs.resolve_output_dir(spark, output_dir)
    stored_tables = inputs.read_stored_tables(spark, data_dir)
    with nullcontext(database) if database else embedded_database(spark) as target_db:
        batch, _ = run_parallel(
            spark,
            lambda: _prepare_batch(spark, data_dir, folder),
            lambda: target_db.import_tables(stored_tables),
        )
        load.publish_batch(batch, target_db)
        return materialize(table_totals(target_db.star(), stored_tables))


def fill_partner_keys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feeds, then populate the reseller and distributor foreign keys on their facts."""
    folder = inputs.resolve_output_dir(spark, output_dir)
    warehouse, sales_df = _load_and_get_sales(
        spark, data_dir, folder, "cnpj_revenda", "distributor"
    )
    sales_df = materialize(
        sales_df.drop("arrival", "first_arrival", "versions"), dense=True
    )
    facts_df = fill_partner_ids(sales_df, warehouse).read(FACTS.name)
    return facts_df.join(
        sales_df.withColumn("is_sold", F.lit(True)), "chave_negocio", "left"
    ).selectExpr(
        "fato_id",
        "chave_negocio",
        "id_revenda",
        "id_dist",
        "is_sold IS NOT NULL AS is_filled",
    )


def fill_customer_root_and_sku_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the feeds, link all facts to customer and SKU master data, and report match status."""
    folder = inputs.resolve_output_dir(spark, output_dir)
    warehouse, sales_df = _load_and_get_sales(
        spark, data_dir, folder, "end_customer_code"
    )
    master_dfs = (
        read_input(spark, data_dir, name) for name in (CUSTOMER_MASTER, SKU_MASTER)
    )
    facts_df = fill_master_ids(sales_df, *master_dfs, warehouse)
    match_columns = ["id_cf_raiz", "id_skus", "customer_status", "sku_status"]
    return facts_df.select("fato_id", "chave_negocio", "produto_key", *match_columns)


def recover_fact_distributors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Link each stored fact to the distributor parsed from its business key."""
    folder = inputs.resolve_output_dir(spark, output_dir)
    warehouse = inputs.init_warehouse_copy(
        spark, data_dir, folder, FACTS, DATES, PRODUCTS, DISTRIBUTORS
    )
    facts_df = recover_distributors(warehouse)
    return facts_df.select(
        "fato_id", "chave_negocio", "distributor", "id_dist", "status"
    )


def export_flat_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a denormalized sales table partitioned by year and month, and read it back."""
    star = inputs.read_stored_tables(spark, data_dir, FACTS, *FACT_DIMENSIONS)
    return export_sales(star, inputs.resolve_output_dir(spark, output_dir))


def _prepare_batch(spark: SparkSession, data_dir: str, folder: str) -> Batch:
    return load.quarantine_and_prepare_batch(
        inputs.read_clean_rows(spark, data_dir), f"{folder}/quarantine"
    )


def _prepare_warehouse_and_batch(
    spark: SparkSession, data_dir: str, folder: str
) -> tuple[Warehouse, Batch]:
    warehouse, batch = run_parallel(
        spark,
        lambda: inputs.init_warehouse_copy(spark, data_dir, folder),
        lambda: _prepare_batch(spark, data_dir, folder),
    )
    return warehouse, batch


def _load_with_backups(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    journal: Journal | None = None,
    **hooks,
) -> Snapshot:
    warehouse, batch = _prepare_warehouse_and_batch(spark, data_dir, folder)
    warehouse = replace(warehouse, **hooks)
    return load.load_batch(batch, warehouse, f"{folder}/backups", _LOAD_ID, journal)


def _resume_or_load(
    spark: SparkSession, data_dir: str, folder: str, journal_dir: str, **hooks
) -> Snapshot:
    """Resume an interrupted load using only its on-disk state, or start a new one."""
    journal = Journal(spark, journal_dir)
    warehouse = replace(inputs.init_warehouse_copy(spark, data_dir, folder), **hooks)
    resumed_snapshot = load.resume_load(journal, warehouse, _LOAD_ID)
    return resumed_snapshot or _load_with_backups(
        spark, data_dir, folder, journal, **hooks
    )


def _load_and_get_sales(
    spark: SparkSession, data_dir: str, folder: str, *columns: str
) -> tuple[Warehouse, DataFrame]:
    """Load the feeds and return the warehouse and the latest version of each sale.

    ``columns`` selects sales columns that are not stored in the fact table.
    """
    warehouse, batch = _prepare_warehouse_and_batch(spark, data_dir, folder)
    load.load_batch(batch, warehouse, load_id=_LOAD_ID)
    return warehouse, current_sales(batch.rows, *columns)


def _load_latest_delivery_separately(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    folder = inputs.resolve_output_dir(spark, output_dir)
    warehouse, batch = _prepare_warehouse_and_batch(spark, data_dir, folder)
    for load_id, sub_batch in zip(
        ("earlier", "latest"), split_off_latest_delivery(batch)
    ):
        load.load_batch(sub_batch, warehouse, load_id=load_id)
    return warehouse


def _append_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None, table: Table
) -> DataFrame:
    folder = inputs.resolve_output_dir(spark, output_dir)
    warehouse = inputs.init_warehouse_copy(spark, data_dir, folder, table)
    snapshot = load.append_dimension(
        inputs.read_loadable_rows(spark, data_dir), warehouse, table
    )
    return snapshot.read(table.name).withColumn(
        "is_new", inputs.is_new_row(spark, data_dir, table)
    )
