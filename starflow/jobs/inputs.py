"""Shared input readers and setup helpers for jobs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.model import TABLES, Star, Table
from starflow.operators.frames import get_max_value
from starflow.plans.cleaning import clean_rows, current_sales, loadable_rows
from starflow.runtime import files
from starflow.runtime.scratch import new_scratch_path
from starflow.sinks.warehouse import Warehouse
from starflow.sources.feeds import read_feeds
from starflow.sources.landing import restore_landing
from starflow.sources.tables import ARCHIVED_LINES, feed_paths, read_input, read_star


def read_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feeds(spark, feed_paths(data_dir))


def read_clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_rows(read_raw_rows(spark, data_dir))


def read_loadable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return loadable_rows(read_clean_rows(spark, data_dir))


def read_current_sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the latest version of each sale, pruned to ``columns`` to reduce shuffle size."""
    return current_sales(read_loadable_rows(spark, data_dir), *columns)


def read_stored_tables(spark: SparkSession, data_dir: str, *tables: Table) -> Star:
    """Read the given star schema tables, or all of them by default.

    If ``data_dir`` is a warehouse, read from its latest snapshot.
    """
    snapshot = Warehouse(spark, data_dir).snapshot()
    if snapshot.version:
        return {table: snapshot.read(table.name) for table in tables or TABLES}
    return read_star(spark, data_dir, tables or TABLES)


def read_stored_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return read_stored_tables(spark, data_dir, table)[table]


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    return output_dir or new_scratch_path(spark, "output")


def init_warehouse_copy(
    spark: SparkSession, data_dir: str, output_dir: str, *tables: Table
) -> Warehouse:
    """Return the warehouse under ``output_dir``, seeding it from the stored tables if new."""
    warehouse = Warehouse(spark, f"{output_dir}/warehouse")
    if warehouse.snapshot().version == 0:
        warehouse.import_tables(read_stored_tables(spark, data_dir, *tables))
    return warehouse


def is_new_row(spark: SparkSession, data_dir: str, table: Table) -> Column:
    """Flag rows added to a warehouse copy, whose surrogate keys exceed the stored maximum."""
    max_key = get_max_value(read_stored_table(spark, data_dir, table), table.key)
    return F.lit(True) if max_key is None else F.col(table.key) > max_key


def init_landing_copy(spark: SparkSession, data_dir: str, output_dir: str) -> str:
    """Return the landing path under ``output_dir``, restoring it from the archive if missing."""
    landing_dir = f"{output_dir}/landing"
    if not files.exists(spark, landing_dir):
        restore_landing(read_input(spark, data_dir, ARCHIVED_LINES), landing_dir)
    return landing_dir
