"""Readers for a data directory with one ``<table>.parquet`` file or folder per table."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from starflow import rules
from starflow.model import TABLES, Star, Table

STAGED_FACTS = "fsellout_staging"
ARCHIVED_LINES = "feed_lines"
CUSTOMER_MASTER = "customer_master"
SKU_MASTER = "sku_master"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def feed_paths(data_dir: str) -> dict[str, str]:
    return {feed: table_path(data_dir, f"feed_{feed.lower()}") for feed in rules.FEEDS}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an externally supplied table, inferring its schema."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a fact or dimension table with its declared schema."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table.name))


def read_star(
    spark: SparkSession, data_dir: str, tables: Iterable[Table] = TABLES
) -> Star:
    return {table: read_table(spark, data_dir, table) for table in tables}
