"""Jobs that model the feeds as one star schema batch with batch-local keys, and back it up."""

from pyspark.sql import DataFrame, SparkSession

from starflow.jobs import inputs
from starflow.model import (
    DATES,
    DIMENSIONS,
    DISTRIBUTORS,
    FACTS,
    PRODUCTS,
    RESELLERS,
    SALES_TYPES,
)
from starflow.plans.star import build_dimension, transform
from starflow.quality.dimensions import batch_key_map, reseller_history
from starflow.runtime.scratch import materialize
from starflow.sinks.backups import list_members, read_backup, write_backup


def transform_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform both feeds into a star schema and return the fact batch."""
    return transform(inputs.read_raw_rows(spark, data_dir))[FACTS].drop("delivered_on")


def build_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension, taking each sales date's week label from its first row."""
    return build_dimension(inputs.read_clean_rows(spark, data_dir), DATES)


def build_sales_type_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales type dimension from the distinct sales types in the feeds."""
    return build_dimension(inputs.read_clean_rows(spark, data_dir), SALES_TYPES)


def build_product_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension, taking each product's attributes from its first row."""
    return build_dimension(inputs.read_clean_rows(spark, data_dir), PRODUCTS)


def build_reseller_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the reseller dimension, taking attributes from the first row per resolved tax ID."""
    return build_dimension(inputs.read_clean_rows(spark, data_dir), RESELLERS)


def build_distributor_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the distributor dimension, taking the tax ID from the first row per name."""
    return build_dimension(inputs.read_clean_rows(spark, data_dir), DISTRIBUTORS)


def remap_batch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map batch-local dimension keys to their post-load warehouse surrogate keys."""
    clean_df = materialize(inputs.read_clean_rows(spark, data_dir))
    return batch_key_map(
        clean_df, inputs.read_stored_tables(spark, data_dir, *DIMENSIONS)
    )


def reseller_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reseller's dated name and location history, which the dimension omits."""
    return reseller_history(inputs.read_clean_rows(spark, data_dir))


def backup_fact_snapshot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the backup of the fact batch and read it back."""
    backup_dir = inputs.resolve_output_dir(spark, output_dir)
    write_backup(
        spark,
        {FACTS: transform(inputs.read_raw_rows(spark, data_dir))[FACTS]},
        backup_dir,
    )
    return read_backup(spark, backup_dir, [FACTS])[FACTS]


def backup_dimension_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite the backups of the batch's five dimensions and list their members."""
    backup_dir = inputs.resolve_output_dir(spark, output_dir)
    star = transform(inputs.read_raw_rows(spark, data_dir))
    write_backup(
        spark, {dimension: star[dimension] for dimension in DIMENSIONS}, backup_dir
    )
    return list_members(spark, backup_dir)
