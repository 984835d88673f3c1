"""Jobs that apply cleansing rules to the feed tables, individually or together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starflow.functions.cells import quantity, parse_bigint
from starflow.functions.dates import date_form, sales_date
from starflow.jobs import inputs
from starflow.plans import cleaning
from starflow.sinks.quarantine import Rejects, set_aside

_ROW_KEY_COLUMNS = ("feed", "row_id")


def consolidate_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both feeds, convert missing values to null and number the rows in arrival order."""
    numbered_df = cleaning.with_arrival_numbers(
        cleaning.consolidate(inputs.read_raw_rows(spark, data_dir))
    )
    return numbered_df.select(
        *_ROW_KEY_COLUMNS, "delivered_on", "arrival_no", *cleaning.CONSOLIDATED_COLUMNS
    )


def coerce_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each row's quantity to an integer and flag values that defaulted to 0."""
    raw_qty = F.col("qty")
    return inputs.read_raw_rows(spark, data_dir).select(
        *_ROW_KEY_COLUMNS,
        quantity(raw_qty).alias("qty"),
        parse_bigint(raw_qty).isNull().alias("defaulted"),
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's sales date and report its source format."""
    raw_date = F.col("salesdate")
    return inputs.read_raw_rows(spark, data_dir).select(
        *_ROW_KEY_COLUMNS,
        sales_date(raw_date).alias("salesdate"),
        date_form(raw_date).alias("date_form"),
    )


def resolve_reseller(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each row's three tax IDs and resolve which one identifies the reseller."""
    partners_df = cleaning.with_partner_codes(
        cleaning.consolidate(inputs.read_raw_rows(spark, data_dir))
    )
    code_columns = ("tier1_code", "tier2_code", "end_customer_code", "cnpj_revenda")
    return partners_df.select(
        *_ROW_KEY_COLUMNS, *code_columns, cleaning.reseller_source().alias("taken_from")
    )


def clean_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, filtered rows, with business keys, used to build the star schema."""
    return cleaning.clean_rows(inputs.read_raw_rows(spark, data_dir)).drop("arrival")


def quarantine_filtered_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine raw rows rejected by the date and business filters, and return the reasons."""
    rejected_df = cleaning.dropped_rows(inputs.read_raw_rows(spark, data_dir))
    quarantined_df = set_aside(
        rejected_df, inputs.resolve_output_dir(spark, output_dir), Rejects.FILTERED
    )
    return quarantined_df.select(
        *_ROW_KEY_COLUMNS, "delivered_on", "reason", "bad_value", "failed_rules"
    )


def quarantine_unloadable_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine cleansed rows that violate a warehouse constraint, and return the violations."""
    unloadable_df = cleaning.unloadable_rows(inputs.read_clean_rows(spark, data_dir))
    quarantined_df = set_aside(
        unloadable_df, inputs.resolve_output_dir(spark, output_dir), Rejects.UNLOADABLE
    )
    return quarantined_df.select(
        *_ROW_KEY_COLUMNS, "delivered_on", "column_name", "problem"
    )


def current_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each sale, including partner columns not in the fact table."""
    sale_columns = (
        "salesdate",
        "salestype",
        "pn",
        "product_type",
        "qty",
        "invoice_number",
        "projeto",
    )
    code_columns = ("tier1_code", "tier2_code", "end_customer_code", "cnpj_revenda")
    value_columns = (*sale_columns, "distributor", *code_columns, "tier2_partnerstate")
    return inputs.read_current_sales(
        spark, data_dir, "feed", *value_columns
    ).selectExpr(
        "chave_negocio",
        "feed",
        "arrival.row_id",
        "arrival.delivered_on",
        "first_arrival.delivered_on AS first_delivered_on",
        "versions",
        *value_columns,
    )
