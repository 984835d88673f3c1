"""Export the star schema as one denormalized table for reporting tools without join support."""

from pyspark.sql import DataFrame

from starflow.model import FACTS, Star
from starflow.plans.star import with_attributes

_ATTRIBUTES = (
    "salesdate",
    "semana_fiscal",
    "salestype",
    "pn",
    "product_type",
    "lfd_flag",
)
_PARTITION_COLUMNS = ("sales_year", "sales_month")


def denormalize_sales(star: Star) -> DataFrame:
    """Return every fact with its dimension attributes, which are null where no member matches."""
    return with_attributes(star[FACTS], star, _ATTRIBUTES).selectExpr(
        "fato_id",
        "chave_negocio",
        *_ATTRIBUTES,
        "qty",
        "invoice_number",
        "projeto",
        "year(salesdate) AS sales_year",
        "month(salesdate) AS sales_month",
    )


def export_sales(star: Star, export_dir: str) -> DataFrame:
    """Overwrite ``<export_dir>/flat_sales``, partitioned by year and month, and read it back."""
    sales = denormalize_sales(star)
    path = f"{export_dir}/flat_sales"
    (
        sales.hint("rebalance", *_PARTITION_COLUMNS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*_PARTITION_COLUMNS)
        .parquet(path)
    )
    return sales.sparkSession.read.schema(sales.schema).parquet(path)
