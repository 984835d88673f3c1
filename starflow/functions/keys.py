"""The business key, which identifies a sale across deliveries and defines the fact table grain."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starflow import rules
from starflow.functions.dates import format_compact_date

UNDATED = "undated"


def business_key(
    distributor: Column,
    invoice: Column,
    product: Column,
    sales_date: Column,
    quantity: Column,
) -> Column:
    """Join the five parts with '_', unescaped; return null if distributor or product is null."""
    separator = F.lit("_")
    return F.concat(
        distributor,
        separator,
        F.coalesce(invoice, F.lit(rules.NO_INVOICE)),
        separator,
        product,
        separator,
        format_compact_date(sales_date),
        separator,
        quantity.cast("string"),
    )


def invoice_line(key: Column) -> Column:
    """Strip the quantity from a business key, so that a corrected line matches the original."""
    quantity_length = F.length(F.substring_index(key, "_", -1))
    return F.when(key.contains("_"), F.left(key, F.length(key) - quantity_length - 1))


def key_month(key: Column) -> Column:
    """Extract the yyyyMM month from a business key.

    The month depends only on the key, so it never changes for a fact. Keys without an accepted
    sales date map to ``UNDATED``, which bounds the number of distinct months.
    """
    suffix = F.substring_index(key, "_", -2)
    date_parts = (
        F.substring(suffix, start, length) for start, length in ((1, 4), (5, 2), (7, 2))
    )
    key_date = F.concat_ws("-", *date_parts).try_cast("date")
    has_valid_date = suffix.rlike(r"\A\d{8}_") & key_date.between(
        rules.EARLIEST_DATE, rules.LATEST_DATE
    )
    return F.when(has_valid_date, F.substring(suffix, 1, 6)).otherwise(UNDATED)
