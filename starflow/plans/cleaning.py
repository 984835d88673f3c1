"""Clean, validate and deduplicate raw sales rows.

raw rows -> clean rows (typed, filtered, keyed) -> loadable rows (satisfy warehouse constraints)
-> current sales (latest version per business key). All steps but the last are narrow
transformations that need no shuffle and work on both batch and streaming DataFrames.
"""

from dataclasses import replace
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow import rules
from starflow.functions.cells import null_if_missing, quantity, to_sql_list
from starflow.functions.dates import sales_date
from starflow.functions.keys import business_key
from starflow.functions.tax_ids import bare_tax_id, padded_tax_id
from starflow.model import DATES, DISTRIBUTORS, FACTS, PRODUCTS, RESELLERS
from starflow.operators.constraints import (
    any_violation_sql,
    build_column_constraints,
    with_first_violation,
)
from starflow.operators.frames import filter_without_pushdown
from starflow.operators.numbering import number_rows_by_id
from starflow.operators.picking import last_per_key

CONSOLIDATED_COLUMNS = tuple(
    rules.RENAMED_COLUMNS.get(c, c) for c in rules.SALES_COLUMNS
)

CLEAN_COLUMNS = (
    "chave_negocio",
    "salesdate",
    "salestype",
    "pn",
    "product_type",
    "lfd_flag",
    "qty",
    "invoice_number",
    "projeto",
    "fiscal_week",
    "distributor",
    "tier1_code",
    "tier2_code",
    "end_customer_code",
    "cnpj_revenda",
    "tier2_partnername",
    "tier2_partnerstate",
    "tier2_partnercity",
)

# The tax IDs that can identify a row's reseller, in priority order. Direct sales have no tier 2.
RESELLER_SOURCES = ("tier2", "end_customer", "tier1")

# The target warehouse field for each clean column, in validation order.
_TARGET_FIELDS = (
    FACTS.field("chave_negocio"),
    RESELLERS.field("cnpj_revenda"),
    FACTS.field("qty"),
    PRODUCTS.field("pn"),
    replace(DISTRIBUTORS.field("nome_distribuidor"), name="distributor"),
    FACTS.field("invoice_number"),
    FACTS.field("projeto"),
    replace(DISTRIBUTORS.field("cnpj_distribuidor"), name="tier1_code"),
    replace(RESELLERS.field("tier2_partner_name"), name="tier2_partnername"),
    replace(RESELLERS.field("estado"), name="tier2_partnerstate"),
    replace(RESELLERS.field("cidade"), name="tier2_partnercity"),
    replace(DATES.field("semana_fiscal"), name="fiscal_week"),
    PRODUCTS.field("lfd_flag"),
)
_LOAD_RULES = build_column_constraints(_TARGET_FIELDS)


def _origin_columns(raw_df: DataFrame) -> list[str]:
    return [name for name in raw_df.columns if name not in rules.SALES_COLUMNS]


def consolidate(raw_df: DataFrame) -> DataFrame:
    """Convert missing values to null and apply the final column names. Values are not trimmed."""
    renames = zip(rules.SALES_COLUMNS, CONSOLIDATED_COLUMNS)
    return raw_df.select(
        *_origin_columns(raw_df),
        *(null_if_missing(old).alias(new) for old, new in renames),
    )


def with_arrival_numbers(df: DataFrame) -> DataFrame:
    """Add arrival_no, a 1-based row number across the feed tables in arrival order."""
    return number_rows_by_id(
        df, ["delivered_on", "arrival.feed_rank"], "row_id", "arrival_no"
    )


def with_partner_codes(df: DataFrame) -> DataFrame:
    """Add the three normalized tax IDs and the reseller's (cnpj_revenda) to consolidated rows."""
    normalized = df.withColumns(
        {
            "tier1_code": padded_tax_id(F.col("tier1_partnercode")),
            "tier2_code": padded_tax_id(F.col("tier2_partnercode")),
            "end_customer_code": bare_tax_id(F.col("endcustomer_code")),
        }
    )
    return normalized.withColumn(
        "cnpj_revenda", F.coalesce(*(f"{s}_code" for s in RESELLER_SOURCES))
    )


def reseller_source() -> Column:
    """Return which of the three normalized tax IDs was used for cnpj_revenda."""
    return F.coalesce(*(F.when(F.isnotnull(f"{s}_code"), s) for s in RESELLER_SOURCES))


def business_filters() -> dict[str, tuple[str, Column]]:
    """Map each business drop reason to the column checked and the predicate a raw row must pass.

    Predicates never evaluate to null. A missing type fails, but a missing distributor passes.
    """

    def is_one_of(column: str, values: tuple[str, ...]) -> Column:
        return F.expr(f"{column} IS NOT NULL AND {column} IN {to_sql_list(values)}")

    return {
        "sales_type": ("salestype", is_one_of("salestype", rules.SALES_TYPES)),
        "distributor": (
            "distributor",
            ~is_one_of("distributor", rules.EXCLUDED_DISTRIBUTORS),
        ),
        "product_type": (
            "product_type",
            is_one_of("product_type", rules.PRODUCT_TYPES),
        ),
    }


def clean_rows(raw_df: DataFrame) -> DataFrame:
    """Apply the business filters, cast types, drop invalid dates and add the business key."""
    filtered = raw_df.filter(
        reduce(and_, (predicate for _, predicate in business_filters().values()))
    )
    typed = with_partner_codes(consolidate(filtered)).withColumns(
        {"salesdate": sales_date(F.col("salesdate")), "qty": quantity(F.col("qty"))}
    )
    key = business_key(
        *map(F.col, ("distributor", "invoice_number", "pn", "salesdate", "qty"))
    )
    keyed = filter_without_pushdown(typed, "salesdate IS NOT NULL").withColumn(
        "chave_negocio", key
    )
    return keyed.selectExpr(*_origin_columns(raw_df), *CLEAN_COLUMNS)


def with_drop_reason(raw_df: DataFrame) -> DataFrame:
    """Add drop diagnostics to raw rows: reason (null if kept), bad_value and failed_rules."""
    filters = {"date": ("salesdate", F.isnotnull("_day")), **business_filters()}
    failures = [
        F.when(
            ~predicate,
            F.struct(F.lit(reason).alias("reason"), F.col(column).alias("bad_value")),
        )
        for reason, (column, predicate) in filters.items()
    ]
    checked = raw_df.withColumn("_day", sales_date(F.col("salesdate"))).withColumns(
        {
            "_first": F.coalesce(*failures),
            "failed_rules": reduce(
                add, (failure.isNotNull().cast("int") for failure in failures)
            ),
        }
    )
    return checked.select(*raw_df.columns, "_first.*", "failed_rules")


def dropped_rows(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that ``clean_rows`` drops, with their original values and the reason."""
    return filter_without_pushdown(with_drop_reason(raw_df), "reason IS NOT NULL")


def with_load_violation(clean_df: DataFrame) -> DataFrame:
    """Add column_name and problem for the first warehouse constraint that each row violates."""
    return with_first_violation(clean_df, _LOAD_RULES)


def unloadable_rows(clean_df: DataFrame) -> DataFrame:
    """Return the clean rows that violate a warehouse constraint, with column_name and problem."""
    return with_load_violation(
        filter_without_pushdown(clean_df, any_violation_sql(_LOAD_RULES))
    )


def loadable_rows(clean_df: DataFrame) -> DataFrame:
    """Return the clean rows that satisfy all warehouse constraints."""
    return filter_without_pushdown(
        clean_df, f"({any_violation_sql(_LOAD_RULES)}) IS NOT TRUE"
    )


def current_sales(loadable: DataFrame, *columns: str) -> DataFrame:
    """Return ``columns`` of the latest row per business key, plus first_arrival and versions."""
    return last_per_key(
        loadable.select("chave_negocio", "arrival", *columns),
        ["chave_negocio"],
        "arrival",
        F.min("arrival").alias("first_arrival"),
        F.count("*").alias("versions"),
    )
