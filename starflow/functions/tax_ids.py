"""Normalize distributor, reseller and end customer tax IDs. Check digits are not validated."""

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from starflow import rules


def bare_tax_id(cell: Column) -> Column:
    """Strip punctuation from a tax ID; return null if the result is blank."""
    has_content = cell.rlike(rf"[^\s{rules.TAX_ID_PUNCTUATION}]")
    # One replace per character operates on bytes and is several times faster than translate.
    return F.when(
        has_content, reduce(F.replace, map(F.lit, rules.TAX_ID_PUNCTUATION), cell)
    )


def padded_tax_id(cell: Column) -> Column:
    """Strip punctuation and restore the leading zeros that spreadsheets drop. Never truncates."""
    stripped_id = bare_tax_id(cell)
    return F.lpad(
        stripped_id, F.greatest(F.length(stripped_id), F.lit(rules.TAX_ID_WIDTH)), "0"
    )


def company_root(tax_id: Column) -> Column:
    """Return the prefix shared by all branches of a company, or null for a non-company ID."""
    is_company = tax_id.rlike(rf"\A\d{{{rules.TAX_ID_WIDTH}}}\z")
    return F.when(is_company, F.substring(tax_id, 1, rules.COMPANY_ROOT_WIDTH))
