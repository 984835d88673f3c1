"""Dimensional modelling: build five dimensions and a fact batch from clean rows."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow import rules
from starflow.functions.dates import format_compact_date
from starflow.model import (
    DATES,
    DIMENSIONS,
    DISTRIBUTORS,
    FACT_DIMENSIONS,
    FACT_VALUE_COLUMNS,
    FACTS,
    PLACEHOLDER_COLUMNS,
    PRODUCTS,
    RESELLERS,
    SALES_TYPES,
    Star,
    Table,
)
from starflow.operators.frames import get_max_value, union_all
from starflow.operators.joins import lookup_join
from starflow.operators.numbering import number_rows_by_part, number_rows
from starflow.operators.picking import first_per_key
from starflow.plans.cleaning import CLEAN_COLUMNS, clean_rows
from starflow.runtime.scratch import materialize

# Maps each dimension's columns to their source columns in the clean rows, natural key first.
_MEMBER_COLUMNS = {
    DATES: {"salesdate": "salesdate", "semana_fiscal": "fiscal_week"},
    SALES_TYPES: {"salestype": "salestype"},
    PRODUCTS: {"pn": "pn", "product_type": "product_type", "lfd_flag": "lfd_flag"},
    RESELLERS: {
        "cnpj_revenda": "cnpj_revenda",
        "distributor_name": "distributor",
        "tier1_partner_code": "tier1_code",
        "tier2_partner_name": "tier2_partnername",
        "estado": "tier2_partnerstate",
        "cidade": "tier2_partnercity",
    },
    DISTRIBUTORS: {
        "nome_distribuidor": "distributor",
        "cnpj_distribuidor": "tier1_code",
    },
}

# Members are "stacked" in one table, as a dimension name plus these string columns, so that one
# aggregation deduplicates all five dimensions and one sort assigns their surrogate keys.
MEMBER_KEY = ("dimension", "natural_key")
_STACKED_COLUMNS = ("natural_key", *(f"attribute_{n}" for n in range(1, 6)))

# High-cardinality dimensions that grow with sales. The others stay small at any batch size.
_LARGE_DIMENSIONS = (PRODUCTS, RESELLERS)

# Attributes that are constant or derived from the member's own columns.
_DERIVED_COLUMNS = {
    DATES: (
        "day(salesdate) AS dia",
        "month(salesdate) AS mes",
        "year(salesdate) AS ano",
    ),
    RESELLERS: (f"'{rules.RESELLER_NATURE}' AS natureza",),
}


@dataclass(frozen=True)
class Batch:
    """Clean rows and their dimension members, both materialized because many outputs read them.

    ``split_by`` divides the data into independent batches that are modelled in the same passes.
    If rows were quarantined, ``before_quarantine`` holds the full batch for the backup.
    Providing ``row_count`` saves the load a pass over the rows.
    """

    rows: DataFrame
    members: DataFrame
    split_by: tuple[str, ...] = ()
    before_quarantine: "Batch | None" = None
    row_count: int | None = None

    @property
    def months(self) -> list[str]:
        """The distinct months (yyyyMM) of the sales dates, and therefore of the business keys.

        The list stays small, with at most one entry per calendar month.
        """
        return sorted(self._first_deliveries)

    @property
    def first_delivery(self) -> date | None:
        return min(filter(None, self._first_deliveries.values()), default=None)

    @cached_property
    def _first_deliveries(self) -> dict[str, date]:
        month = F.substring(format_compact_date(F.col("salesdate")), 1, 6)
        date_members = select_dimension_members(self.members, DATES)
        return dict(
            date_members.groupBy(month).agg(F.min("arrival.delivered_on")).collect()
        )


def find_members(
    df: DataFrame,
    split_by: Sequence[str] = (),
    dimensions: Sequence[Table] = DIMENSIONS,
) -> DataFrame:
    """Return one stacked member per natural key, including null, taken from its earliest row.

    Selecting a whole row requires a sort, so low-cardinality dimensions are first reduced with a
    hash aggregate. The others skip that extra shuffle because it would remove few rows.
    """

    def stack_dimensions(tables: list[Table]) -> DataFrame:
        structs = (
            _stacked_member_struct(d, _MEMBER_COLUMNS[d].values()) for d in tables
        )
        return df.select(*split_by, F.inline(F.array(*structs)), "arrival")

    candidates = []
    if small_dimensions := [d for d in dimensions if d not in _LARGE_DIMENSIONS]:
        candidates.append(_first_versions(stack_dimensions(small_dimensions)))
    if large_dimensions := [d for d in dimensions if d in _LARGE_DIMENSIONS]:
        candidates.append(stack_dimensions(large_dimensions))
    return first_per_key(union_all(candidates), [*MEMBER_KEY, *split_by], "arrival")


def _first_versions(members: DataFrame) -> DataFrame:
    """Return the earliest row for each version of a stacked member per delivered feed or file."""
    *source_fields, position_field = members.schema["arrival"].dataType.names
    version_columns = [name for name in members.columns if name != "arrival"]
    source_columns = {f"_{name}": F.col(f"arrival.{name}") for name in source_fields}
    versions = (
        members.withColumns(source_columns)
        .groupBy(*version_columns, *source_columns)
        .agg(F.min(f"arrival.{position_field}").alias(f"_{position_field}"))
    )
    arrival = F.struct(
        *(F.col(f"_{name}").alias(name) for name in (*source_fields, position_field))
    )
    return versions.select(*version_columns, arrival.alias("arrival"))


def stack_members(members: DataFrame, dimension: Table, arrival: Column) -> DataFrame:
    """Convert dimension rows to stacked members, using ``arrival`` as their ordering column."""
    member_struct = _stacked_member_struct(dimension, _MEMBER_COLUMNS[dimension])
    return members.select(arrival.alias("arrival"), F.inline(F.array(member_struct)))


def select_dimension_members(stacked: DataFrame, dimension: Table) -> DataFrame:
    """Select one dimension's members from the stacked table and restore its column names."""
    return _unstack(stacked.filter(F.col("dimension") == dimension.name), dimension)


def _stacked_member_struct(dimension: Table, columns: Iterable[str]) -> Column:
    column_pairs = zip_longest(columns, _STACKED_COLUMNS, fillvalue="NULL")
    fields_sql = ", ".join(
        f"STRING({column}) AS {stacked_name}" for column, stacked_name in column_pairs
    )
    return F.expr(f"struct('{dimension.name}' AS dimension, {fields_sql})")


def _unstack(members: DataFrame, dimension: Table) -> DataFrame:
    natural_key, *attributes = (
        f"TRY_CAST({stacked_name} AS {dimension.field(name).type}) AS {name}"
        for stacked_name, name in zip(_STACKED_COLUMNS, _MEMBER_COLUMNS[dimension])
    )
    passthrough = [
        name
        for name in members.columns
        if name not in ("dimension", "key", *_STACKED_COLUMNS)
    ]
    surrogate_key = [f"key AS {dimension.key}"] if "key" in members.columns else []
    derived = _DERIVED_COLUMNS.get(dimension, ())
    return members.selectExpr(
        natural_key, *passthrough, *attributes, *derived, *surrogate_key
    )


def first_members(df: DataFrame, dimension: Table) -> DataFrame:
    """Return one dimension's members, each with the attributes and arrival of its earliest row."""
    return _unstack(find_members(df, dimensions=[dimension]), dimension)


def assign_surrogate_keys(stacked: DataFrame, split_by: Sequence[str] = ()) -> Star:
    """Return the five dimensions with batch-local keys, contiguous from 1 in arrival order."""
    by_dimension = number_rows_by_part(
        stacked, "dimension", ["arrival"], "key", split_by
    )
    empty_df = stacked.selectExpr("*", "0L AS key").filter("false")
    return {
        d: _unstack(by_dimension.get(d.name, empty_df).drop("arrival"), d)
        for d in DIMENSIONS
    }


def build_dimension(df: DataFrame, dimension: Table) -> DataFrame:
    """Build one dimension table from a batch of clean rows."""
    return number_rows(first_members(df, dimension), ["arrival"], dimension.key).drop(
        "arrival"
    )


def prepare_batch(df: DataFrame, split_by: Sequence[str] = ()) -> Batch:
    """Build a batch from materialized clean rows by extracting their dimension members."""
    return Batch(df, materialize(find_members(df, split_by)), tuple(split_by))


def merge_delivery_batches(batches: Batch, but: Iterable[date] = ()) -> Batch:
    """Merge per-delivery batches into one, excluding the delivery dates in ``but``."""
    is_included = ~F.col("arrival.delivered_on").isin(list(but))
    members = first_per_key(batches.members.filter(is_included), MEMBER_KEY, "arrival")
    return Batch(batches.rows.filter(is_included), members)


def split_off_latest_delivery(batch: Batch) -> tuple[Batch, Batch]:
    """Split a batch into all earlier deliveries and the latest delivery.

    Members come from their earliest row, so those of the earlier batch need no recomputation.
    One aggregation finds the latest date and both row counts, collecting one row per delivery.
    """
    deliveries = materialize(batch.rows.groupBy("delivered_on").count())
    latest_date = get_max_value(deliveries, "delivered_on")
    counts = dict(deliveries.collect())
    is_latest = F.col("arrival.delivered_on").eqNullSafe(latest_date)
    latest = replace(
        prepare_batch(batch.rows.filter(is_latest)),
        row_count=counts.pop(latest_date, 0),
    )
    earlier = Batch(batch.rows.filter(~is_latest), batch.members.filter(~is_latest))
    return replace(earlier, row_count=sum(counts.values())), latest


def with_fact_keys(
    sales: DataFrame, dimensions: Star, split_by: Sequence[str] = ()
) -> DataFrame:
    """Add the three dimension keys, looked up by natural key, and the placeholder columns."""
    for dimension in FACT_DIMENSIONS:
        join_keys = [*split_by, dimension.natural_key]
        sales = lookup_join(
            sales,
            dimensions[dimension].select(*join_keys, dimension.key),
            join_keys,
            null_safe=True,
        )
    return sales.withColumns(dict.fromkeys(PLACEHOLDER_COLUMNS, F.lit(0)))


def with_attributes(
    facts: DataFrame, star: Star, columns: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join dimension ``columns`` to facts by surrogate key. 'inner' drops unmatched facts."""
    for dimension in FACT_DIMENSIONS:
        if attributes := [name for name in columns if name in dimension.columns]:
            members = star[dimension].select(dimension.key, *attributes)
            facts = lookup_join(facts, members, [dimension.key], how)
    return facts


def facts_with_natural_keys(star: Star) -> DataFrame:
    """Return all facts with their referenced date, sales type and product code appended."""
    natural_keys = [dimension.natural_key for dimension in FACT_DIMENSIONS]
    facts = star[FACTS]
    return with_attributes(facts, star, natural_keys).select(
        *facts.columns, *natural_keys
    )


def build_star(batch: Batch) -> Star:
    """Build the six tables with batch-local keys. Each row becomes a fact, including duplicates."""
    dimensions = assign_surrogate_keys(batch.members, batch.split_by)
    origin_columns = [
        name for name in batch.rows.columns if name not in (*CLEAN_COLUMNS, "arrival")
    ]
    facts = with_fact_keys(batch.rows, dimensions, batch.split_by)
    return {
        **dimensions,
        FACTS: facts.select(*origin_columns, FACTS.natural_key, *FACT_VALUE_COLUMNS),
    }


def transform(raw_df: DataFrame) -> Star:
    """Clean raw rows and build a star schema. Empty input produces six empty, typed tables."""
    return build_star(prepare_batch(materialize(clean_rows(raw_df))))
