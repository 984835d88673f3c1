"""Consistency checks of dimension members against the feeds, each other and batch keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions.cells import fold_code
from starflow.model import (
    DATES,
    DIMENSIONS,
    DISTRIBUTORS,
    PRODUCTS,
    RESELLERS,
    Star,
    Table,
)
from starflow.operators.frames import union_all
from starflow.operators.picking import last_per_key
from starflow.plans.changes import find_new_members
from starflow.plans.cleaning import loadable_rows
from starflow.plans.star import build_dimension, first_members
from starflow.runtime.parallel import map_parallel, run_parallel

# Per dimension, the clean columns for the natural key and the main attribute it should determine.
_KEY_AND_ATTRIBUTE = {
    DATES: ("salesdate", "fiscal_week"),
    PRODUCTS: ("pn", "product_type"),
    DISTRIBUTORS: ("distributor", "tier1_code"),
}

# Per dimension, the lookup key in the clean data and the source column of each stored attribute.
# A row's name and address describe its tier 2 partner, so resellers are matched on that code only.
_TRACKED_ATTRIBUTES = {
    PRODUCTS: ("pn", {"product_type": "product_type", "lfd_flag": "lfd_flag"}),
    RESELLERS: (
        "tier2_code",
        {
            "tier2_partner_name": "tier2_partnername",
            "estado": "tier2_partnerstate",
            "cidade": "tier2_partnercity",
        },
    ),
}

# Dimensions with a manually entered natural key, and the clean column that holds it.
_FREE_TEXT_KEYS = {PRODUCTS: "pn", DISTRIBUTORS: "distributor"}


def _attribute_struct(
    table: Table, key_col: str, value_col: str, column_name: str
) -> Column:
    """Build a struct of natural key, table name, column name and value for one attribute."""
    return F.expr(
        f"struct(STRING({key_col}) AS natural_key, '{table.name}' AS table_name,"
        f" '{column_name}' AS column_name, {value_col} AS value)"
    )


def attribute_conflicts(clean: DataFrame) -> DataFrame:
    """Find members with conflicting attribute values, where only the first value is kept."""
    attribute_structs = [
        _attribute_struct(t, key, value, value)
        for t, (key, value) in _KEY_AND_ATTRIBUTE.items()
    ]
    value_counts = (
        clean.select("arrival", F.inline(F.array(*attribute_structs)))
        .filter("natural_key IS NOT NULL")
        .groupBy("natural_key", "table_name", "value")
        .agg(F.min("arrival").alias("arrival"), F.count("*").alias("row_count"))
    )
    return (
        value_counts.groupBy("table_name", "natural_key")
        .agg(
            F.count("*").alias("distinct_values"),
            F.min_by("value", "arrival").alias("kept_value"),
            (F.sum("row_count") - F.min_by("row_count", "arrival")).alias(
                "overruled_rows"
            ),
        )
        .filter("distinct_values > 1")
    )


def attribute_drift(clean: DataFrame, stored: Star) -> DataFrame:
    """Find stored product and reseller attributes that differ from the last non-null feed value."""
    join_keys = ["natural_key", "table_name", "column_name"]
    attribute_structs = [
        _attribute_struct(table, lookup_key, source_col, attribute)
        for table, (lookup_key, sources) in _TRACKED_ATTRIBUTES.items()
        for attribute, source_col in sources.items()
    ]
    feed_values = clean.select(
        "arrival", F.inline(F.array(*attribute_structs))
    ).dropna()
    stored_values = union_all(
        stored[table].select(
            F.col(table.key).alias("member_key"),
            F.inline(
                F.array(
                    *(
                        _attribute_struct(table, table.natural_key, a, a)
                        for a in sources
                    )
                )
            ),
        )
        for table, (_, sources) in _TRACKED_ATTRIBUTES.items()
    )
    return (
        last_per_key(feed_values, join_keys, "arrival")
        .join(stored_values.withColumnRenamed("value", "stored_value"), join_keys)
        .filter("value IS DISTINCT FROM stored_value")
        .selectExpr(
            "table_name",
            "member_key",
            "column_name",
            "stored_value",
            "value AS feed_value",
            "arrival.delivered_on",
        )
    )


def reseller_history(clean: DataFrame) -> DataFrame:
    """Build a type 2 slowly changing dimension of reseller names and locations."""
    attributes = F.struct(
        "tier2_partnername", "tier2_partnerstate", "tier2_partnercity"
    )
    reseller_records = clean.filter("tier2_code IS NOT NULL").select(
        "tier2_code", "delivered_on", "arrival", attributes.alias("attributes")
    )
    # Each window partition has one row per delivery, regardless of the reseller's sales volume.
    reseller_window = Window.partitionBy("tier2_code").orderBy("delivered_on")
    return (
        last_per_key(reseller_records, ["tier2_code", "delivered_on"], "arrival")
        .withColumn("before", F.lag("attributes").over(reseller_window))
        .filter("attributes IS DISTINCT FROM before")
        .select(
            "tier2_code",
            F.row_number().over(reseller_window).alias("version_no"),
            "attributes.*",
            F.col("delivered_on").alias("valid_from"),
            F.lead("delivered_on").over(reseller_window).alias("valid_to"),
        )
    )


def find_key_variants(clean: DataFrame, stored: Star) -> DataFrame:
    """Find incoming or stored natural keys that differ only in case or leading/trailing spaces."""
    stack_args = ", ".join(
        f"'{table.name}', {column}" for table, column in _FREE_TEXT_KEYS.items()
    )
    feed_keys = clean.selectExpr(
        f"stack({len(_FREE_TEXT_KEYS)}, {stack_args}) AS (table_name, spelling)",
        "false AS is_stored",
    )
    stored_keys = (
        stored[table].selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.natural_key} AS spelling",
            "true AS is_stored",
        )
        for table in _FREE_TEXT_KEYS
    )
    return (
        union_all([feed_keys, *stored_keys])
        .filter("spelling IS NOT NULL")
        .groupBy("table_name", "spelling")
        .agg(
            F.expr("count_if(NOT is_stored) AS feed_rows"),
            F.expr("any(is_stored) AS is_stored"),
        )
        .withColumn("folded_key", fold_code(F.col("spelling")))
        .withColumn(
            "spellings",
            F.count("*").over(Window.partitionBy("table_name", "folded_key")),
        )
        .filter("spellings > 1")
        .select(
            "table_name",
            "spelling",
            "folded_key",
            "spellings",
            "feed_rows",
            "is_stored",
        )
    )


def batch_key_map(clean: DataFrame, stored: Star) -> DataFrame:
    """Map each member in a batch of materialized clean rows to its warehouse key after loading.

    ``status`` is 'stored', 'new', or 'unloaded' for a member found only in quarantined rows.
    """
    spark = clean.sparkSession
    loadable = loadable_rows(clean)

    def get_warehouse_keys(table: Table) -> DataFrame:
        new_members = find_new_members(
            first_members(loadable, table), stored[table], table
        )
        return union_all(
            df.selectExpr(
                table.natural_key, f"{table.key} AS warehouse_key", f"'{s}' AS status"
            )
            for s, df in {"stored": stored[table], "new": new_members}.items()
        )

    batch_dimensions, warehouse_keys = run_parallel(
        spark,
        lambda: map_parallel(
            spark, DIMENSIONS, lambda table: build_dimension(clean, table)
        ),
        lambda: map_parallel(spark, DIMENSIONS, get_warehouse_keys),
    )
    return union_all(
        batch_dimensions[table]
        .join(warehouse_keys[table], table.natural_key, "left")
        .selectExpr(
            f"'{table.name}' AS table_name",
            f"{table.key} AS batch_key",
            f"STRING({table.natural_key}) AS natural_key",
            "warehouse_key",
            "coalesce(status, 'unloaded') AS status",
        )
        for table in DIMENSIONS
    )
