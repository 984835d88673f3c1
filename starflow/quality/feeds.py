"""Completeness, validity and timeliness checks for the source feeds."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow import rules
from starflow.functions.cells import null_if_missing, quantity, parse_bigint
from starflow.functions.dates import parse_day_first_date, month_start, sales_date
from starflow.operators.frames import union_all, filter_without_pushdown
from starflow.plans.cleaning import (
    business_filters,
    clean_rows,
    consolidate,
    current_sales,
    dropped_rows,
    loadable_rows,
    with_load_violation,
    with_partner_codes,
)
from starflow.runtime.scratch import checkpoint

# A sale is late if it misses the next weekly delivery.
ON_TIME_DAYS = 7


def distributor_scores(raw: DataFrame) -> DataFrame:
    """Return each distributor's failure counts for five checks and share of rows passing all."""
    error_conditions = {
        "bad_dates": sales_date(F.col("salesdate")).isNull(),
        "defaulted_quantities": parse_bigint(F.col("qty")).isNull(),
        "missing_invoices": F.isnull("invoice_number"),
        "missing_products": F.isnull("pn"),
        "missing_resellers": F.isnull("tier2_code"),
    }
    return (
        with_partner_codes(consolidate(raw))
        .withColumns(error_conditions)
        .groupBy("distributor")
        .agg(
            F.count("*").alias("row_count"),
            *(F.count_if(name).alias(name) for name in error_conditions),
            (F.count_if(~F.greatest(*error_conditions)) / F.count("*")).alias(
                "sound_share"
            ),
        )
    )


def column_profile(raw: DataFrame) -> DataFrame:
    """Profile each feed's sales columns: missing and distinct counts, max length and mode."""
    frequencies = (
        raw.unpivot("feed", list(rules.SALES_COLUMNS), "column_name", "value")
        .groupBy("feed", "column_name", null_if_missing("value").alias("value"))
        .agg(F.count("*").alias("cells"))
    )
    # Negate the count so min() picks the most frequent value, with ties going to the smallest.
    most_frequent = F.expr(
        "min(struct(-cells AS rank, value)) FILTER (WHERE value IS NOT NULL)"
    )
    return frequencies.groupBy("feed", "column_name").agg(
        F.sum("cells").alias("row_count"),
        F.expr("sum(IF(value IS NULL, cells, 0))").alias("missing_cells"),
        F.count("value").alias("distinct_values"),
        F.max(F.char_length("value")).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.zeroifnull(-most_frequent["rank"]).alias("top_count"),
    )


def reconcile(raw: DataFrame) -> DataFrame:
    """Count filtered, unloadable, superseded and current rows per feed and delivery."""
    group_cols = ["feed", "delivered_on"]
    clean = checkpoint(
        with_load_violation(clean_rows(raw)).selectExpr(
            *group_cols,
            "arrival",
            "chave_negocio",
            "qty",
            "problem IS NULL AS is_loadable",
        )
    )
    stage_counts = [
        raw.groupBy(*group_cols).agg(F.count("*").alias("raw")),
        clean.groupBy(*group_cols).agg(
            F.count("*").alias("clean"),
            F.count_if("is_loadable").alias("loadable"),
            F.sum(F.when(F.col("is_loadable"), F.col("qty"))).alias("units"),
        ),
        current_sales(clean.filter("is_loadable"), *group_cols, "qty")
        .groupBy(*group_cols)
        .agg(F.count("*").alias("current_rows"), F.sum("qty").alias("current_units")),
    ]
    combined = union_all(stage_counts, fill_absent=True)
    sums = (
        F.zeroifnull(F.sum(name)).alias(name)
        for name in combined.drop(*group_cols).columns
    )
    return (
        combined.groupBy(*group_cols)
        .agg(*sums)
        .selectExpr(
            *group_cols,
            "raw AS raw_rows",
            "raw - clean AS filtered_rows",
            "clean - loadable AS unloadable_rows",
            "loadable - current_rows AS superseded_rows",
            "current_rows",
            "units - current_units AS superseded_units",
            "current_units",
        )
    )


def restatements(raw: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Report the sales each delivery adds to each month, excluding those already stored."""
    delay_days = F.datediff("first_arrival.delivered_on", "salesdate")
    increments = (
        current_sales(loadable_rows(clean_rows(raw)), "salesdate", "qty")
        .join(stored_facts, "chave_negocio", "left_anti")
        .groupBy(
            month_start("salesdate").alias("month_start"),
            F.col("first_arrival.delivered_on").alias("first_delivered_on"),
        )
        .agg(
            F.count("*").alias("new_sales"),
            F.sum("qty").alias("new_units"),
            F.count_if(delay_days > ON_TIME_DAYS).alias("late_sales"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )
    cumulative_window = Window.partitionBy("month_start").orderBy("first_delivered_on")
    return increments.withColumn(
        "units_so_far", F.sum("new_units").over(cumulative_window)
    )


def reporting_gaps(raw: DataFrame) -> DataFrame:
    """Find runs of consecutive deliveries with no rows from a previously seen distributor."""
    distributor = null_if_missing("distributor").alias("distributor")
    reports = checkpoint(raw.select(distributor, "delivered_on").distinct())
    # There is at most one delivery per day, which bounds both the collected list and the window.
    dates = sorted(
        day for (day,) in reports.select("delivered_on").distinct().collect()
    )
    calendar = F.lit(dates).cast("array<date>")
    position = F.col("number")
    next_position = F.col("next_number")
    distributor_window = Window.partitionBy("distributor").orderBy(position)
    return (
        reports.filter("distributor IS NOT NULL")
        .withColumn(
            "number", F.array_position(calendar, F.col("delivered_on")).cast("int")
        )
        .withColumn(
            "next_number", F.lead(position, 1, len(dates) + 1).over(distributor_window)
        )
        .filter(next_position > position + 1)
        .select(
            "distributor",
            F.element_at(calendar, position + 1).alias("gap_start"),
            F.element_at(calendar, next_position - 1).alias("gap_end"),
            (next_position - position - 1).cast("bigint").alias("missed_deliveries"),
            (next_position > len(dates)).alias("is_open"),
        )
    )


def find_near_miss_rejects(raw: DataFrame) -> DataFrame:
    """Count the rows and units dropped only because of formatting errors.

    These are wrong case or spacing in a sales or product type, or a date that is padded, includes a
    time, uses dashes or starts with the year. Returns one row per distributor and first failing
    rule, so each distributor can be told what to fix. Units are summed as decimals because the
    total may overflow 64 bits.
    """

    def normalize_text(col_name: str) -> Column:
        return F.upper(F.trim(F.regexp_replace(col_name, r"\s+", " ")))

    date_str = F.translate(
        F.substring_index(normalize_text("salesdate"), " ", 1), "-", "/"
    )
    day_first = F.regexp_replace(date_str, r"\A(\d{4})/(\d\d?)/(\d\d?)\z", "$3/$2/$1")
    relaxed_filters = (
        (F.col("reason") != "date") | parse_day_first_date(day_first).isNotNull(),
        normalize_text("salestype").isin([name.upper() for name in rules.SALES_TYPES]),
        business_filters()["distributor"][1],
        normalize_text("product_type").isin(
            [name.upper() for name in rules.PRODUCT_TYPES]
        ),
    )
    flagged_rejects = dropped_rows(raw).withColumn(
        "is_slip", reduce(and_, relaxed_filters)
    )
    return (
        filter_without_pushdown(flagged_rejects, "is_slip")
        .groupBy(null_if_missing("distributor").alias("distributor"), "reason")
        .agg(
            F.count("*").alias("row_count"),
            F.sum(quantity(F.col("qty")).cast("decimal(38, 0)")).alias("lost_units"),
            F.min("bad_value").alias("example"),
        )
    )


def header_changes(file_metadata: DataFrame) -> DataFrame:
    """Detect schema drift: columns 'added', 'dropped' or 'moved' since a feed's previous delivery.

    A column's position is its lowest 1-based index across the delivery's file headers. A column
    dropped by only one feed fails no check, but is silently null in that feed's rows.
    """
    positions = checkpoint(
        file_metadata.filter(F.col("feed").isin(*rules.FEEDS))
        .selectExpr(
            "feed", "delivered_on", "posexplode(header) AS (index, header_name)"
        )
        .groupBy("feed", "delivered_on", "header_name")
        .agg((F.min("index") + 1).alias("position"))
    )
    previous_date = F.lag("delivered_on").over(
        Window.partitionBy("feed").orderBy("delivered_on")
    )
    deliveries = positions.select("feed", "delivered_on").distinct()
    delivery_pairs = deliveries.withColumn("previous", previous_date).filter(
        "previous IS NOT NULL"
    )
    old_positions = positions.toDF("feed", "previous", "header_name", "old_position")
    change = "IF(old_position IS NULL, 'added', IF(position IS NULL, 'dropped', 'moved')) AS change"
    join_keys = ["feed", "delivered_on", "header_name"]
    return (
        delivery_pairs.join(positions, ["feed", "delivered_on"])
        .join(
            delivery_pairs.join(old_positions, ["feed", "previous"]), join_keys, "full"
        )
        .filter("position IS DISTINCT FROM old_position")
        .selectExpr(*join_keys, change, "old_position", "position AS new_position")
    )
