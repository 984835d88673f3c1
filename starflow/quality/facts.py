"""Fact quality checks: business key collisions, double-counted sales and quantity outliers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.keys import invoice_line
from starflow.model import FACT_VALUE_COLUMNS
from starflow.operators.joins import lookup_join
from starflow.operators.medians import medians
from starflow.runtime.scratch import checkpoint, materialize


def staged_duplicates(staged: DataFrame) -> DataFrame:
    """Find duplicate business keys in a staged batch and count their distinct versions."""
    versions = (
        staged.filter("chave_negocio IS NOT NULL")
        .groupBy("chave_negocio", *FACT_VALUE_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("staged_id").alias("first"),
            F.max("staged_id").alias("last"),
        )
    )
    return (
        versions.groupBy("chave_negocio")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
            F.min("first").alias("first_staged_id"),
            F.max("last").alias("last_staged_id"),
        )
        .filter("copies > 1")
    )


def key_collisions(loadable: DataFrame) -> DataFrame:
    """Find lines in a delivery that share a business key but differ in sales type or reseller."""
    distinct_lines = loadable.groupBy(
        "chave_negocio", "delivered_on", "qty", "salestype", "cnpj_revenda"
    ).agg(F.count("*").alias("copies"), F.max("arrival").alias("arrival"))
    return (
        distinct_lines.groupBy("delivered_on", "chave_negocio", "qty")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_lines"),
            (F.col("qty") * (F.count("*") - 1)).alias("lost_units"),
            F.max_by("salestype", "arrival").alias("kept_salestype"),
            F.max_by("cnpj_revenda", "arrival").alias("kept_reseller"),
        )
        .filter("distinct_lines > 1")
        .drop("qty")
    )


def corrected_lines(facts: DataFrame) -> DataFrame:
    """Find invoice lines stored with multiple quantities, treating the latest as correct."""
    return (
        facts.withColumn("line_key", invoice_line(F.col("chave_negocio")))
        .filter("invoice_number IS NOT NULL AND line_key IS NOT NULL")
        .groupBy("line_key")
        .agg(
            F.count("*").alias("facts"),
            F.sum("qty").alias("stored_units"),
            F.max("fato_id").alias("latest_fato_id"),
            F.max_by("qty", "fato_id").alias("latest_qty"),
        )
        .filter("facts > 1")
        .withColumn("excess_units", F.col("stored_units") - F.col("latest_qty"))
    )


def outsize_quantities(
    facts: DataFrame, min_facts: int = 10, max_score: float = 10
) -> DataFrame:
    """Find quantity outliers above the product median, scored by median absolute deviation."""
    sales = facts.filter("qty > 0").select("fato_id", "produto_key", "qty")
    qty_counts = checkpoint(
        sales.groupBy("produto_key", "qty").agg(F.count("*").alias("facts"))
    )
    product_counts = qty_counts.groupBy("produto_key").agg(
        F.sum("facts").alias("facts")
    )
    product_medians = materialize(
        medians(qty_counts, "produto_key", "qty", "facts", "median_qty").join(
            product_counts.filter(F.col("facts") >= min_facts),
            "produto_key",
            "left_semi",
        )
    )
    deviations = lookup_join(
        qty_counts, product_medians, ["produto_key"], "inner"
    ).withColumn("deviation", F.abs(F.col("qty") - F.col("median_qty")))
    product_mads = medians(deviations, "produto_key", "deviation", "facts", "mad")
    product_stats = materialize(product_medians.join(product_mads, "produto_key"))
    score_expr = "(qty - median_qty) / greatest(mad, 1) AS score"
    return (
        lookup_join(sales, product_stats, ["produto_key"], "inner")
        .selectExpr(*sales.columns, "median_qty", "mad", score_expr)
        .filter(F.col("score") > max_score)
    )
