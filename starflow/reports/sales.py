"""Units sold by period, product type and project."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.dates import week_year
from starflow.model import FACTS, PRODUCTS, Star
from starflow.operators.frames import sum_where
from starflow.plans.cleaning import current_sales
from starflow.plans.star import first_members, with_attributes
from starflow.runtime.scratch import checkpoint


def monthly_units(loadable_sales: DataFrame) -> DataFrame:
    """Aggregate current sales by month, sales type and the type the product dimension would assign."""
    sale_columns = ("salesdate", "salestype", "pn", "qty")
    sales = checkpoint(
        loadable_sales.select(
            "chave_negocio", "arrival", "product_type", "lfd_flag", *sale_columns
        )
    )
    per_product = (
        current_sales(sales, *sale_columns)
        .groupBy(
            F.year("salesdate").alias("ano"),
            F.month("salesdate").alias("mes"),
            "salestype",
            "pn",
        )
        .agg(F.count("*").alias("facts"), F.sum("qty").alias("units"))
    )
    return (
        per_product.join(first_members(sales, PRODUCTS), "pn")
        .groupBy("ano", "mes", "product_type", "salestype")
        .agg(
            F.sum("facts").alias("facts"),
            F.sum("units").alias("units"),
            F.count("*").alias("products"),
        )
    )


def weekly_rollup(star: Star) -> DataFrame:
    """Sum sell-out, sell-through and returns by year, fiscal week and product type, with subtotals."""
    sales = with_attributes(
        star[FACTS], star, ["salesdate", "semana_fiscal", "salestype"], "inner"
    )
    qty = F.col("qty")
    measures = {
        "facts": F.count("*"),
        "sellout_units": sum_where(F.col("salestype") == "Sellout", qty),
        "seltru_units": sum_where(F.col("salestype") == "Seltru", qty),
        "returned_units": -sum_where(qty < 0, qty),
    }
    per_product = sales.groupBy(
        week_year("salesdate").alias("sales_year"), "semana_fiscal", "produto_key"
    ).agg(*(measure.alias(name) for name, measure in measures.items()))
    rollup_columns = ["sales_year", "semana_fiscal", "product_type"]
    grain = F.expr(
        "array('type', 'week', 'year', 'all')[bit_count(grouping_id())] AS grain"
    )
    return (
        per_product.join(star[PRODUCTS], PRODUCTS.key)
        .rollup(*rollup_columns)
        .agg(grain, *(F.sum(name).alias(name) for name in measures))
        .select("grain", *rollup_columns, *measures)
    )


def project_totals(star: Star) -> DataFrame:
    """Return the sales totals, date range and best-selling product for each project."""
    sales = with_attributes(
        star[FACTS].filter("projeto IS NOT NULL"), star, ["salesdate"], "inner"
    )
    per_product = sales.groupBy("projeto", "produto_key").agg(
        F.count("*").alias("facts"),
        F.sum("qty").alias("units"),
        F.min("salesdate").alias("first_sale"),
        F.max("salesdate").alias("last_sale"),
    )
    return (
        with_attributes(per_product, star, ["pn"], "inner")
        .groupBy("projeto")
        .agg(
            F.sum("facts").alias("facts"),
            F.sum("units").alias("units"),
            F.count("*").alias("products"),
            F.min("first_sale").alias("first_sale"),
            F.max("last_sale").alias("last_sale"),
            F.expr("min_by(pn, struct(-units, pn)) AS top_pn"),
            F.max("units").alias("top_units"),
        )
    )
