"""Distributor and reseller reports, built from current sales, which retain the partner columns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions.dates import month_start
from starflow.functions.tax_ids import company_root
from starflow.operators.frames import sum_where
from starflow.operators.picking import top_n_per_key
from starflow.runtime.scratch import checkpoint


def market_shares(sales: DataFrame) -> DataFrame:
    """Compute distributor market shares and the Herfindahl index per state and product type."""
    per_distributor = (
        sales.filter("qty > 0")
        .groupBy(
            F.col("tier2_partnerstate").alias("estado"), "product_type", "distributor"
        )
        .agg(
            F.sum("qty").alias("units"),
            F.count_distinct("cnpj_revenda").alias("resellers"),
        )
    )
    market_window = Window.partitionBy("estado", "product_type")
    return (
        per_distributor.withColumn(
            "unit_share", F.col("units") / F.sum("units").over(market_window)
        )
        .withColumn("share_rank", F.rank().over(market_window.orderBy(F.desc("units"))))
        .withColumn("concentration", F.sum(F.pow("unit_share", 2)).over(market_window))
    )


def company_totals(sales: DataFrame) -> DataFrame:
    """Aggregate reseller branch sales by the company root of their tax ID (CNPJ)."""
    channel_totals = checkpoint(
        sales.groupBy("cnpj_revenda", "distributor")
        .agg(
            F.count("*").alias("sale_count"),
            F.sum("qty").alias("units"),
            F.max("salesdate").alias("last_sale"),
        )
        .withColumn("company_root", company_root(F.col("cnpj_revenda")))
        .filter("company_root IS NOT NULL")
    )
    branch_stats = (
        channel_totals.groupBy("company_root", "cnpj_revenda")
        .agg(F.sum("units").alias("units"))
        .groupBy("company_root")
        .agg(
            F.count("*").alias("branches"),
            F.expr("min_by(cnpj_revenda, struct(-units, cnpj_revenda)) AS main_branch"),
        )
    )
    totals = channel_totals.groupBy("company_root").agg(
        F.count_distinct("distributor").alias("distributors"),
        F.sum("sale_count").alias("sale_count"),
        F.sum("units").alias("units"),
        F.max("last_sale").alias("last_sale"),
    )
    return branch_stats.join(totals, "company_root").select(
        "company_root", "branches", *totals.columns[1:], "main_branch"
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly reseller retention, with cohorts defined by first-purchase month."""
    monthly_activity = (
        sales.filter("qty > 0")
        .groupBy("cnpj_revenda", month_start("salesdate").alias("month"))
        .agg(F.sum("qty").alias("units"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("cnpj_revenda"))
        )
        .withColumn(
            "months_since", F.months_between("month", "cohort_month").cast("int")
        )
    )
    # Every reseller is active in its cohort month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_resellers").over(Window.partitionBy("cohort_month"))
    return (
        monthly_activity.groupBy("cohort_month", "months_since")
        .agg(F.count("*").alias("active_resellers"), F.sum("units").alias("units"))
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_month", "months_since", "cohort_size", "active_resellers", "units"
        )
        .withColumn("retention", F.col("active_resellers") / F.col("cohort_size"))
    )


def sample_per_distributor(
    sales: DataFrame, sample_size: int = 20, seed: str = "audit"
) -> DataFrame:
    """Return a simple random sample of each distributor's sales, with sampling weights.

    Rows are selected by a hash of the business key, so the sample is deterministic per ``seed``.
    """
    sales = checkpoint(sales.select("chave_negocio", "distributor", "salesdate", "qty"))
    hash_order = [F.xxhash64(F.lit(seed), "chave_negocio"), "chave_negocio"]
    population_sizes = sales.groupBy("distributor").agg(
        F.count("*").alias("population")
    )
    return (
        top_n_per_key(sales, ["distributor"], hash_order, sample_size, "draw")
        .join(population_sizes, "distributor")
        .selectExpr(
            *sales.columns,
            "population",
            f"population / least(population, {sample_size}) AS weight",
        )
    )


def returns_with_last_sale(sales: DataFrame) -> DataFrame:
    """Match daily returns per reseller and product to the latest purchase on or before that day.

    This as-of join runs on daily totals, so each window partition has at most one row per day.
    Unmatched returns get null purchase columns: the sale predates the feeds or was never reported.
    """
    qty = F.col("qty")
    key_columns = ["cnpj_revenda", "pn"]
    purchase = F.when(F.col("sold_units") > 0, F.struct("salesdate", "sold_units"))
    as_of_window = Window.partitionBy(*key_columns).orderBy("salesdate")
    return (
        sales.groupBy(*key_columns, "salesdate")
        .agg(
            sum_where(qty > 0, qty).alias("sold_units"),
            sum_where(qty < 0, -qty).alias("returned_units"),
        )
        .withColumn("purchase", F.last(purchase, ignorenulls=True).over(as_of_window))
        .filter("returned_units > 0")
        .selectExpr(
            *key_columns,
            "salesdate AS returned_on",
            "returned_units",
            "purchase.salesdate AS sold_on",
            "purchase.sold_units",
            "datediff(salesdate, purchase.salesdate) AS days_held",
        )
    )
