"""Jobs that report on sales, products and partners."""

from pyspark.sql import DataFrame, SparkSession

from starflow.jobs import inputs
from starflow.model import (
    DATES,
    DISTRIBUTORS,
    FACT_DIMENSIONS,
    FACTS,
    PRODUCTS,
    RESELLERS,
)
from starflow.reports import estimates, identity, network, partners, products, sales


def units_by_month_and_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units sold per month, product type and sales type from the raw feeds."""
    return sales.monthly_units(inputs.read_loadable_rows(spark, data_dir))


def fiscal_week_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored sell-out and sell-through by fiscal week and product type, with subtotals."""
    star = inputs.read_stored_tables(spark, data_dir, FACTS, *FACT_DIMENSIONS)
    return sales.weekly_rollup(star)


def project_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size, duration and top product of each stored sales project."""
    star = inputs.read_stored_tables(spark, data_dir, FACTS, DATES, PRODUCTS)
    return sales.project_totals(star)


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per month and product type."""
    star = inputs.read_stored_tables(spark, data_dir, FACTS, DATES, PRODUCTS)
    return products.monthly_best_sellers(star)


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product an ABC class by its cumulative share of units."""
    star = inputs.read_stored_tables(spark, data_dir, FACTS, PRODUCTS)
    return products.abc_classes(star)


def product_weekly_run_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's weekly units, four-week run rate and prior-year units."""
    star = inputs.read_stored_tables(spark, data_dir, FACTS, DATES)
    return products.run_rates(star)


def product_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend line to each product's weekly units to detect rising or declining demand."""
    star = inputs.read_stored_tables(spark, data_dir, FACTS, DATES)
    return products.demand_trends(star)


def products_invoiced_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur on at least three invoices."""
    columns = ("distributor", "invoice_number", "pn", "qty")
    return products.invoiced_together(
        inputs.read_current_sales(spark, data_dir, *columns)
    )


def distributor_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distributor market share and market concentration per state and product type."""
    columns = (
        "tier2_partnerstate",
        "product_type",
        "distributor",
        "cnpj_revenda",
        "qty",
    )
    return partners.market_shares(inputs.read_current_sales(spark, data_dir, *columns))


def company_root_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up reseller branch sales to the parent company."""
    columns = ("cnpj_revenda", "distributor", "salesdate", "qty")
    return partners.company_totals(inputs.read_current_sales(spark, data_dir, *columns))


def reseller_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for reseller cohorts defined by first-purchase month."""
    columns = ("cnpj_revenda", "salesdate", "qty")
    return partners.cohort_retention(
        inputs.read_current_sales(spark, data_dir, *columns)
    )


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to the reseller's latest purchase of that product, with days elapsed."""
    columns = ("cnpj_revenda", "pn", "salesdate", "qty")
    return partners.returns_with_last_sale(
        inputs.read_current_sales(spark, data_dir, *columns)
    )


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of twenty sales per distributor for invoice audits."""
    columns = ("distributor", "salesdate", "qty")
    return partners.sample_per_distributor(
        inputs.read_current_sales(spark, data_dir, *columns)
    )


def similar_reseller_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored resellers in the same city whose names are within an edit distance of two."""
    return identity.similar_names(inputs.read_stored_table(spark, data_dir, RESELLERS))


def reseller_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored resellers into businesses, matching by company root and by name and city."""
    return identity.business_groups(
        inputs.read_stored_table(spark, data_dir, RESELLERS)
    )


def resale_chain_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each buyer's distance from an original seller in the resale graph."""
    return network.resale_depths(inputs.read_clean_rows(spark, data_dir))


def partner_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score distributors, resellers and buyers by their centrality in the sales network."""
    columns = ("end_customer_code", "tier2_code", "tier1_code", "qty")
    return network.partner_influence(
        inputs.read_current_sales(spark, data_dir, *columns)
    )


def approx_active_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct resellers and end customers per distributor and month, with totals."""
    return estimates.active_partners(inputs.read_clean_rows(spark, data_dir))


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order size quantiles per month and product type."""
    star = inputs.read_stored_tables(spark, data_dir, FACTS, DATES, PRODUCTS)
    return estimates.order_size_quantiles(star)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter products and resellers in the feeds."""
    return estimates.find_heavy_hitters(inputs.read_clean_rows(spark, data_dir))


def approx_distributor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of resellers shared by each pair of stored distributors."""
    distributors_df = inputs.read_stored_table(spark, data_dir, DISTRIBUTORS)
    return estimates.distributor_overlap(
        inputs.read_clean_rows(spark, data_dir), distributors_df
    )
