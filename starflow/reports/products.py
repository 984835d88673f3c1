"""Product reports: best sellers, ABC classes, run rates, trends and market basket analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow.functions.dates import month_start, week_start
from starflow.model import FACTS, PRODUCTS, Star
from starflow.operators.cooccurrence import find_frequent_pairs
from starflow.operators.frames import get_max_value
from starflow.operators.joins import lookup_join
from starflow.operators.numbering import running_totals
from starflow.operators.picking import top_n_per_key
from starflow.plans.star import with_attributes
from starflow.runtime.parallel import run_parallel
from starflow.runtime.scratch import checkpoint, materialize


def monthly_best_sellers(star: Star, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by units sold for each month and product type."""
    group_columns = ["month_start", "product_type"]
    monthly_sales = checkpoint(
        with_attributes(star[FACTS], star, ["salesdate"], "inner")
        .groupBy(month_start("salesdate").alias("month_start"), "produto_key")
        .agg(F.sum("qty").alias("units"))
        .filter("units > 0")
        .join(star[PRODUCTS], "produto_key")
        .select(*group_columns, "pn", "units")
    )
    totals = monthly_sales.groupBy(F.struct(*group_columns).alias("summed")).agg(
        F.sum("units").alias("total")
    )
    top_products = top_n_per_key(
        monthly_sales, group_columns, [F.desc("units"), "pn"], top_n, "sales_rank"
    )
    return top_products.join(
        totals, F.struct(*group_columns) == F.col("summed")
    ).selectExpr(
        *group_columns, "sales_rank", "pn", "units", "units / total AS unit_share"
    )


def abc_classes(star: Star, a_percent: int = 80, b_percent: int = 95) -> DataFrame:
    """Assign each product an ABC class by the cumulative unit share of higher-ranked products."""
    product_units = star[FACTS].groupBy("produto_key").agg(F.sum("qty").alias("units"))
    products = checkpoint(
        star[PRODUCTS]
        .select("produto_key", "pn")
        .join(product_units, "produto_key", "left")
        .fillna(0)
    )
    sold_products = products.filter("units > 0")
    total_units = sold_products.agg(F.sum("units")).first()[0] or 0
    ranked = running_totals(
        sold_products,
        [F.desc("units"), "produto_key"],
        {"sales_rank": F.lit(1), "so_far": F.col("units")},
    )

    def is_prior_share_below(percent: int) -> Column:
        # Integer arithmetic avoids misclassifying a product that starts exactly on a threshold.
        return F.col("so_far") - F.col("units") <= (total_units * percent - 1) // 100

    classified = ranked.select(
        *products.columns,
        "sales_rank",
        F.try_divide("so_far", F.lit(total_units)).alias("cumulative_share"),
        F.when(is_prior_share_below(a_percent), "A")
        .when(is_prior_share_below(b_percent), "B")
        .alias("abc_class"),
    )
    all_products = classified.unionByName(
        products.filter("units <= 0"), allowMissingColumns=True
    )
    return all_products.fillna("C", ["abc_class"])


def weekly_units(facts: DataFrame, star: Star) -> DataFrame:
    """Sum units by ``produto_key`` and ``week_start``, omitting weeks with no dated facts."""
    return (
        with_attributes(facts, star, ["salesdate"], "inner")
        .groupBy("produto_key", week_start("salesdate").alias("week_start"))
        .agg(F.sum("qty").alias("units"))
    )


def run_rates(star: Star) -> DataFrame:
    """Return weekly units with prior-week and prior-year units and a four-week moving average.

    Window frames range over days rather than rows, so missing weeks count as 0 without gap filling.
    """
    product_window = Window.partitionBy("produto_key").orderBy("day_number")

    def sum_units_between(start_offset: int, end_offset: int) -> Column:
        return F.zeroifnull(
            F.sum("units").over(product_window.rangeBetween(start_offset, end_offset))
        )

    weekly_sales = weekly_units(star[FACTS], star)
    return weekly_sales.withColumn("day_number", F.unix_date("week_start")).select(
        *weekly_sales.columns,
        sum_units_between(-7, -7).alias("previous_week_units"),
        sum_units_between(-364, -364).alias("year_ago_units"),
        (sum_units_between(-21, 0) / 4).alias("run_rate"),
    )


def demand_trends(star: Star, min_weeks: int = 8) -> DataFrame:
    """Fit a least-squares trend to each product's weekly units, through the dataset's latest week.

    No gap filling is needed: missing weeks contribute zero to the sums, and the sums over week
    numbers have closed forms. Decimals keep the sums exact until the final division.
    """
    weekly_sales = checkpoint(weekly_units(star[FACTS], star))
    latest_week = F.lit(get_max_value(weekly_sales, "week_start")).cast("date")
    weeks_ago = (F.datediff(latest_week, "week_start") / 7).cast("int")
    units = F.col("units").cast("decimal(18, 0)")
    regression_sums = weekly_sales.groupBy("produto_key").agg(
        F.min("week_start").alias("first_week"),
        (F.max(weeks_ago) + 1).alias("weeks"),
        F.sum(units).alias("total"),
        F.sum(units * units).alias("squares"),
        F.sum(units * weeks_ago).alias("aged"),
    )
    centered_sums = regression_sums.filter(F.col("weeks") >= min_weeks).selectExpr(
        "*",
        "weeks * (pow(weeks, 2) - 1) / 12 AS week_spread",
        "DOUBLE(weeks * squares - total * total) / weeks AS unit_spread",
        "DOUBLE((weeks - 1) * total - 2 * aged) / 2 AS joint_spread",
    )
    return centered_sums.selectExpr(
        "produto_key",
        "first_week",
        "weeks",
        "DOUBLE(total) / weeks AS mean_units",
        "try_divide(joint_spread, week_spread) AS slope",
        "try_divide(pow(joint_spread, 2), week_spread * unit_spread) AS r_squared",
    )


def invoiced_together(sales: DataFrame, min_invoices: int = 3) -> DataFrame:
    """Return product pairs that co-occur on at least ``min_invoices`` invoices, with their lift."""
    basket_items = materialize(
        sales.filter("qty > 0 AND invoice_number IS NOT NULL")
        .selectExpr("(distributor, invoice_number) AS basket", "pn AS item")
        .distinct()
    )
    pairs, invoice_count, item_counts = run_parallel(
        sales.sparkSession,
        lambda: find_frequent_pairs(basket_items, min_invoices).toDF(
            "pn_a", "pn_b", "invoices_both"
        ),
        basket_items.select("basket").distinct().count,
        lambda: materialize(basket_items.groupBy("item").count()),
    )
    for side in "ab":
        pairs = lookup_join(
            pairs, item_counts.toDF(f"pn_{side}", f"invoices_{side}"), [f"pn_{side}"]
        )
    return pairs.selectExpr(
        "pn_a",
        "pn_b",
        "invoices_both",
        "invoices_a",
        "invoices_b",
        f"DOUBLE(invoices_both) * {invoice_count} / (DOUBLE(invoices_a) * invoices_b) AS lift",
    )
