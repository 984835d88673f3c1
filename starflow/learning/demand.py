"""Forecasting for products with mostly intermittent demand.

Exponential smoothing estimates mean demand, but the median minimises absolute error and is far
below the mean for slow-moving products. The model therefore backtests on recent history to learn a
multiplicative correction factor for each sales frequency class.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.model import FACTS, Star
from starflow.operators.frames import sum_where
from starflow.operators.medians import medians
from starflow.plans.star import with_attributes
from starflow.runtime.scratch import checkpoint

HALF_LIFE_WEEKS = 13
REPLAYED_PERIODS = 3

# Frequency classes are bins of width 0.5 on a log2 scale, and factors are learned on a grid. Both
# are bounded, so the model is a table of at most 27 rows regardless of the number of products.
_FREQUENCY_CLASS = (
    "floor(2 * log2(least(greatest(sales_rate, 0.001), 8))) AS frequency_class"
)
_IDEAL_FACTOR = "round(least(actual / smoothed, 10), 2) AS ideal"


def forecast_demand(star: Star, start_date: date, horizon_weeks: int = 4) -> DataFrame:
    """Forecast units per product for ``horizon_weeks`` from ``start_date``, using only prior sales.

    The result also includes the actual units sold and a naive baseline that repeats the last week.
    """
    windows_df = checkpoint(_build_backtest_windows(star, start_date, horizon_weeks))
    backtest_df = (
        windows_df.filter("origin < 0 AND smoothed > 0")
        .groupBy("frequency_class", F.expr(_IDEAL_FACTOR))
        .agg(F.sum("smoothed").alias("weight"))
    )
    # The weighted median of the ideal factors minimises absolute error.
    factors_df = medians(backtest_df, "frequency_class", "ideal", "weight", "factor")
    return (
        windows_df.filter("origin = 0")
        .join(F.broadcast(factors_df), "frequency_class", "left")
        .selectExpr(
            "produto_key",
            "actual AS actual_units",
            f"{horizon_weeks} * last_week AS naive_units",
            "DOUBLE(smoothed) * coalesce(factor, 1) AS forecast_units",
        )
    )


def _build_backtest_windows(
    star: Star, start_date: date, horizon_weeks: int
) -> DataFrame:
    """Aggregate history and actuals per product and forecast origin; origin 0 is ``start_date``."""
    weekly_df = (
        with_attributes(star[FACTS].filter("qty > 0"), star, ["salesdate"], "inner")
        .groupBy(
            "produto_key",
            F.floor(F.datediff("salesdate", F.lit(start_date)) / 7).alias("week"),
        )
        .agg(F.sum("qty").alias("units"), F.count("*").alias("sales"))
    )
    origins = [-horizon_weeks * period for period in range(REPLAYED_PERIODS + 1)]
    age = F.col("origin") - F.col("week") - 1
    units = F.col("units")
    decay = 0.5 ** (1 / HALF_LIFE_WEEKS)
    # Cast to decimal for deterministic sums; floating-point sums depend on row order.
    weight = (horizon_weeks * (1 - decay) * F.pow(F.lit(decay), age)).cast(
        "decimal(10, 7)"
    )
    return (
        weekly_df.withColumn("origin", F.explode(F.lit(origins)))
        .groupBy("produto_key", "origin")
        .agg(
            F.some(age >= 0).alias("has_history"),
            sum_where(age >= 0, weight * units).alias("smoothed"),
            sum_where(age >= 0, weight * F.col("sales")).alias("sales_rate"),
            sum_where(age == 0, units).alias("last_week"),
            sum_where(age.between(-horizon_weeks, -1), units).alias("actual"),
        )
        .filter("has_history")
        .selectExpr("*", _FREQUENCY_CLASS)
    )
