"""Model training jobs. Those with a cutoff date evaluate the model on data from that date on."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starflow.jobs import inputs
from starflow.learning.churn import score_churn
from starflow.learning.demand import forecast_demand
from starflow.learning.product_types import backtest_types
from starflow.learning.recommendations import backtest_recommendations
from starflow.learning.segments import segment_by_mix
from starflow.model import DATES, FACTS
from starflow.plans.cleaning import consolidate


def forecast_product_demand(
    spark: SparkSession, data_dir: str, test_from: date = date(2025, 3, 10)
) -> DataFrame:
    """Forecast four weeks of demand per product, alongside actual sales and a naive baseline."""
    star = inputs.read_stored_tables(spark, data_dir, FACTS, DATES)
    return forecast_demand(star, test_from)


def predict_product_type(
    spark: SparkSession, data_dir: str, test_from: date = date(2025, 6, 1)
) -> DataFrame:
    """Predict each test-period product's type from its code, alongside the type in the feeds."""
    return backtest_types(consolidate(inputs.read_raw_rows(spark, data_dir)), test_from)


def reseller_churn_model(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 4, 7),
    last_day: date = date(2025, 8, 10),
) -> DataFrame:
    """Predict the churn probability of each reseller with a purchase in the period.

    Churn is defined as no purchases in the eight weeks after the period.
    """
    return score_churn(inputs.read_clean_rows(spark, data_dir), first_day, last_day)


def segment_resellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster resellers into five segments by the mix of product types they buy."""
    return segment_by_mix(
        inputs.read_current_sales(
            spark, data_dir, "cnpj_revenda", "product_type", "qty"
        )
    )


def recommend_products(
    spark: SparkSession, data_dir: str, test_from: date = date(2025, 8, 11)
) -> DataFrame:
    """Recommend five new products to each reseller and flag those it later purchased."""
    return backtest_recommendations(inputs.read_clean_rows(spark, data_dir), test_from)
