"""Reseller churn prediction from purchase recency, frequency and product variety."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.runtime.scratch import checkpoint

FEATURES = ("recency_days", "active_days", "products")

# L2 penalty: the objective is the mean log loss plus half this value times the squared weights.
RIDGE_PENALTY = 0.01


def build_purchase_profiles(
    clean_df: DataFrame, start_date: date, end_date: date, inactivity_days: int
) -> DataFrame:
    """Build the features and churn label for each reseller with a purchase in the period."""
    sales_date = F.col("salesdate")
    purchases_df = clean_df.filter("tier2_code IS NOT NULL AND qty > 0").filter(
        sales_date.between(start_date, end_date + timedelta(days=inactivity_days))
    )
    observed_date = F.when(sales_date <= end_date, sales_date)
    return (
        purchases_df.groupBy("tier2_code")
        .agg(
            F.datediff(F.lit(end_date), F.max(observed_date)).alias("recency_days"),
            F.count_distinct(observed_date).alias("active_days"),
            F.count_distinct(F.when(sales_date <= end_date, F.col("pn"))).alias(
                "products"
            ),
            (F.max(sales_date) <= end_date).alias("churned"),
        )
        .filter("active_days > 0")
    )


def score_churn(
    clean_df: DataFrame, start_date: date, end_date: date, inactivity_days: int = 56
) -> DataFrame:
    """Fit a logistic regression to all purchase profiles and add churn_probability to each."""
    profiles_df = checkpoint(
        build_purchase_profiles(clean_df, start_date, end_date, inactivity_days)
    )
    return profiles_df.withColumn(
        "churn_probability", _fit_churn_probability(profiles_df)
    )


def _fit_churn_probability(profiles_df: DataFrame) -> Column:
    feature_cols = [F.log1p(name) for name in FEATURES]
    label = F.col("churned").cast("double")
    # Aggregate identical profiles into one weighted example to keep each iteration cheap.
    train_df = checkpoint(profiles_df.groupBy(*FEATURES, "churned").count())
    if train_df.select("churned").distinct().count() < 2:
        return label
    regression = LogisticRegression(
        regParam=RIDGE_PENALTY,
        standardization=False,
        weightCol="count",
        tol=1e-13,
        maxIter=500,
    )
    model = regression.fit(
        train_df.withColumns(
            {"features": array_to_vector(F.array(*feature_cols)), "label": label}
        )
    )
    margin = (
        sum(float(w) * x for w, x in zip(model.coefficients, feature_cols))
        + model.intercept
    )
    return 1 / (1 + F.exp(-margin))
