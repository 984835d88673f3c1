"""Evaluate models on a time-based holdout and check for data leakage and partition dependence."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pytest
from pyspark.sql import functions as F

from starflow import rules
from starflow.jobs import inputs, learning
from starflow.learning.churn import score_churn
from starflow.learning.demand import forecast_demand
from starflow.learning.product_types import apply_rules, backtest_types, learn_rules
from starflow.learning.recommendations import backtest_recommendations
from starflow.learning.segments import segment_by_mix
from starflow.model import DATES
from starflow.plans.cleaning import clean_rows, consolidate
from starflow.sources.tables import read_star
from tests.support import make_df, make_raw_df, collect_sorted_rows, sql_result


def test_forecast_covers_every_trained_product(job_args):
    reference_sql = """
        SELECT produto_key,
               sum(if(salesdate BETWEEN '2025-03-10' AND '2025-04-06', qty, 0))::BIGINT,
               4 * sum(if(salesdate BETWEEN '2025-03-03' AND '2025-03-09', qty, 0))::BIGINT
        FROM result WHERE qty > 0 GROUP BY produto_key HAVING min(salesdate) < '2025-03-10'"""
    forecasts = collect_sorted_rows(learning.forecast_product_demand(*job_args))
    assert [row[:3] for row in forecasts] == collect_sorted_rows(
        sql_result(job_args[1], "stored_facts", reference_sql)
    )
    assert all(0 <= row[3] < np.inf for row in forecasts)


def test_forecast_beats_naive_and_zero_baselines(spark, large_data_dir):
    rows = collect_sorted_rows(learning.forecast_product_demand(spark, large_data_dir))
    _, actual, naive, forecast = np.array(rows).T
    error = abs(forecast - actual).sum()
    assert error < 0.7 * abs(naive - actual).sum() and error < 0.9 * actual.sum()


def test_forecast_has_no_data_leakage(spark, wide_spark, data_dir):
    cutoff = date(2025, 3, 10)
    star = read_star(wide_spark, data_dir)
    train_star = {**star, DATES: star[DATES].filter(F.col("salesdate") < cutoff)}
    without_holdout, with_holdout = (
        collect_sorted_rows(
            forecast_demand(tables, cutoff).select("produto_key", "forecast_units")
        )
        for tables in (train_star, read_star(spark, data_dir))
    )
    assert without_holdout == with_holdout


def test_type_predictions_cover_every_holdout_code(job_args):
    reference_sql = f"""
        , labels AS (
          SELECT pn, delivered_on >= '2025-06-01' AS later, count(*) AS n,
                 if(product_type NOT IN {rules.PRODUCT_TYPES}, 'OTHER', product_type) AS label
          FROM result WHERE pn IS NOT NULL GROUP BY ALL)
        SELECT pn, count(label) FILTER (NOT later) = 0,
               first(label ORDER BY n DESC, label) FILTER (later AND label IS NOT NULL)
        FROM labels GROUP BY pn HAVING bool_or(later)"""
    rows = collect_sorted_rows(learning.predict_product_type(*job_args))
    assert [row[:3] for row in rows] == collect_sorted_rows(
        sql_result(job_args[1], "consolidate_feeds", reference_sql)
    )
    assert {row[3] for row in rows} <= {*rules.PRODUCT_TYPES, "OTHER"}


def test_type_prediction_accuracy_on_unseen_codes(spark, large_data_dir):
    rows = collect_sorted_rows(learning.predict_product_type(spark, large_data_dir))
    hits = [
        actual == predicted
        for _, is_unseen, actual, predicted in rows
        if is_unseen and actual
    ]
    assert len(hits) >= 200 and np.mean(hits) > 0.85


def test_types_are_learned_from_any_code_position_without_leakage(spark):
    train_rows = [
        {
            "pn": f"{n}{'-' * 200}{suffix}",
            "product_type": product_type,
            "delivered_on": date(2025, 1, 6),
        }
        for n in range(5)
        for suffix, product_type in [("TAB", "TABLET"), ("TEL", "TV")]
    ]
    holdout_rows = [{"pn": f"9{'-' * 200}{suffix}"} for suffix in ("TAB", "tel")]
    consolidated_df = consolidate(make_raw_df(spark, *train_rows, *holdout_rows))
    predictions_df = backtest_types(consolidated_df, date(2025, 6, 1))
    assert [row[1:] for row in collect_sorted_rows(predictions_df)] == [
        (True, "MON", "TABLET"),
        (True, "MON", "OTHER"),
    ]
    assert {
        row[3]
        for row in collect_sorted_rows(
            backtest_types(consolidated_df, date(2020, 1, 1))
        )
    } == {"OTHER"}


def test_churn_model_matches_l2_logistic_regression(job_args):
    reference_sql = """
        SELECT tier2_code, DATE '2025-08-10' - max(salesdate) FILTER (early),
               count(DISTINCT salesdate) FILTER (early), count(DISTINCT pn) FILTER (early),
               bool_and(early)
        FROM (SELECT *, salesdate <= '2025-08-10' AS early FROM result)
        WHERE tier2_code IS NOT NULL AND qty > 0 AND salesdate BETWEEN '2025-04-07' AND '2025-10-05'
        GROUP BY tier2_code HAVING bool_or(early)"""
    feature_rows = collect_sorted_rows(
        sql_result(job_args[1], "clean_rows", reference_sql)
    )
    scored_rows = collect_sorted_rows(learning.reseller_churn_model(*job_args))
    assert [row[:5] for row in scored_rows] == feature_rows

    x = np.array([[1, *np.log1p(row[1:4])] for row in feature_rows])
    y = np.array([row[4] for row in feature_rows])
    weights = np.zeros(4)
    penalty = np.diag([0, *[0.01] * 3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - y) / len(y) + penalty @ weights
        weights -= np.linalg.solve((x.T * p * (1 - p)) @ x / len(y) + penalty, gradient)
    assert [row[5] for row in scored_rows] == pytest.approx(p, abs=1e-7)


def test_churn_handles_single_class_or_constant_feature(spark):
    def compute_scores(*rows):
        clean_df = clean_rows(make_raw_df(spark, *rows))
        return [
            row[5]
            for row in collect_sorted_rows(
                score_churn(clean_df, date(2025, 1, 1), date(2025, 10, 2))
            )
        ]

    repeat_purchase = {"salesdate": "03/10/2025"}
    churned_resellers = [{"tier2_partnercode": code} for code in "123"]
    assert compute_scores({}) == [1.0]
    assert compute_scores({}, repeat_purchase) == [0.0]
    assert compute_scores({}, repeat_purchase, *churned_resellers) == pytest.approx(
        [0.75] * 4
    )


def test_segments_converge_and_are_no_worse_than_dominant_type_baseline(job_args):
    share_exprs = ", ".join(
        f"sum(if(product_type = '{t}', qty, 0)) / sum(qty)" for t in rules.PRODUCT_TYPES
    )
    reference_sql = f"SELECT cnpj_revenda, {share_exprs} FROM result WHERE qty > 0 GROUP BY cnpj_revenda"
    rows = collect_sorted_rows(learning.segment_resellers(*job_args))
    assert [row[:6] for row in rows] == collect_sorted_rows(
        sql_result(job_args[1], "current_sales", reference_sql)
    )

    shares = np.array([row[1:6] for row in rows])
    segments = np.array([row[6] for row in rows])

    def compute_squared_distances(labels):
        to_centroid = {
            g: ((shares - shares[labels == g].mean(0)) ** 2).sum(1) for g in set(labels)
        }
        to_assigned = np.array([to_centroid[g][n] for n, g in enumerate(labels)])
        return to_assigned, np.min([*to_centroid.values()], axis=0)

    assigned_distances, nearest_distances = compute_squared_distances(segments)
    assert set(segments) <= {1, 2, 3, 4, 5}
    assert [row[7] for row in rows] == pytest.approx(assigned_distances, abs=1e-12)
    assert np.mean(assigned_distances > nearest_distances + 1e-12) <= 0.01
    assert (
        assigned_distances.sum()
        <= compute_squared_distances(shares.argmax(1))[0].sum() + 1e-12
    )


def test_segments_do_not_depend_on_partitioning(spark, wide_spark):
    rng = np.random.default_rng(1)
    sales = [
        (str(n % 90), rng.choice(rules.PRODUCT_TYPES), n % 7 + 1) for n in range(400)
    ]
    schema = "cnpj_revenda string, product_type string, qty int"
    first, second = (
        collect_sorted_rows(segment_by_mix(make_df(s, sales, schema)))
        for s in (spark, wide_spark)
    )
    assert first == second


def get_purchases_split_at_cutoff(data_dir):
    """Return the products each reseller bought before the cutoff, and on or after it."""
    query = """
        SELECT salesdate >= '2025-08-11', tier2_code, pn FROM result
        WHERE qty > 0 AND tier2_code IS NOT NULL AND pn IS NOT NULL"""
    splits = defaultdict(set), defaultdict(set)
    for is_holdout, reseller, product in collect_sorted_rows(
        sql_result(data_dir, "clean_rows", query)
    ):
        splits[is_holdout][reseller].add(product)
    return splits


def test_recommends_up_to_five_new_products_per_reseller(job_args):
    train, holdout = get_purchases_split_at_cutoff(job_args[1])
    catalogue = set().union(*train.values())
    rows = collect_sorted_rows(learning.recommend_products(*job_args))

    assert [row[:2] for row in rows] == [
        (reseller, n + 1)
        for reseller in sorted(train)
        for n in range(min(5, len(catalogue - train[reseller])))
    ]
    assert len({(reseller, product) for reseller, _, product, _ in rows}) == len(rows)
    for reseller, _, product, bought_later in rows:
        assert product in catalogue and product not in train[reseller]
        assert bought_later == (product in holdout[reseller])


def test_recommendations_beat_popularity_baseline(spark, large_data_dir):
    train, holdout = get_purchases_split_at_cutoff(large_data_dir)
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline_hits = sum(
        product in holdout[reseller]
        for reseller, purchased in train.items()
        for product in islice((p for p in popular_products if p not in purchased), 5)
    )
    hits = (
        learning.recommend_products(spark, large_data_dir)
        .filter("bought_later")
        .count()
    )
    assert hits > 1.15 * baseline_hits


def test_recommendations_have_no_data_leakage(spark, wide_spark, data_dir):
    cutoff = date(2025, 8, 11)
    train_df = inputs.read_clean_rows(wide_spark, data_dir).filter(
        F.col("salesdate") < cutoff
    )
    without_holdout, with_holdout = (
        collect_sorted_rows(
            backtest_recommendations(clean_df, cutoff).drop("bought_later")
        )
        for clean_df in (train_df, inputs.read_clean_rows(spark, data_dir))
    )
    assert without_holdout == with_holdout


def test_apply_rules_matches_suffix_of_very_long_code(spark):
    examples = [
        *((f"{n}-TAB", "TABLET") for n in "12"),
        *((f"MON{n}", "MON") for n in "345"),
    ]
    learned_rules = learn_rules(make_df(spark, examples, "pn string, label string"))
    codes_df = make_df(spark, [("é" * 50_000 + "-tab",), ("é" * 50_000,)], "pn string")
    assert collect_sorted_rows(
        apply_rules(codes_df, learned_rules).select("predicted_type")
    ) == [("MON",), ("TABLET",)]
