"""Test sketches and samples against exact results, including inputs that exceed sketch capacity."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import combinations

import pytest

from starflow.jobs import reports
from starflow.reports import estimates
from starflow.reports.partners import sample_per_distributor
from tests.support import collect_sorted_rows, sql_result


def approx_count(count, tolerance_base=None):
    return pytest.approx(count, abs=max(2, 0.03 * (tolerance_base or count)))


@pytest.fixture(scope="module")
def many_partners(spark):
    """Build three distributors with 200,000 resellers each; consecutive ones overlap by 50%."""
    return spark.range(600_000).selectExpr(
        "STRING(id % 3) AS distributor",
        "DATE '2025-01-15' AS salesdate",
        "STRING(id DIV 3 + id % 3 * 100000) AS tier2_code",
        "tier2_code AS cnpj_revenda",
        "STRING(NULL) AS end_customer_code",
        "CASE WHEN id % 200 = 0 THEN 'at the limit' WHEN id % 3 = 0 THEN 'hot' ELSE STRING(id) END"
        " AS pn",
    )


def test_active_partners(job_args):
    exact_query = """
        SELECT ['both', 'distributor', 'month', 'all'][grouping(distributor, month) + 1],
               distributor, month, count(*), count(DISTINCT cnpj_revenda),
               count(DISTINCT end_customer_code)
        FROM (SELECT *, date_trunc('month', salesdate)::DATE AS month FROM result)
        WHERE distributor IS NOT NULL GROUP BY CUBE (distributor, month)"""
    expected = collect_sorted_rows(sql_result(job_args[1], "clean_rows", exact_query))
    assert collect_sorted_rows(reports.approx_active_partners(*job_args)) == [
        (*row[:4], approx_count(row[4]), approx_count(row[5])) for row in expected
    ]


def test_active_partners_above_sketch_capacity(many_partners):
    totals_df = estimates.active_partners(many_partners).filter("month_start IS NULL")
    assert collect_sorted_rows(
        totals_df.select("distributor", "resellers", "end_customers")
    ) == [
        (None, approx_count(400_000), 0),
        *((name, approx_count(200_000), 0) for name in "012"),
    ]


def test_duplicate_rows_do_not_change_distinct_estimates(many_partners):
    duplicated_df = many_partners.union(many_partners.filter("pn = 'hot'")).repartition(
        5
    )
    expected_df, actual_df = map(
        estimates.active_partners, (many_partners, duplicated_df)
    )
    assert collect_sorted_rows(actual_df.drop("row_count")) == collect_sorted_rows(
        expected_df.drop("row_count")
    )


def test_distributor_overlap(job_args):
    exact_query = """
        SELECT distributor, list(tier2_code) FROM result WHERE tier2_code IS NOT NULL
        AND distributor IN (SELECT nome_distribuidor FROM ddistribuidor) GROUP BY ALL"""
    reseller_sets = [
        (name, set(codes))
        for name, codes in collect_sorted_rows(
            sql_result(job_args[1], "clean_rows", exact_query)
        )
    ]
    assert collect_sorted_rows(reports.approx_distributor_overlap(*job_args)) == [
        (a, b, approx_count(len(x & y), len(x | y)), approx_count(len(x | y)))
        for (a, x), (b, y) in combinations(reseller_sets, 2)
    ]


def test_distributor_overlap_above_sketch_capacity(spark, many_partners):
    distributors_df = spark.range(5).selectExpr("STRING(id) AS nome_distribuidor")
    assert collect_sorted_rows(
        estimates.distributor_overlap(many_partners, distributors_df)
    ) == [
        ("0", "1", approx_count(100_000, 300_000), approx_count(300_000)),
        ("0", "2", 0, approx_count(400_000)),
        ("1", "2", approx_count(100_000, 300_000), approx_count(300_000)),
    ]


def test_heavy_hitters(job_args):
    rows = collect_sorted_rows(
        sql_result(job_args[1], "clean_rows", "SELECT pn, cnpj_revenda FROM result")
    )
    counts = Counter(
        key for row in rows for key in zip(("product", "reseller"), row) if key[1]
    )
    expected = sorted(
        (*key, n, len(rows)) for key, n in counts.items() if 200 * n >= len(rows)
    )
    assert collect_sorted_rows(reports.approx_heavy_keys(*job_args)) == expected


def test_heavy_hitters_in_long_tail_distribution(many_partners):
    assert collect_sorted_rows(estimates.find_heavy_hitters(many_partners)) == [
        ("product", "at the limit", pytest.approx(3_000, abs=180), 600_000),
        ("product", "hot", pytest.approx(199_000, abs=180), 600_000),
    ]


def test_quantity_quantiles(job_args):
    exact_query = """
        SELECT date_trunc('month', salesdate)::DATE, product_type, list(qty ORDER BY qty)
        FROM result WHERE qty > 0 AND salesdate IS NOT NULL AND pn IS NOT NULL GROUP BY ALL"""
    groups = collect_sorted_rows(
        sql_result(job_args[1], "export_flat_sales", exact_query)
    )
    estimated = collect_sorted_rows(reports.approx_quantity_quantiles(*job_args))

    assert [row[:3] for row in estimated] == [
        (*group, len(quantities)) for *group, quantities in groups
    ]
    for (_, _, n, *quantiles), (_, _, quantities) in zip(estimated, groups):
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in quantities
            assert bisect_left(quantities, estimate) <= (q + 0.001) * n + 1
            assert bisect_right(quantities, estimate) >= (q - 0.001) * n - 1


def test_audit_sample_has_expected_size_and_is_unbiased(job_args):
    rank_query = """
        SELECT chave_negocio, distributor, salesdate, qty, count(*) OVER own,
               row_number() OVER (own ORDER BY chave_negocio)
        FROM result WINDOW own AS (PARTITION BY distributor)"""
    ranks = {
        row[:5]: row[5]
        for row in collect_sorted_rows(
            sql_result(job_args[1], "current_sales", rank_query)
        )
    }
    sample = collect_sorted_rows(reports.audit_sample(*job_args))

    assert len(set(sample)) == len(sample)
    assert Counter(row[1] for row in sample) == {
        row[1]: min(row[4], 20) for row in ranks
    }
    assert all(
        weight == stratum_size / min(stratum_size, 20)
        for *_, stratum_size, weight in sample
    )
    relative_ranks = [(ranks[row[:5]] - 0.5) / row[4] for row in sample]
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) < 1 / math.sqrt(
        len(relative_ranks)
    )


def test_sample_depends_on_seed_but_not_row_order(spark):
    sales_df = spark.range(500).selectExpr(
        "STRING(id) AS chave_negocio",
        "id % 2 AS distributor",
        "0 AS salesdate",
        "1 AS qty",
    )
    sample = collect_sorted_rows(sample_per_distributor(sales_df))
    assert (
        collect_sorted_rows(sample_per_distributor(sales_df.repartition(5))) == sample
    )
    assert (
        collect_sorted_rows(sample_per_distributor(sales_df, seed="next quarter"))
        != sample
    )
