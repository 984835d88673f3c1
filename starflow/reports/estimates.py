"""Approximate aggregations using mergeable sketches of bounded size."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.dates import month_start
from starflow.model import FACTS, Star
from starflow.operators.numbering import number_rows
from starflow.plans.star import with_attributes

# Distinct-count sketches keep 2^14 entries, for a standard error below 1%.
SKETCH_BITS = 14

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 2_000

# A frequent-items sketch of this size overcounts by at most 0.03% of the rows.
TRACKED_KEYS = 10_000

# Every input partition yields one sketch per group. These are first merged within salt buckets, so
# no single task has to merge all the sketches of a group.
_SALT_BUCKETS = 256

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_KEY_KINDS = {"product": "pn", "reseller": "cnpj_revenda"}


def _with_salt(rows: DataFrame) -> DataFrame:
    return rows.withColumn("lane", F.spark_partition_id() % _SALT_BUCKETS)


def active_partners(clean: DataFrame) -> DataFrame:
    """Estimate distinct resellers and end customers by distributor and month, with cube totals.

    Totals merge the finest-grained sketches, so rows are read once and no partner is counted twice.
    A theta sketch keeps the smallest hashes, so duplicates and row order do not affect estimates.
    """
    code_cols = {"resellers": "cnpj_revenda", "end_customers": "end_customer_code"}
    sketches = (
        clean.filter("distributor IS NOT NULL")
        .transform(_with_salt)
        .groupBy("distributor", month_start("salesdate").alias("month_start"), "lane")
        .agg(
            F.count("*").alias("row_count"),
            *(
                F.theta_sketch_agg(col, SKETCH_BITS).alias(name)
                for name, col in code_cols.items()
            ),
        )
    )
    return (
        sketches.cube("distributor", "month_start")
        .agg(
            F.expr(
                "array('both', 'distributor', 'month', 'all')[grouping_id()] AS grain"
            ),
            F.sum("row_count").alias("row_count"),
            *(
                F.theta_sketch_estimate(F.theta_union_agg(n, SKETCH_BITS)).alias(n)
                for n in code_cols
            ),
        )
        .select("grain", "distributor", "month_start", "row_count", *code_cols)
    )


def order_size_quantiles(star: Star) -> DataFrame:
    """Estimate the median, 90th and 99th percentile sale quantity per month and product type."""
    sales = with_attributes(
        star[FACTS].filter("qty > 0"), star, ["salesdate", "product_type"], "inner"
    )
    quantiles = F.percentile_approx("qty", list(_QUANTILES.values()), QUANTILE_ACCURACY)
    return sales.groupBy(
        month_start("salesdate").alias("month_start"), "product_type"
    ).agg(
        F.count("*").alias("facts"),
        *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
    )


def find_heavy_hitters(clean: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find products and resellers with at least ``min_share`` of the rows in a single pass.

    A frequent-items sketch never undercounts, so no heavy hitter is missed, and the long tail of
    keys is never shuffled.
    """
    sketches = (
        clean.select(
            *(F.col(column).alias(kind) for kind, column in _KEY_KINDS.items())
        )
        .unpivot([], list(_KEY_KINDS), "key_kind", "key_value")
        .transform(_with_salt)
        .groupBy("key_kind", "lane")
        .agg(
            F.count("*").alias("row_count"),
            F.expr(f"approx_top_k_accumulate(key_value, {TRACKED_KEYS}) AS sketch"),
        )
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch), {math.ceil(2 / min_share)})"
    return (
        sketches.groupBy("key_kind")
        .agg(F.sum("row_count").alias("total_rows"), F.expr(top_k_expr).alias("most"))
        .selectExpr(
            "key_kind", "inline(most) AS (key_value, estimated_rows)", "total_rows"
        )
        .filter(f"key_value IS NOT NULL AND estimated_rows / total_rows >= {min_share}")
    )


def distributor_overlap(clean: DataFrame, distributors: DataFrame) -> DataFrame:
    """Estimate the reseller intersection and union sizes for each pair of stored distributors.

    Each distributor's resellers are reduced to one theta sketch, and only the sketches are joined.
    """
    distributor_names = distributors.selectExpr("nome_distribuidor AS distributor")
    sketches = (
        clean.filter("tier2_code IS NOT NULL")
        .transform(_with_salt)
        .groupBy("distributor", "lane")
        .agg(F.theta_sketch_agg("tier2_code", SKETCH_BITS).alias("resellers"))
        .groupBy("distributor")
        .agg(F.theta_union_agg("resellers", SKETCH_BITS).alias("resellers"))
        .join(distributor_names, "distributor")
    )
    numbered = number_rows(sketches, ["distributor"], "position")
    sketches_b = numbered.filter("position > 1").selectExpr(
        "distributor AS distributor_b",
        "resellers AS b",
        "explode(sequence(1, position - 1)) AS position",
    )
    return sketches_b.join(
        numbered.toDF("distributor_a", "a", "position"), "position"
    ).select(
        "distributor_a",
        "distributor_b",
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias(
            "shared_resellers"
        ),
        F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_BITS)).alias(
            "either_resellers"
        ),
    )
