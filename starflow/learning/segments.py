"""Reseller segmentation by product mix, using k-means.

Clusters are initialised by dominant product type instead of from random centroids, which MLlib's
k-means does not support. The segments are therefore deterministic, comparable from month to month,
and never have higher within-cluster variance than the initial assignment.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow import rules
from starflow.operators.frames import sum_where
from starflow.runtime.scratch import checkpoint

SHARES = {
    f"{product_type.lower().replace(' ', '_')}_share": product_type
    for product_type in rules.PRODUCT_TYPES
}

Centroids = Mapping[int, Sequence[float]]


def compute_product_mixes(sales_df: DataFrame) -> DataFrame:
    """Compute each product type's share of each reseller's units."""
    qty = F.col("qty")
    shares = (
        (sum_where(F.col("product_type") == product_type, qty) / F.sum(qty)).alias(name)
        for name, product_type in SHARES.items()
    )
    return sales_df.filter(qty > 0).groupBy("cnpj_revenda").agg(*shares)


def segment_by_mix(sales_df: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Return each product mix with its segment and squared distance to the segment centroid.

    Iterates until the fraction of resellers closer to another centroid is at most ``tolerance``.
    """
    mixes_df = checkpoint(compute_product_mixes(sales_df))
    shares_sql = ", ".join(SHARES)
    segment_sql = f"INT(array_position(array({shares_sql}), greatest({shares_sql})))"
    centroids, _ = _update_centroids(mixes_df, segment_sql, segment_sql)
    while centroids:
        nearest_sql = _nearest_segment(centroids)
        next_centroids, reassigned_fraction = _update_centroids(
            mixes_df, segment_sql, nearest_sql
        )
        if reassigned_fraction <= tolerance:
            break
        segment_sql, centroids = nearest_sql, next_centroids
    distances = [
        f"IF(segment = {n}, {_squared_distance(c)}, NULL)" for n, c in centroids.items()
    ]
    return mixes_df.withColumn("segment", F.expr(segment_sql)).withColumn(
        "squared_distance", F.coalesce(*map(F.expr, distances), F.lit(0.0))
    )


def _update_centroids(
    mixes_df: DataFrame, old_sql: str, new_sql: str
) -> tuple[Centroids, float]:
    """Return the centroids of the new segments and the fraction of resellers reassigned."""
    clusters = (
        mixes_df.selectExpr("*", f"{old_sql} AS old", f"{new_sql} AS segment")
        .groupBy("segment")
        .agg(
            F.count("*").alias("size"),
            F.expr("count_if(old != segment) AS moved"),
            # Cast to decimal for deterministic sums; floating-point sums depend on row order.
            *(
                F.sum(F.col(name).cast("decimal(18, 17)")).alias(name)
                for name in SHARES
            ),
        )
        .collect()
    )
    centroids = {
        c.segment: [float(c[name] / c.size) for name in SHARES] for c in clusters
    }
    return centroids, sum(c.moved for c in clusters) / max(
        sum(c.size for c in clusters), 1
    )


def _squared_distance(centroid: Sequence[float]) -> str:
    return " + ".join(
        f"pow({name} - {mean!r}D, 2)" for name, mean in zip(SHARES, centroid)
    )


def _nearest_segment(centroids: Centroids) -> str:
    candidates = (
        f"struct({_squared_distance(c)} AS gap, {n} AS segment)"
        for n, c in centroids.items()
    )
    return f"array_min(array({', '.join(candidates)})).segment"
