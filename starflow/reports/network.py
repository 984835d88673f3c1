"""Graph analysis of the sales network: resale depth and partner influence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.operators.graph import nearest_origins, page_rank
from starflow.runtime.scratch import materialize


def resale_depths(clean: DataFrame) -> DataFrame:
    """Return each partner's hop count from the nearest seller with no upstream reseller."""
    edges = materialize(
        clean.filter("qty > 0")
        .selectExpr("tier2_code AS source", "end_customer_code AS target")
        .filter("source != target")
        .distinct()
    )
    out_degrees = (
        edges.selectExpr("stack(2, source, 1, target, 0) AS (node, sales)")
        .groupBy("node")
        .agg(F.sum("sales").alias("buyers"))
    )
    return out_degrees.join(nearest_origins(edges), "node", "left").selectExpr(
        "node AS partner_code", "INT(depth) AS depth", "origin AS origin_code", "buyers"
    )


def partner_influence(sales: DataFrame) -> DataFrame:
    """Compute PageRank over buyer-to-supplier edges, weighted by units."""
    edge_expr = "stack(2, end_customer_code, coalesce(tier2_code, tier1_code), tier2_code, tier1_code)"
    edges = (
        sales.filter("qty > 0")
        .selectExpr("qty", f"{edge_expr} AS (source, target)")
        .filter("source != target")
        .groupBy("source", "target")
        .agg(F.sum("qty").alias("weight"))
    )
    return page_rank(edges).toDF("partner_code", "score")
