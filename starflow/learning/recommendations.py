"""Product recommendations based on popularity within a reseller's peer group.

Peers are resellers with the same dominant product type. The full catalogue is ranked once per peer
group, and each reseller is recommended the top-ranked products it has not purchased. Cost scales
with the number of purchases and products, avoiding a reseller-by-product cross join.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow import rules
from starflow.operators.joins import lookup_join
from starflow.operators.numbering import number_rows_by_group
from starflow.operators.picking import top_n_per_key
from starflow.runtime.scratch import materialize

# Weight of a product's peer-group buyer count relative to its overall buyer count.
PEER_WEIGHT = 10


def build_purchases(clean_df: DataFrame, split_date: date) -> DataFrame:
    """Return one row per reseller and product.

    ``kind`` is the product type index, or null if there was no purchase before ``split_date``.
    """
    is_test = F.col("salesdate") >= split_date
    type_index = (
        F.array_position(F.lit(list(rules.PRODUCT_TYPES)), F.col("product_type")) - 1
    )
    return (
        clean_df.filter("qty > 0 AND tier2_code IS NOT NULL AND pn IS NOT NULL")
        .groupBy("tier2_code", "pn")
        .agg(
            F.min(F.when(~is_test, type_index)).alias("kind"),
            F.some(is_test).alias("bought_later"),
        )
    )


def recommend(purchases_df: DataFrame, top_n: int) -> DataFrame:
    """Return each reseller's ``top_n`` unpurchased products as (tier2_code, choice_no, pn)."""
    resellers_df = materialize(
        purchases_df.groupBy("tier2_code")
        .agg(
            F.count("*").alias("products"),
            F.expr(_count_per_type("kind")).alias("by_type"),
        )
        .selectExpr(
            "*", "INT(array_position(by_type, array_max(by_type))) - 1 AS peers"
        )
        .drop("by_type")
    )
    peer_purchases_df = lookup_join(
        purchases_df.select("tier2_code", "pn"), resellers_df, ["tier2_code"]
    )
    rankings_df = materialize(_rank_by_peer_group(peer_purchases_df))

    # Each recommendation is at most ``top_n`` ranks after a purchased product or after rank 0.
    purchased_ranks_df = materialize(
        lookup_join(peer_purchases_df, rankings_df, ["peers", "pn"])
        .filter(f"place <= products + {top_n}")
        .unionByName(
            resellers_df.withColumn("place", F.lit(0)), allowMissingColumns=True
        )
    )
    candidates_df = (
        purchased_ranks_df.selectExpr(
            "tier2_code", "peers", f"posexplode(sequence(place, place + {top_n}))"
        )
        .groupBy("tier2_code", "peers", F.col("col").alias("place"))
        .agg(F.min("pos").alias("past_taken"))
        .filter("past_taken > 0")
    )
    top_ranks_df = top_n_per_key(
        candidates_df, ["tier2_code"], ["place"], top_n, "choice_no"
    )
    return lookup_join(top_ranks_df, rankings_df, ["peers", "place"], "inner").select(
        "tier2_code", "choice_no", "pn"
    )


def _rank_by_peer_group(peer_purchases_df: DataFrame) -> DataFrame:
    """Rank all products for each peer group, returning peers, pn and place (the 1-based rank)."""
    scores_df = (
        peer_purchases_df.groupBy("pn")
        .agg(
            F.count("*").alias("buyers"),
            F.expr(_count_per_type("peers")).alias("by_group"),
        )
        .selectExpr("pn", "buyers", "posexplode(by_group) AS (peers, peer_buyers)")
        .selectExpr("peers", "pn", f"{PEER_WEIGHT} * peer_buyers + buyers AS score")
    )
    return number_rows_by_group(
        scores_df, ["peers"], [F.desc("score"), "pn"], "place"
    ).drop("score")


def _count_per_type(column: str) -> str:
    counts = (
        f"count_if({column} = {index})" for index in range(len(rules.PRODUCT_TYPES))
    )
    return f"array({', '.join(counts)})"


def backtest_recommendations(
    clean_df: DataFrame, split_date: date, top_n: int = 5
) -> DataFrame:
    """Recommend products from sales before ``split_date`` and flag those purchased later."""
    purchases_df = materialize(build_purchases(clean_df, split_date))
    recommendations_df = recommend(purchases_df.filter("kind IS NOT NULL"), top_n)
    return recommendations_df.join(
        purchases_df.filter("bought_later"), ["tier2_code", "pn"], "left"
    ).selectExpr(
        *recommendations_df.columns, "bought_later IS NOT NULL AS bought_later"
    )
