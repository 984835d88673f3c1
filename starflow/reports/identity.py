"""Entity resolution: find reseller records that refer to the same store or business."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.functions.cells import fold_name
from starflow.functions.tax_ids import company_root
from starflow.operators.graph import connected_components
from starflow.operators.joins import lookup_join, tiled_join
from starflow.operators.similarity import find_similar_pairs
from starflow.runtime.scratch import materialize


def _normalize_resellers(resellers: DataFrame) -> DataFrame:
    return resellers.select(
        F.col("drevenda_key").alias("key"),
        company_root(F.col("cnpj_revenda")).alias("root"),
        fold_name(F.col("tier2_partner_name")).alias("name"),
        fold_name(F.col("estado")).alias("state"),
        fold_name(F.col("cidade")).alias("city"),
    )


def similar_names(resellers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find all reseller pairs in the same city with a name edit distance of at most ``max_edits``.

    Names are deduplicated within each city before fuzzy matching.
    """
    name_keys = ["block", "text"]
    candidates = (
        _normalize_resellers(resellers)
        .dropna(subset=["name", "state", "city"])
        .selectExpr("key", "(state, city) AS block", "name AS text")
    )
    distinct_names = materialize(
        candidates.groupBy(*name_keys).agg(
            F.min("key").alias("id"), F.count("*").alias("members")
        )
    )
    members = materialize(
        lookup_join(candidates, distinct_names, name_keys).select("id", "key")
    )
    exact_matches = distinct_names.filter("members > 1").selectExpr(
        "id AS id_a", "id AS id_b", "0 AS edit_distance"
    )
    pairs = find_similar_pairs(distinct_names, max_edits).unionByName(exact_matches)
    for side in "ab":
        pairs = tiled_join(
            materialize(pairs), members.toDF(f"id_{side}", side), [f"id_{side}"]
        )
    return pairs.filter("id_a != id_b OR a < b").selectExpr(
        "least(a, b) AS key_a", "greatest(a, b) AS key_b", "edit_distance"
    )


def business_groups(resellers: DataFrame) -> DataFrame:
    """Group resellers that are transitively linked by company root or by name and city.

    Resellers that share a match key are linked to the one with the lowest surrogate key, rather
    than pairwise.
    """
    match_keys = (
        _normalize_resellers(resellers)
        .selectExpr("key", "stack(2, root, '', name, city) AS (trait, place)")
        .dropna()
    )
    hubs = materialize(
        match_keys.groupBy("trait", "place")
        .agg(F.min("key").alias("hub"), F.count("*").alias("members"))
        .filter("members > 1")
    )
    edges = lookup_join(match_keys, hubs, ["trait", "place"], "inner").filter(
        "key != hub"
    )
    labels = connected_components(edges.selectExpr("key AS source", "hub AS target"))
    groups = labels.groupBy("component").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    grouped = lookup_join(labels, groups, ["component"]).withColumnRenamed(
        "node", "drevenda_key"
    )
    return resellers.join(grouped, "drevenda_key", "left").selectExpr(
        "drevenda_key",
        "cnpj_revenda",
        "coalesce(lowest, drevenda_key) AS group_key",
        "coalesce(size, 1) AS group_size",
    )
