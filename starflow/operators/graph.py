"""Graph algorithms as iterative joins over an edge table with ``source`` and ``target`` columns.

Each iteration writes a checkpoint that replaces the previous one, so query plans stay short and a
lost executor costs at most one iteration. Edges are joined to node values with ``lookup_join`` and
partially aggregated before the shuffle, so a high-degree node is spread over many tasks. Each
algorithm runs until convergence.
"""

from functools import partial
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starflow.operators.frames import union_all
from starflow.operators.joins import lookup_join
from starflow.runtime.parallel import run_parallel
from starflow.runtime.scratch import IterationCheckpoint, materialize, scratch_scope

# A compressed path can only reach this length by repeatedly traversing a cycle.
_UNBOUNDED = 2**48


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node and its component label, treating edges as undirected.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020). Each node merges into its
    top neighbour by hash, which shrinks even a long chain by a constant factor per iteration.
    A much higher degree takes precedence over the hash, so a hub's neighbours merge in one step.
    """
    remaining_edges = IterationCheckpoint(edges)
    seeds = count()
    labels = IterationCheckpoint(_min_neighbours(remaining_edges.rows, next(seeds)))
    with scratch_scope():
        _contract_edges(remaining_edges, labels.rows)
    while not remaining_edges.rows.isEmpty():
        with scratch_scope():
            merges = materialize(_min_neighbours(remaining_edges.rows, next(seeds)))
            run_parallel(
                edges.sparkSession,
                partial(_contract_edges, remaining_edges, merges),
                partial(labels.replace, _relabel(labels.rows, "component", merges)),
            )
    return labels.rows


def _min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Set each node's component to the top-ranked node among itself and its neighbours."""
    explode_endpoints = "explode(array(source, target))"
    endpoints = edges.selectExpr("*", f"{explode_endpoints} AS neighbour")
    log_degrees = endpoints.groupBy("neighbour").agg(
        F.floor(F.log2(F.count("*"))).alias("size_class")
    )
    rank = F.struct("size_class", F.xxhash64(F.lit(seed), "neighbour"))
    return (
        lookup_join(endpoints, log_degrees, ["neighbour"])
        .selectExpr("*", f"{explode_endpoints} AS node")
        .groupBy("node")
        .agg(F.max_by("neighbour", rank).alias("component"))
    )


def _contract_edges(edges: IterationCheckpoint, merges: DataFrame) -> None:
    relabelled = _relabel(_relabel(edges.rows, "source", merges), "target", merges)
    edges.replace(relabelled.filter("source != target").distinct())


def _relabel(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = lookup_join(df, merges.toDF(column, "_merged"), [column])
    return joined.withColumn(column, F.coalesce("_merged", column)).drop("_merged")


def nearest_origins(edges: DataFrame) -> DataFrame:
    """Return node, depth and origin for every node reachable from a node without in-edges.

    depth is the shortest distance in edges from any such origin; ties go to the smallest origin.
    ``edges`` must be materialized and distinct. Sink nodes are excluded from the iterative search
    and joined back afterwards.
    """
    non_sinks = materialize(
        edges.selectExpr("stack(2, source, true, target, false) AS (node, is_source)")
        .groupBy("node")
        .agg(
            F.every("is_source").alias("is_origin"),
            F.some("is_source").alias("leads_on"),
        )
        .filter("leads_on")
    )
    links = edges.withColumn("hops", F.lit(1).cast("bigint"))
    inner_links = IterationCheckpoint(
        lookup_join(
            links, non_sinks.selectExpr("node AS target"), ["target"], "left_semi"
        )
    )
    initial_path = "struct(0L AS depth, node AS origin) AS path"
    state = IterationCheckpoint(
        _improve(
            non_sinks.filter("is_origin").selectExpr("node", initial_path),
            inner_links.rows,
        )
    )
    while not state.rows.filter("has_changed").isEmpty():
        inner_links.replace(_compress_paths(inner_links.rows))
        state.replace(_improve(state.rows.select("node", "path"), inner_links.rows))
    best = state.rows.select("node", "path")
    paths = best.unionByName(_extend_paths(best, links))
    return (
        paths.groupBy("node").agg(F.min("path").alias("path")).select("node", "path.*")
    )


def _extend_paths(best: DataFrame, links: DataFrame) -> DataFrame:
    return lookup_join(
        links, best.toDF("source", "path"), ["source"], "inner"
    ).selectExpr(
        "target AS node", "struct(path.depth + hops AS depth, path.origin) AS path"
    )


def _improve(best: DataFrame, links: DataFrame) -> DataFrame:
    known_paths = best.withColumn("known", F.col("path"))
    candidates = known_paths.unionByName(
        _extend_paths(best, links), allowMissingColumns=True
    )
    has_changed = F.expr("min(path) IS DISTINCT FROM min(known) AS has_changed")
    return candidates.groupBy("node").agg(F.min("path").alias("path"), has_changed)


def _compress_paths(links: DataFrame) -> DataFrame:
    """Bypass source nodes with in-degree 1, which preserves distances and halves every chain."""
    single_in_edges = (
        links.groupBy(F.col("target").alias("node"))
        .agg(F.min(F.struct("source", "hops")).alias("way"), F.count("*").alias("ways"))
        .filter("ways = 1")
        .selectExpr("node AS source", "way")
    )
    compressed = lookup_join(links, single_in_edges, ["source"]).selectExpr(
        "coalesce(way.source, source) AS source",
        "target",
        "hops + coalesce(way.hops, 0) AS hops",
    )
    return compressed.filter(F.col("hops") < _UNBOUNDED)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-4
) -> DataFrame:
    """Return each node and its weighted PageRank score, to a relative error of ``tolerance``.

    Edges must have a positive ``weight``. Dangling nodes distribute their score uniformly, as the
    random jump does, so both only scale the result. It is enough to give each node unit mass,
    propagate it until no node has more than ``tolerance`` left to send, and normalise. Edges are
    materialized once, and each iteration writes only one row per node: its accumulated mass and
    the mass received in that iteration.
    """
    edges = materialize(edges)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    share = (damping * F.col("weight") / F.col("total")).alias("share")
    transitions = materialize(
        lookup_join(edges, out_weights, ["source"]).select("source", "target", share)
    )
    nodes = IterationCheckpoint(
        edges.selectExpr("stack(2, source, true, target, false) AS (node, passes_on)")
        .groupBy("node")
        .agg(F.some("passes_on").alias("passes_on"))
        .selectExpr("*", "1D AS mass", "1D AS arrived")
    )
    converged = False
    while not converged:
        senders = nodes.rows.filter("passes_on AND arrived > 0")
        converged = senders.filter(F.col("arrived") > tolerance).isEmpty()
        messages = lookup_join(
            transitions,
            senders.selectExpr("node AS source", "arrived"),
            ["source"],
            "inner",
        )
        contributions = messages.selectExpr(
            "target AS node", "share * arrived AS arrived"
        )
        nodes.replace(
            union_all([nodes.rows.drop("arrived"), contributions], fill_absent=True)
            .groupBy("node")
            .agg(
                F.some("passes_on").alias("passes_on"),
                F.sum(F.coalesce("mass", "arrived")).alias("mass"),
                F.sum("arrived").alias("arrived"),
            )
        )
    total_mass = nodes.rows.agg(F.sum("mass")).first()[0] or 1.0
    return nodes.rows.select("node", (F.col("mass") / total_mass).alias("score"))
