"""Test graph jobs against a reference breadth-first search and an exact PageRank solution."""

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from starflow.jobs.reports import partner_influence_rank, resale_chain_depth
from starflow.operators import graph
from tests.support import make_df, collect_sorted_rows, list_scratch_tables, sql_result


def search(edges):
    """Run a breadth-first search from all root nodes and return ``{node: (depth, origin)}``."""
    frontier = {node: node for node in {a for a, _ in edges} - {b for _, b in edges}}
    visited, depth = {}, 0
    while frontier:
        visited.update({node: (depth, origin) for node, origin in frontier.items()})
        candidates = sorted(
            (frontier[a], b) for a, b in edges if a in frontier and b not in visited
        )
        frontier, depth = {
            node: origin for origin, node in reversed(candidates)
        }, depth + 1
    return visited


def compute_exact_pagerank(weights):
    node_index = {
        node: n
        for n, node in enumerate(sorted({node for edge in weights for node in edge}))
    }
    transitions = np.zeros((len(node_index), len(node_index)))
    for (source, target), weight in weights.items():
        transitions[node_index[target], node_index[source]] = weight
    transitions[:, transitions.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(node_index)) - 0.85 * transitions / transitions.sum(
        axis=0
    )
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                coefficients, np.full(len(node_index), 0.15 / len(node_index))
            ),
        )
    )


def test_resale_chain_depth_matches_bfs(job_args):
    edges_sql = (
        "SELECT DISTINCT tier2_code, end_customer_code FROM result"
        " WHERE qty > 0 AND tier2_code <> end_customer_code"
    )
    edges = collect_sorted_rows(sql_result(job_args[1], "clean_rows", edges_sql))
    bfs_result = search(edges)
    buyer_counts = Counter(seller for seller, _ in edges)
    partners = sorted({partner for edge in edges for partner in edge})
    expected = [
        (code, *bfs_result.get(code, (None, None)), buyer_counts[code])
        for code in partners
    ]
    assert collect_sorted_rows(resale_chain_depth(*job_args)) == expected


def test_nearest_origins_match_bfs_on_random_graph(session):
    rng = random.Random(9)
    edges = {tuple(rng.sample(range(200), 2)) for _ in range(330)}
    result_df = graph.nearest_origins(make_df(session, edges, "source int, target int"))
    assert {
        node: (depth, origin) for node, depth, origin in collect_sorted_rows(result_df)
    } == search(edges)


def test_long_chain_takes_few_iterations_and_cycle_has_no_origin(spark, monkeypatch):
    iterations, original_improve = [], graph._improve
    monkeypatch.setattr(
        graph, "_improve", lambda *args: iterations.append(1) or original_improve(*args)
    )
    edges = [*pairwise(range(1000)), (-5, 600), (-1, -2), (-2, -1), (-2, -3)]

    result_df = graph.nearest_origins(make_df(spark, edges, "source int, target int"))
    assert {
        node: (depth, origin) for node, depth, origin in collect_sorted_rows(result_df)
    } == search(edges)
    assert len(iterations) <= 12


def test_partner_influence_matches_exact_pagerank(job_args):
    chains_sql = "SELECT qty, end_customer_code, tier2_code, tier1_code FROM result WHERE qty > 0"
    weights = Counter()
    for qty, *codes in collect_sorted_rows(
        sql_result(job_args[1], "current_sales", chains_sql)
    ):
        weights.update(
            {(a, b): qty for a, b in pairwise(filter(None, codes)) if a != b}
        )

    scores = dict(collect_sorted_rows(partner_influence_rank(*job_args)))
    assert scores == pytest.approx(compute_exact_pagerank(weights), rel=5e-4)
    assert sum(scores.values()) == pytest.approx(1)


def test_page_rank_converges_with_absorbing_cycle(spark):
    weights = {
        (0, 1): 1,
        (1, 2): 5,
        (2, 0): 1,
        (3, 4): 9,
        **{(n, 0): n for n in range(3, 300) if n != 4},
    }
    edges_df = make_df(
        spark,
        [(*edge, w) for edge, w in weights.items()],
        "source int, target int, weight int",
    )
    assert dict(collect_sorted_rows(graph.page_rank(edges_df))) == pytest.approx(
        compute_exact_pagerank(weights), rel=5e-4
    )


def test_page_rank_on_cycle_leaves_fixed_number_of_scratch_tables(spark):
    edges = [("in", "a", 1), ("a", "b", 1), ("b", "a", 1)]
    tables_before = list_scratch_tables(spark)
    graph.page_rank(
        make_df(spark, edges, "source string, target string, weight int"), tolerance=0.5
    )
    assert len(list_scratch_tables(spark) - tables_before) == 3
