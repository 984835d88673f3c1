"""Approximate nearest neighbour search by cosine similarity, using random-projection forests.

Vectors are hash-partitioned by id into shards of bounded size, each with its own forest, so clusters
and duplicate vectors cause no skew, and recall does not drop as the table grows. Each pair of query
block and shard is searched independently. Nothing is sampled, broadcast or collected.
"""

import heapq
import io
import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starflow.llm.batches import sizes_to_offsets
from starflow.operators.frames import get_max_value
from starflow.runtime.scratch import materialize
from starflow.runtime.sizing import shuffle_partitions


class Forest(NamedTuple):
    """Balanced trees over a shard's distinct vectors. Node i has the children 2i and 2i + 1."""

    vectors: np.ndarray
    lengths: np.ndarray
    # The row ids of vector v are ids[id_offsets[v] : id_offsets[v + 1]], in ascending order.
    ids: np.ndarray
    id_offsets: np.ndarray
    # Per tree: a direction per level, a median per node, and the vector indices in leaf order.
    directions: np.ndarray
    medians: np.ndarray
    members: np.ndarray


def build_index(
    vectors: DataFrame,
    trees: int = 96,
    leaf_size: int = 64,
    shard_rows: int = 2**15,
    seed: int = 0,
) -> DataFrame:
    """Index ``vec_id`` and ``embedding`` into a materialized table of dimensions, shard and forest.

    Rows with a null id, and vectors that are null, empty, zero or contain a null or non-finite
    value, are excluded from both the index and queries. No other column is read.
    """

    def build_shard_index(key: tuple, rows: pa.Table) -> pa.Table:
        rng = np.random.default_rng([seed, key[1].as_py()])
        forest = _build_forest(
            rows["vec_id"].to_numpy(), _to_scaled_matrix(rows), trees, leaf_size, rng
        )
        np.savez(buffer := io.BytesIO(), **forest._asdict())
        return pa.table(
            {"dimensions": [key[0]], "shard": [key[1]], "forest": [buffer.getvalue()]}
        )

    num_shards = max(math.ceil(vectors.count() / shard_rows), 1)
    sharded_df = _filter_valid_vectors(vectors).withColumn(
        "shard", _hash_partition_id(num_shards)
    )
    schema = "dimensions int, shard int, forest binary"
    return materialize(
        sharded_df.groupBy("dimensions", "shard").applyInArrow(
            build_shard_index, schema
        )
    )


def nearest_neighbours(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    effort: int = 2**14,
    block_rows: int = 2**15,
) -> DataFrame:
    """Return query_id, rank, vec_id and score of the ``k`` nearest rows found for each query.

    In each shard, leaves are visited until ``effort`` vectors have been seen, and these are reranked
    by exact cosine similarity in double precision. Ties go to the smaller id. A query never matches
    its own id or a vector of another dimension, and gets all rows if there are fewer than ``k``.
    Duplicate query or neighbour ids are deduplicated, keeping the best score.
    """

    def search_shard(forests: pa.Table, query_block: pa.Table) -> pa.Table:
        results = []
        if len(forests) and len(query_block):
            forest = Forest(**np.load(io.BytesIO(forests["forest"][0].as_py())))
            medians = forest.medians.tolist()
            budget = max(effort, len(medians) * (k + 1))
            for query_id, query in zip(
                query_block["vec_id"].to_pylist(), _to_scaled_matrix(query_block)
            ):
                candidates = _visit_leaves(forest, medians, query, budget)
                results += _rerank(forest, candidates, query_id, query, k)
        fields = {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        return pa.Table.from_struct_array(pa.array(results, pa.struct(fields)))

    def replicate_and_group(df: DataFrame, column: str, num_replicas: int):
        group_keys = ["dimensions", "shard", "block"]
        replicated_df = df.withColumn(
            column, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        return replicated_df.repartition(shuffle_partitions(df), *group_keys).groupBy(
            *group_keys
        )

    num_blocks = max(math.ceil(queries.count() / block_rows), 1)
    query_blocks_df = _filter_valid_vectors(queries).withColumn(
        "block", _hash_partition_id(num_blocks)
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        replicate_and_group(index, "block", num_blocks)
        .cogroup(
            replicate_and_group(
                query_blocks_df, "shard", (get_max_value(index, "shard") or 0) + 1
            )
        )
        .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score double")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    return (
        vectors.selectExpr(
            "bigint(vec_id) vec_id", "CAST(embedding AS array<double>) embedding"
        )
        .filter("vec_id IS NOT NULL AND exists(embedding, x -> x != 0)")
        .filter("forall(embedding, x -> abs(x) < double('inf'))")
        .withColumn("dimensions", F.size("embedding"))
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Scale each vector by a power of two, which is exact and keeps its squared norm in range."""
    matrix = (
        rows["embedding"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


def _build_forest(
    ids: np.ndarray,
    matrix: np.ndarray,
    trees: int,
    leaf_size: int,
    rng: np.random.Generator,
) -> Forest:
    vectors, row_to_vector = np.unique(matrix, axis=0, return_inverse=True)
    vector_indices, ids = np.unique(np.stack((row_to_vector.ravel(), ids)), axis=1)
    count = len(vectors)
    norms = _l2_norms(vectors)
    id_offsets = sizes_to_offsets(np.bincount(vector_indices))
    unit_vectors = vectors / norms[:, None]
    depth = max(math.ceil(math.log2(count / max(leaf_size, 2))), 0)
    directions = rng.standard_normal((trees, depth, vectors.shape[1]))
    directions /= _l2_norms(directions)[..., None]
    medians = np.zeros((trees, 2**depth))
    members = np.tile(np.arange(count, dtype=np.int32), (trees, 1))
    for tree, order in enumerate(members):
        for level, projections in enumerate(directions[tree] @ unit_vectors.T):
            bounds = np.arange(2 ** (level + 1) + 1) * count >> (level + 1)
            nodes = np.repeat(np.arange(2**level), np.diff(bounds[::2]))
            # Projections lie in [-1, 1], so this sorts by node and then by projection.
            order[:] = order[np.argsort(4 * nodes + projections[order])]
            below = projections[order[bounds[1::2] - 1]]
            above = projections[order[bounds[1::2]]]
            medians[tree, 2**level : 2 ** (level + 1)] = (below + above) / 2
    return Forest(vectors, norms, ids, id_offsets, directions, medians, members)


def _visit_leaves(
    forest: Forest, medians: list, query: np.ndarray, budget: int
) -> np.ndarray:
    """Return candidate vector indices from a best-first search, using one queue for all trees.

    A branch's priority is the sum of squared margins at splits where the query is on the other side.
    """
    count = len(forest.vectors)
    depth = forest.directions.shape[1]
    projections = (forest.directions @ (query / _l2_norms(query))).tolist()
    heap = [(0.0, tree, 1) for tree in range(len(medians))]
    leaves = []
    while heap and budget > 0:
        priority, tree, node = heapq.heappop(heap)
        for projection in projections[tree][node.bit_length() - 1 :]:
            margin = projection - medians[tree][node]
            node = 2 * node + (margin > 0)
            heapq.heappush(heap, (priority + margin * margin, tree, node ^ 1))
        leaf = node - 2**depth
        leaves.append(
            forest.members[tree, leaf * count >> depth : (leaf + 1) * count >> depth]
        )
        budget -= len(leaves[-1])
    return np.flatnonzero(np.bincount(np.concatenate(leaves)))


def _rerank(
    forest: Forest, candidates: np.ndarray, query_id: int, query: np.ndarray, k: int
) -> list[tuple[int, int, float]]:
    # Unlike matmul, einsum sums a row identically regardless of its position, so equal vectors tie.
    dot_products = np.einsum("ij,j->i", forest.vectors.take(candidates, axis=0), query)
    scores = dot_products / (forest.lengths[candidates] * _l2_norms(query))
    best_scores, min_score = {}, np.inf
    for position in np.argsort(-scores):
        if len(best_scores) >= k and scores[position] < min_score:
            break
        min_score = float(scores[position])
        vector_index = candidates[position]
        ids = forest.ids[
            forest.id_offsets[vector_index] : forest.id_offsets[vector_index + 1]
        ]
        # Ties go to the smaller id, so only a vector's first k + 1 ids can reach the top k.
        for vec_id in set(ids[: k + 1].tolist()) - {query_id}:
            best_scores.setdefault(vec_id, min_score)
    nearest_ids = sorted(
        best_scores, key=lambda vec_id: (-best_scores[vec_id], vec_id)
    )[:k]
    return [(query_id, vec_id, best_scores[vec_id]) for vec_id in nearest_ids]
