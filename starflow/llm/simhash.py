"""Group near-duplicates by SimHash, using an exact Hamming-distance self-join over binary tries.

Fingerprints are deduplicated before the join, so exact duplicates add no join cost. The 64 bits are
split into more blocks than the maximum distance, so near-duplicates match exactly on some combination
of blocks. For each combination, fingerprints are bucketed by those blocks and each bucket is
self-joined. A task emits at most one edge per fingerprint, however many pairs it finds.
"""

import math
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starflow.llm.batches import as_bytes, map_texts
from starflow.llm.columns import document_key
from starflow.llm.decisions import apply_copy_counts
from starflow.llm.hamming_trie import cluster_by_hamming_distance
from starflow.operators.graph import connected_components
from starflow.operators.joins import lookup_join
from starflow.runtime.scratch import materialize
from starflow.runtime.sizing import shuffle_partitions

# Target number of fingerprints per trie. The maximum is about twice this.
TILE_ROWS = 2**16

# Blocks are added until at most this many unrelated fingerprints are expected to collide under a mask.
_CHANCE_MATCHES = 64
_HASH_SEED = 42
_VOTE_BATCH_SIZE = 2**15


def fingerprint(shingle_words: int = 4) -> Column:
    """Return the SimHash of ``text`` as a signed ``bigint``: the bitwise majority of shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than a shingle is
    treated as one shingle. A null text, or one without words, has fingerprint 0.
    """
    return map_texts(
        partial(_compute_fingerprints, shingle_words=shingle_words), "bigint"
    )


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return doc_id, fingerprint and component_id for every input row, including duplicates.

    Fingerprints are connected if at most ``max_distance`` bits differ. ``component_id`` is the
    smallest ``doc_id`` in the connected component, and is null only if all its ids are null. Texts
    without words are grouped like any other. No other column is read.
    """
    members_df, groups_df = _build_members_and_groups(
        documents, shingle_words, max_distance
    )
    return lookup_join(members_df, groups_df, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per group, unchanged: the one with the smallest ``doc_id``, nulls last.

    Ties on id are broken by a hash of the text, and then by the remaining columns.
    """
    members_df, groups_df = _build_members_and_groups(
        documents, shingle_words, max_distance
    )
    input_counts_df = members_df.selectExpr("key", "0 AS copies", "1 AS twins")
    canonical_df = groups_df.filter("key = keeper").selectExpr(
        "key", "1 AS copies", "0 AS twins"
    )
    return apply_copy_counts(
        documents, document_key(), input_counts_df.unionByName(canonical_df)
    )


def _build_members_and_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return a row per document, and a row per fingerprint with its own and its group's minimum key."""
    members_df = materialize(
        documents.select(
            "doc_id",
            document_key().alias("key"),
            fingerprint(shingle_words).alias("fingerprint"),
        )
    )
    min_aggs = F.min("doc_id").alias("doc_id"), F.min("key").alias("key")
    distinct_df = materialize(members_df.groupBy("fingerprint").agg(*min_aggs))
    components_df = connected_components(
        find_near_duplicate_edges(distinct_df.select("fingerprint"), max_distance)
    )
    joined_df = distinct_df.join(components_df, F.expr("fingerprint = node"), "left")
    label = F.coalesce("component", "fingerprint").alias("label")
    labelled_df = materialize(joined_df.select(*distinct_df.columns, label))
    canonical_df = (
        labelled_df.groupBy("label")
        .agg(*min_aggs)
        .toDF("label", "component_id", "keeper")
    )
    return members_df, lookup_join(labelled_df.drop("doc_id"), canonical_df, ["label"])


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return (source, target) edges with the same connected components as all near-duplicate pairs.

    ``fingerprints`` must be a materialized table of distinct values. A bucket too large for one task
    is split into tiles, and each pair of tiles is joined separately, so no match is missed.
    """
    if not 0 <= max_distance < 64:
        raise ValueError(f"The distance must be from 0 to 63 bits, not {max_distance}")
    count = fingerprints.count()
    masks = _build_block_masks(count, max_distance)
    num_buckets = math.ceil(
        max(count / tile_rows, 4 * shuffle_partitions(fingerprints) / len(masks))
    )
    signed_masks = F.lit(np.array(masks, np.uint64).view(np.int64).tolist()).cast(
        "array<bigint>"
    )
    bucketed_df = fingerprints.withColumn("mask", F.explode(signed_masks)).withColumn(
        "bucket", F.expr(f"pmod(xxhash64(fingerprint & mask), {num_buckets})")
    )
    skewed_buckets_df = materialize(
        bucketed_df.groupBy("mask", "bucket")
        .agg(F.ceil(F.count("*") / tile_rows).alias("tiles"))
        .filter("tiles > 2")
    )
    cells_df = (
        lookup_join(bucketed_df, skewed_buckets_df, ["mask", "bucket"])
        .fillna(1, ["tiles"])
        .withColumn("own", F.expr("pmod(xxhash64(fingerprint), tiles)"))
        .withColumn("other", F.expr("explode(sequence(0, tiles - 1))"))
        .filter("own != other OR tiles = 1")
        .selectExpr(
            "fingerprint",
            "mask",
            "bucket",
            "least(own, other) * tiles + greatest(own, other) cell",
        )
    )

    def self_join_cell(cell: pa.Table) -> pa.Table:
        values = cell["fingerprint"].to_numpy()
        roots = cluster_by_hamming_distance(
            values.view(np.uint64), cell["mask"][0].as_py(), max_distance
        )
        non_roots = np.flatnonzero(roots != np.arange(len(values)))
        return pa.table(
            {"source": values[non_roots], "target": values[roots[non_roots]]}
        )

    # A fixed partition count stops AQE from coalescing cells, which are small but expensive to join.
    return (
        cells_df.repartition(shuffle_partitions(cells_df), "mask", "bucket", "cell")
        .groupBy("mask", "bucket", "cell")
        .applyInArrow(self_join_cell, "source bigint, target bigint")
        .distinct()
    )


def _build_block_masks(count: int, max_distance: int) -> list[int]:
    """Build bit masks such that two fingerprints within ``max_distance`` match under at least one."""
    for num_blocks in range(max_distance + 1, min(max_distance + 4, 64) + 1):
        if count <= _CHANCE_MATCHES * 2 ** (
            64 * (num_blocks - max_distance) / num_blocks
        ):
            break
    boundaries = [2 ** (64 * block // num_blocks) for block in range(num_blocks + 1)]
    block_masks = [high - low for low, high in zip(boundaries, boundaries[1:])]
    return [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row, text in enumerate(as_bytes(texts)):
        words = text.lower().split()
        shingles = zip(
            *(words[start:] for start in range(min(shingle_words, len(words))))
        )
        digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_HASH_SEED))
        hashes = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 8)
        votes = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
            bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE]).reshape(
                -1, 64
            )
            votes += bits.sum(axis=0, dtype=np.uint16)
        majority_bits[row] = 2 * votes > len(hashes)
    return pa.array(np.packbits(majority_bits).view(">i8").astype(np.int64))
