import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from starflow.llm.hamming_trie import cluster_by_hamming_distance
from starflow.llm.jobs import near_duplicate_report
from starflow.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, generate_text, split_tokens
from tests.support import make_df


def simhash(text):
    words = split_tokens(text)
    shingles = (
        [words[n : n + 4] for n in range(max(len(words) - 3, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def find_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())


def near_groups(fingerprints, max_distance, mask=0):
    pairs = combinations(set(fingerprints), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if (a ^ b).bit_count() <= max_distance and not (a ^ b) & mask
    ]
    return find_components(fingerprints, edges)


def make_clustered_fingerprints(seed, count):
    """Generate chains and dense clusters of fingerprints, including 64-bit boundary values."""
    rng = random.Random(seed)
    fingerprints = [0, 2**63, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 4, 5, 6, 30]))
        )
        fingerprints.append(
            rng.choice(fingerprints[:3] if rng.random() < 0.4 else fingerprints)
            ^ flip_mask
        )
    return list(set(fingerprints))


def expected_rows(rows):
    doc_fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    for group in near_groups([value for _, value in doc_fingerprints], 4):
        members = [
            (doc_id, value) for doc_id, value in doc_fingerprints if value in group
        ]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((doc_id, value, component_id) for doc_id, value in members)


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
@pytest.mark.parametrize("mask", [0, 0x1FFF, 0xFF00_0000_00F0_0000, 2**64 - 1])
def test_trie_join_matches_brute_force(distance, mask, monkeypatch):
    monkeypatch.setattr("starflow.llm.hamming_trie._PAIRS_AT_ONCE", 200)
    fingerprints = make_clustered_fingerprints(distance, 500)
    roots = cluster_by_hamming_distance(
        np.array(fingerprints, np.uint64), mask, distance
    )
    edges = zip(fingerprints, (fingerprints[root] for root in roots))
    assert find_components(fingerprints, edges) == near_groups(
        fingerprints, distance, mask
    )


def test_merges_dense_cluster_without_enumerating_pairs():
    fingerprints = [
        sum(1 << bit for bit in bits) for bits in combinations(range(64), 3)
    ]
    assert (
        len(set(cluster_by_hamming_distance(np.array(fingerprints, np.uint64), 0, 4)))
        == 1
    )


@pytest.mark.parametrize("tile_rows, chance_matches", [(20, 64), (2**16, 0.01)])
def test_tiling_and_extra_blocks_preserve_components(
    wide_spark, monkeypatch, tile_rows, chance_matches
):
    monkeypatch.setattr("starflow.llm.simhash._CHANCE_MATCHES", chance_matches)
    fingerprints = make_clustered_fingerprints(9, 500)
    signed_rows = [
        (value,) for value in np.array(fingerprints, np.uint64).view(np.int64).tolist()
    ]
    edges = find_near_duplicate_edges(
        make_df(wide_spark, signed_rows, "fingerprint bigint"), 4, tile_rows
    ).collect()
    assert find_components(
        fingerprints, ((a % 2**64, b % 2**64) for a, b in edges)
    ) == near_groups(fingerprints, 4)


def test_grouping_and_deduplication_handle_edge_case_rows(wide_spark):
    long_text = generate_text(8, 40_000)
    rows = [
        (7, long_text),
        (3, f"{long_text} more"),
        (5, long_text.upper()),
        (6, "two words"),
        *EDGE_CASE_ROWS,
    ]
    documents_df = make_documents(wide_spark, rows)
    expected = list(expected_rows(row[:2] for row in rows))
    actual = near_duplicate_groups(documents_df).collect()
    assert Counter(
        (doc_id, value % 2**64, root) for doc_id, value, root in actual
    ) == Counter(expected)

    deduplicated_rows = drop_near_duplicates(documents_df).collect()
    assert set(deduplicated_rows) <= set(documents_df.collect())
    expected_ids = [3, 6, 901, 904, 905, None, 906, 906, -907]
    assert Counter(row.doc_id for row in deduplicated_rows) == Counter(expected_ids)


def test_long_near_duplicate_chain_yields_one_row_per_document(spark):
    words = generate_text(5, 900).split()
    rows = [(n * 7 % 300, " ".join(words[n : n + 600])) for n in range(300)]
    actual = near_duplicate_groups(make_documents(spark, rows)).collect()
    assert Counter(
        (doc_id, value % 2**64, root) for doc_id, value, root in actual
    ) == Counter(expected_rows(rows))
    assert (
        len({row.component_id for row in actual})
        < 20
        < len({row.fingerprint for row in actual})
    )


def test_near_duplicate_report_matches_brute_force(spark, corpus, corpus_dir):
    rows = expected_rows((document["doc_id"], document["text"]) for document in corpus)
    expected = Counter((doc_id, f"{value:016x}", root) for doc_id, value, root in rows)
    assert (
        Counter(map(tuple, near_duplicate_report(spark, corpus_dir).collect()))
        == expected
    )
