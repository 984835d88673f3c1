"""Hamming distance self-join of one task's fingerprints, by dual traversal of a binary trie."""

import numpy as np

_PAIRS_AT_ONCE = 2**17


def cluster_by_hamming_distance(
    keys: np.ndarray, mask: int, max_distance: int
) -> np.ndarray:
    """Return the index of the cluster root for each of the distinct 64-bit ``keys``.

    Keys are linked if they are equal under ``mask`` and differ in at most ``max_distance`` bits.
    Nodes are traversed in pairs, and a pair is pruned once the prefix bits fixed in both exceed
    that distance. It is also pruned if all its keys are already in one cluster, which avoids
    quadratic work on dense clusters.
    """
    keys = _move_masked_bits_first(keys, mask)
    order = np.argsort(keys)
    keys = keys[order]
    first, last, left, right = _build_compressed_trie(keys)
    prefix = keys[first]
    suffix_mask = _smear_bits_right(keys[first] ^ keys[last])
    roots = run_ids = np.arange(len(keys))

    unmasked_bits = 64 - (mask % 2**64).bit_count()
    branches = np.flatnonzero(
        (suffix_mask > 0) & (np.bitwise_count(suffix_mask) <= unmasked_bits)
    )
    stack = [(left[branches], right[branches])]
    while stack:
        nodes_a, nodes_b = stack.pop()
        diff_bits = (prefix[nodes_a] ^ prefix[nodes_b]) & ~(
            suffix_mask[nodes_a] | suffix_mask[nodes_b]
        )
        within_distance = np.bitwise_count(diff_bits) <= max_distance
        nodes_a = nodes_a[within_distance]
        nodes_b = nodes_b[within_distance]
        is_unmerged = roots[first[nodes_a]] != roots[first[nodes_b]]
        is_unmerged |= (run_ids[first[nodes_a]] != run_ids[last[nodes_a]]) | (
            run_ids[first[nodes_b]] != run_ids[last[nodes_b]]
        )
        nodes_a = nodes_a[is_unmerged]
        nodes_b = nodes_b[is_unmerged]
        is_shallower = suffix_mask[nodes_a] >= suffix_mask[nodes_b]
        shallower = np.where(is_shallower, nodes_a, nodes_b)
        deeper = np.where(is_shallower, nodes_b, nodes_a)
        is_leaf_pair = suffix_mask[shallower] == 0
        if is_leaf_pair.any():
            roots = _union_roots(roots, shallower[is_leaf_pair], deeper[is_leaf_pair])
            run_ids = np.cumsum(np.diff(roots, prepend=0) != 0)
        shallower = shallower[~is_leaf_pair]
        deeper = deeper[~is_leaf_pair]
        nodes_a = np.concatenate((left[shallower], right[shallower]))
        nodes_b = np.tile(deeper, 2)
        for start in range(0, len(nodes_a), _PAIRS_AT_ONCE):
            chunk = slice(start, start + _PAIRS_AT_ONCE)
            stack.append((nodes_a[chunk], nodes_b[chunk]))
    return order[roots][np.argsort(order)]


def _move_masked_bits_first(keys: np.ndarray, mask: int) -> np.ndarray:
    """Permute the bits so that keys equal under the mask form a subtree. Preserves distances."""
    bits = np.unpackbits(keys.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )
    permuted = bits[:, sorted(range(64), key=lambda bit: mask >> bit & 1)]
    return np.packbits(permuted, bitorder="little").view("<u8")


def _build_compressed_trie(keys: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return each node's first and last key index, left child and right child, for n sorted keys.

    Node i is the leaf of key i, and node n + i is the branch node where keys i and i + 1 diverge.
    """

    def find_node(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        right_prefix = keys[last] & ~(
            _smear_bits_right(keys[first] ^ keys[last]) >> np.uint64(1)
        )
        return np.where(
            first == last, first, len(keys) + np.searchsorted(keys, right_prefix) - 1
        )

    leaves = np.arange(len(keys))
    suffix_mask = _smear_bits_right(keys[:-1] ^ keys[1:])
    first = np.searchsorted(keys, keys[1:] & ~suffix_mask)
    last = np.searchsorted(keys, keys[1:] | suffix_mask, "right") - 1
    branches = first, last, find_node(first, leaves[:-1]), find_node(leaves[1:], last)
    return tuple(np.concatenate((leaves, column)) for column in branches)


def _smear_bits_right(values: np.ndarray) -> np.ndarray:
    """Set every bit below the highest set bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | values >> np.uint64(shift)
    return values


def _union_roots(
    roots: np.ndarray, nodes_a: np.ndarray, nodes_b: np.ndarray
) -> np.ndarray:
    while (is_unmerged := roots[nodes_a] != roots[nodes_b]).any():
        nodes_a = roots[nodes_a[is_unmerged]]
        nodes_b = roots[nodes_b[is_unmerged]]
        roots = roots.copy()
        np.minimum.at(roots, np.maximum(nodes_a, nodes_b), np.minimum(nodes_a, nodes_b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
