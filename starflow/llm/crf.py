"""Batched forward-backward algorithm for a linear-chain conditional random field.

The sequences are concatenated, and ``is_first`` marks the start of each. ``scores`` has shape
(labels, positions); ``transitions[a, b]`` scores a transition from label ``a`` to label ``b``.
"""

import math

import numpy as np

_TOLERANCE = 1e-13


class ForwardBackward:
    """Posterior label distributions, conditioned on the full sequence."""

    def __init__(
        self, scores: np.ndarray, transitions: np.ndarray, is_first: np.ndarray
    ):
        self._is_first = is_first
        self._local = unary = np.exp(scores - scores.max(axis=0))
        self._moves = pairwise = np.exp(transitions - transitions.max())
        self._forward = _compute_messages(unary, pairwise, is_first) * unary
        self._backward = _compute_messages(
            unary[:, ::-1], pairwise.T, np.roll(is_first, -1)[::-1]
        )[:, ::-1]

    def marginals(self) -> np.ndarray:
        """Return the marginal probability of each label at each position."""
        joint = self._forward * self._backward
        joint /= joint.sum(axis=0)
        return joint

    def expected_transitions(self) -> np.ndarray:
        left = self._forward[:, :-1]
        right = (self._local * self._backward)[:, 1:]
        totals = (left * (self._moves @ right)).sum(axis=0)
        return self._moves * ((left * (~self._is_first[1:] / totals)) @ right.T)


def _compute_messages(
    unary: np.ndarray, pairwise: np.ndarray, is_first: np.ndarray
) -> np.ndarray:
    """Compute the forward message into each position from the unary and pairwise potentials.

    The input is split into blocks that are updated together with array operations, so one very long
    sequence is as fast as many short ones. Each block starts from a uniform message. Its final
    message then seeds the next block, which is recomputed until its messages converge. This takes
    only a few steps, because the influence of the initial message decays along the chain.
    """
    n_labels, n_positions = unary.shape
    block_size = math.isqrt(n_positions) // 2 + 1
    n_blocks = n_positions // block_size + 1
    padding = block_size * n_blocks - n_positions
    blocks = np.pad(unary, ((0, 0), (0, padding)), constant_values=1).reshape(
        n_labels, n_blocks, block_size
    )
    blocks = blocks.transpose(2, 0, 1).copy()
    reset_mask = (
        np.pad(is_first, (0, padding), constant_values=True)
        .reshape(n_blocks, block_size)
        .T.copy()
    )
    messages = np.zeros_like(blocks)
    message = np.full((n_labels, n_blocks), 1 / n_labels)
    while True:
        for step in range(block_size):
            message[:, reset_mask[step]] = 1 / n_labels
            if not (np.abs(message - messages[step]) > _TOLERANCE).any():
                return messages.transpose(1, 2, 0).reshape(n_labels, -1)[
                    :, :n_positions
                ]
            messages[step] = message
            message = pairwise.T @ (message * blocks[step])
            message /= message.sum(axis=0)
        message = np.roll(message, 1, axis=1)
