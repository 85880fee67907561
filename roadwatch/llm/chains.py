"""Inference in linear chains of labels, for many chains at once."""

from __future__ import annotations

import numpy as np


def marginals(scores: np.ndarray, pairs: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label of each element, and the expected number of each pair of labels.

    The forward and backward passes go element by element over all chains at once.
    """
    order = np.argsort(-count, kind="stable")
    first = (np.cumsum(count) - count)[order]
    active = np.searchsorted(-count[order], -np.arange(count.max()), "left")
    local, step = np.exp(scores - scores.max(1, keepdims=True)), np.exp(pairs)
    forward, backward = np.empty_like(local), np.ones_like(local)
    for t, n in enumerate(active):
        at = first[:n] + t
        reached = local[at] * (forward[at - 1] @ step if t else 1)
        forward[at] = reached / reached.sum(1, keepdims=True)
    expected = np.zeros_like(pairs)
    for t in range(len(active) - 1, 0, -1):
        at = first[: active[t]] + t
        ahead = local[at] * backward[at]
        both = forward[at - 1][:, :, None] * step * ahead[:, None, :]
        expected += (both / both.sum((1, 2), keepdims=True)).sum(0)
        back = ahead @ step.T
        backward[at - 1] = back / back.sum(1, keepdims=True)
    joint = forward * backward
    return joint / joint.sum(1, keepdims=True), expected


def best_labels(scores: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The likeliest labels of chains of equal length, given ``scores[chain, element, label]``."""
    reached, back = scores[:, 0], []
    for t in range(1, scores.shape[1]):
        ways = reached[:, :, None] + pairs
        back.append(ways.argmax(1))
        reached = ways.max(1) + scores[:, t]
    labels = [reached.argmax(1)]
    for step in reversed(back):
        labels.append(np.take_along_axis(step, labels[-1][:, None], 1)[:, 0])
    return np.stack(labels[::-1], 1)
