"""Linear-chain conditional random fields over binary features, in numpy.

Label 0 means "outside"; every sequence is taken to stand between two items of
label 0.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Model(NamedTuple):
    weights: np.ndarray         # features x labels
    transitions: np.ndarray     # from label x to label


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def fit(features: list[np.ndarray], labels: list[np.ndarray], n_labels: int, penalty: float = 0.02,
        steps: int = 400, rate: float = 0.1) -> Model:
    """Maximise the penalised likelihood of labelled sequences (Adam, full batch)."""
    n, size = len(features), max(map(len, features))
    x = np.zeros((n, size, features[0].shape[1]))
    y = np.zeros((n, size), int)
    real = np.zeros((n, size), bool)
    for i, (f, label) in enumerate(zip(features, labels)):
        x[i, :len(f)], y[i, :len(f)], real[i, :len(f)] = f, label, True
    # Padding behaves as items that are certainly outside.
    outside = np.where(np.arange(n_labels) == 0, 0.0, -1e4)
    known = np.eye(n_labels)[y] * real[..., None]
    path = np.pad(y, ((0, 0), (1, 1)))
    steps_seen = np.zeros((n_labels, n_labels))
    np.add.at(steps_seen, (path[:, :-1], path[:, 1:]), 1)
    weights = [np.zeros((x.shape[2], n_labels)), np.zeros((n_labels, n_labels))]
    mean, square = [0.0, 0.0], [0.0, 0.0]
    for step in range(1, steps + 1):
        w, t = weights
        e = np.where(real[..., None], x @ w, outside)
        a, b = np.empty_like(e), np.empty_like(e)
        a[:, 0] = t[0] + e[:, 0]
        for k in range(1, size):
            a[:, k] = _logsum(a[:, k - 1, :, None] + t, 1) + e[:, k]
        b[:, -1] = t[:, 0]
        for k in range(size - 2, -1, -1):
            b[:, k] = _logsum(t + (e[:, k + 1] + b[:, k + 1])[:, None], 2)
        total = _logsum(a[:, -1] + b[:, -1], 1)
        p = np.exp(a + b - total[:, None, None])
        pairs = np.exp(a[:, :-1, :, None] + t + (e + b)[:, 1:, None] - total[:, None, None, None]).sum((0, 1))
        pairs[0] += p[:, 0].sum(0)
        pairs[:, 0] += p[:, -1].sum(0)
        slopes = [np.einsum("ijf,ijl->fl", x, (known - p) * real[..., None]) - penalty * w,
                  steps_seen - pairs - penalty * t]
        for i, g in enumerate(slopes):
            mean[i] = 0.9 * mean[i] + 0.1 * g
            square[i] = 0.999 * square[i] + 0.001 * g * g
            weights[i] = weights[i] + rate * (mean[i] / (1 - 0.9**step)) / (np.sqrt(square[i] / (1 - 0.999**step)) + 1e-8)
    return Model(*weights)


def surely_outside(emissions: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Items whose best label is 0 whatever stands beside them."""
    gain = (transitions[:, :, None] + transitions[None]
            - transitions[:, :1, None] - transitions[None, :1]).max(axis=(0, 2))
    return (emissions[:, :1] - emissions[:, 1:] > gain[1:]).all(axis=1)


def decode(emissions: np.ndarray, at: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """The best labels (Viterbi) of the sequences ``at[i]:at[i + 1]``, side by side."""
    sizes = np.diff(at)
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = at[:-1][order], sizes[order]
    best = np.zeros(len(emissions), np.int8)
    back = np.zeros(emissions.shape, np.int8)
    longest = int(sizes[0]) if len(sizes) else 0
    alive = np.searchsorted(-sizes, -np.arange(longest + 1), "left")    # sequences longer than k
    score = np.zeros((len(sizes), emissions.shape[1]))
    for k in range(longest):
        here = starts[:alive[k]] + k
        if k == 0:
            score[:len(here)] = transitions[0] + emissions[here]
        else:
            paths = score[:len(here), :, None] + transitions
            back[here] = paths.argmax(axis=1)
            score[:len(here)] = paths.max(axis=1) + emissions[here]
    label = (score + transitions[:, 0]).argmax(axis=1)
    for k in range(longest - 1, -1, -1):
        here = starts[:alive[k]] + k
        best[here] = label[:len(here)]
        label[:len(here)] = back[here, label[:len(here)]]
    return best
