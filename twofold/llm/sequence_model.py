"""A linear-chain conditional random field over two labels."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@dataclass
class ChainModel:
    """Weights of each feature for label 1 against label 0, and of each pair of neighbouring labels."""

    weights: dict[str, float]
    steps: np.ndarray

    def decode(self, items: list[set[str]]) -> list[int]:
        """The likeliest label sequence, by the Viterbi algorithm."""
        if not items:
            return []
        scores = [sum(self.weights.get(f, 0.0) for f in fs) for fs in items]
        (aa, ab), (ba, bb) = self.steps.tolist()
        no, yes, back = 0.0, scores[0], []
        for s in scores[1:]:
            back.append((no + aa < yes + ba, no + ab < yes + bb))
            no, yes = max(no + aa, yes + ba), max(no + ab, yes + bb) + s
        labels = [int(yes > no)]
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]


def train(sequences: list[tuple[list[set[str]], list[int]]], rounds: int = 150, rate: float = 0.1, decay: float = 1e-3) -> ChainModel:
    """Fit by gradient ascent (Adam) on the likelihood of the labels, with an L2 penalty."""
    names = sorted({f for items, _ in sequences for fs in items for f in fs})
    index = {f: i for i, f in enumerate(names)}
    longest = max(len(items) for items, _ in sequences)
    n = len(sequences)
    x = np.zeros((n * longest, len(names)), np.float32)
    gold, real = np.zeros((n, longest), int), np.zeros((n, longest), bool)
    for i, (items, labels) in enumerate(sequences):
        gold[i, : len(labels)], real[i, : len(labels)] = labels, True
        for j, fs in enumerate(items):
            x[i * longest + j, [index[f] for f in fs]] = 1
    pairs = real[:, 1:]
    seen = np.array([[((gold[:, :-1] == a) & (gold[:, 1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)])

    theta = np.zeros(len(names) + 4)
    first, second = np.zeros_like(theta), np.zeros_like(theta)
    for t in range(1, rounds + 1):
        steps = theta[-4:].reshape(2, 2)
        unary = np.zeros((n, longest, 2))
        unary[..., 1] = (x @ theta[:-4].astype(np.float32)).reshape(n, longest)
        ahead, behind = np.zeros_like(unary), np.zeros_like(unary)
        ahead[:, 0] = unary[:, 0]
        for j in range(1, longest):
            moved = _log_sum(ahead[:, j - 1, :, None] + steps, 1) + unary[:, j]
            ahead[:, j] = np.where(real[:, j, None], moved, ahead[:, j - 1])
        for j in range(longest - 2, -1, -1):
            moved = _log_sum(steps + (unary[:, j + 1] + behind[:, j + 1])[:, None, :], 2)
            behind[:, j] = np.where(real[:, j + 1, None], moved, 0)
        total = _log_sum(ahead[:, -1], 1)
        chance = np.exp(ahead[..., 1] + behind[..., 1] - total[:, None]) * real
        joint = ahead[:, :-1, :, None] + steps + (unary[:, 1:] + behind[:, 1:])[:, :, None, :] - total[:, None, None, None]
        expected = (np.exp(joint) * pairs[..., None, None]).sum(axis=(0, 1))
        slope = np.concatenate([((gold * real - chance).reshape(-1).astype(np.float32) @ x), (seen - expected).reshape(-1)]) / n - decay * theta
        first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
        theta += rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    return ChainModel({f: float(theta[i]) for f, i in index.items()}, theta[-4:].reshape(2, 2).copy())
