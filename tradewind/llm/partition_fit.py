"""Fitting the partitions of a vector index: graph, balanced parts and router.

Everything here works on one bounded sample of vectors and runs inside one task.
"""

from __future__ import annotations

import numpy as np


def neighbour_graph(vectors: np.ndarray, degree: int, block: int = 1024) -> np.ndarray:
    """For each vector the rows of its ``degree`` nearest others by inner product."""
    near = np.empty((len(vectors), degree), np.int64)
    for start in range(0, len(vectors), block):
        scores = vectors[start : start + block] @ vectors.T
        scores[np.arange(len(scores)), np.arange(start, start + len(scores))] = -np.inf
        near[start : start + block] = np.argpartition(-scores, degree - 1, axis=1)[:, :degree]
    return near


def balanced_parts(near: np.ndarray, parts: int, sweeps: int = 12, slack: float = 0.05, seed: int = 7) -> np.ndarray:
    """A part for each node, of nearly equal sizes, cutting few edges of the graph.

    Starts from slices of a breadth-first order.  Each sweep then moves nodes to the
    part that most of their neighbours are in, best gains first, as far as the size
    limit allows.
    """
    n = len(near)
    sources = np.repeat(np.arange(n), near.shape[1])
    ends = np.concatenate([sources, near.ravel()]), np.concatenate([near.ravel(), sources])
    order = _breadth_first(near, np.random.default_rng(seed))
    part = np.empty(n, np.int64)
    part[order] = np.arange(n) * parts // n
    most = int(np.ceil(n / parts * (1 + slack)))
    rows = np.arange(n)
    for _ in range(sweeps):
        links = np.bincount(ends[0] * parts + part[ends[1]], minlength=n * parts).reshape(n, parts)
        best = links.argmax(axis=1)
        gain = links[rows, best] - links[rows, part]
        sizes = np.bincount(part, minlength=parts)
        moved = 0
        for node in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain > 0)]:
            if sizes[best[node]] < most:
                sizes[part[node]] -= 1
                sizes[best[node]] += 1
                part[node] = best[node]
                moved += 1
        if moved < n // 1000:
            break
    return part


def _breadth_first(near: np.ndarray, random: np.random.Generator) -> np.ndarray:
    seen = np.zeros(len(near), bool)
    order = []
    for root in random.permutation(len(near)):
        level = np.array([root])[~seen[[root]]]
        while len(level):
            seen[level] = True
            order.append(level)
            level = np.unique(near[level])
            level = level[~seen[level]]
    return np.concatenate(order)


def fit_router(vectors: np.ndarray, part: np.ndarray, parts: int, epochs: int = 30, rate: float = 0.5, seed: int = 7) -> np.ndarray:
    """Softmax regression from vector to part; one row of weights per part, bias last."""
    inputs = np.hstack([vectors / np.sqrt(np.mean(vectors**2)), np.ones((len(vectors), 1))])
    random = np.random.default_rng(seed)
    weights = np.zeros((parts, inputs.shape[1]))
    step = np.zeros_like(weights)
    for epoch in range(epochs):
        for rows in np.array_split(random.permutation(len(inputs)), max(1, len(inputs) // 512)):
            odds = inputs[rows] @ weights.T
            odds = np.exp(odds - odds.max(axis=1, keepdims=True))
            odds /= odds.sum(axis=1, keepdims=True)
            odds[np.arange(len(rows)), part[rows]] -= 1
            step = 0.9 * step - rate / (1 + epoch / 5) * (odds.T @ inputs[rows]) / len(rows)
            weights += step
    weights[:, :-1] /= np.sqrt(np.mean(vectors**2))
    return weights


def route(vectors: np.ndarray, weights: np.ndarray, probes: int) -> np.ndarray:
    """The ``probes`` most probable parts of each vector, best first."""
    odds = vectors @ weights[:, :-1].T + weights[:, -1]
    return np.argsort(-odds, axis=1, kind="stable")[:, :probes]
