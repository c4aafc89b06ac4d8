"""A ball tree over a block of integer points, used for exact k-means iterations.

Follows Moore, "The Anchors Hierarchy" (2000). The tree is built middle-out: about sqrt(n) points
are selected as *anchors* and merged bottom-up, and each anchor's points are partitioned
recursively. Each node caches the sum and count of its points. During traversal, a node inherits
its parent's candidate centroids and prunes those that cannot be nearest to any of its points. When
one candidate remains, the whole node is assigned to it without visiting the individual points.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass
from math import isqrt

import numpy as np

MAX_LEAF_POINTS = 64

# Pruning tolerance, relative to the squared norms involved. Well above any rounding error.
_TOLERANCE = 1e-9

# The point indices of a leaf, or the two children of an internal node.
Ball = np.ndarray | tuple


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i", vectors, vectors)


class Codebook:
    """Integer centroids (``entries``) and their pairwise distances, precomputed for pruning."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.floats = entries.astype(float)
        self.squares = _squared_norms(entries)
        self.apart = np.sqrt(
            [_squared_norms(self.floats - entry) for entry in self.floats]
        )
        # Ties go to the lowest index, so a duplicate of an earlier centroid is never selected.
        self.distinct = np.flatnonzero(
            (self.apart == 0).argmax(axis=1) == np.arange(len(entries))
        )

    def rivals(
        self,
        candidates: np.ndarray,
        centre: np.ndarray,
        radius: float,
        tolerance: float,
    ) -> np.ndarray:
        """Return the candidates that may be nearest to some point in the ball.

        A candidate is pruned if the hyperplane bisecting it and the candidate nearest to the
        centre is more than ``radius`` from the centre.
        """
        scores = self.squares[candidates] - 2 * (self.floats[candidates] @ centre)
        best = scores.argmin()
        margins = 2 * radius * self.apart[candidates[best]][candidates]
        return candidates[scores <= margins + (scores[best] + tolerance)]

    def nearest(self, candidates: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return each point's nearest candidate, breaking ties by lowest index."""
        entries = self.floats if points.dtype == float else self.entries
        return candidates[
            (self.squares[candidates] - 2 * points @ entries[candidates].T).argmin(1)
        ]


@dataclass(frozen=True)
class AnchorTree:
    """A ball tree stored as flat arrays, with the root as the last node.

    Node ``i`` covers ``counts[i]`` rows of ``points``, starting at ``starts[i]``. ``order`` holds
    each point's original index. A leaf's ``children`` are -1. A node's centre is the mean of its
    points.
    """

    points: np.ndarray
    order: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    sums: np.ndarray
    radii: np.ndarray
    children: np.ndarray

    @classmethod
    def build(
        cls, points: np.ndarray, leaf_size: int = MAX_LEAF_POINTS
    ) -> "AnchorTree":
        float_points = points.astype(float)
        order = np.empty(len(points), np.int32)
        nodes = []

        def flatten(node: Ball, start: int) -> int:
            """Append a subtree's nodes in post-order and return the end offset of its points."""
            children, end = [-1, -1], start
            if isinstance(node, tuple):
                for side, child in enumerate(node):
                    end = flatten(child, end)
                    children[side] = len(nodes) - 1
            else:
                end += len(node)
                order[start:end] = node
            indices = order[start:end]
            total = points[indices].sum(axis=0)
            radius = np.sqrt(
                _squared_norms(float_points[indices] - total / len(indices)).max()
            )
            nodes.append((start, len(indices), total, radius, children))
            return end

        flatten(_build_ball_tree(float_points, np.arange(len(points)), leaf_size), 0)
        min_dtype = np.min_scalar_type(-np.abs(points).max() - 1)
        return cls(points[order].astype(min_dtype), order, *map(np.array, zip(*nodes)))

    @classmethod
    def from_bytes(cls, data: bytes) -> "AnchorTree":
        stream = io.BytesIO(data)
        return cls(*(np.load(stream) for _ in cls.__dataclass_fields__))

    def to_bytes(self) -> bytes:
        stream = io.BytesIO()
        for array in vars(self).values():
            np.save(stream, array)
        return stream.getvalue()

    def totals(self, codebook: Codebook) -> tuple[np.ndarray, np.ndarray]:
        """Return the sum and count of the points assigned to each centroid."""
        sums = np.zeros_like(codebook.entries)
        counts = np.zeros(len(codebook.entries), np.int64)
        point_labels = np.full(len(self.points), -1)
        for node, span, labels in self.owners(codebook):
            if len(labels) == 1:
                sums[labels[0]] += self.sums[node]
                counts[labels[0]] += self.counts[node]
            else:
                point_labels[span] = labels
        np.add.at(
            sums,
            point_labels[point_labels >= 0],
            self.points[point_labels >= 0].astype(np.int64),
        )
        return sums, counts + np.bincount(
            point_labels[point_labels >= 0], minlength=len(counts)
        )

    def assign(self, codebook: Codebook) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroid and squared distance to it, in input order."""
        nearest = np.empty(len(self.points), np.int64)
        for _, span, labels in self.owners(codebook):
            nearest[span] = labels
        inverse = np.argsort(self.order)
        return (
            nearest[inverse],
            _squared_norms(self.points - codebook.entries[nearest])[inverse],
        )

    def owners(self, codebook: Codebook) -> Iterator[tuple[int, slice, np.ndarray]]:
        """Yield ``(node, span, labels)`` for nodes that together cover all points.

        ``labels`` holds either one centroid index for the whole node or one per point.
        """
        max_abs = max(
            int(np.abs(array).max()) for array in (self.points, codebook.entries)
        )
        max_sq_dist = 4 * self.points.shape[1] * max_abs**2
        # Float multiplication is faster, and is exact as long as all results stay below 2 ** 53.
        points = self.points.astype(float if max_sq_dist < 2**53 else np.int64)
        centres = self.sums / self.counts[:, None]
        children = self.children.tolist()
        spans = list(
            map(slice, self.starts.tolist(), (self.starts + self.counts).tolist())
        )
        stack = [(len(spans) - 1, codebook.distinct)]
        while stack:
            node, candidates = stack.pop()
            remaining = codebook.rivals(
                candidates, centres[node], self.radii[node], _TOLERANCE * max_sq_dist
            )
            if len(remaining) == 1:
                yield node, spans[node], remaining
            elif children[node][0] < 0:
                yield node, spans[node], codebook.nearest(
                    remaining, points[spans[node]]
                )
            else:
                stack += ((child, remaining) for child in children[node])


def _build_ball_tree(points: np.ndarray, indices: np.ndarray, leaf_size: int) -> Ball:
    """Build the subtree for ``indices``. Identical points share a leaf, regardless of its size."""
    if len(indices) <= leaf_size:
        return indices
    subset = points[indices]
    pivots, labels, sq_dists = _select_anchors(
        subset, max(min(isqrt(len(subset)), 2 * len(subset) // leaf_size), 2)
    )
    if len(pivots) == 1:
        return indices
    radii = np.zeros(len(pivots))
    np.maximum.at(radii, labels, np.sqrt(sq_dists))
    subtrees = [
        _build_ball_tree(points, indices[labels == i], leaf_size)
        for i in range(len(pivots))
    ]
    return _agglomerate(subtrees, subset[pivots], radii)


def _select_anchors(
    points: np.ndarray, n_anchors: int
) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Return the pivots, each point's anchor, and its squared distance to that anchor's pivot.

    Uses farthest-first traversal. Points whose distance to their current pivot is at most half the
    distance between that pivot and the new one cannot be reassigned, so they are skipped.
    """
    pivots = [_squared_norms(points - points[0]).argmax()]
    labels = np.zeros(len(points), np.int64)
    sq_dists = _squared_norms(points - points[pivots[0]])
    while len(pivots) < n_anchors and sq_dists[pivot := sq_dists.argmax()] > 0:
        candidates = np.flatnonzero(
            4 * sq_dists > _squared_norms(points[pivots] - points[pivot])[labels]
        )
        new_sq_dists = _squared_norms(points[candidates] - points[pivot])
        is_nearer = new_sq_dists < sq_dists[candidates]
        reassigned = candidates[is_nearer]
        labels[reassigned], sq_dists[reassigned] = len(pivots), new_sq_dists[is_nearer]
        pivots.append(pivot)
    return pivots, labels, sq_dists


def _agglomerate(nodes: list[Ball], centres: np.ndarray, radii: np.ndarray) -> Ball:
    """Repeatedly merge the two nodes with the smallest enclosing ball, and return the root."""
    is_merged = np.zeros(len(nodes), bool)

    def compute_merged_radii(node: int) -> np.ndarray:
        spanning = (
            np.sqrt(_squared_norms(centres - centres[node])) + radii + radii[node]
        ) / 2
        enclosing = np.maximum(spanning, np.maximum(radii, radii[node]))
        enclosing[is_merged] = enclosing[node] = np.inf
        return enclosing

    merged_radii = np.array([compute_merged_radii(node) for node in range(len(nodes))])
    for _ in nodes[1:]:
        target, source = divmod(int(merged_radii.argmin()), len(nodes))
        radius = merged_radii[target, source]
        direction = centres[source] - centres[target]
        if distance := np.sqrt(direction @ direction):
            centres[target] += direction * min((radius - radii[target]) / distance, 1)
        nodes[target], radii[target], is_merged[source] = (
            (nodes[target], nodes[source]),
            radius,
            True,
        )
        merged_radii[source] = merged_radii[:, source] = np.inf
        merged_radii[target] = merged_radii[:, target] = compute_merged_radii(target)
    return nodes[target]
