"""Set similarity search using an R-tree over token count vectors.

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. The sum
of the element-wise minima of two vectors is an upper bound on the sets' overlap. Using the upper
corner of a node's bounding box gives a bound for every set in its subtree. See Zhang et al., "An
Efficient Framework for Exact Set Similarity Search using Tree Structure Indexes" (2017).
"""

from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction

import numpy as np

FAN_OUT = 16
# About one bucket per token keeps the overlap bound tight.
MIN_GROUPS, MAX_GROUPS = 16, 2048


def count_vectors(token_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return one count vector per set of hashed tokens, all using the same buckets."""
    n_buckets = min(
        max(sum(map(len, token_sets)) // len(token_sets), MIN_GROUPS), MAX_GROUPS
    )
    return np.array(
        [np.bincount(tokens % n_buckets, minlength=n_buckets) for tokens in token_sets],
        np.int32,
    )


def is_similar(
    overlap: np.ndarray | int, total_size: np.ndarray | int, threshold: Fraction
) -> np.ndarray | bool:
    """Check if Jaccard similarity meets ``threshold``, given two sets' overlap and summed sizes."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Count the tokens common to two sorted sets."""
    return int(
        np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)
    )


class CountTree:
    """A packed R-tree over the rows of ``vectors`` selected by ``indices``.

    The children of node ``n`` start at index ``n * FAN_OUT`` on the level below. Each node stores
    only what the bound needs: its bounding box's upper corner and its minimum set size.
    """

    def __init__(self, vectors: np.ndarray, indices: np.ndarray):
        self._members = _packing_order(vectors, indices)
        corners = vectors[self._members]
        self._levels = [(corners, corners.sum(axis=1))]
        while len(self._levels[0][0]) > FAN_OUT:
            corners, sizes = self._levels[0]
            child_offsets = np.arange(0, len(sizes), FAN_OUT)
            boxes = np.maximum.reduceat(corners, child_offsets), np.minimum.reduceat(
                sizes, child_offsets
            )
            self._levels.insert(0, boxes)

    def search(
        self, query_vector: np.ndarray, threshold: Fraction, mask: np.ndarray
    ) -> np.ndarray:
        """Return the members in ``mask`` that the bound does not prune, best candidates first."""
        leaves = np.flatnonzero(mask[self._members])
        query_size = query_vector.sum()
        for height, (corners, sizes) in zip(
            range(len(self._levels))[::-1], self._levels
        ):
            ancestors = leaves // FAN_OUT**height
            nodes = np.flatnonzero(np.bincount(ancestors))
            bounds = np.zeros(len(sizes), np.int64)
            bounds[nodes] = np.minimum(corners[nodes], query_vector).sum(axis=1)
            may_match = is_similar(
                bounds, query_size + np.maximum(sizes, bounds), threshold
            )
            leaves = leaves[may_match[ancestors]]
        return self._members[
            leaves[np.argsort(sizes[leaves] - 2 * bounds[leaves], kind="stable")]
        ]


def _packing_order(vectors: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order indices by recursively splitting on the highest-variance axis at node boundaries."""
    if len(indices) <= FAN_OUT:
        return indices
    subset = vectors[indices]
    indices = indices[np.argsort(subset[:, subset.var(axis=0).argmax()], kind="stable")]
    split_index = 2 ** ((len(indices) - 1).bit_length() - 1)
    return np.concatenate(
        [_packing_order(vectors, part) for part in np.split(indices, [split_index])]
    )


def find_similar_pairs(
    token_sets: Sequence[np.ndarray],
    queries: Iterable[int],
    candidates: np.ndarray,
    labels: np.ndarray,
    threshold: Fraction,
    merge: bool,
    group_ids: np.ndarray | None = None,
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(query, candidate, overlap)`` for verified similar sets with different ``labels``.

    If ``merge`` is true, each match merges the pair's labels in place. Already connected pairs are
    then skipped, so a cluster of near-duplicates costs about one comparison per set. Sets with the
    same value in ``group_ids`` are not compared.
    """
    vectors = count_vectors(token_sets)
    tree = CountTree(vectors, candidates)
    unvisited = np.ones(len(token_sets), bool)
    for query in queries:
        unvisited[query] = False
        is_eligible = unvisited & (labels != labels[query])
        if group_ids is not None:
            is_eligible &= group_ids != group_ids[query]
        if not is_eligible[candidates].any():
            continue
        for candidate in tree.search(vectors[query], threshold, is_eligible).tolist():
            if labels[candidate] == labels[query]:
                continue
            overlap = intersection_size(token_sets[query], token_sets[candidate])
            if is_similar(
                overlap, len(token_sets[query]) + len(token_sets[candidate]), threshold
            ):
                yield query, candidate, overlap
                if merge:
                    labels[labels == labels[candidate]] = labels[query]
