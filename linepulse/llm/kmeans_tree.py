"""Hierarchical k-means tree over unit vectors, with best-bin-first leaf traversal.

See Muja and Lowe, "Scalable nearest neighbor algorithms for high dimensional data", 2014.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import Self

import numpy as np

_LLOYD_ITERATIONS = 10


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree indexed by node id. The root is 0, parents precede children, and leaves have empty `children`."""

    centres: np.ndarray
    children: list[range]

    @classmethod
    def fit(cls, sample: np.ndarray, branching: int, leaf_size: int) -> Self:
        """Fit a tree by recursively splitting `sample` into at most `branching` clusters.

        Splitting stops when a node has at most `leaf_size` vectors or they are all identical.
        """
        rng = np.random.default_rng(0)
        centres = [np.zeros(sample.shape[1])]
        children = []
        queue = [sample]
        while queue:
            members = queue.pop(0)
            num_clusters = min(branching, ceil(len(members) / leaf_size))
            clusters = (
                _spherical_kmeans(members, num_clusters, rng)
                if num_clusters > 1
                else []
            )
            clusters = clusters if len(clusters) > 1 else []
            children.append(range(len(centres), len(centres) + len(clusters)))
            centres += [centre for centre, _ in clusters]
            queue += [cluster for _, cluster in clusters]
        return cls(np.array(centres), children)

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Assign each vector to a leaf by greedily descending to the nearest child."""
        leaves = np.zeros(len(vectors), np.int32)
        stack = [(0, np.arange(len(vectors)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if child_ids := self.children[node]:
                nearest = (
                    vectors[rows] @ self.centres[child_ids.start : child_ids.stop].T
                ).argmax(axis=1)
                stack += [
                    (child_ids[child], rows[nearest == child])
                    for child in np.unique(nearest)
                ]
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order.

        Each descent follows the nearest child and queues its siblings. The next starts at the nearest queued node.
        """
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            while child_ids := self.children[node]:
                distances = 1 - self.centres[child_ids.start : child_ids.stop] @ query
                (_, node), *siblings = sorted(zip(distances.tolist(), child_ids))
                for sibling in siblings:
                    heapq.heappush(queue, sibling)
            yield node


def _spherical_kmeans(
    vectors: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Run spherical k-means and return the centre and members of each non-empty cluster."""
    centres = vectors[rng.choice(len(vectors), num_clusters, replace=False)]
    for _ in range(_LLOYD_ITERATIONS):
        sums = np.eye(num_clusters)[(vectors @ centres.T).argmax(axis=1)].T @ vectors
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.divide(sums, norms, out=centres, where=norms > 0)
    labels = (vectors @ centres.T).argmax(axis=1)
    return [
        (centres[cluster], vectors[labels == cluster]) for cluster in np.unique(labels)
    ]
