"""The in-memory part of the vector index, held by every task: balanced centroids and a graph for searching them."""

from typing import NamedTuple

import numpy as np

from claimlake.llm.arrays import lengths_to_offsets, concat_ranges

_GRAPH_DEGREE = 16
_BEAM_WIDTH = 32
_ENTRY_POINTS = 32
_ITERATIONS = 6
_DISTANCE_BATCH_SIZE = 1 << 21


def euclidean_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances along the last axis directly from the coordinate differences."""
    return np.sqrt(np.square(points - targets).sum(axis=-1))


def find_nearest_points(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the ``k`` nearest points to each query, including ties, as (query index, point index, distance).

    A matrix product selects candidates, with a tolerance for rounding error. Their distances are then computed exactly.
    """
    mean, k = points.mean(axis=0), min(k, len(points))
    centred = points - mean
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    sq_norms = np.square(centred).sum(axis=1)
    batch_size = max(_DISTANCE_BATCH_SIZE // max(points.shape), 1)
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size] - mean
        scores = sq_norms - 2 * batch @ centred.T
        tolerance = 1e-12 * (sq_norms.max() + np.square(batch).sum(axis=1))
        query, point = np.nonzero(
            scores
            <= (np.partition(scores, k - 1, axis=1)[:, k - 1] + tolerance)[:, None]
        )
        results.append(
            (
                start + query,
                point,
                euclidean_distances(queries[start + query], points[point]),
            )
        )
    return tuple(np.concatenate(column) for column in zip(*results))


def top_k_per_group(
    group_ids: np.ndarray, k: int, *sort_keys: np.ndarray
) -> np.ndarray:
    """Return the indices of the first ``k`` rows in each group, ordered by group and then by ``sort_keys``."""
    order = np.lexsort([*reversed(sort_keys), group_ids])
    return order[
        np.arange(len(order)) - np.searchsorted(group_ids[order], group_ids[order]) < k
    ]


def fit_balanced_centroids(points: np.ndarray, k: int) -> np.ndarray:
    """Return the centroids of ``k`` equal-sized clusters, using bisecting k-means with proportional splits."""
    if k == 1:
        return points.mean(axis=0, keepdims=True)
    left_size = len(points) * (k // 2) // k
    direction = points[euclidean_distances(points, points[0]).argmax()] - points[0]
    for _ in range(_ITERATIONS):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [left_size]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return np.vstack(
        [
            fit_balanced_centroids(left, k // 2),
            fit_balanced_centroids(right, k - k // 2),
        ]
    )


class CentroidGraph(NamedTuple):
    """Centroid graph in CSR format: the neighbours of centroid i are ``links[offsets[i] : offsets[i + 1]]``."""

    centroids: np.ndarray
    links: np.ndarray
    offsets: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> "CentroidGraph":
        """Build an undirected k-NN graph, with extra edges between consecutive centroids to keep it connected."""
        count = len(centroids)
        src, dst, distances = find_nearest_points(
            centroids, centroids, _GRAPH_DEGREE + 1
        )
        nearest = top_k_per_group(src, _GRAPH_DEGREE + 1, distances, dst)
        edges = np.hstack(
            [[src[nearest], dst[nearest]], [np.arange(count - 1), np.arange(1, count)]]
        )
        src, dst = np.unique(np.hstack([edges, edges[::-1]]), axis=1)
        return cls(
            centroids, dst, lengths_to_offsets(np.bincount(src, minlength=count))
        )

    def within_ratio(
        self, query: np.ndarray, ratio: float, floor: float, sizes: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the indices of the centroids within ``ratio * max(nearest distance, floor)`` of the query.

        The radius grows until their ``sizes`` sum to at least ``k``. The beam search expands every centroid that is
        within the radius or in the beam, so the number of visited nodes has no fixed limit.
        """
        nodes = np.unique(
            np.linspace(0, len(self.centroids) - 1, _ENTRY_POINTS).astype(np.int64)
        )
        dists = euclidean_distances(self.centroids[nodes], query)
        expanded = np.zeros(len(nodes), bool)
        visited = np.zeros(len(self.centroids), bool)
        while True:
            visited[nodes], order = True, np.argsort(dists)
            sorted_dists = np.append(dists[order], np.inf)
            min_radius = sorted_dists[
                np.searchsorted(np.cumsum(sizes[nodes[order]]), k)
            ]
            radius = max(ratio * max(sorted_dists[0], floor), min_radius)
            frontier = ~expanded & (
                dists <= max(radius, sorted_dists[min(_BEAM_WIDTH, len(nodes)) - 1])
            )
            if not frontier.any():
                return nodes[dists <= radius]
            starts = self.offsets[nodes[frontier]]
            neighbours = self.links[
                concat_ranges(starts, self.offsets[nodes[frontier] + 1] - starts)
            ]
            new = np.unique(neighbours[~visited[neighbours]])
            nodes = np.append(nodes, new)
            dists = np.append(dists, euclidean_distances(self.centroids[new], query))
            expanded = np.append(expanded | frontier, np.zeros(len(new), bool))
