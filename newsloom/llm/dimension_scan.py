"""Adaptive dimension scanning of an inverted list, and the quantizer that assigns vectors to lists.

After a random rotation, the first d of D coordinates account for about d/D of a squared distance.
A candidate is pruned once its partial distance significantly exceeds that fraction of the query's
squared radius. See Gao and Long, "High-dimensional approximate nearest neighbor search: with
reliable and efficient distance comparison operations", 2023.
"""

from dataclasses import dataclass

import numpy as np

_KMEANS_PASSES = 8
_CALIBRATION_QUERIES = 300
_DISTANCES_PER_BATCH = 1 << 20

# Tolerance for rounding error in rotated coordinates, relative to the vectors' squared norms.
_EPSILON = 1e-12


@dataclass(frozen=True)
class Quantizer:
    """A coarse quantizer: the rotation, each list's centroid and the number of probes per query."""

    rotation: np.ndarray
    centroids: np.ndarray
    probes: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, k: int, recall: float, seed: int
    ) -> "Quantizer":
        """Run k-means on a sample and calibrate the probe count for ``recall`` by brute force."""
        rng = np.random.default_rng(seed)
        rotation = np.linalg.qr(rng.normal(size=(sample.shape[1],) * 2)).Q
        distinct = np.unique(sample, axis=0)
        centroids = rng.permutation(distinct)[:lists]
        for _ in range(_KMEANS_PASSES):
            assignments = find_nearest_centroids(distinct, centroids)
            sums = np.zeros_like(centroids)
            np.add.at(sums, assignments, distinct)
            counts = np.bincount(assignments, minlength=len(centroids))
            centroids = sums[counts > 0] / counts[counts > 0, None]
        return cls(
            rotation,
            centroids,
            _calibrate_num_probes(distinct, centroids, k, recall, rng),
        )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between the rows of ``left`` and ``right``."""
    return _squared_norms(left)[:, None] + _squared_norms(right) - 2 * left @ right.T


def find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centroid."""
    batches = np.array_split(
        vectors, len(vectors) * len(centroids) // _DISTANCES_PER_BATCH + 1
    )
    return np.concatenate(
        [squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)


def _calibrate_num_probes(
    sample: np.ndarray,
    centroids: np.ndarray,
    k: int,
    recall: float,
    rng: np.random.Generator,
) -> int:
    """Estimate the number of probes needed to reach ``recall``.

    The estimate is conservative, since neighbours are closer in the full table than in a sample.
    """
    assignments = find_nearest_centroids(sample, centroids)
    probe_ranks = [0]
    for query in rng.permutation(sample)[:_CALIBRATION_QUERIES, None]:
        neighbours = squared_distances(query, sample)[0].argsort()[1 : k + 1]
        list_ranks = squared_distances(query, centroids)[0].argsort().argsort()
        probe_ranks.extend(list_ranks[assignments[neighbours]])
    return int(np.quantile(probe_ranks, recall, method="higher")) + 1


@dataclass(frozen=True)
class DimensionScan:
    """Scans ``block_width`` coordinates at a time; a larger ``significance`` delays pruning."""

    block_width: int = 16
    significance: float = 2.1

    def column_blocks(self, vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
        """Rotate and zero-pad vectors, then reshape them to (block, vector, coordinate)."""
        rotated = np.pad(
            vectors @ rotation, ((0, 0), (0, -len(rotation) % self.block_width))
        )
        return rotated.reshape(len(vectors), -1, self.block_width).swapaxes(0, 1).copy()

    def within_radius(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        radii: np.ndarray,
        num_dims: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and candidate indices of the pairs that are not pruned.

        ``queries`` and ``candidates`` must be in the ``column_blocks`` layout.
        """
        dims_seen = np.minimum(
            np.arange(1, len(queries) + 1) * self.block_width, num_dims
        )
        ratios = np.minimum(
            dims_seen / num_dims * (1 + self.significance / np.sqrt(dims_seen)) ** 2, 1
        )
        limits = radii**2 + _EPSILON * ((queries**2).sum(axis=(0, 2)) + radii**2)
        partial_dists = squared_distances(queries[0], candidates[0])
        query_idx, cand_idx = np.nonzero(~(partial_dists > ratios[0] * limits[:, None]))
        partial_dists = partial_dists[query_idx, cand_idx]
        for query_block, cand_block, ratio in zip(
            queries[1:], candidates[1:], ratios[1:]
        ):
            partial_dists += _squared_norms(
                query_block.take(query_idx, axis=0) - cand_block.take(cand_idx, axis=0)
            )
            keep = np.flatnonzero(~(partial_dists > (ratio * limits)[query_idx]))
            query_idx = query_idx[keep]
            cand_idx = cand_idx[keep]
            partial_dists = partial_dists[keep]
        return query_idx, cand_idx
