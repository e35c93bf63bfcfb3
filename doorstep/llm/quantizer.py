"""Inverted lists with product-quantised residuals (Jégou, Douze and Schmid, 2011)."""

import math
from dataclasses import dataclass, replace

import numpy as np

_CODEWORDS = 256
_SUBSPACE_WIDTH = 4
_CODEBOOK_SAMPLE_SIZE = 8192
_TRIAL_PAIRS = 8192
_LLOYD_STEPS = 6
_SCORES_PER_BATCH = 2**20
# Sized so that a batch's lookup tables fit in the CPU cache.
_QUERIES_PER_BATCH = 256


@dataclass(frozen=True)
class Quantizer:
    """IVF-PQ quantiser for unit vectors.

    Each inverted list has a unit direction for assigning vectors and a centroid for residuals.
    """

    directions: np.ndarray
    centroids: np.ndarray
    codebooks: np.ndarray
    n_probes: int = 1

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_lists: int, threshold: float, recall: float
    ) -> "Quantizer":
        """Fit on unit vectors and tune ``n_probes`` to reach ``recall`` for pairs at ``threshold``.

        Up to a quarter of the sample is held out for tuning: training vectors influence their own
        centroids, so they would overestimate recall on the rest of the table.
        """
        rng = np.random.default_rng(0)
        padded_dim = _SUBSPACE_WIDTH * math.ceil(sample.shape[1] / _SUBSPACE_WIDTH)
        points = _pad_or_truncate(rng.permutation(sample), padded_dim)
        n_held_out = min(len(points) // 4, _TRIAL_PAIRS)
        held_out = points[: max(n_held_out, 1)]
        points = points[n_held_out:]
        centroids = _deduplicate_centroids(_k_means(points, n_lists), threshold)
        directions = l2_normalise(centroids)

        codebook_sample = points[:_CODEBOOK_SAMPLE_SIZE]
        residuals = (
            codebook_sample
            - centroids[_nearest_centroids(codebook_sample, directions)[:, 0]]
        )
        codebooks = np.stack(
            [
                _k_means(subvectors, _CODEWORDS)
                for subvectors in _split_subspaces(residuals)
            ]
        )
        fitted = cls(directions, centroids, codebooks)
        return replace(
            fitted, n_probes=fitted._probes_needed(held_out, threshold, recall, rng)
        )

    def encode(
        self, unit_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's probe lists (its own list first), PQ codes and quantisation error."""
        points = _pad_or_truncate(unit_vectors, self.centroids.shape[1])
        probes = _nearest_centroids(points, self.directions, self.n_probes)
        residuals = points - self.centroids[probes[:, 0]]
        codes = []
        squared_error = 0
        for subvectors, codebook in zip(_split_subspaces(residuals), self.codebooks):
            codes.append(_nearest_centroids(subvectors, codebook)[:, 0])
            squared_error += np.square(subvectors - codebook[codes[-1]]).sum(1)
        return (
            probes.astype(np.int32),
            np.stack(codes, 1).astype(np.uint8),
            np.sqrt(squared_error),
        )

    def squared_distances(
        self, list_id: int, codes: np.ndarray, queries: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from a list's PQ codes to raw queries using lookup tables."""
        residuals = (
            _pad_or_truncate(queries, self.centroids.shape[1]) - self.centroids[list_id]
        )
        codes = codes.T.astype(np.intp)
        scaled_codebooks = -2 * self.codebooks
        distances = []
        squared_norms = np.take_along_axis(
            np.square(self.codebooks).sum(2), codes, 1
        ).sum(0)
        for batch in np.split(
            residuals, range(_QUERIES_PER_BATCH, len(queries), _QUERIES_PER_BATCH)
        ):
            batch_distances = np.add.outer(squared_norms, np.square(batch).sum(1))
            for subvectors, codebook, subspace_codes in zip(
                _split_subspaces(batch), scaled_codebooks, codes
            ):
                batch_distances += (codebook @ subvectors.T).take(
                    subspace_codes, axis=0
                )
            distances.append(batch_distances)
        return np.hstack(distances)

    def _probes_needed(
        self,
        points: np.ndarray,
        threshold: float,
        recall: float,
        rng: np.random.Generator,
    ) -> int:
        """Estimate the number of probes needed to reach ``recall`` on synthetic pairs.

        Each sampled vector is paired with a copy rotated to a cosine similarity of ``threshold``.
        A pair counts as found if either vector probes the other's list.
        """
        anchors, targets = points[rng.integers(len(points), size=(2, _TRIAL_PAIRS))]
        orthogonal = l2_normalise(
            targets - anchors * (anchors * targets).sum(1, keepdims=True)
        )
        rotated = threshold * anchors + math.sqrt(1 - threshold**2) * orthogonal
        probe_ranks = np.minimum(
            self._places(anchors, rotated), self._places(rotated, anchors)
        )
        return max(int(np.quantile(probe_ranks, recall, method="higher")), 1)

    def _places(self, queries: np.ndarray, neighbours: np.ndarray) -> list[int]:
        """Return the number of lists each query must probe to reach its neighbour's list."""
        target_scores = (
            queries
            * self.directions[_nearest_centroids(neighbours, self.directions)[:, 0]]
        ).sum(1)
        return [
            (self.directions @ query >= score - 1e-6).sum()
            for query, score in zip(queries, target_scores)
        ]


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def _pad_or_truncate(vectors: np.ndarray, dim: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``dim`` dimensions. Neither operation increases distances."""
    resized = np.zeros((len(vectors), dim), np.float32)
    resized[:, : vectors.shape[1]] = vectors[:, :dim]
    return resized


def _split_subspaces(vectors: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(
        vectors.reshape(len(vectors), -1, _SUBSPACE_WIDTH).swapaxes(0, 1)
    )


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int = 1
) -> np.ndarray:
    """Return the indices of each point's ``k`` nearest centroids, with the closest one first."""
    indices = []
    batch_size = max(_SCORES_PER_BATCH // len(centroids), 1)
    for start in range(0, len(points), batch_size):
        scores = points[start : start + batch_size] @ (-2 * centroids.T)
        scores += np.square(centroids).sum(1)
        if k == 1:
            indices.append(scores.argmin(1, keepdims=True))
        else:
            indices.append(scores.argpartition((0, k - 1), axis=1)[:, :k].copy())
    return np.concatenate(indices)


def _k_means(shuffled_points: np.ndarray, n_clusters: int) -> np.ndarray:
    centroids = shuffled_points[:n_clusters].copy()
    for _ in range(_LLOYD_STEPS):
        labels = _nearest_centroids(shuffled_points, centroids)[:, 0]
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.stack(
            [
                np.bincount(labels, column, len(centroids))
                for column in shuffled_points.T
            ],
            1,
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _deduplicate_centroids(centroids: np.ndarray, threshold: float) -> np.ndarray:
    """Drop near-duplicate centroids so a dense cluster does not span more lists than are probed."""
    directions = l2_normalise(centroids)
    keep_mask = np.ones(len(centroids), bool)
    for index, direction in enumerate(directions):
        if keep_mask[index]:
            keep_mask[index + 1 :] &= directions[index + 1 :] @ direction < threshold
    return centroids[keep_mask]
