"""Binary quantization with one bit per dimension, based on Gao and Long, "RaBitQ" (2024).

Each unit vector is assigned to its nearest centroid, and its projection onto that centroid is
stored unquantized. The residual is randomly rotated, and its sign bits form the code. The cosine
between code and residual is stored as a correction factor: dividing an inner product with the code
by this factor gives an unbiased estimate of the inner product with the normalized residual. The
factor also determines the error bound. Queries are quantized to four bits, also without bias.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np

ROUNDING_MARGIN = 1e-6

_LLOYD_ITERATIONS = 8
_ROWS_PER_BATCH = 1024
_MAX_LEVEL = 15
_BYTE_TO_LEVELS = np.array(
    [divmod(byte, _MAX_LEVEL + 1) for byte in range(256)], np.float32
)


class Codes(NamedTuple):
    """Encoded vectors: packed sign bits and three scalars per vector."""

    code: np.ndarray
    correction: np.ndarray
    offset_norm: np.ndarray
    centroid_product: np.ndarray


class QuantizedQueries(NamedTuple):
    """Queries encoded for the shuffle: 4-bit levels packed two per byte, and their step sizes."""

    code: np.ndarray
    step: np.ndarray


@dataclass(frozen=True)
class Quantizer:
    """The centroids and rotation seed for vectors of a given dimension."""

    centroids: np.ndarray
    seed: int = 0

    @classmethod
    def fit(cls, sample: np.ndarray, n_cells: int, seed: int = 0) -> "Quantizer":
        """Fit spherical k-means on unit vectors, using the first ``n_cells`` as initial centroids."""
        quantizer = cls(sample[:n_cells], seed)
        for _ in range(_LLOYD_ITERATIONS):
            sums = np.zeros_like(quantizer.centroids)
            np.add.at(sums, quantizer.nearest_cells(sample, 1)[:, 0], sample)
            is_used = sums.any(axis=1, keepdims=True)
            quantizer = cls(
                l2_normalize(np.where(is_used, sums, quantizer.centroids)), seed
            )
        return quantizer

    def nearest_cells(self, unit_vectors: np.ndarray, k: int) -> np.ndarray:
        """Return up to ``k`` nearest cells per vector, the closest first and the rest unordered."""
        k, nearest = min(k, len(self.centroids)), []
        for similarities in self._centroid_products(unit_vectors):
            nearest.append(
                (-similarities).argpartition([0, k - 1], axis=1)[:, :k].copy()
            )
        return np.concatenate(nearest)

    def radii(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each cell's maximum centroid-to-member angle. Boundary vectors count in both cells."""
        min_similarity = np.ones(len(self.centroids))
        for similarities in self._centroid_products(unit_vectors):
            is_member = (
                similarities
                >= similarities.max(axis=1, keepdims=True) - ROUNDING_MARGIN
            )
            min_similarity = np.minimum(
                min_similarity, similarities.min(axis=0, where=is_member, initial=1)
            )
        return np.arccos(np.maximum(min_similarity, -1))

    def cells_to_ask(
        self,
        unit_vectors: np.ndarray,
        radii: np.ndarray,
        threshold: float,
        min_probes: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's assigned cell and a boolean mask of the cells it probes.

        For any pair with cosine similarity of at least ``threshold``, one vector always probes the
        other's cell: the hyperplane bisecting their centroids separates them, so one of them lies
        within half the maximum match distance of it. A vector probes across every hyperplane that
        close, unless the cell's radius rules out all of its members. The ``min_probes`` nearest
        cells are always probed.
        """
        k = min(min_probes, len(self.centroids))
        assigned_cells = []
        probe_masks = []
        min_similarity = np.cos(np.minimum(radii + math.acos(threshold), math.pi))
        for similarities in self._centroid_products(unit_vectors):
            nearest = (-similarities).argpartition([0, k - 1], axis=1)[:, :k]
            centroid_distances = np.maximum(
                1 - self.centroids[nearest[:, 0]] @ self.centroids.T, 0
            )
            similarity_gap = similarities.max(axis=1, keepdims=True) - similarities
            is_probed = (
                similarity_gap
                <= np.sqrt((1 - threshold) * centroid_distances) + ROUNDING_MARGIN
            )
            is_probed &= similarities >= min_similarity - ROUNDING_MARGIN
            np.put_along_axis(is_probed, nearest, True, axis=1)
            assigned_cells.append(nearest[:, 0].copy())
            probe_masks.append(is_probed)
        return np.concatenate(assigned_cells), np.concatenate(probe_masks)

    def encode(self, unit_vectors: np.ndarray, cells: np.ndarray) -> Codes:
        """Encode unit vectors relative to the centroids of the given cells."""
        centroids = self.centroids[cells]
        projections = np.einsum("ij,ij->i", unit_vectors, centroids)
        rotated = self._rotate(unit_vectors - projections[:, None] * centroids)
        norms = np.linalg.norm(rotated, axis=1)
        code_products = np.abs(rotated).sum(axis=1) / math.sqrt(unit_vectors.shape[1])
        correction = np.divide(
            code_products, norms, out=np.ones_like(norms), where=norms > 0
        )
        return Codes(
            np.packbits(rotated > 0, axis=1),
            np.minimum(correction, 1),
            norms,
            projections,
        )

    def round_queries(self, unit_vectors: np.ndarray) -> QuantizedQueries:
        """Quantize unit vectors as cell-independent queries. Dithering removes rounding bias."""
        rotated = self._rotate(unit_vectors)
        step = (2 * np.abs(rotated).max(axis=1) / _MAX_LEVEL).astype(np.float32)
        levels = np.rint(rotated / step[:, None] + self._zero_levels()).clip(
            0, _MAX_LEVEL
        )
        levels = np.pad(
            levels.astype(np.uint8), [(0, 0), (0, unit_vectors.shape[1] % 2)]
        )
        return QuantizedQueries(levels[:, ::2] << 4 | levels[:, 1::2], step)

    def estimate(
        self, queries: QuantizedQueries, cell: int, codes: Codes, confidence: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Estimate cosine similarities between queries and one cell's codes, with error bounds.

        The bound is at least ``confidence`` standard deviations of the error for an unrelated pair.
        The error scales with the sine of the angle between the two residuals, so similar pairs are
        even more likely to fall within the bound.
        """
        [centroid], length = (
            self._rotate(self.centroids[[cell]]),
            self.centroids.shape[1],
        )
        rotated = _decode_queries(queries, self._zero_levels())
        projections = rotated @ centroid
        residuals = rotated - np.outer(projections, centroid)
        stored_residuals, code_variance = _decode_residuals(codes, length)
        cosines = residuals @ stored_residuals.T + np.outer(
            projections, codes.centroid_product
        )
        variance = (
            np.outer((residuals**2).sum(axis=1), code_variance)
            + queries.step[:, None] ** 2 / 4
        )
        return cosines, confidence * np.sqrt(variance)

    def shortlist(
        self,
        queries: QuantizedQueries,
        cell: int,
        codes: Codes,
        confidence: float,
        threshold: float,
    ) -> np.ndarray:
        """Return a mask of queries whose upper confidence bound reaches ``threshold`` for any code.

        Each code uses its largest error bound across a batch of queries. This admits a few false
        positives, but costs only one single-precision dot product and one comparison per pair.
        """
        [centroid], length = (
            self._rotate(self.centroids[[cell]]),
            self.centroids.shape[1],
        )
        residuals, code_variance = _decode_residuals(codes, length)
        centroid_coeffs = codes.centroid_product - residuals @ centroid
        reconstructed = (residuals + np.outer(centroid_coeffs, centroid)).astype(
            np.float32
        )
        zero_points = self._zero_levels().astype(np.float32)
        masks = []
        for start in range(0, len(queries.step), _ROWS_PER_BATCH):
            batch = QuantizedQueries(
                *(field[start : start + _ROWS_PER_BATCH] for field in queries)
            )
            rotated = _decode_queries(batch, zero_points)
            variance = (
                np.vecdot(rotated, rotated).max() * code_variance
                + batch.step.max() ** 2 / 4
            )
            # Allow for floating-point rounding error in each term of the dot product.
            cutoffs = (
                threshold - confidence * np.sqrt(variance) - length * ROUNDING_MARGIN
            )
            masks.append(
                (rotated @ reconstructed.T >= cutoffs.astype(np.float32)).any(axis=1)
            )
        return np.concatenate(masks)

    def _centroid_products(self, unit_vectors: np.ndarray) -> Iterator[np.ndarray]:
        for start in range(0, len(unit_vectors), _ROWS_PER_BATCH):
            yield unit_vectors[start : start + _ROWS_PER_BATCH] @ self.centroids.T

    def _zero_levels(self) -> np.ndarray:
        """Return each dimension's zero point, dithered by up to half a level around the midpoint."""
        dither = np.random.default_rng([self.seed, 1]).uniform(
            -0.5, 0.5, self.centroids.shape[1]
        )
        return _MAX_LEVEL / 2 + dither

    def _rotate(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ _random_rotation(vectors.shape[1], self.seed)


def rescale(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale by powers of two to avoid overflow and underflow when squaring."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale non-zero vectors to unit L2 norm."""
    vectors = rescale(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def exact_cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise cosine similarities in double precision."""
    left, right = rescale(left), rescale(right)
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _decode_queries(queries: QuantizedQueries, zero_points: np.ndarray) -> np.ndarray:
    """Dequantize queries into rotated vectors with the precision of ``zero_points``."""
    levels = _BYTE_TO_LEVELS.take(queries.code, axis=0).reshape(len(queries.code), -1)
    return (levels[:, : len(zero_points)] - zero_points) * queries.step[:, None]


def _decode_residuals(codes: Codes, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Reconstruct the rotated residuals and return them with their per-direction error variance."""
    signs = (2.0 * np.unpackbits(codes.code, axis=1, count=length) - 1) / math.sqrt(
        length
    )
    scale = codes.offset_norm / codes.correction
    return signs * scale[:, None], scale**2 * (1 - codes.correction**2) / max(
        1, length - 1
    )


@lru_cache(maxsize=4)
def _random_rotation(length: int, seed: int) -> np.ndarray:
    """Generate a uniformly random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).normal(size=(length, length)))
    return q * np.sign(np.diag(r))
