"""Multi-probe cross-polytope locality-sensitive hashing (LSH).

Based on Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015). Each hash function rotates
a vector and returns its nearest signed axis. The rotation is three rounds of random sign flips and a fast
Hadamard transform, so it costs O(d log d) instead of O(d^2).
"""

from dataclasses import dataclass, replace

import numpy as np

# Shorter vectors are zero-padded to this size, so each hash has at least 2 * _MIN_DIMENSIONS possible values.
_MIN_DIMENSIONS = 64
_ROTATION_ROUNDS = 3
_PROBE_AXES = 4
_VALUES_PER_CHUNK = 1 << 18


@dataclass(frozen=True)
class CrossPolytopeIndex:
    """LSH index with ``tables`` hash tables, ``hashes`` hashes per bucket key and ``probes`` probes per table.

    The defaults give two million buckets per table and over 99.9% recall at a cosine similarity of 0.93. Each
    extra hash makes buckets 128 times smaller and needs about twice as many tables for the same recall.
    ``grown_for`` repeats that step until buckets average at most ``bucket_load`` unrelated vectors.
    """

    tables: int = 16
    hashes: int = 3
    probes: int = 6
    seed: int = 0
    bucket_load: float = 32

    def grown_for(self, num_vectors: int, dimensions: int) -> "CrossPolytopeIndex":
        """Return an index with the same recall, scaled for ``num_vectors`` vectors of size ``dimensions``."""
        if (
            num_vectors
            <= self.bucket_load * (2 * _padded_length(dimensions)) ** self.hashes
        ):
            return self
        return replace(self, tables=2 * self.tables, hashes=self.hashes + 1).grown_for(
            num_vectors, dimensions
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Hash unit vectors to bucket ids of shape (vector, table, probe).

        Probes are ordered best first, so probe 0 is the vector's home bucket. A bucket id modulo ``tables``
        is its table index.
        """
        dimensions = _padded_length(vectors.shape[1])
        if (
            self.probes > _PROBE_AXES**self.hashes
            or (2 * dimensions) ** self.hashes * self.tables >= 2**63
        ):
            raise ValueError(f"{self} cannot hash vectors of {dimensions} dimensions.")
        shape = (_ROTATION_ROUNDS, dimensions, self.tables, self.hashes, 1)
        signs = np.random.default_rng(self.seed).choice(np.float32([-1, 1]), shape)
        chunk_size = max(1, _VALUES_PER_CHUNK // signs[0].size)
        chunks = (
            vectors[start : start + chunk_size]
            for start in range(0, len(vectors), chunk_size)
        )
        return np.concatenate(
            [self._likeliest_buckets(_rotate(chunk, signs)) for chunk in chunks]
        )

    def _likeliest_buckets(self, rotated: np.ndarray) -> np.ndarray:
        """Return the ``probes`` lowest-cost buckets for each vector and table.

        An axis's cost is the squared gap between its magnitude and the largest magnitude. A bucket's cost is
        the sum over its hashes.
        """
        axes = np.argsort(-np.abs(rotated), axis=-1, kind="stable")[..., :_PROBE_AXES]
        values = np.take_along_axis(rotated, axes, axis=-1)
        vertices = 2 * axes + (values < 0)
        axis_costs = np.square(np.abs(values[..., :1]) - np.abs(values))
        codes = vertices[:, :, 0]
        costs = axis_costs[:, :, 0]
        flat_shape = (len(rotated), self.tables, -1)
        for hash_idx in range(1, self.hashes):
            codes = (
                codes[..., None] * 2 * rotated.shape[-1]
                + vertices[:, :, hash_idx, None]
            ).reshape(flat_shape)
            costs = (costs[..., None] + axis_costs[:, :, hash_idx, None]).reshape(
                flat_shape
            )
        best_probes = np.argsort(costs, axis=-1, kind="stable")[..., : self.probes]
        return (
            np.take_along_axis(codes, best_probes, axis=-1) * self.tables
            + np.arange(self.tables)[:, None]
        )


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize finite, non-zero rows in double precision, rescaling first to avoid overflow and underflow."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True).astype(np.float64)
    return scaled / np.sqrt(np.square(scaled).sum(axis=1, keepdims=True))


def hadamard(values: np.ndarray) -> np.ndarray:
    """Apply the unnormalized fast Walsh-Hadamard transform along axis 0, whose length must be a power of two."""
    half = len(values) // 2
    for _ in range(half.bit_length()):
        result = np.empty_like(values)
        np.add(values[:half], values[half:], out=result[0::2])
        np.subtract(values[:half], values[half:], out=result[1::2])
        values = result
    return values


def _padded_length(dimensions: int) -> int:
    return max(_MIN_DIMENSIONS, 1 << (dimensions - 1).bit_length())


def _rotate(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Apply every pseudo-random rotation to every vector, returning shape (vector, table, hash, dimension)."""
    rotated = np.zeros((signs.shape[1], 1, 1, len(vectors)), np.float32)
    rotated[: vectors.shape[1], 0, 0] = vectors.T
    for round_signs in signs:
        rotated = hadamard(rotated * round_signs)
    return np.ascontiguousarray(rotated.transpose(3, 1, 2, 0))
