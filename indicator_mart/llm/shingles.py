"""Word shingles, bottom-k sketches, and pairwise comparison of a bounded number of texts within a task."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from indicator_mart.llm.batches import (
    encode_words,
    lengths_to_offsets,
    mix64,
    sorted_distinct,
    expand_ranges,
)

_SKETCH_PAD_VALUE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SimilarityOptions:
    """Options for near-duplicate matching.

    Two texts match when their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent``. A sketch holds a set's ``sketch_size`` smallest hashes. Sketches only generate candidates,
    with tolerances that keep the false negative probability below ``miss_chance`` for a pair at the threshold.
    """

    shingle_words: int = 5
    min_percent: int = 80
    sketch_size: int = 128
    miss_chance: float = 1e-6

    def stray_values(self) -> int:
        """Return how many unshared values a matching pair may have in either sketch or in their union's sketch."""
        k = self.sketch_size
        p_mismatch = 1 - self.min_percent / 100
        probabilities = [
            comb(k, count) * p_mismatch**count * (1 - p_mismatch) ** (k - count)
            for count in range(k, 0, -1)
        ]
        return min(
            sum(3 * tail > self.miss_chance for tail in accumulate(probabilities)),
            k - 1,
        )


class PackedSets:
    """Integer sets stored contiguously for vectorized one-to-many intersections."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        distinct, self._elements = np.unique(values, return_inverse=True)
        self._marked = np.zeros(len(distinct), bool)
        self._offsets = lengths_to_offsets(sizes)
        self.sizes = sizes.astype(np.int64)

    @cached_property
    def shareable(self) -> np.ndarray:
        """The number of each set's elements that occur in another set, an upper bound on its intersection sizes."""
        return np.add.reduceat(
            np.bincount(self._elements)[self._elements] > 1,
            self._offsets[:-1],
            dtype=np.int64,
        )

    def overlaps(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the intersection size of set ``index`` with each of ``other_indices``. Sets must be non-empty."""
        elements = self._elements[self._offsets[index] : self._offsets[index + 1]]
        self._marked[elements] = True
        hits = self._marked[
            self._elements[
                expand_ranges(self._offsets[other_indices], self.sizes[other_indices])
            ]
        ]
        self._marked[elements] = False
        return np.add.reduceat(
            hits, lengths_to_offsets(self.sizes[other_indices])[:-1], dtype=np.int64
        )


def hashed_shingles(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit shingle hashes of each text."""
    vocabulary, columns, offsets = _shingle_columns(texts, shingle_words)
    words = [*vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False), b" "]
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)
    )
    hashes = np.zeros(offsets[-1], np.uint64)
    for column in columns:
        hashes = mix64(hashes + word_hashes[column])
    return (
        sorted_distinct(hashes[start:end].view(np.int64))
        for start, end in pairwise(offsets)
    )


def exact_shingles(texts: pa.Array, shingle_words: int) -> PackedSets:
    """Return the full shingle sets without hashing: two shingles share an id only if their words are equal."""
    vocabulary, columns, offsets = _shingle_columns(texts, shingle_words)
    shingle_ids, base = np.zeros(offsets[-1], np.int64), len(vocabulary) + 1
    for column in columns:
        if shingle_ids.max(initial=0) >= _SKETCH_PAD_VALUE // base:
            shingle_ids = np.unique(shingle_ids, return_inverse=True)[1]
        shingle_ids = shingle_ids * base + column
    shingle_sets = [
        sorted_distinct(shingle_ids[start:end]) for start, end in pairwise(offsets)
    ]
    return PackedSets(
        np.concatenate(shingle_sets),
        np.array([len(shingle_set) for shingle_set in shingle_sets]),
    )


def sketch_matrix(sketches: pa.ListArray, sketch_size: int) -> np.ndarray:
    """Return a matrix with one row per sketch, padded to ``sketch_size`` with the maximum int64 value."""
    matrix = np.full((len(sketches), sketch_size), _SKETCH_PAD_VALUE)
    matrix[
        np.arange(sketch_size) < pc.list_value_length(sketches).to_numpy()[:, None]
    ] = sketches.flatten().to_numpy()
    return matrix


def estimate_jaccard(sketch: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
    """Estimate the Jaccard similarity between ``sketch`` and each row of a ``sketch_matrix``.

    The estimate is the fraction of their union's bottom-k sketch that appears in both.
    """
    merged = np.sort(
        np.hstack([np.broadcast_to(sketch, other_sketches.shape), other_sketches]),
        axis=1,
    )
    is_valid = merged != _SKETCH_PAD_VALUE
    is_shared = np.zeros_like(is_valid)
    is_shared[:, 1:] = merged[:, 1:] == merged[:, :-1]
    in_bottom_k = is_valid & (
        np.cumsum(~is_shared, axis=1, dtype=np.int16) <= len(sketch)
    )
    return (in_bottom_k & is_shared).sum(axis=1) / (in_bottom_k & ~is_shared).sum(
        axis=1
    )


def link_tile(
    tile: pa.RecordBatch, options: SimilarityOptions, min_estimate: float
) -> Iterator[tuple[int, int]]:
    """Yield verified edges that form a spanning forest of the matching rows in a tile.

    A pair is a candidate if it shares a ``listed`` value, currently has different roots and, in a two-sided
    tile, spans both sides. Full sets are compared only if the estimated similarity reaches ``min_estimate``.
    """
    nodes, roots, sides = (np.array(tile[name]) for name in ("node", "root", "side"))
    listed_sets = PackedSets(
        tile["listed"].flatten().to_numpy(),
        pc.list_value_length(tile["listed"]).to_numpy(),
    )
    sketches = sketch_matrix(tile["sketch"], options.sketch_size)
    right_rows = np.flatnonzero(sides == sides.max())
    exact_sets = None

    def filter_by_jaccard(
        row: int, candidates: np.ndarray, overlaps: np.ndarray
    ) -> np.ndarray:
        return candidates[
            100 * overlaps
            >= options.min_percent
            * (exact_sets.sizes[row] + exact_sets.sizes[candidates] - overlaps)
        ]

    for row in np.flatnonzero(sides == sides.min()):
        candidates = right_rows[(right_rows > row) & (roots[right_rows] != roots[row])]
        if exact_sets:
            # Once the exact sets are built, their overlap upper bounds prune candidates at no extra cost.
            candidates = filter_by_jaccard(
                row,
                candidates,
                np.minimum(exact_sets.shareable[row], exact_sets.shareable[candidates]),
            )
        if len(candidates):
            candidates = candidates[listed_sets.overlaps(row, candidates) > 0]
            candidates = candidates[
                estimate_jaccard(sketches[row], sketches[candidates]) >= min_estimate
            ]
        if len(candidates):
            exact_sets = exact_sets or exact_shingles(
                tile["text"], options.shingle_words
            )
            candidates = filter_by_jaccard(
                row, candidates, exact_sets.overlaps(row, candidates)
            )
            matched_roots, first_indices = np.unique(
                roots[candidates], return_index=True
            )
            roots[np.isin(roots, matched_roots)] = roots[row]
            yield from (
                (nodes[row], neighbor) for neighbor in nodes[candidates[first_indices]]
            )


def _shingle_columns(
    texts: pa.Array, width: int
) -> tuple[pa.Array, Iterator[np.ndarray], np.ndarray]:
    """Return the vocabulary, one column of word ids per shingle position, and each text's shingle offsets.

    A non-empty text with fewer than ``width`` words has one shingle, padded with the id ``len(vocabulary)``.
    """
    vocabulary, word_ids, text_indices = encode_words(pc.ascii_lower(texts))
    word_counts = np.bincount(text_indices, minlength=len(texts))
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - width + 1, 1), 0
    )
    padded = np.full(len(word_ids) + width * len(texts), len(vocabulary))
    padded[np.arange(len(word_ids)) + width * text_indices] = word_ids
    starts = expand_ranges(lengths_to_offsets(word_counts + width)[:-1], shingle_counts)
    return (
        vocabulary,
        (padded[position:][starts] for position in range(width)),
        lengths_to_offsets(shingle_counts),
    )
