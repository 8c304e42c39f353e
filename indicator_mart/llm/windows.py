"""Split a text's sliding byte windows into anchored segments, and find duplicate windows in a collection."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from indicator_mart.llm.batches import flatten_bytes, lengths_to_offsets, run_starts
from indicator_mart.llm.collection_bwt import SYMBOL_BYTES, SuffixRows, sorted_suffixes

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_CHUNK = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)


class Segments(NamedTuple):
    """Runs of windows that share an anchor, with each run's start offset, anchor position and anchor hash."""

    starts: np.ndarray
    positions: np.ndarray
    anchors: np.ndarray


def anchored_segments(
    text: bytes, window_bytes: int, anchor_bytes: int, seed: int
) -> Segments:
    """Split a text's windows into runs with the same anchor. The text must be at least one window long.

    A window's anchor is its minimizer: the leftmost substring of ``anchor_bytes`` with the smallest hash. It
    depends only on the window's bytes, so equal windows have the same anchor at the same offset.
    """
    parts = []
    for chunk_start in range(0, len(text) - window_bytes + 1, _WINDOWS_PER_CHUNK):
        hashes = _rolling_hashes(
            text[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + window_bytes - 1],
            anchor_bytes,
            seed,
        )
        minimizers = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        for step in _doubling_steps(1, window_bytes - anchor_bytes + 1):
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        starts = run_starts(minimizers)
        positions = (minimizers[starts] & _POSITION_MASK).view(np.int64)
        parts.append(
            (
                chunk_start + starts,
                chunk_start + positions,
                hashes[positions].view(np.int64),
            )
        )
    return Segments(*map(np.concatenate, zip(*parts)))


def repeated_windows(
    segments: pa.Array,
    anchor_offsets: np.ndarray,
    window_bytes: int,
    filesystem: FileSystem,
    folder: str,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Flag each window that has an earlier occurrence in ``segments``, which must be in corpus order.

    Returns runs of windows as (segment index, start offset, window count, is duplicate). Segments are padded
    so that their anchors start on a symbol boundary, which gives equal windows the same symbol alignment.
    """
    data, offsets = flatten_bytes(segments)
    lengths = np.diff(offsets)
    padding = -anchor_offsets % SYMBOL_BYTES
    symbol_offsets = lengths_to_offsets(-(-(padding + lengths) // SYMBOL_BYTES))
    segment_starts = symbol_offsets[:-1] * SYMBOL_BYTES + padding
    padded = np.zeros((symbol_offsets[-1] + 1) * SYMBOL_BYTES, np.uint8)
    padded[range_mask(segment_starts, segment_starts + lengths, len(padded))] = data
    is_window_start = range_mask(
        segment_starts, segment_starts + lengths - window_bytes + 1, len(padded)
    )

    is_duplicate = np.zeros(len(padded), bool)
    suffixes = sorted_suffixes(
        padded.view(">u8").astype(np.uint64), symbol_offsets, filesystem, folder
    )
    for rows in _align_to_lcp_intervals(suffixes, window_bytes - SYMBOL_BYTES + 1):
        for prefix_bytes in range(SYMBOL_BYTES):
            is_duplicate[
                _find_duplicate_windows(
                    rows, is_window_start, window_bytes, prefix_bytes
                )
            ] = True

    runs = run_starts(is_window_start, is_duplicate)
    starts = runs[is_window_start[runs]]
    counts = np.diff(runs, append=len(padded))[is_window_start[runs]]
    segment_indices = np.searchsorted(segment_starts, starts, "right") - 1
    return (
        segment_indices,
        starts - segment_starts[segment_indices],
        counts,
        is_duplicate[starts],
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.append(starts[:1], starts[gaps + 1]), np.append(ends[gaps], ends[-1:])


def range_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the positions covered by sorted, non-overlapping ranges."""
    lengths = np.diff(np.column_stack([starts, ends]).ravel(), prepend=0, append=size)
    return np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)


def _rolling_hashes(text: bytes, width: int, seed: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes (at least 8) by doubling from overlapping 64-bit words."""
    hashes = np.ndarray(len(text) - 7, "<u8", text, strides=1) * (
        _HASH_MULTIPLIER + np.uint64(2 * seed)
    )
    for step in _doubling_steps(8, width):
        hashes = (
            (hashes[:-step] ^ (hashes[:-step] >> np.uint64(31))) + hashes[step:]
        ) * _HASH_MULTIPLIER
    return hashes


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    while width < target_width:
        yield (step := min(width, target_width - width))
        width += step


def _align_to_lcp_intervals(
    blocks: Iterable[SuffixRows], min_lcp: int
) -> Iterator[SuffixRows]:
    """Realign block boundaries so that suffixes sharing a ``min_lcp``-byte prefix stay in the same block."""
    buffer = None
    for block in blocks:
        rows = (
            block
            if buffer is None
            else SuffixRows(*map(np.concatenate, zip(buffer, block)))
        )
        split_index = np.flatnonzero(rows.lcp < min_lcp)[-1]
        yield SuffixRows(*(column[:split_index] for column in rows))
        buffer = SuffixRows(*(column[split_index:] for column in rows))
    yield buffer


def _find_duplicate_windows(
    rows: SuffixRows, is_window_start: np.ndarray, window_bytes: int, prefix_bytes: int
) -> np.ndarray:
    """Return the offsets of duplicate windows that start ``prefix_bytes`` bytes before a suffix.

    Two windows are equal if their BWT symbols end in the same ``prefix_bytes`` bytes and their suffixes share
    the remaining bytes. First occurrences are excluded.
    """
    starts = rows.start.astype(np.int64) * SYMBOL_BYTES - prefix_bytes
    window_rows = np.flatnonzero(is_window_start[starts])
    interval_ids = np.cumsum(rows.lcp < window_bytes - prefix_bytes)[window_rows]
    group_keys = (
        interval_ids << 32
        | np.unique(
            rows.bwt[window_rows] & (256**prefix_bytes - 1), return_inverse=True
        )[1]
    )
    order = np.argsort(group_keys, kind="stable")
    starts = starts[window_rows[order]]
    group_offsets = run_starts(group_keys[order])
    return starts[
        starts
        > np.repeat(
            np.minimum.reduceat(starts, group_offsets),
            np.diff(group_offsets, append=len(starts)),
        )
    ]
