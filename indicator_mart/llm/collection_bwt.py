"""Column-wise construction of a string collection's Burrows-Wheeler transform (BWT), LCP and suffix arrays.

Based on Bauer, Cox and Rosone, "Lightweight algorithms for constructing and inverting the BWT of string
collections" (2013), and Cox et al., "Lightweight LCP construction for very large collections of strings"
(2016). Step j inserts the suffix of length j of every string. The three arrays are stored in files that
are only read and written sequentially, one block at a time.

A symbol is an eight-byte machine word, stored as its rank in the collection's alphabet. This reduces both
the steps and the rows by a factor of eight. Longest common prefix (LCP) lengths are still measured in bytes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyarrow.fs import FileSystem

SYMBOL_BYTES = 8
# Precedes the first symbol of each string. The byte 0xFF is invalid in UTF-8, so no text can contain it.
START_SENTINEL = np.uint64(2**64 - 1)
BLOCK_ROWS = 1 << 18

_HALF_WORD_BITS = np.uint64(32)
_SENTINEL_KEY = np.iinfo(np.uint64).max


class SuffixRows(NamedTuple):
    """Consecutive rows of the sorted suffixes.

    ``bwt`` is the symbol before each suffix, ``lcp`` the byte length of its common prefix with the
    previous row, and ``start`` the index of its first symbol.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    start: np.ndarray


class _ArrayFile:
    """A file-backed array. Each update writes a new generation of the file and deletes the old one."""

    def __init__(
        self, filesystem: FileSystem, path: str, dtype: np.dtype, block_rows: int
    ):
        self._filesystem = filesystem
        self._path = path
        self._block_rows = block_rows
        self._generation = 0
        self.dtype = np.dtype(dtype)
        self.length = 0

    def blocks(self) -> Iterator[tuple[int, np.ndarray]]:
        """Yield (start row, block) pairs in order."""
        if not self.length:
            yield 0, np.zeros(0, self.dtype)
            return
        with self._filesystem.open_input_stream(
            f"{self._path}-{self._generation}", None
        ) as stream:
            for block_start in range(0, self.length, self._block_rows):
                num_rows = min(self._block_rows, self.length - block_start)
                yield block_start, np.frombuffer(
                    stream.read_buffer(num_rows * self.dtype.itemsize), self.dtype
                )

    def insert(
        self,
        rows: np.ndarray,
        values: np.ndarray,
        next_values: np.ndarray | None = None,
    ) -> None:
        """Insert ``values`` at the ascending output ``rows``; ``next_values`` overwrite the row after each."""
        old_rows = rows - np.arange(len(rows))
        with self._filesystem.open_output_stream(
            f"{self._path}-{self._generation + 1}", None
        ) as stream:
            for block_start, block in self.blocks():
                block_end = block_start + len(block)
                low, high = np.searchsorted(
                    old_rows, [block_start, block_end + (block_end == self.length)]
                )
                positions = rows[low:high] - block_start - low
                # Allocate one extra row, since next_values may write past the last row.
                merged = np.empty(len(block) + high - low + 1, self.dtype)
                is_old = np.ones(len(merged) - 1, bool)
                is_old[positions] = False
                merged[:-1][is_old] = block
                if next_values is not None:
                    merged[positions + 1] = next_values[low:high]
                merged[positions] = values[low:high]
                stream.write(merged[:-1])
        self.remove()
        self._generation += 1
        self.length += len(rows)

    def remove(self) -> None:
        """Delete the current generation's file."""
        if self.length:
            self._filesystem.delete_file(f"{self._path}-{self._generation}")


def sorted_suffixes(
    symbols: np.ndarray,
    offsets: np.ndarray,
    filesystem: FileSystem,
    temp_dir: str,
    block_rows: int = BLOCK_ROWS,
) -> Iterator[SuffixRows]:
    """Sort all suffixes of the strings in ``symbols``, delimited by ``offsets``, using files in ``temp_dir``.

    Empty suffixes come first, and ties are broken by input string order.
    """
    lengths = np.diff(offsets)
    alphabet, symbol_ranks = np.unique(
        np.append(symbols, START_SENTINEL), return_inverse=True
    )
    dtypes = SuffixRows(
        np.uint32,
        np.min_scalar_type(SYMBOL_BYTES * (int(lengths.max()) + 1)),
        np.uint32,
    )
    bwt, lcp, suffix_array = files = [
        _ArrayFile(filesystem, f"{temp_dir}/{name}", dtype, block_rows)
        for name, dtype in dtypes._asdict().items()
    ]
    # Track the row and start of each unfinished string's latest suffix, in the sort order of those suffixes.
    rows = np.arange(len(lengths))
    suffix_starts = offsets[1:]
    string_starts = offsets[:-1]
    previous_lcp = next_lcp = np.zeros(len(lengths), lcp.dtype)
    while True:
        preceding_symbols = symbol_ranks[
            np.where(suffix_starts > string_starts, suffix_starts - 1, -1)
        ]
        bwt.insert(rows, preceding_symbols)
        lcp.insert(rows, previous_lcp, next_lcp)
        suffix_array.insert(rows, suffix_starts)

        # An extended suffix sorts by its prepended symbol, then by the original suffix's row.
        keys = _sort_keys(preceding_symbols, rows)
        order = np.argsort(keys)[: np.count_nonzero(suffix_starts > string_starts)]
        if not len(order):
            break
        keys = keys[order]
        suffix_starts = suffix_starts[order] - 1
        string_starts = string_starts[order]
        ranks, neighbours = _rank_with_neighbours(bwt, keys)
        previous_lcp, next_lcp = _common_prefix_lengths(
            lcp, alphabet, np.tile(keys, 2), neighbours
        ).reshape(2, -1)
        rows = len(lengths) + ranks

    for (_, bwt_block), (_, lcp_block), (_, suffix_starts) in zip(
        *(file.blocks() for file in files), strict=True
    ):
        yield SuffixRows(alphabet[bwt_block], lcp_block, suffix_starts)
    for file in files:
        file.remove()


def _sort_keys(symbols: np.ndarray, rows: np.ndarray) -> np.ndarray:
    keys = symbols.astype(np.uint64)
    keys <<= _HALF_WORD_BITS
    keys |= rows.view(np.uint64)
    return keys


def _rank_with_neighbours(
    bwt: _ArrayFile, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each key's rank (the number of smaller keys) and all predecessor then successor keys in one scan."""
    ranks = np.zeros(len(keys), np.int64)
    predecessors = np.zeros_like(keys)
    successors = np.full_like(keys, _SENTINEL_KEY)
    for block_start, block in bwt.blocks():
        block_keys = _sort_keys(
            np.pad(block, 1), np.arange(block_start - 1, block_start + len(block) + 1)
        )
        block_keys[0], block_keys[-1] = 0, _SENTINEL_KEY
        block_keys.sort()
        block_ranks = np.searchsorted(block_keys[1:], keys)
        ranks += block_ranks
        np.maximum(predecessors, block_keys[block_ranks], out=predecessors)
        np.minimum(
            successors,
            block_keys[block_ranks + 1 + (block_keys[block_ranks + 1] == keys)],
            out=successors,
        )
    return ranks, np.concatenate(
        [np.where(ranks > 0, predecessors, _SENTINEL_KEY), successors]
    )


def _common_prefix_lengths(
    lcp: _ArrayFile, alphabet: np.ndarray, keys: np.ndarray, neighbours: np.ndarray
) -> np.ndarray:
    """Return the LCP lengths, in bytes, between the extended suffixes of ``keys`` and ``neighbours``.

    If the leading symbols match, this is the symbol size plus the minimum LCP between the two original rows.
    """
    symbol_xor = alphabet[keys >> _HALF_WORD_BITS] ^ alphabet.take(
        (neighbours >> _HALF_WORD_BITS).view(np.int64), mode="clip"
    )
    prefix_lengths = sum(
        (symbol_xor < 256**size).astype(lcp.dtype) for size in range(SYMBOL_BYTES)
    )
    matches = np.flatnonzero(symbol_xor == 0)
    key_rows = keys[matches].astype(np.uint32)
    neighbour_rows = neighbours[matches].astype(np.uint32)
    prefix_lengths[matches] += _range_minima(
        lcp,
        np.minimum(key_rows, neighbour_rows).astype(np.int64) + 1,
        np.maximum(key_rows, neighbour_rows) + 1,
    )
    return prefix_lengths


def _range_minima(file: _ArrayFile, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Answer range minimum queries in one scan, using a sparse table for each block."""
    minima = np.full(len(starts), np.iinfo(file.dtype).max, file.dtype)
    for block_start, block in file.blocks():
        overlapping = np.flatnonzero(
            (starts < block_start + len(block)) & (ends > block_start)
        )
        low = np.maximum(starts[overlapping] - block_start, 0)
        high = np.minimum(ends[overlapping] - block_start, len(block))
        levels = np.frexp(high - low)[1].astype(np.int64) - 1
        sparse_table = np.empty((levels.max(initial=0) + 1, len(block)), file.dtype)
        sparse_table[0] = block
        for level in range(1, len(sparse_table)):
            half_width = 1 << (level - 1)
            np.minimum(
                sparse_table[level - 1, :-half_width],
                sparse_table[level - 1, half_width:],
                out=sparse_table[level, :-half_width],
            )
        level_offsets = levels * len(block)
        block_minima = np.minimum(
            sparse_table.take(level_offsets + low),
            sparse_table.take(level_offsets + high - (1 << levels)),
        )
        minima[overlapping] = np.minimum(minima[overlapping], block_minima)
    return minima
