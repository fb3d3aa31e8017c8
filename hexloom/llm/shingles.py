"""Word shingles as sorted arrays of 64-bit hashes, and filter bounds derived from a Jaccard threshold."""

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hexloom.llm.arrays import (
    GOLDEN_RATIO,
    sliding_uint64,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from hexloom.llm.tasks import flatten_bytes

_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every word and the offsets that delimit each text's words."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    data = np.insert(data, offsets, ord(" "))
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    bounds = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
    starts = bounds[::2]
    lengths = bounds[1::2] - bounds[::2]

    # Read each word in 8-byte chunks, mixing each chunk with the number of bytes remaining.
    num_chunks = (lengths + 7) // 8
    chunk_offsets = 8 * concat_ranges(0, num_chunks)
    remaining = np.repeat(lengths, num_chunks) - chunk_offsets
    chunks = (
        sliding_uint64(data)[np.repeat(starts, num_chunks) + chunk_offsets]
        & _PREFIX_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    hashes = mix64(mix64(chunks) + remaining.astype(np.uint64) * GOLDEN_RATIO)
    return np.add.reduceat(
        hashes, lengths_to_offsets(num_chunks)[:-1]
    ), np.searchsorted(starts, offsets + np.arange(len(offsets)))


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    Words are split on ASCII whitespace and ASCII-lowercased. A text with fewer than ``width`` words produces
    a single shingle of all its words. Null or blank text produces none.
    """
    word_hashes, offsets = _hash_words(texts)
    word_counts = np.diff(offsets)
    padded = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
    hashes = np.zeros(len(padded) - width + 1, dtype=np.uint64)
    for i in range(width):
        hashes = mix64(hashes + padded[i : i + len(hashes)])

    starts = offsets[:-1] + width * np.arange(len(word_counts))
    stops = starts + np.maximum(word_counts - width + 1, word_counts > 0)
    sorted_hashes = (
        np.sort(hashes[start:stop])
        for start, stop in zip(starts.tolist(), stops.tolist())
    )
    return [
        np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])
        for values in sorted_hashes
    ]


def build_bitmap(shingles: np.ndarray, num_words: int) -> np.ndarray:
    """Build a signature of ``num_words`` 64-bit words (a power of two) in which each shingle flips one bit.

    Shingles common to two sets cancel out, so the Hamming distance between their signatures is a lower bound
    on the size of their symmetric difference (Sandes, Teodoro and Melo, 2020).
    """
    flips = np.bincount(
        (shingles & np.uint64(64 * num_words - 1)).astype(np.int64),
        minlength=64 * num_words,
    )
    return np.packbits(flips.astype(np.uint8) & 1).view(np.uint64)


def fold_bitmap(signature: np.ndarray, num_words: int) -> np.ndarray:
    """XOR-fold a signature to ``num_words`` words, matching :func:`build_bitmap` at that width."""
    return np.bitwise_xor.reduce(signature.reshape(-1, num_words))


def intersection_sizes(
    shingles: np.ndarray, candidates: list[np.ndarray]
) -> np.ndarray:
    """Return the size of a sorted set's intersection with each candidate set. All sets must be non-empty."""
    probes = np.concatenate(candidates)
    hits = shingles.take(np.searchsorted(shingles, probes), mode="clip") == probes
    return np.add.reduceat(
        hits,
        lengths_to_offsets(np.fromiter(map(len, candidates), np.int64))[:-1],
        dtype=np.int64,
    )


@dataclass(frozen=True)
class JaccardThreshold:
    """A minimum Jaccard similarity. All derived bounds use exact integer arithmetic."""

    ratio: Fraction

    def is_met(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return (
            overlap * self.ratio.denominator
            >= (size_sum - overlap) * self.ratio.numerator
        )

    def prefix_length(self, size: int) -> int:
        """Return the prefix length within which two similar sets must share a shingle, under any global ordering."""
        min_overlap = -(-size * self.ratio.numerator // self.ratio.denominator)
        return size - min_overlap + 1

    def early_length(self, size: np.ndarray) -> np.ndarray:
        """Return the tighter indexing prefix length, valid for the smaller set of a pair (Xiao et al., 2011)."""
        min_overlap = -(
            -2
            * size
            * self.ratio.numerator
            // (self.ratio.numerator + self.ratio.denominator)
        )
        return size - min_overlap + 1

    @cached_property
    def _band_floors(self) -> np.ndarray:
        lower_bounds = [1]
        growth = max(1 / self.ratio, Fraction(9, 8))
        while lower_bounds[-1] < 2**31:
            lower_bounds.append(int(lower_bounds[-1] * growth) + 1)
        return np.array(lower_bounds)

    def band(self, size: int) -> int:
        """Return the size band of a set. Similar sets fall in the same or adjacent bands."""
        return int(self._band_floors[1:].searchsorted(size, side="right"))

    def bitmap_words(self, band: int) -> int:
        """Return a band's signature width in words, allowing about two to four bits per shingle to avoid saturation."""
        return 2 << (int(self._band_floors[band]) // 64).bit_length()
