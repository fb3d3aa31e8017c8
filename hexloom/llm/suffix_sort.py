"""Sort suffixes using merge sort with logarithmic-time comparisons.

Polynomial prefix hashes test two substrings for equality in constant time. A binary search with that test
finds the longest common prefix (LCP) of two suffixes, and the next byte determines their order. Hashes can
collide, so the result is verified against the raw bytes and the sort is retried with another base if needed.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from hexloom.llm.arrays import sliding_uint64, lengths_to_offsets

MODULUS = 2**31 - 1

_MAX_ATTEMPTS = 50
_VERIFY_BYTES_PER_CHUNK = 1 << 19


class SuffixOrder:
    """Compare and sort suffixes of ``data`` by their first ``depth`` bytes. Each must be at least that long."""

    def __init__(self, data: np.ndarray, depth: int, base: int, modulus: int = MODULUS):
        self._data = data
        self._depth = depth
        self._modulus = modulus
        self._head_bytes = min(depth, 8)
        self._heads = sliding_uint64(data).byteswap() >> 8 * (8 - self._head_bytes)
        self._powers = np.ones(1, dtype=np.int64)
        while len(self._powers) < len(data):
            next_powers = (
                self._powers[: len(data) - len(self._powers)]
                * pow(base, len(self._powers), modulus)
                % modulus
            )
            self._powers = np.concatenate([self._powers, next_powers])
        self._prefixes = lengths_to_offsets(data * self._powers % modulus) % modulus

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the hash-based LCP length of each pair of suffixes with equal heads, capped at ``depth - 1``."""
        prefixes = self._prefixes
        lcp = np.full(len(left), min(self._head_bytes, self._depth - 1))
        left_start = prefixes[left]
        right_start = prefixes[right]
        left_scale = self._powers[left]
        right_scale = self._powers[right]
        for bit in reversed(range((self._depth - self._head_bytes).bit_length())):
            candidate = np.minimum(lcp + (1 << bit), self._depth - 1)
            left_hash = prefixes[left + candidate] - left_start
            right_hash = prefixes[right + candidate] - right_start
            hashes_match = (
                left_hash * right_scale - right_hash * left_scale
            ) % self._modulus == 0
            lcp = np.where(hashes_match, candidate, lcp)
        return lcp

    def not_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each left suffix is <= its right suffix. Most pairs differ in their first eight bytes."""
        left_head = self._heads[left]
        right_head = self._heads[right]
        result = left_head < right_head
        tied = np.flatnonzero(left_head == right_head)
        left, right = left[tied], right[tied]
        lcp = self.common_extension(left, right)
        result[tied] = self._data[left + lcp] <= self._data[right + lcp]
        return result

    def sort(self, suffixes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Sort the suffixes within each bucket delimited by ``offsets``, vectorizing all merges of one level."""
        bucket_start = np.repeat(offsets[:-1], np.diff(offsets))
        position, width = np.arange(len(suffixes)) - bucket_start, 1
        while len(right_indices := np.flatnonzero(position & width)):
            # Binary-search each right-run suffix's rank in its left run; the left-run suffixes then fill the gaps.
            index_in_run = position[right_indices] & (width - 1)
            right_suffixes = suffixes[right_indices]
            cursor = right_indices - index_in_run - width
            for step in [
                *(width >> shift for shift in range(1, width.bit_length())),
                1,
            ]:
                cursor += step * self.not_after(
                    suffixes[cursor + (step - 1)], right_suffixes
                )
            # A hash collision can make the ranks non-monotonic; a running maximum keeps the result a permutation.
            from_right = np.zeros(len(suffixes), dtype=bool)
            from_right[np.maximum.accumulate(cursor) + index_in_run] = True
            merged = np.empty_like(suffixes)
            merged[from_right], merged[~from_right] = right_suffixes, np.delete(
                suffixes, right_indices
            )
            suffixes, width = merged, 2 * width
        return suffixes

    def true_signs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffix pairs byte by byte, returning -1, 0 or 1 if the left one is smaller, equal or greater."""
        left_head = self._heads[left]
        right_head = self._heads[right]
        signs = (left_head > right_head).astype(np.int8) - (left_head < right_head)
        windows = sliding_window_view(self._data, self._depth)
        tied = np.flatnonzero(signs == 0)
        for chunk in np.array_split(
            tied, 1 + len(tied) * self._depth // _VERIFY_BYTES_PER_CHUNK
        ):
            mismatch = (windows[left[chunk]] != windows[right[chunk]]).argmax(axis=1)
            signs[chunk] = np.sign(
                self._data[left[chunk] + mismatch].astype(np.int16)
                - self._data[right[chunk] + mismatch]
            )
        return signs


def suffix_array(
    data: np.ndarray,
    suffixes: np.ndarray,
    offsets: np.ndarray,
    depth: int,
    modulus: int = MODULUS,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes sorted per bucket on ``depth`` bytes, and the indices of those equal to their successor."""
    has_next = np.delete(np.arange(len(suffixes)), offsets[1:] - 1)
    for base in np.random.default_rng(0).integers(2, modulus, _MAX_ATTEMPTS).tolist():
        order = SuffixOrder(data, depth, base, modulus)
        sorted_suffixes = order.sort(suffixes, offsets)
        signs = order.true_signs(
            sorted_suffixes[has_next], sorted_suffixes[has_next + 1]
        )
        if (signs <= 0).all():
            return sorted_suffixes, has_next[signs == 0]
    raise RuntimeError(
        f"Hashes modulo {modulus} collided with each of {_MAX_ATTEMPTS} bases"
    )
