"""Sparse suffix sorting using hash-based comparisons.

Prefix sums of a polynomial hash allow constant-time substring equality checks. A binary search over
the substring length finds the longest common prefix (LCP) of two suffixes, and the next byte
determines their order. Suffixes are merge-sorted with this comparison. Adjacent pairs are then
verified byte by byte, so a hash collision causes a retry and never an incorrect result.
"""

from dataclasses import dataclass

import numpy as np

MERSENNE_PRIME = 2**31 - 1


@dataclass(frozen=True)
class SuffixArray:
    """A suffix array and its LCP array.

    ``order`` lists the suffixes of each group in lexicographic order. ``common[i]`` is the LCP
    length in bytes of ``order[i]`` and ``order[i - 1]``, or -1 at the start of a group.
    """

    order: np.ndarray
    common: np.ndarray

    def classes(self, length: int) -> np.ndarray:
        """Return an equivalence class id per suffix, by group and first ``length`` bytes."""
        class_ids = np.empty(len(self.order), np.int64)
        class_ids[self.order] = np.cumsum(self.common < length)
        return class_ids


class SuffixSorter:
    """Sorts suffixes, caching powers of the hash base across texts. ``modulus`` must be prime."""

    def __init__(self, modulus: int = MERSENNE_PRIME) -> None:
        self.collisions = 0
        self._modulus = modulus
        self._random = np.random.default_rng(0)
        self._draw_base()

    def sort(
        self,
        text: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        group_starts: np.ndarray,
    ) -> SuffixArray:
        """Stably sort the suffixes ``text[start : start + length]`` within contiguous groups."""
        text = np.append(text, np.uint8(0))
        while True:
            powers = self._powers_up_to(len(text))
            suffixes = _HashedSuffixes(text, starts, lengths, powers, self._modulus)
            order = _merge_sort(suffixes, group_starts)
            positions = np.delete(np.arange(len(order)), group_starts)
            lcp = np.full(len(order), -1)
            lcp[positions] = suffixes.extension(order[positions - 1], order[positions])
            if suffixes.verify(order[positions - 1], order[positions], lcp[positions]):
                return SuffixArray(order, lcp)
            self.collisions += 1
            self._draw_base()

    def _draw_base(self) -> None:
        self._base = int(self._random.integers(2, self._modulus))
        self._powers = np.ones(1, np.uint64)

    def _powers_up_to(self, count: int) -> np.ndarray:
        while len(self._powers) < count:
            multiplier = pow(self._base, len(self._powers), self._modulus)
            self._powers = np.append(
                self._powers, self._powers * multiplier % self._modulus
            )
        return self._powers[:count]


class _HashedSuffixes:
    """Vectorized pairwise suffix comparisons. ``a`` and ``b`` are arrays of suffix indices."""

    def __init__(self, text, starts, lengths, powers, modulus: int) -> None:
        self.text = text
        self.starts = starts
        self.lengths = lengths
        self._powers, self._modulus = powers, modulus
        # The prefix sums may overflow, but differences over fewer than 2**25 bytes remain exact.
        self._sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(text * powers, out=self._sums[1:])

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the LCP length of each suffix pair, based on hash comparisons."""
        starts_a = self.starts[a]
        starts_b = self.starts[b]
        high = np.minimum(self.lengths[a], self.lengths[b])
        low = np.where(self._equal(starts_a, starts_b, high), high, 0)
        active = np.flatnonzero(high - low > 1)
        while len(active):
            middle = (low[active] + high[active]) // 2
            equal = self._equal(starts_a[active], starts_b[active], middle)
            low[active[equal]], high[active[~equal]] = middle[equal], middle[~equal]
            active = active[high[active] - low[active] > 1]
        return low

    def in_order(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray | None = None):
        """Return whether suffix ``a`` is lexicographically less than or equal to suffix ``b``."""
        lcp = self.extension(a, b) if lcp is None else lcp
        smaller = self.text[self.starts[a] + lcp] < self.text[self.starts[b] + lcp]
        return (lcp == self.lengths[a]) | (smaller & (lcp < self.lengths[b]))

    def verify(self, a: np.ndarray, b: np.ndarray, lcp: np.ndarray) -> bool:
        """Check the order and LCP length of every pair against the raw bytes."""
        raw = self.text.tobytes()
        pairs = zip(self.starts[a].tolist(), self.starts[b].tolist(), lcp.tolist())
        return self.in_order(a, b, lcp).all() and all(
            raw[start_a : start_a + size] == raw[start_b : start_b + size]
            for start_a, start_b, size in pairs
        )

    def _equal(
        self, starts_a: np.ndarray, starts_b: np.ndarray, size: np.ndarray
    ) -> np.ndarray:
        hash_a = (
            (self._sums[starts_a + size] - self._sums[starts_a])
            % self._modulus
            * self._powers[starts_b]
        )
        hash_b = (
            (self._sums[starts_b + size] - self._sums[starts_b])
            % self._modulus
            * self._powers[starts_a]
        )
        return (hash_a - hash_b).view(np.int64) % self._modulus == 0


def _merge_sort(suffixes: _HashedSuffixes, group_starts: np.ndarray) -> np.ndarray:
    """Run a bottom-up merge sort, vectorized across all groups."""
    positions = np.arange(len(suffixes.starts))
    sizes = np.diff(group_starts, append=len(positions))
    offset_in_group = positions - np.repeat(group_starts, sizes)
    order, width = positions, 1
    while width < sizes.max():
        in_right_run = offset_in_group // width % 2 == 1
        right = positions[in_right_run]
        offset_in_run = offset_in_group[right] % width
        # For each suffix in a right run, binary search the left run for the first larger suffix.
        # Probe the last element first so that duplicates resolve in one comparison.
        high = right - offset_in_run
        low = high - width
        middle = high - 1
        active = np.arange(len(right))
        while len(active):
            precedes = suffixes.in_order(order[middle], order[right[active]])
            low[active[precedes]], high[active[~precedes]] = (
                middle[precedes] + 1,
                middle[~precedes],
            )
            active = active[low[active] < high[active]]
            middle = (low[active] + high[active]) // 2
        # The running maximum ensures a valid permutation even if collisions corrupt comparisons.
        target = np.maximum.accumulate(low) + offset_in_run
        merged = np.empty_like(order)
        merged[target] = order[right]
        merged[np.delete(positions, target)] = order[~in_right_run]
        order, width = merged, 2 * width
    return order
