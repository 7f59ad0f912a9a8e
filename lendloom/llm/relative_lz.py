"""Relative Lempel-Ziv parsing of word sequences (Kuruppu, Puglisi and Zobel, 2010).

A target is parsed greedily into factors, each the longest word sequence that also occurs in a
reference block. Blocks and targets are aligned on a common anchor, so matches are looked up by a
word's offset from the anchor, and all blocks are tracked at once in an integer bitmask.
"""

from collections.abc import Iterator, Sequence
from itertools import accumulate, count, pairwise, repeat
from operator import and_


class ReferenceIndex:
    """Inverted index of reference blocks. ``anchor_offset`` counts the words before the anchor."""

    def __init__(self) -> None:
        self._blocks_with: dict[tuple[int, bytes], int] = {}
        self._next_bit = 1

    def add(self, words: Sequence[bytes], anchor_offset: int) -> None:
        """Add a reference block to the index."""
        block_masks = self._blocks_with
        bit = self._next_bit
        for key in zip(count(-anchor_offset), words):
            block_masks[key] = block_masks.get(key, 0) | bit
        self._next_bit <<= 1

    def matches(self, words: Sequence[bytes], anchor_offset: int) -> list[int]:
        """Return, for each target word, a bitmask of the blocks that have it at the same offset."""
        return list(
            map(self._blocks_with.get, zip(count(-anchor_offset), words), repeat(0))
        )


def factorize_greedily(matches: Sequence[int]) -> list[tuple[int, int]]:
    """Return the half-open ranges of the greedy parse. Words outside them are literals."""
    factors, start, active_mask = [], 0, 0
    for position, mask in enumerate([*matches, 0]):
        if active_mask & mask:
            active_mask &= mask
            continue
        if active_mask:
            factors.append((start, position))
        start, active_mask = position, mask
    return factors


def find_copied_windows(matches: Sequence[int], size: int) -> Iterator[tuple[int, int]]:
    """Yield half-open ranges of the starts of all ``size``-word windows that match a single block.

    Most matches lie within long factors. The greedy parse can also split a matching window, but
    only once, because the next factor then extends at least to the window's end. Windows that span
    the boundary between two factors are therefore checked as well.
    """
    factors = factorize_greedily(matches)
    for start, stop in factors:
        if stop - start >= size:
            yield start, stop - size + 1
    for (start, boundary), (next_start, stop) in pairwise(factors):
        if boundary == next_start and stop - start >= size:
            left_masks = list(accumulate(reversed(matches[start:boundary]), and_))
            right_masks = list(accumulate(matches[boundary:stop], and_))
            for n_left in range(
                max(1, size - len(right_masks)), min(size - 1, len(left_masks)) + 1
            ):
                if left_masks[n_left - 1] & right_masks[size - n_left - 1]:
                    yield boundary - n_left, boundary - n_left + 1
