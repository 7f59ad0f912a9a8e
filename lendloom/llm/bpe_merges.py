"""The byte-pair encoding merge loop (Sennrich et al., 2016).

A short word is stored as a contiguous row of tokens, with a parallel row of merge ranks for its
adjacent pairs. Each iteration merges the lowest-ranked pair and recomputes the two neighbouring
ranks. Words with the same token count are batched into one matrix to vectorize this step.
"""

import heapq

import numpy as np
import pandas as pd

# Scanning is quadratic in word length. Longer words use a heap, which gives the same result.
MAX_SCANNED_PARTS = 96


class MergeRules:
    """BPE merge rules, given as (left id, right id, merged id) rows, highest priority first."""

    def __init__(self, rules: np.ndarray) -> None:
        left, right, self._merged = np.asarray(rules, np.int64).reshape(-1, 3).T
        ranks = pd.Series(np.arange(len(left), dtype=np.int32), left << 32 | right)
        ranks = ranks[~ranks.index.duplicated(keep="last")]
        self._never = len(left)
        self._pairs = ranks.index
        self._rank_of_pair = ranks.to_dict()
        self._ranks = np.append(ranks.to_numpy(), np.int32(self._never))

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to a flattened array of words and return the token ids and new offsets."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        # Each word's ids are written at the start of its original span; unused slots remain -1.
        result = np.full(len(symbols), -1, np.int32)
        for word_idx in np.flatnonzero(lengths > MAX_SCANNED_PARTS):
            ids = self._merge_long(
                symbols[offsets[word_idx] : offsets[word_idx + 1]].tolist()
            )
            result[starts[word_idx] : starts[word_idx] + len(ids)] = ids

        max_width = min(lengths.max(initial=1), MAX_SCANNED_PARTS)
        active_starts = np.empty(0, np.int64)
        tokens, ranks = np.empty((2, 0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            new_starts = starts[lengths == width]
            new_tokens = symbols[new_starts[:, None] + np.arange(width)]
            new_ranks = np.full(new_tokens.shape, self._never, np.int32)
            new_ranks[:, :-1] = self._rank(new_tokens[:, :-1], new_tokens[:, 1:])
            active_starts = np.concatenate([active_starts, new_starts])
            tokens = np.concatenate([tokens, new_tokens])
            ranks = np.concatenate([ranks, new_ranks])

            merge_pos = ranks.argmin(axis=1)
            done = ranks[np.arange(len(ranks)), merge_pos] == self._never
            result[active_starts[done, None] + np.arange(width)] = tokens[done]
            active_starts = active_starts[~done]
            tokens, ranks = self._delete_boundary(
                tokens[~done], ranks[~done], merge_pos[~done]
            )

        valid_idx = np.flatnonzero(result >= 0)
        return result[valid_idx], np.searchsorted(valid_idx, offsets)

    def _delete_boundary(
        self, tokens: np.ndarray, ranks: np.ndarray, merge_pos: np.ndarray
    ) -> tuple:
        """Merge the token at ``merge_pos`` in each row with the next token.

        Each pair's rank is stored at the position of its left token.
        """
        rows = np.arange(len(tokens))
        width = tokens.shape[1] - 1
        merged_ids = self._merged[ranks[rows, merge_pos]]
        keep_mask = np.arange(width + 1) != merge_pos[:, None]
        tokens, ranks = (
            matrix[keep_mask].reshape(len(rows), width) for matrix in (tokens, ranks)
        )
        tokens[rows, merge_pos] = merged_ids
        for pair_pos in (merge_pos - 1, merge_pos):
            valid_rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 1))
            left = pair_pos[valid_rows]
            ranks[valid_rows, left] = self._rank(
                tokens[valid_rows, left], tokens[valid_rows, left + 1]
            )
        return tokens, ranks

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys = left.astype(np.int64) << 32 | right
        return self._ranks[self._pairs.get_indexer(pair_keys.ravel())].reshape(
            pair_keys.shape
        )

    def _merge_long(self, tokens: list[int]) -> list[int]:
        n_tokens = len(tokens)
        tokens = [*tokens, -1]
        next_pos = list(range(1, n_tokens + 2))
        prev_pos = list(range(-1, n_tokens))

        def get_rank(pos: int) -> int | None:
            return self._rank_of_pair.get(tokens[pos] << 32 | tokens[next_pos[pos]])

        heap = [
            (rank, pos)
            for pos in range(n_tokens)
            if (rank := get_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            min_rank, pos = heapq.heappop(heap)
            if get_rank(pos) != min_rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right] = int(self._merged[min_rank]), -1
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and (rank := get_rank(left)) is not None:
                    heapq.heappush(heap, (rank, left))
        return [token for token in tokens if token >= 0]
