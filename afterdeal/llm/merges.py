"""Exact BPE merging: the lowest-ranked pair is merged first, with ties broken left to right."""

import heapq

import numpy as np
import pandas as pd

from afterdeal.llm.ragged import Ragged, sizes_to_offsets, concat_ranges

# Maximum word length for vectorized merging, whose cost is quadratic in the length.
_MATRIX_WIDTH = 64


class Merges:
    """Ranked BPE merge rules, given as rows of (left id, right id, merged id)."""

    def __init__(self, rules: np.ndarray):
        self._pairs = pd.Index(rules[:, 0] << 32 | rules[:, 1])
        self._merged = rules[:, 2].astype(np.int32)
        self._no_rank = len(rules)

    def apply(self, words: Ragged) -> Ragged:
        """Merge each row of symbol ids until no rule applies."""
        symbols = words.values.astype(np.int32)
        sizes = words.sizes
        self._merge_short(symbols, words.starts, sizes)
        long_words = np.flatnonzero(sizes > _MATRIX_WIDTH)
        if len(long_words):
            ranks = {pair: rank for rank, pair in enumerate(self._pairs.tolist())}
            for word_idx in long_words:
                merged = self._merge_long(words[word_idx].tolist(), ranks)
                start = words.offsets[word_idx]
                symbols[start : start + len(merged)], sizes[word_idx] = merged, len(
                    merged
                )
        return Ragged(
            symbols[concat_ranges(words.starts, sizes)], sizes_to_offsets(sizes)
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return (
            np.where(ranks < 0, self._no_rank, ranks)
            .astype(np.int32)
            .reshape(left.shape)
        )

    def _merge_short(
        self, symbols: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> None:
        """Merge short words in place, longest first. Each merge moves a word to the next length."""
        max_width = min(sizes.max(initial=1), _MATRIX_WIDTH)
        words = np.empty(0, np.int64)
        matrix, ranks = np.empty((0, max_width), np.int32), np.empty(
            (0, max_width - 1), np.int32
        )
        for width in range(max_width, 1, -1):
            new_words = np.flatnonzero(sizes == width)
            new_rows = symbols[starts[new_words, None] + np.arange(width)]
            words, matrix = np.concatenate([words, new_words]), np.vstack(
                [matrix, new_rows]
            )
            ranks = np.vstack([ranks, self._rank(new_rows[:, :-1], new_rows[:, 1:])])

            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(merge_pos)), merge_pos]
            done = min_rank == self._no_rank
            symbols[starts[words[done], None] + np.arange(width)] = matrix[done]
            sizes[words[done]] = width
            words, matrix, ranks, merge_pos, min_rank = (
                a[~done] for a in (words, matrix, ranks, merge_pos, min_rank)
            )

            shift_mask = np.arange(width - 1) > merge_pos[:, None]
            matrix = np.where(shift_mask, matrix[:, 1:], matrix[:, :-1])
            ranks = np.where(shift_mask[:, :-1], ranks[:, 1:], ranks[:, :-1])
            matrix[np.arange(len(merge_pos)), merge_pos] = self._merged[min_rank]
            for pair_pos in (merge_pos - 1, merge_pos):
                row = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                ranks[row, pair_pos[row]] = self._rank(
                    matrix[row, pair_pos[row]], matrix[row, pair_pos[row] + 1]
                )
        symbols[starts[words]], sizes[words] = matrix[:, 0], 1

    def _merge_long(self, symbols: list[int], ranks: dict[int, int]) -> list[int]:
        """Merge one word of any length, using a min-heap of pairs over a doubly linked list."""
        end, tombstone = len(symbols), -1
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_pair_rank(left: int) -> int | None:
            if left < 0 or next_pos[left] == end:
                return None
            return ranks.get(symbols[left] << 32 | symbols[next_pos[left]])

        heap = [
            (rank, left)
            for left in range(end)
            if (rank := get_pair_rank(left)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = heapq.heappop(heap)
            if rank != get_pair_rank(left):
                continue
            right = next_pos[left]
            symbols[left], symbols[right] = int(self._merged[rank]), tombstone
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pair_pos in (prev_pos[left], left):
                if (rank := get_pair_rank(pair_pos)) is not None:
                    heapq.heappush(heap, (rank, pair_pos))
        return [symbol for symbol in symbols if symbol != tombstone]
