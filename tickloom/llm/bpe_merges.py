"""The merge step of byte-pair encoding, over a contiguous rank array.

Each word is stored as a row of token ids and a row of merge ranks, one per adjacent pair. Each iteration
scans for the lowest rank, merges that pair, and recomputes only the two neighboring ranks.
Words with the same token count are batched into one matrix so that the iteration is vectorized.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd

from tickloom.llm import arrays

# Scanning is quadratic in word length, so longer words keep their ranks in a heap.
MAX_SCANNED_WORD_LENGTH = 128


class _WordBatch(NamedTuple):
    """A batch of words with the same token count."""

    word: np.ndarray
    parts: np.ndarray
    ranks: np.ndarray


@dataclass(frozen=True)
class Merges:
    """BPE merge rules in rank order: the token id ``pairs`` and the ``merged`` id each one produces."""

    pairs: pd.Index
    merged: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> Merges:
        """Build from ``(left, right, merged)`` ids in rank order. Duplicate pairs keep their last occurrence."""
        left, right, merged = np.array(rules, np.int64).reshape(-1, 3).T
        pairs = pd.Index(left << 32 | right)
        is_last = ~pairs.duplicated(keep="last")
        return cls(pairs[is_last], merged[is_last].astype(np.int32))

    def apply(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge pairs within each word, lowest rank first and leftmost on ties, until no rule applies."""
        ids, lengths = ids.copy(), np.diff(offsets)
        for word_idx in np.flatnonzero(lengths > MAX_SCANNED_WORD_LENGTH):
            tokens = self._merge_long(ids[offsets[word_idx] : offsets[word_idx + 1]])
            (
                ids[offsets[word_idx] : offsets[word_idx] + len(tokens)],
                lengths[word_idx],
            ) = tokens, len(tokens)
        pending = defaultdict(list)
        for count in range(min(lengths.max(initial=0), MAX_SCANNED_WORD_LENGTH), 0, -1):
            word_idx = np.flatnonzero(np.diff(offsets) == count)
            tokens = ids[offsets[word_idx, None] + np.arange(count)]
            pending[count].append(
                _WordBatch(word_idx, tokens, self._ranks(tokens[:, :-1], tokens[:, 1:]))
            )
            batch = _WordBatch(*map(np.concatenate, zip(*pending.pop(count))))
            done = batch.ranks.min(axis=1, initial=len(self.merged)) == len(self.merged)
            (
                ids[offsets[batch.word[done], None] + np.arange(count)],
                lengths[batch.word[done]],
            ) = (batch.parts[done], count)
            if not done.all():
                pending[count - 1].append(
                    self._merge_once(_WordBatch(*(column[~done] for column in batch)))
                )
        return ids[
            arrays.concat_ranges(offsets[:-1], lengths)
        ], arrays.lengths_to_offsets(lengths)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair. Pairs without a rule get the sentinel ``len(self.merged)``."""
        ranks = self.pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return (
            np.where(ranks < 0, len(self.merged), ranks)
            .astype(np.int32)
            .reshape(left.shape)
        )

    def _merge_once(self, batch: _WordBatch) -> _WordBatch:
        (num_words, num_pairs), merge_pos = batch.ranks.shape, batch.ranks.argmin(
            axis=1
        )
        all_rows = np.arange(num_words)
        tokens = batch.parts[np.arange(num_pairs + 1) != merge_pos[:, None]].reshape(
            num_words, num_pairs
        )
        ranks = batch.ranks[np.arange(num_pairs) != merge_pos[:, None]].reshape(
            num_words, num_pairs - 1
        )
        tokens[all_rows, merge_pos] = self.merged[batch.ranks[all_rows, merge_pos]]
        for neighbor_pos in (merge_pos - 1, merge_pos):
            in_bounds = (neighbor_pos >= 0) & (neighbor_pos < num_pairs - 1)
            rows = all_rows[in_bounds]
            cols = neighbor_pos[in_bounds]
            ranks[rows, cols] = self._ranks(tokens[rows, cols], tokens[rows, cols + 1])
        return _WordBatch(batch.word, tokens, ranks)

    def _merge_long(self, ids: np.ndarray) -> list[int]:
        """Apply the merges to a single long word, using a min-heap of ranks and a linked list of tokens."""
        tokens = ids.tolist()
        end = len(ids)
        unmergeable = len(self.merged)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        ranks = [*self._ranks(ids[:-1], ids[1:]).tolist(), unmergeable]
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank < unmergeable]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right], next_pos[pos], prev_pos[next_pos[right]] = (
                int(self.merged[rank]),
                None,
                next_pos[right],
                pos,
            )
            ranks[pos] = ranks[right] = unmergeable
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    pair = tokens[left] << 32 | tokens[next_pos[left]]
                    ranks[left] = (
                        self.pairs.get_loc(pair) if pair in self.pairs else unmergeable
                    )
                    if ranks[left] < unmergeable:
                        heapq.heappush(heap, (ranks[left], left))
        return [token for token in tokens if token is not None]
