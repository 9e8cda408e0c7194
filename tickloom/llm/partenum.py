"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, VLDB 2006), for the inside of tasks.

Similar sets have similar sizes, so a pair meets in the size band of its smaller set, where it can differ in
only so many shingles. A band partitions all possible shingles into *parts* of three *cells*. Each choice of two
cells of a part gives a signature: a hash of the set's shingles in them. One differing shingle spoils two
signatures of a part, and it takes a second to spoil the third. A band has more parts than a similar pair can
spoil, so the pair always shares a signature.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from tickloom.llm import arrays

_CELLS_PER_PART = 3
_SUBSETS = tuple(combinations(range(_CELLS_PER_PART), _CELLS_PER_PART - 1))
_MIN_DIFFERENCES_FOR_PART_MISMATCH = 2
# So many times the parts that the guarantee needs. The surplus lets a set ignore its most common signatures.
_SURPLUS = 1.25
_FIRST_BAND_TOP, _LEAST_BAND_RATIO = 4, 1.5


@dataclass(frozen=True)
class PartEnum:
    """Two sets of word shingles are similar if their intersection is ``threshold_pct`` percent of their union."""

    shingle_words: int = 5
    threshold_pct: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold_pct <= 100:
            raise ValueError(
                "shingle_words must be positive, and threshold_pct from 1 to 100"
            )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The distinct shingle hashes of each text, and their bounds. Too few words are one shingle."""
        data, byte_bounds = arrays.text_bytes(texts)
        is_capital = (data - np.uint8(ord("A")) < 26).view(np.uint8)
        words = arrays.Words.of(
            data + is_capital * np.uint8(ord("a") - ord("A")), byte_bounds
        )
        counts = np.diff(words.bounds)
        bounds = arrays.lengths_to_offsets(
            np.where(counts > 0, np.maximum(counts, self.shingle_words), 0)
        )
        padded = np.zeros(bounds[-1], np.uint64)
        padded[arrays.concat_ranges(bounds[:-1], counts)] = words.hashes()
        fits = arrays.window_fits(bounds, self.shingle_words)
        shingles = arrays.mix_hashes(
            arrays.window_hashes(padded, self.shingle_words)[fits]
        )
        shingle_bounds = arrays.lengths_to_offsets(
            np.maximum(np.diff(bounds) - self.shingle_words + 1, 0)
        )
        for start, end in pairwise(shingle_bounds.tolist()):
            shingles[start:end].sort()
        row = arrays.segment_ids(shingle_bounds)
        distinct = arrays.changes(row, shingles)
        return shingles[distinct], np.searchsorted(
            row[distinct], np.arange(len(bounds))
        )

    def similar(self, common: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        """Whether pairs with so many shingles in common and in total reach the threshold."""
        return 100 * common >= self.threshold_pct * (size_sums - common)

    def signatures(
        self, shingles: np.ndarray, bounds: np.ndarray, side: int
    ) -> tuple[np.ndarray, ...]:
        """Hash, set and part of each signature: in a set's own band (side 0), or in a smaller partner's (side 1)."""
        sizes = np.diff(bounds)
        tops = self._band_tops(sizes, side)
        part_counts = np.where(tops > 0, self._part_count(tops), 0)
        first_cells = _CELLS_PER_PART * arrays.lengths_to_offsets(part_counts)
        shingles = shingles[np.repeat(tops > 0, sizes)]
        sizes = np.where(tops > 0, sizes, 0)
        cell = (
            shingles % np.repeat(_CELLS_PER_PART * part_counts.astype(np.uint64), sizes)
        ).view(np.int64)
        cells = np.zeros(first_cells[-1], np.uint64)
        np.add.at(cells, np.repeat(first_cells[:-1], sizes) + cell, shingles)
        contents = cells.reshape(-1, _CELLS_PER_PART)[:, _SUBSETS].sum(axis=2).ravel()
        row = arrays.segment_ids(first_cells)
        place = arrays.concat_ranges(0, len(_SUBSETS) * part_counts)
        label = arrays.hash_pairs(tops[row].view(np.uint64), place.view(np.uint64))
        return arrays.hash_pairs(label, contents), row, place // len(_SUBSETS)

    def margins(self, sizes: np.ndarray, side: int) -> np.ndarray:
        """How many more differences it would take to spoil all of a set's signatures than a partner can have."""
        tops = self._band_tops(sizes, side)
        partners = tops if side else self._largest_partner(sizes)
        return _MIN_DIFFERENCES_FOR_PART_MISMATCH * self._part_count(
            tops
        ) - self._most_differences(sizes + partners)

    def _band_tops(self, sizes: np.ndarray, side: int) -> np.ndarray:
        """The greatest size in each set's band on that side; 0 where it has no such band."""
        ratio = max(100 / self.threshold_pct, _LEAST_BAND_RATIO)
        tops = [0, _FIRST_BAND_TOP]
        while tops[-1] < sizes.max(initial=0):
            tops.append(math.ceil(tops[-1] * ratio))
        own, lower = (
            np.take(tops, np.searchsorted(tops, n))
            for n in (sizes, -(-sizes * self.threshold_pct // 100))
        )
        return np.where(lower < own, lower, 0) if side else own

    def _part_count(self, tops: np.ndarray) -> np.ndarray:
        differences = self._most_differences(tops + self._largest_partner(tops))
        return (
            np.ceil(
                _SURPLUS * (differences + 1) / _MIN_DIFFERENCES_FOR_PART_MISMATCH
            ).astype(np.int64)
            + 1
        )

    def _largest_partner(self, sizes: np.ndarray) -> np.ndarray:
        return sizes * 100 // self.threshold_pct

    def _most_differences(self, size_sums: np.ndarray) -> np.ndarray:
        return size_sums * (100 - self.threshold_pct) // (100 + self.threshold_pct)
