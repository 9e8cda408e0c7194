"""Cross-document passage deduplication using recompression.

Recompression (Jeż, J. ACM 63(1), 2016) rewrites a text level by level. Run compression replaces each run of equal
symbols with a new symbol. Pair compression partitions the alphabet into left and right symbols and replaces each
adjacent left-right pair with a new symbol. Both steps are local, so identical passages produce the same symbols
except near their boundaries. A symbol's ``name`` is a hash of the symbols it replaces, so it is consistent across
the corpus without a global dictionary shared by all tasks.

Each Spark pass recompresses the candidate segments and counts their high-level symbols globally. A window can be
a duplicate only if all symbols in its interior are shared. The next pass partitions the alphabet differently to
prune false positives left by the previous one. The remaining windows are verified individually.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from tickloom.functions.columns import project
from tickloom.llm import arrays, census, repeats
from tickloom.llm.scratch import ScratchSpace, materialize

_LEVELS = 12
# A symbol is high-level if it covers at least this fraction of a window.
_HIGH_LEVEL_SHARE = 0.1
_BYTES_PER_WORD = 6


class _Symbols(NamedTuple):
    """The symbols of one recompression level. Each is fully determined by the words from ``begin`` to ``end``."""

    name: np.ndarray
    words: np.ndarray
    begin: np.ndarray
    end: np.ndarray


def remove_repeated_passages(docs: DataFrame, window_words: int = 50) -> DataFrame:
    """Remove every word in a window of ``window_words`` words that also occurs in a document with a smaller id.

    Returns per document ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as word offsets, and the
    remaining ``text`` with whitespace preserved. Windows are matched across the whole input and compared by
    their words alone, using hashes of more than 100 bits. Duplicates within a single document are retained.

    Null and empty texts have zero words and produce an empty text. Rows are deduplicated with ``deduplicate_by_id``,
    other columns are ignored, and empty input produces empty output.
    """
    windows = repeats.Windows(arrays.Words.of, window_words)
    documents = repeats.documents_to_segments(docs)

    def filter_by_shared_symbols(segments: DataFrame, seed: int) -> DataFrame:
        extract_symbols = partial(
            high_level_symbols, window_words=window_words, seed=seed
        )
        return windows.narrow(
            segments,
            extract_symbols,
            _BYTES_PER_WORD * max(_HIGH_LEVEL_SHARE * window_words, 1),
        )

    with ScratchSpace() as scratch:
        segments, duplicates = repeats.split_exact_duplicates(
            scratch.table(filter_by_shared_symbols(documents, 1)), "doc_id", scratch
        )
        segments = scratch.table(filter_by_shared_symbols(segments, 2))
        hash_windows = partial(_hash_distinct_windows, window_words=window_words)
        verified = windows.narrow(
            segments,
            hash_windows,
            _BYTES_PER_WORD,
            census.select_seen_in_earlier_document,
        )
        spans = materialize(
            verified.select(*repeats.SPAN_COLUMNS).union(duplicates),
            "repeated-passages",
        )
    deduplicated = windows.cut(documents, spans)
    return project(
        deduplicated,
        "doc_id",
        "n_units AS n_words",
        "n_removed",
        "spans",
        text="string(kept)",
    )


def high_level_symbols(
    words: arrays.Words, window_words: int, seed: int
) -> repeats.Landmarks:
    """Recompress texts and return the high-level symbols that lie in the interior of at least one window."""
    positions = np.arange(words.bounds[-1], dtype=np.int32)
    symbols, candidates = (
        _Symbols(words.hashes(seed), np.ones_like(positions), positions, positions + 1),
        [],
    )
    for level in range(_LEVELS):
        for compress in (_compress_runs, _compress_pairs):
            symbols, is_new = compress(symbols, level)
            high_level_idx = np.flatnonzero(
                is_new & (symbols.words >= _HIGH_LEVEL_SHARE * window_words)
            )
            candidates.append([column[high_level_idx] for column in symbols])
    hashes, _, begin, end = map(np.concatenate, zip(*candidates))
    # The texts were concatenated for recompression, so a symbol is valid only if its context lies within one text.
    row_ids = arrays.segment_ids_at(begin, words.bounds)
    interior_idx = np.flatnonzero(
        (end <= words.bounds[row_ids + 1]) & (end - begin <= window_words)
    )
    order = interior_idx[arrays.sort_order(row_ids[interior_idx])]
    landmark_ids = np.arange(len(order))
    return repeats.Landmarks(
        hashes[order],
        np.zeros_like(order),
        row_ids[order],
        landmark_ids,
        end[order] - window_words,
        begin[order],
    )


def _compress_runs(symbols: _Symbols, level: int) -> tuple[_Symbols, np.ndarray]:
    """Replace each run of equal symbols with one symbol. Run boundaries depend on the neighbours on both sides."""
    starts = np.flatnonzero(arrays.changes(symbols.name))
    lengths = np.diff(starts, append=len(symbols.name))
    hashes, is_run = symbols.name[starts], lengths > 1
    hashes[is_run] = arrays.hash_pairs(
        hashes[is_run], lengths[is_run].astype(np.uint64)
    )
    return (
        _build_next_level(symbols, starts, hashes, starts - 1, starts + lengths),
        is_run,
    )


def _compress_pairs(symbols: _Symbols, level: int) -> tuple[_Symbols, np.ndarray]:
    """Merge left-right pairs. An unpaired symbol still depends on the neighbour it could have paired with."""
    is_left = symbols.name & np.uint64(1 << level) != 0
    is_second = np.zeros(len(is_left) + 1, bool)
    is_second[1:-1] = is_left[:-1] & ~is_left[1:]
    starts = np.flatnonzero(~is_second[:-1])
    hashes = symbols.name[starts]
    is_pair = is_second[starts + 1]
    start_is_left = is_left[starts]
    pair_idx = np.flatnonzero(is_pair)
    hashes[pair_idx] = arrays.hash_pairs(
        hashes[pair_idx], symbols.name[starts[pair_idx] + 1]
    )
    return (
        _build_next_level(
            symbols, starts, hashes, starts - 1 + start_is_left, starts + start_is_left
        ),
        is_pair,
    )


def _build_next_level(
    symbols: _Symbols,
    starts: np.ndarray,
    hashes: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
) -> _Symbols:
    """Build the next level, whose symbols begin at ``starts`` and depend on the current symbols ``first`` to ``last``."""
    begin = np.append(symbols.begin, np.int32(-1))[first]
    end = np.append(symbols.end, symbols.end[-1:] + 1)[last]
    return _Symbols(
        hashes, np.add.reduceat(symbols.words, starts, dtype=np.int32), begin, end
    )


def _hash_distinct_windows(words: arrays.Words, window_words: int) -> repeats.Landmarks:
    """Fingerprint each text's distinct windows with two independent hashes."""
    starts = np.flatnonzero(arrays.window_fits(words.bounds, window_words))
    hashes, checks = (
        arrays.window_hashes(words.hashes(seed), window_words)[starts]
        for seed in (0, 1)
    )
    row_ids = arrays.segment_ids_at(starts, words.bounds)
    order = arrays.sort_order(row_ids, hashes)
    is_new = arrays.changes(row_ids[order], hashes[order], checks[order])
    distinct = order[is_new]
    landmark_ids = arrays.restore_order(np.cumsum(is_new) - 1, order)
    return repeats.Landmarks(
        arrays.mix_hashes(hashes[distinct]),
        checks[distinct],
        row_ids[distinct],
        landmark_ids,
        starts,
        starts,
    )
