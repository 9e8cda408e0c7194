"""Array arithmetic for the inside of tasks. Many texts lie end to end, and ``bounds`` says where each begins."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20
CACHE_BLOCK_ITEMS = 1 << 15

# Odd multipliers of the SplitMix64 generator.
_SPREAD = np.uint64(0xBF58476D1CE4E5B9)
_STIR = np.uint64(0x94D049BB133111EB)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def release_memory() -> None:
    """Hand back what this worker process has freed but its allocators still hold, as it outlives its tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def split_batches(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``size`` bytes of ``text``, which bounds a task's memory."""
    release_memory()
    for batch in batches:
        filled = np.cumsum(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), dtype=np.int64
        )
        for begin, end in pairwise(
            [*np.flatnonzero(changes(filled // size)), batch.num_rows]
        ):
            yield batch.slice(begin, end - begin)
    release_memory()


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and their bounds. Null counts as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The reverse of ``text_bytes``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """One list of values per pair of neighbouring bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def list_values(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The reverse of ``list_array``. Null counts as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of the given lengths begin, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """For each item, the number of the run that holds it."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_ids_at(items: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For some items, the number of the run that holds each."""
    return np.searchsorted(bounds, items, "right") - 1


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integer ranges with these starts and lengths, end to end."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def count_per_segment(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The number of true flags in each run."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), bounds))


def window_fits(bounds: np.ndarray, length: int) -> np.ndarray:
    """For each item, whether a window of ``length`` items that starts there stays inside its run."""
    sizes = np.diff(bounds)
    fitting = np.maximum(sizes - length + 1, 0)
    return np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([fitting, sizes - fitting]).ravel(),
    )


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` items, whether one of the ranges, which may overlap or stick out, holds it."""
    starts, ends = merge_ranges(starts.clip(0, size), ends.clip(0, size))
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 1, np.diff(edges))


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of ranges as sorted ranges that neither overlap nor touch."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > ends[:-1]
    return starts[opens], ends[np.roll(opens, -1)]


def find_true_runs(
    flags: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the longest runs of true flags that cross no bound."""
    joined = np.zeros(len(flags) + 1, bool)
    joined[1:-1] = flags[1:] & flags[:-1]
    joined[bounds] = False
    return np.flatnonzero(flags & ~joined[:-1]), np.flatnonzero(flags & ~joined[1:]) + 1


def changes(*columns: np.ndarray) -> np.ndarray:
    """For each row, whether it is the first or differs from the row before it."""
    differs = np.zeros(len(columns[0]), bool)
    differs[:1] = True
    for column in columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def running_count(flags: np.ndarray) -> np.ndarray:
    """For each item, the number of true flags up to it. Widening them first is faster than ``flags.cumsum()``."""
    counts = flags.astype(np.int64)
    return counts.cumsum(out=counts)


def restore_order(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Put values that follow a ``sort_order`` back into the order of its input."""
    restored = np.empty_like(values)
    restored[order] = values
    return restored


def sort_order(*columns: np.ndarray) -> np.ndarray:
    """The stable order that sorts rows of integers, first column first.

    Sorting plain values is several times faster than sorting indexes. So the rows' bits are sorted in digits,
    least significant first, that leave room for the index in the same 64 bits. A short last digit is counted out.
    """
    index_bits = len(columns[0]).bit_length()
    index = np.arange(len(columns[0]), dtype=np.uint64)
    order = None
    for digit, bits in _radix_digits(columns, 64 - index_bits):
        if bits <= 16:
            short = digit.astype(np.uint16)
            step = np.argsort(
                short if order is None else short.take(order), kind="stable"
            )
        else:
            packed = digit if order is None else digit.take(order)
            packed <<= np.uint64(index_bits)
            packed |= index
            packed.sort()
            packed &= np.uint64(2**index_bits - 1)
            step = packed.view(np.int64)
        order = step if order is None else order.take(step)
    return index.view(np.int64) if order is None else order


def dense_ranks(*columns: np.ndarray) -> np.ndarray:
    """For each row of integers, the number of distinct smaller rows."""
    order = sort_order(*columns)
    return restore_order(
        running_count(changes(*(column.take(order) for column in columns))) - 1, order
    )


def _radix_digits(
    columns: tuple[np.ndarray, ...], digit_bits: int
) -> Iterator[tuple[np.ndarray, int]]:
    """The bits in which rows differ, from the last column on, as new arrays with their number of valid bits."""
    digit, filled = None, 0
    for column in reversed(columns if len(columns[0]) else ()):
        least = column.min()
        if not (width := (int(column.max()) - int(least)).bit_length()):
            continue
        rest = column.astype(np.uint64)
        rest -= least.astype(np.uint64)
        while width:
            taken = min(digit_bits - filled, width)
            part = rest
            rest = rest >> np.uint64(taken) if taken < width else None
            if filled:
                part <<= np.uint64(filled)
                part |= digit
            digit = part
            filled = filled + taken
            width = width - taken
            if filled == digit_bits:
                yield digit, filled
                filled = 0
    if filled:
        yield digit, filled


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit values in which every bit depends on all others."""
    hashes = (hashes ^ hashes >> np.uint64(30)) * _SPREAD
    hashes ^= hashes >> np.uint64(27)
    hashes *= _STIR
    hashes ^= hashes >> np.uint64(31)
    return hashes


def hash_pairs(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    """A 64-bit hash of each ordered pair of hashes."""
    return mix_hashes(left * _STEP + right)


def window_hashes(items: np.ndarray, length: int) -> np.ndarray:
    """A polynomial hash of the ``length`` bytes or hashes at each position; 0 where the items end too soon.

    The high bits are the good ones. The sums are made in runs short enough to stay in the processor's cache.
    """
    hashes = np.zeros(len(items), np.uint64)
    run = min(len(items), CACHE_BLOCK_ITEMS + length - 1)
    powers, inverses = (
        np.full(run, base, np.uint64).cumprod()
        for base in (_STEP, pow(int(_STEP), -1, 2**64))
    )
    sums = np.zeros(run + 1, np.uint64)
    for start in range(0, len(items) - length + 1, CACHE_BLOCK_ITEMS):
        part = items[start : start + run]
        np.cumsum(part * powers[: len(part)], out=sums[1 : len(part) + 1])
        count = len(part) - length + 1
        np.multiply(
            sums[length : length + count] - sums[:count],
            inverses[:count],
            out=hashes[start : start + count],
        )
    return hashes


def is_space(data: np.ndarray) -> np.ndarray:
    """For each byte, whether it is ASCII white space."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def dictionary_encode_slices(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.DictionaryArray:
    """Ascending, separate slices of ``data``, as their distinct values and an index into those."""
    with_gaps = binary_array(
        data, np.append(np.column_stack([starts, ends]), len(data))
    )
    return with_gaps.take(np.arange(len(starts)) * 2).dictionary_encode()


@dataclass(frozen=True)
class Bytes:
    """The bytes of many texts, for code that counts either in bytes or in ``Words``."""

    data: np.ndarray
    bounds: np.ndarray

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return starts, ends


@dataclass(frozen=True)
class Words:
    """The words of many texts: their byte ranges in ``data``, and the ``bounds`` of the texts counted in words."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, byte_bounds: np.ndarray) -> Words:
        starts, ends = find_true_runs(~is_space(data), byte_bounds)
        return cls(data, starts, ends, np.searchsorted(starts, byte_bounds))

    def byte_ranges(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Where ranges of words lie in ``data``."""
        return self.starts[starts], self.ends[ends - 1]

    def codes(self) -> np.ndarray:
        """Small integers that are equal exactly for equal words, valid among these texts only."""
        return dictionary_encode_slices(
            self.data, self.starts, self.ends
        ).indices.to_numpy()

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of each word, the same in every task."""
        numbered = dictionary_encode_slices(self.data, self.starts, self.ends)
        distinct = numbered.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct, [seed] * len(distinct)),
            np.uint64,
            len(distinct),
        )
        return hashes[numbered.indices.to_numpy()]
