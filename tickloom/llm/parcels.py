"""Bit-packed serialization for shuffling billions of small integer records without one Spark row each.

A task packs its records for one ``address`` (the shuffle key) into a single row, called a block. Columns use
frame-of-reference encoding: offsets from a base value at the minimum bit width. Group by address to shuffle them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tickloom.llm import arrays

SCHEMA = "address long, record_cnt long, widths binary, bases binary, records binary"

# Regrouping is not worth the cost when runs of the same address already average at least this length.
_LONG_RUN_LENGTH = 64
# Number of records converted at a time, chosen so that all their fields fit in the CPU cache.
_CACHE_BLOCK_RECORDS = 1 << 14
# Fields are read as 64-bit words, so a read may extend past the last record.
_PADDING = bytes(8)


def pack(
    addresses: np.ndarray | int, columns: Sequence[np.ndarray | int]
) -> pa.RecordBatch:
    """Pack records into blocks by address, preserving input order. Any column but the first may be a scalar."""
    positions, bounds, addresses = _group_by_address(addresses, len(columns[0]))
    (bases, widths), counts = zip(*map(_base_and_width, columns)), np.diff(bounds)
    record_size = _record_bytes(widths)
    records = np.empty(bounds[-1] * record_size, np.uint8)
    for start in range(0, bounds[-1] if record_size else 0, _CACHE_BLOCK_RECORDS):
        rows = slice(start, min(start + _CACHE_BLOCK_RECORDS, bounds[-1]))
        words = _pack_words(
            [column[rows] if np.ndim(column) else column for column in columns],
            bases,
            widths,
        )
        packed = _as_records(words, rows.stop - start, record_size)
        # Scattering whole records causes far fewer cache misses than gathering each field in sorted order.
        if positions is None:
            records.view(packed.dtype)[rows] = packed
        else:
            records.view(packed.dtype).put(positions[rows], packed)
    return pa.record_batch(
        {
            "address": addresses,
            "record_cnt": counts,
            "widths": pa.repeat(bytes(widths), len(counts)),
            "bases": pa.repeat(np.array(bases, "<i8").tobytes(), len(counts)),
            "records": arrays.binary_array(records, bounds * record_size),
        }
    )


def unpack(blocks: pa.Table) -> list[np.ndarray]:
    """Decode one or more blocks into int64 columns, preserving record order within each block."""
    blocks_by_widths = defaultdict(list)
    for widths, *block in zip(
        *(
            blocks[name].to_numpy()
            for name in ("widths", "record_cnt", "bases", "records")
        )
    ):
        blocks_by_widths[widths].append(block)
    total = blocks["record_cnt"].to_numpy().sum()
    offset = 0
    columns = [np.empty(total, np.int64) for _ in next(iter(blocks_by_widths), b"")]
    for widths, group in blocks_by_widths.items():
        counts, bases, records = zip(*group)
        bases = np.frombuffer(b"".join(bases), "<i8").reshape(len(group), -1)
        data = b"".join([*records, _PADDING])
        rows, counts = slice(offset, offset := offset + sum(counts)), np.array(counts)
        _unpack_fields(
            data, widths, into=[column[rows].view(np.uint64) for column in columns]
        )
        for column_idx in np.flatnonzero(bases.any(axis=0)):
            columns[column_idx][rows] += np.repeat(bases[:, column_idx], counts)
    return columns


def _group_by_address(
    addresses: np.ndarray | int, count: int
) -> tuple[np.ndarray | None, np.ndarray, np.ndarray]:
    """Return the records' target positions (None if they are not reordered), group bounds and group addresses."""
    if np.ndim(addresses) == 0 or count == 0:
        bounds = np.unique([0, count])
        return None, bounds, np.full(len(bounds) - 1, addresses, np.int64)
    if (
        np.count_nonzero(is_run_start := arrays.changes(addresses)) * _LONG_RUN_LENGTH
        <= count
    ):
        run_starts = np.flatnonzero(is_run_start)
        return (
            None,
            np.append(run_starts, count),
            addresses[run_starts].astype(np.int64),
        )
    min_address = int(addresses.min())
    if int(addresses.max()) - min_address < 2**16:
        offsets = (addresses - min_address).astype(np.uint16)
        order = np.argsort(offsets, kind="stable")
        sizes = np.bincount(offsets)
        bounds = arrays.lengths_to_offsets(sizes[sizes > 0])
    else:
        order = arrays.sort_order(addresses)
        bounds = np.append(np.flatnonzero(arrays.changes(addresses[order])), count)
    return (
        arrays.restore_order(np.arange(count), order),
        bounds,
        addresses[order[bounds[:-1]]].astype(np.int64),
    )


def _base_and_width(column: np.ndarray | int) -> tuple[int, int]:
    """Return the base and bit width. Unless the minimum saves bits, use base 0 to skip a pass in pack and unpack."""
    values = _as_int64(column)
    min_value, max_value = (
        (int(values.min()), int(values.max())) if values.size else (0, 0)
    )
    width = (max_value - min_value).bit_length()
    return 0 if min_value >= 0 and max_value.bit_length() == width else min_value, width


def _as_int64(column: np.ndarray | int) -> np.ndarray:
    values = np.asarray(column)
    return (
        values.view(np.int64)
        if values.dtype == np.uint64
        else values.astype(np.int64, copy=False)
    )


def _record_bytes(widths: Sequence[int]) -> int:
    return (sum(widths) + 7) // 8


def _pack_words(
    columns: Sequence[np.ndarray | int], bases: Sequence[int], widths: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield one 64-bit word per record at a time, starting from the first column's least significant bit."""
    word, used_bits = None, 0
    for column, base, width in zip(columns, bases, widths):
        if not width:
            continue
        field = (_as_int64(column) - base if base else _as_int64(column)).view(
            np.uint64
        )
        shifted = field << np.uint64(used_bits)
        word = np.bitwise_or(word, shifted, out=word) if used_bits else shifted
        used_bits = used_bits + width
        if used_bits >= 64:
            yield word
            used_bits -= 64
            word = field >> np.uint64(width - used_bits) if used_bits else None
    if used_bits:
        yield word


def _as_records(
    words: Iterator[np.ndarray], count: int, record_size: int
) -> np.ndarray:
    """Return the first ``record_size`` bytes of each record's words as a single NumPy void element."""
    records = np.empty((count, record_size), np.uint8)
    offset = 0
    for word in words:
        bytes_to_copy = min(record_size - offset, 8)
        for step in (step for step in (8, 4, 2, 1) if bytes_to_copy & step):
            part = word.astype("<u8", copy=False).view(f"<u{step}")[
                offset % 8 // step :: 8 // step
            ]
            records[:, offset : offset + step].view(f"<u{step}")[:, 0] = part
            offset += step
    return records.view(f"V{record_size}").ravel()


def _unpack_fields(data: bytes, widths: bytes, into: Sequence[np.ndarray]) -> None:
    record_size = _record_bytes(widths)
    for start in range(0, len(into[0]), _CACHE_BLOCK_RECORDS):
        for column, width, first_bit in zip(
            into, widths, accumulate(widths, initial=8 * record_size * start)
        ):
            field, (offset, shift) = column[
                start : start + _CACHE_BLOCK_RECORDS
            ], divmod(first_bit, 8)
            np.right_shift(
                np.ndarray(len(field), "<u8", data, offset, record_size),
                np.uint64(shift),
                out=field,
            )
            if shift + width > 64:
                field |= np.ndarray(
                    len(field), "<u8", data, offset + 8, record_size
                ) << np.uint64(64 - shift)
            field &= np.uint64(2**width - 1)
