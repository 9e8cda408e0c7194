"""Distributed suffix sorting by the difference cover modulo 3 (Kärkkäinen, Sanders and Burkhardt, J. ACM 2006).

1. The triples at positions 1 and 2 modulo 3, the *sample*, are sorted and replaced by their ranks.
2. These ranks form a reduced text two thirds as long, whose suffixes are ranked recursively.
3. Any two suffixes both reach a sample position at the same offset of at most two symbols, so the sample
   ranks are enough to merge all suffixes.

A text is stored as a table of blocks, and every sort is a distributed sample sort. Suffixes only need to be
sorted up to a given ``depth``, which each recursion level divides by three. The number of levels is therefore
independent of the text length, and suffixes that match up to that depth end up adjacent in arbitrary order.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tickloom.llm import arrays, census, parcels
from tickloom.llm.scratch import ScratchSpace

MOST_BUCKETS = 16_384

Columns = Sequence[np.ndarray]
# Prefix keys and the records to sort. A prefix key is one integer that orders any records whose keys differ.
ExtractedRecords = tuple[np.ndarray, Columns]
# Maps a block's record count to the indices to select: all of them, or a sample.
IndexSelector = Callable[[int], np.ndarray | slice]
RecordExtractor = Callable[[pa.Table, IndexSelector], ExtractedRecords]

# These records have more fields than plain hashes, so bucket capacity is divided by this factor.
_RECORD_WEIGHT = 4
_BUCKETS_PER_TASK = 24
_SAMPLES_PER_BUCKET = 32
# Each bucket reserves a rank range of this many times its expected size.
_RANK_HEADROOM = 12
_MAX_DIRECT_SORT_DEPTH = 4
# Suffixes are compared via sample suffixes whose triples extend up to this many symbols further.
_BLOCK_OVERLAP = 3
_LOOKUP_BITS = 18


@dataclass(frozen=True)
class BlockedText:
    """A materialized table with one ``block`` per row, holding about ``size`` symbols below ``2 ** bits``."""

    blocks: DataFrame
    size: int
    bits: int

    @property
    def task_cnt(self) -> int:
        """Number of tasks per stage, chosen to run in full waves and amortize task startup overhead."""
        cores = self.blocks.sparkSession.sparkContext.defaultParallelism
        bucket_cnt = _bucket_count(self.blocks, self.size)
        return min(
            math.ceil(bucket_cnt / _RECORD_WEIGHT),
            cores * math.ceil(bucket_cnt / _BUCKETS_PER_TASK / cores),
        )

    def by_address(self, df: DataFrame) -> GroupedData:
        """Repartition parcels or blocks into ``task_cnt`` partitions and group them by ``address``."""
        return df.repartition(self.task_cnt, "address").groupBy("address")


def max_text_length(df: DataFrame) -> int:
    """Return the maximum text length one sort can handle within the session's bucket size limit."""
    return MOST_BUCKETS * census.get_records_per_bucket(df) // _RECORD_WEIGHT


def block(block_index: int, symbols: np.ndarray) -> pa.RecordBatch:
    """Pack symbols into a zero-padded parcel of triples. Suffixes never cross block boundaries."""
    padded = np.pad(symbols, (0, _BLOCK_OVERLAP + -len(symbols) % 3))
    return parcels.pack(block_index, list(padded.reshape(-1, 3).T))


def visit_in_order(
    text: BlockedText,
    depth: int,
    select_suffixes: Callable[[pa.Table, np.ndarray], Columns],
    visit: Callable[..., list[pa.RecordBatch]],
    scratch: ScratchSpace,
) -> DataFrame:
    """Sort suffixes by their first ``depth`` symbols and call ``visit`` on each range of the suffix array.

    ``select_suffixes(row, symbols)`` returns the positions of a block's suffixes to sort, which must be at least
    ``depth`` long, followed by any payload columns. ``visit`` receives the payload columns in suffix order and
    returns the output parcels.
    """
    bits = text.bits

    def extract_records(row: pa.Table, selector: IndexSelector) -> ExtractedRecords:
        symbols, ranks = _symbols_and_ranks(row)
        positions, *payload = _select_records(select_suffixes(row, symbols), selector)
        # Ranks are not routed back to these positions, and merging needs only their residue.
        return _prefix_keys(symbols, bits, depth)[positions], [
            positions % 3,
            *_merge_keys(symbols, ranks, positions),
            *payload,
        ]

    def visit_bucket(
        first_rank: int, local_ranks: np.ndarray, records: Columns
    ) -> list[pa.RecordBatch]:
        order = arrays.sort_order(local_ranks)
        return visit(*(column.take(order) for column in records[5:-1]))

    return _sample_sort(
        _with_sample_ranks(text, depth, scratch),
        extract_records,
        _merge_ranks,
        visit_bucket,
    )


def _with_sample_ranks(
    text: BlockedText, depth: int, scratch: ScratchSpace
) -> BlockedText:
    """Add two fields to each triple with the ranks of its sample suffixes. Drops the input table."""

    def attach_ranks(row: pa.Table, rank_parcels: pa.Table) -> pa.Table:
        triples = parcels.unpack(row)
        ranked = parcels.pack(
            _block_index(row),
            [
                *triples,
                *_scatter_to_array(rank_parcels, 2 * len(triples[0])).reshape(2, -1),
            ],
        )
        return pa.table(
            [*ranked.columns, *row.columns[ranked.num_columns :]], row.column_names
        )

    with ScratchSpace() as recursion_scratch:
        ranks = _suffix_ranks(
            _build_reduced_text(text, recursion_scratch),
            math.ceil(depth / 3),
            recursion_scratch,
        )
        cogrouped = text.by_address(text.blocks).cogroup(text.by_address(ranks))
        ranked = scratch.table(cogrouped.applyInArrow(attach_ranks, text.blocks.schema))
    scratch.drop(text.blocks)
    return replace(text, blocks=ranked)


def _build_reduced_text(text: BlockedText, scratch: ScratchSpace) -> BlockedText:
    """Reduce each block to the lexicographic names of its triples at 1 modulo 3, followed by those at 2."""
    sample = replace(text, size=math.ceil(text.size * 2 / 3))
    bits = text.bits

    def extract_triples(row: pa.Table, selector: IndexSelector) -> ExtractedRecords:
        first, second, third = parcels.unpack(row)
        next_first = np.append(first[1:], 0)
        next_second = np.append(second[1:], 0)
        halves = ((second, third), (third, next_first), (next_first, next_second))
        positions, *triples = _select_records(
            [np.arange(2 * len(first)), *map(np.concatenate, halves)], selector
        )
        return triples[0], [positions, *triples]

    def bit_pack_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            _, (_, first, second, third) = extract_triples(row, _select_all)
            yield block(_block_index(row), (first << bits | second) << bits | third)

    def assemble_block(rank_parcels: pa.Table) -> pa.Table:
        return pa.table(
            block(
                _block_index(rank_parcels),
                _scatter_to_array(
                    rank_parcels, rank_parcels["record_cnt"].to_numpy().sum()
                ),
            )
        )

    # Bit-packing preserves order, so triples that fit into one integer need no sort.
    if 3 * bits < 64:
        return BlockedText(
            scratch.table(text.blocks.mapInArrow(bit_pack_triples, parcels.SCHEMA)),
            sample.size,
            3 * bits,
        )
    triple_ranks = sample.by_address(
        _sample_sort(sample, extract_triples, _tuple_ranks, _route_ranks_to_blocks)
    )
    return BlockedText(
        scratch.table(triple_ranks.applyInArrow(assemble_block, parcels.SCHEMA)),
        sample.size,
        63,
    )


def _suffix_ranks(text: BlockedText, depth: int, scratch: ScratchSpace) -> DataFrame:
    """Rank all suffixes of at least ``depth`` symbols, returning (position, rank) parcels keyed by block."""
    bits = text.bits

    def extract_tuples(row: pa.Table, selector: IndexSelector) -> ExtractedRecords:
        symbols = np.column_stack(parcels.unpack(row)).ravel()
        positions = np.arange(max(len(symbols) - depth + 1, 0))
        # Random tie-breaking lets the outer recursion levels spread many equal suffixes across buckets.
        tiebreakers = np.random.default_rng(_block_index(row)).integers(
            0, 1 << 16, len(positions)
        )
        records = _select_records(
            [
                positions,
                *(symbols[i : i + len(positions)] for i in range(depth)),
                tiebreakers,
            ],
            selector,
        )
        return records[1], records

    def extract_suffixes(row: pa.Table, selector: IndexSelector) -> ExtractedRecords:
        symbols, ranks = _symbols_and_ranks(row)
        (positions,) = _select_records(
            [np.arange(max(len(symbols) - depth - _BLOCK_OVERLAP + 1, 0))], selector
        )
        return _prefix_keys(symbols, bits, depth)[positions], [
            positions,
            *_merge_keys(symbols, ranks, positions),
        ]

    if depth <= _MAX_DIRECT_SORT_DEPTH:
        return _sample_sort(text, extract_tuples, _tuple_ranks, _route_ranks_to_blocks)
    return _sample_sort(
        _with_sample_ranks(text, depth, scratch),
        extract_suffixes,
        _merge_ranks,
        _route_ranks_to_blocks,
    )


def _select_all(count: int) -> slice:
    return slice(count)


def _select_records(columns: Columns, selector: IndexSelector) -> Columns:
    indices = selector(len(columns[0]))
    return [column[indices] for column in columns]


def _symbols_and_ranks(row: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    *triples, mod1_ranks, mod2_ranks = parcels.unpack(row)
    return (
        np.column_stack(triples).ravel(),
        np.column_stack([mod1_ranks, mod2_ranks]).ravel(),
    )


def _prefix_keys(symbols: np.ndarray, bits: int, depth: int) -> np.ndarray:
    """Pack as many leading symbols of each suffix as fit into one integer, up to ``depth``."""
    keys = symbols
    key_len = 1
    target_len = min(63 // bits, depth)
    while key_len < target_len:
        step = min(key_len, target_len - key_len)
        keys = keys[:-step] << step * bits | keys[step:]
        key_len = key_len + step
    return keys


def _merge_keys(
    symbols: np.ndarray, sample_ranks: np.ndarray, positions: np.ndarray
) -> Columns:
    """Return each suffix's first two symbols and the ranks of the first two sample suffixes it contains."""
    sample_idx = positions * 2 // 3
    return [
        symbols.take(positions),
        symbols[1:].take(positions),
        sample_ranks.take(sample_idx),
        sample_ranks[1:].take(sample_idx),
    ]


def _merge_ranks(records: Columns) -> np.ndarray:
    """Rank each suffix by summing the number of suffixes that sort before it in each of the three residue classes."""
    positions, first, second, rank1, rank2 = records[:5]
    residue = (positions % 3).astype(np.int8)
    ranks = np.zeros(len(positions), np.int64)
    sort_keys = {
        (1, 2): [rank1],
        (0, 1): [first, np.where(residue, rank2, rank1)],
        (2, 0): [first, second, rank2],
    }
    for (left, right), columns in sort_keys.items():
        indices = np.flatnonzero((residue == left) | (residue == right))
        merged = indices.take(
            arrays.sort_order(*(column.take(indices) for column in columns))
        )
        is_left = residue.take(merged) == left
        np.add.at(
            ranks,
            merged,
            np.where(is_left, np.arange(len(merged)), arrays.running_count(is_left)),
        )
    return ranks


def _tuple_ranks(records: Columns) -> np.ndarray:
    return arrays.dense_ranks(*records[1:])


def _route_ranks_to_blocks(
    first_rank: int, local_ranks: np.ndarray, records: Columns
) -> list[pa.RecordBatch]:
    return [parcels.pack(records[-1], [records[0], first_rank + local_ranks])]


def _bucket_count(blocks: DataFrame, size: int) -> int:
    return min(
        math.ceil(size * _RECORD_WEIGHT / census.get_records_per_bucket(blocks)),
        MOST_BUCKETS,
    )


def _sample_sort(
    text: BlockedText,
    extract: RecordExtractor,
    place: Callable[[Columns], np.ndarray],
    emit: Callable[[int, np.ndarray, Columns], list[pa.RecordBatch]],
) -> DataFrame:
    """Range-partition the records extracted from all blocks into buckets and call ``emit`` on each bucket.

    ``place`` ranks any set of records relative to each other. ``emit`` receives the bucket's first global rank,
    those local ranks, and the records with their block index as the last column. Records equal to a splitter
    need no sorting, so they go to a separate bucket that is salted across many tasks.
    """
    blocks = text.blocks.coalesce(text.task_cnt)
    size = text.size
    bucket_cnt = _bucket_count(blocks, size)
    splitters = (
        _sample_splitters(blocks, extract, place, bucket_cnt, size)
        if bucket_cnt > 1
        else None
    )
    ranks_per_bucket = _RANK_HEADROOM * max(size // bucket_cnt, _SAMPLES_PER_BUCKET**2)

    def partition_records(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            (prefix_keys, records), block_index = extract(
                row, _select_all
            ), _block_index(row)
            packed = parcels.pack(
                _buckets(prefix_keys, records, *splitters, place) if splitters else 0,
                [*records, block_index],
            )
            buckets = packed["address"].to_numpy()
            addresses = buckets * bucket_cnt + (buckets & 1) * (
                hash((block_index,)) % bucket_cnt
            )
            yield packed.set_column(0, "address", pa.array(addresses))

    def sort_bucket(group_key: tuple, bucket: pa.Table) -> pa.Table:
        records = parcels.unpack(bucket)
        local_ranks = place(records[:-1])
        if splitters and local_ranks.max() >= ranks_per_bucket:
            raise OverflowError(
                f"a bucket of {len(local_ranks)} records is far larger than its sample suggested"
            )
        return pa.Table.from_batches(
            emit(
                group_key[0].as_py() // bucket_cnt * ranks_per_bucket,
                local_ranks,
                records,
            )
        )

    return text.by_address(
        blocks.mapInArrow(partition_records, parcels.SCHEMA)
    ).applyInArrow(sort_bucket, parcels.SCHEMA)


def _sample_splitters(
    blocks: DataFrame,
    extract: RecordExtractor,
    place: Callable,
    bucket_cnt: int,
    size: int,
) -> ExtractedRecords | None:
    """Select evenly spaced splitters from a random sample whose size depends only on the capped bucket count."""
    fraction = min(_SAMPLES_PER_BUCKET * bucket_cnt / size, 1)

    def sample_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            rng = np.random.default_rng([_block_index(row), 1])
            prefix_keys, records = extract(
                row,
                lambda count: rng.choice(
                    count, rng.binomial(count, fraction), replace=False
                ),
            )
            yield parcels.pack(0, [prefix_keys, *records])

    sampled = blocks.mapInArrow(sample_records, parcels.SCHEMA).toArrow()
    if sampled["record_cnt"].to_numpy().sum() <= _SAMPLES_PER_BUCKET:
        return None
    prefix_keys, *records = parcels.unpack(sampled)
    ranks = place(records)
    splitter_idx = arrays.sort_order(ranks)[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET]
    splitter_idx = splitter_idx[arrays.changes(ranks[splitter_idx])]
    return prefix_keys[splitter_idx], [column[splitter_idx] for column in records]


def _buckets(
    prefix_keys: np.ndarray,
    records: Columns,
    cuts: np.ndarray,
    splitters: Columns,
    place: Callable,
) -> np.ndarray:
    """Return each record's bucket: twice the number of smaller splitters, plus one if it equals the next."""
    buckets, tied_idx = _buckets_by_prefix(prefix_keys, cuts)
    ranks = place(
        [
            np.concatenate([splitter_col, record_col[tied_idx]])
            for splitter_col, record_col in zip(splitters, records)
        ]
    )
    cuts, ranks = np.sort(ranks[: len(cuts)]), ranks[len(cuts) :]
    buckets[tied_idx] = np.searchsorted(cuts, ranks, "left") + np.searchsorted(
        cuts, ranks, "right"
    )
    return buckets


def _buckets_by_prefix(
    prefix_keys: np.ndarray, cuts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return twice the number of cut points below each prefix key, and the indices of keys equal to a cut point.

    A lookup table on the high bits resolves most keys. Only keys that share those bits with a cut point need
    a binary search.
    """
    shift = max(int(cuts[-1]).bit_length() - _LOOKUP_BITS, 0)
    slots = cuts >> shift
    lookup = np.repeat(
        2 * np.arange(len(cuts) + 1, dtype=np.int32),
        np.diff(slots, prepend=0, append=slots[-1] + 2),
    )
    lookup[slots] = -1
    buckets = lookup.take(prefix_keys >> shift, mode="clip")
    unresolved_idx = np.flatnonzero(buckets < 0)
    prefix_keys = prefix_keys.take(unresolved_idx)
    insertion_idx = np.searchsorted(cuts, prefix_keys)
    buckets[unresolved_idx] = 2 * insertion_idx
    return buckets, unresolved_idx.compress(
        cuts.take(insertion_idx, mode="clip") == prefix_keys
    )


def _scatter_to_array(packed: pa.Table, length: int) -> np.ndarray:
    """Scatter (position, value) parcels into a dense array, filling missing positions with 0."""
    result = np.zeros(length + 1, np.int64)
    if len(packed):
        positions, values = parcels.unpack(packed)
        result[np.minimum(positions, length)] = values
    return result[:length]


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    return (pa.table(batch.slice(i, 1)) for batch in batches for i in range(len(batch)))


def _block_index(row: pa.Table) -> int:
    return row["address"][0].as_py()
