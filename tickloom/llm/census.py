"""Distributed detection of the few duplicates among the hashes extracted from a corpus.

Tasks extract records from a few megabytes of text at a time and first run the selector map-side. Only one or
two representatives per hash are shuffled to that hash's bucket for comparison across tasks. The remaining
records are already resolved and are distributed evenly.

When there are so many buckets that a task would send only a few records to each, the shuffle runs in multiple
stages. Each relay stage fixes more digits of the address and runs the selector again. This keeps blocks well
filled and prevents skew, even for a hot key found in a third of all documents and any number of tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm import arrays, parcels

BUCKET_RECORDS_CONF_KEY = "spark.tickloom.llm.bucketRecords"

# Maps a batch of rows to a uint64 hash per record, followed by one integer array per additional field.
RecordExtractor = Callable[[pa.RecordBatch], Sequence[np.ndarray]]
# Maps records to two masks: those known to be selected, and the representatives needed for cross-task comparison.
RecordSelector = Callable[..., tuple[np.ndarray, np.ndarray]]

_DEFAULT_BUCKET_RECORDS = 600_000
# Hashes are truncated to the bucket id plus this many bits, so the collision rate is independent of corpus size.
_BITS_IN_BUCKET = 40
_MAX_BUCKETS = 1 << (63 - _BITS_IN_BUCKET)
_RECORDS_PER_RELAYED_BLOCK = 32


def get_records_per_bucket(df: DataFrame) -> int:
    """Return the target number of records for a task to hold in memory at once."""
    return int(
        df.sparkSession.conf.get(BUCKET_RECORDS_CONF_KEY, str(_DEFAULT_BUCKET_RECORDS))
    )


def select(
    df: DataFrame,
    extractor: RecordExtractor,
    fields: Sequence[str],
    selector: RecordSelector,
    expected_records: float,
) -> DataFrame:
    """Return the truncated hash ``key`` and the ``fields`` of each record selected by ``selector``."""
    names = ["key", *fields]
    schema = ", ".join(f"{name} long" for name in names)
    return map_selected_records(
        df,
        extractor,
        selector,
        expected_records,
        lambda *columns: pa.table(list(columns), names),
        schema,
    )


def map_selected_records(
    df: DataFrame,
    extractor: RecordExtractor,
    selector: RecordSelector,
    expected_records: float,
    map_fn: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``map_fn`` to the columns of each bucket's selected records and return the resulting rows."""

    def process_bucket(address: tuple, bucket: pa.Table) -> pa.Table:
        arrays.release_memory()
        columns = parcels.unpack(bucket)
        selected = (
            np.flatnonzero(selector(*columns)[0])
            if address[0].as_py() >= 0
            else slice(None)
        )
        return map_fn(*(column[selected] for column in columns))

    return (
        partition_records(df, extractor, selector, expected_records)
        .groupBy("address")
        .applyInArrow(process_bucket, schema)
    )


def partition_records(
    df: DataFrame,
    extractor: RecordExtractor,
    selector: RecordSelector,
    expected_records: float,
) -> DataFrame:
    """Pack records into blocks. Representatives go to their buckets, other selected records to negative addresses."""
    num_buckets = min(
        max(math.ceil(expected_records / get_records_per_bucket(df)), 1), _MAX_BUCKETS
    )
    fan_out = max(get_records_per_bucket(df) // _RECORDS_PER_RELAYED_BLOCK, 2)
    spans = [1]
    while spans[0] * fan_out < num_buckets:
        spans.insert(0, spans[0] * fan_out)

    def extract_and_route(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            hashes, *other_columns = extractor(batch)
            records = [
                (hashes % np.uint64(num_buckets << _BITS_IN_BUCKET)).astype(np.int64),
                *other_columns,
            ]
            salt = (
                hash(tuple(int(column[:1].sum()) for column in records)) % num_buckets
            )
            yield from _route_records(records, selector, salt, spans[0])

    blocks_df = df.mapInArrow(extract_and_route, parcels.SCHEMA)
    for span in spans[1:]:
        blocks_df = _relay_blocks(blocks_df, selector, span)
    return blocks_df


def _relay_blocks(
    blocks_df: DataFrame, selector: RecordSelector, span: int
) -> DataFrame:
    def reroute_blocks(address: tuple, blocks: pa.Table) -> pa.Table:
        if (source_address := address[0].as_py()) < 0:
            return blocks
        # Sort so that a retried task picks the same representatives regardless of block arrival order.
        sorted_blocks = blocks.sort_by(
            [(name, "ascending") for name in blocks.column_names]
        )
        return pa.Table.from_batches(
            _route_records(
                parcels.unpack(sorted_blocks), selector, source_address, span
            )
        )

    return blocks_df.groupBy("address").applyInArrow(reroute_blocks, parcels.SCHEMA)


def _route_records(
    records: Sequence[np.ndarray], selector: RecordSelector, salt: int, span: int
) -> list[pa.RecordBatch]:
    """Route each representative to the range of ``span`` addresses containing its bucket; ``salt`` picks the address."""
    is_selected, is_representative = selector(*records)
    representatives = [column[is_representative] for column in records]
    resolved = np.flatnonzero(is_selected & ~is_representative)
    addresses = (representatives[0] >> _BITS_IN_BUCKET) // span * span + salt % span
    return [
        parcels.pack(addresses, representatives),
        parcels.pack(-1 - salt, [column[resolved] for column in records]),
    ]


def select_duplicate_keys(
    keys: np.ndarray, *other_columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select all records with a duplicate key. Hash collisions add about one false positive per million records."""
    order = arrays.sort_order(keys)
    is_first = arrays.changes(keys[order])
    return arrays.restore_order(
        ~(is_first & np.roll(is_first, -1)), order
    ), arrays.restore_order(is_first | np.roll(is_first, 1), order)


def select_seen_in_earlier_document(
    keys: np.ndarray,
    checksums: np.ndarray,
    doc_ids: np.ndarray,
    *other_columns: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Select records whose key and 64-bit checksum also occur in a document with a lower id."""
    order = arrays.sort_order(keys, checksums, doc_ids)
    is_first = arrays.changes(keys[order], checksums[order])
    doc_ids = doc_ids[order]
    seen_earlier = arrays.restore_order(
        doc_ids > doc_ids[is_first][np.cumsum(is_first) - 1], order
    )
    return seen_earlier, ~seen_earlier
