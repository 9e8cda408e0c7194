"""Shared steps for byte-level and word-level passage deduplication.

Both match windows of a fixed number of units (bytes or words). A *segment* is a row of ``doc_id``, ``start``,
``end`` and ``text``: a part of a document in which every window is still a duplicate candidate. Documents are
filtered down to segments with no false negatives, and the confirmed duplicate *spans* are then removed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from tickloom.functions.columns import aliased_columns, project
from tickloom.llm import arrays, census, parcels
from tickloom.llm.corpus import deduplicate_by_id, null_to_empty, total_bytes
from tickloom.llm.scratch import ScratchSpace
from tickloom.operators.joins import fits_broadcast, join_skewed

SPAN_COLUMNS = ("doc_id", "start", "end")

Units = arrays.Bytes | arrays.Words

_SEGMENT_KEY = ["doc_id", "start"]
_SEGMENT_SCHEMA = "doc_id long, start long, end long, text binary"


class Landmarks(NamedTuple):
    """Text fingerprints chosen so that identical windows produce identical hashes, regardless of position.

    ``row`` is each landmark's text index, in ascending order. The last three arrays list window ranges: windows
    starting from ``first`` to ``last`` can be duplicates only if the hash of that ``landmark`` is duplicated.
    """

    hashes: np.ndarray
    checks: np.ndarray
    row: np.ndarray
    landmark: np.ndarray
    first: np.ndarray
    last: np.ndarray


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` units, where ``units`` tokenizes a byte buffer given its text bounds."""

    units: Callable[[np.ndarray, np.ndarray], Units]
    length: int

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError("a window must be at least one unit long")

    def narrow(
        self,
        segments: DataFrame,
        find_landmarks: Callable[[Units], Landmarks],
        bytes_per_landmark: float,
        selector: census.RecordSelector = census.select_duplicate_keys,
    ) -> DataFrame:
        """Return segments covering the windows whose landmarks all pass ``selector``, applied across the corpus.

        Only the ordinals of selected landmarks are joined back to their texts, where the landmarks are recomputed.
        """

        def extract_records(batch: pa.RecordBatch) -> list[np.ndarray]:
            landmarks = find_landmarks(self._split(batch))
            ordinals = arrays.concat_ranges(
                0, np.bincount(landmarks.row, minlength=len(batch))
            )
            return [
                landmarks.hashes,
                landmarks.checks,
                *(batch[name].to_numpy()[landmarks.row] for name in _SEGMENT_KEY),
                ordinals,
            ]

        def filter_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.split_batches(batches):
                units = self._split(batch)
                landmarks, (ordinals, bounds) = find_landmarks(
                    units
                ), arrays.list_values(batch["chosen"])
                is_rejected = np.ones(len(landmarks.row), bool)
                is_rejected[
                    np.searchsorted(landmarks.row, arrays.segment_ids(bounds))
                    + ordinals.to_numpy()
                ] = False
                prune_mask = is_rejected[landmarks.landmark]
                is_pruned = arrays.coverage_mask(
                    landmarks.first[prune_mask],
                    landmarks.last[prune_mask] + 1,
                    units.bounds[-1],
                )
                starts, ends = arrays.find_true_runs(
                    arrays.window_fits(units.bounds, self.length) & ~is_pruned,
                    units.bounds,
                )
                yield _build_segment_batch(batch, units, starts, ends + self.length - 1)

        fields = ["check", *_SEGMENT_KEY, "ordinal"]
        estimated_records = total_bytes(segments) / bytes_per_landmark
        selected = census.select(
            segments, extract_records, fields, selector, estimated_records
        )
        selected = selected.groupBy(*_SEGMENT_KEY).agg(
            *aliased_columns(chosen="collect_list(int(ordinal))")
        )
        joined = segments.join(selected, _SEGMENT_KEY, "left")
        return joined.mapInArrow(filter_candidates, _SEGMENT_SCHEMA)

    def narrow_to_claims(
        self,
        segments: DataFrame,
        find_landmarks: Callable[[Units], Landmarks],
        bytes_per_landmark: float,
    ) -> DataFrame:
        """Like ``narrow``, for landmarks that have one window range each and together cover every window exactly once.

        Ranges are shuffled with their hashes, so no text is hashed twice and texts without duplicates are not reprocessed.
        """
        estimated_records = total_bytes(segments) / bytes_per_landmark
        bucket_cnt = max(
            math.ceil(estimated_records / census.get_records_per_bucket(segments)), 1
        )

        def extract_records(batch: pa.RecordBatch) -> list[np.ndarray]:
            landmarks = find_landmarks(units := self._split(batch))
            segment_keys = (
                batch[name].to_numpy()[landmarks.row] for name in _SEGMENT_KEY
            )
            return [
                landmarks.hashes,
                *segment_keys,
                landmarks.first - units.bounds[landmarks.row],
                landmarks.last - landmarks.first + 1,
            ]

        def bucket_by_segment(keys: np.ndarray, *range_cols: np.ndarray) -> pa.Table:
            buckets = arrays.hash_pairs(
                range_cols[0].view(np.uint64), range_cols[1].view(np.uint64)
            ) % np.uint64(bucket_cnt)
            return pa.table(parcels.pack(buckets, range_cols))

        def extract_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in arrays.split_batches(batches):
                units, (runs, bounds) = self._split(batch), arrays.list_values(
                    batch["runs"]
                )
                starts, ends = (
                    offsets.to_numpy() + units.bounds[arrays.segment_ids(bounds)]
                    for offsets in runs.flatten()
                )
                yield _build_segment_batch(batch, units, starts, ends + self.length - 1)

        selected = census.map_selected_records(
            segments,
            extract_records,
            census.select_duplicate_keys,
            estimated_records,
            bucket_by_segment,
            parcels.SCHEMA,
        )
        schema = "doc_id long, start long, runs array<struct<start: long, end: long>>"
        candidate_runs = selected.groupBy("address").applyInArrow(
            _merge_window_runs, schema
        )
        return segments.join(candidate_runs, _SEGMENT_KEY).mapInArrow(
            extract_candidates, _SEGMENT_SCHEMA
        )

    def cut(self, documents: DataFrame, spans: DataFrame) -> DataFrame:
        """Remove spans, returning each document's ``n_units``, ``n_removed``, merged ``spans`` and ``kept`` bytes."""

        def remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in arrays.split_batches(batches):
                data, byte_bounds = arrays.text_bytes(batch["text"])
                units, (flat_spans, bounds) = self.units(
                    data, byte_bounds
                ), arrays.list_values(batch["spans"])
                endpoints = (
                    flat_spans.field(name).to_numpy()
                    + units.bounds[arrays.segment_ids(bounds)]
                    for name in SPAN_COLUMNS[1:]
                )
                is_removed_unit = arrays.coverage_mask(*endpoints, units.bounds[-1])
                starts, ends = arrays.find_true_runs(is_removed_unit, units.bounds)
                doc_offsets = units.bounds[arrays.segment_ids_at(starts, units.bounds)]
                merged = pa.StructArray.from_arrays(
                    [starts - doc_offsets, ends - doc_offsets], SPAN_COLUMNS[1:]
                )
                is_removed_byte = arrays.coverage_mask(
                    *units.byte_ranges(starts, ends), len(data)
                )
                output_bounds = byte_bounds - arrays.lengths_to_offsets(
                    arrays.count_per_segment(is_removed_byte, byte_bounds)
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_units": np.diff(units.bounds),
                        "n_removed": arrays.count_per_segment(
                            is_removed_unit, units.bounds
                        ),
                        "spans": arrays.list_array(
                            merged, np.searchsorted(starts, units.bounds)
                        ),
                        "kept": arrays.binary_array(
                            data[~is_removed_byte], output_bounds
                        ),
                    }
                )

        spans_by_doc = spans.groupBy("doc_id").agg(
            *aliased_columns(spans="collect_list(struct(start, end))")
        )
        spans_by_doc = (
            broadcast(spans_by_doc) if fits_broadcast(spans) else spans_by_doc
        )
        schema = "doc_id long, n_units long, n_removed long, spans array<struct<start: long, end: long>>, kept binary"
        return (
            documents.select("doc_id", "text")
            .join(spans_by_doc, "doc_id", "left")
            .mapInArrow(remove_spans, schema)
        )

    def _split(self, batch: pa.RecordBatch) -> Units:
        return self.units(*arrays.text_bytes(batch["text"]))


def documents_to_segments(docs: DataFrame) -> DataFrame:
    """Convert each document to a single segment of UTF-8 bytes, without the ``end`` column."""
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    return texts.select(
        "doc_id",
        lit(0).cast("long").alias("start"),
        null_to_empty("text").cast("binary").alias("text"),
    )


def split_exact_duplicates(
    segments: DataFrame, order_by: str, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame]:
    """Split off the segments that are exact duplicates of one that sorts earlier by ``order_by``.

    All their windows are duplicates, and the first occurrence remains available for matching other segments.
    Returns the remaining segments and the spans of the duplicates, and drops the input scratch table.
    """
    digests = scratch.table(
        project(
            segments,
            *SPAN_COLUMNS,
            rank=f"struct({order_by})",
            digest="unhex(sha2(text, 256))",
        )
    )
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(*aliased_columns(first="min(rank)", copy_cnt="count(*)"))
        .filter("copy_cnt > 1")
    )
    duplicates = scratch.table(
        join_skewed(digests, duplicate_groups, ["digest"])
        .filter("rank > first")
        .select(*SPAN_COLUMNS)
    )
    deduplicated = scratch.table(segments.join(duplicates, _SEGMENT_KEY, "left_anti"))
    scratch.drop(segments, digests)
    return deduplicated, duplicates


def _merge_window_runs(blocks: pa.Table) -> pa.Table:
    """Unpack window ranges and merge adjacent ones into ``runs``, returning one row per segment."""
    range_cols = parcels.unpack(blocks)
    order = arrays.sort_order(*range_cols[:3])
    doc_id, start, first, window_cnt = (column.take(order) for column in range_cols)
    is_new_segment = arrays.changes(doc_id, start)
    end = first + window_cnt
    is_run_start = is_new_segment | (first != np.roll(end, 1))
    runs = pa.StructArray.from_arrays(
        [first[is_run_start], end[np.roll(is_run_start, -1)]], SPAN_COLUMNS[1:]
    )
    runs_by_segment = arrays.list_array(
        runs, np.append(np.flatnonzero(is_new_segment[is_run_start]), len(runs))
    )
    return pa.table(
        [doc_id[is_new_segment], start[is_new_segment], runs_by_segment],
        [*_SEGMENT_KEY, "runs"],
    )


def _build_segment_batch(
    batch: pa.RecordBatch, units: Units, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    row_ids = arrays.segment_ids_at(starts, units.bounds)
    batch_to_doc_offsets = batch["start"].to_numpy()[row_ids] - units.bounds[row_ids]
    # Copy to bytes because Arrow never releases a memoryview it has converted.
    data = units.data.tobytes()
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(row_ids),
            "start": starts + batch_to_doc_offsets,
            "end": ends + batch_to_doc_offsets,
            "text": pa.array(
                [
                    data[begin:end]
                    for begin, end in zip(*units.byte_ranges(starts, ends))
                ],
                pa.binary(),
            ),
        }
    )
