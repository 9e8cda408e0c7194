"""Exact substring deduplication by comparing adjacent entries in a suffix array.

Based on Lee et al., "Deduplicating Training Data Makes Language Models Better" (ACL 2022). Sorting shuffles about
30 bytes per byte of text, so two lossless prefilters run first. Substrings containing a minimizer that occurs only
once cannot repeat and are excluded from the array, and only the first copy of identical segments is included. The
rest is sorted in sequential batches (waves) with no substrings in common, which bounds scratch space usage.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tickloom.functions.columns import extend, project
from tickloom.llm import arrays, census, difference_cover, graph, parcels, repeats
from tickloom.llm.corpus import total_bytes
from tickloom.llm.scratch import ScratchSpace, materialize

_NODE_ID = "xxhash64(doc_id, start)"
_BORDER = -1


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    wave_fraction: float = 1 / 16,
    least_wave_bytes: int = 20_000_000,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by offset. Substrings may overlap, never cross document
    boundaries, and are matched against the full input. Returns one row per document with ``doc_id``, ``n_bytes``,
    ``n_removed``, the removed ``spans``, and the ``kept`` bytes, which may contain partial UTF-8 characters.

    Each batch sorts about ``wave_fraction`` of the corpus bytes or ``least_wave_bytes``, whichever is larger,
    capped at ``difference_cover.max_text_length``. Larger batches need more scratch space but fewer jobs; batch
    size does not affect the result.

    Null and empty texts produce no bytes. Documents are deduplicated as in ``deduplicate_by_id``, other columns
    are ignored, and empty input returns an empty DataFrame.
    """
    windows = repeats.Windows(arrays.Bytes, min_bytes)
    documents = repeats.documents_to_segments(docs)

    def filter_by_minimizers(segments: DataFrame, choices: int) -> DataFrame:
        minimizer_fn = partial(compute_minimizers, length=min_bytes, choices=choices)
        return windows.narrow_to_claims(segments, minimizer_fn, (choices + 1) / 2)

    with ScratchSpace() as scratch:
        candidates = scratch.table(
            filter_by_minimizers(
                _split_into_chunks(documents, min_bytes), math.ceil(min_bytes / 2.5)
            )
        )
        distinct, spans = repeats.split_exact_duplicates(
            candidates, "doc_id, start", scratch
        )
        segments = scratch.table(
            filter_by_minimizers(distinct, math.ceil(min_bytes / 5))
        )
        scratch.drop(distinct)
        target_bytes = max(wave_fraction * total_bytes(documents), least_wave_bytes)
        batch_bytes = min(target_bytes, difference_cover.max_text_length(documents))
        for batch in _split_into_batches(
            segments, math.ceil(total_bytes(segments) / batch_bytes), min_bytes, scratch
        ):
            with ScratchSpace() as sort_scratch:
                spans = spans.union(
                    scratch.table(_find_duplicate_spans(batch, min_bytes, sort_scratch))
                )
        spans = materialize(spans, "repeated-bytes")
    return windows.cut(documents, spans).withColumnRenamed("n_units", "n_bytes")


def compute_minimizers(
    text: arrays.Bytes, length: int, choices: int
) -> repeats.Landmarks:
    """Compute the minimizer of each ``length``-byte window: the lowest-hash k-gram among its ``choices`` k-grams."""
    hashes = arrays.window_hashes(text.data, length - choices + 1)
    positions = np.empty(len(hashes), np.int32)
    for start in range(0, len(hashes) - length + 1, arrays.CACHE_BLOCK_ITEMS):
        argmins = _sliding_argmin(
            hashes[start : start + arrays.CACHE_BLOCK_ITEMS + choices - 1], choices
        )
        positions[start : start + len(argmins)] = argmins + start
    in_bounds = arrays.window_fits(text.bounds, length)
    is_run_start = arrays.changes(positions)
    is_run_start |= arrays.changes(in_bounds)
    first = np.flatnonzero(in_bounds & is_run_start)
    last = np.flatnonzero(in_bounds & np.roll(is_run_start, -1))
    minimizer_hashes = arrays.mix_hashes(hashes[positions[first]])
    row_ids = arrays.segment_ids_at(first, text.bounds)
    return repeats.Landmarks(
        minimizer_hashes,
        np.zeros_like(row_ids),
        row_ids,
        np.arange(len(row_ids)),
        first,
        last,
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each window of ``width`` hashes, comparing only the high bits."""
    index_mask = np.uint32(2 ** (arrays.CACHE_BLOCK_ITEMS + width).bit_length() - 1)
    high_bits = (hashes >> np.uint64(32)).astype(np.uint32) & ~index_mask
    minima = high_bits | np.arange(len(hashes), dtype=np.uint32)
    covered_width = 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        minima = np.minimum(minima[:-step], minima[step:])
        covered_width = covered_width + step
    return minima & index_mask


def _split_into_chunks(documents: DataFrame, length: int) -> DataFrame:
    """Split long documents into overlapping chunks so that each ``length``-byte window is in exactly one chunk."""
    step = census.get_records_per_bucket(documents)
    eligible_docs = documents.filter(f"length(text) >= {length}")
    exploded = project(
        eligible_docs,
        "doc_id",
        "text",
        start=f"explode(sequence(0L, length(text) - {length}, {step}))",
    )
    return project(
        exploded,
        "doc_id",
        "start",
        text=f"substr(text, int(start) + 1, {step + length - 1})",
    )


def _split_into_batches(
    segments: DataFrame, num_batches: int, length: int, scratch: ScratchSpace
) -> list[DataFrame]:
    """Split segments into up to ``num_batches`` DataFrames, keeping those connected by shared minimizers together."""
    if num_batches <= 1:
        return [segments] * num_batches
    choices = math.ceil(length / 2)

    def extract_minimizers(batch: pa.RecordBatch) -> list[np.ndarray]:
        minimizers = compute_minimizers(
            arrays.Bytes(*arrays.text_bytes(batch["text"])), length, choices
        )
        return [
            minimizers.hashes,
            batch["node"].to_numpy()[minimizers.row],
            np.zeros_like(minimizers.row),
        ]

    nodes = extend(segments, node=_NODE_ID)
    expected_records = total_bytes(segments) * 2 / (choices + 1)
    edges = scratch.table(
        census.select(
            nodes, extract_minimizers, ["a", "b"], _link_to_min_node, expected_records
        )
        .drop("key")
        .distinct()
    )
    labelled = nodes.join(graph.compute_components(edges), "node", "left")
    labelled = scratch.table(
        extend(
            labelled, wave=f"pmod(xxhash64(coalesce(component, node)), {num_batches})"
        ),
        "wave",
    )
    scratch.drop(segments, edges)
    return [
        labelled.filter(f"wave = {batch_id}")
        for (batch_id,) in labelled.select("wave").distinct().collect()
    ]


def _link_to_min_node(
    keys: np.ndarray, nodes: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Link nodes to the minimum node for their key, writing that node into ``targets`` in place.

    This ``census.select`` callback returns masks for the selected edges and for one representative per key, its
    minimum node. Two segments can share many keys, so edges are deduplicated.
    """
    order = arrays.sort_order(keys)
    nodes = nodes.take(order)
    is_first = arrays.changes(keys.take(order))
    group_ids = arrays.running_count(is_first) - 1
    min_nodes = np.minimum.reduceat(nodes, np.flatnonzero(is_first)).take(group_ids)
    min_rows = np.flatnonzero(nodes == min_nodes)
    edge_rows = np.flatnonzero(nodes != min_nodes)
    edge_rows = edge_rows[arrays.sort_order(nodes[edge_rows], min_nodes[edge_rows])]
    edge_rows = edge_rows[arrays.changes(nodes[edge_rows], min_nodes[edge_rows])]
    is_selected, is_representative = np.zeros((2, len(keys)), bool)
    is_representative[order[min_rows[arrays.changes(group_ids[min_rows])]]] = True
    is_selected[order[edge_rows]], targets[order[edge_rows]] = (
        True,
        min_nodes[edge_rows],
    )
    return is_selected, is_representative


def _find_duplicate_spans(
    segments: DataFrame, length: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the spans of repeated ``length``-byte substrings in the segments, excluding first occurrences."""
    num_bytes = total_bytes(segments)
    block_bytes = census.get_records_per_bucket(segments)
    num_buckets = math.ceil(num_bytes / block_bytes)

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, batch in enumerate(
            arrays.split_batches(batches, block_bytes),
            TaskContext.get().partitionId() << 24,
        ):
            origins = arrays.list_array(
                batch.select(repeats.SPAN_COLUMNS).to_struct_array(),
                np.array([0, len(batch)]),
            )
            yield difference_cover.block(
                block_id, arrays.text_bytes(batch["text"])[0]
            ).append_column("origins", origins)

    def extract_suffix_fields(row: pa.Table, symbols: np.ndarray) -> list[np.ndarray]:
        doc_id, start, end = (
            field.to_numpy() for field in row["origins"][0].values.flatten()
        )
        offsets = arrays.lengths_to_offsets(end - start)
        positions = np.flatnonzero(arrays.window_fits(offsets, length))
        prefixes = arrays.window_hashes(symbols.astype(np.uint8), length)
        counts = np.diff(np.searchsorted(positions, offsets))
        return [
            positions,
            prefixes.take(positions),
            doc_id.repeat(counts),
            positions + (start - offsets[:-1]).repeat(counts),
        ]

    def compare_adjacent_suffixes(
        prefixes: np.ndarray, doc_id: np.ndarray, start: np.ndarray
    ) -> list[pa.RecordBatch]:
        group_ids, is_duplicate = _flag_duplicate_prefixes(prefixes, doc_id, start)
        # The first and last groups may cross task boundaries, so their earliest occurrences are compared again.
        boundary_rows = np.flatnonzero(
            ~is_duplicate & ((group_ids == 0) | (group_ids == group_ids[-1]))
        )
        duplicate_doc_id = doc_id.compress(is_duplicate)
        duplicate_start = start.compress(is_duplicate)
        chunk_ids = (duplicate_start // block_bytes).view(np.uint64)
        bucket_ids = arrays.hash_pairs(
            duplicate_doc_id.view(np.uint64), chunk_ids
        ) % np.uint64(num_buckets)
        return [
            parcels.pack(bucket_ids, [duplicate_doc_id, duplicate_start]),
            parcels.pack(
                _BORDER,
                [prefixes[boundary_rows], doc_id[boundary_rows], start[boundary_rows]],
            ),
        ]

    schema = (
        f"{parcels.SCHEMA}, origins array<struct<doc_id: long, start: long, end: long>>"
    )
    blocks = scratch.table(
        segments.select(*repeats.SPAN_COLUMNS, "text").mapInArrow(to_blocks, schema)
    )
    text = difference_cover.BlockedText(blocks, num_bytes, bits=8)
    candidates = difference_cover.visit_in_order(
        text, length, extract_suffix_fields, compare_adjacent_suffixes, scratch
    )

    def to_spans(bucket_key: tuple, packed: pa.Table) -> pa.Table:
        *prefixes, doc_id, start = parcels.unpack(packed)
        order = arrays.sort_order(*prefixes, doc_id, start)
        if bucket_key[0].as_py() == _BORDER:
            order = order[
                _flag_duplicate_prefixes(
                    prefixes[0][order], doc_id[order], start[order]
                )[1]
            ]
        doc_id, start = doc_id[order], start[order]
        is_first = arrays.changes(doc_id, start - np.arange(len(start)))
        return pa.table(
            [doc_id[is_first], start[is_first], start[np.roll(is_first, -1)] + length],
            repeats.SPAN_COLUMNS,
        )

    return text.by_address(candidates).applyInArrow(
        to_spans, "doc_id long, start long, end long"
    )


def _flag_duplicate_prefixes(
    prefixes: np.ndarray, doc_id: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign a group id to each run of equal prefixes and flag all but its earliest occurrence.

    Prefixes are compared by 64-bit hash. Only adjacent suffix array entries are compared, so the probability
    of a false match grows linearly with the number of suffixes rather than quadratically.
    """
    is_first = arrays.changes(prefixes)
    group_ids = arrays.running_count(is_first) - 1
    group_starts = np.flatnonzero(is_first)
    start = np.where(
        doc_id == np.minimum.reduceat(doc_id, group_starts)[group_ids],
        start,
        np.iinfo(np.int64).max,
    )
    return group_ids, start > np.minimum.reduceat(start, group_starts)[group_ids]
