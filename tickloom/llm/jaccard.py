"""Exact Jaccard similarity join of documents on their word shingles, using PartEnum signatures.

1. Documents with identical shingle sets are deduplicated to the one with the smallest id, their ``original``.
2. A counting pass finds the signatures that occur more than once. Prefix filtering keeps only as many of a set's
   rarest signatures as are needed to match every similar set, so shared boilerplate does not generate candidates.
3. Sets that share a signature are verified exactly. Candidate pairs are never materialized: related sets are
   partitioned into *chunks* of bounded size, and a task compares one pair of chunks, called a *tile*.

For connected components, a tree of tiles first links each cluster of near-duplicates at linear cost. Only
signatures that still span two components then need further tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.functions.columns import extend, aliased_columns, project
from tickloom.llm import arrays, census, graph
from tickloom.llm.corpus import join_by_id, deduplicate_by_id
from tickloom.llm.partenum import PartEnum
from tickloom.llm.scratch import ScratchSpace, materialize
from tickloom.operators.joins import join_skewed

# A set's weight is its shingle count plus this overhead, which caps the number of tiny sets in a chunk.
_SET_WEIGHT = 256
_CHUNKS_PER_BUCKET = 4
_EDGE_SCHEMA = pa.schema({name: pa.int64() for name in ("a", "b", "common", "united")})


def near_duplicate_components(
    docs: DataFrame, scheme: PartEnum = PartEnum()
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id in the document's connected component of the similarity graph. Full texts
    are compared, with A-Z lowercased and shingles hashed to 64 bits. Null and empty texts have no shingles and
    never match. Ids are deduplicated with ``deduplicate_by_id``, other columns are ignored, and empty input
    gives an empty result.
    """
    with ScratchSpace() as scratch:
        doc_stats, postings, candidates = _find_candidates(docs, scheme, scratch)
        chunks = _assign_chunks(
            project(candidates, "doc_id", "weight", group="home"), scratch
        )
        branch_expr = "explode(filter(array(chunk, 2 * chunk, 2 * chunk + 1), (n, i) -> n < chunk_cnt AND (i = 0 OR n > 0)))"
        tiles = project(
            extend(chunks, branch=branch_expr),
            "doc_id",
            tile="struct(group, branch)",
            component="doc_id",
        )
        edges = scratch.table(
            _find_similar_pairs(tiles, candidates, scheme, spanning=True)
        )
        components = graph.compute_components(edges)
        labelled = _with_component(chunks, components, "doc_id")
        tiles = _build_cross_component_tiles(
            postings, labelled, candidates, scheme, scratch
        )
        if tiles is not None:
            cross_edges = scratch.table(
                _find_similar_pairs(tiles, candidates, scheme, spanning=True)
            )
            if not cross_edges.isEmpty():
                components = graph.compute_components(
                    cross_edges.select("a", "b").union(components)
                )
        labelled = _with_component(doc_stats, components, "original")
        return materialize(
            project(labelled, "doc_id", "n_shingles", component_id="component"),
            "near-duplicates",
        )


def drop_near_duplicates(docs: DataFrame, scheme: PartEnum = PartEnum()) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate component, preserving all columns."""
    canonical_ids = (
        near_duplicate_components(docs, scheme)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    return join_by_id(deduplicate_by_id(docs), canonical_ids, "left_semi")


def similar_pairs(
    docs: DataFrame, scheme: PartEnum = PartEnum()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of originals, and a mapping from each document to its ``original``.

    Pairs have ids ``a < b`` and their ``jaccard`` similarity. The pair count is quadratic in the size of a
    near-duplicate cluster, so prefer ``near_duplicate_components``, whose edge-case handling also applies here.
    """
    with ScratchSpace() as scratch:
        doc_stats, postings, candidates = _find_candidates(docs, scheme, scratch)
        group_expr = "struct(home AS id, false AS connected, false AS aloof)"
        grouped = project(
            candidates, "doc_id", "weight", component="doc_id", group=group_expr
        )
        edges = _find_similar_pairs(
            _build_all_tiles(postings, _assign_chunks(grouped, scratch)),
            candidates,
            scheme,
            spanning=False,
        )
        pairs = project(edges, "a", "b", jaccard="common / united").distinct()
        return materialize(pairs, "similar-pairs"), materialize(
            doc_stats.select("doc_id", "original"), "originals"
        )


def _find_candidates(
    docs: DataFrame, scheme: PartEnum, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return all documents with their originals, the filtered signature postings, and the candidate sets."""
    texts = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    doc_stats = _with_originals(texts, scheme, scratch)
    rarest = scratch.table(
        _keep_rarest_signatures(
            scratch.table(_shared_signatures(texts, doc_stats, scheme))
        )
    )
    buckets = (
        rarest.groupBy("key")
        .agg(*aliased_columns(least="min(doc_id)", greatest="max(doc_id)"))
        .filter("least < greatest")
    )
    postings = scratch.table(join_skewed(rarest, buckets, ["key"]))
    doc_keys = scratch.table(
        postings.groupBy("doc_id").agg(
            *aliased_columns(home="min(least)", keys="collect_list(key)")
        )
    )

    def build_shingle_sets(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            shingles, offsets = scheme.sets(batch["text"])
            sets = arrays.list_array(shingles.view(np.int64), offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "weight": np.diff(offsets) + _SET_WEIGHT,
                    "set": sets,
                }
            )

    sets = join_by_id(texts, doc_keys.select("doc_id")).mapInArrow(
        build_shingle_sets, "doc_id long, weight long, set array<long>"
    )
    return (
        doc_stats,
        postings.select("key", "doc_id"),
        scratch.table(sets.join(doc_keys, "doc_id")),
    )


def _with_originals(
    texts: DataFrame, scheme: PartEnum, scratch: ScratchSpace
) -> DataFrame:
    def compute_set_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches(batches):
            shingles, offsets = scheme.sets(batch["text"])
            checksums = (
                np.diff(arrays.lengths_to_offsets(h.view(np.int64))[offsets])
                for h in (shingles, arrays.mix_hashes(shingles))
            )
            margins = (scheme.margins(np.diff(offsets), side) for side in (0, 1))
            yield pa.record_batch(
                [batch["doc_id"], np.diff(offsets), *checksums, *margins], stats_cols
            )

    digest_cols = ["n_shingles", "hash_sum", "check_sum"]
    stats_cols = ["doc_id", *digest_cols, "own_margin", "lower_margin"]
    set_stats = scratch.table(
        texts.mapInArrow(
            compute_set_stats, ", ".join(f"{name} long" for name in stats_cols)
        )
    )
    digest_groups = (
        set_stats.filter("n_shingles > 0")
        .groupBy(*digest_cols)
        .agg(*aliased_columns(least="min(doc_id)", copy_cnt="count(*)"))
    )
    doc_stats = extend(
        join_skewed(
            set_stats, digest_groups.filter("copy_cnt > 1"), digest_cols, "left"
        ),
        original="coalesce(least, doc_id)",
    )
    return scratch.table(
        doc_stats.select(
            "doc_id", "original", "n_shingles", "own_margin", "lower_margin"
        )
    )


def _shared_signatures(
    texts: DataFrame, doc_stats: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Return the repeated signatures of originals that have enough of them to possibly match another set."""

    def extract_signatures(batch: pa.RecordBatch) -> list[np.ndarray]:
        sets, signatures = scheme.sets(batch["text"]), []
        for side in (0, 1):
            hashes, row_idx, part = scheme.signatures(*sets, side)
            signatures.append(
                (hashes, batch["doc_id"].to_numpy()[row_idx], 2 * part + side)
            )
        return [np.concatenate(column) for column in zip(*signatures)]

    shingle_cnt = doc_stats.agg(F.sum("n_shingles")).first()[0] or 0
    shared = census.select(
        texts,
        extract_signatures,
        ["doc_id", "part"],
        census.select_duplicate_keys,
        shingle_cnt,
    )
    shared = extend(
        shared.join(doc_stats.filter("doc_id = original"), "doc_id"), side="part % 2"
    )
    with_counts = project(
        shared,
        *("key", "doc_id", "side", "part"),
        margin="IF(side = 0, own_margin, lower_margin)",
        shared_cnt="count(*) OVER (PARTITION BY doc_id, side)",
    )
    return with_counts.filter("shared_cnt >= margin").drop("shared_cnt")


def _keep_rarest_signatures(shared: DataFrame) -> DataFrame:
    """Drop each set's most frequent signatures as long as any similar set must still share a remaining one.

    All sets use the same global ordering, so both sets in a similar pair keep their rarest shared signature.
    """
    with_counts = join_skewed(
        shared,
        shared.groupBy("key").agg(*aliased_columns(holder_cnt="count(*)")),
        ["key"],
    )
    frequency_order = "ORDER BY holder_cnt DESC, key"
    # The first and third signatures dropped from a part each reduce the differences it tolerates by one.
    costs = extend(
        with_counts,
        cost=f"row_number() OVER (PARTITION BY doc_id, part {frequency_order}) % 2",
    )
    cumulative_cost = f"sum(cost) OVER (PARTITION BY doc_id, side {frequency_order} ROWS UNBOUNDED PRECEDING)"
    return (
        extend(costs, spent=cumulative_cost)
        .filter("spent >= margin AND holder_cnt > 1")
        .select("key", "doc_id")
    )


def _max_chunk_weight(df: DataFrame) -> int:
    return max(census.get_records_per_bucket(df) // _CHUNKS_PER_BUCKET, 1)


def _assign_chunks(sets: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Hash-partition each ``group`` of sets into ``chunk_cnt`` chunks of bounded ``weight``."""
    chunk_cnt_expr = f"least(count(*), ceil(sum(weight) / {_max_chunk_weight(sets)}))"
    with_counts = join_skewed(
        sets,
        sets.groupBy("group").agg(*aliased_columns(chunk_cnt=chunk_cnt_expr)),
        ["group"],
    )
    return scratch.table(extend(with_counts, chunk="pmod(xxhash64(doc_id), chunk_cnt)"))


def _build_cross_component_tiles(
    postings: DataFrame,
    labelled: DataFrame,
    candidates: DataFrame,
    scheme: PartEnum,
    scratch: ScratchSpace,
) -> DataFrame | None:
    """Build tiles for pairs that share a signature but not a component or chunk. Return None if there are none."""
    labelled = scratch.table(labelled)
    unresolved_expr = "min(component) < max(component) AND (min(group) < max(group) OR min(chunk) < max(chunk))"
    key_stats = (
        postings.join(labelled, "doc_id")
        .groupBy("key")
        .agg(*aliased_columns(apart=unresolved_expr, neighbour="min(group)"))
    )
    postings = scratch.table(
        join_skewed(postings, key_stats.filter("apart"), ["key"]).join(
            labelled, "doc_id"
        )
    )
    if postings.isEmpty():
        return None
    sets = scratch.table(
        _prune_candidates(
            labelled.join(postings, "doc_id", "left_semi"), candidates, scheme
        )
    )
    # A cluster's outliers form many small groups. Merge each into its lowest-id neighbour to fill the chunks.
    group_mapping = postings.groupBy("group").agg(
        *aliased_columns(new_home="min(neighbour)")
    )
    component_flags = sets.groupBy("component").agg(
        *aliased_columns(connected=f"sum(weight) > {_max_chunk_weight(sets)}")
    )
    sets = join_skewed(
        join_skewed(sets, group_mapping, ["group"]), component_flags, ["component"]
    )
    group_expr = "struct(IF(connected, component, new_home) AS id, connected, aloof)"
    return _build_all_tiles(
        postings,
        _assign_chunks(
            project(sets, "doc_id", "weight", "component", group=group_expr), scratch
        ),
    )


def _prune_candidates(
    sets: DataFrame, candidates: DataFrame, scheme: PartEnum
) -> DataFrame:
    """Prune sets with too many shingles found in no other set, as each counts as a difference in every pair.

    A set is flagged ``aloof`` if those shingles exceed its share of a pair's allowed differences, so two flagged
    sets are never similar. This avoids an all-pairs comparison of documents that are mostly boilerplate.
    """
    shingles = project(
        candidates.join(sets, "doc_id", "left_semi"), "doc_id", shingle="explode(set)"
    )
    singletons = (
        shingles.groupBy("shingle")
        .agg(*aliased_columns(doc_id="min(doc_id)", holder_cnt="count(*)"))
        .filter("holder_cnt = 1")
    )
    with_counts = sets.join(
        singletons.groupBy("doc_id").agg(*aliased_columns(own="count(*)")),
        "doc_id",
        "left",
    ).fillna(0, "own")
    diff_budget = f"(weight - {_SET_WEIGHT}) * {100 - scheme.threshold_pct}"
    return extend(
        with_counts.filter(f"100 * own <= {diff_budget}"),
        aloof=f"{100 + scheme.threshold_pct} * own > {diff_budget}",
    )


def _build_all_tiles(postings: DataFrame, chunks: DataFrame) -> DataFrame:
    """Pair each set with the chunks of every group that shares one of its signatures and could add an edge."""
    chunk_postings = postings.select("key", "doc_id").join(chunks, "doc_id")
    groups_by_key = project(
        chunk_postings, "key", other="group", other_cnt="chunk_cnt"
    ).distinct()
    skip_condition = "(group.connected AND other.connected AND group.id = other.id) OR (group.aloof AND other.aloof)"
    matched = (
        join_skewed(chunk_postings, groups_by_key, ["key"])
        .filter(f"NOT ({skip_condition})")
        .drop("key")
        .distinct()
    )
    paired = extend(matched, other_chunk="explode(sequence(0, other_cnt - 1))")
    tile_expr = "sort_array(array(struct(group, chunk), struct(other AS group, other_chunk AS chunk)))"
    return project(paired, "doc_id", "component", tile=tile_expr)


def _with_component(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    joined = join_skewed(df, components.toDF(node_col, "known"), [node_col], "left")
    return project(joined, *df.columns, component=f"coalesce(known, {node_col})")


def _find_similar_pairs(
    tiles: DataFrame, candidates: DataFrame, scheme: PartEnum, spanning: bool
) -> DataFrame:
    """Return the similar pairs in each tile, or only enough to connect its components if ``spanning`` is set."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        ids = tile["doc_id"].to_numpy()
        labels = tile["component"].to_numpy().copy()
        keys = _OverlapCounter(tile["keys"])
        sets = _OverlapCounter(tile["set"])
        edges = [np.zeros((4, 0), np.int64)]
        for i in range(len(ids) - 1):
            other_idx = i + 1 + np.flatnonzero(labels[i + 1 :] != labels[i])
            other_idx = other_idx[keys.common(i, other_idx) > 0]
            overlaps = sets.common(i, other_idx)
            size_sums = sets.sizes[i] + sets.sizes[other_idx]
            matches = np.flatnonzero(scheme.similar(overlaps, size_sums))
            if spanning and len(matches):
                matched_labels, first_idx = np.unique(
                    labels[other_idx[matches]], return_index=True
                )
                labels[np.isin(labels, matched_labels)], matches = (
                    labels[i],
                    matches[first_idx],
                )
            edges.append(
                [
                    np.full_like(matches, ids[i]),
                    ids[other_idx[matches]],
                    overlaps[matches],
                    (size_sums - overlaps)[matches],
                ]
            )
        return pa.table(list(np.concatenate(edges, axis=1)), schema=_EDGE_SCHEMA)

    tile_sets = project(
        tiles.join(candidates, "doc_id"),
        "doc_id",
        "component",
        "keys",
        "set",
        tile="xxhash64(tile)",
    )
    return tile_sets.groupBy("tile").applyInArrow(
        verify_tile, ", ".join(f"{name} long" for name in _EDGE_SCHEMA.names)
    )


class _OverlapCounter:
    """Counts the values that one list has in common with each of several others."""

    def __init__(self, lists: pa.ChunkedArray) -> None:
        values, self._bounds = arrays.list_values(lists.combine_chunks())
        self.sizes = np.diff(self._bounds)
        self._codes = arrays.dense_ranks(values.to_numpy())
        self._marked_by = np.full(len(self._codes), -1)

    def common(self, idx: int, other_idx: np.ndarray) -> np.ndarray:
        self._marked_by[self._codes[self._bounds[idx] : self._bounds[idx + 1]]] = idx
        codes = self._codes[
            arrays.concat_ranges(self._bounds[other_idx], self.sizes[other_idx])
        ]
        return arrays.count_per_segment(
            self._marked_by[codes] == idx,
            arrays.lengths_to_offsets(self.sizes[other_idx]),
        )
