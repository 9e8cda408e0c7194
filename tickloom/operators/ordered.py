"""Skew-resistant window calculations.

``Window.partitionBy(key)`` sends all rows of a key to one task, and one contract can account for a
third of a feed. This module offers two alternatives with exact results:

* ``with_preceding_aggregates`` suits running aggregates over a key's full history. Rows are
  range-partitioned into slices of roughly equal size. Each slice is windowed independently and then
  combined with a one-row summary of the preceding slices.
* ``with_overlapping_spans`` suits rules with bounded lookback and lookahead. Rows are bucketed into
  time spans, and each span also gets a copy of the rows just outside its boundaries.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import StructType

from tickloom.functions.clock import add_seconds, interval_index
from tickloom.functions.columns import (
    prevent_filter_pushdown,
    extend,
    aliased_columns,
    project,
)

SLICE_ROWS_SETTING = "spark.tickloom.sliceRows"
MAX_SLICES = 65_536

_DEFAULT_SLICE_ROWS = 2_000_000
_MIN_ROWS_PER_TASK = 25_000
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate of ``value``, defined by three SQL templates.

    ``window`` aggregates ordered rows, ``summary`` is its ``groupBy`` equivalent, and ``combine``
    merges the partial results of an ``earlier`` and a ``later`` row range, either of which may be null.
    """

    value: str
    window: str
    summary: str
    combine: str


def total(value: str) -> RunningAggregate:
    """Define a running sum of ``value``, which is 0 over no rows."""
    return RunningAggregate(
        value,
        "sum({value})",
        "sum({value})",
        "coalesce({earlier}, 0) + coalesce({later}, 0)",
    )


def running_max(value: str) -> RunningAggregate:
    """Define a running maximum of ``value``."""
    return RunningAggregate(
        value, "max({value})", "max({value})", "greatest({earlier}, {later})"
    )


def lowest(value: str) -> RunningAggregate:
    """Define a running minimum of ``value``."""
    return RunningAggregate(
        value, "min({value})", "min({value})", "least({earlier}, {later})"
    )


def running_last(value: str) -> RunningAggregate:
    """Define a running aggregate that returns the last non-null ``value``."""
    summary = "max_by({value}, struct({order})) FILTER (WHERE {value} IS NOT NULL)"
    return RunningAggregate(
        value, "last({value}, true)", summary, "coalesce({later}, {earlier})"
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over all strictly preceding rows with the same key.

    ``keys`` and ``order_cols`` must be non-null and together identify each row uniquely. ``df`` is evaluated
    more than once, so truncate its lineage first if it is expensive to compute.
    """
    sliced, slice_cnt = with_slices(df, keys, order_cols)
    over_clause = _preceding_rows_window([*keys, "_slice"], order_cols)
    slice_aggs = {
        f"_later_{name}": f"{aggregate.window.format(value=aggregate.value)} {over_clause}"
        for name, aggregate in aggregates.items()
    }
    windowed = extend(sliced, **slice_aggs)
    if slice_cnt == 1:
        windowed = extend(
            windowed, **{f"_earlier_{name}": "NULL" for name in aggregates}
        )
    else:
        # Only a slice's first and last key can be split, so this broadcasts at most 2 * MAX_SLICES rows.
        prior_summaries = broadcast(
            _aggregate_prior_slices(sliced, keys, order_cols, aggregates)
        )
        windowed = windowed.join(prior_summaries, [*keys, "_slice"], "left")
    combined = {
        name: aggregate.combine.format(
            earlier=f"_earlier_{name}", later=f"_later_{name}"
        )
        for name, aggregate in aggregates.items()
    }
    return project(windowed, *df.columns, **combined)


def with_slices(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> tuple[DataFrame, int]:
    """Add a ``_slice`` index that increases with ``keys`` and ``order_cols``; also return the slice count.

    ``_split`` flags rows whose key may span multiple slices. Range boundaries come from a sample of
    fixed size per slice and affect only load balancing. They are literals in the query plan, so
    slice assignment is deterministic across task retries.
    """
    sort_keys = df.selectExpr(*keys, *order_cols)
    boundaries = _sample_boundaries(sort_keys)
    if not boundaries:
        # Spark would optimize a plain literal out of the window spec and then warn that no partition is defined.
        return (
            prevent_filter_pushdown(extend(df, _slice="0", _split="false"), "_slice"),
            1,
        )
    # A binary search with one projection per level stays in whole-stage codegen; a lambda would not.
    sliced = extend(df, _position=f"struct({', '.join(sort_keys.columns)})", _slice="0")
    for stride in (2**power for power in reversed(range(len(boundaries).bit_length()))):
        level_boundaries = _boundaries_literal(
            boundaries[stride - 1 :: 2 * stride], sort_keys.schema
        )
        next_index = (
            f"2 * _slice + IF(get({level_boundaries}, _slice) <= _position, 1, 0)"
        )
        sliced = project(sliced, "* EXCEPT (_slice)", _slice=next_index)
    at_boundary = "true"
    if keys:
        boundary_keys = _boundaries_literal(boundaries, sort_keys.schema[: len(keys)])
        key = f"struct({', '.join(keys)})"
        at_boundary = f"get({boundary_keys}, _slice - 1) <=> {key} OR get({boundary_keys}, _slice) <=> {key}"
    return (
        extend(
            prevent_filter_pushdown(sliced.drop("_position"), "_slice"),
            _split=at_boundary,
        ),
        len(boundaries) + 1,
    )


def rows_per_slice(df: DataFrame) -> int:
    """Return the configured target number of rows per task for a single key."""
    return int(df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(_DEFAULT_SLICE_ROWS)))


def with_overlapping_spans(
    df: DataFrame, time_col: str, span_sec: int, back_sec: int, ahead_sec: int = 0
) -> DataFrame:
    """Assign each row to a ``_span`` by ``time_col`` and replicate it to the neighbouring spans that need it.

    Partition the window by key and ``_span``, then filter on ``_own`` to drop the replicas. Each remaining
    row's partition covers ``back_sec`` of lookback and ``ahead_sec`` of lookahead for its key.
    """
    first_span, last_span = (
        interval_index(add_seconds(time_col, seconds), span_sec)
        for seconds in (-ahead_sec, back_sec)
    )
    replicated = extend(df, _span=f"explode(sequence({first_span}, {last_span}))")
    return extend(replicated, _own=f"_span = {interval_index(time_col, span_sec)}")


def _sample_boundaries(sort_keys: DataFrame) -> list[dict]:
    """Sample fewer than ``MAX_SLICES`` evenly spaced range boundaries, as JSON-compatible dicts in ascending order."""
    spark = sort_keys.sparkSession
    row_cnt = sort_keys.count()
    slices_for_size = math.ceil(row_cnt / rows_per_slice(sort_keys))
    slices_for_parallelism = min(
        4 * spark.sparkContext.defaultParallelism, row_cnt // _MIN_ROWS_PER_TASK
    )
    slice_cnt = min(max(slices_for_size, slices_for_parallelism), MAX_SLICES)
    if slice_cnt <= 1:
        return []
    stride = min(_SAMPLES_PER_SLICE, row_cnt // slice_cnt)
    sample = sort_keys.sample(fraction=stride * slice_cnt / row_cnt, seed=0)
    boundaries = f"""filter(sort_array(collect_list(struct(*))),
        (position, index) -> index % {stride} = 0 AND index DIV {stride} BETWEEN 1 AND {MAX_SLICES - 1})"""
    as_json = f"to_json({boundaries}, map('timestampFormat', 'yyyy-MM-dd HH:mm:ss.SSSSSSX', 'timeZone', 'UTC'))"
    return json.loads(sample.agg(*aliased_columns(cuts=as_json)).first().cuts)


def _boundaries_literal(boundaries: list[dict], schema: StructType) -> str:
    """Build a constant SQL array of the boundaries' ``schema`` fields. The JSON is hex-encoded to avoid escaping."""
    return f"from_json(string(X'{json.dumps(boundaries).encode().hex()}'), 'ARRAY<{schema.simpleString()}>')"


def _aggregate_prior_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Aggregate over the preceding slices of each split key, returning at most one row per key and slice."""
    summary_aggs = {
        f"_whole_{name}": aggregate.summary.format(
            value=aggregate.value, order=", ".join(order_cols)
        )
        for name, aggregate in aggregates.items()
    }
    over_clause = _preceding_rows_window(keys, ["_slice"])
    prior_aggs = {
        f"_earlier_{name}": f"{aggregate.window.format(value=f'_whole_{name}')} {over_clause}"
        for name, aggregate in aggregates.items()
    }
    slice_summaries = (
        sliced.filter("_split")
        .groupBy(*keys, "_slice")
        .agg(*aliased_columns(**summary_aggs))
    )
    return project(slice_summaries, *keys, "_slice", **prior_aggs)


def _preceding_rows_window(keys: Sequence[str], order_cols: Sequence[str]) -> str:
    partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition} ORDER BY {', '.join(order_cols)} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
