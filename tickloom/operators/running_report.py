"""Cumulative snapshots of the daily report, one per bar.

Bars are skewed towards a few exchanges, so each report key's bars are split into slices. Each slice
is seeded with the per-bucket counter totals of all prior slices and then processed independently.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tickloom.functions.columns import extend, aliased_columns, project, sum_aggregates
from tickloom.functions.sketch import alpha_literal, bucket_index, bucket_value
from tickloom.operators.bars import PRICE_RANGE, with_trading_day
from tickloom.operators.ordered import with_slices
from tickloom.operators.report import (
    BAR_CONTRIBUTION,
    COUNTERS,
    FLASH_SHARE,
    REPORT_KEY,
)
from tickloom.settings import SKETCH_ALPHA, TRADING_TIMEZONE
from tickloom.storage import truncate_lineage

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BAR_ORDER = ("end_us", "contract_id")
_ZERO_BUCKET = -(2**31) + 1


def build_running_report(
    enriched_bars: DataFrame, zone: str = TRADING_TIMEZONE, alpha: float = SKETCH_ALPHA
) -> DataFrame:
    """Return the cumulative report row after each bar, ordering bars by end time and then contract."""
    bucket_expr = f"coalesce({bucket_index(PRICE_RANGE, alpha)}, {_ZERO_BUCKET})"
    dated_bars = extend(
        with_trading_day(enriched_bars, zone), end_us="unix_micros(win_end)"
    )
    bars = truncate_lineage(
        project(
            dated_bars, *REPORT_KEY, *_BAR_ORDER, bucket=bucket_expr, **BAR_CONTRIBUTION
        )
    )
    sliced_bars, slice_cnt = with_slices(bars, REPORT_KEY, _BAR_ORDER)
    increments = extend(sliced_bars.drop("_split"), is_bar="true")
    if slice_cnt > 1:
        increments = increments.unionByName(
            _compute_prior_slice_totals(sliced_bars), allowMissingColumns=True
        )
    snapshots = increments.groupBy("_slice").applyInArrow(
        _accumulate, increments.schema
    )
    return project(
        snapshots,
        *REPORT_KEY,
        "timestamp_micros(end_us) AS win_end",
        "contract_id",
        *COUNTERS,
        flash_share=FLASH_SHARE,
        median_range=bucket_value(
            f"nullif(bucket, {_ZERO_BUCKET})", alpha_literal(alpha)
        ),
    )


def _compute_prior_slice_totals(sliced_bars: DataFrame) -> DataFrame:
    """Sum the counters of all prior slices for each report key, slice and bucket."""
    key_columns = ", ".join(REPORT_KEY)
    bucket_window = f"OVER (PARTITION BY {key_columns}, bucket ORDER BY _slice)"
    slice_totals = (
        sliced_bars.filter("_split")
        .groupBy(*REPORT_KEY, "bucket", "_slice")
        .agg(*aliased_columns(**sum_aggregates(*COUNTERS)))
    )
    running_totals = project(
        slice_totals,
        *REPORT_KEY,
        "bucket",
        first_slice="_slice + 1",
        last_slice=f"coalesce(lead(_slice) {bucket_window}, max(_slice) OVER (PARTITION BY {key_columns}))",
        **{name: f"sum({name}) {bucket_window}" for name in COUNTERS},
    )
    return project(
        running_totals.filter("first_slice <= last_slice"),
        *REPORT_KEY,
        "bucket",
        *COUNTERS,
        _slice="explode(sequence(first_slice, last_slice))",
        is_bar="false",
    )


def _accumulate(table: pa.Table) -> pa.Table:
    """Compute running counter totals and the running median bucket for each report key in a slice."""
    table = table.sort_by(
        [(name, "ascending") for name in (*REPORT_KEY, "is_bar", *_BAR_ORDER)]
    )
    key_changes = [
        pc.not_equal(table[name][1:], table[name][:-1]).to_numpy()
        for name in REPORT_KEY
    ]
    group_starts = np.flatnonzero(np.any(key_changes, axis=0)) + 1
    groups = {
        name: np.split(table[name].to_numpy(), group_starts)
        for name in ("bucket", *COUNTERS)
    }
    columns = dict(zip(table.column_names, table.columns))
    columns["bucket"] = np.concatenate(
        list(map(_running_lower_median, groups["bucket"], groups["minutes_cnt"]))
    )
    columns.update(
        {
            name: np.concatenate([np.cumsum(group) for group in groups[name]])
            for name in COUNTERS
        }
    )
    return pa.table(columns, schema=table.schema).filter(table["is_bar"])


def _running_lower_median(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute the weighted lower median of every prefix by moving a cursor over a histogram."""
    unique_values, bin_indices = np.unique(values, return_inverse=True)
    histogram = [0] * len(unique_values)
    cursor = weight_below = total_weight = 0
    median_indices = []
    for bin_index, weight in zip(bin_indices.tolist(), weights.tolist()):
        histogram[bin_index] += weight
        total_weight += weight
        if bin_index < cursor:
            weight_below += weight
        median_rank = (total_weight - 1) // 2
        while weight_below > median_rank:
            cursor -= 1
            weight_below -= histogram[cursor]
        while weight_below + histogram[cursor] <= median_rank:
            weight_below += histogram[cursor]
            cursor += 1
        median_indices.append(cursor)
    return unique_values[median_indices]
