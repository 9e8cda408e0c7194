"""Multi-day rollups and audits of stored daily reports, computed without rereading the ticks.

Counters are summed and sketches merged; a stored share or median is never averaged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.columns import (
    extend,
    aliased_columns,
    project,
    named_struct,
    sum_aggregates,
)
from tickloom.functions.sketch import (
    alpha_literal,
    flatten_sketch,
    percentiles,
    quantile,
    sketch_struct,
)
from tickloom.operators.report import (
    COUNTERS,
    FLASH_SHARE,
    REPORT_METRICS,
    REPORT_KEY,
    STORED_COUNTERS,
    with_derived_metrics,
)
from tickloom.operators.sketches import merge_sketches, read_sketches
from tickloom.settings import SKETCH_ALPHA

_VENUE_KEY = ("exchange_code", "session_f")
_ROLLUP_LABEL = "'ALL'"


def aggregate_across_days(reports: DataFrame) -> DataFrame:
    """Compute totals per exchange and session across all stored days."""
    totals = reports.groupBy(*_VENUE_KEY).agg(
        *aliased_columns(day_cnt="count(*)", **sum_aggregates(*COUNTERS))
    )
    return extend(totals, flash_share=FLASH_SHARE)


def compute_stored_quantiles(
    reports: DataFrame, quantiles: Sequence[float] = (0.25, 0.75, 0.9, 0.99)
) -> DataFrame:
    """Estimate range quantiles from each row's sketch, returning nulls if the sketch is unreadable."""
    quantile_exprs = percentiles("sketch", *quantiles)
    return project(
        read_sketches(reports),
        *REPORT_KEY,
        value_cnt="sketch.value_cnt",
        **quantile_exprs,
    )


def merge_sketches_across_days(reports: DataFrame) -> DataFrame:
    """Merge sketches per exchange and session. If the result is null, ``merge_status`` gives the reason."""
    merged = merge_sketches(
        read_sketches(reports),
        _VENUE_KEY,
        strict=False,
        readable_cnt="int(sketch IS NOT NULL)",
        unreadable_cnt="int(sketch IS NULL)",
    )
    status_expr = """CASE WHEN readable_cnt = 0 THEN 'no_sketch'
                     WHEN sketch IS NULL THEN 'mixed_alpha' ELSE 'merged' END"""
    return project(
        merged,
        *_VENUE_KEY,
        f"{status_expr} AS merge_status",
        "unreadable_cnt",
        alpha="sketch.alpha",
        **flatten_sketch("sketch"),
        median_range=quantile("sketch", 0.5),
    )


def compute_monthly_subtotals(
    reports: DataFrame, alpha: float = SKETCH_ALPHA
) -> DataFrame:
    """Roll up reports by month at three levels: exchange and session (0), exchange (1) and overall (2)."""
    rollup_levels = (
        named_struct(
            rollup_level="0", exchange_code="exchange_code", session_f="session_f"
        ),
        named_struct(
            rollup_level="1", exchange_code="exchange_code", session_f=_ROLLUP_LABEL
        ),
        named_struct(
            rollup_level="2", exchange_code=_ROLLUP_LABEL, session_f=_ROLLUP_LABEL
        ),
    )
    exploded = project(
        _with_mergeable_sketch(reports, alpha),
        *COUNTERS,
        "sketch",
        f"inline(array({', '.join(rollup_levels)}))",
        month_start="trunc(trading_day, 'MONTH')",
    )
    group_keys = ("rollup_level", "month_start", *_VENUE_KEY)
    merged = merge_sketches(
        exploded, group_keys, **STORED_COUNTERS, sketch_cnt="int(sketch IS NOT NULL)"
    )
    return with_derived_metrics(merged).selectExpr(
        *group_keys, *REPORT_METRICS, "sketch_cnt"
    )


def aggregate_trailing_days(
    reports: DataFrame, days: int = 7, alpha: float = SKETCH_ALPHA
) -> DataFrame:
    """Compute metrics over a trailing window of ``days`` calendar days, including the current day.

    Each exchange and session has one row per day, so a window frame holds at most ``days`` sketches.
    Their buckets only need sorting: combining buckets with the same index would not change any quantile.
    """
    trailing_window = f"""OVER (PARTITION BY exchange_code, session_f ORDER BY unix_date(trading_day)
        RANGE BETWEEN {days - 1} PRECEDING AND CURRENT ROW)"""
    totals = project(
        _with_mergeable_sketch(reports, alpha).withColumnRenamed("sketch", "daily"),
        *REPORT_KEY,
        day_cnt=f"count(*) {trailing_window}",
        **{name: f"sum({name}) {trailing_window}" for name in COUNTERS},
        sketch_cnt=f"count(daily) {trailing_window}",
        value_cnt=f"sum(daily.value_cnt) {trailing_window}",
        zero_count=f"sum(daily.zero_count) {trailing_window}",
        buckets=f"collect_list(daily.buckets) {trailing_window}",
    )
    sketch_expr = sketch_struct(
        alpha_literal(alpha), "value_cnt", "zero_count", "sort_array(flatten(buckets))"
    )
    metrics = with_derived_metrics(
        extend(totals, sketch=f"IF(sketch_cnt > 0, {sketch_expr}, NULL)")
    )
    return metrics.selectExpr(*REPORT_KEY, "day_cnt", *REPORT_METRICS, "sketch_cnt")


def audit_reports(
    reports: DataFrame, alpha: float = SKETCH_ALPHA, tolerance: float = 1e-9
) -> DataFrame:
    """Validate each report row against its counters and sketch, returning one ``fault`` row per failed check."""
    fault_conditions = {
        "share_mismatch": f"abs(flash_share - {FLASH_SHARE}) > {tolerance!r}D",
        "unreadable_sketch": "sketch IS NULL",
        "other_alpha": f"sketch.alpha != {alpha_literal(alpha)}",
        "count_mismatch": "sketch.value_cnt != minutes_cnt",
        "median_mismatch": f"""sketch IS NOT NULL
            AND (median_range IS NULL OR abs(median_range - estimate) > {tolerance!r}D * estimate)""",
    }
    fault_exprs = ", ".join(
        f"IF({condition}, '{fault}', NULL)"
        for fault, condition in fault_conditions.items()
    )
    estimated = extend(read_sketches(reports), estimate=quantile("sketch", 0.5))
    return project(
        estimated, *REPORT_KEY, fault=f"explode(array({fault_exprs}))"
    ).filter("fault IS NOT NULL")


def _with_mergeable_sketch(reports: DataFrame, alpha: float) -> DataFrame:
    """Select the keys, counters and sketch, nulling sketches that are unreadable or have a different ``alpha``."""
    sketch_expr = f"IF(sketch.alpha = {alpha_literal(alpha)}, sketch, NULL)"
    return project(read_sketches(reports), *REPORT_KEY, *COUNTERS, sketch=sketch_expr)
