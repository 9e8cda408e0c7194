"""The daily report: tonnes, flash share and median price range per exchange, session and trading day.

``minutes_cnt`` counts bars, not clock minutes. The counters and sketch are stored alongside the
derived share and median because the derived metrics cannot be re-aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.columns import extend, aliased_columns, project
from tickloom.functions.sketch import quantile, sketch_json
from tickloom.operators.bars import PRICE_RANGE, with_trading_day
from tickloom.operators.sketches import (
    build_sketches,
    compute_exact_medians,
    merge_sketches,
    read_sketches,
)
from tickloom.settings import SKETCH_ALPHA, TRADING_TIMEZONE
from tickloom.storage import truncate_lineage

# Tonnage is unknown when a bar's lot total overflowed. Propagate NaN to the report row to avoid undercounting.
TONNES = "coalesce(sum_lots * lot_size_t, IF(lot_size_t != 0, double('NaN'), 0D))"

# SQL expressions for one enriched bar's contribution to each report counter.
BAR_CONTRIBUTION = {
    "total_volume_t": TONNES,
    "minutes_cnt": "1L",
    "flash_minutes_cnt": "bigint(flash_cnt >= 1)",
}
COUNTERS = tuple(BAR_CONTRIBUTION)
STORED_COUNTERS = {name: name for name in COUNTERS}
FLASH_SHARE = "try_divide(flash_minutes_cnt, minutes_cnt)"

REPORT_KEY = ("exchange_code", "session_f", "trading_day")
REPORT_METRICS = (*COUNTERS, "flash_share", "median_range")
REPORT_VALUES = (*REPORT_METRICS, "digest_state")
REPORT_COLUMNS = (*REPORT_KEY, *REPORT_VALUES)


def daily_report(
    enriched_bars: DataFrame,
    zone: str = TRADING_TIMEZONE,
    alpha: float = SKETCH_ALPHA,
    reported_quantile: float = 0.5,
    extra_keys: Sequence[str] = (),
    **extra_totals: str,
) -> DataFrame:
    """Aggregate enriched bars into report rows. Bars with no dictionary entry count as UNKNOWN with zero tonnes."""
    dated_bars = with_trading_day(enriched_bars, zone)
    group_keys = (*REPORT_KEY, *extra_keys)
    totals = build_sketches(
        dated_bars, group_keys, PRICE_RANGE, alpha, **BAR_CONTRIBUTION, **extra_totals
    )
    return with_derived_metrics(totals, reported_quantile).selectExpr(
        *group_keys, *REPORT_VALUES, *extra_totals
    )


def merge_reports(partial_reports: DataFrame) -> DataFrame:
    """Merge report rows that share a key but were built from disjoint sets of bars."""
    totals = merge_sketches(
        read_sketches(partial_reports), REPORT_KEY, **STORED_COUNTERS
    )
    return with_derived_metrics(totals).selectExpr(*REPORT_COLUMNS)


def with_derived_metrics(
    totals: DataFrame, reported_quantile: float = 0.5
) -> DataFrame:
    """Add ``flash_share``, ``median_range`` and ``digest_state``, derived from the counters and sketch."""
    return extend(
        totals,
        flash_share=FLASH_SHARE,
        median_range=quantile("sketch", reported_quantile),
        digest_state=sketch_json("sketch"),
    )


def audit_median_accuracy(
    enriched_bars: DataFrame,
    zone: str = TRADING_TIMEZONE,
    alpha: float = SKETCH_ALPHA,
    tolerance: float = 0.0105,
) -> DataFrame:
    """Compare each report row's approximate median with the exact lower median of the same bar ranges."""
    grouped_ranges = with_trading_day(enriched_bars, zone).groupBy(
        *REPORT_KEY, *aliased_columns(value=PRICE_RANGE)
    )
    value_counts = truncate_lineage(
        grouped_ranges.agg(*aliased_columns(cnt="count(*)"))
    )
    sketches = build_sketches(value_counts, REPORT_KEY, "value", alpha, weight="cnt")
    medians = project(
        sketches.join(
            compute_exact_medians(value_counts, REPORT_KEY), list(REPORT_KEY)
        ),
        *REPORT_KEY,
        minutes_cnt="sketch.value_cnt",
        median_range=quantile("sketch", 0.5),
        exact_median="lower_median",
    )
    error_expr = (
        "coalesce(try_divide(abs(median_range - exact_median), exact_median), 0D)"
    )
    return extend(
        extend(medians, relative_error=error_expr),
        within_bound=f"relative_error <= {tolerance!r}D",
    )
