"""Price range and spread statistics per contract, and detection of bars with outlier ranges."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.clock import interval_index
from tickloom.functions.columns import extend, aliased_columns, project
from tickloom.functions.sketch import (
    alpha_literal,
    bucket_index,
    bucket_value,
    percentiles,
    quantile_bucket,
)
from tickloom.operators.bars import BAR_KEY, PRICE_RANGE, SERIES_KEY, with_trading_day
from tickloom.operators.sketches import build_sketches, collect_sketch
from tickloom.settings import BAR_WIDTH_SEC, SKETCH_ALPHA, TRADING_TIMEZONE
from tickloom.storage import truncate_lineage

CONTRACT_DAY_KEY = ("contract_id", "trading_day")

# Limits the chunk size in smoothed_range so that weights stay above e ** -_MAX_DECAY and cannot underflow.
_MAX_DECAY = 200


def build_daily_range_sketches(
    bars: DataFrame, zone: str = TRADING_TIMEZONE, alpha: float = SKETCH_ALPHA
) -> DataFrame:
    """Build a sketch of bar price ranges per contract and trading day, across all sessions."""
    return build_sketches(
        with_trading_day(bars, zone), CONTRACT_DAY_KEY, PRICE_RANGE, alpha
    )


def compute_spread_quantiles(
    ticks: DataFrame,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99),
    alpha: float = SKETCH_ALPHA,
) -> DataFrame:
    """Estimate bid-ask spread quantiles per contract and session, with relative error at most ``alpha``."""
    sketches = build_sketches(ticks, SERIES_KEY, "spread", alpha)
    return project(
        sketches,
        *SERIES_KEY,
        tick_cnt="sketch.value_cnt",
        **percentiles("sketch", *quantiles),
    )


def find_wide_range_bars(
    bars: DataFrame,
    q: float = 0.99,
    min_history: int = 20,
    zone: str = TRADING_TIMEZONE,
    alpha: float = SKETCH_ALPHA,
) -> DataFrame:
    """Return bars whose range is in a higher sketch bucket than quantile ``q`` of the contract's prior days."""
    ranges = truncate_lineage(
        project(
            with_trading_day(bars, zone),
            *BAR_KEY,
            "trading_day",
            price_range=PRICE_RANGE,
        )
    )
    ranges = extend(ranges, id=bucket_index("price_range", alpha))
    thresholds = project(
        _build_history_sketches(ranges, alpha),
        *CONTRACT_DAY_KEY,
        history_cnt="sketch.value_cnt",
        threshold_id=quantile_bucket("sketch", q),
    )
    outliers = ranges.join(
        thresholds.filter(f"history_cnt >= {min_history}"), list(CONTRACT_DAY_KEY)
    ).filter("id IS NOT NULL AND (threshold_id IS NULL OR id > threshold_id)")
    threshold_expr = bucket_value("threshold_id", alpha_literal(alpha))
    return project(
        outliers,
        *BAR_KEY,
        "price_range",
        "history_cnt",
        history_quantile=threshold_expr,
    )


def smoothed_range(
    bars: DataFrame, weight: float = 0.1, width_sec: int = BAR_WIDTH_SEC
) -> DataFrame:
    """Compute the exponentially weighted moving average (EWMA) of the range per contract and session.

    The recurrence is linear, so the history can be split into time chunks. Within a chunk, the EWMA
    is a weighted running sum plus the chunk's decayed initial value. The initial values are derived
    from one summary row per chunk. The full history is used, with no lookback limit.
    """
    if not 0 < weight < 1:
        raise ValueError(f"the weight must lie strictly between 0 and 1, got {weight}")
    decay = f"{1 - weight!r}D"
    bars_per_chunk = int(_MAX_DECAY / -math.log1p(-weight))
    chunk_window = (
        "OVER (PARTITION BY contract_id, session_f, chunk ORDER BY win_start)"
    )
    chunk_expr = interval_index("win_start", bars_per_chunk * width_sec)
    numbered = extend(
        project(bars, *BAR_KEY, price_range=PRICE_RANGE, chunk=chunk_expr),
        n=f"row_number() {chunk_window}",
    )
    scale_expr = f"pow({decay}, {bars_per_chunk} - n)"
    weighted_sum_expr = (
        f"sum({weight!r}D * price_range * {scale_expr}) {chunk_window} / {scale_expr}"
    )
    partial_sums = truncate_lineage(
        extend(numbered, left_over=f"pow({decay}, n)", gained=weighted_sum_expr)
    )
    chunk_summaries = partial_sums.groupBy(*SERIES_KEY, "chunk").agg(
        *aliased_columns(
            first_range="min_by(price_range, n)",
            left_over="min(left_over)",
            gained="max_by(gained, n)",
        )
    )
    series_window = "PARTITION BY contract_id, session_f ORDER BY chunk"
    initial_value_expr = f"""aggregate(
        collect_list(struct(left_over, gained)) OVER ({series_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
        first(first_range) OVER ({series_window}),
        (level, earlier) -> level * earlier.left_over + earlier.gained)"""
    initial_values = project(
        chunk_summaries, *SERIES_KEY, "chunk", level=initial_value_expr
    )
    ewma_expr = (
        "IF(n = 1 AND level = price_range, price_range, level * left_over + gained)"
    )
    return project(
        partial_sums.join(initial_values, [*SERIES_KEY, "chunk"]),
        *BAR_KEY,
        "price_range",
        smoothed_range=ewma_expr,
    )


def _build_history_sketches(ranges: DataFrame, alpha: float) -> DataFrame:
    """Build a cumulative sketch of all prior days for each contract and day.

    Each bucket's running count is forward-filled until it next changes, so the cost is
    O(days * buckets) rather than quadratic in the length of the history.
    """
    bucket_window = "OVER (PARTITION BY contract_id, id ORDER BY trading_day)"
    daily_counts = ranges.groupBy(*CONTRACT_DAY_KEY, "id").agg(
        *aliased_columns(added="count(*)")
    )
    running_counts = project(
        daily_counts,
        "contract_id",
        "id",
        cnt=f"sum(added) {bucket_window}",
        first_day="date_add(trading_day, 1)",
        last_day=f"coalesce(lead(trading_day) {bucket_window}, max(trading_day) OVER (PARTITION BY contract_id))",
    )
    days_expr = "explode(sequence(unix_date(first_day), unix_date(last_day)))"
    filled_counts = extend(
        running_counts.filter("first_day <= last_day"), day_number=days_expr
    )
    sketches = filled_counts.groupBy("contract_id", "day_number").agg(
        *aliased_columns(sketch=collect_sketch(alpha_literal(alpha)))
    )
    return project(
        sketches, "contract_id", "sketch", trading_day="date_from_unix_date(day_number)"
    )
