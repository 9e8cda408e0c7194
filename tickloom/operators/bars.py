"""Bars: ticks aggregated per contract, session and clock minute.

Every measure supports map-side aggregation, so a busy contract shuffles one row per minute and input
split regardless of its tick count. Downstream, a contract's row count is bounded by the time range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tickloom.functions import wide_sum
from tickloom.functions.clock import (
    MICROS_PER_SEC,
    MINUTE_SEC,
    floor_to,
    local_date,
    add_seconds,
)
from tickloom.functions.columns import (
    extend,
    aliased_columns,
    named_struct,
    sum_aggregates,
)
from tickloom.operators.joins import fits_broadcast, join_skewed
from tickloom.operators.ticks import CLOSE_PRICE, OPEN_PRICE
from tickloom.settings import BAR_WIDTH_SEC, TRADING_TIMEZONE

SERIES_KEY = ("contract_id", "session_f")
BAR_KEY = (*SERIES_KEY, "win_start")
PRICE_RANGE = "(max_price - min_price)"

_MEASURES = {
    "min_price": "min(price)",
    "max_price": "max(price)",
    "sum_lots": wide_sum.total("volume_lots"),
    "avg_spread": "avg(spread)",
    "tick_cnt": "count(*)",
    "flash_cnt": "count_if(flash_crash)",
}
_MERGED_MEASURES = {
    "min_price": "min(min_price)",
    "max_price": "max(max_price)",
    "sum_lots": f"IF(count(sum_lots) = count(*), {wide_sum.total('sum_lots')}, NULL)",
    "avg_spread": "try_divide(sum(avg_spread * tick_cnt), sum(tick_cnt))",
    **sum_aggregates("tick_cnt", "flash_cnt"),
}
BAR_COLUMNS = (*BAR_KEY, "win_end", *_MEASURES)


def minute_bars(
    ticks: DataFrame,
    width_sec: int = BAR_WIDTH_SEC,
    keys: Sequence[str] = SERIES_KEY,
    **extra_measures: str,
) -> DataFrame:
    """Aggregate batch or streaming ticks into one bar per key and non-empty window ``[win_start, win_end)``.

    Ticks are not deduplicated. ``sum_lots`` is exact, and null only if the total overflows 64 bits.
    ``extra_measures`` are additional aggregates over a bar's ticks.
    """
    return _aggregate_by_window(ticks, width_sec, keys, {**_MEASURES, **extra_measures})


def build_partial_bars(ticks: DataFrame, width_sec: int = BAR_WIDTH_SEC) -> DataFrame:
    """Pre-aggregate ticks into mergeable partial bars, with the latest tick timestamp as ``ts``."""
    high, low = wide_sum.split_sum_aggregates("volume_lots")
    base_measures = {
        name: _MEASURES[name]
        for name in ("min_price", "max_price", "tick_cnt", "flash_cnt")
    }
    partial_measures = {
        "ts": "max(ts)",
        "high_lots": high,
        "low_lots": low,
        "spread_sum": "sum(spread)",
    }
    return _aggregate_by_window(
        ticks, width_sec, SERIES_KEY, {**base_measures, **partial_measures}
    )


def merge_partial_bars(
    partial_bars: DataFrame, width_sec: int = BAR_WIDTH_SEC
) -> DataFrame:
    """Merge a table or stream of ``build_partial_bars`` output into complete bars."""
    totals = {
        "sum_lots": wide_sum.combine_halves("sum(high_lots)", "sum(low_lots)"),
        "avg_spread": "sum(spread_sum) / sum(tick_cnt)",
    }
    return _aggregate_by_window(
        partial_bars, width_sec, SERIES_KEY, {**_MERGED_MEASURES, **totals}
    )


def _aggregate_by_window(
    ticks: DataFrame, width_sec: int, keys: Sequence[str], measures: dict[str, str]
) -> DataFrame:
    if ticks.isStreaming:
        # The watermark needs a window column to finalize bars; batch grouping is faster on a plain timestamp.
        window = F.window("ts", f"{width_sec} seconds")
        start = "window.start"
    else:
        window = expr(f"{floor_to('ts', width_sec)} AS window_start")
        start = "window_start"
    bars = ticks.groupBy(*keys, window).agg(*aliased_columns(**measures))
    return bars.selectExpr(
        *keys,
        f"{start} AS win_start",
        f"{add_seconds(start, width_sec)} AS win_end",
        *measures,
    )


def build_contract_minute_bars(ticks: DataFrame, **extra_measures: str) -> DataFrame:
    """Build minute bars per contract across all sessions."""
    return minute_bars(ticks, MINUTE_SEC, ("contract_id",), **extra_measures)


def bar_end(time_col: str, width_sec: int = BAR_WIDTH_SEC) -> str:
    """Return SQL for the exclusive end of the bar containing a timestamp."""
    return add_seconds(floor_to(time_col, width_sec), width_sec)


def filter_ticks_by_minutes(ticks: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the ticks that fall within ``bars``, with ``win_start`` added.

    ``bars`` holds materialized rows from ``build_contract_minute_bars``.
    """
    minute_keys = bars.select("contract_id", "win_start")
    keyed_ticks = extend(ticks, win_start=floor_to("ts", MINUTE_SEC))
    return join_skewed(
        keyed_ticks,
        minute_keys,
        minute_keys.columns,
        "left_semi",
        broadcast=fits_broadcast(minute_keys),
    )


def build_candle_bars(ticks: DataFrame, width_sec: int = BAR_WIDTH_SEC) -> DataFrame:
    """Build bars with open and close prices, and a ``vwap`` over ticks with positive volume."""
    traded_lots = "double(IF(volume_lots > 0, volume_lots, NULL))"
    vwap = f"sum(price * {traded_lots}) / sum({traded_lots})"
    return minute_bars(
        ticks, width_sec, open_price=OPEN_PRICE, close_price=CLOSE_PRICE, vwap=vwap
    )


def with_trading_day(bars: DataFrame, zone: str = TRADING_TIMEZONE) -> DataFrame:
    """Add the local date of each bar's exclusive end, so the 23:59 bar belongs to the next day."""
    return extend(bars, trading_day=local_date("win_end", zone))


def merge_bars(bars: DataFrame) -> DataFrame:
    """Combine rows that describe the same bar but were built from different ticks."""
    return bars.groupBy(*BAR_KEY, "win_end").agg(*aliased_columns(**_MERGED_MEASURES))


def deduplicate_bars(published_bars: DataFrame) -> DataFrame:
    """Deduplicate published bars, keeping each bar's latest values and its message count as ``copy_cnt``."""
    value_cols = BAR_COLUMNS[len(BAR_KEY) :]
    latest = f"max_by(struct({', '.join(value_cols)}), struct(sent_at, message_id))"
    deduplicated = published_bars.groupBy(*BAR_KEY).agg(
        *aliased_columns(last_copy=latest, copy_cnt="count(*)")
    )
    return deduplicated.selectExpr(*BAR_KEY, "last_copy.*", "copy_cnt")


def resample_bars(
    bars: DataFrame, widths_min: Sequence[int] = (5, 15, 60)
) -> DataFrame:
    """Resample bars into epoch-aligned windows of each width, in one shuffle and without reading ticks."""
    windows = ", ".join(
        named_struct(
            width_min=str(width), wide_start=floor_to("win_start", width * MINUTE_SEC)
        )
        for width in widths_min
    )
    merged = (
        bars.selectExpr("*", f"inline(array({windows}))")
        .groupBy("width_min", *SERIES_KEY, "wide_start")
        .agg(*aliased_columns(**_MERGED_MEASURES, bar_cnt="count(*)"))
    )
    return merged.selectExpr(
        "width_min",
        *SERIES_KEY,
        "wide_start AS win_start",
        f"timestamp_micros(unix_micros(wide_start) + width_min * {MINUTE_SEC * MICROS_PER_SEC}L) AS win_end",
        *_MERGED_MEASURES,
        "bar_cnt",
    )
