"""Batch flash burst detection over historical ticks in event-time order.

In event-time order, the burst rule can be expressed with window functions. ``burst_detector`` applies
the same rule to streams in arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.clock import HOUR_SEC, MICROS_PER_SEC, MINUTE_SEC
from tickloom.functions.columns import extend, aliased_columns, project, named_struct
from tickloom.operators.ordered import (
    running_last,
    total,
    with_overlapping_spans,
    with_preceding_aggregates,
)
from tickloom.settings import BurstRule
from tickloom.storage import truncate_lineage

BURST_COLUMNS = ("contract_id", "window_start", "window_end", "flash_count", "tick_id")

_SPAN_PARTITION = "PARTITION BY contract_id, _span"
_ORDERED_SPAN_WINDOW = f"{_SPAN_PARTITION} ORDER BY micros, tick_id"


def detect_flash_bursts(ticks: DataFrame, rule: BurstRule = BurstRule()) -> DataFrame:
    """Return one row per burst episode, with the ``tick_id`` and ``session_f`` of the triggering tick."""
    trigger_ticks = _apply_rules(ticks, [rule]).filter("burst_start_0 IS NOT NULL")
    bursts = extend(
        trigger_ticks,
        window_start="burst_start_0",
        window_end="ts",
        flash_count=f"{rule.min_flashes}L",
    )
    return bursts.selectExpr(*BURST_COLUMNS, "session_f")


def sweep_burst_rules(
    ticks: DataFrame,
    thresholds: Sequence[int] = (2, 3, 5),
    windows_min: Sequence[int] = (1, 5, 15),
) -> DataFrame:
    """Count the alerts each threshold and window combination would raise. All combinations share one sort."""
    rules = [
        BurstRule(threshold, minutes * MINUTE_SEC)
        for threshold in thresholds
        for minutes in windows_min
    ]
    rule_indices = range(len(rules))
    per_contract = (
        _apply_rules(ticks, rules)
        .groupBy("contract_id")
        .agg(
            *aliased_columns(
                **{
                    f"alerts_{index}": f"count(burst_start_{index})"
                    for index in rule_indices
                }
            )
        )
    )
    rule_stats = ", ".join(
        named_struct(
            min_flashes=str(rule.min_flashes),
            window_min=str(rule.window_sec // MINUTE_SEC),
            alert_cnt=f"coalesce(sum(alerts_{index}), 0)",
            contract_cnt=f"count_if(alerts_{index} > 0)",
            max_per_contract=f"coalesce(max(alerts_{index}), 0)",
        )
        for index, rule in enumerate(rules)
    )
    return per_contract.agg(
        *aliased_columns(outcomes=f"array({rule_stats})")
    ).selectExpr("inline(outcomes)")


def count_flash_ticks(
    ticks: DataFrame, window_sec: int = BurstRule.window_sec
) -> DataFrame:
    """Return each flash tick with the count and earliest time of its contract's flash ticks in the trailing window.

    A sliding frame would be quadratic in a dense window. Instead, a marker is inserted at the start
    of each tick's window and the timeline is scanned once in reverse. The window count is the
    difference between the running counts at the marker and at the tick.
    """
    tick_event = named_struct(backwards="-unix_micros(ts)", is_tick="true")
    marker_event = named_struct(
        backwards=f"{window_sec * MICROS_PER_SEC} - unix_micros(ts)", is_tick="false"
    )
    flash_ticks = truncate_lineage(
        ticks.filter("flash_crash").select("tick_id", "contract_id", "ts", "price")
    )
    timeline = flash_ticks.selectExpr(
        "*", "~tick_id AS tie", f"inline(array({tick_event}, {marker_event}))"
    )
    with_counts = with_preceding_aggregates(
        timeline,
        ["contract_id"],
        ["backwards", "is_tick", "tie"],
        passed=total("int(is_tick)"),
        last_passed=running_last("IF(is_tick, ts, NULL)"),
    )
    aggregates = aliased_columns(
        window_start="min(IF(is_tick, NULL, last_passed))",
        window_cnt="sum(IF(is_tick, -passed, passed))",
    )
    return with_counts.groupBy(*flash_ticks.columns).agg(*aggregates)


def _apply_rules(ticks: DataFrame, rules: Sequence[BurstRule]) -> DataFrame:
    """Return flash ticks with a ``burst_start_<n>`` column per rule, non-null where the tick triggers an alert.

    Once a timestamp's tick count reaches the threshold, further ticks at that timestamp can neither
    trigger an alert nor affect a later one. Spark drops them before the shuffle, so the rows per
    contract and span are bounded by the span's duration, regardless of tick volume.
    """
    flash_ticks = project(
        ticks.filter("flash_crash"), "contract_id", "ts", "tick_id", "session_f"
    )
    ranked = extend(
        flash_ticks,
        tie="row_number() OVER (PARTITION BY contract_id, ts ORDER BY tick_id)",
    )
    candidates = ranked.filter(f"tie <= {max(rule.min_flashes for rule in rules)}")
    lookback_sec = max(rule.memory_sec for rule in rules)
    spans = with_overlapping_spans(
        candidates, "ts", max(HOUR_SEC, 4 * lookback_sec), lookback_sec
    )

    state_exprs = {"place": f"row_number() OVER ({_ORDERED_SPAN_WINDOW})"}
    alert_exprs = {}
    for index, rule in enumerate(rules):
        state_exprs[f"oldest_{index}"] = _full_window_start(rule)
        state_exprs[f"rearms_{index}"] = _rearm_condition(rule)
        alert_exprs[f"burst_start_{index}"] = _burst_start(
            f"oldest_{index}", f"rearms_{index}"
        )
    return extend(
        extend(extend(spans, micros="unix_micros(ts)"), **state_exprs), **alert_exprs
    ).filter("_own")


def _lag_micros(offset: int) -> str:
    return (
        f"lag(micros, {offset}) OVER ({_ORDERED_SPAN_WINDOW})" if offset else "micros"
    )


def _full_window_start(rule: BurstRule) -> str:
    """Return SQL for the oldest of the last ``min_flashes`` timestamps, or null unless all are in the window."""
    oldest = _lag_micros(rule.min_flashes - 1)
    return f"IF({oldest} > micros - {rule.window_us}, {oldest}, NULL)"


def _rearm_condition(rule: BurstRule) -> str:
    """Return SQL that checks whether a tick expires just before this one, leaving the window below the threshold."""
    latest_expired = f"""max(micros) OVER ({_SPAN_PARTITION} ORDER BY micros
        RANGE BETWEEN UNBOUNDED PRECEDING AND {rule.expiry_us + 1} PRECEDING)"""
    previous = _lag_micros(1)
    oldest = _lag_micros(rule.min_flashes)
    meets_threshold = f"{oldest} > {previous} - {rule.window_us} AND {oldest} >= micros - {rule.expiry_us}"
    return f"{latest_expired} >= {previous} - {rule.expiry_us} AND ({meets_threshold}) IS NOT TRUE"


def _burst_start(oldest_col: str, rearm_col: str) -> str:
    """Return SQL for the window start, set only when the threshold is first reached since the last re-arm."""
    frame_prefix = f"{_ORDERED_SPAN_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    last_full_row = (
        f"max(IF({oldest_col} IS NULL, 0, place)) OVER ({frame_prefix} 1 PRECEDING)"
    )
    last_rearm_row = f"max(IF({rearm_col}, place, 1)) OVER ({frame_prefix} CURRENT ROW)"
    return f"IF({last_rearm_row} > coalesce({last_full_row}, 0), timestamp_micros({oldest_col}), NULL)"
