"""Alerts: one for every tick at a price limit, and one for every burst of flash-crash ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.clock import MICROS_PER_SEC, order_key
from tickloom.functions.columns import extend, aliased_columns, project, named_struct
from tickloom.operators.bars import build_contract_minute_bars, filter_ticks_by_minutes
from tickloom.operators.bursts import detect_flash_bursts
from tickloom.operators.ordered import (
    running_max,
    running_last,
    total,
    with_preceding_aggregates,
)
from tickloom.operators.ticks import EVENT_ORDER
from tickloom.settings import BurstRule
from tickloom.storage import truncate_lineage

# Values of ``alertType`` in serialized alert messages.
LIMIT_UP = "LIMIT_UP"
LIMIT_DOWN = "LIMIT_DOWN"
BURST_TYPE = "FLASH_CRASH_PATTERN"
LIMIT_TYPES = (LIMIT_UP, LIMIT_DOWN)

LIMIT_FIELDS = ("event_time", "price", "price_change_pct")
BURST_FIELDS = ("window_start", "window_end", "flash_count")
ALERT_FIELDS = (*LIMIT_FIELDS, *BURST_FIELDS)

NO_LIMIT = "NONE"
AT_LIMIT = "(limit_up OR limit_down)"
FLAGGED = "(limit_up OR limit_down OR flash_crash)"
LIMIT_STATE = f"CASE WHEN limit_up THEN '{LIMIT_UP}' WHEN limit_down THEN '{LIMIT_DOWN}' ELSE '{NO_LIMIT}' END"
ALERT_TIME = "coalesce(event_time, window_end)"

_FIRST_TICK_ID = f"min_by(tick_id, {order_key(*EVENT_ORDER)})"


def build_limit_alerts(ticks: DataFrame) -> DataFrame:
    """Build one alert per tick with a limit flag, without suppression. Limit-up takes precedence if both are set."""
    alerts = extend(ticks.filter(AT_LIMIT), alert_type=LIMIT_STATE, event_time="ts")
    return alerts.selectExpr(
        "tick_id", "alert_type", "contract_id", *LIMIT_FIELDS, "session_f"
    )


def combine_alerts(limit_alerts: DataFrame, bursts: DataFrame) -> DataFrame:
    """Union limit and burst alerts, with nulls for fields that do not apply to an alert's type."""
    return limit_alerts.unionByName(
        extend(bursts, alert_type=f"'{BURST_TYPE}'"), allowMissingColumns=True
    )


def build_all_alerts(ticks: DataFrame, rule: BurstRule = BurstRule()) -> DataFrame:
    """Build limit and burst alerts from stored ticks in a single scan. One tick can trigger both."""
    flagged = truncate_lineage(
        ticks.filter(FLAGGED).drop("sent_at", "spread", "volume_lots")
    )
    return combine_alerts(
        build_limit_alerts(flagged), detect_flash_bursts(flagged, rule)
    )


def find_limit_periods(ticks: DataFrame) -> DataFrame:
    """Return one row per run of a contract's consecutive ticks at the same limit, with its release time.

    Uses gaps-and-islands grouping: the segments in a run and the segment that ends it are all preceded
    by the same number of segments in other states, so that count serves as the run's grouping key.
    """
    with_counts = with_preceding_aggregates(
        _build_limit_state_segments(ticks),
        ["contract_id"],
        EVENT_ORDER,
        state_before=running_last("state"),
        not_up=total(f"int(state != '{LIMIT_UP}')"),
        not_down=total(f"int(state != '{LIMIT_DOWN}')"),
    )
    limit_or_release = with_counts.filter(
        f"state IN {LIMIT_TYPES} OR state_before IN {LIMIT_TYPES}"
    )
    exploded = extend(
        limit_or_release,
        alert_type="explode(array_distinct(array(state, state_before)))",
    )
    run_key = aliased_columns(run=f"IF(alert_type = '{LIMIT_UP}', not_up, not_down)")
    in_run = "FILTER (WHERE state = alert_type)"
    aggregates = {
        "start_ts": f"min(ts) {in_run}",
        "end_ts": f"max(last_ts) {in_run}",
        "released_ts": "min(ts) FILTER (WHERE state != alert_type)",
        "tick_cnt": f"sum(tick_cnt) {in_run}",
        "sum_lots": f"try_sum(sum_lots) {in_run}",
    }
    return (
        exploded.filter(f"alert_type IN {LIMIT_TYPES}")
        .groupBy("contract_id", "alert_type", *run_key)
        .agg(*aliased_columns(first_tick_id=f"{_FIRST_TICK_ID} {in_run}", **aggregates))
        .selectExpr("first_tick_id", "contract_id", "alert_type", *aggregates)
    )


def find_limits_after_flash(
    ticks: DataFrame, within_sec: int = BurstRule.window_sec
) -> DataFrame:
    """Find limit alerts raised less than ``within_sec`` after a flash tick of the same contract.

    Joining alerts to flash ticks would produce every pair during a crash. Instead, each alert takes
    the difference between the contract's running flash tick counts at the two ends of its window.
    """
    # At equal timestamps, window ends sort before flash ticks and starts after them, so both bounds are exclusive.
    end_event = "0"
    flash_event = "1"
    start_event = "2"
    events = ", ".join(
        named_struct(
            micros=f"unix_micros(ts) - {offset_sec * MICROS_PER_SEC}", event=event
        )
        for event, offset_sec in (
            (end_event, 0),
            (flash_event, 0),
            (start_event, within_sec),
        )
    )
    timeline = (
        ticks.filter(FLAGGED)
        .selectExpr("*", f"inline(array({events}))")
        .filter(f"IF(event = {flash_event}, flash_crash, {AT_LIMIT})")
        .selectExpr(
            "tick_id",
            f"{LIMIT_STATE} AS alert_type",
            "contract_id",
            "ts",
            "micros",
            "event",
        )
    )
    with_counts = with_preceding_aggregates(
        timeline,
        ["contract_id"],
        ["micros", "event", "tick_id"],
        flashes=total(f"int(event = {flash_event})"),
        newest=running_max(f"IF(event = {flash_event}, ts, NULL)"),
    )
    return (
        with_counts.filter(f"event != {flash_event}")
        .groupBy(
            "tick_id", "alert_type", "contract_id", *aliased_columns(event_time="ts")
        )
        .agg(
            *aliased_columns(
                flash_cnt=f"sum(IF(event = {end_event}, flashes, -flashes))",
                last_flash_ts="max(newest)",
            )
        )
        .filter("flash_cnt > 0")
    )


def _build_limit_state_segments(ticks: DataFrame) -> DataFrame:
    """Build one segment per contract minute with a single limit state, and one per tick in mixed-state minutes."""
    bars = build_contract_minute_bars(
        ticks,
        ts="min(ts)",
        tick_id=_FIRST_TICK_ID,
        last_ts="max(ts)",
        limit_up="bool_and(limit_up)",
        limit_down="bool_and(limit_down AND NOT limit_up)",
        any_limit=f"bool_or({AT_LIMIT})",
    )
    segment_cols = ("contract_id", *EVENT_ORDER, "last_ts", "tick_cnt", "sum_lots")
    is_mixed = f"any_limit AND NOT {AT_LIMIT}"
    bars = truncate_lineage(
        project(bars, *segment_cols, "win_start", state=LIMIT_STATE, mixed=is_mixed)
    )
    tick_segments = project(
        filter_ticks_by_minutes(ticks, bars.filter("mixed")),
        "contract_id",
        *EVENT_ORDER,
        last_ts="ts",
        tick_cnt="1L",
        sum_lots="volume_lots",
        state=LIMIT_STATE,
    )
    return (
        bars.filter("NOT mixed")
        .select(*segment_cols, "state")
        .unionByName(truncate_lineage(tick_segments))
    )
