"""Tests for flash burst detection against hand-computed cases and a brute-force reference."""

from random import Random

import pytest
from hypothesis import settings

from tests.builders import make_flash_crash_ticks, seconds, tick, make_ticks_df
from tests.compare import collect_sorted_tuples
from tickloom.operators.bursts import detect_flash_bursts
from tickloom.settings import BurstRule

RULES = [
    BurstRule(),
    BurstRule(1, 60, 30),
    BurstRule(2, 120, 0),
    BurstRule(5, 900, 400),
]
ALERT_COLUMNS = ("tick_id", seconds("window_start"), seconds("window_end"))

# Each case is (flash crash times, expected alerts with the default re-arm lag, expected alerts with zero lag).
HAND_COMPUTED_CASES = {
    "threshold reached": ([0, 100, 200], [(0, 200)], [(0, 200)]),
    "lower bound is strict": ([0, 100, 300], [], []),
    "just inside": ([0, 100, 299.999], [(0, 299.999)], [(0, 299.999)]),
    "suppressed": ([0, 100, 200, 250], [(0, 200)], [(0, 200)]),
    "equal times": ([0, 0, 0, 0], [(0, 0)], [(0, 0)]),
    "re-armed between ticks": (
        [0, 100, 200, 350],
        [(0, 200), (100, 350)],
        [(0, 200), (100, 350)],
    ),
    "short dip": ([0, 100, 200, 310], [(0, 200)], [(0, 200), (100, 310)]),
    "two episodes": (
        [0, 100, 200, 1000, 1010, 1020],
        [(0, 200), (1000, 1020)],
        [(0, 200), (1000, 1020)],
    ),
}


def brute_force_alerts(times, rule):
    """Return ``(position, start, end)`` for each alert, tracking and expiring every tick individually."""
    alerts, window_times, pending_expiry, armed = [], [], [], True
    for position, time in enumerate(times):
        for expired_time in sorted(
            ts
            for ts in pending_expiry
            if time - ts > rule.window_sec + rule.rearm_lag_sec
        ):
            pending_expiry.remove(expired_time)
            window_times = [ts for ts in window_times if ts > expired_time]
            armed = armed or len(window_times) < rule.min_flashes
        pending_expiry.append(time)
        window_times = [
            ts
            for ts in [*window_times, time]
            if max([*window_times, time]) - ts < rule.window_sec
        ]
        if armed and len(window_times) >= rule.min_flashes:
            alerts.append((position, min(window_times), max(window_times)))
            armed = False
    return alerts


def generate_out_of_order_times(seed, count=1500):
    """Generate days of flash crash times with bursts, gaps near the window length and very late arrivals."""
    rng, current_time, times = Random(seed), 0, []
    for _ in range(count):
        current_time += rng.choice(
            [0, 0, 10, 30, 30, 60, 90, 150, 270, 300, 330, 340, 1500]
        )
        times.append(
            current_time - rng.choice([0] * 8 + [30, 290, 300, 330, 400, 800, 5000])
        )
    return times


def with_duplicates(times, seed):
    """Return ``times`` interleaved with random duplicates of recent timestamps and of the first timestamp."""
    rng, result = Random(seed), []
    for time in times:
        result.append(time)
        while rng.random() < 0.4:
            result += [rng.choice([result[0], *result[-6:]])] * rng.choice([1, 1, 1, 7])
    return result


@pytest.mark.parametrize(("lag_sec", "outcome"), [(30, 1), (0, 2)])
def test_alerts_match_hand_computed_cases(spark, lag_sec, outcome):
    rows = [
        row
        for name, case in HAND_COMPUTED_CASES.items()
        for row in make_flash_crash_ticks(*case[0], contract_id=name)
    ]
    actual = collect_sorted_tuples(
        detect_flash_bursts(
            make_ticks_df(spark, rows), BurstRule(rearm_lag_sec=lag_sec)
        ),
        "contract_id",
        *ALERT_COLUMNS[1:]
    )
    assert actual == sorted(
        (name, *alert)
        for name, case in HAND_COMPUTED_CASES.items()
        for alert in case[outcome]
    )


@pytest.mark.parametrize("rule", RULES, ids=str)
def test_alerts_match_brute_force_in_event_time_order(spark, rule):
    times = sorted(generate_out_of_order_times(1))
    assert collect_sorted_tuples(
        detect_flash_bursts(make_ticks_df(spark, make_flash_crash_ticks(*times)), rule),
        *ALERT_COLUMNS
    ) == brute_force_alerts(times, rule)


def test_rejects_invalid_rule():
    with pytest.raises(ValueError):
        BurstRule(min_flashes=0)
