"""Operator tests with expected results calculated by hand or with a plain Python loop."""

import json
import math
import statistics
from datetime import date
from itertools import product
from random import Random

import pytest

from tests.builders import (
    make_changes_df,
    delete,
    make_flash_crash_ticks,
    make_df,
    make_messages_df,
    put,
    seconds,
    tick,
    make_ticks_df,
)
from tests.compare import assert_dataframes_equal, collect_sorted_tuples
from tickloom.operators import dictionary, incidents, lateness, rollups
from tickloom.operators.alerts import find_limit_periods
from tickloom.operators.bars import (
    build_partial_bars,
    merge_partial_bars,
    merge_bars,
    minute_bars,
)
from tickloom.operators.bursts import detect_flash_bursts, count_flash_ticks
from tickloom.operators.decode import bars_from_messages
from tickloom.operators.prices import compute_realized_volatility
from tickloom.operators.ranges import find_wide_range_bars
from tickloom.operators.report import daily_report
from tickloom.operators.running_report import build_running_report
from tickloom.sources import schemas

# In arrival order. With a 30 s watermark delay, the tick at 90 s closes the first window; the one at 89 s does not.
OUT_OF_ORDER_TICKS = [
    tick(10),
    tick(89),
    tick(20),
    tick(90),
    tick(30, price=104.0, volume_lots=5),
    tick(40, "B"),
    tick(61),
]


def test_running_report_matches_cumulative_aggregates(spark, as_if_large):
    rng = Random(0)
    bars = [
        (*key, rng.choice([0, 1, 2, 5, 40]), rng.random() < 0.3)
        for key in product(range(60), "AB")
    ]
    ticks = [
        tick(60 * minute, contract, flash_crash=flash)
        for minute, contract, _, flash in bars
    ]
    ticks += [
        tick(60 * minute + 1, contract, price=100.0 + price_range)
        for minute, contract, price_range, _ in bars
    ]
    changes = make_changes_df(spark, [put(0), put(0, "B")])
    versions = build_running_report(
        dictionary.enrich_asof_bar_end(
            minute_bars(make_ticks_df(spark, ticks)), changes
        )
    )
    actual = collect_sorted_tuples(
        versions,
        "minutes_cnt",
        "contract_id",
        "total_volume_t",
        "flash_minutes_cnt",
        "median_range",
    )
    assert len(actual) == len(bars)
    for count, version in enumerate(actual, 1):
        _, contracts, price_ranges, flash_flags = zip(*bars[:count])
        median = pytest.approx(statistics.median_low(price_ranges), rel=0.0101)
        assert version == (
            count,
            contracts[-1],
            200.0 * count,
            sum(flash_flags),
            median,
        )


def test_flash_count_excludes_tick_exactly_one_window_earlier(spark):
    counts = count_flash_ticks(
        make_ticks_df(spark, [*make_flash_crash_ticks(0, 0, 299, 300, 599), tick(100)])
    )
    expected = [(0, 1, 0), (1, 2, 0), (2, 3, 0), (3, 2, 299), (4, 2, 300)]
    assert (
        collect_sorted_tuples(counts, "tick_id", "window_cnt", seconds("window_start"))
        == expected
    )


def test_unmatched_bar_reasons_and_backfill_rebooking(spark):
    bars = minute_bars(
        make_ticks_df(
            spark, [tick(0, contract) for contract in ("A", "GONE", "LATER", "NEVER")]
        )
    )
    history = [put(60), put(0, "GONE"), delete(1, "GONE"), delete(0, "NEVER")]
    changes = make_changes_df(
        spark, [*history, put(61, "LATER", "EXB", 1.0), put(62, "LATER", "EXC")]
    )
    unmatched = dictionary.find_unmatched_bars(
        dictionary.enrich_asof_bar_end(bars, changes), changes
    )
    expected_reasons = [
        ("GONE", "deleted"),
        ("LATER", "not_yet_listed"),
        ("NEVER", "never_listed"),
    ]
    assert collect_sorted_tuples(unmatched, "contract_id", "reason") == expected_reasons
    report = daily_report(
        dictionary.enrich_with_backfill(bars, changes), rebooked_cnt="int(rebooked)"
    )
    expected_rows = [("EXA", 100.0, 1, 0), ("EXB", 2.0, 1, 1), ("UNKNOWN", 0.0, 2, 0)]
    assert (
        collect_sorted_tuples(
            report, "exchange_code", "total_volume_t", "minutes_cnt", "rebooked_cnt"
        )
        == expected_rows
    )


def test_finds_late_ticks(spark):
    late = lateness.find_late_ticks(make_ticks_df(spark, OUT_OF_ORDER_TICKS))
    assert collect_sorted_tuples(late, "tick_id", seconds("high_ts"), "behind_ms") == [
        (4, 90, 60_000),
        (5, 90, 50_000),
    ]


def test_delay_sweep_reports_dropped_data_per_watermark_delay(spark):
    sweep = lateness.sweep_delays(
        make_ticks_df(spark, OUT_OF_ORDER_TICKS), (29, 30, 31)
    )
    assert collect_sorted_tuples(sweep) == [
        (29, 3, 9, 3 / 7, 2, 1),
        (30, 2, 7, 2 / 7, 2, 1),
        (31, 0, 0, 0, 0, 0),
    ]


def test_compares_report_with_and_without_late_ticks(spark):
    impact = lateness.compute_late_tick_impact(
        make_ticks_df(spark, OUT_OF_ORDER_TICKS), make_changes_df(spark, [put(0)])
    )
    metrics = (
        "late_tick_cnt",
        "total_volume_t",
        "live_total_volume_t",
        "minutes_cnt",
        "live_minutes_cnt",
    )
    expected = [
        ("EXA", 1, 750.0, 500.0, 2, 2, 0.0),
        ("UNKNOWN", 1, 0.0, 0.0, 1, 0, None),
    ]
    assert (
        collect_sorted_tuples(impact, "exchange_code", *metrics, "live_median_range")
        == expected
    )


def test_limit_period_ends_only_on_state_change(spark):
    up = {"limit_up": True}
    down = {"limit_down": True}
    ticks = [
        tick(0, **up),
        tick(90_000, **up, **down),
        tick(90_001, **down),
        tick(90_001),
        tick(90_002, **down),
    ]
    periods = find_limit_periods(make_ticks_df(spark, ticks))
    expected = [
        (0, "LIMIT_UP", 2, 4, 90_001),
        (2, "LIMIT_DOWN", 1, 2, 90_001),
        (4, "LIMIT_DOWN", 1, 2, None),
    ]
    assert (
        collect_sorted_tuples(
            periods,
            "first_tick_id",
            "alert_type",
            "tick_cnt",
            "sum_lots",
            seconds("released_ts"),
        )
        == expected
    )


def test_price_recovery_counts_only_within_30_minutes(spark):
    ticks = make_flash_crash_ticks(0, 10, 20, contract_id="NEW")
    for contract, recovered_at in (("A", 1820), ("B", 1821)):
        crash_ticks = [
            tick(-90_000, contract, price=110.0),
            tick(5, contract, price=80.0),
            *make_flash_crash_ticks(0, 10, 20, contract_id=contract),
        ]
        ticks += [
            *crash_ticks,
            tick(600, contract, price=109.0),
            tick(recovered_at, contract, price=110.0),
        ]
    impacts = incidents.compute_burst_price_impact(make_ticks_df(spark, ticks))
    expected = [
        ("A", 110.0, 80.0, 8, 1820),
        ("B", 110.0, 80.0, 8, None),
        ("NEW", None, 100.0, 6, None),
    ]
    assert (
        collect_sorted_tuples(
            impacts,
            "contract_id",
            "price_before",
            "low_price",
            "sum_lots",
            seconds("recovered_ts"),
        )
        == expected
    )


def test_groups_bursts_transitively_by_exchange_and_commodity(spark):
    burst_times = {"A": 0, "B": 60, "C": 120, "D": 181, "X": 0, "Y": 0}
    ticks = [
        row
        for contract, ts in burst_times.items()
        for row in make_flash_crash_ticks(ts, ts, ts, contract_id=contract)
    ]
    wheat = {"commodity": "WHEAT"}
    changes = [
        put(-1),
        put(-1, "B") | wheat,
        put(-1, "C", "EXB") | wheat,
        put(-1, "D", "EXB"),
    ]
    actual = incidents.group_bursts_into_incidents(
        detect_flash_bursts(make_ticks_df(spark, ticks)),
        make_changes_df(spark, changes),
    )
    expected = [
        ("A", 2, 3),
        ("B", 2, 3),
        ("C", 2, 3),
        ("D", 11, 1),
        ("X", 14, 1),
        ("Y", 17, 1),
    ]
    assert (
        collect_sorted_tuples(actual, "contract_id", "incident_id", "burst_cnt")
        == expected
    )


def test_groups_long_chain_of_linked_bursts_into_one_incident(spark):
    contracts = [f"C{i:03}" for i in range(100)]
    ticks = [
        row
        for contract in contracts
        for row in make_flash_crash_ticks(0, 0, 0, contract_id=contract)
    ]
    changes = [
        put(-1, contract, f"EX{i // 2}") | {"commodity": f"GOOD{(i + 1) // 2}"}
        for i, contract in enumerate(contracts)
    ]
    actual = incidents.group_bursts_into_incidents(
        detect_flash_bursts(make_ticks_df(spark, ticks)),
        make_changes_df(spark, changes),
    )
    assert collect_sorted_tuples(actual, "contract_id", "incident_id", "burst_cnt") == [
        (contract, 2, 100) for contract in contracts
    ]


def test_volatility_uses_close_prices_and_drawdown_uses_tick_prices(spark):
    prices = {0: 100.0, 60: 90.0, 61: 200.0, 62: 120.0, 63: 0.0, 600: 150.0}
    volatility = compute_realized_volatility(
        make_ticks_df(spark, [tick(ts, price=price) for ts, price in prices.items()])
    )
    (row,) = collect_sorted_tuples(
        volatility, "return_cnt", "realized_vol", "max_drawdown"
    )
    assert row == pytest.approx((2, math.hypot(math.log(1.2), math.log(1.25)), 0.4))


def test_wide_range_detection_requires_minimum_history_from_prior_days(spark):
    price_ranges = {("A", minute): 1 for minute in range(20)} | {
        ("B", minute): 1 for minute in range(19)
    }
    price_ranges |= {("A", 1440): 1, ("A", 1441): 2, ("A", 1442): 2, ("B", 1440): 9}
    ticks = [
        tick(60 * minute, contract, price=100.0 + delta)
        for (contract, minute), price_range in price_ranges.items()
        for delta in (0, price_range)
    ]
    wide_bars = find_wide_range_bars(minute_bars(make_ticks_df(spark, ticks)))
    assert (
        collect_sorted_tuples(wide_bars, "contract_id", "price_range", "history_cnt")
        == [("A", 2.0, 20)] * 2
    )


def test_rollups_sum_counters_and_merge_only_valid_sketches(spark):
    def make_report_row(day, bar_cnt, digest):
        key = {
            "exchange_code": "EXA",
            "session_f": "MAIN",
            "trading_day": date.fromisoformat(day),
        }
        return {
            **key,
            "total_volume_t": 1.0,
            "minutes_cnt": bar_cnt,
            "flash_minutes_cnt": 1,
            "digest_state": digest,
        }

    zeros, ones = (
        {"alpha": 0.01, "zero_count": n, "buckets": buckets}
        for n, buckets in ((1, {}), (0, {"0": 3}))
    )
    days = [
        ("2024-01-25", 1, json.dumps(zeros)),
        ("2024-01-31", 3, json.dumps(ones)),
        ("2024-02-01", 2, "{"),
    ]
    reports = make_df(
        spark, [make_report_row(*day) for day in days], schemas.STORED_REPORT
    )
    metrics = ("minutes_cnt", "flash_share", "sketch_cnt", "round(median_range, 6)")
    assert collect_sorted_tuples(
        rollups.aggregate_across_days(reports),
        "day_cnt",
        "total_volume_t",
        "flash_share",
    ) == [(3, 3.0, 0.5)]
    assert collect_sorted_tuples(
        rollups.aggregate_trailing_days(reports), *metrics
    ) == [(1, 1.0, 1, 0.0), (4, 0.5, 2, 0.99), (5, 0.4, 1, 0.99)]
    assert (
        collect_sorted_tuples(rollups.compute_monthly_subtotals(reports), *metrics)
        == [(2, 0.5, 0, None)] * 3 + [(4, 0.5, 2, 0.99)] * 3
    )


def test_sum_lots_is_exact_when_total_fits_in_64_bits(spark):
    int64_max, int64_min = 2**63 - 1, -(2**63)
    lots = {
        "A": [int64_max, 1, -5],
        "B": [int64_min, -1, 1],
        "C": [int64_max, 1],
        "D": [-1, int64_min],
    }
    ticks = make_ticks_df(
        spark,
        [
            tick(0, contract, volume_lots=n)
            for contract, values in lots.items()
            for n in values
        ],
    )
    bars = minute_bars(ticks)
    assert collect_sorted_tuples(bars, "contract_id", "sum_lots") == [
        ("A", int64_max - 4),
        ("B", int64_min),
        ("C", None),
        ("D", None),
    ]
    assert_dataframes_equal(merge_partial_bars(build_partial_bars(ticks, 1)), bars)
    merged_bars = merge_bars(
        bars.unionByName(minute_bars(make_ticks_df(spark, [tick(0, "C")])))
    )
    report = daily_report(
        dictionary.enrich_asof_bar_end(
            merged_bars, make_changes_df(spark, [put(0, "C")])
        )
    )
    assert collect_sorted_tuples(report, "exchange_code", "isnan(total_volume_t)") == [
        ("EXA", True),
        ("UNKNOWN", False),
    ]


def test_decodes_bar_message_ending_in_year_10000(spark):
    prices = {"min_price": 1, "max_price": 1, "avg_spread": 0}
    bar = {
        "contractId": "A",
        "session_f": "MAIN",
        **prices,
        "sum_lots": 1,
        "tick_cnt": 1,
        "flash_cnt": 0,
    }
    payloads = [
        json.dumps({**bar, "win_start": 0, "win_end": end})
        for end in (253_402_300_800_000, 2**63 - 1)
    ]
    bars = bars_from_messages(make_messages_df(spark, payloads))
    assert collect_sorted_tuples(bars, "unix_millis(win_end)") == [
        (253_402_300_800_000,)
    ]
