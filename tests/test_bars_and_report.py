"""Tests for bars, dictionary lookups and the daily report against hand-computed results."""

import json
from datetime import date
from random import Random

import pytest

from tests.builders import make_changes_df, delete, put, seconds, tick, make_ticks_df
from tests.compare import assert_dataframes_equal, collect_sorted_tuples
from tickloom.operators import dictionary, rollups
from tickloom.operators.alerts import build_limit_alerts
from tickloom.operators.bars import BAR_COLUMNS, merge_bars, minute_bars
from tickloom.operators.ranges import smoothed_range
from tickloom.operators.report import REPORT_METRICS, merge_reports, daily_report

# Midnight in the trading time zone is 23:00 UTC.
EVENING_TICKS = [
    tick("2024-01-15 22:58:10", "A", price=100.0, spread=0.5, volume_lots=2),
    tick("2024-01-15 22:58:30", "B", price=50.0, spread=0.25, volume_lots=4),
    tick(
        "2024-01-15 22:58:40",
        "X",
        price=10.0,
        spread=0.5,
        volume_lots=7,
        limit_up=True,
        limit_down=True,
    ),
    tick(
        "2024-01-15 22:58:59.999",
        "A",
        price=104.0,
        spread=1.0,
        volume_lots=3,
        flash_crash=True,
    ),
    tick("2024-01-15 22:59:00", "A", price=102.0, spread=0.5, volume_lots=1),
    tick(
        "2024-01-15 22:59:30",
        "A",
        price=100.0,
        spread=0.25,
        volume_lots=1,
        limit_down=True,
    ),
]


@pytest.fixture
def evening_bars(spark):
    changes_df = make_changes_df(
        spark, [put(0, "A", "EXA", 50.0), put(0, "B", "EXA", 25.0)]
    )
    return dictionary.enrich_asof_bar_end(
        minute_bars(make_ticks_df(spark, EVENING_TICKS)), changes_df
    )


def test_aggregates_ticks_into_minute_bars(evening_bars):
    assert collect_sorted_tuples(evening_bars, "contract_id", *BAR_COLUMNS[4:]) == [
        ("A", 100.0, 102.0, 2, 0.375, 2, 0),
        ("A", 100.0, 104.0, 5, 0.75, 2, 1),
        ("B", 50.0, 50.0, 4, 0.25, 1, 0),
        ("X", 10.0, 10.0, 7, 0.5, 1, 0),
    ]


def test_bar_ending_at_midnight_belongs_to_next_trading_day(evening_bars):
    report_df = daily_report(evening_bars)
    assert collect_sorted_tuples(
        report_df, "exchange_code", "trading_day", *REPORT_METRICS
    ) == [
        ("EXA", date(2024, 1, 15), 350.0, 2, 1, 0.5, 0.0),
        ("EXA", date(2024, 1, 16), 100.0, 1, 0, 0.0, pytest.approx(1.993662)),
        ("UNKNOWN", date(2024, 1, 15), 0.0, 1, 0, 0.0, 0.0),
    ]
    digest = report_df.filter("minutes_cnt = 2").first().digest_state
    assert json.loads(digest) == {"alpha": 0.01, "zero_count": 1, "buckets": {"70": 1}}


def test_time_zone_and_reported_quantile_are_configurable(evening_bars):
    report_df = daily_report(evening_bars, zone="UTC", reported_quantile=1).filter(
        "exchange_code = 'EXA'"
    )
    assert collect_sorted_tuples(report_df, "trading_day", "median_range") == [
        (date(2024, 1, 15), pytest.approx(4, rel=0.01))
    ]


def test_multi_day_rollup_merges_counters_and_sketches_instead_of_ratios(evening_bars):
    report_df = daily_report(evening_bars).filter("exchange_code = 'EXA'")
    assert collect_sorted_tuples(
        rollups.aggregate_across_days(report_df), "total_volume_t", "flash_share"
    ) == [(450.0, 1 / 3)]
    assert collect_sorted_tuples(
        rollups.merge_sketches_across_days(report_df), "median_range"
    ) == [(pytest.approx(1.993662),)]


def test_merged_partial_bars_and_reports_match_full_aggregation(spark, evening_bars):
    first_df, second_df = (
        minute_bars(make_ticks_df(spark, rows))
        for rows in (EVENING_TICKS[::2], EVENING_TICKS[1::2])
    )
    assert_dataframes_equal(
        merge_bars(first_df.union(second_df)), evening_bars.select(*BAR_COLUMNS)
    )
    first_df, second_df = (
        daily_report(evening_bars.filter(f"contract_id {operator} 'B'"))
        for operator in ("=", "!=")
    )
    assert_dataframes_equal(
        merge_reports(first_df.union(second_df)), daily_report(evening_bars)
    )


def test_limit_up_takes_precedence_over_limit_down(spark):
    alerts_df = build_limit_alerts(make_ticks_df(spark, EVENING_TICKS))
    assert collect_sorted_tuples(alerts_df, "contract_id", "alert_type") == [
        ("A", "LIMIT_DOWN"),
        ("X", "LIMIT_UP"),
    ]


def test_put_replaces_entire_entry_and_delete_removes_it(spark):
    missing_entry = ("UNKNOWN", 0.0, False)
    cases = {
        "never": ([], missing_entry),
        "only deleted": ([delete(0)], missing_entry),
        "moved": ([put(0), put(1, "A", "EXB", 25.0)], ("EXB", 25.0, True)),
        "deleted in the same instant": ([put(0), delete(0)], missing_entry),
        "relisted": (
            [put(0), delete(1), put(2, "A", "EXB", 25.0)],
            ("EXB", 25.0, True),
        ),
        "emptied": ([put(0), put(1, "A", None, None)], ("UNKNOWN", 0.0, True)),
    }
    changes_df = make_changes_df(
        spark,
        [{**row, "contract_id": name} for name in cases for row in cases[name][0]],
    )
    bars_df = minute_bars(make_ticks_df(spark, [tick(0, name) for name in cases]))
    for enrich in (dictionary.enrich_current, dictionary.enrich_asof_bar_end):
        actual = collect_sorted_tuples(
            enrich(bars_df, changes_df),
            "contract_id",
            "exchange_code",
            "lot_size_t",
            "dict_ok",
        )
        assert actual == sorted((name, *entry) for name, (_, entry) in cases.items())


@pytest.mark.parametrize("width_sec", [60, 7])
def test_asof_join_applies_change_to_bars_ending_at_or_after_it(
    spark, as_if_large, width_sec
):
    rng = Random(8)
    times = sorted(
        rng.randrange(40) * rng.choice([30, 7000]) + rng.choice([0, 0.001])
        for _ in range(150)
    )
    rows = [
        put(time, lot=float(index)) if index % 5 else delete(time)
        for index, time in enumerate(times)
    ]
    changes_df = make_changes_df(spark, rows)
    bars_df = minute_bars(
        make_ticks_df(
            spark, [tick(time - offset_sec) for time in times for offset_sec in (1, 61)]
        ),
        width_sec,
    )
    enriched_df = dictionary.enrich_asof_bar_end(bars_df, changes_df, width_sec)
    for bar_end, lot_size in collect_sorted_tuples(
        enriched_df, seconds("win_end"), "lot_size_t"
    ):
        assert (
            lot_size
            == [
                0.0,
                *(
                    row.get("lot_size_t", 0.0)
                    for time, row in zip(times, rows)
                    if time <= bar_end
                ),
            ][-1]
        )
    assert_dataframes_equal(
        dictionary.enrich_asof(bars_df, changes_df, "win_end", row_id="0L"), enriched_df
    )


@pytest.mark.parametrize("weight", [0.1, 0.99])
def test_smoothed_range_matches_ewma_over_long_history(spark, weight):
    rng = Random(9)
    ranges = [rng.choice([0.0, 0.25, 3.0, 2.0**40]) for _ in range(5000)]
    ticks = [
        tick(60 * minute, price=price)
        for minute, price_range in enumerate(ranges)
        for price in (0.0, price_range)
    ]
    expected = ranges[:1]
    for price_range in ranges[1:]:
        expected.append(weight * price_range + (1 - weight) * expected[-1])
    actual = collect_sorted_tuples(
        smoothed_range(minute_bars(make_ticks_df(spark, ticks)), weight),
        "win_start",
        "smoothed_range",
    )
    assert [ewma for _, ewma in actual] == pytest.approx(expected, rel=1e-11)
