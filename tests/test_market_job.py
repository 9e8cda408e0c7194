"""Tests for backfill and incremental refresh jobs: reprocessing, idempotency and crash recovery."""

from dataclasses import replace
from datetime import date

import pytest

from tests.builders import (
    LandingDirectory,
    at,
    make_changes_df,
    make_flash_crash_ticks,
    put,
    seconds,
    tick,
    make_ticks_df,
)
from tests.compare import collect_sorted_tuples
from tickloom.jobs.backfill import Backfill
from tickloom.jobs.incremental import IncrementalRefresh
from tickloom.sources.logs import FileLogSource
from tickloom.sources.tables import read_table


class CrashingTable:
    """Report table wrapper that simulates a crash just before or just after an upsert."""

    def __init__(self, table, after_writing):
        self._table = table
        self._after_writing = after_writing

    def upsert(self, df):
        if self._after_writing:
            self._table.upsert(df)
        raise ConnectionError("crash")

    def replace_days(self, df, days):
        self.upsert(df)


@pytest.fixture
def tick_log(tmp_path):
    return LandingDirectory(tmp_path / "ticks")


@pytest.fixture
def dictionary_log(tmp_path):
    landing_dir = LandingDirectory(tmp_path / "dictionary")
    landing_dir.send_changes([put(-100)])
    return landing_dir


def collect_report(table):
    return collect_sorted_tuples(
        table.read(), "exchange_code", "minutes_cnt", "total_volume_t"
    )


def test_backfill_overwrites_only_input_days(spark, tmp_path, tick_log, dictionary_log):
    backfill = Backfill(spark, f"{tmp_path}/out")
    changes_df = FileLogSource(dictionary_log.path).read(spark)
    first_day_ticks = [tick(0, limit_up=True), tick(10)]
    tick_log.send_ticks([*first_day_ticks, tick(86_400, limit_up=True)])
    backfill.run(FileLogSource(tick_log.path).read(spark), changes_df)

    corrected_log = LandingDirectory(tmp_path / "corrected")
    corrected_log.send_ticks([tick(0), tick(10), tick(70)])
    # Synthetic truncated payload.
    corrected_log.add([{"payload": '{"contractId":'}])
    for _ in range(2):
        backfill.run(FileLogSource(corrected_log.path).read(spark), changes_df)
        assert collect_sorted_tuples(
            backfill.bars.read(), seconds("win_start"), "tick_cnt"
        ) == [(0, 2), (60, 1), (86_400, 1)]
        assert collect_report(backfill.report) == [("EXA", 1, 100.0), ("EXA", 2, 300.0)]
        assert collect_sorted_tuples(backfill.alerts.read(), "trading_day") == [
            (date(2024, 1, 16),)
        ]
        assert collect_sorted_tuples(backfill.rejected_ticks.read(), "reason") == [
            ("not_object",)
        ]


def test_reprocessing_one_day_preserves_adjacent_days(
    spark, tmp_path, tick_log, dictionary_log
):
    def collect_outputs(day_filter):
        return [
            collect_sorted_tuples(table.read().filter(day_filter))
            for table in (backfill.bars, backfill.alerts, backfill.report)
        ]

    # Midnight in the trading time zone is 23:00 in these timestamps, so the burst starts on the 14th and alerts on the 15th.
    burst_ticks = make_flash_crash_ticks(
        "2024-01-14 22:57:00", "2024-01-14 22:58:00", "2024-01-14 23:01:00"
    )
    replayed_ticks = [
        *burst_ticks,
        tick("2024-01-15 22:59:30", limit_up=True),
        tick("2024-01-14 09:00:00"),
    ]
    tick_log.send_ticks(
        [
            *replayed_ticks,
            *(tick(f"2024-01-{day} 10:00:00", limit_up=True) for day in (14, 15, 16)),
        ]
    )
    tick_log.add(
        [
            {"payload": None, "sent_at": at(f"2024-01-{day} 10:00:00")}
            for day in (14, 15, 16)
        ]
    )
    backfill = Backfill(spark, f"{tmp_path}/out")
    changes_df = FileLogSource(dictionary_log.path).read(spark)
    backfill.run(FileLogSource(tick_log.path).read(spark), changes_df.limit(0))
    adjacent_outputs = collect_outputs("day(trading_day) != 15")
    rejected_rows = collect_sorted_tuples(backfill.rejected_ticks.read())

    partial_log = LandingDirectory(tmp_path / "partial")
    partial_log.send_ticks([*replayed_ticks, tick(0)])
    with pytest.raises(ValueError, match="2024-01-14, 2024-01-16 only in part"):
        backfill.run(FileLogSource(partial_log.path).read(spark), changes_df)
    dictionary_log.send_changes([put("2024-01-01")])
    backfill.run(
        FileLogSource(partial_log.path).read(spark),
        FileLogSource(dictionary_log.path).read(spark),
        (date(2024, 1, 15),) * 2,
    )
    assert (
        collect_outputs("day(trading_day) != 15") == adjacent_outputs
        and collect_sorted_tuples(backfill.rejected_ticks.read()) == rejected_rows
    )
    bars, alerts, report = collect_outputs("day(trading_day) = 15")
    assert len(bars) == 2 and [alert[1] for alert in alerts] == [
        "FLASH_CRASH_PATTERN",
        "LIMIT_UP",
    ]
    assert [row[:5] for row in report] == [("EXA", "MAIN", date(2024, 1, 15), 200.0, 2)]


def test_load_removes_stale_rows_after_dictionary_correction(spark, tmp_path):
    refresh = IncrementalRefresh(spark, str(tmp_path))
    refresh.load("first", make_ticks_df(spark, [tick(0)]), make_changes_df(spark, []))
    refresh.load(
        "second", make_ticks_df(spark, [tick(60)]), make_changes_df(spark, [put(-100)])
    )
    assert collect_report(refresh.report) == [("EXA", 2, 200.0)]


def test_incremental_load_is_idempotent(spark, tmp_path):
    refresh = IncrementalRefresh(spark, str(tmp_path))
    changes_df = make_changes_df(spark, [put(-100)])
    refresh.load("first", make_ticks_df(spark, [tick(0), tick(86_400)]), changes_df)
    unaffected_files = sorted(
        (tmp_path / "report" / "trading_day=2024-01-16").iterdir()
    )
    late_ticks_df = make_ticks_df(spark, [tick(30, price=104.0, flash_crash=True)])
    with pytest.raises(ConnectionError):
        IncrementalRefresh(
            spark, str(tmp_path), CrashingTable(refresh.report, False)
        ).load("second", late_ticks_df, changes_df)
    for _ in range(2):
        refresh.load("second", late_ticks_df, changes_df)
        assert collect_sorted_tuples(refresh.bars.read(), "tick_cnt", "max_price") == [
            (1, 100.0),
            (2, 104.0),
        ]
        assert collect_report(refresh.report) == [("EXA", 1, 100.0), ("EXA", 1, 200.0)]
    assert (
        sorted((tmp_path / "report" / "trading_day=2024-01-16").iterdir())
        == unaffected_files
    )
