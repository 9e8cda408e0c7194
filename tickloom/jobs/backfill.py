"""Batch backfill from stored raw logs."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import local_date, add_seconds, utc_date
from tickloom.functions.columns import project
from tickloom.operators import decode, encode
from tickloom.operators.alerts import ALERT_TIME, build_all_alerts
from tickloom.operators.bars import BAR_KEY, minute_bars, with_trading_day
from tickloom.operators.dictionary import enrich_asof_bar_end
from tickloom.operators.report import daily_report
from tickloom.settings import MarketSettings
from tickloom.sinks.parquet_table import PartitionedTable
from tickloom.sinks.report_table import ParquetReportTable, ReportTable
from tickloom.sources import schemas
from tickloom.storage import staged

_ALERT_SCHEMA = "tick_id BIGINT, alert_type STRING, contract_id STRING, alert_time STRING, message STRING"


def quarantine_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return a table for rejected messages, partitioned by the UTC date they were sent."""
    schema = f"{schemas.REJECTED_MESSAGES}, sent_date DATE"
    return PartitionedTable(spark, path, schema, "sent_date", utc_date("sent_at"))


class Backfill:
    """Rebuild enriched bars, the daily report and alerts from raw logs, writing to ``output_dir``.

    Unlike the live job, this includes every valid tick regardless of lateness and finalizes every bar. Whole
    trading days are overwritten, which removes stale report rows. Invalid messages are written to append-only
    quarantine tables, skipping any that are already stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        report_table: ReportTable | None = None,
        settings: MarketSettings = MarketSettings(),
    ) -> None:
        def make_daily_table(name: str, schema: str) -> PartitionedTable:
            return PartitionedTable(
                spark,
                f"{output_dir}/{name}",
                f"{schema}, trading_day DATE",
                "trading_day",
            )

        self.bars = make_daily_table("bars", schemas.ENRICHED_BARS)
        self.alerts = make_daily_table("alerts", _ALERT_SCHEMA)
        self.report = report_table or ParquetReportTable(spark, f"{output_dir}/report")
        self.rejected_ticks = quarantine_table(spark, f"{output_dir}/rejected_ticks")
        self.rejected_changes = quarantine_table(
            spark, f"{output_dir}/rejected_changes"
        )
        self._settings = settings

    def run(
        self,
        tick_messages: DataFrame,
        dictionary_messages: DataFrame,
        period: tuple[date, date] | None = None,
    ) -> None:
        """Reprocess the trading days in ``period`` (inclusive), leaving other days unchanged.

        The logs must contain the ticks for those days and the minutes just before them. Without a period, every
        day affected by a tick is overwritten. If that would lose stored ticks because the log only partially
        covers a day, nothing is written and ``ValueError`` is raised.
        """
        if period and period[0] > period[1]:
            raise ValueError(f"the period from {period[0]} to {period[1]} has no days")
        settings = self._settings
        tick_log = decode.drop_valid_payloads(
            decode.validate_tick_messages(tick_messages)
        )
        change_log = decode.drop_valid_payloads(
            decode.validate_dictionary_messages(dictionary_messages)
        )
        relevant_until = add_seconds(
            "ts", max(settings.burst_rule.memory_sec, settings.bar_width_sec)
        )
        tick_log = tick_log.filter(
            f"reason IS NOT NULL OR {self._touches(period, 'ts', relevant_until)}"
        )
        with staged(tick_log) as tick_log, staged(change_log) as change_log:
            ticks = decode.select_valid_ticks(tick_log).withColumnRenamed(
                "message_id", "tick_id"
            )
            bars = minute_bars(ticks, settings.bar_width_sec).filter(
                self._touches(period, "win_end")
            )
            with staged(
                enrich_asof_bar_end(
                    bars,
                    decode.select_valid_changes(change_log),
                    settings.bar_width_sec,
                )
            ) as enriched:
                days = (
                    _days_in_period(period)
                    if period
                    else self._fully_covered_days(enriched)
                )
                self.bars.replace_partitions(
                    with_trading_day(enriched, settings.trading_zone), days
                )
                self.report.replace_days(
                    daily_report(
                        enriched, settings.trading_zone, settings.sketch_alpha
                    ),
                    days,
                )
            self._write_alerts(
                build_all_alerts(ticks, settings.burst_rule).filter(
                    self._touches(period, ALERT_TIME)
                ),
                days,
            )
            for quarantine, log in (
                (self.rejected_ticks, tick_log),
                (self.rejected_changes, change_log),
            ):
                _append_missing_rejects(
                    quarantine,
                    decode.select_rejected_messages(log).filter(
                        self._touches(period, "sent_at")
                    ),
                )

    def _touches(
        self, period: tuple[date, date] | None, ts: str, end_ts: str | None = None
    ) -> str:
        """Build a predicate for whether ``ts``, or the interval from ``ts`` to ``end_ts``, overlaps the period."""
        start_date, end_date = (
            local_date(bound, self._settings.trading_zone)
            for bound in (ts, end_ts or ts)
        )
        return (
            f"({start_date} <= DATE'{period[1]}' AND {end_date} >= DATE'{period[0]}')"
            if period
            else "true"
        )

    def _fully_covered_days(self, bars: DataFrame) -> list[str]:
        """Return the bars' end dates and (for alerts) start dates. Raise if overwriting would lose stored ticks."""
        bar_dates = ", ".join(
            local_date(ts, self._settings.trading_zone)
            for ts in ("win_start", "win_end")
        )
        days = self.bars.partitions_of(
            project(bars, trading_day=f"explode(array({bar_dates}))")
        )
        if self.bars.root.exists():
            overlaps_days = f"arrays_overlap(CAST(array({bar_dates}) AS array<string>), array({', '.join(map(repr, days))}))"
            next_days = project(
                bars,
                trading_day=f"explode(transform(array({bar_dates}), day -> day + 1))",
            )
            existing_bars = self.bars.read(
                {*days, *self.bars.partitions_of(next_days)}
            ).filter(overlaps_days)
            joined = existing_bars.join(
                project(bars, *BAR_KEY, new_cnt="tick_cnt"), list(BAR_KEY), "left"
            )
            if incomplete_days := self.bars.partitions_of(
                joined.filter("tick_cnt > coalesce(new_cnt, 0)")
            ):
                raise ValueError(
                    f"the log covers the stored days {', '.join(incomplete_days)} only in part; name a period"
                )
        return days

    def _write_alerts(self, alerts: DataFrame, days: list[str]) -> None:
        """Overwrite the alert partitions for ``days``, clearing those that no longer have alerts."""
        trading_day = local_date(ALERT_TIME, self._settings.trading_zone)
        dated_alerts = project(
            encode.with_alert_text(alerts),
            *schemas.column_names(_ALERT_SCHEMA),
            trading_day=trading_day,
        )
        self.alerts.replace_partitions(dated_alerts, days)


def _days_in_period(period: tuple[date, date]) -> list[str]:
    start_date, end_date = period
    return [
        str(start_date + timedelta(offset))
        for offset in range((end_date - start_date).days + 1)
    ]


def _append_missing_rejects(quarantine: PartitionedTable, rejected: DataFrame) -> None:
    if quarantine.root.exists():
        existing = quarantine.read(quarantine.partitions_of(rejected))
        rejected = rejected.join(existing, ["message_id", "sent_at"], "left_anti")
    quarantine.append(rejected)
