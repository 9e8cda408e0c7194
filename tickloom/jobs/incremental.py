"""Incrementally merge batches of ticks into stored bars and the daily report without recomputing history."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import local_date
from tickloom.operators.bars import BAR_KEY, merge_bars, minute_bars
from tickloom.operators.dictionary import enrich_asof_bar_end
from tickloom.operators.report import daily_report
from tickloom.operators.ticks import filter_usable_ticks
from tickloom.settings import MarketSettings
from tickloom.sinks.parquet_table import KeyedTable
from tickloom.sinks.report_table import ParquetReportTable, ReportTable
from tickloom.sources import schemas


class IncrementalRefresh:
    """Incrementally maintain the bar and report tables under ``output_dir``.

    A tick is merged into its bar regardless of lateness. That can change the bar's range, and sketches do not
    support removing values, so report rows for the affected days are rebuilt from the stored bars.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        report_table: ReportTable | None = None,
        settings: MarketSettings = MarketSettings(),
    ) -> None:
        schema = f"{schemas.BARS}, trading_day DATE"
        trading_day = local_date("win_end", settings.trading_zone)
        self.bars = KeyedTable(
            spark, f"{output_dir}/bars", schema, BAR_KEY, "trading_day", trading_day
        )
        self.report = report_table or ParquetReportTable(spark, f"{output_dir}/report")
        self._settings = settings

    def load(self, load_id: str, ticks: DataFrame, changes: DataFrame) -> None:
        """Merge one batch of ticks idempotently. Retrying with the same ``load_id`` runs only uncommitted steps."""
        if not re.fullmatch(r"[A-Za-z0-9][\w-]*", load_id):
            raise ValueError(
                f"a load id has only letters, digits, dashes and underscores, got {load_id!r}"
            )
        merge_commit_id = f"merged-{load_id}"
        report_commit_id = f"reported-{load_id}"
        if self.bars.has_commit(report_commit_id):
            return
        settings = self._settings
        new_bars = minute_bars(filter_usable_ticks(ticks), settings.bar_width_sec)
        if self.bars.has_commit(merge_commit_id):
            days = self.bars.partitions_of(new_bars)
        else:
            days = self.bars.merge(
                new_bars,
                lambda existing, new: merge_bars(existing.unionByName(new)),
                merge_commit_id,
            )
        enriched = enrich_asof_bar_end(
            self.bars.read(days).drop("trading_day"), changes, settings.bar_width_sec
        )
        self.report.replace_days(
            daily_report(enriched, settings.trading_zone, settings.sketch_alpha), days
        )
        self.bars.mark_commit(report_commit_id)
