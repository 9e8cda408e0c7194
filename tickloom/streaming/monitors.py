"""Streaming monitors for the trading desk: latest quotes, closed flash sessions and escalated limit alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, session_window
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions import wide_sum
from tickloom.functions.clock import DAY_SEC, interval_index, utc_date
from tickloom.functions.columns import (
    extend,
    aliased_columns,
    project,
    named_struct,
    replace_columns,
)
from tickloom.operators.alerts import FLAGGED, LIMIT_STATE, find_limits_after_flash
from tickloom.operators.joins import fits_broadcast, join_skewed
from tickloom.settings import WATERMARK_DELAY_SEC, BurstRule
from tickloom.sinks.parquet_table import (
    CONTRACT_BUCKETS,
    KeyedTable,
    PartitionedTable,
    write_batch,
)
from tickloom.sources import schemas
from tickloom.storage import cached, staged
from tickloom.streaming.runtime import StreamRun

_QUOTE_SCHEMA = (
    "contract_id STRING, tick_id BIGINT, ts TIMESTAMP, price DOUBLE, spread DOUBLE, session_f STRING, "
    "limit_state STRING, tick_cnt BIGINT, sum_lots BIGINT"
)
_ESCALATION_SCHEMA = (
    "tick_id BIGINT, alert_type STRING, contract_id STRING, event_time TIMESTAMP, flash_cnt BIGINT, "
    "last_flash_ts TIMESTAMP"
)
_FLAGGED_TICK_SCHEMA = "tick_id BIGINT, contract_id STRING, ts TIMESTAMP, flash_crash BOOLEAN, limit_up BOOLEAN, limit_down BOOLEAN"


class LatestQuoteTable:
    """Latest tick by event time and running totals per contract. Late ticks never overwrite a newer quote."""

    def __init__(
        self, spark: SparkSession, path: str, buckets: int = CONTRACT_BUCKETS
    ) -> None:
        self._table = KeyedTable.by_contract(spark, path, _QUOTE_SCHEMA, buckets)

    def start(self, ticks: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start a query that upserts the contracts updated in each micro-batch."""
        quote_fields = {
            name: name for name in ("tick_id", "ts", "price", "spread", "session_f")
        }
        latest_quote_expr = f"max_by({named_struct(**quote_fields, limit_state=LIMIT_STATE)}, struct(ts, tick_id))"
        aggs = aliased_columns(
            quote=latest_quote_expr,
            tick_cnt="count(*)",
            sum_lots=wide_sum.total("volume_lots"),
        )
        quotes = (
            ticks.groupBy("contract_id")
            .agg(*aggs)
            .select("contract_id", "quote.*", "tick_cnt", "sum_lots")
        )

        def upsert_batch(batch_df: DataFrame, _: str) -> None:
            # Spark 4.1 fails to cache a micro-batch that still carries the sort order of its aggregate.
            self._table.upsert(batch_df.repartition("contract_id"))

        return run.for_each_batch(quotes, upsert_batch, output_mode="update")

    def read(self) -> DataFrame:
        """Return the latest quote and running totals for each contract."""
        return self._table.read().drop("bucket")


def sessionize_flash_ticks(
    ticks: DataFrame,
    gap_sec: int = BurstRule.window_sec,
    watermark_delay_sec: int = WATERMARK_DELAY_SEC,
) -> DataFrame:
    """Aggregate each contract's flash ticks into session windows that close after ``gap_sec`` without a flash.

    Non-flash ticks get a zero gap duration, which excludes them from the sessions. A filter would be
    pushed below the watermark, so only flash ticks would advance event time.
    """
    gap_duration = expr(
        f"IF(flash_crash, make_interval(0, 0, 0, 0, 0, 0, {gap_sec}), make_interval(0))"
    )
    aggs = aliased_columns(
        first_ts="min(ts)",
        last_ts="max(ts)",
        flash_cnt="count(*)",
        min_price="min(price)",
        sum_lots=wide_sum.total("volume_lots"),
    )
    watermarked = ticks.withWatermark("ts", f"{watermark_delay_sec} seconds")
    return (
        watermarked.groupBy("contract_id", session_window("ts", gap_duration))
        .agg(*aggs)
        .drop("session_window")
    )


class EscalationTable:
    """Limit alerts that occur within ``within_sec`` after a flash tick for the same contract.

    Ticks can arrive out of order and arbitrarily late, so flagged ticks are stored in a date-partitioned
    history table. Each micro-batch recomputes only the alerts in the time intervals it affects.
    """

    def __init__(
        self, spark: SparkSession, path: str, within_sec: int = BurstRule.window_sec
    ) -> None:
        schema = f"{_ESCALATION_SCHEMA}, event_date DATE"
        self._table = KeyedTable(
            spark, path, schema, ["tick_id"], "event_date", utc_date("event_time")
        )
        self._within_sec = within_sec

    def start(self, ticks: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start a query that incrementally updates the table from a tick stream."""
        path = f"{run.checkpoint}/flagged_ticks"
        schema = f"{_FLAGGED_TICK_SCHEMA}, event_date DATE"
        history = PartitionedTable(ticks.sparkSession, path, schema, "event_date")
        flagged = project(
            ticks.filter(FLAGGED),
            *schemas.column_names(_FLAGGED_TICK_SCHEMA),
            event_date=utc_date("ts"),
        )

        def process_batch(batch_df: DataFrame, batch_name: str) -> None:
            with cached(batch_df):
                write_batch(batch_df, path, batch_name, "event_date")
                self._recount(batch_df, history)

        return run.for_each_batch(flagged, process_batch)

    def read(self) -> DataFrame:
        """Return all escalated alerts written so far."""
        return self._table.read().drop("event_date")

    def _recount(self, batch_df: DataFrame, history: PartitionedTable) -> None:
        """Recompute alerts in each tick's interval and the next. The previous interval supplies only flash ticks."""
        batch_intervals = project(
            batch_df, "contract_id", own=interval_index("ts", self._within_sec)
        ).distinct()
        grouped = extend(
            batch_intervals, span="explode(sequence(own - 1, own + 1))"
        ).groupBy("contract_id", "span")
        stored = extend(
            history.read(self._days_around(batch_df, history)),
            span=interval_index("ts", self._within_sec),
        )
        with cached(
            grouped.agg(*aliased_columns(affected="bool_or(span >= own)"))
        ) as intervals:
            joined = join_skewed(
                stored,
                intervals,
                ["contract_id", "span"],
                broadcast=fits_broadcast(intervals),
            )
            masked = replace_columns(
                joined,
                limit_up="limit_up AND affected",
                limit_down="limit_down AND affected",
            )
            with staged(
                masked.select(schemas.column_names(_FLAGGED_TICK_SCHEMA))
            ) as ticks:
                self._table.upsert(find_limits_after_flash(ticks, self._within_sec))

    def _days_around(self, batch_df: DataFrame, history: PartitionedTable) -> list[str]:
        max_days = 2 * self._within_sec // DAY_SEC + 1
        offsets = extend(
            batch_df.select("event_date").distinct(),
            shift=f"explode(sequence({-max_days}, {max_days}))",
        )
        return history.partitions_of(
            project(offsets, event_date="date_add(event_date, shift)")
        )
