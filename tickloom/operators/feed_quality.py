"""Data quality checks for the feed: invalid messages, latency, duplicates and quote gaps."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tickloom.functions.clock import (
    HOUR_SEC,
    MICROS_PER_SEC,
    floor_to,
    local_date,
    micros_between,
    millis_between,
    order_key,
    interval_index,
)
from tickloom.functions.columns import extend, aliased_columns, project
from tickloom.operators.decode import validate_tick_messages
from tickloom.operators.joins import deal_by_key, prefilter_duplicates
from tickloom.operators.ordered import rows_per_slice
from tickloom.operators.ticks import ARRIVAL_ORDER, TICK_FIELDS
from tickloom.settings import WATERMARK_DELAY_SEC, TRADING_TIMEZONE
from tickloom.storage import truncate_lineage

# Divisors for rows per task: a group holding a full tick or its hash needs more memory than a slice's narrow row.
_GROUP_WEIGHT = 8
_HASH_WEIGHT = 4


def compute_hourly_health(
    messages: DataFrame, slow_after_sec: int = WATERMARK_DELAY_SEC
) -> DataFrame:
    """Report total and invalid messages per shard and UTC hour, plus key mismatches and lag for valid ones."""
    lag_ms = f"IF(reason IS NULL, {millis_between('ts', 'sent_at')}, NULL)"
    validated = extend(
        validate_tick_messages(messages),
        hour_start=floor_to("sent_at", HOUR_SEC),
        lag_ms=lag_ms,
    )
    metrics = aliased_columns(
        message_cnt="count(*)",
        invalid_cnt="count(reason)",
        key_mismatch_cnt="count_if(reason IS NULL AND NOT msg_key <=> contract_id)",
        slow_cnt=f"count_if(lag_ms > {slow_after_sec * 1000})",
        max_lag_ms="max(lag_ms)",
    )
    return validated.groupBy("shard", "hour_start").agg(*metrics)


def find_duplicate_ticks(ticks: DataFrame) -> DataFrame:
    """Return one row per market event sent more than once, with the surplus lots from its duplicates.

    Nearly every tick is unique, so map-side aggregation or shuffle buffering of full ticks would only waste
    memory. Counting hashes first filters out unique ticks. The remaining candidates are repartitioned into
    fixed-size tasks and compared field by field. Heavily duplicated ticks are partially aggregated, then merged.
    """
    partial_aggs = aliased_columns(
        first_tick_id=f"min_by(tick_id, {order_key(*ARRIVAL_ORDER)})",
        first_sent_at="min(sent_at)",
        last_sent_at="max(sent_at)",
        copy_cnt="count(*)",
    )
    final_aggs = aliased_columns(
        first_tick_id=f"min_by(first_tick_id, {order_key('first_sent_at', 'first_tick_id')})",
        first_sent_at="min(first_sent_at)",
        last_sent_at="max(last_sent_at)",
        copy_cnt="sum(copy_cnt)",
    )
    slice_rows = rows_per_slice(ticks)
    candidates = truncate_lineage(
        prefilter_duplicates(ticks, TICK_FIELDS, math.ceil(slice_rows / _HASH_WEIGHT))
    )
    repartitioned = deal_by_key(
        candidates, TICK_FIELDS, math.ceil(slice_rows / _GROUP_WEIGHT)
    )
    partials = (
        repartitioned.groupBy(*TICK_FIELDS, "_lot", "_hot")
        .agg(*partial_aggs)
        .filter("copy_cnt > 1 OR _hot")
    )
    return (
        partials.groupBy(*TICK_FIELDS)
        .agg(*final_aggs)
        .filter("copy_cnt > 1")
        .selectExpr(
            "first_tick_id",
            "contract_id",
            "ts",
            "first_sent_at",
            "last_sent_at",
            "copy_cnt",
            "try_multiply(volume_lots, copy_cnt - 1) AS surplus_lots",
        )
    )


def find_quote_gaps(
    ticks: DataFrame, threshold_sec: int = 60, zone: str = TRADING_TIMEZONE
) -> DataFrame:
    """Find gaps longer than ``threshold_sec`` between a contract's consecutive ticks on the same local date.

    Ticks are bucketed into spans as wide as the threshold. No gap fits inside one span, so only each span's
    first and last timestamps are shuffled, and the window partition per contract and day is bounded.
    """
    spans = ticks.groupBy(
        "contract_id",
        *aliased_columns(
            local_date=local_date("ts", zone), span=interval_index("ts", threshold_sec)
        ),
    ).agg(*aliased_columns(first_ts="min(ts)", last_ts="max(ts)"))
    candidate_gaps = project(
        spans,
        "contract_id",
        "local_date",
        gap_start="lag(last_ts) OVER (PARTITION BY contract_id, local_date ORDER BY span)",
        gap_end="first_ts",
    )
    gaps = candidate_gaps.filter(
        f"{micros_between('gap_start', 'gap_end')} > {threshold_sec * MICROS_PER_SEC}"
    )
    return extend(gaps, gap_ms=millis_between("gap_start", "gap_end"))
