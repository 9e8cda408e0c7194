"""Late data analysis: the ticks a streaming job would drop if its watermark advanced with every tick.

A minute window closes on the first tick, of any contract, whose event time is at least the watermark delay
past its end. Ticks for that window that arrive afterwards are late. Close times are derived from the first
arrival per event-time bucket, a table bounded by the time range, so the full feed is never sorted.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions import wide_sum
from tickloom.functions.clock import (
    MINUTE_SEC,
    millis_between,
    order_key,
    interval_index,
)
from tickloom.functions.columns import extend, aliased_columns, project, named_struct
from tickloom.operators.bars import bar_end, minute_bars
from tickloom.operators.dictionary import enrich_asof_bar_end
from tickloom.operators.joins import fits_broadcast, join_skewed
from tickloom.operators.ordered import running_max, lowest, with_preceding_aggregates
from tickloom.operators.report import COUNTERS, REPORT_KEY, daily_report
from tickloom.operators.ticks import ARRIVAL_ORDER
from tickloom.settings import WATERMARK_DELAY_SEC, BAR_WIDTH_SEC
from tickloom.storage import truncate_lineage

_FIRST_ARRIVAL = {
    "sent_at": "min(sent_at)",
    "tick_id": f"min_by(tick_id, {order_key(*ARRIVAL_ORDER)})",
}


def find_late_ticks(
    ticks: DataFrame, delay_sec: int = WATERMARK_DELAY_SEC
) -> DataFrame:
    """Return each late tick with the maximum event time seen before it arrived and its lag behind that time."""
    flagged = with_lateness(ticks, late=delay_sec)
    late_ticks = truncate_lineage(
        flagged.filter("late").select(*ARRIVAL_ORDER, "contract_id", "ts")
    )
    timeline = extend(late_ticks, moves_clock="false").unionByName(
        extend(_select_watermark_updates(ticks, late_ticks), moves_clock="true"),
        allowMissingColumns=True,
    )
    with_max_ts = with_preceding_aggregates(
        timeline, [], [*ARRIVAL_ORDER, "moves_clock"], high_ts=running_max("ts")
    )
    return project(
        with_max_ts.filter("NOT moves_clock"),
        "tick_id",
        "contract_id",
        "ts",
        f"{bar_end('ts')} AS win_end",
        "high_ts",
        behind_ms=millis_between("ts", "high_ts"),
    )


def sweep_delays(
    ticks: DataFrame, delays_sec: Sequence[int] = (0, 5, 15, 30, 60, 300, 3600)
) -> DataFrame:
    """Count dropped ticks and lots, and affected and fully dropped bars, for each candidate watermark delay."""
    bar_aggs, delay_metrics = {}, []
    for delay in delays_sec:
        bar_aggs[f"ticks_{delay}"] = f"count_if(late_{delay})"
        bar_aggs[f"lots_{delay}"] = f"sum(IF(late_{delay}, volume_lots, 0))"
        metrics = named_struct(
            delay_sec=str(delay),
            late_tick_cnt=f"coalesce(sum(ticks_{delay}), 0)",
            late_lots=f"coalesce(sum(lots_{delay}), 0)",
            late_share=f"coalesce(sum(ticks_{delay}) / sum(tick_cnt), 0)",
            harmed_bar_cnt=f"count_if(ticks_{delay} > 0)",
            lost_bar_cnt=f"count_if(ticks_{delay} = tick_cnt)",
        )
        delay_metrics.append(metrics)
    bars = minute_bars(
        with_lateness(ticks, **{f"late_{delay}": delay for delay in delays_sec}),
        **bar_aggs,
    )
    return bars.agg(
        *aliased_columns(outcomes=f"array({', '.join(delay_metrics)})")
    ).selectExpr("inline(outcomes)")


def compute_late_tick_impact(
    ticks: DataFrame, changes: DataFrame, delay_sec: int = WATERMARK_DELAY_SEC
) -> DataFrame:
    """Return report rows affected by late ticks, with metrics over all ticks and ``live_`` ones over on-time ticks."""
    on_time = "FILTER (WHERE NOT late)"
    bars = minute_bars(
        with_lateness(ticks, late=delay_sec),
        late_cnt="count_if(late)",
        live=named_struct(
            min_price=f"min(price) {on_time}",
            max_price=f"max(price) {on_time}",
            sum_lots=wide_sum.total("IF(late, NULL, volume_lots)"),
            flash_cnt="count_if(flash_crash AND NOT late)",
            is_live="true",
        ),
    )
    full_and_live_bars = enrich_asof_bar_end(bars, changes).selectExpr(
        "* EXCEPT (min_price, max_price, sum_lots, flash_cnt)",
        "inline(array(struct(min_price, max_price, sum_lots, flash_cnt, false AS is_live), live))",
    )
    non_empty_bars = full_and_live_bars.filter("NOT is_live OR late_cnt < tick_cnt")
    reports = daily_report(non_empty_bars, extra_keys=["is_live"], late_cnt="late_cnt")
    comparison_aggs = aliased_columns(
        late_tick_cnt="sum(late_cnt) FILTER (WHERE NOT is_live)",
        **{
            name: f"max({name}) FILTER (WHERE NOT is_live)"
            for name in (*COUNTERS, "median_range")
        },
        **{f"live_{name}": f"sum(IF(is_live, {name}, 0))" for name in COUNTERS},
        live_median_range="max(median_range) FILTER (WHERE is_live)",
    )
    return (
        reports.groupBy(*REPORT_KEY).agg(*comparison_aggs).filter("late_tick_cnt > 0")
    )


def with_lateness(ticks: DataFrame, **delays_sec: int) -> DataFrame:
    """Add a boolean column per keyword argument indicating whether the tick is late under that watermark delay."""
    bucket_sec = math.gcd(BAR_WIDTH_SEC, *delays_sec.values())
    bucket = aliased_columns(
        second=f"{interval_index('ts', bucket_sec)} * {bucket_sec}"
    )
    first_arrivals = truncate_lineage(
        ticks.groupBy(*bucket).agg(*aliased_columns(**_FIRST_ARRIVAL))
    )
    delays = f"explode(array({', '.join(map(str, set(delays_sec.values())))}))"
    windows = extend(
        project(first_arrivals, _end=bar_end("timestamp_seconds(second)")).distinct(),
        delay=delays,
    )

    # In descending event-time order, the buckets preceding a deadline are exactly those at or after it in time.
    timeline = extend(windows, backwards="-unix_seconds(_end) - delay").unionByName(
        project(
            first_arrivals,
            backwards="-second",
            delay="-1",
            arrival="struct(sent_at, tick_id)",
        ),
        allowMissingColumns=True,
    )
    deadlines = with_preceding_aggregates(
        timeline, [], ["backwards", "delay"], closed_at=lowest("arrival")
    ).filter("delay >= 0")
    close_aggs = {
        f"_closed_{name}": f"min(closed_at) FILTER (WHERE delay = {sec})"
        for name, sec in delays_sec.items()
    }
    close_times = truncate_lineage(
        deadlines.groupBy("_end").agg(*aliased_columns(**close_aggs))
    )

    # Each close time is a two-field struct, so double the size estimate.
    can_broadcast = fits_broadcast(close_times, growth=2)
    joined = join_skewed(
        extend(ticks, _end=bar_end("ts")),
        close_times,
        ["_end"],
        broadcast=can_broadcast,
    )
    flags = {
        name: f"coalesce(struct(sent_at, tick_id) > _closed_{name}, false)"
        for name in delays_sec
    }
    return project(joined, *ticks.columns, **flags)


def _select_watermark_updates(ticks: DataFrame, probes: DataFrame) -> DataFrame:
    """Select the arrivals needed to compute the maximum event time seen before each row of ``probes``.

    Among ticks with the same event time, only the first can advance the watermark. Within a minute, the seconds
    between two probes are aggregated into one update; a per-minute bitmask marks the seconds that contain a probe.
    """
    arrival_cols = {
        "minute": interval_index("sent_at", MINUTE_SEC),
        "bit": "shiftleft(1L, pmod(unix_seconds(sent_at), 60))",
    }
    masks = (
        project(probes, **arrival_cols)
        .groupBy("minute")
        .agg(*aliased_columns(mask="bit_or(bit)"))
    )
    joined = join_skewed(
        extend(ticks, **arrival_cols),
        masks,
        ["minute"],
        "left",
        broadcast=fits_broadcast(masks),
    )
    has_probe = "(mask & bit) != 0"
    update_key = aliased_columns(
        own_time=f"IF({has_probe}, ts, NULL)",
        stretch=f"IF({has_probe}, NULL, bit_count(mask & (bit - 1)))",
    )
    updates = joined.groupBy("minute", *update_key).agg(
        *aliased_columns(**_FIRST_ARRIVAL, ts="max(ts)")
    )
    return truncate_lineage(updates.select(*ARRIVAL_ORDER, "ts"))
