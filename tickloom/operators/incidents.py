"""Alert enrichment, burst price impact, and grouping of bursts into incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions import wide_sum
from tickloom.functions.clock import (
    MICROS_PER_SEC,
    micros_between,
    add_seconds,
    interval_index,
)
from tickloom.functions.columns import extend, aliased_columns, project, named_struct
from tickloom.operators import asof
from tickloom.operators.alerts import ALERT_TIME, FLAGGED, build_all_alerts
from tickloom.operators.bars import SERIES_KEY, bar_end, minute_bars
from tickloom.operators.bursts import detect_flash_bursts
from tickloom.operators.components import connected_components
from tickloom.operators.dictionary import enrich_asof_bar_end
from tickloom.operators.joins import join_skewed, prefilter_by_keys
from tickloom.operators.ordered import running_last, with_preceding_aggregates
from tickloom.operators.report import TONNES
from tickloom.operators.ticks import ARRIVAL_ORDER, CLOSE_PRICE
from tickloom.settings import UNKNOWN, BurstRule
from tickloom.storage import truncate_lineage

_PRICE_SPAN_SEC = 300


def build_enriched_alerts(
    ticks: DataFrame, changes: DataFrame, rule: BurstRule = BurstRule()
) -> DataFrame:
    """Return each alert with the dictionary entry and metrics of the bar that contains its tick."""
    alerts = extend(
        build_all_alerts(ticks, rule), alert_ts=ALERT_TIME, win_end=bar_end(ALERT_TIME)
    )
    bars = minute_bars(ticks, flagged=f"bool_or({FLAGGED})").filter("flagged")
    return project(
        join_skewed(
            alerts, enrich_asof_bar_end(bars, changes), [*SERIES_KEY, "win_end"]
        ),
        *("tick_id", "alert_type", "contract_id", "alert_ts", "session_f"),
        *("commodity", "exchange_code", "dict_ok"),
        *("min_price", "max_price", "avg_spread", "tick_cnt"),
        bar_volume_t=TONNES,
    )


def compute_burst_price_impact(
    ticks: DataFrame, rule: BurstRule = BurstRule(), recovery_sec: int = 1800
) -> DataFrame:
    """Compute each burst's preceding price, low and total lots, and when the preceding price was reached again.

    Raw ticks are never shuffled in full. They are aggregated to a close per contract and five-minute span, and
    ticks in the few spans near a burst are materialized once. A contract needs a quiet period before it can
    alert again, so only a few bursts overlap any span, which bounds join fan-out regardless of tick rate.
    """
    bursts = truncate_lineage(
        detect_flash_bursts(ticks, rule).select(
            "contract_id", "window_start", "window_end"
        )
    )
    deadline = add_seconds("window_end", recovery_sec)
    span_key = ["contract_id", "span"]

    def explode_spans(df: DataFrame, start: str, end: str) -> DataFrame:
        spans = f"sequence({interval_index(start, _PRICE_SPAN_SEC)}, {interval_index(end, _PRICE_SPAN_SEC)})"
        return extend(df, span=f"explode({spans})")

    burst_spans = explode_spans(bursts, "window_start", deadline).select(span_key)
    nearby_ticks = prefilter_by_keys(
        extend(ticks, span=interval_index("ts", _PRICE_SPAN_SEC)), burst_spans
    )
    nearby_ticks = truncate_lineage(
        nearby_ticks.select(*span_key, *ARRIVAL_ORDER, "ts", "price", "volume_lots")
    )

    def join_ticks(df: DataFrame, start: str, end: str) -> DataFrame:
        return join_skewed(nearby_ticks, explode_spans(df, start, end), span_key)

    in_burst = "ts BETWEEN window_start AND window_end"
    burst_metrics = (
        join_ticks(bursts, "window_start", "window_end")
        .groupBy(*bursts.columns)
        .agg(
            *aliased_columns(
                just_before=f"{CLOSE_PRICE} FILTER (WHERE ts < window_start)",
                low_price=f"min(price) FILTER (WHERE {in_burst})",
                sum_lots=wide_sum.total(f"IF({in_burst}, volume_lots, NULL)"),
            )
        )
    )
    closes = minute_bars(ticks, _PRICE_SPAN_SEC, ["contract_id"], value=CLOSE_PRICE)
    close_history = project(closes, "contract_id", "value", valid_from="win_end")
    impacts = asof.asof_join_on_grid(
        burst_metrics, close_history, "window_start", into="earlier_close"
    ).selectExpr(
        *bursts.columns,
        "coalesce(just_before, earlier_close) AS price_before",
        "low_price",
        "sum_lots",
    )

    # The span of window_end contains the burst's own last tick, so this inner join drops no bursts.
    recovered_ts = f"min(ts) FILTER (WHERE ts > window_end AND ts <= {deadline} AND price >= price_before)"
    recovery_ticks = join_ticks(impacts, "window_end", deadline)
    return recovery_ticks.groupBy(*impacts.columns).agg(
        *aliased_columns(recovered_ts=recovered_ts)
    )


def group_bursts_into_incidents(
    bursts: DataFrame, changes: DataFrame, max_gap_sec: int = 60
) -> DataFrame:
    """Transitively group bursts that share an exchange or commodity and are at most ``max_gap_sec`` apart.

    To avoid enumerating linked pairs, bursts are sessionized per exchange and per commodity, with a longer
    gap starting a new run. An edge from each burst to the first of its run gives the same connected
    components. The ``incident_id`` is the minimum ``tick_id`` in the component.
    """
    enriched = truncate_lineage(
        enrich_asof_bar_end(extend(bursts, win_end=bar_end("window_end")), changes)
    )
    link_structs = ", ".join(
        named_struct(kind=f"'{name}'", label=name)
        for name in ("exchange_code", "commodity")
    )
    timeline = enriched.selectExpr(
        "tick_id", "window_end", f"inline(array({link_structs}))"
    )
    link_key = ["kind", "label"]
    order_cols = ["window_end", "tick_id"]
    with_previous = with_preceding_aggregates(
        timeline.filter(f"label != '{UNKNOWN}'"),
        link_key,
        order_cols,
        before=running_last("window_end"),
    )
    run_start_id = f"IF({micros_between('before', 'window_end')} <= {max_gap_sec * MICROS_PER_SEC}, NULL, tick_id)"
    runs = with_preceding_aggregates(
        extend(with_previous, opener=run_start_id),
        link_key,
        order_cols,
        run=running_last("opener"),
    )
    components = connected_components(
        project(runs.filter("opener IS NULL"), a="tick_id", b="run")
    )

    joined = enriched.join(
        components.withColumnRenamed("node", "tick_id"), "tick_id", "left"
    )
    members = project(
        joined, "contract_id", "window_end", incident_id="coalesce(component, tick_id)"
    )
    metrics = {
        "incident_start": "min(window_end)",
        "incident_end": "max(window_end)",
        "burst_cnt": "count(*)",
        "contract_cnt": "count(DISTINCT contract_id)",
    }
    incidents = members.groupBy("incident_id").agg(*aliased_columns(**metrics))
    return join_skewed(members, incidents, ["incident_id"]).select(
        *members.columns, *metrics
    )
