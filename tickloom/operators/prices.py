"""Price series and their statistics: forward-filled closes, volatility, drawdown and correlation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.clock import (
    DAY_SEC,
    MICROS_PER_SEC,
    MINUTE_SEC,
    local_date,
    micros_between,
    add_seconds,
)
from tickloom.functions.columns import extend, aliased_columns, project
from tickloom.operators.bars import (
    build_contract_minute_bars,
    filter_ticks_by_minutes,
    with_trading_day,
)
from tickloom.operators.ordered import (
    running_max,
    with_overlapping_spans,
    with_preceding_aggregates,
)
from tickloom.operators.ticks import CLOSE_PRICE, EVENT_ORDER
from tickloom.settings import TRADING_TIMEZONE, UNKNOWN
from tickloom.storage import truncate_lineage

_MINUTE_US = MINUTE_SEC * MICROS_PER_SEC
_INTRADAY_WINDOW = "PARTITION BY contract_id, trading_day ORDER BY win_start"


def forward_fill_minute_prices(
    ticks: DataFrame, zone: str = TRADING_TIMEZONE
) -> DataFrame:
    """Forward-fill minute closes from a contract's first to its last traded minute of each trading day."""
    bars = with_trading_day(
        build_contract_minute_bars(ticks, close_price=CLOSE_PRICE), zone
    )
    fill_end = f"coalesce(lead(win_start) OVER ({_INTRADAY_WINDOW}), win_end)"
    fill_ranges = extend(
        bars, minutes=f"{micros_between('win_start', fill_end)} DIV {_MINUTE_US}"
    )
    return extend(
        fill_ranges, stale_minutes="explode(sequence(0L, minutes - 1))"
    ).selectExpr(
        "contract_id",
        "trading_day",
        f"timestamp_micros(unix_micros(win_start) + stale_minutes * {_MINUTE_US}) AS win_start",
        "close_price",
        "stale_minutes",
        "IF(stale_minutes = 0, tick_cnt, 0) AS tick_cnt",
    )


def compute_realized_volatility(
    ticks: DataFrame, zone: str = TRADING_TIMEZONE
) -> DataFrame:
    """Compute realized volatility and maximum drawdown per contract and trading day, using only positive prices.

    Volatility is the square root of the sum of squared minute log returns. Drawdown is measured tick by
    tick from the running peak. Bars suffice when the peak is in an earlier minute, so ticks are sorted
    only in the few minutes whose high-low range could contain a larger drawdown.
    """
    valid_ticks = ticks.filter("price > 0")
    bars = with_trading_day(
        build_contract_minute_bars(valid_ticks, close_price=CLOSE_PRICE), zone
    )
    prior_peak = f"max(max_price) OVER ({_INTRADAY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    bar_metrics = extend(
        bars,
        log_return=f"ln(close_price / lag(close_price) OVER ({_INTRADAY_WINDOW}))",
        fall=f"greatest(1 - min_price / {prior_peak}, 1 - close_price / max_price)",
    )
    needs_tick_scan = "1 - min_price / max_price > max(fall) OVER (PARTITION BY contract_id, trading_day)"
    minutes = truncate_lineage(
        project(
            bar_metrics,
            "contract_id",
            "win_start",
            "log_return",
            "fall",
            undecided=needs_tick_scan,
        )
    )

    minute_key = ["contract_id", "win_start"]
    candidate_ticks = truncate_lineage(
        filter_ticks_by_minutes(valid_ticks, minutes.filter("undecided")).select(
            *minute_key, *EVENT_ORDER, "price"
        )
    )
    with_peak = with_preceding_aggregates(
        candidate_ticks, minute_key, EVENT_ORDER, peak=running_max("price")
    )
    drawdowns = project(with_peak, *minute_key, fall="1 - price / peak")
    metrics = aliased_columns(
        return_cnt="count(log_return)",
        realized_vol="sqrt(sum(log_return * log_return))",
        max_drawdown="max(fall)",
    )
    trading_day = aliased_columns(
        trading_day=local_date(add_seconds("win_start", MINUTE_SEC), zone)
    )
    return (
        minutes.unionByName(drawdowns, allowMissingColumns=True)
        .groupBy("contract_id", *trading_day)
        .agg(*metrics)
    )


def compute_minute_returns(candles: DataFrame) -> DataFrame:
    """Return candles that directly follow one of the same contract and session, with their ``log_return``."""
    over_clause = "OVER (PARTITION BY contract_id, session_f, _span ORDER BY win_start)"
    daily_spans = with_overlapping_spans(
        candles.filter("close_price > 0"), "win_start", DAY_SEC, MINUTE_SEC
    )
    log_return = f"IF(lag(win_end) {over_clause} = win_start, ln(close_price / lag(close_price) {over_clause}), NULL)"
    returns = extend(daily_spans, log_return=log_return).filter(
        "_own AND log_return IS NOT NULL"
    )
    return returns.drop("_span", "_own")


def compute_commodity_correlation(
    enriched_returns: DataFrame, min_minutes: int = 10
) -> DataFrame:
    """Compute the Pearson correlation of mean minute returns per commodity pair; null if either series is constant.

    Returns are first averaged per commodity and minute, so the self-join pairs only the small set of
    commodities rather than individual contracts or ticks.
    """
    commodity_returns = (
        enriched_returns.filter(f"commodity != '{UNKNOWN}'")
        .groupBy("win_start", "commodity")
        .agg(*aliased_columns(mean_return="avg(log_return)"))
    )
    returns_a = project(
        commodity_returns, "win_start", commodity_a="commodity", a="mean_return"
    )
    returns_b = project(
        commodity_returns, "win_start", commodity_b="commodity", b="mean_return"
    )
    pearson = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    return (
        returns_a.join(returns_b, "win_start")
        .filter("commodity_a < commodity_b")
        .groupBy("commodity_a", "commodity_b")
        .agg(
            *aliased_columns(
                minute_cnt="count(*)",
                correlation=f"IF(min(a) < max(a) AND min(b) < max(b), {pearson}, NULL)",
            )
        )
        .filter(f"minute_cnt >= {min_minutes}")
    )
