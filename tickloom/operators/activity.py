"""Market activity summaries: enriched bars aggregated by exchange and commodity."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.clock import local_hour
from tickloom.functions.columns import extend, aliased_columns, project, sum_aggregates
from tickloom.operators.bars import (
    build_contract_minute_bars,
    minute_bars,
    with_trading_day,
)
from tickloom.operators.dictionary import enrich_asof_bar_end
from tickloom.operators.report import TONNES
from tickloom.settings import TRADING_TIMEZONE, UNKNOWN

_EXCHANGE_DAY_KEY = ("exchange_code", "trading_day")


def compute_commodity_turnover(
    ticks: DataFrame, changes: DataFrame, zone: str = TRADING_TIMEZONE
) -> DataFrame:
    """Compute lots, tonnes, turnover and average price per commodity, currency and trading day.

    All ticks in a bar share its lot size, so price times lots is summed before the dictionary join.
    """
    bars = enrich_asof_bar_end(
        minute_bars(ticks, priced_lots="sum(price * volume_lots)"), changes
    )
    aggregates = aliased_columns(
        contract_cnt="count(DISTINCT contract_id)",
        sum_lots="try_sum(sum_lots)",
        total_volume_t=f"sum({TONNES})",
        turnover="sum(priced_lots * lot_size_t)",
    )
    totals = (
        with_trading_day(bars, zone)
        .groupBy("commodity", "currency", "trading_day")
        .agg(*aggregates)
    )
    return extend(totals, avg_price="try_divide(turnover, total_volume_t)")


def rank_top_contracts(
    enriched_bars: DataFrame, top_n: int = 10, zone: str = TRADING_TIMEZONE
) -> DataFrame:
    """Return the top contracts by tonnes per exchange and trading day, with their share of the total.

    Spark keeps only each task's top N rows before the ranking shuffle, so a large exchange is never
    sorted in a single partition. For the same reason, the total uses an aggregation instead of a window.
    """
    volumes = (
        with_trading_day(enriched_bars, zone)
        .groupBy(*_EXCHANGE_DAY_KEY, "contract_id")
        .agg(*aliased_columns(total_volume_t=f"round(sum({TONNES}), 3)"))
        .filter("total_volume_t > 0")
    )
    rank = "row_number() OVER (PARTITION BY exchange_code, trading_day ORDER BY total_volume_t DESC, contract_id)"
    top_contracts = extend(volumes, rank_no=rank).filter(f"rank_no <= {top_n}")
    totals = volumes.groupBy(*_EXCHANGE_DAY_KEY).agg(
        *aliased_columns(exchange_volume_t="sum(total_volume_t)")
    )
    return project(
        top_contracts.join(totals, list(_EXCHANGE_DAY_KEY)),
        *_EXCHANGE_DAY_KEY,
        "rank_no",
        "contract_id",
        "total_volume_t",
        volume_share="total_volume_t / exchange_volume_t",
    )


def active_contracts(
    enriched_bars: DataFrame, precision_bits: int = 14, zone: str = TRADING_TIMEZONE
) -> DataFrame:
    """Estimate distinct contracts per exchange for each day and its trailing seven-day window.

    Builds one HyperLogLog sketch per day (0.8% standard error at 14 bits) and unions them for the
    weekly estimate. IDs are hashed first because the sketch would skip an empty string.
    """
    contract_sketch = f"hll_sketch_agg(xxhash64(contract_id), {precision_bits})"
    by_day = with_trading_day(enriched_bars, zone).groupBy(*_EXCHANGE_DAY_KEY)
    week_window = """OVER (PARTITION BY exchange_code ORDER BY unix_date(trading_day)
        RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"""
    return project(
        by_day.agg(*aliased_columns(bar_cnt="count(*)", contracts=contract_sketch)),
        *_EXCHANGE_DAY_KEY,
        "bar_cnt",
        day_contracts="hll_sketch_estimate(contracts)",
        week_contracts=f"hll_sketch_estimate(hll_union_agg(contracts) {week_window})",
    )


def build_intraday_profile(
    enriched_bars: DataFrame, zone: str = TRADING_TIMEZONE
) -> DataFrame:
    """Compute tonnes, flash share and average spread in basis points per exchange and local hour of day."""
    aggregates = aliased_columns(
        bar_cnt="count(*)",
        total_volume_t=f"sum({TONNES})",
        flash_share="count_if(flash_cnt >= 1) / count(*)",
        avg_spread_bps="avg(IF(min_price > 0, 10000 * avg_spread / ((min_price + max_price) / 2), NULL))",
    )
    hourly = enriched_bars.groupBy(
        "exchange_code", *aliased_columns(local_hour=local_hour("win_start", zone))
    ).agg(*aggregates)
    return hourly.selectExpr(
        "exchange_code",
        "local_hour",
        "bar_cnt",
        "total_volume_t",
        "try_divide(total_volume_t, sum(total_volume_t) OVER (PARTITION BY exchange_code)) AS volume_share",
        "flash_share",
        "avg_spread_bps",
    )


def find_exchange_wide_flashes(
    ticks: DataFrame, changes: DataFrame, min_contracts: int = 3
) -> DataFrame:
    """Find minutes in which at least ``min_contracts`` contracts on one known exchange had a flash crash.

    Aggregating to one row per contract and minute, then per commodity, avoids the need for distinct counts.
    """
    bars = enrich_asof_bar_end(build_contract_minute_bars(ticks), changes).filter(
        f"exchange_code != '{UNKNOWN}'"
    )
    per_commodity = bars.groupBy("exchange_code", "win_start", "commodity").agg(
        *aliased_columns(
            active_contracts="count(*)",
            flash_contracts="count_if(flash_cnt > 0)",
            **sum_aggregates("flash_cnt"),
        )
    )
    aggregates = aliased_columns(
        **sum_aggregates("active_contracts", "flash_contracts"),
        flash_commodities="count_if(flash_contracts > 0)",
        **sum_aggregates("flash_cnt"),
    )
    per_exchange = per_commodity.groupBy("exchange_code", "win_start").agg(*aggregates)
    flash_minutes = per_exchange.filter(f"flash_contracts >= {min_contracts}")
    return extend(flash_minutes, breadth="flash_contracts / active_contracts")
