"""Queries on bars and the price series derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import bars, decode, dictionary, prices, ranges
from tickloom.plans.ingest import read_archived_ticks
from tickloom.sources.tables import read_table


def minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute bars per contract and session from the tick archive."""
    return bars.minute_bars(read_archived_ticks(spark, data_dir))


def candle_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one-minute OHLC bars with volume and volume-weighted average price (VWAP)."""
    candles = bars.build_candle_bars(read_archived_ticks(spark, data_dir))
    return candles.selectExpr(
        *bars.BAR_KEY,
        "open_price",
        "max_price",
        "min_price",
        "close_price",
        "sum_lots",
        "vwap",
    )


def read_bar_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the at-least-once bar log into a typed, deduplicated table."""
    return bars.deduplicate_bars(
        decode.bars_from_messages(read_table(spark, data_dir, "published_bars"))
    )


def coarser_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample published minute bars to 5-, 15- and 60-minute bars."""
    return bars.resample_bars(read_bar_topic(spark, data_dir))


def filled_minute_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill minute closing prices per contract and trading day."""
    return prices.forward_fill_minute_prices(read_archived_ticks(spark, data_dir))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's daily realized volatility and maximum drawdown."""
    return prices.compute_realized_volatility(read_archived_ticks(spark, data_dir))


def commodity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of minute returns for each pair of commodities."""
    returns = prices.compute_minute_returns(
        bars.build_candle_bars(read_archived_ticks(spark, data_dir))
    )
    changes = read_table(spark, data_dir, "contract_changes")
    return prices.compute_commodity_correlation(
        dictionary.enrich_asof_bar_end(returns, changes)
    )


def smoothed_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar with the exponentially weighted moving average range of its contract and session."""
    return ranges.smoothed_range(minute_bars(spark, data_dir))
