"""Commodity-exchange tick analytics on Spark: minute bars, daily reports and alerts."""

from tickloom.settings import BurstRule, MarketSettings

__all__ = ["BurstRule", "MarketSettings"]
