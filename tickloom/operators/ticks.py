"""Tick fields, ordering and validation. Other operators expect ticks that have passed ``filter_usable_ticks``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.clock import order_key
from tickloom.functions.columns import is_finite

# Market event fields. Stored ticks also include the record metadata ``tick_id`` and ``sent_at``.
TICK_FIELDS = (
    "contract_id",
    "ts",
    "price",
    "spread",
    "volume_lots",
    "price_change_pct",
    "flash_crash",
    "limit_up",
    "limit_down",
    "session_f",
)

EVENT_ORDER = ("ts", "tick_id")
ARRIVAL_ORDER = ("sent_at", "tick_id")

# Aggregate expressions for the first and last price in a group of ticks, in event order.
OPEN_PRICE = f"min_by(price, {order_key(*EVENT_ORDER)})"
CLOSE_PRICE = f"max_by(price, {order_key(*EVENT_ORDER)})"


def filter_usable_ticks(ticks: DataFrame) -> DataFrame:
    """Keep ticks with a non-null ``contract_id`` and finite numeric values. Decoded ticks always pass."""
    all_finite = " AND ".join(
        is_finite(name) for name in ("price", "spread", "price_change_pct")
    )
    return ticks.filter(f"contract_id IS NOT NULL AND {all_finite}")
