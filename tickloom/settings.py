"""Business rules that can be configured per deployment."""

from __future__ import annotations

from dataclasses import dataclass

WATERMARK_DELAY_SEC = 30
BAR_WIDTH_SEC = 60
SKETCH_ALPHA = 0.01
TRADING_TIMEZONE = "Europe/Warsaw"

# Placeholder for missing string attributes in the contract dictionary, and the exchange code of unlisted contracts.
UNKNOWN = "UNKNOWN"


@dataclass(frozen=True)
class BurstRule:
    """A burst is ``min_flashes`` flash-crash ticks of one contract within ``window_sec``.

    After an alert, further alerts for the contract are suppressed until it is re-armed. A tick expires
    once a later tick is more than ``window_sec + rearm_lag_sec`` ahead of it. The contract is re-armed
    when an expiry leaves fewer than ``min_flashes`` ticks in the window. The lag prevents a brief drop
    in the count from splitting an episode.
    """

    min_flashes: int = 3
    window_sec: int = 300
    rearm_lag_sec: int = WATERMARK_DELAY_SEC

    def __post_init__(self) -> None:
        if self.min_flashes < 1 or self.window_sec < 1 or self.rearm_lag_sec < 0:
            raise ValueError(
                f"a burst rule needs a positive count and window and no negative lag: {self}"
            )

    @property
    def window_us(self) -> int:
        return self.window_sec * 1_000_000

    @property
    def expiry_us(self) -> int:
        return (self.window_sec + self.rearm_lag_sec) * 1_000_000

    @property
    def memory_sec(self) -> int:
        """Maximum lookback: one expiry interval for an episode to end, plus one for the ticks that expiry checks."""
        return 2 * (self.window_sec + self.rearm_lag_sec)


@dataclass(frozen=True)
class MarketSettings:
    """Rules shared by the live job, the backfill and the incremental refresh."""

    allowed_delay_sec: int = WATERMARK_DELAY_SEC
    burst_rule: BurstRule = BurstRule()
    bar_width_sec: int = BAR_WIDTH_SEC
    trading_zone: str = TRADING_TIMEZONE
    sketch_alpha: float = SKETCH_ALPHA

    def __post_init__(self) -> None:
        if self.allowed_delay_sec < 0 or self.bar_width_sec < 1:
            raise ValueError(
                "the allowed delay cannot be negative and bars must be at least a second wide"
            )
