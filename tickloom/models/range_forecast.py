"""Forecast a contract's price range for the next minute.

A single bar's range is noisy, so a log-scale linear regression combines it with rolling means over
several lookback windows, the spread and the tick rate.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tickloom.functions.clock import DAY_SEC, MINUTE_SEC, timestamp_literal, add_seconds
from tickloom.functions.columns import extend, project
from tickloom.models.features import log_magnitude, minute_range_window, with_features
from tickloom.operators.bars import BAR_KEY, PRICE_RANGE, SERIES_KEY, minute_bars
from tickloom.operators.ordered import with_overlapping_spans
from tickloom.storage import truncate_lineage

_LOOKBACKS_MIN = (1, 5, 30)
_RESULT_COLUMNS = (*BAR_KEY, "price_range", "next_range")
_MAX_LOG = 709


def forecast_range(ticks: DataFrame, train_cutoff: datetime) -> DataFrame:
    """Train on ticks before ``train_cutoff`` and return the later bars with a ``predicted_range``.

    Only bars followed by a bar in the next minute are scored. If there is no training data, the
    forecast falls back to the bar's own range.
    """
    examples, feature_cols = _build_examples(ticks)
    cutoff = timestamp_literal(train_cutoff)
    train_examples = examples.filter(
        f"{add_seconds('win_start', 2 * MINUTE_SEC)} <= {cutoff}"
    )
    test_examples = examples.filter(f"win_start >= {cutoff}")
    if train_examples.isEmpty():
        return project(test_examples, *_RESULT_COLUMNS, predicted_range="price_range")
    train_data = with_features(
        extend(train_examples, label=log_magnitude("next_range")), feature_cols
    )
    model = LinearRegression(regParam=0.001, solver="normal").fit(train_data)
    predictions = model.transform(with_features(test_examples, feature_cols))
    return project(
        predictions,
        *_RESULT_COLUMNS,
        predicted_range=f"expm1(least(greatest(prediction, 0), {_MAX_LOG}))",
    )


def _build_examples(ticks: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return one example per bar with a known next-minute range, and the feature column names."""
    signals = {
        "log_range": log_magnitude(PRICE_RANGE),
        "log_ticks": log_magnitude("tick_cnt"),
    }
    bars = extend(
        minute_bars(ticks),
        start_sec="unix_seconds(win_start)",
        price_range=PRICE_RANGE,
        **signals,
    )
    spans = with_overlapping_spans(
        bars, "win_start", DAY_SEC, max(_LOOKBACKS_MIN) * MINUTE_SEC, MINUTE_SEC
    )
    features = {
        "log_spread": log_magnitude("avg_spread"),
        "log_price": log_magnitude("max_price"),
        "log_flashes": log_magnitude("flash_cnt"),
        **{
            f"{signal}_{minutes}": f"avg({signal}) {minute_range_window(SERIES_KEY, 1 - minutes)}"
            for signal in signals
            for minutes in _LOOKBACKS_MIN
        },
    }
    next_range = f"max(price_range) {minute_range_window(SERIES_KEY, 1, 1)}"
    examples = project(
        spans, *BAR_KEY, "price_range", "_own", next_range=next_range, **features
    )
    return truncate_lineage(examples.filter("_own AND next_range IS NOT NULL")), list(
        features
    )
