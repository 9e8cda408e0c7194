"""Predict the probability that a contract has a flash-crash tick in the minutes after a bar.

Flash crashes cluster in time and across the market, so a logistic regression is fitted on the contract's
recent flash-crash and price-limit ticks, its activity, and the market-wide fraction of bars with a flash crash.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tickloom.functions.clock import DAY_SEC, MINUTE_SEC, timestamp_literal, add_seconds
from tickloom.functions.columns import extend, aliased_columns, project
from tickloom.models.features import log_magnitude, minute_range_window, with_features
from tickloom.operators.alerts import AT_LIMIT
from tickloom.operators.bars import BAR_KEY, PRICE_RANGE, minute_bars
from tickloom.operators.joins import join_skewed
from tickloom.operators.ordered import with_overlapping_spans
from tickloom.storage import truncate_lineage

_LOOKBACKS_MIN = (1, 3, 10, 60)
_CONTRACT_KEY = ("contract_id",)


def predict_flash_risk(
    ticks: DataFrame, train_cutoff: datetime, horizon_min: int = 5
) -> DataFrame:
    """Train on ticks before ``train_cutoff`` and return each later bar's predicted ``risk`` and actual outcome.

    Training uses only bars whose entire horizon falls before the cutoff. If there are none, the risk is 0.5.
    """
    examples, feature_cols = _build_examples(ticks, horizon_min)
    cutoff = timestamp_literal(train_cutoff)
    train_examples = examples.filter(
        f"{add_seconds('win_start', (horizon_min + 1) * MINUTE_SEC)} <= {cutoff}"
    )
    test_examples = examples.filter(f"win_start >= {cutoff}")
    if train_examples.isEmpty():
        return project(test_examples, *BAR_KEY, "flash_follows", risk="0.5D")
    train_df = with_features(
        extend(train_examples, label="double(flash_follows)"), feature_cols
    )
    model = LogisticRegression(
        family="binomial", regParam=0.001, maxIter=50, tol=1e-4
    ).fit(train_df)
    predictions = model.transform(with_features(test_examples, feature_cols))
    return predictions.select(
        *BAR_KEY, "flash_follows", vector_to_array("probability")[1].alias("risk")
    )


def _build_examples(ticks: DataFrame, horizon_min: int) -> tuple[DataFrame, list[str]]:
    """Return a DataFrame with each bar's label and features, along with the feature column names."""
    bars = minute_bars(
        ticks, limit_cnt=f"count_if({AT_LIMIT})", move_pct="max(abs(price_change_pct))"
    )
    spans = with_overlapping_spans(
        extend(bars, start_sec="unix_seconds(win_start)"),
        "win_start",
        DAY_SEC,
        back_sec=max(_LOOKBACKS_MIN) * MINUTE_SEC,
        ahead_sec=horizon_min * MINUTE_SEC,
    )
    features = {
        "limits": log_magnitude("limit_cnt"),
        "move": log_magnitude("move_pct"),
        "range_bps": log_magnitude(f"try_divide(10000 * {PRICE_RANGE}, max_price)"),
    }
    for minutes in _LOOKBACKS_MIN:
        lookback_window = minute_range_window(_CONTRACT_KEY, 1 - minutes)
        features[f"flashed_{minutes}"] = f"int(sum(flash_cnt) {lookback_window} > 0)"
        features[f"flashes_{minutes}"] = log_magnitude(
            f"sum(flash_cnt) {lookback_window}"
        )
        features[f"ticks_{minutes}"] = log_magnitude(f"sum(tick_cnt) {lookback_window}")
    label_expr = f"coalesce(sum(flash_cnt) {minute_range_window(_CONTRACT_KEY, 1, horizon_min)} > 0, false)"
    examples = truncate_lineage(
        project(spans, *BAR_KEY, "_own", flash_follows=label_expr, **features).filter(
            "_own"
        )
    )
    market_stats = examples.groupBy("win_start").agg(
        *aliased_columns(market_flashed="sum(flashed_1) / (count(*) + 10)")
    )
    return join_skewed(examples, market_stats, ["win_start"]), [
        *features,
        "market_flashed",
    ]
