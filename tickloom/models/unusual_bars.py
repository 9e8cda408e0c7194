"""Anomaly scores for bars, relative to other bars of the same contract and session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.columns import extend, aliased_columns, project
from tickloom.models.features import log_magnitude
from tickloom.operators.alerts import FLAGGED
from tickloom.operators.bars import BAR_KEY, PRICE_RANGE, SERIES_KEY, minute_bars
from tickloom.storage import truncate_lineage

# Lower bound on the log-scale standard deviation, so small changes in a flat series do not get large z-scores.
_MIN_STDDEV = 0.25
_PRICE_LEVEL = "greatest(abs(min_price), abs(max_price))"
_MEASURES = {
    "range": log_magnitude(f"try_divide(10000 * {PRICE_RANGE}, {_PRICE_LEVEL})"),
    "lots": log_magnitude("sum_lots"),
    "spread": log_magnitude(f"try_divide(10000 * avg_spread, {_PRICE_LEVEL})"),
}


def score_unusual_bars(
    ticks: DataFrame, threshold: float = 4.0, min_peers: int = 10
) -> DataFrame:
    """Return every bar with z-scores for range, lots and spread, and a combined ``score``.

    Range and spread are normalized by price, and all three are log-scaled. Each bar is compared with
    the *other* bars of its contract and session, so an outlier cannot mask itself by inflating the
    variance. A bar with fewer than ``min_peers`` peers scores 0. Only positive z-scores contribute to
    the score. ``unflagged_event`` marks bars that reach ``threshold`` although the feed flagged no tick.
    """
    raw_bars = minute_bars(ticks, feed_flagged=f"bool_or({FLAGGED})")
    bars = truncate_lineage(project(raw_bars, *BAR_KEY, "feed_flagged", **_MEASURES))
    moments = aliased_columns(
        peer_cnt="count(*) - 1",
        **{f"mean_{name}": f"avg({name})" for name in _MEASURES},
        **{f"variance_{name}": f"var_pop({name})" for name in _MEASURES},
    )
    with_stats = bars.join(bars.groupBy(*SERIES_KEY).agg(*moments), list(SERIES_KEY))
    z_scores = {
        f"{name}_z": f"IF(peer_cnt >= {max(min_peers, 1)}, {_leave_one_out_z_score(name)}, 0D)"
        for name in _MEASURES
    }
    sum_squares = " + ".join(f"pow(greatest({name}, 0), 2)" for name in z_scores)
    scored = extend(
        project(with_stats, *BAR_KEY, "feed_flagged", "peer_cnt", **z_scores),
        score=f"sqrt({sum_squares})",
    )
    return extend(
        scored, unflagged_event=f"score >= {float(threshold)!r}D AND NOT feed_flagged"
    )


def _leave_one_out_z_score(measure: str) -> str:
    """Return SQL for the z-score against the group's mean and variance, excluding the current bar."""
    deviation = f"({measure} - mean_{measure})"
    correction = "((peer_cnt + 1) / peer_cnt)"
    variance = f"{correction} * (variance_{measure} - pow({deviation}, 2) / peer_cnt)"
    return f"{correction} * {deviation} / sqrt(greatest({variance}, {_MIN_STDDEV**2}D))"
