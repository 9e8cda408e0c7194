"""Tests for models: deterministic columns are compared with reference SQL, and predictions are evaluated on held-out data."""

from random import Random

import numpy as np
import pytest

from tests.builders import at, tick, make_ticks_df
from tests.compare import assert_tables_equal, run_duckdb_query, collect_sorted_tuples
from tickloom.functions.clock import timestamp_literal
from tickloom.models.flash_risk import predict_flash_risk
from tickloom.models.liquidity import cluster_by_liquidity
from tickloom.models.range_forecast import forecast_range
from tickloom.models.unusual_bars import score_unusual_bars
from tickloom.plans import models, models_sql


@pytest.fixture
def large_dir(data_root):
    return f"{data_root}/sf0.1"


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def test_flash_risk_beats_base_rate_on_held_out_bars(spark, large_dir):
    scored = models.flash_risk_model(spark, large_dir).toArrow()
    assert_tables_equal(
        scored.drop_columns("risk"),
        run_duckdb_query(models_sql.FLASH_OUTCOMES, large_dir),
    )
    pdf = scored.to_pandas()
    positive_cnt = pdf.flash_follows.sum()
    roc_auc = (pdf.risk.rank()[pdf.flash_follows].mean() - (positive_cnt + 1) / 2) / (
        len(pdf) - positive_cnt
    )
    assert roc_auc >= 0.70
    assert log_loss(pdf.flash_follows, pdf.risk) < log_loss(
        pdf.flash_follows, positive_cnt / len(pdf)
    )


def test_range_forecast_beats_naive_baseline(spark, large_dir):
    scored = models.range_forecast_model(spark, large_dir).toArrow()
    assert_tables_equal(
        scored.drop_columns("predicted_range"),
        run_duckdb_query(models_sql.NEXT_RANGES, large_dir),
    )
    forecast, naive, actual = (
        np.log1p(scored[name])
        for name in ("predicted_range", "price_range", "next_range")
    )
    assert np.mean((forecast - actual) ** 2) <= 0.95 * np.mean((naive - actual) ** 2)


@pytest.mark.parametrize(
    ("query", "estimate", "sql"),
    [
        (models.flash_risk_model, "risk", models_sql.FLASH_OUTCOMES),
        (models.range_forecast_model, "predicted_range", models_sql.NEXT_RANGES),
        (
            models.contract_liquidity_clusters,
            "cluster_id",
            models_sql.LIQUIDITY_PROFILES,
        ),
    ],
    ids=["flash risk", "range forecast", "liquidity"],
)
def test_estimates_are_finite_for_edge_case_rows(
    spark, awkward_dir, query, estimate, sql
):
    scored = query(spark, awkward_dir).toArrow()
    assert_tables_equal(
        scored.drop_columns(estimate), run_duckdb_query(sql, awkward_dir)
    )
    assert all(0 <= value < np.inf for value in scored[estimate].to_pylist())


@pytest.mark.parametrize(
    ("model", "estimate"),
    [(predict_flash_risk, "risk"), (forecast_range, "predicted_range")],
)
def test_future_ticks_do_not_leak_into_scores(spark, model, estimate):
    rng = Random(12)
    rows = [
        tick(
            offset,
            rng.choice("ABC"),
            price=rng.uniform(90, 110),
            flash_crash=rng.random() < 0.02,
        )
        for offset in range(0, 7800, 5)
    ]
    altered_rows = [
        {**row, "price": 1.0, "flash_crash": True} if row["ts"] >= at(7320) else row
        for row in rows
    ]

    def collect_early_scores(ticks):
        scored_df = model(make_ticks_df(spark, ticks), at(7200)).where(
            f"win_start < {timestamp_literal(at(7320))}"
        )
        return [
            row[-1]
            for row in collect_sorted_tuples(
                scored_df, "contract_id", "win_start", estimate
            )
        ]

    scores = collect_early_scores(rows)
    assert len(scores) == 6
    assert collect_early_scores(altered_rows) == pytest.approx(scores, rel=1e-6)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_liquidity_clusters_have_low_within_cluster_variance(spark, data_root, size):
    pdf = models.contract_liquidity_clusters(spark, f"{data_root}/{size}").toPandas()
    features = pdf[["tick_rate", "trade_size", "relative_spread"]].to_numpy()
    scaled_features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(pdf.cluster_id) == {0, 1, 2, 3}
    centroids = np.array(
        [
            scaled_features[pdf.cluster_id == cluster].mean(axis=0)
            for cluster in range(4)
        ]
    )
    squared_distances = ((scaled_features[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == pdf.cluster_id) >= 0.95
    assert (
        squared_distances[np.arange(len(pdf)), pdf.cluster_id].sum()
        <= 0.6 * (scaled_features**2).sum()
    )


def test_models_handle_minimal_training_data(spark):
    constant_price_df = make_ticks_df(
        spark, [tick(60 * minute) for minute in range(20)]
    )
    assert collect_sorted_tuples(
        cluster_by_liquidity(constant_price_df), "cluster_id"
    ) == [(0,)]
    assert collect_sorted_tuples(
        predict_flash_risk(constant_price_df, at(900)), "count(*)", "max(risk) < 0.5"
    ) == [(5, True)]
    assert collect_sorted_tuples(
        forecast_range(constant_price_df, at(900)), "count(*)", "max(predicted_range)"
    ) == [(4, 0.0)]
    assert collect_sorted_tuples(
        predict_flash_risk(constant_price_df, at(0)), "count(*)", "max(risk)"
    ) == [(20, 0.5)]


def test_unflagged_event_excludes_outliers_flagged_by_feed(spark):
    normal_ticks = [
        tick(60 * minute, contract_id, volume_lots=2 + minute % 3)
        for minute in range(40)
        for contract_id in "AB"
    ]
    outliers = [
        tick(600, "A", volume_lots=5000),
        tick(600, "B", volume_lots=5000, limit_up=True),
    ]
    scored_df = score_unusual_bars(
        make_ticks_df(
            spark, [*normal_ticks, *outliers, tick(0, "LONE", volume_lots=5000)]
        )
    )
    assert collect_sorted_tuples(
        scored_df.where("score > 2"), "contract_id", "unflagged_event"
    ) == [("A", True), ("B", False)]
