"""Queries that fit a model to the tick archive and apply it."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tickloom.models import flash_risk, liquidity, range_forecast, unusual_bars
from tickloom.plans.ingest import read_archived_ticks

# Default end of the training period; bars starting at or after this time are scored.
TRAINING_CUTOFF = datetime(2024, 4, 2, tzinfo=timezone.utc)


def contract_liquidity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster contracts into four liquidity classes by tick rate, trade size and relative spread."""
    return liquidity.cluster_by_liquidity(read_archived_ticks(spark, data_dir))


def flash_risk_model(
    spark: SparkSession, data_dir: str, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on pre-cutoff bars and predict each later bar's probability of a flash-crash tick within five minutes."""
    return flash_risk.predict_flash_risk(
        read_archived_ticks(spark, data_dir), training_cutoff
    )


def range_forecast_model(
    spark: SparkSession, data_dir: str, training_cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on pre-cutoff bars and forecast the next minute's price range for each later bar."""
    return range_forecast.forecast_range(
        read_archived_ticks(spark, data_dir), training_cutoff
    )


def unusual_bar_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's anomaly score from its range, lots and spread, relative to its contract and session."""
    return unusual_bars.score_unusual_bars(read_archived_ticks(spark, data_dir))
