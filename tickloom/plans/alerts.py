"""Alert queries over archived market data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import activity, alerts, bursts, encode, incidents
from tickloom.plans.dictionary import read_archived_changes
from tickloom.plans.ingest import read_archived_ticks
from tickloom.sinks.topics import FileTopic
from tickloom.storage import truncate_lineage, new_run_dir


def limit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert for each tick flagged as limit-up or limit-down."""
    return alerts.build_limit_alerts(read_archived_ticks(spark, data_dir)).drop(
        "session_f"
    )


def flash_tick_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flash-crash tick with its contract's flash count over the trailing five minutes."""
    return bursts.count_flash_ticks(read_archived_ticks(spark, data_dir))


def flash_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three flash-crash ticks within five minutes, emitting one alert per episode."""
    return bursts.detect_flash_bursts(read_archived_ticks(spark, data_dir)).drop(
        "session_f"
    )


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish limit and burst alerts to a single JSON feed and return each alert with its message."""
    serialized_alerts = encode.with_alert_text(
        alerts.build_all_alerts(read_archived_ticks(spark, data_dir))
    )
    feed = truncate_lineage(
        serialized_alerts.select(
            "tick_id", "alert_type", "contract_id", "alert_time", "message"
        )
    )
    FileTopic(new_run_dir(spark, "alerts")).publish(feed.selectExpr("message AS value"))
    return feed


def burst_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that each combination of burst threshold and window would have raised."""
    return bursts.sweep_burst_rules(read_archived_ticks(spark, data_dir))


def limit_lock_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods during which a contract stayed at its price limit."""
    return alerts.find_limit_periods(read_archived_ticks(spark, data_dir))


def alerts_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each alert with its commodity, exchange and minute-bar metrics."""
    return incidents.build_enriched_alerts(
        read_archived_ticks(spark, data_dir), read_archived_changes(spark, data_dir)
    )


def burst_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price drop and recovery time for each flash burst."""
    return incidents.compute_burst_price_impact(read_archived_ticks(spark, data_dir))


def exchange_wide_flashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minutes in which several contracts on the same exchange had flash crashes."""
    return activity.find_exchange_wide_flashes(
        read_archived_ticks(spark, data_dir), read_archived_changes(spark, data_dir)
    )


def burst_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group bursts that are close in time and share an exchange or commodity into incidents."""
    return incidents.group_bursts_into_incidents(
        flash_bursts(spark, data_dir), read_archived_changes(spark, data_dir)
    )
