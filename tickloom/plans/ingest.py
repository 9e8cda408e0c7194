"""Queries for raw log ingestion and feed quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.jobs.backfill import quarantine_table
from tickloom.operators import decode, feed_quality, lateness
from tickloom.operators.ticks import filter_usable_ticks
from tickloom.sources.tables import read_table
from tickloom.storage import new_run_dir


def read_archived_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the usable ticks from the typed archive."""
    return filter_usable_ticks(read_table(spark, data_dir, "ticks"))


def decode_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid raw tick messages into typed ticks with millisecond-precision event times."""
    return decode.select_valid_ticks(
        decode.validate_tick_messages(read_table(spark, data_dir, "tick_messages"))
    )


def rejected_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine tick messages that cannot be decoded and return them with their rejection reasons."""
    return _quarantine_rejected(
        decode.validate_tick_messages(read_table(spark, data_dir, "tick_messages"))
    )


def decode_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid raw dictionary messages into a changelog of upserts and deletes."""
    return decode.changes_from_messages(
        read_table(spark, data_dir, "contract_messages")
    )


def rejected_dictionary_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid dictionary messages and return them with their rejection reasons."""
    return _quarantine_rejected(
        decode.validate_dictionary_messages(
            read_table(spark, data_dir, "contract_messages")
        )
    )


def feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw tick log's volume, invalid messages, key mismatches and lag per shard and hour."""
    return feed_quality.compute_hourly_health(
        read_table(spark, data_dir, "tick_messages")
    )


def repeated_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ticks and the surplus lots they add to bars."""
    return feed_quality.find_duplicate_ticks(read_archived_ticks(spark, data_dir))


def quote_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intraday gaps of more than one minute between a contract's consecutive ticks."""
    return feed_quality.find_quote_gaps(read_archived_ticks(spark, data_dir))


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticks that arrived after the watermark had closed their one-minute window."""
    return lateness.find_late_ticks(read_archived_ticks(spark, data_dir))


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped ticks and affected bars for each candidate watermark delay."""
    return lateness.sweep_delays(read_archived_ticks(spark, data_dir))


def late_tick_report_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the report the streaming job would produce after dropping late ticks with the report over all ticks."""
    return lateness.compute_late_tick_impact(
        read_archived_ticks(spark, data_dir),
        read_table(spark, data_dir, "contract_changes"),
    )


def _quarantine_rejected(validated_messages: DataFrame) -> DataFrame:
    spark = validated_messages.sparkSession
    quarantine = quarantine_table(spark, new_run_dir(spark, "quarantine"))
    quarantine.append(decode.select_rejected_messages(validated_messages))
    return quarantine.read().drop(quarantine.partition)
