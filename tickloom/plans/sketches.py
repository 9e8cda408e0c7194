"""Queries for quantile sketches and the stored reports that contain them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.columns import project
from tickloom.functions.sketch import flatten_sketch, percentiles, sketch_json
from tickloom.operators import ranges, rollups
from tickloom.operators.ranges import CONTRACT_DAY_KEY
from tickloom.operators.sketches import merge_sketches, read_sketches
from tickloom.plans.bars import minute_bars
from tickloom.plans.ingest import read_archived_ticks
from tickloom.sources.tables import read_table
from tickloom.storage import new_run_dir


def sketch_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a mergeable sketch of bar price ranges for each contract and trading day."""
    sketches = ranges.build_daily_range_sketches(minute_bars(spark, data_dir))
    return project(sketches, *CONTRACT_DAY_KEY, **flatten_sketch("sketch"))


def sketch_store_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the daily sketches as JSON strings, then reload and merge them to estimate each contract's quantiles."""
    sketches = ranges.build_daily_range_sketches(minute_bars(spark, data_dir))
    serialized = project(
        sketches, *CONTRACT_DAY_KEY, digest_state=sketch_json("sketch")
    )
    path = new_run_dir(spark, "sketches")
    serialized.write.parquet(path)
    reloaded = read_sketches(spark.read.schema(serialized.schema).parquet(path))
    merged = merge_sketches(reloaded, ["contract_id"], day_cnt="1")
    return project(
        merged,
        "contract_id",
        "day_cnt",
        **flatten_sketch("sketch"),
        **percentiles("sketch", 0.25, 0.5, 0.9),
    )


def wide_range_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars whose price range exceeds their contract's 99th percentile over previous trading days."""
    wide_bars = ranges.find_wide_range_bars(minute_bars(spark, data_dir), q=0.99)
    return wide_bars.withColumnRenamed("history_quantile", "history_p99")


def spread_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail bid-ask spreads per contract and session, within 1% relative error."""
    return ranges.compute_spread_quantiles(read_archived_ticks(spark, data_dir))


def sketch_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price range quantiles from each stored report's sketch."""
    return rollups.compute_stored_quantiles(
        read_table(spark, data_dir, "stored_reports")
    )


def sketch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the stored daily sketches per exchange and session, unless their relative accuracies differ."""
    return rollups.merge_sketches_across_days(
        read_table(spark, data_dir, "stored_reports")
    )


def cross_day_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the stored daily reports across days."""
    return rollups.aggregate_across_days(read_table(spark, data_dir, "stored_reports"))


def monthly_report_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored reports by month, with exchange subtotals, monthly totals and medians from merged sketches."""
    return rollups.compute_monthly_subtotals(
        read_table(spark, data_dir, "stored_reports")
    )


def rolling_week_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing seven-day volume in tonnes, flash share and merged median range for each stored report row."""
    return rollups.aggregate_trailing_days(
        read_table(spark, data_dir, "stored_reports")
    )


def stored_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored report rows whose counts, flash share, median and sketch are inconsistent."""
    return rollups.audit_reports(read_table(spark, data_dir, "stored_reports"))
