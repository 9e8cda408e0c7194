"""Queries for the contract dictionary and bar enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators import dictionary
from tickloom.plans.bars import minute_bars
from tickloom.plans.ingest import decode_dictionary
from tickloom.sources.tables import read_table
from tickloom.storage import new_run_dir
from tickloom.streaming.dictionary import ContractTable


def read_archived_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed archive of dictionary changes."""
    return read_table(spark, data_dir, "contract_changes")


def dictionary_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current dictionary entry for each listed contract."""
    return dictionary.build_snapshot(read_archived_changes(spark, data_dir))


def dictionary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of dictionary entries for point-in-time lookups."""
    return dictionary.build_history(read_archived_changes(spark, data_dir))


def dictionary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge raw dictionary messages into a table of archived entries and return each contract's merge outcome."""
    table = ContractTable(spark, new_run_dir(spark, "contracts"))
    table.apply(read_archived_changes(spark, data_dir))
    table.override(decode_dictionary(spark, data_dir))
    return dictionary.compare_snapshots(
        dictionary_snapshot(spark, data_dir), table.read()
    )


def enrich_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each minute bar with its contract's current dictionary entry."""
    return dictionary.enrich_current(
        minute_bars(spark, data_dir), read_archived_changes(spark, data_dir)
    )


def enrich_bars_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each minute bar with its contract's dictionary entry as of the window end."""
    return dictionary.enrich_asof_bar_end(
        minute_bars(spark, data_dir), read_archived_changes(spark, data_dir)
    )


def unmatched_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars with no dictionary entry as of the window end, along with the reason."""
    return dictionary.find_unmatched_bars(
        enrich_bars_asof(spark, data_dir), read_archived_changes(spark, data_dir)
    )
