"""Queries that run the smaller streaming jobs over stored tables and return their output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions import wide_sum
from tickloom.functions.clock import DAY_SEC, interval_index
from tickloom.functions.columns import aliased_columns
from tickloom.operators.alerts import BURST_TYPE
from tickloom.operators.bursts import BURST_COLUMNS
from tickloom.operators.dictionary import ENTRY_FIELDS
from tickloom.operators.ticks import filter_usable_ticks
from tickloom.sinks.parquet_table import read_batches, write_batch
from tickloom.sources import schemas
from tickloom.sources.tables import read_table, get_table_source
from tickloom.storage import new_run_dir
from tickloom.streaming.alerts import ALERT_SCHEMA, AlertTable, start_alerts
from tickloom.streaming.archive import TickArchive
from tickloom.streaming.bars import closed_bars
from tickloom.streaming.dictionary import (
    Changelog,
    ContractTable,
    start_bar_enrichment,
    start_contract_table,
)
from tickloom.streaming.monitors import (
    EscalationTable,
    LatestQuoteTable,
    sessionize_flash_ticks,
)
from tickloom.streaming.replay import Replay, by_equal_periods
from tickloom.streaming.runtime import StreamRun, await_all, stop_on_exit


def stream_tick_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw tick log with a checkpoint restart halfway, and summarise the archive per date and contract."""
    run_dir = new_run_dir(spark, "archive")
    messages = read_table(spark, data_dir, "tick_messages")
    replay = Replay(messages, by_equal_periods(messages, 2), f"{run_dir}/log")
    archive = TickArchive(f"{run_dir}/ticks", f"{run_dir}/quarantine")
    for batch_index in replay.deliveries:
        replay.deliver(batch_index)
        await_all(
            archive.start(replay.log.stream(spark), StreamRun(f"{run_dir}/checkpoint"))
        )
    aggregations = aliased_columns(
        tick_cnt="count(*)",
        sum_lots=wide_sum.total("volume_lots"),
        first_ts="min(ts)",
        last_ts="max(ts)",
    )
    return archive.ticks(spark).groupBy("event_date", "contract_id").agg(*aggregations)


def stream_dictionary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw dictionary log into a table of current entries and return the table."""
    run_dir = new_run_dir(spark, "contracts")
    table = ContractTable(spark, f"{run_dir}/table")
    messages = get_table_source(data_dir, "contract_messages").stream(spark)
    await_all(
        start_contract_table(
            messages, table, f"{run_dir}/quarantine", StreamRun(f"{run_dir}/checkpoint")
        )
    )
    return table.read().withColumnRenamed("change_id", "message_id")


def stream_late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay ticks in daily batches and return the emitted bars, dropping late ticks for closed windows."""
    run_dir = new_run_dir(spark, "bars")
    replay = Replay(
        read_table(spark, data_dir, "ticks"),
        interval_index("sent_at", DAY_SEC),
        f"{run_dir}/log",
    )
    bars = closed_bars(filter_usable_ticks(replay.log.stream(spark)))
    query = StreamRun(f"{run_dir}/checkpoint", follow_every_sec=0).append_to(
        bars, f"{run_dir}/bars"
    )
    with stop_on_exit(query):
        for batch_index in replay.deliveries:
            replay.deliver(batch_index)
            query.processAllAvailable()
    return spark.read.schema(schemas.BARS).parquet(f"{run_dir}/bars")


def stream_enrich_bars(
    spark: SparkSession, data_dir: str, num_batches: int = 2
) -> DataFrame:
    """Enrich bar messages from a dictionary stream, applying each replay batch's changes before its bars."""
    run_dir = new_run_dir(spark, "enriched")
    published_bars = read_table(spark, data_dir, "published_bars")
    batch_index_expr = by_equal_periods(published_bars, num_batches)
    changes_replay = Replay(
        read_table(spark, data_dir, "contract_changes"),
        batch_index_expr,
        f"{run_dir}/changes",
    )
    bars_replay = Replay(published_bars, batch_index_expr, f"{run_dir}/bars")
    run = StreamRun(f"{run_dir}/checkpoint", follow_every_sec=0)
    changelog = Changelog(spark, f"{run_dir}/changelog")
    changelog_query = changelog.follow(
        changes_replay.log.stream(spark), run.part("dictionary")
    )
    with stop_on_exit(changelog_query):
        enrichment_query = start_bar_enrichment(
            bars_replay.log.stream(spark),
            changelog,
            f"{run_dir}/enriched",
            run.part("bars"),
        )
        with stop_on_exit(enrichment_query):
            for batch_index in range(num_batches):
                changes_replay.deliver(batch_index)
                changelog_query.processAllAvailable()
                bars_replay.deliver(batch_index)
                enrichment_query.processAllAvailable()
    enriched_bars = read_batches(
        spark, f"{run_dir}/enriched", f"message_id BIGINT, {schemas.ENRICHED_BARS}"
    )
    return enriched_bars.select(
        "message_id",
        "contract_id",
        "session_f",
        "win_end",
        "sum_lots",
        *ENTRY_FIELDS,
        "dict_ok",
    )


def stream_flash_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect flash bursts in tick arrival order, so a late tick can complete a burst."""
    run_dir = new_run_dir(spark, "bursts")

    def write_bursts(alerts: DataFrame, batch_name: str) -> None:
        bursts = alerts.filter(f"alert_type = '{BURST_TYPE}'").select(*BURST_COLUMNS)
        write_batch(bursts, f"{run_dir}/bursts", batch_name)

    flash_ticks = _read_tick_stream(spark, data_dir).filter("flash_crash")
    await_all(
        start_alerts(flash_ticks, write_bursts, StreamRun(f"{run_dir}/checkpoint"))
    )
    return read_batches(
        spark, f"{run_dir}/bursts", f"tick_id BIGINT, {ALERT_SCHEMA}"
    ).select(*BURST_COLUMNS)


def stream_alert_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the at-least-once alert log into a typed, deduplicated table."""
    run_dir = new_run_dir(spark, "alerts")
    table = AlertTable(spark, f"{run_dir}/table")
    messages = get_table_source(data_dir, "published_alerts").stream(spark)
    await_all(table.consume(messages, StreamRun(f"{run_dir}/checkpoint")))
    return table.read()


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all ticks and return the latest price and limit state for each contract."""
    run_dir = new_run_dir(spark, "quotes")
    table = LatestQuoteTable(spark, f"{run_dir}/board")
    await_all(
        table.start(
            _read_tick_stream(spark, data_dir), StreamRun(f"{run_dir}/checkpoint")
        )
    )
    return table.read()


def stream_flash_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize flash-crash ticks with a five-minute inactivity gap and return a summary of each closed episode."""
    run_dir = new_run_dir(spark, "episodes")
    episodes = sessionize_flash_ticks(_read_tick_stream(spark, data_dir))
    await_all(
        StreamRun(f"{run_dir}/checkpoint").append_to(episodes, f"{run_dir}/episodes")
    )
    return spark.read.schema(episodes.schema).parquet(f"{run_dir}/episodes")


def stream_limit_after_flash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return limit alerts raised within five minutes after a flash-crash tick for the same contract."""
    run_dir = new_run_dir(spark, "escalations")
    table = EscalationTable(spark, f"{run_dir}/table")
    await_all(
        table.start(
            _read_tick_stream(spark, data_dir), StreamRun(f"{run_dir}/checkpoint")
        )
    )
    return table.read()


def _read_tick_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_usable_ticks(get_table_source(data_dir, "ticks").stream(spark))
