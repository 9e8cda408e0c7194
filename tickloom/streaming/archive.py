"""Ingest the raw tick log into a typed archive."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickloom.functions.clock import utc_date
from tickloom.functions.columns import extend
from tickloom.operators import decode
from tickloom.sinks.parquet_table import read_batches, write_batch
from tickloom.sources import schemas
from tickloom.storage import cached
from tickloom.streaming.runtime import StreamRun


@dataclass(frozen=True)
class TickArchive:
    """An archive of valid ticks partitioned by UTC event date, with a quarantine for all other messages.

    Each message is written exactly once, even if a batch is replayed. Late ticks and resent duplicates are kept.
    """

    ticks_path: str
    quarantine_path: str

    def start(self, messages_df: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start archiving a stream of tick messages, decoding each once for both outputs."""
        validated_df = decode.validate_tick_messages(
            messages_df.select(schemas.column_names(schemas.MESSAGES))
        )
        return run.for_each_batch(decode.drop_valid_payloads(validated_df), self._land)

    def ticks(self, spark: SparkSession) -> DataFrame:
        """Return the archived ticks with their ``message_id`` and ``event_date``."""
        schema = schemas.TICKS.replace("tick_id", "message_id")
        return read_batches(spark, self.ticks_path, f"{schema}, event_date DATE")

    def quarantined(self, spark: SparkSession) -> DataFrame:
        """Return the quarantined messages with their rejection ``reason``."""
        return read_batches(spark, self.quarantine_path, schemas.REJECTED_MESSAGES)

    def _land(self, validated_df: DataFrame, batch_name: str) -> None:
        with cached(validated_df):
            ticks_df = extend(
                decode.select_valid_ticks(validated_df), event_date=utc_date("ts")
            )
            write_batch(ticks_df, self.ticks_path, batch_name, "event_date")
            write_batch(
                decode.select_rejected_messages(validated_df),
                self.quarantine_path,
                batch_name,
            )
