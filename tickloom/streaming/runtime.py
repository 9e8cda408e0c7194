"""Helpers for starting and awaiting streaming queries."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickloom.session import apply_default_conf, override_conf
from tickloom.storage import is_local_mode

# Applied only to keys not already set on the Spark session. A backlog loads all of its bars into state at once,
# so state is stored off-heap. Session windows are merged before the shuffle, as in a partial aggregation.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_SHUFFLE_PARTITIONS_CONF_KEY = "spark.sql.shuffle.partitions"
_AQE_ENABLED_CONF_KEY = "spark.sql.adaptive.enabled"
_POLL_INTERVAL_SEC = 1


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint location and trigger settings for a streaming job.

    If ``follow_every_sec`` is unset, the job processes all available input and stops. Otherwise, it
    polls for new input at that interval until stopped.

    ``state_partitions`` is fixed when the checkpoint is created. It defaults to the session's shuffle
    partition count, or to one partition per core in local mode if that count is not configured.
    """

    checkpoint: str
    follow_every_sec: int | None = None
    state_partitions: int | None = None

    def part(self, name: str) -> StreamRun:
        """Return a copy with its own checkpoint subdirectory, for one query of a multi-query job."""
        return replace(self, checkpoint=f"{self.checkpoint}/{name}")

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame, str], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``handler(batch_df, batch_name)`` per micro-batch. Names repeat only on replay."""
        # Spark disables adaptive query execution (AQE) for stateful queries, but the batch handler needs it.
        aqe_conf = {
            _AQE_ENABLED_CONF_KEY: stream.sparkSession.conf.get(_AQE_ENABLED_CONF_KEY)
        }

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            with override_conf(batch_df.sparkSession, aqe_conf):
                handler(batch_df, f"{query_id}-{batch_id}")

        return self._start(
            stream,
            stream.writeStream.outputMode(output_mode).foreachBatch(process_batch),
        )

    def append_to(self, stream: DataFrame, path: str) -> StreamingQuery:
        """Start a query that appends the stream to a Parquet directory with exactly-once semantics."""
        return self._start(
            stream, stream.writeStream.format("parquet").option("path", path)
        )

    def _start(self, stream: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        if self.follow_every_sec is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.follow_every_sec} seconds")
        spark = stream.sparkSession
        local_conf = (
            {_SHUFFLE_PARTITIONS_CONF_KEY: str(spark.sparkContext.defaultParallelism)}
            if is_local_mode(spark)
            else {}
        )
        overrides = (
            {_SHUFFLE_PARTITIONS_CONF_KEY: str(self.state_partitions)}
            if self.state_partitions
            else {}
        )
        # A query copies the session config at startup, so the original values can be restored afterwards.
        with apply_default_conf(
            spark, {**_STREAM_DEFAULTS, **local_conf}
        ), override_conf(spark, overrides):
            return writer.option(
                "checkpointLocation", f"{self.checkpoint}/progress"
            ).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    with stop_on_exit(*queries):
        running = list(queries)
        while running:
            running = [
                query
                for query in running
                if not query.awaitTermination(_POLL_INTERVAL_SEC)
            ]


@contextmanager
def stop_on_exit(*queries: StreamingQuery) -> Iterator[None]:
    """Stop the queries when the context exits, even if an exception is raised."""
    try:
        yield
    finally:
        for query in queries:
            query.stop()
