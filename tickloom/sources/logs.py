"""Log sources that a streaming job replays from the beginning and then tails."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.columns import project
from tickloom.sources import schemas
from tickloom.storage import StoragePath

_MAX_PARTITIONS = 65_536
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_BYTES_PER_TASK = 128 * 1024


class LogSource(Protocol):
    """An append-only source that delivers batches in arrival order: by ``sent_at``, then by row ID."""

    @property
    def paced(self) -> bool:
        """Whether micro-batches are rate-limited. If not, the entire backlog is read in one batch.

        The limit is split across shards by size rather than by time, so a rate-limited stream must not be
        used with a watermark.
        """

    def unpaced(self) -> LogSource:
        """Return this source without the rate limit. A query can switch between the two on the same checkpoint."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the log as a streaming DataFrame."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the current contents of the log as a batch DataFrame."""


@dataclass(frozen=True)
class FileLogSource:
    """A log backed by a single file or by a directory that receives new files.

    With ``max_files_per_batch``, files are processed oldest first, and bursts are detected in that order.
    """

    path: str
    schema: str = schemas.MESSAGES
    file_format: str = "parquet"
    max_files_per_batch: int | None = None

    @property
    def paced(self) -> bool:
        return self.max_files_per_batch is not None

    def unpaced(self) -> FileLogSource:
        return replace(self, max_files_per_batch=None)

    def stream(self, spark: SparkSession) -> DataFrame:
        reader = spark.readStream.format(self.file_format).schema(self.schema)
        if self.paced:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_batch)
        if not StoragePath(spark, self.path).is_file():
            return reader.load(self.path)
        # The file stream source rejects a path to a single file, so use a glob that matches only that file.
        parent_dir, separator, file_name = self.path.rpartition("/")
        return _repartition_if_small(
            reader.load(f"{parent_dir}{separator}{{{file_name}}}"), self.path
        )

    def read(self, spark: SparkSession) -> DataFrame:
        df = spark.read.format(self.file_format).schema(self.schema).load(self.path)
        return _repartition_if_small(df, self.path)


@dataclass(frozen=True)
class KafkaLogSource:
    """A log backed by a Kafka topic. Requires Spark's Kafka connector on the classpath."""

    brokers: str
    topic: str
    max_messages_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @property
    def paced(self) -> bool:
        return self.max_messages_per_batch is not None

    def unpaced(self) -> KafkaLogSource:
        return replace(self, max_messages_per_batch=None)

    def reader_options(self) -> dict[str, str]:
        """Return the connector options. ``startingOffsets`` applies to the first run; a checkpoint overrides it."""
        rate_limit_options = (
            {"maxOffsetsPerTrigger": str(self.max_messages_per_batch)}
            if self.paced
            else {}
        )
        connection_options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
        }
        return {
            **connection_options,
            "startingOffsets": "earliest",
            **rate_limit_options,
            **self.options,
        }

    def records(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream of raw Kafka records."""
        return spark.readStream.format("kafka").options(**self.reader_options()).load()

    def stream(self, spark: SparkSession) -> DataFrame:
        return convert_kafka_records(self.records(spark))

    def read(self, spark: SparkSession) -> DataFrame:
        return convert_kafka_records(
            spark.read.format("kafka").options(**self.reader_options()).load()
        )


def _repartition_if_small(df: DataFrame, path: str) -> DataFrame:
    """Repartition messages read from a single file that has too few input splits to use the available cores.

    Compressed JSON is cheap to read but expensive to decode. Larger logs are never shuffled.
    """
    spark = df.sparkSession
    source_path = StoragePath(spark, path)
    if "payload" not in df.columns or not source_path.is_file():
        return df
    size_bytes = source_path.file_size()
    num_tasks = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    num_splits = size_bytes // _MIN_SPLIT_BYTES + 1
    return (
        df.repartition(num_tasks, "message_id") if num_tasks >= 2 * num_splits else df
    )


def convert_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to log messages. IDs are unique within the topic and increase within a partition."""
    return project(
        records_df,
        message_id=f"offset * {_MAX_PARTITIONS} + partition",
        sent_at="timestamp",
        shard="partition",
        msg_key="string(key)",
        payload="string(value)",
    )
