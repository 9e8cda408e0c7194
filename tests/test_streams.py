"""Tests for the smaller streaming jobs, including multi-batch input with a restart after each batch."""

import pytest

from tests.builders import (
    LandingDirectory,
    at,
    delete,
    make_flash_crash_ticks,
    put,
    seconds,
    tick,
)
from tests.compare import collect_sorted_tuples
from tickloom.sources import schemas
from tickloom.sources.logs import FileLogSource, convert_kafka_records
from tickloom.sources.tables import read_table
from tickloom.streaming.monitors import sessionize_flash_ticks
from tickloom.streaming.runtime import StreamRun, await_all


def test_any_tick_advances_watermark_to_close_flash_episode(spark, tmp_path):
    landing_dir = LandingDirectory(tmp_path / "ticks", schemas.TICKS)

    def ingest_and_collect_episodes(ticks):
        landing_dir.add(ticks)
        episodes_df = sessionize_flash_ticks(
            FileLogSource(landing_dir.path, landing_dir.schema).stream(spark)
        )
        await_all(
            StreamRun(f"{tmp_path}/checkpoint").append_to(
                episodes_df, f"{tmp_path}/episodes"
            )
        )
        output_df = spark.read.schema(episodes_df.schema).parquet(
            f"{tmp_path}/episodes"
        )
        return collect_sorted_tuples(
            output_df, seconds("first_ts"), seconds("last_ts"), "flash_cnt"
        )

    assert (
        ingest_and_collect_episodes(
            [*make_flash_crash_ticks(0, 300), tick(629.999, "B")]
        )
        == []
    )
    assert ingest_and_collect_episodes([tick(630, "B")]) == [(0, 300, 2)]


def test_starting_stream_preserves_session_conf(spark, tmp_path):
    original_conf = spark.conf.getAll
    landing_dir = LandingDirectory(tmp_path / "log")
    await_all(
        StreamRun(f"{tmp_path}/checkpoint").append_to(
            FileLogSource(landing_dir.path).stream(spark), f"{tmp_path}/out"
        )
    )
    assert spark.conf.getAll == original_conf


def test_converts_kafka_records_to_messages_with_ordered_unique_ids(spark):
    records_df = spark.sql(
        """
        SELECT binary(key) AS key, binary(value) AS value, partition, bigint(offset) AS offset, now() AS timestamp
        FROM VALUES ('A', 'É', 0, 7), (NULL, NULL, 1, 7), ('A', '{}', 0, 8) AS sent(key, value, partition, offset)"""
    )
    messages = collect_sorted_tuples(
        convert_kafka_records(records_df), "message_id", "shard", "msg_key", "payload"
    )
    assert [row[1:] for row in messages] == [
        (0, "A", "É"),
        (1, None, None),
        (0, "A", "{}"),
    ]
    assert len({row[0] for row in messages}) == 3
