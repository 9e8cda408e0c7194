"""Tests for table sinks: upserts and crash recovery."""

from datetime import date
from types import SimpleNamespace

import pytest

from tests.builders import at, make_df
from tests.compare import collect_sorted_tuples
from tickloom import storage
from tickloom.operators.report import REPORT_COLUMNS
from tickloom.sinks import parquet_table
from tickloom.sinks.jdbc_report_table import JdbcReportTable, MySqlDialect
from tickloom.sinks.parquet_table import KeyedTable, read_batches, write_batch

SCHEMA = "id BIGINT, amount BIGINT, part INT"


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def make_report_row(session="MAIN", day=15, **overrides):
    key = {
        "exchange_code": "EXA",
        "session_f": session,
        "trading_day": date(2024, 1, day),
    }
    metrics = {
        "total_volume_t": 1.0,
        "minutes_cnt": 1,
        "flash_minutes_cnt": 0,
        "flash_share": 0.0,
    }
    return {**key, **metrics, "digest_state": "{}", **overrides}


def make_amounts_df(spark, *rows):
    return make_df(
        spark, [dict(zip(("id", "amount", "part"), row)) for row in rows], SCHEMA
    )


def test_mysql_upsert_updates_values_and_leaves_updated_at_to_database():
    statement = MySqlDialect().merge(
        "report", "staged", {name: name for name in REPORT_COLUMNS}
    )
    assert (
        "ON DUPLICATE KEY UPDATE report.total_volume_t = s.total_volume_t" in statement
    )
    assert "updated_at" not in statement and "report.trading_day" not in statement


def test_rejects_unsupported_databases_and_unsafe_table_names(spark):
    with pytest.raises(ValueError, match="no upsert"):
        JdbcReportTable(spark, "jdbc:other:x", "report", "unused")
    with pytest.raises(ValueError, match="plain SQL name"):
        JdbcReportTable(spark, "jdbc:derby:x", "report; --", "unused")


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], "part")
    table.upsert(make_amounts_df(spark, (1, 10, 0), (2, 20, 0), (3, 30, 1)))
    unaffected_files = sorted((tmp_path / "part=1").iterdir())
    table.upsert(make_amounts_df(spark, (1, 11, 0), (4, 40, 2)))
    assert collect_sorted_tuples(spark.read.parquet(str(tmp_path))) == [
        (1, 11, 0),
        (2, 20, 0),
        (3, 30, 1),
        (4, 40, 2),
    ]
    assert sorted((tmp_path / "part=1").iterdir()) == unaffected_files
    assert not any((tmp_path / "_staging").iterdir())


def test_next_writer_recovers_upsert_after_crash_during_publish(
    spark, tmp_path, monkeypatch
):
    def delete_partition_files_and_crash(*_):
        for file in (tmp_path / "part=0").glob("*.parquet"):
            file.unlink()
        raise SimulatedCrash

    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], "part")
    table.upsert(make_amounts_df(spark, (1, 10, 0), (2, 20, 0)))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(
            parquet_table, "_overwrite_partitions", delete_partition_files_and_crash
        )
        table.upsert(make_amounts_df(spark, (1, 11, 0), (3, 30, 1)), commit_id="second")
    reopened_table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], "part")
    assert reopened_table.has_commit("second")
    reopened_table.upsert(make_amounts_df(spark, (1, 12, 0)))
    reopened_table.recover()
    assert collect_sorted_tuples(reopened_table.read()) == [
        (1, 12, 0),
        (2, 20, 0),
        (3, 30, 1),
    ]


def test_staging_failure_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], "part")
    table.upsert(make_amounts_df(spark, (1, 10, 0)))
    with pytest.raises(Exception, match="lost"):
        table.commit(
            table.read().selectExpr(
                "id", "bigint(raise_error('lost')) AS amount", "part"
            ),
            "second",
        )
    assert not table.has_commit("second")
    assert collect_sorted_tuples(table.read()) == [(1, 10, 0)]


def test_write_batch_is_idempotent(spark, tmp_path):
    for batch_name, row in (
        ("q-0", (1, 10, 0)),
        ("q-1", (2, 20, 0)),
        ("q-1", (2, 20, 0)),
    ):
        write_batch(make_amounts_df(spark, row), str(tmp_path), batch_name, "part")
    assert collect_sorted_tuples(read_batches(spark, str(tmp_path), SCHEMA)) == [
        (1, 10, 0),
        (2, 20, 0),
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_has_no_local_fallback_on_cluster(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=sc, conf={storage.CHECKPOINT_DIR_CONF_KEY: "hdfs:///shared/"}
    )
    assert storage.get_shared_dir(configured_spark) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_DIR_CONF_KEY):
        storage.get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))
