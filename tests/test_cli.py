"""Tests for the deployment config file and the CLI."""

from pathlib import Path

import pytest

from tests.builders import LandingDirectory, put, tick
from tests.compare import collect_sorted_tuples
from tickloom.cli import main
from tickloom.deployment import DeploymentConfig
from tickloom.settings import BurstRule, MarketSettings
from tickloom.sinks.jdbc_report_table import JdbcReportTable

EXAMPLE_CONFIG_PATH = str(Path(__file__).parents[1] / "deployment.example.toml")


@pytest.fixture
def settings_file(tmp_path):
    ticks_dir = LandingDirectory(tmp_path / "ticks")
    dictionary_dir = LandingDirectory(tmp_path / "dictionary")
    ticks_dir.send_ticks([tick(0, limit_up=True), tick(100)])
    dictionary_dir.send_changes([put(0)])
    config_path = tmp_path / "deployment.toml"
    sections = "".join(
        f'{name}.path = "{tmp_path}/{name}"\n'
        for name in ("ticks", "dictionary", "alerts", "report")
    )
    config_path.write_text(f'job.checkpoint = "{tmp_path}/checkpoint"\n{sections}')
    return str(config_path)


def test_example_config_builds_kafka_to_jdbc_job(spark, monkeypatch):
    # Dummy credentials for testing only.
    monkeypatch.setenv("REPORT_DB_USER", "someone")
    monkeypatch.setenv("REPORT_DB_PASSWORD", "made-up")
    job = DeploymentConfig.load(EXAMPLE_CONFIG_PATH).market_job(spark)
    assert job.settings == MarketSettings()
    assert job.tick_log.reader_options() == {
        "kafka.bootstrap.servers": "broker.example.com:9092",
        "subscribe": "ticks",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "20000000",
        "kafka.security.protocol": "SSL",
    }
    assert (
        "maxOffsetsPerTrigger" not in job.tick_log.unpaced().reader_options()
        and not job.dictionary_log.paced
    )
    assert (job.state_partitions, job.contract_buckets) == (200, 16)
    assert job.bar_topic.writer_options()["topic"] == "minute-bars"
    assert isinstance(job.report_table, JdbcReportTable)
    assert "made-up" not in repr(job)


def test_config_errors_identify_invalid_setting(monkeypatch):
    monkeypatch.delenv("REPORT_DB_USER", raising=False)
    with pytest.raises(ValueError, match="REPORT_DB_USER"):
        DeploymentConfig.load(EXAMPLE_CONFIG_PATH)
    with pytest.raises(ValueError, match="alarms"):
        DeploymentConfig({"alarms": {}})
    with pytest.raises(ValueError, match=r"\[kafka\]"):
        DeploymentConfig({"ticks": {"topic": "ticks"}}).log("ticks")


def test_rearm_lag_defaults_to_allowed_delay():
    rules = {"allowed_delay_sec": 5, "burst": {"min_flashes": 4}}
    assert DeploymentConfig({"rules": rules}).settings.burst_rule == BurstRule(
        4, 300, 5
    )


def test_live_then_backfill_then_archive(spark, settings_file, tmp_path):
    main(["live", settings_file], spark)
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/report"), "exchange_code", "minutes_cnt"
    ) == [("EXA", 1)]
    assert collect_sorted_tuples(
        spark.read.json(f"{tmp_path}/alerts"), "alertType"
    ) == [("LIMIT_UP",)]
    main(
        [
            "backfill",
            settings_file,
            "--output",
            f"{tmp_path}/backfill",
            "--days",
            "2024-01-15",
            "2024-01-15",
        ],
        spark,
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/report"), "exchange_code", "minutes_cnt"
    ) == [("EXA", 2)]
    main(["archive", settings_file, "--output", f"{tmp_path}/archive"], spark)
    assert spark.read.parquet(f"{tmp_path}/archive/ticks").count() == 2


def test_unknown_query_exits_with_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["query", "reports.no_such_query", "folder"])
    assert "has no query" in capsys.readouterr().err
