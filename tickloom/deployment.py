"""Load a deployment configuration and build its sources, sinks and jobs.

The config file is TOML; ``deployment.example.toml`` documents every section. String values can reference
environment variables as ``${NAME}``, which keeps credentials out of the file.
"""

from __future__ import annotations

import os
import re
import tomllib
from dataclasses import dataclass, field
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession

from tickloom.settings import WATERMARK_DELAY_SEC, BurstRule, MarketSettings
from tickloom.sinks.jdbc_report_table import JdbcReportTable
from tickloom.sinks.report_table import ParquetReportTable, ReportTable
from tickloom.sinks.topics import FileTopic, KafkaTopic, Topic
from tickloom.sources.logs import FileLogSource, KafkaLogSource, LogSource
from tickloom.streaming.market import MarketJob

_SECTIONS = ("job", "rules", "kafka", "ticks", "dictionary", "bars", "alerts", "report")


@dataclass(frozen=True)
class DeploymentConfig:
    """Parsed deployment configuration. Sections with a ``topic`` use Kafka; those with a ``path`` use files."""

    sections: dict[str, dict[str, Any]] = field(repr=False)

    def __post_init__(self) -> None:
        if unknown := sorted(set(self.sections).difference(_SECTIONS)):
            raise ValueError(
                f"unknown sections {unknown}; the known ones are {list(_SECTIONS)}"
            )

    @classmethod
    def load(cls, path: str) -> DeploymentConfig:
        """Load a TOML config file and expand environment variables."""
        return cls(
            _expand_env_vars(tomllib.loads(Path(path).read_text(encoding="utf-8")))
        )

    @property
    def checkpoint(self) -> str:
        """The root checkpoint location for streaming jobs."""
        return self._required("job")["checkpoint"]

    @property
    def settings(self) -> MarketSettings:
        """The business rules. The burst re-arm lag defaults to the watermark delay."""
        rules = dict(self.sections.get("rules", {}))
        burst_options = {
            "rearm_lag_sec": rules.get("allowed_delay_sec", WATERMARK_DELAY_SEC),
            **rules.pop("burst", {}),
        }
        return MarketSettings(burst_rule=BurstRule(**burst_options), **rules)

    def log(self, name: str) -> LogSource:
        """Build the source for the ``ticks`` or ``dictionary`` log."""
        section = self._required(name)
        return (
            KafkaLogSource(**{**self._required("kafka"), **section})
            if "topic" in section
            else FileLogSource(**section)
        )

    def topic(self, name: str, keyed: bool = False) -> Topic | None:
        """Build the sink for the ``bars`` or ``alerts`` topic, if configured."""
        if (section := self.sections.get(name)) is None:
            return None
        if "topic" in section:
            return KafkaTopic(**{**self._required("kafka"), **section})
        return FileTopic(keyed=keyed, **section)

    def report_table(self, spark: SparkSession) -> ReportTable | None:
        """Build the report table, if configured: JDBC when ``url`` is set, otherwise Parquet."""
        if (section := self.sections.get("report")) is None:
            return None
        if "url" in section:
            return JdbcReportTable(
                spark,
                **{
                    "quarantine_path": f"{self.checkpoint}/report_quarantine",
                    **section,
                },
            )
        return ParquetReportTable(spark, **section)

    def market_job(self, spark: SparkSession) -> MarketJob:
        """Build the live job with one branch per configured sink."""
        return MarketJob(
            checkpoint=f"{self.checkpoint}/market",
            tick_log=self.log("ticks"),
            dictionary_log=(
                self.log("dictionary") if "report" in self.sections else None
            ),
            bar_topic=self.topic("bars", keyed=True),
            report_table=self.report_table(spark),
            alert_topic=self.topic("alerts"),
            settings=self.settings,
            **{
                name: value
                for name, value in self._required("job").items()
                if name != "checkpoint"
            },
        )

    def _required(self, name: str) -> dict[str, Any]:
        if name not in self.sections:
            raise ValueError(f"the settings need a [{name}] section")
        return self.sections[name]


def _expand_env_vars(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _expand_env_vars(item) for key, item in value.items()}
    return (
        re.sub(r"\$\{(\w+)\}", _lookup_env_var, value)
        if isinstance(value, str)
        else value
    )


def _lookup_env_var(match: re.Match[str]) -> str:
    if match[1] not in os.environ:
        raise ValueError(
            f"the settings name the environment variable {match[1]}, which is not set"
        )
    return os.environ[match[1]]
