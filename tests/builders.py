"""Test data builders. All contracts, exchanges and prices are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.sources import schemas

START = datetime(2024, 1, 15, 10, tzinfo=timezone.utc)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "BOOLEAN": pa.bool_(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def at(time: float | str | datetime) -> datetime:
    """Convert seconds since ``START`` or an ISO string in UTC to a datetime. Datetimes pass through."""
    if isinstance(time, str):
        return datetime.fromisoformat(time).replace(tzinfo=timezone.utc)
    return time if isinstance(time, datetime) else START + timedelta(seconds=time)


def seconds(column: str) -> str:
    """Return a SQL expression that converts a timestamp column to seconds since ``START``."""
    return f"(unix_micros({column}) - {int(START.timestamp()) * 1_000_000}) / 1e6"


def tick(
    time: float | str | datetime, contract_id: str | None = "A", **overrides
) -> dict:
    """Build a tick from default values and optional field overrides."""
    defaults = {
        "price": 100.0,
        "spread": 0.5,
        "volume_lots": 2,
        "price_change_pct": 0.0,
        "flash_crash": False,
        "limit_up": False,
        "limit_down": False,
        "session_f": "MAIN",
    }
    return {"contract_id": contract_id, "ts": at(time), **defaults, **overrides}


def make_flash_crash_ticks(*times: float, contract_id: str = "A") -> list[dict]:
    """Build flash-crash ticks for one contract at the given times."""
    return [tick(time, contract_id, flash_crash=True) for time in times]


def put(
    time: float | str,
    contract_id: str = "A",
    exchange: str | None = "EXA",
    lot: float | None = 50.0,
) -> dict:
    """Build a change record that upserts a contract."""
    return {
        "sent_at": at(time),
        "contract_id": contract_id,
        "exchange_code": exchange,
        "lot_size_t": lot,
    }


def delete(time: float | str, contract_id: str = "A") -> dict:
    """Build a change record that deletes a contract."""
    return {"sent_at": at(time), "contract_id": contract_id, "deleted": True}


def tick_json(row: dict, **keys) -> str:
    """Serialize a tick as a JSON payload, overriding the given keys."""
    message = {
        "contractId": row["contract_id"],
        "timestamp": row["ts"].isoformat().replace("+00:00", "Z"),
        "price": row["price"],
        "spread": row["spread"],
        "volumeLots": row["volume_lots"],
        "priceChangePct": row["price_change_pct"],
        "flashCrash": row["flash_crash"],
        "limitUp": row["limit_up"],
        "limitDown": row["limit_down"],
        "session": row["session_f"],
    }
    return json.dumps({**message, **keys})


def change_json(row: dict) -> str:
    """Serialize a contract change as a JSON payload."""
    json_keys = {
        "contract_id": "contractId",
        "exchange_code": "exchange",
        "lot_size_t": "lotSizeT",
    }
    message = {
        json_keys.get(name, name): value
        for name, value in row.items()
        if name not in ("change_id", "sent_at")
    }
    return json.dumps(message)


def make_arrow_table(rows: Iterable[dict], schema: str) -> pa.Table:
    """Build an Arrow table from rows and a DDL schema, filling missing fields with null."""
    fields = [
        (name, _ARROW_TYPES[sql_type])
        for name, sql_type in map(str.split, schema.split(","))
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def with_arrival_order(
    rows: Iterable[dict], id_column: str, first_id: int = 0
) -> list[dict]:
    """Add sequential ids and increasing ``sent_at`` timestamps, preserving any existing values."""
    return [
        {id_column: row_id, "sent_at": at(row_id), **row}
        for row_id, row in enumerate(rows, first_id)
    ]


def make_df(spark: SparkSession, rows: Iterable[dict], schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema))


def make_ticks_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, with_arrival_order(rows, "tick_id"), schemas.TICKS)


def make_changes_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(
        spark, with_arrival_order(rows, "change_id"), schemas.CONTRACT_CHANGES
    )


def make_messages_df(spark: SparkSession, payloads: Iterable[str | None]) -> DataFrame:
    return make_df(
        spark,
        with_arrival_order(({"payload": text} for text in payloads), "message_id"),
        schemas.MESSAGES,
    )


class LandingDirectory:
    """A landing directory that tests populate one Parquet file at a time."""

    def __init__(self, directory: Path, schema: str = schemas.MESSAGES) -> None:
        directory.mkdir(parents=True)
        self.path, self.schema = str(directory), schema
        self._row_cnt = 0

    def add(self, rows: list[dict]) -> None:
        rows_with_ids = with_arrival_order(
            rows, schemas.column_names(self.schema)[0], self._row_cnt
        )
        self._row_cnt += len(rows)
        temp_path = Path(self.path, f".{uuid.uuid4().hex}")
        pq.write_table(make_arrow_table(rows_with_ids, self.schema), temp_path)
        temp_path.rename(Path(self.path, f"{self._row_cnt:09}.parquet"))

    def send_ticks(self, ticks: list[dict]) -> None:
        self.add([{"payload": tick_json(row)} for row in ticks])

    def send_changes(self, changes: list[dict]) -> None:
        self.add(
            [
                {"sent_at": row["sent_at"], "payload": change_json(row)}
                for row in changes
            ]
        )
