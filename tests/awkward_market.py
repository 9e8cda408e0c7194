"""Generate a small synthetic market dataset that exercises edge cases.

Timestamps use coarse intervals, so ties and gaps of exactly one window are common. One hot key holds a
third of the rows, some keys differ only in case or whitespace, and trading spans local midnight and both
DST transitions. Some payloads are intentionally malformed.
"""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from tests.builders import make_arrow_table, at, change_json, tick, tick_json
from tickloom.sources import schemas

_CONTRACTS = ["HOT"] * 4 + [
    "hot",
    "HOT ",
    "",
    "ÉTÉ",
    "\U0001f33e",
    "Ａ",
    'it\'s "7"',
    "12",
]
_SESSIONS = ["MAIN"] * 8 + ["main", "MAIN ", ""]
_EXCHANGES = ["EXA", "EXA", "EXA", "EXB", "exa", "UNKNOWN", None]
_SPRING_DST_TIMES = [
    "2024-03-26 22:50",
    "2024-03-27 11:50",
    "2024-03-31 00:50",
    "2024-03-31 21:50",
    "2024-04-01 23:50",
]
_AUTUMN_DST_TIMES = [
    "2024-10-26 21:50",
    "2024-10-27 00:50",
    "2024-10-27 11:50",
    "2024-10-27 22:50",
]


def write_edge_case_market_data(output_dir: Path, seed: int = 1) -> None:
    """Write all market tables with shuffled rows, so that ids are uncorrelated with time."""
    rng = Random(seed)
    tables = {
        "ticks": _generate_ticks(rng, _SPRING_DST_TIMES, 2500),
        "contract_changes": _generate_contract_changes(rng, _SPRING_DST_TIMES, 200),
        "tick_messages": [
            _generate_tick_message(rng, row)
            for row in _generate_ticks(rng, _AUTUMN_DST_TIMES, 900)
        ],
        "contract_messages": [
            _generate_message(rng, row["sent_at"], change_json(row))
            for row in _generate_contract_changes(rng, _AUTUMN_DST_TIMES, 120)
        ],
        "stored_reports": _generate_report_rows(rng),
        "published_bars": [_generate_bar_message(rng) for _ in range(500)],
        "published_alerts": [_generate_alert_message(rng) for _ in range(300)],
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        id_column = schemas.column_names(schemas.TABLE_SCHEMAS[name])[0]
        rows = [{id_column: index - 50, **row} for index, row in enumerate(rows)]
        duplicates = rows[:10] if name == "contract_changes" else []
        pq.write_table(
            make_arrow_table(rows + duplicates, schemas.TABLE_SCHEMAS[name]),
            output_dir / f"{name}.parquet",
        )


def _random_timestamp(rng: Random, start_times: list[str], step_sec: int) -> datetime:
    jitter = timedelta(microseconds=rng.choice([0] * 12 + [-1000, -1, 1, 1000]))
    return (
        at(rng.choice(start_times))
        + timedelta(seconds=rng.randrange(0, 1500, step_sec))
        + jitter
    )


def _generate_ticks(rng: Random, start_times: list[str], count: int) -> list[dict]:
    rows = [
        tick(
            _random_timestamp(rng, start_times, rng.choice([10, 30])),
            rng.choice(_CONTRACTS * 8 + [None]),
            price=rng.choice(
                [rng.randrange(9000, 11000) / 100] * 60
                + [0.0, -3.5, math.nan, math.inf]
            ),
            spread=rng.choice([0.25, 0.5, 1.0, 7.5] * 20 + [0.0, -0.5, -math.inf]),
            volume_lots=rng.choice([1, 2, 5, 40] * 10 + [0, -7, 2**33]),
            price_change_pct=rng.choice([-5.0, 0.0, 1.25] * 30 + [math.nan]),
            flash_crash=rng.random() < 0.3,
            limit_up=rng.random() < 0.2,
            limit_down=rng.random() < 0.2,
            session_f=rng.choice(_SESSIONS),
        )
        for _ in range(count)
    ]
    duplicates = (
        rng.sample(rows, count // 20)
        + [tick(start_times[0], "HOT", flash_crash=True, limit_up=True)] * 90
    )
    delays_sec = [0] * 12 + [-10, 10, 30, 60, 90, 400, 900, 100_000]
    return [
        {**row, "sent_at": row["ts"] + timedelta(seconds=rng.choice(delays_sec))}
        for row in rows + duplicates
    ]


def _generate_contract_changes(
    rng: Random, start_times: list[str], count: int
) -> list[dict]:
    rows = [
        {
            "sent_at": _random_timestamp(rng, start_times, 300),
            "contract_id": rng.choice([*_CONTRACTS[:-1], "IDLE", None]),
            "deleted": rng.choice([None, False, False, False, True]),
            "commodity": rng.choice(["WHEAT", "wheat", "MAÏS", "OATS", None]),
            "exchange_code": rng.choice(_EXCHANGES),
            "currency": rng.choice(["EUR", "USD", None]),
            "lot_size_t": rng.choice([50.0, 25.0, 12.5, 12.5, -4.0, None, math.nan]),
        }
        for _ in range(count)
    ]
    return rows + [
        {**row, "sent_at": row["sent_at"] + timedelta(seconds=20)}
        for row in rows[: count // 4]
    ]


def _generate_message(rng: Random, sent_at: datetime, payload: str) -> dict:
    malformed = [
        None,
        "",
        payload[:-5],
        f"{payload} x",
        f"[{payload}]",
        f"{payload},{payload}",
        "{}",
        "null",
    ]
    return {
        "sent_at": sent_at,
        "payload": rng.choice([payload] * 90 + [f" {payload}\n"] * 5 + malformed),
    }


def _generate_tick_message(rng: Random, row: dict) -> dict:
    type_mismatches = [
        {"price": "12.5"},
        {"volumeLots": -3.9},
        {"volumeLots": "3.9"},
        {"limitUp": "no"},
        {"session": 7},
    ]
    payload = tick_json(row, **rng.choice([{}] * 40 + type_mismatches))
    key = rng.choice([row["contract_id"]] * 8 + [None, "other"])
    return {
        **_generate_message(rng, row["sent_at"], payload),
        "shard": rng.randrange(2),
        "msg_key": key,
    }


def _generate_bar_message(rng: Random) -> dict:
    start = _random_timestamp(rng, _SPRING_DST_TIMES, 60)
    start_ms = (start - at("1970-01-01")) // timedelta(milliseconds=1)
    bar = {
        "contractId": rng.choice(_CONTRACTS),
        "session_f": rng.choice(_SESSIONS),
        "win_start": start_ms,
        "win_end": start_ms + 60_000,
        "min_price": 100,
        "max_price": rng.choice([99.0, 100.0, 100.5, 104.0]),
        "sum_lots": rng.choice([1, 8, -2] * 10 + [2.0, "2", None]),
        "avg_spread": rng.choice([0.25, 0.75]),
        "tick_cnt": rng.randrange(3),
        "flash_cnt": rng.randrange(2),
    }
    return _generate_message(
        rng, start + timedelta(seconds=rng.choice([60, 120, 600])), json.dumps(bar)
    )


def _generate_alert_message(rng: Random) -> dict:
    timestamps = [
        "2024-04-08T23:59:59+00:00",
        "2024-04-09T01:59:59+02:00",
        "2024-04-09T00:00:00.000250+00:00",
    ]
    alert = {
        "alertType": rng.choice(
            ["LIMIT_UP", "LIMIT_DOWN", "FLASH_CRASH_PATTERN", "limit_up"]
        ),
        "contractId": rng.choice(["HOT", "hot", 12]),
        "eventTime": rng.choice(timestamps),
        "price": rng.choice([100, 100.0, "100"]),
        "priceChangePct": rng.choice([0.0, -0.0, 5.0]),
        "windowStart": timestamps[0],
        "windowEnd": rng.choice([*timestamps, "soon"]),
        "flashCount": rng.choice([3, 3, 3.5]),
    }
    shuffled_keys = rng.sample(sorted(alert), len(alert))
    return _generate_message(
        rng,
        _random_timestamp(rng, _SPRING_DST_TIMES, 10),
        json.dumps({key: alert[key] for key in shuffled_keys}),
    )


def _generate_report_rows(rng: Random) -> list[dict]:
    def generate_digest_state(exchange: str) -> str:
        buckets = {
            str(index): rng.randrange(4)
            for index in rng.sample(range(-12, 12), rng.randrange(5))
        }
        alpha = {"COARSE": 0.05, "MIXED": rng.choice([0.01, 0.02])}.get(exchange, 0.01)
        valid_state = {
            "alpha": alpha,
            "zero_count": rng.randrange(3),
            "buckets": buckets,
        }
        invalid_fields = [
            {"alpha": 1},
            {"zero_count": -1},
            {"buckets": {"x": 1}},
            {"buckets": {"1": 1.5}},
            {"buckets": []},
        ]
        overrides = (
            rng.choice(invalid_fields)
            if exchange == "BROKEN" or rng.random() < 0.15
            else {}
        )
        return json.dumps({**valid_state, **overrides}, sort_keys=rng.random() < 0.5)

    return [
        {
            "exchange_code": exchange,
            "session_f": session,
            "trading_day": date(2024, 3, 27) - timedelta(days_back),
            "total_volume_t": rng.choice([0.0, 12.5, 4000.0]),
            "minutes_cnt": rng.randrange(5),
            "flash_minutes_cnt": rng.randrange(2),
            "flash_share": rng.choice([0.0, 0.5]),
            "median_range": rng.choice([None, 0.0, 0.99]),
            "digest_state": generate_digest_state(exchange),
        }
        for exchange in ("EXA", "exa", "UNKNOWN", "COARSE", "MIXED", "BROKEN", "ALL")
        for session in ("MAIN", "MAIN ")
        for days_back in (0, 1, 2, 6, 7, 8, 26, 27)
        if rng.random() < 0.8
    ]
