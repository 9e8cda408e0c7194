"""Tests for message decoding. The malformed payloads are synthetic."""

import json
import math
import re
from datetime import datetime, timedelta, timezone
from random import Random

import pytest

from tests.builders import make_messages_df, tick, tick_json
from tests.compare import collect_sorted_tuples
from tickloom.functions.clock import format_iso, local_date, parse_iso
from tickloom.operators import decode
from tickloom.operators.alerts import build_all_alerts
from tickloom.operators.bars import minute_bars

VALID_PAYLOAD = tick_json(tick(0))
START_MS = 1_705_312_800_000
VALUES = (
    (
        """0 -0 0.0 1 -3.9 3.0 1E+2 1e-400 1e400 9223372036854775807 9223372036854775808 -9223372036854775808 01 1. +1
    true false null NaN [] {} [0] {"a":1,"a":2} [1,] "" "0" "false" "null" "12.5" "-7" "3.9" "1d" "NaN" "0x10" "{}"
    "1e999" "\\u0041\\"" "\\q" 'A' "2024" "2024-01-15T10:00:00" "2024-02-30T10:00:00Z" "2024-01-15T24:00:00Z"
    "2024-01-15T10:00:60Z" "2024-01-15T11:00:00.1239999999+01:00" "2024-01-15T10:00:00-23:59" "2024-01-15T10:00Z"
    "2024-01-15T10:00:00+0100" "1969-12-31T23:59:59.9995Z" "0000-01-01T00:00:00Z" "2024-01-15T10:00:00Z\\n"
    """
    ).split()
    + ['" 5 "', '"2024-01-15 10:00:00.5-00:30"', "[ ]", "{ }"]
)


def payload_with_value(key, raw_value):
    return (
        "{"
        + ",".join(
            f'"{k}":{raw_value if k == key else json.dumps(v)}'
            for k, v in json.loads(VALID_PAYLOAD).items()
        )
        + "}"
    )


def decode_in_python(payload):
    """Decode a payload in pure Python, returning the expected tick fields or rejection reason."""

    def reject(value):
        raise ValueError(value)

    def parse_string(value):
        return value if isinstance(value, str) else reject(value)

    def parse_finite_float(value):
        return (
            float(value)
            if not isinstance(value, bool) and math.isfinite(float(value))
            else reject(value)
        )

    def parse_bigint(value):
        return (
            int(value)
            if not isinstance(value, bool) and -(2**63) <= int(value) < 2**63
            else reject(value)
        )

    def parse_epoch_millis(value):
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)?", value
        ):
            reject(value)
        timestamp = datetime.fromisoformat(value)
        epoch = datetime(1970, 1, 1, tzinfo=timezone.utc if timestamp.tzinfo else None)
        return (timestamp - epoch) // timedelta(milliseconds=1)

    try:
        message = json.loads(payload, parse_constant=reject)
    except (TypeError, ValueError):
        return "not_object"
    if not isinstance(message, dict):
        return "not_object"
    if not message.keys() >= json.loads(VALID_PAYLOAD).keys():
        return "missing_key"
    parsers = (
        parse_string,
        parse_epoch_millis,
        parse_finite_float,
        parse_finite_float,
        parse_bigint,
        parse_finite_float,
        bool,
        bool,
        bool,
        parse_string,
    )
    try:
        return tuple(
            parse(message[key])
            for parse, key in zip(parsers, json.loads(VALID_PAYLOAD))
        )
    except (TypeError, ValueError, OverflowError):
        return "bad_value"


def decode_in_spark(spark, payloads):
    validated_df = decode.validate_tick_messages(make_messages_df(spark, payloads))
    fields = [
        f"unix_millis({name})" if name == "ts" else name
        for name in validated_df.columns[3:-1]
    ]
    return [
        row[1] or row[2:]
        for row in collect_sorted_tuples(validated_df, "message_id", "reason", *fields)
    ]


def assert_decoding_matches_python(spark, payloads):
    for payload, actual in zip(payloads, decode_in_spark(spark, payloads), strict=True):
        assert actual == decode_in_python(payload), payload


def test_decodes_known_tick_payloads(spark):
    default_tick = ("A", START_MS, 100.0, 0.5, 2, 0.0, False, False, False, "MAIN")
    coercible_fields = {
        "timestamp": "2024-01-15T11:00:00.123999+01:00",
        "price": "12.5",
        "volumeLots": 3.9,
        "limitUp": "false",
    }
    cases = {
        VALID_PAYLOAD: default_tick,
        tick_json(tick(0), quote={"price": "n/a"}): default_tick,
        tick_json(tick(0), **coercible_fields): (
            "A",
            START_MS + 123,
            12.5,
            0.5,
            3,
            0.0,
            False,
            True,
            False,
            "MAIN",
        ),
        tick_json(tick(0), price=None): "bad_value",
        VALID_PAYLOAD.replace("contractId", "ContractID"): "missing_key",
        VALID_PAYLOAD[:-1]: "not_object",
    }
    assert decode_in_spark(spark, cases) == list(cases.values())


def test_all_key_value_combinations_match_reference_decoder(spark):
    assert_decoding_matches_python(
        spark,
        [
            payload_with_value(key, raw_value)
            for key in json.loads(VALID_PAYLOAD)
            for raw_value in VALUES
        ],
    )


def test_duplicate_json_key_uses_last_value(spark):
    payloads = [
        payload
        for key in json.loads(VALID_PAYLOAD)
        for raw_value in ("null", "7", '"7"', "[1]", "true")
        for payload in (
            f'{VALID_PAYLOAD[:-1]},"{key}":{raw_value}}}',
            f'{{"{key}":{raw_value},{VALID_PAYLOAD[1:]}',
        )
    ]
    assert_decoding_matches_python(spark, payloads)


def test_payload_must_be_single_json_object(spark):
    suffixes = [
        " x",
        ",",
        "]",
        "]}",
        "}",
        f",{VALID_PAYLOAD}",
        VALID_PAYLOAD,
        ',{"_seal":0}]}',
        '],"items":[{}',
    ]
    suffixes += ["\x00", "/**/", " \r\n\t"]
    payloads = [
        None,
        "",
        " ",
        "null",
        "7",
        f"[{VALID_PAYLOAD}]",
        f"\ufeff{VALID_PAYLOAD}",
        f'{{}}],"items":[{VALID_PAYLOAD}',
    ]
    assert_decoding_matches_python(
        spark, payloads + [VALID_PAYLOAD + suffix for suffix in suffixes]
    )


def test_fuzzed_payloads_match_reference_decoder(spark):
    rng = Random(3)

    def corrupt(payload):
        position = rng.randrange(len(payload))
        return (
            payload[:position]
            + rng.choice(["", *'{}[]",:\\-.0e \n'])
            + payload[position + rng.randrange(2) :]
        )

    assert_decoding_matches_python(
        spark,
        [
            corrupt(rng.choice([VALID_PAYLOAD, corrupt(VALID_PAYLOAD)]))
            for _ in range(4000)
        ],
    )


def test_decodes_dictionary_messages(spark):
    payloads = [
        '{"contractId":"A","commodity":"WHEAT","exchange":"EXA","currency":"EUR","lotSizeT":"12.5"}',
        '{"contractId":"A","deleted":0,"currency":null,"lotSizeT":"tbd","terms":{"exchange":"EXB"}}',
        '{"contractId":"A","deleted":"false","exchange":"EXA"}',
        '{"contractId":"7","commodity":7,"exchange":true,"currency":[1, "a"],"lotSizeT":true}',
        '{"contractId":7}',
        '{"deleted":true}',
        None,
    ]
    assert collect_sorted_tuples(
        decode.changes_from_messages(make_messages_df(spark, payloads)).drop("sent_at")
    ) == [
        (0, "A", False, "WHEAT", "EXA", "EUR", 12.5),
        (1, "A", False, "UNKNOWN", "UNKNOWN", "UNKNOWN", 0.0),
        (2, "A", True, None, None, None, None),
        (3, "7", False, "7", "true", '[1,"a"]', 0.0),
    ]


@pytest.mark.parametrize(
    ("text", "trading_day"),
    [
        ("2024-01-15T22:59:59.999000+00:00", "2024-01-15"),
        ("2024-01-15T23:00:00+00:00", "2024-01-16"),
        ("2024-03-10T02:30:00+00:00", "2024-03-10"),
        ("2024-03-31T22:00:00+00:00", "2024-04-01"),
        ("2024-10-27T22:00:00.000001+00:00", "2024-10-27"),
        ("1969-12-31T22:59:59.500000+00:00", "1969-12-31"),
    ],
)
def test_iso_timestamp_and_trading_day_ignore_session_time_zone(
    spark, text, trading_day
):
    parsed_df = spark.sql(f"SELECT {parse_iso(repr(text))} AS time")
    assert collect_sorted_tuples(
        parsed_df, format_iso("time"), f"string({local_date('time')})"
    ) == [(text, trading_day)]
