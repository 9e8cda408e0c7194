"""Decode JSON messages (``message_id``, ``sent_at``, ``payload``) into typed rows.

All functions support batch and streaming input, need no shuffle, and never fail on a malformed payload.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions import json_object as js
from tickloom.functions.clock import parse_iso, truncate_to_millis
from tickloom.functions.columns import (
    all_not_null,
    prevent_filter_pushdown,
    extend,
    project,
    replace_columns,
)
from tickloom.operators.alerts import (
    ALERT_FIELDS,
    BURST_FIELDS,
    BURST_TYPE,
    LIMIT_FIELDS,
    LIMIT_TYPES,
)
from tickloom.operators.bars import BAR_COLUMNS
from tickloom.operators.dictionary import ENTRY_WITH_DEFAULTS
from tickloom.operators.ticks import TICK_FIELDS

# Schema for each message type: maps each output column to its JSON key and accepted values.
_TICK_JSON_FIELDS = {
    "contract_id": js.string("contractId"),
    "ts": js.string("timestamp"),
    "price": js.lenient_number_field("price"),
    "spread": js.lenient_number_field("spread"),
    "volume_lots": js.lenient_integer_field("volumeLots"),
    "price_change_pct": js.lenient_number_field("priceChangePct"),
    "flash_crash": js.truthy_field("flashCrash"),
    "limit_up": js.truthy_field("limitUp"),
    "limit_down": js.truthy_field("limitDown"),
    "session_f": js.string("session"),
}
_CHANGE_JSON_FIELDS = {
    "contract_id": js.string("contractId"),
    "deleted": js.truthy_field("deleted"),
    "commodity": js.text_field("commodity"),
    "exchange_code": js.text_field("exchange"),
    "currency": js.text_field("currency"),
    "lot_size_t": js.lenient_number_field("lotSizeT"),
}
_BAR_JSON_FIELDS = {
    "contract_id": js.string("contractId"),
    "session_f": js.string("session_f"),
    **{key: js.number_field(key) for key in ("min_price", "max_price", "avg_spread")},
    **{
        key: js.integer_field(key)
        for key in ("win_start", "win_end", "sum_lots", "tick_cnt", "flash_cnt")
    },
}
_ALERT_JSON_FIELDS = {
    "alert_type": js.string("alertType"),
    "contract_id": js.string("contractId"),
    "event_time": js.string("eventTime"),
    "price": js.number_field("price"),
    "price_change_pct": js.number_field("priceChangePct"),
    "window_start": js.string("windowStart"),
    "window_end": js.string("windowEnd"),
    "flash_count": js.integer_field("flashCount"),
}

# The range of epoch milliseconds that a timestamp can represent.
_IN_TIMESTAMP_MILLIS_RANGE = f"BETWEEN {-(2**63 // 1000)} AND {2**63 // 1000}"


def validate_tick_messages(messages: DataFrame) -> DataFrame:
    """Return every tick message with its decoded fields and a rejection ``reason``, null if valid.

    The reason is the first match among ``not_object``, ``missing_key`` and ``bad_value``.
    """
    parsed = js.parse_fields(messages, "payload", _TICK_JSON_FIELDS, check_keys=True)
    with_timestamp = replace_columns(parsed, ts=truncate_to_millis(parse_iso("ts")))
    reason = f"""CASE WHEN NOT is_object THEN 'not_object'
                      WHEN NOT has_all_keys THEN 'missing_key'
                      WHEN NOT {all_not_null(*TICK_FIELDS)} THEN 'bad_value' END"""
    validated = project(with_timestamp, *messages.columns, *TICK_FIELDS, reason=reason)
    return prevent_filter_pushdown(validated, *TICK_FIELDS, "reason")


def select_valid_ticks(validated: DataFrame) -> DataFrame:
    """Return the valid messages from ``validate_tick_messages`` as typed rows."""
    return validated.filter("reason IS NULL").selectExpr(
        "message_id", "sent_at", *TICK_FIELDS
    )


def select_rejected_messages(validated: DataFrame) -> DataFrame:
    """Return the messages that failed validation, with their original payload and rejection reason."""
    return validated.filter("reason IS NOT NULL").selectExpr(
        "message_id", "sent_at", "payload", "reason"
    )


def drop_valid_payloads(validated: DataFrame) -> DataFrame:
    """Set the payload of valid messages to null to save space; rejected messages keep theirs."""
    return validated.selectExpr(
        "* EXCEPT (payload)", "IF(reason IS NULL, NULL, payload) AS payload"
    )


def ticks_from_messages(messages: DataFrame) -> DataFrame:
    """Decode valid tick messages into the tick archive schema, using ``message_id`` as ``tick_id``."""
    return select_valid_ticks(validate_tick_messages(messages)).withColumnRenamed(
        "message_id", "tick_id"
    )


def validate_dictionary_messages(messages: DataFrame) -> DataFrame:
    """Decode every dictionary message and add a rejection ``reason``: ``not_object``, ``no_contract`` or null."""
    reason = "CASE WHEN NOT is_object THEN 'not_object' WHEN contract_id IS NULL THEN 'no_contract' END"
    validated = extend(
        js.parse_fields(messages, "payload", _CHANGE_JSON_FIELDS), reason=reason
    ).drop("is_object")
    return prevent_filter_pushdown(validated, *_CHANGE_JSON_FIELDS, "reason")


def select_valid_changes(validated: DataFrame) -> DataFrame:
    """Convert valid dictionary messages to changes: upserts with defaults applied, deletes with null fields."""
    entry_exprs = {
        name: f"IF(deleted, NULL, {value})"
        for name, value in ENTRY_WITH_DEFAULTS.items()
    }
    valid = validated.filter("reason IS NULL")
    return project(
        valid,
        "message_id AS change_id",
        "sent_at",
        "contract_id",
        "deleted",
        **entry_exprs,
    )


def changes_from_messages(messages: DataFrame) -> DataFrame:
    """Decode the dictionary changelog. Deletes require the ``deleted`` flag; null payloads are skipped."""
    return select_valid_changes(validate_dictionary_messages(messages))


def bars_from_messages(messages: DataFrame) -> DataFrame:
    """Decode valid bar messages into typed bars with ``message_id`` and ``sent_at``, keeping duplicates."""
    bounds = {
        name: f"IF({name} {_IN_TIMESTAMP_MILLIS_RANGE}, timestamp_millis({name}), NULL)"
        for name in ("win_start", "win_end")
    }
    bars = replace_columns(
        js.parse_fields(messages, "payload", _BAR_JSON_FIELDS), **bounds
    )
    valid = prevent_filter_pushdown(bars, *BAR_COLUMNS).filter(
        all_not_null(*BAR_COLUMNS)
    )
    return valid.selectExpr("message_id", "sent_at", *BAR_COLUMNS)


def alerts_from_messages(messages: DataFrame) -> DataFrame:
    """Decode valid alert messages into typed alerts; fields that do not apply to the alert type are null."""
    timestamps = {
        name: parse_iso(name, offset_required=True)
        for name in ("event_time", "window_start", "window_end")
    }
    alerts = prevent_filter_pushdown(
        replace_columns(
            js.parse_fields(messages, "payload", _ALERT_JSON_FIELDS), **timestamps
        ),
        *_ALERT_JSON_FIELDS,
    )
    is_limit = f"alert_type IN {LIMIT_TYPES}"
    is_burst = f"alert_type = '{BURST_TYPE}'"
    valid = alerts.filter("contract_id IS NOT NULL").filter(
        f"({is_limit} AND {all_not_null(*LIMIT_FIELDS)}) OR ({is_burst} AND {all_not_null(*BURST_FIELDS)})"
    )
    type_specific_fields = {
        name: f"IF({is_limit if name in LIMIT_FIELDS else is_burst}, {name}, NULL)"
        for name in ALERT_FIELDS
    }
    return project(valid, "alert_type", "contract_id", **type_specific_fields)
