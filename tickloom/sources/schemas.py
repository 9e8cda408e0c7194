"""Explicit DDL schemas for the tables and logs. Schema inference is never used."""

MESSAGES = "message_id BIGINT, sent_at TIMESTAMP, payload STRING"

REJECTED_MESSAGES = f"{MESSAGES}, reason STRING"

TICK_MESSAGES = (
    "message_id BIGINT, sent_at TIMESTAMP, shard INT, msg_key STRING, payload STRING"
)

TICKS = (
    "tick_id BIGINT, sent_at TIMESTAMP, contract_id STRING, ts TIMESTAMP, price DOUBLE, spread DOUBLE, "
    "volume_lots BIGINT, price_change_pct DOUBLE, flash_crash BOOLEAN, limit_up BOOLEAN, "
    "limit_down BOOLEAN, session_f STRING"
)

CONTRACT_CHANGES = (
    "change_id BIGINT, sent_at TIMESTAMP, contract_id STRING, deleted BOOLEAN, commodity STRING, "
    "exchange_code STRING, currency STRING, lot_size_t DOUBLE"
)

BARS = (
    "contract_id STRING, session_f STRING, win_start TIMESTAMP, win_end TIMESTAMP, min_price DOUBLE, "
    "max_price DOUBLE, sum_lots BIGINT, avg_spread DOUBLE, tick_cnt BIGINT, flash_cnt BIGINT"
)

BAR_PARTS = (
    "contract_id STRING, session_f STRING, win_end TIMESTAMP, ts TIMESTAMP, min_price DOUBLE, max_price DOUBLE, "
    "high_lots BIGINT, low_lots BIGINT, spread_sum DOUBLE, tick_cnt BIGINT, flash_cnt BIGINT"
)

ENRICHED_BARS = f"{BARS}, commodity STRING, exchange_code STRING, currency STRING, lot_size_t DOUBLE, dict_ok BOOLEAN"

REPORT = (
    "exchange_code STRING, session_f STRING, trading_day DATE, total_volume_t DOUBLE, minutes_cnt BIGINT, "
    "flash_minutes_cnt BIGINT, flash_share DOUBLE, median_range DOUBLE, digest_state STRING"
)

STORED_REPORT = f"{REPORT}, updated_at TIMESTAMP"

TABLE_SCHEMAS = {
    "tick_messages": TICK_MESSAGES,
    "contract_messages": MESSAGES,
    "ticks": TICKS,
    "contract_changes": CONTRACT_CHANGES,
    "stored_reports": STORED_REPORT,
    "published_bars": MESSAGES,
    "published_alerts": MESSAGES,
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string. Nested types are not supported."""
    return [column.split()[0] for column in schema.split(",")]
