"""DuckDB SQL for the queries in ``ingest``."""

from __future__ import annotations

from tickloom.plans.common_sql import (
    USABLE_TICKS,
    bars_sql,
    enriched,
    json_number,
    json_objects,
    json_string,
    window_start_sql,
    report_sql,
    warsaw_date,
)


def _number_or_text(key: str) -> str:
    return f"IF(isfinite(try_cast(j ->> '{key}' AS DOUBLE)), try_cast(j ->> '{key}' AS DOUBLE), NULL)"


def _flag(key: str) -> str:
    falsy_predicate = f"""coalesce((j -> '{key}')::VARCHAR, 'null') IN ('false', 'null', '""', '[]', '{{}}')"""
    return f"NOT ({falsy_predicate} OR {json_number(key)} IS NOT DISTINCT FROM 0)"


_INSPECTED_TICKS = rf"""
SELECT *, CASE
    WHEN j IS NULL THEN 'not_object'
    WHEN NOT list_has_all(json_keys(j), ['contractId', 'timestamp', 'price', 'spread', 'volumeLots',
                                         'priceChangePct', 'flashCrash', 'limitUp', 'limitDown', 'session'])
        THEN 'missing_key'
    WHEN contract_id IS NULL OR session_f IS NULL OR ts IS NULL OR price IS NULL OR spread IS NULL
        OR volume_lots IS NULL OR price_change_pct IS NULL THEN 'bad_value' END AS reason
FROM (
    SELECT *, {json_string('contractId')} AS contract_id, {json_string('timestamp')} AS stamp,
           CASE WHEN regexp_full_match(stamp, '\d{{4}}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                THEN date_trunc('millisecond', try_cast(
                    IF(regexp_matches(stamp[20:], '[Z+-]'), stamp, stamp || 'Z') AS TIMESTAMPTZ)) END AS ts,
           {_number_or_text('price')} AS price, {_number_or_text('spread')} AS spread,
           IF(regexp_full_match(j ->> 'volumeLots', '[+-]?\d+'), try_cast(j ->> 'volumeLots' AS BIGINT),
              try_cast(trunc({json_number('volumeLots')}) AS BIGINT)) AS volume_lots,
           {_number_or_text('priceChangePct')} AS price_change_pct, {_flag('flashCrash')} AS flash_crash,
           {_flag('limitUp')} AS limit_up, {_flag('limitDown')} AS limit_down,
           {json_string('session')} AS session_f
    FROM ({json_objects('tick_messages')}))
"""

DECODED_TICKS = f"""
SELECT message_id, sent_at, contract_id, ts, price, spread, volume_lots, price_change_pct,
       flash_crash, limit_up, limit_down, session_f
FROM ({_INSPECTED_TICKS}) WHERE reason IS NULL
"""

REJECTED_TICKS = f"SELECT message_id, sent_at, payload, reason FROM ({_INSPECTED_TICKS}) WHERE reason IS NOT NULL"

DECODED_CHANGES = f"""
SELECT message_id AS change_id, sent_at, {json_string('contractId')} AS contract_id, {_flag('deleted')} AS deleted,
       IF(deleted, NULL, coalesce(j ->> 'commodity', 'UNKNOWN')) AS commodity,
       IF(deleted, NULL, coalesce(j ->> 'exchange', 'UNKNOWN')) AS exchange_code,
       IF(deleted, NULL, coalesce(j ->> 'currency', 'UNKNOWN')) AS currency,
       IF(deleted, NULL, coalesce({_number_or_text('lotSizeT')}, 0)) AS lot_size_t
FROM ({json_objects('contract_messages')}) WHERE contract_id IS NOT NULL
"""

REJECTED_DICTIONARY_MESSAGES = f"""
SELECT message_id, sent_at, payload, IF(j IS NULL, 'not_object', 'no_contract') AS reason
FROM ({json_objects('contract_messages')}) WHERE {json_string('contractId')} IS NULL
"""

FEED_HEALTH = f"""
SELECT shard, {window_start_sql('sent_at', '60')} AS hour_start, count(*) AS message_cnt, count(reason) AS invalid_cnt,
       count(*) FILTER (reason IS NULL AND msg_key IS DISTINCT FROM contract_id) AS key_mismatch_cnt,
       count(*) FILTER (reason IS NULL AND lag_ms > 30000) AS slow_cnt,
       max(lag_ms) FILTER (reason IS NULL) AS max_lag_ms
FROM (SELECT *, floor((epoch_us(sent_at) - epoch_us(ts)) / 1000)::BIGINT AS lag_ms FROM ({_INSPECTED_TICKS}))
GROUP BY 1, 2
"""

DUPLICATE_TICKS = f"""
SELECT first(tick_id ORDER BY sent_at, tick_id) AS first_tick_id, contract_id, ts,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at, count(*) AS copy_cnt,
       volume_lots * (count(*) - 1) AS surplus_lots
FROM ({USABLE_TICKS})
GROUP BY contract_id, ts, price, spread, volume_lots, price_change_pct, flash_crash, limit_up, limit_down, session_f
HAVING count(*) > 1
"""

QUOTE_GAPS = f"""
SELECT contract_id, {warsaw_date('gap_end')} AS local_date, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) // 1000 AS gap_ms
FROM (SELECT contract_id, lag(ts) OVER (PARTITION BY contract_id ORDER BY ts) AS gap_start, ts AS gap_end
      FROM ({USABLE_TICKS}))
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 60000000 AND {warsaw_date('gap_start')} = local_date
"""

_TICKS_WITH_LATENESS = f"""
SELECT *, {window_start_sql('ts')} + INTERVAL 1 MINUTE AS bar_end,
       max(ts) OVER (ORDER BY sent_at, tick_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_ts,
       (high_ts >= bar_end + INTERVAL 30 SECOND) IS TRUE AS late
FROM ({USABLE_TICKS})
"""

LATE_TICKS = f"""
SELECT tick_id, contract_id, ts, bar_end AS win_end, high_ts, (epoch_us(high_ts) - epoch_us(ts)) // 1000 AS behind_ms
FROM ({_TICKS_WITH_LATENESS}) WHERE late
"""

DELAY_SWEEP = f"""
SELECT delay_sec, sum(late_cnt)::BIGINT AS late_tick_cnt, sum(lots)::BIGINT AS late_lots,
       sum(late_cnt) / sum(tick_cnt) AS late_share, count(*) FILTER (late_cnt > 0) AS harmed_bar_cnt,
       count(*) FILTER (late_cnt = tick_cnt) AS lost_bar_cnt
FROM (
    SELECT delay_sec, count(*) AS tick_cnt, count(*) FILTER (high_ts >= bar_end + to_seconds(delay_sec)) AS late_cnt,
           sum(IF(high_ts >= bar_end + to_seconds(delay_sec), volume_lots, 0)) AS lots
    FROM (SELECT *, unnest([0, 5, 15, 30, 60, 300, 3600]) AS delay_sec FROM ({_TICKS_WITH_LATENESS}))
    GROUP BY delay_sec, contract_id, session_f, bar_end)
GROUP BY delay_sec
"""

_FULL_REPORT = report_sql(
    enriched(bars_sql(_TICKS_WITH_LATENESS, "count_if(late) AS late_cnt")),
    "sum(late_cnt)::BIGINT AS late_tick_cnt",
)
_LIVE_REPORT = report_sql(
    enriched(bars_sql(f"SELECT * FROM ({_TICKS_WITH_LATENESS}) WHERE NOT late"))
)

LATE_TICK_REPORT_GAP = f"""
SELECT exchange_code, session_f, trading_day, f.late_tick_cnt,
       f.total_volume_t, f.minutes_cnt, f.flash_minutes_cnt, f.median_range,
       coalesce(l.total_volume_t, 0) AS live_total_volume_t, coalesce(l.minutes_cnt, 0) AS live_minutes_cnt,
       coalesce(l.flash_minutes_cnt, 0) AS live_flash_minutes_cnt, l.median_range AS live_median_range
FROM ({_FULL_REPORT}) f LEFT JOIN ({_LIVE_REPORT}) l USING (exchange_code, session_f, trading_day)
WHERE f.late_tick_cnt > 0
"""
