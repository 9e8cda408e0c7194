"""DuckDB SQL for the queries in ``market``."""

from __future__ import annotations

from tickloom.plans.common_sql import (
    alert_fields_sql,
    bars_sql,
    enriched,
    window_start_sql,
    report_sql,
    warsaw_date,
)
from tickloom.plans.ingest_sql import DECODED_CHANGES, DECODED_TICKS

_WITH_DECODED = f"WITH decoded AS MATERIALIZED (SELECT * RENAME (message_id AS tick_id) FROM ({DECODED_TICKS}))"
_TICKS = "SELECT * FROM decoded"
_BEFORE_STOP = "sent_at < TIMESTAMPTZ '2024-10-27 12:00:45+00'"
_WATERMARK_AT_END = "(SELECT max(ts) - INTERVAL 30 SECOND FROM decoded)"
_WATERMARK_AT_STOP = f"(SELECT coalesce(max(ts) - INTERVAL 30 SECOND, '-infinity') FROM decoded WHERE {_BEFORE_STOP})"
_LIVE_ALERTS = alert_fields_sql(_TICKS, "sent_at, tick_id")


def _closed_bars_sql(ticks_query: str, watermark: str) -> str:
    return f"SELECT * FROM ({bars_sql(ticks_query)}) WHERE win_end <= {watermark}"


def _daily_summary_sql(enriched_bars_query: str, alerts_query: str) -> str:
    return f"""
    {_WITH_DECODED}, booked AS ({enriched_bars_query})
    SELECT trading_day, coalesce(COLUMNS(* EXCLUDE (trading_day)), 0) FROM (
        SELECT * FROM (
            SELECT {warsaw_date('win_end')} AS trading_day, count(*) AS bar_cnt, sum(tick_cnt)::BIGINT AS tick_cnt
            FROM booked GROUP BY 1)
        FULL JOIN (
            SELECT trading_day, count(*) AS report_rows, sum(minutes_cnt)::BIGINT AS minutes_cnt,
                   sum(flash_minutes_cnt)::BIGINT AS flash_minutes_cnt, sum(total_volume_t) AS total_volume_t
            FROM ({report_sql('SELECT * FROM booked')}) GROUP BY 1) USING (trading_day)
        FULL JOIN (
            SELECT {warsaw_date('coalesce(event_time, window_end)::TIMESTAMPTZ')} AS trading_day,
                   count(event_time) AS limit_alert_cnt, count(window_end) AS burst_alert_cnt
            FROM ({alerts_query}) GROUP BY 1) USING (trading_day))
    """


_ENRICHED_BARS = enriched(_closed_bars_sql(_TICKS, _WATERMARK_AT_END), DECODED_CHANGES)

CLOSED_BARS = f"{_WITH_DECODED} {_closed_bars_sql(_TICKS, _WATERMARK_AT_END)}"

LIVE_REPORT = f"{_WITH_DECODED} {report_sql(_ENRICHED_BARS)}"

LIVE_ALERTS = f"{_WITH_DECODED} SELECT * EXCLUDE (tick_id) FROM ({_LIVE_ALERTS})"

LIVE_SUMMARY = _daily_summary_sql(_ENRICHED_BARS, _LIVE_ALERTS)

_FIRST_RUN = enriched(
    _closed_bars_sql(f"{_TICKS} WHERE {_BEFORE_STOP}", _WATERMARK_AT_STOP),
    f"SELECT * FROM ({DECODED_CHANGES}) WHERE {_BEFORE_STOP}",
)
_SECOND_RUN = enriched(
    _closed_bars_sql(
        f"{_TICKS} WHERE {window_start_sql('ts')} + INTERVAL 1 MINUTE > {_WATERMARK_AT_STOP}",
        _WATERMARK_AT_END,
    ),
    DECODED_CHANGES,
)

SUMMARY_AFTER_RESTART = _daily_summary_sql(
    f"({_FIRST_RUN}) UNION ALL ({_SECOND_RUN})", _LIVE_ALERTS
)

BACKFILL_SUMMARY = _daily_summary_sql(
    enriched(bars_sql(_TICKS), DECODED_CHANGES), alert_fields_sql(_TICKS, "ts, tick_id")
)

_BARS = f"SELECT *, {warsaw_date('win_end')} = DATE '2024-10-27' AS restated FROM ({bars_sql(_TICKS)})"
_RESTATED_BARS = f"""
({enriched(f"SELECT * FROM ({_BARS}) WHERE restated", DECODED_CHANGES)}) UNION ALL
({enriched(f"SELECT * FROM ({_BARS}) WHERE NOT restated", f"SELECT * FROM ({DECODED_CHANGES}) WHERE false")})
"""

SUMMARY_AFTER_RESTATEMENT = f"""
SELECT t.*, coalesce(unmatched_bar_cnt, 0) AS unmatched_bar_cnt
FROM ({_daily_summary_sql(_RESTATED_BARS, alert_fields_sql(_TICKS, "ts, tick_id"))}) t LEFT JOIN (
    {_WITH_DECODED} SELECT {warsaw_date('win_end')} AS trading_day, count(*) AS unmatched_bar_cnt
    FROM ({_RESTATED_BARS}) WHERE NOT dict_ok GROUP BY 1) USING (trading_day)
"""

MESSAGE_OUTCOMES = f"""
{_WITH_DECODED}, booked AS (({_FIRST_RUN}) UNION ALL ({_SECOND_RUN})), fates AS (
    SELECT 'tick_messages' AS log_name, sent_at AS moment, 'invalid' AS fate
    FROM tick_messages ANTI JOIN decoded ON message_id = tick_id
    UNION ALL
    SELECT 'tick_messages', win_end,
           CASE WHEN NOT {_BEFORE_STOP} AND win_end <= {_WATERMARK_AT_STOP} THEN 'late'
                WHEN dict_ok IS NULL THEN 'open' WHEN dict_ok THEN 'booked' ELSE 'unmatched' END
    FROM (SELECT *, {window_start_sql('ts')} + INTERVAL 1 MINUTE AS win_end FROM decoded)
    LEFT JOIN booked USING (contract_id, session_f, win_end)
    UNION ALL
    SELECT 'contract_messages', m.sent_at,
           CASE WHEN deleted THEN 'delete' WHEN NOT deleted THEN 'put' ELSE 'skipped' END
    FROM contract_messages m LEFT JOIN ({DECODED_CHANGES}) ON message_id = change_id)
SELECT log_name, {warsaw_date('moment')} AS trading_day, fate, count(*) AS message_cnt FROM fates GROUP BY ALL
"""
