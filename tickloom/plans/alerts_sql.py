"""DuckDB reference SQL for the queries in ``alerts``."""

from tickloom.plans.common_sql import (
    USABLE_TICKS,
    alert_fields_sql,
    bursts_sql,
    limit_alerts_sql,
    window_start_sql,
)
from tickloom.plans.dictionary_sql import BARS_WITH_ENTRY_AT_END

_EVENT_ORDER = "ts, tick_id"

LIMIT_ALERTS = limit_alerts_sql(USABLE_TICKS)

FLASH_TICK_COUNTS = f"""
WITH flashes AS ({USABLE_TICKS} AND flash_crash)
SELECT t.tick_id, t.contract_id, t.ts, t.price, min(e.ts) AS window_start, count(*) AS window_cnt
FROM flashes t JOIN flashes e ON e.contract_id = t.contract_id AND e.ts > t.ts - INTERVAL 300 SECOND
 AND (e.ts, e.tick_id) <= (t.ts, t.tick_id)
GROUP BY ALL
"""

FLASH_BURSTS = bursts_sql(USABLE_TICKS, _EVENT_ORDER)

ALERT_FEED = f"""
SELECT tick_id, alert_type, contract_id, coalesce(event_time, window_end) AS alert_time,
       IF(event_time IS NULL,
          json_object('alertType', alert_type, 'contractId', contract_id, 'windowStart', window_start,
                      'windowEnd', window_end, 'flashCount', flash_count),
          json_object('alertType', alert_type, 'contractId', contract_id, 'eventTime', event_time,
                      'price', price, 'priceChangePct', price_change_pct))::VARCHAR AS message
FROM ({alert_fields_sql(USABLE_TICKS, _EVENT_ORDER)})
"""

BURST_RULE_SWEEP = " UNION ALL ".join(f"""
    SELECT {threshold} AS min_flashes, {minutes} AS window_min, coalesce(sum(n), 0)::BIGINT AS alert_cnt,
           count(*) AS contract_cnt, coalesce(max(n), 0) AS max_per_contract
    FROM (SELECT count(*) AS n FROM ({bursts_sql(USABLE_TICKS, _EVENT_ORDER, threshold, minutes * 60)})
          GROUP BY contract_id)
    """ for threshold in (2, 3, 5) for minutes in (1, 5, 15))

LIMIT_PERIODS = f"""
WITH states AS (
    SELECT *, CASE WHEN limit_up THEN 'LIMIT_UP' WHEN limit_down THEN 'LIMIT_DOWN' END AS alert_type,
           lead(ts) OVER in_order AS next_ts,
           row_number() OVER in_order
           - row_number() OVER (PARTITION BY contract_id, alert_type ORDER BY ts, tick_id) AS run
    FROM ({USABLE_TICKS}) WINDOW in_order AS (PARTITION BY contract_id ORDER BY ts, tick_id)
)
SELECT first(tick_id ORDER BY ts, tick_id) AS first_tick_id, contract_id, alert_type, min(ts) AS start_ts,
       max(ts) AS end_ts, last(next_ts ORDER BY ts, tick_id) AS released_ts, count(*) AS tick_cnt,
       sum(volume_lots)::BIGINT AS sum_lots
FROM states WHERE alert_type IS NOT NULL GROUP BY contract_id, alert_type, run
"""

ALERTS_WITH_CONTEXT = f"""
SELECT a.tick_id, a.alert_type, a.contract_id, t.ts AS alert_ts, t.session_f, commodity, exchange_code, dict_ok,
       min_price, max_price, avg_spread, tick_cnt, sum_lots * lot_size_t AS bar_volume_t
FROM ({ALERT_FEED}) a JOIN ticks t USING (tick_id)
JOIN ({BARS_WITH_ENTRY_AT_END}) b
  ON b.contract_id = t.contract_id AND b.session_f = t.session_f AND b.win_start = {window_start_sql('t.ts')}
"""

BURST_PRICE_IMPACT = f"""
WITH usable AS ({USABLE_TICKS}), falls AS (
    SELECT contract_id, window_start, window_end,
           arg_max(price, (ts, t.tick_id)) FILTER (ts < window_start) AS price_before,
           min(price) FILTER (ts BETWEEN window_start AND window_end) AS low_price,
           sum(volume_lots) FILTER (ts BETWEEN window_start AND window_end)::BIGINT AS sum_lots
    FROM ({FLASH_BURSTS}) JOIN usable t USING (contract_id) GROUP BY ALL
)
SELECT f.*, min(ts) FILTER (ts > window_end AND ts <= window_end + INTERVAL 30 MINUTE AND price >= price_before)
           AS recovered_ts
FROM falls f JOIN usable USING (contract_id) GROUP BY ALL
"""

EXCHANGE_WIDE_FLASHES = f"""
SELECT exchange_code, win_start, count(DISTINCT contract_id) AS active_contracts,
       count(DISTINCT contract_id) FILTER (b.flash_cnt >= 1) AS flash_contracts,
       count(DISTINCT commodity) FILTER (b.flash_cnt >= 1) AS flash_commodities,
       sum(b.flash_cnt)::BIGINT AS flash_cnt, flash_contracts / active_contracts AS breadth
FROM ({BARS_WITH_ENTRY_AT_END}) b WHERE exchange_code != 'UNKNOWN' GROUP BY 1, 2 HAVING flash_contracts >= 3
"""

BURST_INCIDENTS = f"""
WITH RECURSIVE bursts AS MATERIALIZED (
    SELECT * FROM ({ALERTS_WITH_CONTEXT}) WHERE alert_type = 'FLASH_CRASH_PATTERN'
), links AS MATERIALIZED (
    SELECT a.tick_id AS origin, b.tick_id AS destination
    FROM bursts a JOIN bursts b ON abs(epoch_us(a.alert_ts) - epoch_us(b.alert_ts)) <= 60000000
     AND (nullif(a.exchange_code, 'UNKNOWN') = b.exchange_code OR nullif(a.commodity, 'UNKNOWN') = b.commodity)
), reach AS (
    SELECT tick_id, tick_id AS reached FROM bursts
    UNION
    SELECT tick_id, destination FROM reach JOIN links ON origin = reached
)
SELECT contract_id, alert_ts AS window_end, incident_id, min(alert_ts) OVER incident AS incident_start,
       max(alert_ts) OVER incident AS incident_end, count(*) OVER incident AS burst_cnt,
       count(DISTINCT contract_id) OVER incident AS contract_cnt
FROM bursts JOIN (SELECT tick_id, min(reached) AS incident_id FROM reach GROUP BY 1) USING (tick_id)
WINDOW incident AS (PARTITION BY incident_id)
"""
