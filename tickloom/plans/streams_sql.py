"""DuckDB SQL for the queries in ``streams``."""

from tickloom.plans.alerts_sql import LIMIT_ALERTS
from tickloom.plans.bars_sql import BAR_MESSAGES
from tickloom.plans.common_sql import (
    USABLE_TICKS,
    bars_sql,
    bursts_sql,
    enriched,
    json_integer,
    json_number,
    json_objects,
    json_string,
    window_start_sql,
)
from tickloom.plans.dictionary_sql import latest_changes_sql
from tickloom.plans.ingest_sql import DECODED_CHANGES, DECODED_TICKS

ARCHIVE_SUMMARY = f"""
SELECT timezone('UTC', ts)::DATE AS event_date, contract_id, count(*) AS tick_cnt,
       sum(volume_lots)::BIGINT AS sum_lots, min(ts) AS first_ts, max(ts) AS last_ts
FROM ({DECODED_TICKS}) GROUP BY 1, 2
"""

CONTRACT_TABLE = f"""
SELECT * EXCLUDE (listed) RENAME (change_id AS message_id) FROM ({latest_changes_sql(DECODED_CHANGES)}) WHERE listed
"""

_ON_TIME_TICKS = f"""
WITH delivered AS (SELECT *, timezone('UTC', sent_at)::DATE AS delivery FROM ({USABLE_TICKS}))
SELECT * FROM delivered t
WHERE ({window_start_sql('t.ts')} + INTERVAL 90 SECOND
       <= (SELECT max(e.ts) FROM delivered e WHERE e.delivery < t.delivery)) IS NOT TRUE
"""

BARS_FROM_DAILY_BATCHES = f"""
SELECT * FROM ({bars_sql(_ON_TIME_TICKS)})
WHERE win_end + INTERVAL 30 SECOND <= (SELECT max(ts) FROM ({USABLE_TICKS}))
"""

ENRICHED_BAR_MESSAGES = f"""
SELECT message_id, contract_id, session_f, win_end, sum_lots, commodity, exchange_code, currency, lot_size_t, dict_ok
FROM ({enriched(BAR_MESSAGES, time='b.sent_at')})
"""

BURSTS_IN_ARRIVAL_ORDER = bursts_sql(USABLE_TICKS, "sent_at, tick_id")

DISTINCT_ALERTS = f"""
WITH objects AS ({json_objects('published_alerts')})
SELECT * FROM (
    SELECT {json_string('alertType')} AS alert_type, {json_string('contractId')} AS contract_id,
           try_cast({json_string('eventTime')} AS TIMESTAMPTZ) AS event_time, {json_number('price')} AS price,
           {json_number('priceChangePct')} AS price_change_pct
    FROM objects)
WHERE alert_type IN ('LIMIT_UP', 'LIMIT_DOWN') AND COLUMNS(*) IS NOT NULL
UNION BY NAME
SELECT * FROM (
    SELECT {json_string('alertType')} AS alert_type, {json_string('contractId')} AS contract_id,
           try_cast({json_string('windowStart')} AS TIMESTAMPTZ) AS window_start,
           try_cast({json_string('windowEnd')} AS TIMESTAMPTZ) AS window_end,
           {json_integer('flashCount')} AS flash_count
    FROM objects)
WHERE alert_type = 'FLASH_CRASH_PATTERN' AND COLUMNS(*) IS NOT NULL
"""

LATEST_QUOTES = f"""
SELECT contract_id, tick_id, ts, price, spread, session_f,
       CASE WHEN limit_up THEN 'LIMIT_UP' WHEN limit_down THEN 'LIMIT_DOWN' ELSE 'NONE' END AS limit_state,
       count(*) OVER (PARTITION BY contract_id) AS tick_cnt,
       (sum(volume_lots) OVER (PARTITION BY contract_id))::BIGINT AS sum_lots
FROM ({USABLE_TICKS}) QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY ts DESC, tick_id DESC) = 1
"""

FINISHED_FLASH_EPISODES = f"""
WITH marked AS (
    SELECT *, (ts > lag(ts) OVER (PARTITION BY contract_id ORDER BY ts) + INTERVAL 300 SECOND) IS TRUE AS opens
    FROM ({USABLE_TICKS}) WHERE flash_crash
)
SELECT contract_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS flash_cnt, min(price) AS min_price,
       sum(volume_lots)::BIGINT AS sum_lots
FROM (SELECT *, count_if(opens) OVER (PARTITION BY contract_id ORDER BY ts) AS episode FROM marked)
GROUP BY contract_id, episode
HAVING last_ts + INTERVAL 330 SECOND <= (SELECT max(ts) FROM ({USABLE_TICKS}))
"""

LIMITS_AFTER_FLASH = f"""
SELECT a.tick_id, a.alert_type, a.contract_id, a.event_time, count(*) AS flash_cnt, max(f.ts) AS last_flash_ts
FROM ({LIMIT_ALERTS}) a JOIN ({USABLE_TICKS} AND flash_crash) f
  ON f.contract_id = a.contract_id AND f.ts < a.event_time AND f.ts > a.event_time - INTERVAL 300 SECOND
GROUP BY ALL
"""
