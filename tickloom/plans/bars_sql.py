"""DuckDB reference SQL for the queries in ``bars``."""

from tickloom.plans.common_sql import (
    USABLE_TICKS,
    bars_sql,
    enriched,
    json_integer,
    json_number,
    json_objects,
    json_string,
    window_start_sql,
    warsaw_date,
)

MINUTE_BARS = bars_sql(USABLE_TICKS)

_CANDLES = bars_sql(
    USABLE_TICKS,
    """first(price ORDER BY ts, tick_id) AS open_price, last(price ORDER BY ts, tick_id) AS close_price,
       sum(price * volume_lots) FILTER (volume_lots > 0) / sum(volume_lots) FILTER (volume_lots > 0) AS vwap""",
)

CANDLE_BARS = f"""
SELECT contract_id, session_f, win_start, open_price, max_price, min_price, close_price, sum_lots, vwap
FROM ({_CANDLES})
"""

BAR_MESSAGES = f"""
SELECT * FROM (
    SELECT message_id, sent_at, {json_string('contractId')} AS contract_id, {json_string('session_f')} AS session_f,
           make_timestamptz({json_integer('win_start')} * 1000) AS win_start,
           make_timestamptz({json_integer('win_end')} * 1000) AS win_end,
           {json_number('min_price')} AS min_price, {json_number('max_price')} AS max_price,
           {json_integer('sum_lots')} AS sum_lots, {json_number('avg_spread')} AS avg_spread,
           {json_integer('tick_cnt')} AS tick_cnt, {json_integer('flash_cnt')} AS flash_cnt
    FROM ({json_objects('published_bars')}))
WHERE COLUMNS(*) IS NOT NULL
"""

DEDUPLICATED_BARS = f"""
SELECT * EXCLUDE (message_id, sent_at), count(*) OVER (PARTITION BY contract_id, session_f, win_start) AS copy_cnt
FROM ({BAR_MESSAGES})
QUALIFY row_number() OVER (PARTITION BY contract_id, session_f, win_start ORDER BY sent_at DESC, message_id DESC) = 1
"""

COARSER_BARS = f"""
SELECT width_min, contract_id, session_f, wide AS win_start, wide + to_minutes(width_min) AS win_end,
       min(min_price) AS min_price, max(max_price) AS max_price, sum(sum_lots)::BIGINT AS sum_lots,
       sum(avg_spread * tick_cnt) / nullif(sum(tick_cnt), 0) AS avg_spread,
       sum(tick_cnt)::BIGINT AS tick_cnt, sum(flash_cnt)::BIGINT AS flash_cnt, count(*) AS bar_cnt
FROM (SELECT *, {window_start_sql('win_start', 'width_min')} AS wide
      FROM (SELECT *, unnest([5, 15, 60]) AS width_min FROM ({DEDUPLICATED_BARS})))
GROUP BY width_min, contract_id, session_f, wide
"""

_DATED_TICKS = f"""
SELECT *, {window_start_sql('ts')} AS win_start, {warsaw_date('win_start + INTERVAL 1 MINUTE')} AS trading_day
FROM ({USABLE_TICKS})
"""

FILLED_MINUTE_PRICES = f"""
WITH traded AS (
    SELECT contract_id, trading_day, win_start, last(price ORDER BY ts, tick_id) AS close_price, count(*) AS n
    FROM ({_DATED_TICKS}) GROUP BY ALL
), grid AS (
    SELECT contract_id, trading_day,
           unnest(generate_series(min(win_start), max(win_start), INTERVAL 1 MINUTE)) AS minute_start
    FROM traded GROUP BY contract_id, trading_day
)
SELECT g.contract_id, g.trading_day, g.minute_start AS win_start, t.close_price,
       (epoch_us(g.minute_start) - epoch_us(t.win_start)) // 60000000 AS stale_minutes,
       IF(g.minute_start = t.win_start, t.n, 0) AS tick_cnt
FROM grid g ASOF JOIN traded t ON g.contract_id = t.contract_id AND g.minute_start >= t.win_start
"""

REALIZED_VOLATILITY = f"""
WITH falls AS (
    SELECT *, 1 - price / max(price) OVER (PARTITION BY contract_id, trading_day ORDER BY ts, tick_id) AS fall
    FROM ({_DATED_TICKS}) WHERE price > 0
), closes AS (
    SELECT contract_id, trading_day, win_start, last(price ORDER BY ts, tick_id) AS close_price, max(fall) AS fall
    FROM falls GROUP BY ALL
), moves AS (
    SELECT *, ln(close_price / lag(close_price) OVER (PARTITION BY contract_id, trading_day ORDER BY win_start)) AS r
    FROM closes
)
SELECT contract_id, trading_day, count(r) AS return_cnt, sqrt(sum(r * r)) AS realized_vol, max(fall) AS max_drawdown
FROM moves GROUP BY ALL
"""

COMMODITY_CORRELATION = f"""
WITH candles AS ({enriched(_CANDLES)}), series AS (
    SELECT c.commodity, c.win_start, avg(ln(c.close_price / p.close_price)) AS r
    FROM candles c JOIN candles p
      ON p.contract_id = c.contract_id AND p.session_f = c.session_f AND p.win_end = c.win_start
    WHERE c.close_price > 0 AND p.close_price > 0 AND c.commodity != 'UNKNOWN' GROUP BY ALL
)
SELECT a.commodity AS commodity_a, b.commodity AS commodity_b, count(*) AS minute_cnt,
       IF(count(DISTINCT a.r) > 1 AND count(DISTINCT b.r) > 1, corr(a.r, b.r), NULL) AS correlation
FROM series a JOIN series b ON a.win_start = b.win_start AND a.commodity < b.commodity
GROUP BY ALL HAVING count(*) >= 10
"""

SMOOTHED_RANGE = f"""
SELECT contract_id, session_f, win_start, max_price - min_price AS price_range,
       list_reduce(list(price_range) OVER (PARTITION BY contract_id, session_f ORDER BY win_start),
                   lambda mean, x: 0.1 * x + 0.9 * mean) AS smoothed_range
FROM ({MINUTE_BARS})
"""
