"""Shared DuckDB SQL builders. Each function wraps its input SQL in a larger query or expression."""

from __future__ import annotations

GAMMA = "(1.01::DOUBLE / 0.99::DOUBLE)"

USABLE_TICKS = """
SELECT * FROM ticks
WHERE contract_id IS NOT NULL AND isfinite(price) AND isfinite(spread) AND isfinite(price_change_pct)
"""

ARCHIVED_CHANGES = "SELECT * FROM contract_changes"


def window_start_sql(time: str, minutes: str = "1") -> str:
    """Floor ``time`` to the start of its epoch-aligned tumbling window of ``minutes`` minutes."""
    return f"to_timestamp(epoch_us({time}) // 60000000 // {minutes} * 60 * {minutes})"


def warsaw_date(time: str) -> str:
    """Convert ``time`` to a calendar date in the trading time zone."""
    return f"timezone('Europe/Warsaw', {time})::DATE"


def json_objects(table: str, column: str = "payload") -> str:
    """Parse ``column`` into a new JSON column ``j``; null unless it is one object with no bare NaN or Infinity."""
    is_strict_json = (
        f"json_valid({column}) AND NOT regexp_matches({column}, ': *-?(NaN|Infinity)')"
    )
    return f"""
    SELECT *, CASE WHEN {is_strict_json} THEN IF(json_type({column}) = 'OBJECT', {column}::JSON, NULL) END AS j
    FROM {table}
    """


def json_string(key: str) -> str:
    """Extract the string field ``key`` from the JSON column ``j``."""
    return f"IF(json_type(j, '{key}') = 'VARCHAR', j ->> '{key}', NULL)"


def json_number(key: str) -> str:
    """Extract the numeric field ``key`` from the JSON column ``j``."""
    return f"IF(json_type(j, '{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), try_cast(j ->> '{key}' AS DOUBLE), NULL)"


def json_integer(key: str) -> str:
    """Extract the integer field ``key`` from the JSON column ``j``."""
    return f"IF(json_type(j, '{key}') IN ('BIGINT', 'UBIGINT'), try_cast(j ->> '{key}' AS BIGINT), NULL)"


def bars_sql(ticks: str, extra_metrics: str = "") -> str:
    """Aggregate ticks into one-minute bars per contract and session."""
    return f"""
    SELECT contract_id, session_f, win_start, win_start + INTERVAL 1 MINUTE AS win_end,
           min(price) AS min_price, max(price) AS max_price, sum(volume_lots)::BIGINT AS sum_lots,
           avg(spread) AS avg_spread, count(*) AS tick_cnt, count_if(flash_crash)::BIGINT AS flash_cnt,
           {extra_metrics}
    FROM (SELECT *, {window_start_sql('ts')} AS win_start FROM ({ticks}))
    GROUP BY contract_id, session_f, win_start
    """


def entries_sql(changes: str) -> str:
    """Normalize contract changes by filling in defaults and replacing ``deleted`` with its inverse, ``listed``."""
    return f"""
    SELECT DISTINCT contract_id, coalesce(commodity, 'UNKNOWN') AS commodity,
           coalesce(exchange_code, 'UNKNOWN') AS exchange_code, coalesce(currency, 'UNKNOWN') AS currency,
           IF(isfinite(lot_size_t), lot_size_t, 0) AS lot_size_t, change_id, sent_at, deleted IS NOT TRUE AS listed
    FROM ({changes}) WHERE contract_id IS NOT NULL
    """


def effective_entries_sql(changes: str) -> str:
    """Keep the latest change per contract and ``sent_at`` timestamp."""
    return f"""
    SELECT * FROM ({entries_sql(changes)})
    QUALIFY row_number() OVER (PARTITION BY contract_id, sent_at ORDER BY change_id DESC) = 1
    """


def enriched(
    query: str, changes: str = ARCHIVED_CHANGES, time: str = "b.win_end"
) -> str:
    """As-of join ``query``, aliased as ``b``, to the dictionary entry in effect at ``time``."""
    return f"""
    SELECT b.*, IF(e.listed, e.commodity, 'UNKNOWN') AS commodity,
           IF(e.listed, e.exchange_code, 'UNKNOWN') AS exchange_code,
           IF(e.listed, e.currency, 'UNKNOWN') AS currency,
           IF(e.listed, e.lot_size_t, 0) AS lot_size_t, e.listed IS TRUE AS dict_ok
    FROM ({query}) b ASOF LEFT JOIN ({effective_entries_sql(changes)}) e
      ON b.contract_id = e.contract_id AND {time} >= e.sent_at
    """


def sketch_bucket_sql(value: str) -> str:
    """Compute the sketch bucket index of ``value``, or null if it is not positive."""
    return f"CASE WHEN {value} > 0 THEN ceil(ln({value}) / ln({GAMMA}))::INT END"


def sketch_estimate_sql(value: str) -> str:
    """Compute the approximation that a sketch returns for ``value``."""
    return f"coalesce(2 * pow({GAMMA}, {sketch_bucket_sql(value)}) / ({GAMMA} + 1), 0)"


def list_quantile_sql(values: str, q: str) -> str:
    """Select quantile ``q`` of a list: the sorted value at zero-based index floor(q * (n - 1))."""
    return f"list_sort({values})[floor({q}::DOUBLE * (len({values}) - 1))::BIGINT + 1]"


def report_sql(bars: str, extra_metrics: str = "") -> str:
    """Aggregate enriched bars into daily report rows."""
    return f"""
    SELECT exchange_code, session_f, {warsaw_date('win_end')} AS trading_day,
           sum(sum_lots * lot_size_t) AS total_volume_t, count(*) AS minutes_cnt,
           count_if(flash_cnt >= 1)::BIGINT AS flash_minutes_cnt,
           count_if(flash_cnt >= 1) / count(*) AS flash_share,
           {sketch_estimate_sql(list_quantile_sql('list(x)', '0.5'))} AS median_range,
           json_object('alpha', 0.01, 'zero_count', count(*) - count(bucket),
                       'buckets', coalesce(to_json(histogram(bucket)), '{{}}'::JSON))::VARCHAR AS digest_state,
           {extra_metrics}
    FROM (SELECT *, max_price - min_price AS x, {sketch_bucket_sql('x')} AS bucket FROM ({bars}))
    GROUP BY 1, 2, 3
    """


def limit_alerts_sql(ticks: str) -> str:
    """Emit one alert for each tick flagged as limit-up or limit-down."""
    return f"""
    SELECT tick_id, IF(limit_up, 'LIMIT_UP', 'LIMIT_DOWN') AS alert_type, contract_id, ts AS event_time,
           price, price_change_pct
    FROM ({ticks}) WHERE limit_up OR limit_down
    """


def bursts_sql(
    ticks: str, order_by: str, threshold: int = 3, window_sec: int = 300
) -> str:
    """Detect bursts with a recursive CTE that processes each contract's flash ticks in the given order."""
    window_us = window_sec * 1_000_000
    expiry_us = (window_sec + 30) * 1_000_000
    return f"""
    WITH RECURSIVE flashes AS MATERIALIZED (
        SELECT contract_id, tick_id, epoch_us(ts) AS t,
               row_number() OVER (PARTITION BY contract_id ORDER BY {order_by}) AS n
        FROM ({ticks}) WHERE flash_crash
    ), walk AS (
        SELECT DISTINCT contract_id, 0::BIGINT AS n, NULL::BIGINT AS tick_id, []::BIGINT[] AS held,
               []::BIGINT[] AS waiting, true AS armed, false AS raised
        FROM flashes
        UNION ALL
        SELECT contract_id, n, tick_id, now_held, now_waiting,
               ready AND len(now_held) < {threshold}, ready AND len(now_held) >= {threshold}
        FROM (
            SELECT *, [h FOR h IN added IF h > list_max(added) - {window_us}] AS now_held
            FROM (
                SELECT *, list_append(kept, t) AS added,
                       armed OR (expired IS NOT NULL AND len(kept) < {threshold}) AS ready
                FROM (
                    SELECT *, [h FOR h IN held IF expired IS NULL OR h > expired] AS kept
                    FROM (
                        SELECT f.*, w.held, w.armed,
                               list_max([p FOR p IN w.waiting IF f.t > p + {expiry_us}]) AS expired,
                               list_append([p FOR p IN w.waiting IF f.t <= p + {expiry_us}], f.t) AS now_waiting
                        FROM walk w JOIN flashes f ON f.contract_id = w.contract_id AND f.n = w.n + 1))))
    )
    SELECT contract_id, make_timestamptz(list_min(held)) AS window_start,
           make_timestamptz(list_max(held)) AS window_end, len(held) AS flash_count, tick_id
    FROM walk WHERE raised
    """


def alert_fields_sql(ticks: str, order_by: str) -> str:
    """Union the message fields of limit and burst alerts, with timestamps formatted as ISO 8601 strings."""

    def format_timestamp(time: str) -> str:
        utc_expr = f"strftime(timezone('UTC', {time}), '%Y-%m-%dT%H:%M:%S.%f')"
        return f"replace({utc_expr}, '.000000', '') || '+00:00' AS {time}"

    return f"""
    SELECT * REPLACE ({format_timestamp('event_time')}) FROM ({limit_alerts_sql(ticks)})
    UNION ALL BY NAME
    SELECT * REPLACE ({format_timestamp('window_start')}, {format_timestamp('window_end')}), 'FLASH_CRASH_PATTERN' AS alert_type
    FROM ({bursts_sql(ticks, order_by)})
    """
