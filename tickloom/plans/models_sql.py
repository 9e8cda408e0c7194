"""DuckDB SQL for the parts of the queries in ``models`` that do not depend on a fitted model."""

from __future__ import annotations

from tickloom.plans.bars_sql import MINUTE_BARS
from tickloom.plans.common_sql import USABLE_TICKS, bars_sql, window_start_sql

_SCORING_FILTER = "b.win_start >= TIMESTAMPTZ '2024-04-02 00:00:00+00'"

LIQUIDITY_PROFILES = f"""
SELECT contract_id, ln(count(*) / count(DISTINCT (session_f, {window_start_sql('ts')}))) AS tick_rate,
       ln(1 + median(abs(volume_lots))) AS trade_size,
       ln(1 + 10000 * sum(abs(spread)) / sum(abs(price))) AS relative_spread
FROM ({USABLE_TICKS}) GROUP BY contract_id HAVING bool_or(price != 0)
"""

FLASH_OUTCOMES = f"""
SELECT contract_id, session_f, win_start, EXISTS (
    SELECT 1 FROM ({USABLE_TICKS}) t
    WHERE t.flash_crash AND t.contract_id = b.contract_id
      AND t.ts >= b.win_end AND t.ts < b.win_end + INTERVAL 5 MINUTE) AS flash_follows
FROM ({MINUTE_BARS}) b WHERE {_SCORING_FILTER}
"""

NEXT_RANGES = f"""
SELECT b.contract_id, b.session_f, b.win_start, b.max_price - b.min_price AS price_range,
       n.max_price - n.min_price AS next_range
FROM ({MINUTE_BARS}) b JOIN ({MINUTE_BARS}) n
  ON n.contract_id = b.contract_id AND n.session_f = b.session_f AND n.win_start = b.win_end
WHERE {_SCORING_FILTER}
"""


def _z_score_sql(column: str) -> str:
    z_score = f"({column} - avg({column}) OVER peers) / greatest(stddev_pop({column}) OVER peers, 0.25)"
    return f"IF(count(*) OVER peers >= 10, {z_score}, 0)"


UNUSUAL_BAR_SCORES = f"""
WITH measured AS (
    SELECT *, nullif(greatest(abs(min_price), abs(max_price)), 0) AS price_level,
           coalesce(ln(1 + 10000 * (max_price - min_price) / price_level), 0) AS log_range,
           ln(1 + abs(sum_lots)) AS log_lots,
           coalesce(ln(1 + 10000 * abs(avg_spread) / price_level), 0) AS log_spread
    FROM ({bars_sql(USABLE_TICKS, 'bool_or(flash_crash OR limit_up OR limit_down) AS feed_flagged')})
), compared AS (
    SELECT contract_id, session_f, win_start, feed_flagged, count(*) OVER peers AS peer_cnt,
           {_z_score_sql('log_range')} AS range_z, {_z_score_sql('log_lots')} AS lots_z, {_z_score_sql('log_spread')} AS spread_z
    FROM measured
    WINDOW peers AS (PARTITION BY contract_id, session_f
                     ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
)
SELECT *, sqrt(greatest(range_z, 0) ** 2 + greatest(lots_z, 0) ** 2 + greatest(spread_z, 0) ** 2) AS score,
       score >= 4 AND NOT feed_flagged AS unflagged_event
FROM compared
"""
