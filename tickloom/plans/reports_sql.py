"""DuckDB SQL for the queries in ``reports``."""

from tickloom.plans.bars_sql import DEDUPLICATED_BARS
from tickloom.plans.common_sql import (
    ARCHIVED_CHANGES,
    USABLE_TICKS,
    bars_sql,
    enriched,
    entries_sql,
    window_start_sql,
    report_sql,
    sketch_estimate_sql,
    list_quantile_sql,
    warsaw_date,
)
from tickloom.plans.dictionary_sql import BARS_WITH_ENTRY_AT_END

_DATED_BARS = (
    f"SELECT *, {warsaw_date('win_end')} AS trading_day FROM ({BARS_WITH_ENTRY_AT_END})"
)

DAILY_REPORT = report_sql(BARS_WITH_ENTRY_AT_END)

RUNNING_DAILY_REPORT = f"""
SELECT * EXCLUDE (x), flash_minutes_cnt / minutes_cnt AS flash_share, {sketch_estimate_sql('x')} AS median_range
FROM (
    SELECT exchange_code, session_f, trading_day, win_end, contract_id,
           sum(sum_lots * lot_size_t) OVER so_far AS total_volume_t, count(*) OVER so_far AS minutes_cnt,
           count(*) FILTER (flash_cnt >= 1) OVER so_far AS flash_minutes_cnt,
           quantile_disc(max_price - min_price, 0.5) OVER so_far AS x
    FROM ({_DATED_BARS})
    WINDOW so_far AS (PARTITION BY exchange_code, session_f, trading_day ORDER BY win_end, contract_id))
"""

UPSERTED_REPORT = f"""
WITH fresh AS ({DAILY_REPORT})
SELECT f.*, IF(s.trading_day IS NULL, 'inserted', 'replaced') AS outcome
FROM fresh f LEFT JOIN stored_reports s USING (exchange_code, session_f, trading_day)
UNION ALL
SELECT * EXCLUDE (updated_at), 'kept' FROM stored_reports ANTI JOIN fresh USING (exchange_code, session_f, trading_day)
"""

_FITS_DATABASE_PREDICATE = """greatest(length(exchange_code), length(session_f)) <= 16
    AND isfinite(total_volume_t) AND isfinite(flash_share) AND isfinite(coalesce(median_range, 0))"""

REPORT_IN_DATABASE = f"""
WITH fresh AS (SELECT * FROM ({DAILY_REPORT}) WHERE {_FITS_DATABASE_PREDICATE})
SELECT *, 1::BIGINT AS moved_cnt, NULL::TIMESTAMPTZ AS kept_updated_at FROM fresh
UNION ALL
SELECT * EXCLUDE (updated_at), 0, updated_at
FROM stored_reports ANTI JOIN fresh USING (exchange_code, session_f, trading_day) WHERE {_FITS_DATABASE_PREDICATE}
"""

REPORT_FROM_PUBLISHED_BARS = report_sql(enriched(DEDUPLICATED_BARS))

_REBOOKED_BARS = f"""
SELECT b.* REPLACE (coalesce(p.exchange_code, b.exchange_code) AS exchange_code,
                    coalesce(p.lot_size_t, b.lot_size_t) AS lot_size_t), p.change_id AS rebooked_by
FROM ({BARS_WITH_ENTRY_AT_END}) b LEFT JOIN ({entries_sql(ARCHIVED_CHANGES)}) p
  ON p.contract_id = b.contract_id AND p.listed AND NOT b.dict_ok AND p.sent_at > b.win_end
QUALIFY row_number() OVER (PARTITION BY b.contract_id, b.session_f, b.win_end ORDER BY p.sent_at, p.change_id) = 1
"""

REBOOKED_REPORT = f"""
SELECT * EXCLUDE (digest_state) FROM ({report_sql(_REBOOKED_BARS, 'count(rebooked_by) AS rebooked_cnt')})
"""

_FIRST_LOAD_TICKS = f"{USABLE_TICKS} AND sent_at < TIMESTAMPTZ '2024-03-27 12:00:45+00'"

REPORT_AFTER_TWO_LOADS = f"""
SELECT r.* EXCLUDE (digest_state), coalesce(f.minutes_cnt, 0) AS first_load_minutes_cnt
FROM ({DAILY_REPORT}) r
LEFT JOIN ({report_sql(enriched(bars_sql(_FIRST_LOAD_TICKS)))}) f USING (exchange_code, session_f, trading_day)
"""

MEDIAN_ACCURACY = f"""
SELECT exchange_code, session_f, trading_day, minutes_cnt, median_range, exact_median,
       IF(exact_median = 0, 0, abs(median_range - exact_median) / exact_median) AS relative_error,
       relative_error <= 0.0105 AS within_bound
FROM ({report_sql(BARS_WITH_ENTRY_AT_END, list_quantile_sql('list(x)', '0.5') + ' AS exact_median')})
"""

_TICKS_WITH_BAR_END = f"SELECT *, {window_start_sql('ts')} + INTERVAL 1 MINUTE AS win_end FROM ({USABLE_TICKS})"

COMMODITY_TURNOVER = f"""
SELECT commodity, currency, {warsaw_date('win_end')} AS trading_day, count(DISTINCT contract_id) AS contract_cnt,
       sum(volume_lots)::BIGINT AS sum_lots, sum(volume_lots * lot_size_t) AS total_volume_t,
       sum(price * volume_lots * lot_size_t) AS turnover, turnover / nullif(total_volume_t, 0) AS avg_price
FROM ({enriched(_TICKS_WITH_BAR_END)}) GROUP BY 1, 2, 3
"""

TOP_CONTRACTS = f"""
SELECT exchange_code, trading_day,
       row_number() OVER (PARTITION BY exchange_code, trading_day ORDER BY tonnes DESC, contract_id)::INT AS rank_no,
       contract_id, tonnes AS total_volume_t,
       tonnes / sum(tonnes) OVER (PARTITION BY exchange_code, trading_day) AS volume_share
FROM (SELECT exchange_code, trading_day, contract_id, round(sum(sum_lots * lot_size_t), 3) AS tonnes
      FROM ({_DATED_BARS}) GROUP BY ALL)
WHERE tonnes > 0 QUALIFY rank_no <= 10
"""

EXACT_ACTIVE_CONTRACTS = f"""
WITH traded AS (SELECT exchange_code, trading_day, contract_id, count(*) AS n FROM ({_DATED_BARS}) GROUP BY ALL)
SELECT exchange_code, trading_day, sum(n)::BIGINT AS bar_cnt, count(*) AS day_contracts,
       (SELECT count(DISTINCT w.contract_id) FROM traded w WHERE w.exchange_code = d.exchange_code
        AND w.trading_day BETWEEN d.trading_day - 6 AND d.trading_day) AS week_contracts
FROM traded d GROUP BY exchange_code, trading_day
"""

INTRADAY_PROFILE = f"""
SELECT exchange_code, hour(timezone('Europe/Warsaw', win_start))::INT AS local_hour, count(*) AS bar_cnt,
       sum(sum_lots * lot_size_t) AS total_volume_t,
       total_volume_t / nullif(sum(total_volume_t) OVER (PARTITION BY exchange_code), 0) AS volume_share,
       avg((flash_cnt >= 1)::INT) AS flash_share,
       avg(10000 * avg_spread / ((min_price + max_price) / 2)) FILTER (min_price > 0) AS avg_spread_bps
FROM ({BARS_WITH_ENTRY_AT_END}) GROUP BY 1, 2
"""
