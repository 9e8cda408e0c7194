"""DuckDB SQL for the queries in ``sketches``."""

from __future__ import annotations

from tickloom.plans.bars_sql import MINUTE_BARS
from tickloom.plans.common_sql import (
    USABLE_TICKS,
    sketch_bucket_sql,
    json_integer,
    json_number,
    json_objects,
    sketch_estimate_sql,
    list_quantile_sql,
    warsaw_date,
)


def _quantile_estimate_sql(q: str) -> str:
    """Build SQL to estimate quantile ``q`` from a sketch.

    Requires the columns ``alpha``, ``zero_count`` and ``members`` (a list with one bucket index per positive value).
    """
    gamma = "((1 + alpha) / (1 - alpha))"
    position = (
        f"floor({q}::DOUBLE * (zero_count + len(members) - 1))::BIGINT - zero_count"
    )
    return f"IF({position} < 0, 0, 2 * pow({gamma}, list_sort(members)[{position} + 1]) / ({gamma} + 1))"


def _bucket_arrays_sql(bucket_indices: str) -> str:
    histogram = f"list_aggregate({bucket_indices}, 'histogram')"
    return f"""coalesce(map_keys({histogram}), []) AS bucket_ids,
               coalesce(map_values({histogram}), [])::BIGINT[] AS bucket_counts"""


_BAR_RANGES = f"""
SELECT *, {warsaw_date('win_end')} AS trading_day, max_price - min_price AS x, {sketch_bucket_sql('x')} AS bucket
FROM ({MINUTE_BARS})
"""

_SKETCH_COLUMNS = f"count(*) AS value_cnt, count(*) - count(bucket) AS zero_count, {_bucket_arrays_sql('list(bucket)')}"

DAILY_RANGE_SKETCHES = f"SELECT contract_id, trading_day, {_SKETCH_COLUMNS} FROM ({_BAR_RANGES}) GROUP BY 1, 2"

CONTRACT_RANGE_SKETCHES = f"""
SELECT contract_id, count(DISTINCT trading_day) AS day_cnt, {_SKETCH_COLUMNS},
       {sketch_estimate_sql(list_quantile_sql('list(x)', '0.25'))} AS p25, {sketch_estimate_sql(list_quantile_sql('list(x)', '0.5'))} AS p50,
       {sketch_estimate_sql(list_quantile_sql('list(x)', '0.9'))} AS p90
FROM ({_BAR_RANGES}) GROUP BY 1
"""

WIDE_RANGE_BARS = f"""
WITH ranges AS ({_BAR_RANGES}), history AS (
    SELECT d.contract_id, d.trading_day, count(*) AS history_cnt,
           {sketch_estimate_sql(list_quantile_sql('list(x)', '0.99'))} AS history_p99
    FROM (SELECT DISTINCT contract_id, trading_day FROM ranges) d
    JOIN ranges r ON r.contract_id = d.contract_id AND r.trading_day < d.trading_day
    GROUP BY 1, 2
)
SELECT contract_id, session_f, win_start, x AS price_range, history_cnt, history_p99
FROM ranges JOIN history USING (contract_id, trading_day)
WHERE history_cnt >= 20 AND {sketch_estimate_sql('x')} > history_p99
"""

SPREAD_QUANTILES = f"""
SELECT contract_id, session_f, count(*) AS tick_cnt, {sketch_estimate_sql(list_quantile_sql('list(spread)', '0.5'))} AS p50,
       {sketch_estimate_sql(list_quantile_sql('list(spread)', '0.9'))} AS p90, {sketch_estimate_sql(list_quantile_sql('list(spread)', '0.99'))} AS p99
FROM ({USABLE_TICKS}) GROUP BY 1, 2
"""

_PARSED_STORED_REPORTS = rf"""
SELECT * EXCLUDE (j, a, z), IF(readable, a, NULL) AS alpha, IF(readable, z, NULL) AS zero_count,
       CASE WHEN readable THEN flatten([repeat([e.key::INT], e.value)
            FOR e IN map_entries((j -> 'buckets')::MAP(VARCHAR, BIGINT))]) END AS members
FROM (
    SELECT *, {json_number('alpha')} AS a, {json_integer('zero_count')} AS z,
           (a > 0 AND a < 1 AND z >= 0
            AND regexp_full_match((j -> 'buckets')::VARCHAR, '\{{("[+-]?\d+":\d+,?)*\}}')) IS TRUE AS readable
    FROM ({json_objects('stored_reports', 'digest_state')}))
"""

STORED_QUANTILES = f"""
SELECT exchange_code, session_f, trading_day, zero_count + len(members) AS value_cnt,
       {_quantile_estimate_sql('0.25')} AS p25, {_quantile_estimate_sql('0.75')} AS p75, {_quantile_estimate_sql('0.9')} AS p90, {_quantile_estimate_sql('0.99')} AS p99
FROM ({_PARSED_STORED_REPORTS})
"""

MERGED_STORED_SKETCHES = f"""
WITH stored AS ({_PARSED_STORED_REPORTS}), statuses AS (
    SELECT exchange_code, session_f,
           CASE count(DISTINCT alpha) WHEN 0 THEN 'no_sketch' WHEN 1 THEN 'merged' ELSE 'mixed_alpha' END
               AS merge_status,
           count(*) FILTER (NOT readable) AS unreadable_cnt
    FROM stored GROUP BY ALL
), pooled AS (
    SELECT exchange_code, session_f, min(alpha) AS alpha, sum(zero_count)::BIGINT AS zero_count,
           flatten(list(members)) AS members
    FROM stored WHERE readable GROUP BY ALL HAVING count(DISTINCT stored.alpha) = 1
)
SELECT * FROM statuses LEFT JOIN (
    SELECT exchange_code, session_f, alpha, zero_count + len(members) AS value_cnt, zero_count,
           {_bucket_arrays_sql('members')}, {_quantile_estimate_sql('0.5')} AS median_range
    FROM pooled) USING (exchange_code, session_f)
"""

_REPORT_TOTAL_COLUMNS = """
sum(s.total_volume_t) AS total_volume_t, sum(s.minutes_cnt)::BIGINT AS minutes_cnt,
sum(s.flash_minutes_cnt)::BIGINT AS flash_minutes_cnt,
sum(s.flash_minutes_cnt) / nullif(sum(s.minutes_cnt), 0) AS flash_share
"""

_MERGED_SKETCH_COLUMNS = """
0.01::DOUBLE AS alpha, sum(s.zero_count) FILTER (s.alpha = 0.01)::BIGINT AS zero_count,
flatten(list(s.members) FILTER (s.alpha = 0.01)) AS members, count(*) FILTER (s.alpha = 0.01) AS pooled_cnt
"""

_MERGED_MEDIAN_COLUMNS = f"""
* EXCLUDE (alpha, zero_count, members, pooled_cnt), {_quantile_estimate_sql('0.5')} AS median_range, pooled_cnt AS sketch_cnt
"""

CROSS_DAY_TOTALS = f"""
SELECT exchange_code, session_f, count(*) AS day_cnt, {_REPORT_TOTAL_COLUMNS} FROM stored_reports s GROUP BY 1, 2
"""

MONTHLY_SUBTOTALS = f"""
SELECT {_MERGED_MEDIAN_COLUMNS} FROM (
    SELECT (grouping(s.exchange_code) + grouping(s.session_f))::INT AS rollup_level, month_start,
           coalesce(s.exchange_code, 'ALL') AS exchange_code, coalesce(s.session_f, 'ALL') AS session_f,
           {_REPORT_TOTAL_COLUMNS}, {_MERGED_SKETCH_COLUMNS}
    FROM (SELECT *, date_trunc('month', trading_day)::DATE AS month_start FROM ({_PARSED_STORED_REPORTS})) s
    GROUP BY month_start, ROLLUP (s.exchange_code, s.session_f))
"""

ROLLING_WEEK_REPORT = f"""
SELECT {_MERGED_MEDIAN_COLUMNS} FROM (
    SELECT d.exchange_code, d.session_f, d.trading_day, count(*) AS day_cnt, {_REPORT_TOTAL_COLUMNS}, {_MERGED_SKETCH_COLUMNS}
    FROM stored_reports d JOIN ({_PARSED_STORED_REPORTS}) s ON s.exchange_code = d.exchange_code AND s.session_f = d.session_f
     AND s.trading_day BETWEEN d.trading_day - 6 AND d.trading_day
    GROUP BY 1, 2, 3)
"""

STORED_REPORT_VIOLATIONS = f"""
SELECT * FROM (
    SELECT exchange_code, session_f, trading_day, unnest([
        IF(minutes_cnt != 0 AND abs(flash_share - flash_minutes_cnt / minutes_cnt) > 1e-9, 'share_mismatch', NULL),
        IF(readable, NULL, 'unreadable_sketch'),
        IF(alpha != 0.01, 'other_alpha', NULL),
        IF(zero_count + len(members) != minutes_cnt, 'count_mismatch', NULL),
        IF(readable AND (abs(median_range - estimate) <= 1e-9 * estimate) IS NOT TRUE, 'median_mismatch', NULL)
    ]) AS fault
    FROM (SELECT *, {_quantile_estimate_sql('0.5')} AS estimate FROM ({_PARSED_STORED_REPORTS})))
WHERE fault IS NOT NULL
"""
