"""DuckDB SQL for the queries in ``dictionary``."""

from __future__ import annotations

from tickloom.plans.bars_sql import MINUTE_BARS
from tickloom.plans.common_sql import (
    ARCHIVED_CHANGES,
    effective_entries_sql,
    enriched,
    entries_sql,
)
from tickloom.plans.ingest_sql import DECODED_CHANGES

_ENTRY = "struct_pack(commodity, exchange_code, currency, lot_size_t)"


def latest_changes_sql(changes_query: str) -> str:
    """Build SQL that selects the latest change for each contract, with defaults filled in."""
    return f"""
    SELECT * FROM ({entries_sql(changes_query)})
    QUALIFY row_number() OVER (PARTITION BY contract_id ORDER BY sent_at DESC, change_id DESC) = 1
    """


SNAPSHOT = f"SELECT * EXCLUDE (listed) FROM ({latest_changes_sql(ARCHIVED_CHANGES)}) WHERE listed"

HISTORY = f"""
WITH moves AS (
    SELECT contract_id, sent_at AS valid_from, IF(listed, {_ENTRY}, NULL) AS entry
    FROM ({effective_entries_sql(ARCHIVED_CHANGES)})
    QUALIFY entry IS DISTINCT FROM lag(entry) OVER (PARTITION BY contract_id ORDER BY sent_at)
), periods AS (
    SELECT *, lead(valid_from) OVER (PARTITION BY contract_id ORDER BY valid_from) AS valid_to FROM moves
)
SELECT contract_id, valid_from, valid_to,
       row_number() OVER (PARTITION BY contract_id ORDER BY valid_from) AS version_no, entry.*
FROM periods WHERE entry IS NOT NULL
"""

MERGE_OUTCOMES = f"""
WITH both_sides AS (
    SELECT contract_id, s.entry AS was, IF(m.contract_id IS NULL, s.entry, m.entry) AS becomes
    FROM (SELECT contract_id, {_ENTRY} AS entry FROM ({SNAPSHOT})) s
    FULL JOIN (SELECT contract_id, IF(listed, {_ENTRY}, NULL) AS entry FROM ({latest_changes_sql(DECODED_CHANGES)})) m
    USING (contract_id)
)
SELECT contract_id,
       CASE WHEN was IS NULL THEN 'inserted' WHEN becomes IS NULL THEN 'deleted'
            WHEN was = becomes THEN 'unchanged' ELSE 'updated' END AS outcome, becomes.*
FROM both_sides WHERE was IS NOT NULL OR becomes IS NOT NULL
"""

BARS_WITH_CURRENT_ENTRY = f"""
SELECT b.*, coalesce(commodity, 'UNKNOWN') AS commodity, coalesce(exchange_code, 'UNKNOWN') AS exchange_code,
       coalesce(currency, 'UNKNOWN') AS currency, coalesce(lot_size_t, 0) AS lot_size_t,
       change_id IS NOT NULL AS dict_ok
FROM ({MINUTE_BARS}) b LEFT JOIN ({SNAPSHOT}) USING (contract_id)
"""

BARS_WITH_ENTRY_AT_END = enriched(MINUTE_BARS)

_PUTS = "SELECT 1 FROM contract_changes c WHERE c.contract_id = b.contract_id AND c.deleted IS NOT TRUE"

UNMATCHED_BARS = f"""
SELECT contract_id, session_f, win_end, sum_lots, tick_cnt,
       CASE WHEN NOT EXISTS ({_PUTS}) THEN 'never_listed'
            WHEN NOT EXISTS ({_PUTS} AND c.sent_at <= b.win_end) THEN 'not_yet_listed' ELSE 'deleted' END AS reason
FROM ({BARS_WITH_ENTRY_AT_END}) b WHERE NOT dict_ok
"""
