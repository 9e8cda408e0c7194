"""Snapshots, history and bar enrichment based on the contract dictionary changelog.

A put (upsert) replaces a contract's whole entry and a delete removes it. Changes are ordered by
``sent_at``, then ``change_id``. The dictionary grows with the market, so no join here forces a
broadcast; Spark chooses one when the measured size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tickloom.functions.clock import ceil_to
from tickloom.functions.columns import (
    extend,
    is_finite,
    aliased_columns,
    project,
    named_struct,
)
from tickloom.operators import asof
from tickloom.operators.ordered import running_last, total, with_preceding_aggregates
from tickloom.settings import BAR_WIDTH_SEC, UNKNOWN
from tickloom.storage import truncate_lineage

_TEXT_FIELDS = ("commodity", "exchange_code", "currency")
ENTRY_FIELDS = (*_TEXT_FIELDS, "lot_size_t")
ENTRY_WITH_DEFAULTS = {
    **{name: f"coalesce({name}, '{UNKNOWN}')" for name in _TEXT_FIELDS},
    "lot_size_t": f"IF({is_finite('lot_size_t')}, lot_size_t, 0D)",
}

_CHANGE_ORDER = "struct(sent_at, change_id)"
_LAST_ENTRY = f"max_by(entry, {_CHANGE_ORDER})"
_FIRST_PUT = f"min_by(entry, {_CHANGE_ORDER}) FILTER (WHERE entry IS NOT NULL)"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Compact the changelog to the latest change per contract, including deletes."""
    value_cols = ", ".join(name for name in changes.columns if name != "contract_id")
    latest = changes.groupBy("contract_id").agg(
        *aliased_columns(deciding=f"max_by(struct({value_cols}), {_CHANGE_ORDER})")
    )
    return (
        latest.filter("contract_id IS NOT NULL")
        .select("contract_id", "deciding.*")
        .select(changes.columns)
    )


def select_active_entries(latest_changes: DataFrame) -> DataFrame:
    """Return the non-deleted entries of a compacted changelog, with their ``change_id`` and ``sent_at``."""
    active = _changes_to_entries(latest_changes).filter("entry IS NOT NULL")
    return active.selectExpr("contract_id", "entry.*", "change_id", "sent_at")


def build_snapshot(changes: DataFrame) -> DataFrame:
    """Return the current entry for every listed contract."""
    return select_active_entries(get_latest_changes(changes))


def build_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with numbered versions, each valid over ``[valid_from, valid_to)``.

    Republishing an unchanged entry creates no new version, and a delete only closes the current one.
    """
    entries = (
        _changes_to_entries(changes)
        .groupBy("contract_id", "sent_at")
        .agg(*aliased_columns(entry=_LAST_ENTRY))
    )
    with_previous = with_preceding_aggregates(
        truncate_lineage(entries),
        ["contract_id"],
        ["sent_at"],
        before=running_last("struct(entry)"),
    )
    transitions = truncate_lineage(with_previous.filter("NOT entry <=> before.entry"))
    versioned = with_preceding_aggregates(
        transitions,
        ["contract_id"],
        ["sent_at"],
        opened=total("int(entry IS NOT NULL)"),
    )
    version_start = named_struct(
        version_no="opened + 1", valid_from="sent_at", valid_to="NULL", version="entry"
    )
    version_end = named_struct(
        version_no="opened",
        valid_from="NULL",
        valid_to="sent_at",
        version="before.entry",
    )
    return (
        versioned.selectExpr(
            "contract_id", f"inline(array({version_start}, {version_end}))"
        )
        .filter("version IS NOT NULL")
        .groupBy("contract_id", "version_no", "version")
        .agg(*aliased_columns(valid_from="min(valid_from)", valid_to="min(valid_to)"))
        .selectExpr("contract_id", "valid_from", "valid_to", "version_no", "version.*")
    )


def compare_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return every contract in either snapshot with its change type and its entry in ``after``."""
    entry = f"struct({', '.join(ENTRY_FIELDS)})"
    outcome = """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted'
                      WHEN old = new THEN 'unchanged' ELSE 'updated' END"""
    return (
        project(before, "contract_id", old=entry)
        .join(project(after, "contract_id", new=entry), "contract_id", "full")
        .selectExpr("contract_id", f"{outcome} AS outcome", "new.*")
    )


def enrich_current(bars: DataFrame, changes: DataFrame) -> DataFrame:
    """Enrich bars with their contract's current entry, regardless of bar time."""
    current = (
        _changes_to_entries(changes)
        .groupBy("contract_id")
        .agg(*aliased_columns(entry=_LAST_ENTRY))
    )
    return _flatten_entry(bars.join(current, "contract_id", "left"))


def enrich_asof_bar_end(
    bars: DataFrame, changes: DataFrame, width_sec: int = BAR_WIDTH_SEC
) -> DataFrame:
    """Enrich bars from ``minute_bars`` with the entry valid as of their ``win_end``.

    Bar ends are aligned to ``width_sec``, so only a contract's last change in each grid slot matters.
    This bounds the join rows per contract by the time range rather than by the number of changes.
    """
    versions = _aggregate_by_grid_slot(changes, width_sec, value=_LAST_ENTRY)
    return _flatten_entry(
        asof.asof_join_on_grid(bars, versions, "win_end", into="entry")
    )


def enrich_asof(
    df: DataFrame, changes: DataFrame, time_col: str, row_id: str
) -> DataFrame:
    """Enrich rows with the entry valid as of an arbitrary ``time_col``; ``row_id`` is a numeric row identifier."""
    versions = project(
        _changes_to_entries(changes),
        "contract_id",
        valid_from="sent_at",
        step_id="change_id",
        value="entry",
    )
    return _flatten_entry(asof.asof_join(df, versions, time_col, row_id, into="entry"))


def find_unmatched_bars(enriched: DataFrame, changes: DataFrame) -> DataFrame:
    """Return bars that have no entry, with a reason: ``never_listed``, ``not_yet_listed`` or ``deleted``."""
    reason = """CASE WHEN listed_at IS NULL THEN 'never_listed'
                     WHEN listed_at > win_end THEN 'not_yet_listed' ELSE 'deleted' END"""
    unmatched = enriched.filter("NOT dict_ok").join(
        _get_first_listings(changes), "contract_id", "left"
    )
    return project(
        unmatched,
        "contract_id",
        "session_f",
        "win_end",
        "sum_lots",
        "tick_cnt",
        reason=reason,
    )


def enrich_with_backfill(
    bars: DataFrame, changes: DataFrame, width_sec: int = BAR_WIDTH_SEC
) -> DataFrame:
    """Like ``enrich_asof_bar_end``, but backfill unmatched bars from the contract's next put, flagged ``rebooked``."""
    slots = _aggregate_by_grid_slot(
        changes, width_sec, in_force=_LAST_ENTRY, first_put=_FIRST_PUT
    )
    next_put = """last(first_put, true) OVER (PARTITION BY contract_id ORDER BY valid_from DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    current_and_next = named_struct(
        in_force="in_force", upcoming=f"IF(in_force IS NULL, {next_put}, NULL)"
    )
    versions = project(slots, "contract_id", "valid_from", value=current_and_next)
    joined = asof.asof_join_on_grid(bars, versions, "win_end", into="outlook")
    joined = joined.join(_get_first_listings(changes), "contract_id", "left")
    backfill_entry = "IF(listed_at > win_end, first_entry, outlook.upcoming)"
    entry = f"coalesce(outlook.in_force, {backfill_entry})"
    return _flatten_entry(
        project(
            joined, *bars.columns, entry=entry, rebooked=f"{backfill_entry} IS NOT NULL"
        )
    )


def _changes_to_entries(changes: DataFrame) -> DataFrame:
    """Map each change to its resulting ``entry`` struct, which is null for a delete."""
    entry = f"IF(deleted, NULL, {named_struct(**ENTRY_WITH_DEFAULTS)})"
    return project(
        changes.filter("contract_id IS NOT NULL"),
        "contract_id",
        "sent_at",
        "change_id",
        entry=entry,
    )


def _aggregate_by_grid_slot(
    changes: DataFrame, width_sec: int, **aggregates: str
) -> DataFrame:
    slot = aliased_columns(valid_from=ceil_to("sent_at", width_sec))
    return (
        _changes_to_entries(changes)
        .groupBy("contract_id", *slot)
        .agg(*aliased_columns(**aggregates))
    )


def _get_first_listings(changes: DataFrame) -> DataFrame:
    puts = _changes_to_entries(changes).filter("entry IS NOT NULL")
    return puts.groupBy("contract_id").agg(
        *aliased_columns(listed_at="min(sent_at)", first_entry=_FIRST_PUT)
    )


def _flatten_entry(df: DataFrame) -> DataFrame:
    """Flatten ``entry`` into columns. ``dict_ok`` distinguishes a missing entry from one with only defaults."""
    text_cols = {name: f"coalesce(entry.{name}, '{UNKNOWN}')" for name in _TEXT_FIELDS}
    flattened = extend(
        df,
        **text_cols,
        lot_size_t="coalesce(entry.lot_size_t, 0D)",
        dict_ok="entry IS NOT NULL",
    )
    return flattened.drop("entry")
