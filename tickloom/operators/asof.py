"""As-of joins: look up the value in effect for each row's contract at the row's timestamp.

Both joins take *versions* with ``contract_id``, ``valid_from`` and ``value``. A value applies from
``valid_from`` (inclusive) until the contract's next version; null means the contract has no value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickloom.functions.clock import DAY_SEC, interval_index
from tickloom.functions.columns import extend, project
from tickloom.operators.ordered import running_last, with_preceding_aggregates

_VALIDITY_WINDOW = "OVER (PARTITION BY contract_id ORDER BY valid_from)"


def asof_join_on_grid(
    df: DataFrame, versions: DataFrame, time_col: str, into: str
) -> DataFrame:
    """As-of join to versions already reduced to at most one per contract and time grid slot.

    Versions are converted to validity periods. The open period is joined on contract, and closed ones
    on contract and day, so the candidates per row are bounded by the slots in a day. ``df`` is neither
    windowed nor read twice, and it is not shuffled if Spark finds the periods small enough to broadcast.
    """
    changes = extend(
        versions, moved=f"NOT value <=> lag(value) {_VALIDITY_WINDOW}"
    ).filter("moved")
    periods = extend(changes, valid_to=f"lead(valid_from) {_VALIDITY_WINDOW}").filter(
        "value IS NOT NULL"
    )
    open_periods = project(
        periods.filter("valid_to IS NULL"),
        _open_id="contract_id",
        _open="struct(valid_from, value)",
    )
    days = f"sequence({interval_index('valid_from', DAY_SEC)}, {interval_index('valid_to', DAY_SEC)})"
    closed_periods = project(
        periods.filter("valid_to IS NOT NULL"),
        _closed_id="contract_id",
        _closed="struct(valid_from, valid_to, value)",
        _closed_day=f"explode({days})",
    )
    open_condition = f"contract_id = _open_id AND {time_col} >= _open.valid_from"
    closed_condition = f"""contract_id = _closed_id AND {interval_index(time_col, DAY_SEC)} = _closed_day
        AND {time_col} >= _closed.valid_from AND {time_col} < _closed.valid_to"""
    joined = df.join(open_periods, expr(open_condition), "left").join(
        closed_periods, expr(closed_condition), "left"
    )
    return project(
        joined, *df.columns, **{into: "coalesce(_open.value, _closed.value)"}
    )


def asof_join(
    df: DataFrame, versions: DataFrame, time_col: str, id_col: str, into: str
) -> DataFrame:
    """As-of join on arbitrary timestamps. If versions share a timestamp, the highest ``step_id`` applies.

    Rows and versions are unioned into one sliced timeline, so the cost is linear in both regardless of
    skew on a contract. ``id_col`` is an integer column that breaks ties between rows with equal timestamps.
    """
    version_events = project(
        versions,
        "contract_id",
        _at="valid_from",
        _is_row="false",
        _id="step_id",
        _step="struct(value)",
    )
    row_events = extend(df, _at=time_col, _is_row="true", _id=id_col)
    timeline = row_events.unionByName(version_events, allowMissingColumns=True)
    filled = with_preceding_aggregates(
        timeline,
        ["contract_id"],
        ["_at", "_is_row", "_id"],
        _held=running_last("_step"),
    )
    return project(filled.filter("_is_row"), *df.columns, **{into: "_held.value"})
