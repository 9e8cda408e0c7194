"""Helpers for point-in-time features, which use no data after the end of a bar."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import MINUTE_SEC

# Exceeds ln(1 + x) for any finite double. Features are logarithms or fractions, so only an overflow hits this cap.
_FEATURE_BOUND = "710D"


def minute_range_window(keys: Sequence[str], start_min: int, end_min: int = 0) -> str:
    """Build a per-key SQL window over bars starting ``start_min`` to ``end_min`` minutes after the current bar.

    Expects rows from ``with_overlapping_spans``. Negative offsets refer to earlier bars.
    """

    def format_bound(minutes: int) -> str:
        return (
            f"{abs(minutes) * MINUTE_SEC} {'FOLLOWING' if minutes > 0 else 'PRECEDING'}"
        )

    return f"""OVER (PARTITION BY {', '.join(keys)}, _span ORDER BY start_sec
        RANGE BETWEEN {format_bound(start_min)} AND {format_bound(end_min)})"""


def log_magnitude(expr: str) -> str:
    """Return SQL for ``ln(1 + |expr|)``, capped so it is always finite. Nulls map to 0."""
    return f"least(log1p(abs(coalesce(double({expr}), 0D))), {_FEATURE_BOUND})"


def with_features(df: DataFrame, feature_exprs: Iterable[str]) -> DataFrame:
    """Assemble the given columns or SQL expressions into a ``features`` vector column."""
    values = ", ".join(f"double({expr})" for expr in feature_exprs)
    return df.withColumn("features", array_to_vector(F.expr(f"array({values})")))
