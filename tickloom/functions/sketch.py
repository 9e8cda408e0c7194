"""SQL expressions for a quantile sketch stored in a struct column.

The sketch is a logarithmic histogram (DDSketch; Masson, Rim and Lee, PVLDB 12(12), 2019). With
``gamma = (1 + alpha) / (1 - alpha)``, a positive value is counted in bucket ``ceil(ln x / ln gamma)``
and any other value as zero. Quantile estimates have a relative error of at most ``alpha``, and sketches
merge exactly by adding counts. The range of a double caps the bucket count at about 73,000 for the default alpha.
"""

from __future__ import annotations

import sys

from tickloom.functions.columns import named_struct

BUCKETS_TYPE = "ARRAY<STRUCT<id: INT, cnt: BIGINT>>"


def sketch_struct(alpha: str, value_cnt: str, zero_count: str, buckets: str) -> str:
    """Build a sketch struct. ``buckets`` is an array of ``(id, cnt)`` in ascending order."""
    return named_struct(
        alpha=alpha, value_cnt=value_cnt, zero_count=zero_count, buckets=buckets
    )


def alpha_literal(alpha: float) -> str:
    """Validate ``alpha`` and format it as a SQL double literal."""
    if not 0 < alpha < 1:
        raise ValueError(f"alpha must lie strictly between 0 and 1, got {alpha}")
    return f"{alpha!r}D"


def bucket_index(value: str, alpha: float) -> str:
    """Return the bucket index of a value, or null if it counts as zero."""
    clamped = f"least({value}, {sys.float_info.max!r}D)"
    return f"IF({value} > 0, int(ceil(ln({clamped}) / ln({_gamma(alpha_literal(alpha))}))), NULL)"


def bucket_value(bucket: str, alpha: str) -> str:
    """Return a bucket's representative value, or 0 for the zero bucket (null index)."""
    return f"coalesce(2 * pow({_gamma(alpha)}, {bucket}) / ({_gamma(alpha)} + 1), 0D)"


def quantile_bucket(sketch: str, q: float) -> str:
    """Return the bucket index at zero-based rank ``floor(q * (n - 1))``, or null for the zero bucket."""
    if not 0 <= q <= 1:
        raise ValueError(f"a quantile must lie between 0 and 1, got {q}")
    nonzero_rank = (
        f"(floor({float(q)!r}D * ({sketch}.value_cnt - 1)) - {sketch}.zero_count)"
    )
    # A scalar accumulator is far cheaper than a struct: it counts down the rank, then stores id - 2**32 (negative).
    encoded_bucket = f"""aggregate({sketch}.buckets, {nonzero_rank}, (to_pass, entry) -> CASE
        WHEN to_pass < 0 THEN to_pass
        WHEN to_pass < entry.cnt THEN entry.id - {2**32}
        ELSE to_pass - entry.cnt END)"""
    return f"IF({sketch}.value_cnt > 0 AND {nonzero_rank} >= 0, int({encoded_bucket} + {2**32}), NULL)"


def quantile(sketch: str, q: float) -> str:
    """Estimate quantile ``q``, returning 0 for an empty sketch and null for a null sketch."""
    return f"IF({sketch} IS NULL, NULL, {bucket_value(quantile_bucket(sketch, q), f'{sketch}.alpha')})"


def percentiles(sketch: str, *quantiles: float) -> dict[str, str]:
    """Return quantile estimates keyed by percentile name, such as ``p25`` for 0.25."""
    return {f"p{q * 100:g}".replace(".", "_"): quantile(sketch, q) for q in quantiles}


def flatten_sketch(sketch: str) -> dict[str, str]:
    """Flatten a sketch's counts into columns, with bucket ids and counts as parallel arrays."""
    return {
        "value_cnt": f"{sketch}.value_cnt",
        "zero_count": f"{sketch}.zero_count",
        "bucket_ids": f"{sketch}.buckets.id",
        "bucket_counts": f"{sketch}.buckets.cnt",
    }


def sketch_json(sketch: str) -> str:
    """Serialize a sketch for storage: ``{"alpha": 0.01, "zero_count": 4, "buckets": {"-80": 3, "12": 1}}``."""
    payload = named_struct(
        alpha=f"{sketch}.alpha",
        zero_count=f"{sketch}.zero_count",
        buckets=f"map_from_entries({sketch}.buckets)",
    )
    return f"to_json({payload})"


def _gamma(alpha: str) -> str:
    return f"((1 + {alpha}) / (1 - {alpha}))"
