"""Sum 64-bit integers without intermediate overflow when the final total fits in 64 bits.

The high and low 32 bits are summed separately, which is several times cheaper than using a wide decimal.
"""

from __future__ import annotations


def split_sum_aggregates(value: str) -> tuple[str, str]:
    """Return ``sum`` expressions for the high and low 32 bits."""
    return f"sum({value} >> 32)", f"sum({value} & {2**32 - 1})"


def combine_halves(high: str, low: str) -> str:
    """Combine the high and low partial sums, returning null on 64-bit overflow."""
    return f"(try_multiply({high} + ({low} >> 32), {2**32}) + ({low} & {2**32 - 1}))"


def total(value: str) -> str:
    """Sum the values, returning null for empty input or if the total overflows 64 bits."""
    return combine_halves(*split_sum_aggregates(value))
