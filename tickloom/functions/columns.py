"""Helpers for aliasing and combining SQL expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for ``select``, ``groupBy`` and ``agg``."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def project(input_df: DataFrame, *kept: str, **expressions: str) -> DataFrame:
    """Select the ``kept`` columns, followed by one column per keyword argument."""
    return input_df.selectExpr(
        *kept, *(f"{sql} AS {name}" for name, sql in expressions.items())
    )


def extend(input_df: DataFrame, **expressions: str) -> DataFrame:
    """Add one column per keyword argument."""
    return project(input_df, "*", **expressions)


def replace_columns(input_df: DataFrame, **expressions: str) -> DataFrame:
    """Replace one column per keyword argument, preserving column order."""
    return input_df.withColumns({name: expr(sql) for name, sql in expressions.items()})


def prevent_filter_pushdown(input_df: DataFrame, *expensive_cols: str) -> DataFrame:
    """Prevent downstream filters from recomputing ``expensive_cols``.

    Catalyst pushes a filter through a projection by inlining the projected expressions. It cannot push
    a filter on a generator's output, so the columns are passed through a single-row generator.
    """
    other_cols = [name for name in input_df.columns if name not in expensive_cols]
    if len(expensive_cols) == 1:
        return input_df.selectExpr(
            *other_cols, f"explode(array({expensive_cols[0]})) AS {expensive_cols[0]}"
        )
    return input_df.selectExpr(
        *other_cols, f"inline(array(struct({', '.join(expensive_cols)})))"
    )


def named_struct(**fields: str) -> str:
    """Build a struct with one field per keyword argument."""
    return (
        "named_struct("
        + ", ".join(f"'{name}', {sql}" for name, sql in fields.items())
        + ")"
    )


def sum_aggregates(*names: str) -> dict[str, str]:
    """Map each column name to its ``sum`` expression."""
    return {name: f"sum({name})" for name in names}


def all_not_null(*values: str) -> str:
    """Check that all values are non-null."""
    return "(" + " AND ".join(f"{value} IS NOT NULL" for value in values) + ")"


def is_finite(value: str) -> str:
    """Check that a double is neither infinite nor NaN. Relies on Spark ordering NaN above infinity."""
    return f"(abs({value}) < double('Infinity'))"
