"""Helpers for comparing results regardless of row order."""

from __future__ import annotations

import json
import math

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.sources.schemas import TABLE_SCHEMAS

_JSON_COLUMNS = ("digest_state", "message")


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the market tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.sql("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            conn.sql(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
            )
        return pa.table(conn.sql(sql).arrow())


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match. Floats use a tolerance, and JSON is compared after parsing."""
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        mismatched_columns = [
            name
            for name in actual_row
            if not _values_equal(name, actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n{actual_row}\n{expected_row}"


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames match, using ``assert_tables_equal``."""
    assert_tables_equal(actual.toArrow(), expected.toArrow())


def collect_sorted_tuples(df: DataFrame, *expressions: str) -> list[tuple]:
    """Collect the given SQL expressions (all columns by default) as sorted tuples, nulls first."""
    rows = (tuple(row) for row in df.selectExpr(*(expressions or ["*"])).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def _column_types(table: pa.Table) -> list[tuple[str, object]]:
    return [
        (
            field.name,
            [field.type.value_type] if pa.types.is_list(field.type) else field.type,
        )
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[dict]:
    float_columns = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [
        name
        for name in table.column_names
        if name not in (*float_columns, *_JSON_COLUMNS)
    ]
    return sorted(
        table.to_pylist(),
        key=lambda row: [
            (row[name] is not None, row[name]) for name in exact_columns + float_columns
        ],
    )


def _values_equal(column: str, actual: object, expected: object) -> bool:
    if actual == expected:
        return True
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return (
        column in _JSON_COLUMNS
        and None not in (actual, expected)
        and json.loads(actual) == json.loads(expected)
    )
