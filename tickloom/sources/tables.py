"""Readers for a market data directory.

It holds one Parquet file or directory, ``<name>.parquet``, per table in ``schemas.TABLE_SCHEMAS``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources import schemas
from tickloom.sources.logs import FileLogSource


def get_table_source(data_dir: str, table_name: str) -> FileLogSource:
    """Return a stored table as a log source whose existing rows form a single backlog."""
    return FileLogSource(
        f"{str(data_dir).rstrip('/')}/{table_name}.parquet",
        schemas.TABLE_SCHEMAS[table_name],
    )


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a stored table with its declared schema."""
    return get_table_source(data_dir, table_name).read(spark)
