"""Materialize intermediate results as Parquet tables in shared storage so they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import apply_default_conf
from tickloom.storage import ScratchDirectory, StoragePath, new_run_dir, get_shared_dir

# Shuffle files are never read again once a table is written, so clean them up immediately to free disk space.
_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
# A row can be several megabytes, so the writer must check its buffer size after every row.
_WIDE_ROW_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
# Packed ``records`` values are unique and never filtered on, so skip dictionary encoding and statistics.
_BINARY_RECORD_OPTIONS = {
    "parquet.enable.dictionary#records": "false",
    "parquet.column.statistics.enabled#records": "false",
}


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new persistent directory and read it back. Use for tables an operator's result depends on."""
    return _write_and_reload(df, new_run_dir(df.sparkSession, label))


def read_or_materialize(
    spark: SparkSession, base_dir: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read table ``name`` from ``base_dir``. If missing, compute it in a staging directory and rename it once complete."""
    parent = StoragePath(spark, base_dir)
    if not (table_path := parent / name).exists():
        staging_dir = ScratchDirectory(parent, "unfinished-")
        _write_and_reload(compute(), staging_dir.location)
        staging_dir.move_to(table_path)
    return spark.read.parquet(table_path.location)


class ScratchSpace:
    """Context manager for temporary tables that are read only inside the ``with`` block and deleted on exit."""

    def __init__(self) -> None:
        self._folders: dict[DataFrame, ScratchDirectory] = {}

    def __enter__(self) -> ScratchSpace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.drop(*self._folders)

    def table(self, df: DataFrame, *partition_cols: str) -> DataFrame:
        """Eagerly write ``df`` to a temporary table, partitioned by any ``partition_cols``, and read it back."""
        spark = df.sparkSession
        scratch_dir = self._folders[df] = ScratchDirectory(
            StoragePath(spark, get_shared_dir(spark)), "scratch-"
        )
        table = _write_and_reload(df, scratch_dir.location, *partition_cols)
        self._folders[table] = self._folders.pop(df)
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete temporary tables early. DataFrames that did not come from ``table`` are ignored."""
        for table in tables:
            if table in self._folders:
                self._folders.pop(table).remove()


def _write_and_reload(df: DataFrame, location: str, *partition_cols: str) -> DataFrame:
    spark = df.sparkSession
    with apply_default_conf(spark, _WRITE_CONF):
        df.write.options(**_WIDE_ROW_OPTIONS, **_BINARY_RECORD_OPTIONS).parquet(
            location, partitionBy=list(partition_cols) or None
        )
    return spark.read.schema(df.schema).parquet(location)
