"""Partitioned Parquet tables that jobs append to or merge into.

Both table types are plain partitioned directories that any Parquet reader can open. Each supports one
writer at a time and, like a streaming checkpoint, requires a file system with atomic renames.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tickloom.functions.columns import extend
from tickloom.storage import ScratchDirectory, StoragePath, cached

CONTRACT_BUCKETS = 8

_BUCKET_MARKER_PREFIX = "_BUCKETS_"
_READY = "_READY"
_PUBLISHED = "_PUBLISHED"


class PartitionedTable:
    """A table partitioned by ``partition_col``, which holds a date or a small number.

    ``schema`` includes the partition column. If the input lacks it, ``partition_expr`` computes it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_col: str,
        partition_expr: str | None = None,
    ) -> None:
        self.spark = spark
        self.root = StoragePath(spark, path)
        self.partition = partition_col
        self._schema = schema
        self._derived_from = partition_expr

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or the given partitions without listing the others. A missing table reads as empty."""
        if partitions is None:
            paths = [self.root] if self.root.exists() else []
        else:
            paths = [
                self._folder(self.root, value)
                for value in self.stored_among(partitions)
            ]
        if not paths:
            return self.spark.sql(
                f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{self._schema}>>)) LIMIT 0"
            )
        return self._read_folders(self.root, paths)

    def stored_among(self, partitions: Iterable[str]) -> list[str]:
        """Return the subset of ``partitions`` that exist in the table."""
        return [
            value for value in partitions if self._folder(self.root, value).exists()
        ]

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df`` as strings.

        The collected result is bounded by the number of days or buckets, regardless of the row count.
        """
        values_df = df.selectExpr(
            f"{self._derived_from or self.partition} AS value"
        ).distinct()
        return sorted(
            value for (value,) in values_df.selectExpr("string(value)").collect()
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._writer(df).mode("append").parquet(self.root.location)

    def replace_partitions(self, df: DataFrame, partitions: Iterable[str] = ()) -> None:
        """Overwrite the partitions present in ``df``, and truncate any others listed in ``partitions``."""
        existing_partitions = set(self.stored_among(partitions))
        if not existing_partitions:
            _overwrite_partitions(self._writer(df), self.root)
            return
        with cached(df):
            _overwrite_partitions(self._writer(df), self.root)
            for value in existing_partitions.difference(self.partitions_of(df)):
                empty_df = df.drop(self.partition).limit(0)
                empty_df.write.mode("overwrite").parquet(
                    self._folder(self.root, value).location
                )

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return (
            df
            if self.partition in df.columns
            else extend(df, **{self.partition: self._derived_from})
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a partitioned writer. Rebalancing gives small partitions one file and splits large ones across tasks."""
        return (
            self._with_partition(df)
            .hint("rebalance", self.partition)
            .write.partitionBy(self.partition)
        )

    def _folder(self, base_path: StoragePath, value: str) -> StoragePath:
        return base_path / f"{self.partition}={value}"

    def _read_folders(
        self, base_path: StoragePath, paths: Iterable[StoragePath]
    ) -> DataFrame:
        reader = self.spark.read.schema(self._schema).option(
            "basePath", base_path.location
        )
        return reader.parquet(*(path.location for path in paths))


class KeyedTable(PartitionedTable):
    """A partitioned table with one row per ``key``; the key determines the partition.

    A merge rewrites only the affected partitions. They are fully staged first, so the next writer can
    complete a merge interrupted by a crash. A merge with a ``commit_id`` writes a commit marker, which
    lets callers with additive (non-idempotent) merges detect a replay.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition_col: str,
        partition_expr: str | None = None,
        layout_marker: str | None = None,
    ) -> None:
        super().__init__(spark, path, schema, partition_col, partition_expr)
        self.key = list(key)
        self._layout_marker = layout_marker
        self._staging = self.root / "_staging"
        self._commits = self.root / "_commits"

    @classmethod
    def by_contract(
        cls,
        spark: SparkSession,
        path: str,
        schema: str,
        buckets: int = CONTRACT_BUCKETS,
    ) -> KeyedTable:
        """Open a table hash-bucketed by ``contract_id``. Fails if it was written with a different bucket count."""
        if (markers := StoragePath(spark, path).names(_BUCKET_MARKER_PREFIX)) not in (
            [],
            [f"{_BUCKET_MARKER_PREFIX}{buckets}"],
        ):
            raise ValueError(
                f"{path} has {markers[0].removeprefix(_BUCKET_MARKER_PREFIX)} buckets, not {buckets}"
            )
        bucket_expr = f"int(pmod(xxhash64(contract_id), {buckets}))"
        return cls(
            spark,
            path,
            f"{schema}, bucket INT",
            ["contract_id"],
            "bucket",
            bucket_expr,
            f"{_BUCKET_MARKER_PREFIX}{buckets}",
        )

    def upsert(self, df: DataFrame, commit_id: str | None = None) -> None:
        """Upsert ``df`` by key: replace matching rows and insert the rest."""

        def replace_by_key(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
            return existing_df.join(incoming_df, self.key, "left_anti").unionByName(
                incoming_df
            )

        self.merge(df, replace_by_key, commit_id)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        commit_id: str | None = None,
    ) -> list[str]:
        """Write ``merge_fn(existing_df, df)`` to the partitions affected by ``df`` and return their values.

        If none of those partitions exist yet, ``df`` is written as is.
        """
        self.recover()
        with cached(df):
            affected_partitions = self.partitions_of(df)
            merged_df = self._with_partition(df)
            if self.stored_among(affected_partitions):
                merged_df = merge_fn(self.read(affected_partitions), merged_df)
            if affected_partitions:
                self.commit(merged_df, commit_id)
        return affected_partitions

    def commit(self, df: DataFrame, commit_id: str | None = None) -> None:
        """Overwrite the partitions present in ``df`` in an all-or-nothing commit."""
        staging_dir = ScratchDirectory(
            self._staging, prefix=f"{commit_id}." if commit_id else ""
        )
        self._writer(df).parquet(staging_dir.location)
        if self._layout_marker:
            (self.root / self._layout_marker).touch()
        (staging_dir / _READY).touch()
        self._publish(staging_dir.name)
        staging_dir.remove()

    def has_commit(self, commit_id: str) -> bool:
        """Recover any pending merge, then return whether ``commit_id`` has been committed."""
        self.recover()
        return (self._commits / commit_id).exists()

    def mark_commit(self, commit_id: str) -> None:
        """Write the commit marker for ``commit_id``."""
        (self._commits / commit_id).touch()

    def recover(self) -> None:
        """Complete any merge that was fully staged but not published."""
        for name in self._staging.names():
            if (self._staging / name / _READY).exists():
                self._publish(name)

    def _publish(self, name: str) -> None:
        """Publish staged partitions to the table. Every step is safe to retry after a crash."""
        staging_dir = self._staging / name
        partitions = [
            dir_name.partition("=")[2]
            for dir_name in staging_dir.names(f"{self.partition}=")
        ]
        existing_partitions = self.stored_among(partitions)
        for value in set(partitions).difference(existing_partitions):
            self._folder(staging_dir, value).move_to(self._folder(self.root, value))
        if existing_partitions:
            staged_df = self._read_folders(
                staging_dir,
                (self._folder(staging_dir, value) for value in existing_partitions),
            )
            _overwrite_partitions(
                staged_df.write.partitionBy(self.partition), self.root
            )
        if commit_id := name.rpartition(".")[0]:
            self.mark_commit(commit_id)
        (staging_dir / _READY).move_to(staging_dir / _PUBLISHED)


def write_batch(
    df: DataFrame, path: str, batch_name: str, *partition_cols: str
) -> None:
    """Append a micro-batch exactly once by writing it to its own ``batch`` partitions, which a replay overwrites."""
    writer = extend(df, batch=f"'{batch_name}'").write.partitionBy(
        *partition_cols, "batch"
    )
    _overwrite_partitions(writer, StoragePath(df.sparkSession, path))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all micro-batches that ``write_batch`` has written under ``path``."""
    StoragePath(spark, path).make_folder()
    return spark.read.schema(schema).parquet(path).drop("batch")


def _overwrite_partitions(writer: DataFrameWriter, root: StoragePath) -> None:
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        root.location
    )
