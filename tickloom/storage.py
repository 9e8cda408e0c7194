"""Shared storage: the directory for intermediate results, and paths on any Hadoop file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickloom.session import apply_default_conf

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

# Without this, AQE cannot coalesce small partitions or split skewed ones in the last stage of a cached plan.
_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where tasks run as threads in a single JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    if shared_dir:
        return shared_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
    return sc.getCheckpointDir()


def new_run_dir(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory for the outputs and state of one run."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def truncate_lineage(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that the result survives executor loss."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse across actions in a ``with`` block, unless it is already cached."""
    storage_level = df.storageLevel
    if storage_level.useMemory or storage_level.useDisk:
        yield df
        return
    with apply_default_conf(df.sparkSession, _ADAPTIVE_CACHE_CONF):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` as a temporary Parquet table, deleted on exit. Use for large results read in subsets."""
    spark = df.sparkSession
    staging_dir = ScratchDirectory(StoragePath(spark, get_shared_dir(spark)), "staged-")
    try:
        df.write.parquet(staging_dir.location)
        yield spark.read.schema(df.schema).parquet(staging_dir.location)
    finally:
        staging_dir.remove()


def iterate_until(
    df: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    until: Callable[[DataFrame], bool],
) -> DataFrame:
    """Apply ``step`` to ``df`` repeatedly until the ``until`` predicate holds. Only the final table is kept.

    Each iteration is materialized as Parquet so that Spark uses its actual size. A checkpoint would inherit
    the plan's size estimate, which every self-join squares, until big-integer arithmetic dominates planning.
    """
    spark = df.sparkSession
    shared_dir = StoragePath(spark, get_shared_dir(spark))
    dirs_to_remove = []
    try:
        while True:
            dirs_to_remove.append(
                iteration_dir := ScratchDirectory(shared_dir, "pass-")
            )
            df.write.parquet(iteration_dir.location)
            df = spark.read.schema(df.schema).parquet(iteration_dir.location)
            if len(dirs_to_remove) > 1:
                dirs_to_remove.pop(0).remove()
            if until(df):
                dirs_to_remove.clear()
                return df
            df = step(df)
    finally:
        for iteration_dir in dirs_to_remove:
            iteration_dir.remove()


class StoragePath:
    """A file or directory on the Hadoop file system that Spark resolves ``location`` to."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self.location}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for clients that do not know Spark's default file system."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names that start with ``prefix``, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def file_size(self) -> int:
        return self._files.getFileStatus(self._path).getLen()

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        self._files.create(self._path).close()

    def set_modified(self, epoch_millis: int) -> None:
        self._files.setTimes(self._path, epoch_millis, -1)

    def move_to(self, target: StoragePath) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not move {self.location} to {target.location}")


class ScratchDirectory(StoragePath):
    """A temporary directory with a unique random name. This is the only kind of path the library deletes."""

    def __init__(self, parent: StoragePath, prefix: str = "") -> None:
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(parent._spark, f"{parent.location}/{self.name}")

    def remove(self) -> None:
        self._files.delete(self._path, True)
