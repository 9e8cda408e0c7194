"""Join and repartitioning helpers for large tables with potentially skewed keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tickloom.functions.columns import extend, aliased_columns, project
from tickloom.operators.ordered import rows_per_slice

BROADCAST_BYTES_SETTING = "spark.tickloom.maxBroadcastBytes"

_DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_FIELD_BYTES = 16
_SAMPLES_PER_SLICE = 32
_MAX_HOT_KEYS = 256
_FILTER_WORDS = 1 << 20


def fits_broadcast(df: DataFrame, growth: int = 1) -> bool:
    """Return whether ``growth`` times the size of a materialized, flat-schema ``df`` fits the broadcast limit."""
    string_sizes = [
        f"coalesce(octet_length({name}), 0)"
        for name, sql_type in df.dtypes
        if sql_type == "string"
    ]
    row_bytes = " + ".join([f"{_FIELD_BYTES * len(df.columns)}L", *string_sizes])
    (size,) = df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()
    return growth * size <= int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES))
    )


def join_skewed(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    broadcast: bool = False,
) -> DataFrame:
    """Inner- or left-join ``df``, whose join keys may be skewed, to ``lookup``.

    Pass the result of ``fits_broadcast`` as ``broadcast`` to avoid shuffling ``df``. Otherwise sampling finds
    the keys with more than one slice of rows. These are salted by source partition ID, which is stable
    across task retries, and their ``lookup`` rows are replicated for every salt.
    """
    if broadcast:
        return df.join(F.broadcast(lookup), list(keys), how)
    key_hash = f"xxhash64({', '.join(f'CAST({key} AS {dict(df.dtypes)[key]})' for key in keys)})"
    salt_cnt = _salt_count(df, key_hash)
    if not salt_cnt:
        return join_with_adaptive_skew(df, lookup, keys, how)
    salted = extend(df, _salt=f"pmod(spark_partition_id(), {salt_cnt})")
    replicated = extend(lookup, _salt=f"explode(sequence(0, {salt_cnt} - 1))")
    return join_with_adaptive_skew(salted, replicated, [*keys, "_salt"], how).drop(
        "_salt"
    )


def join_with_adaptive_skew(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe shuffle join whose skewed partitions adaptive query execution (AQE) can split.

    AQE splits them only if no upstream or downstream aggregate shares the join's partitioning, which a struct
    join key guarantees. AQE measures compressed bytes, so it misses skew caused by many identical rows.
    """
    join_key = f"struct({', '.join(keys)})"
    return (
        extend(df, _key=join_key)
        .join(extend(lookup, _key=join_key).drop(*keys), "_key", how)
        .drop("_key")
    )


def deal_by_key(df: DataFrame, keys: Sequence[str], rows_per_task: int) -> DataFrame:
    """Repartition ``df`` into partitions of about ``rows_per_task`` rows for an aggregation on nearly unique keys.

    Grouping by ``keys`` and the added partition key ``_lot`` needs no further shuffle. Equal keys share a ``_lot``,
    except hot keys, which are salted across several and flagged ``_hot``. Merge their partial groups afterwards.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    salt_cnt = _salt_count(df, key_hash) or "1"
    salted = extend(
        df,
        _lot=f"{key_hash} ^ pmod(spark_partition_id(), {salt_cnt})",
        _hot=f"{salt_cnt} > 1",
    )
    partition_cnt = max(
        math.ceil(df.count() / rows_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return salted.repartition(partition_cnt, "_lot")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Keep rows that match ``keys_df`` on all its columns without shuffling ``df``; false positives are possible.

    Keys are hashed into a fixed-size Bloom filter, which is broadcast. Key types must match on both sides.
    """
    key_hash = f"xxhash64({', '.join(keys_df.columns)})"
    bit_cols = {
        "_word": f"pmod({key_hash} >> 6, {_FILTER_WORDS})",
        "_bit": f"shiftleft(1L, int({key_hash} & 63))",
    }
    bit_set = (
        project(keys_df, **bit_cols)
        .groupBy("_word")
        .agg(*aliased_columns(_bits="bit_or(_bit)"))
    )
    return (
        extend(df, **bit_cols)
        .join(F.broadcast(bit_set), "_word")
        .filter("(_bits & _bit) != 0")
        .select(df.columns)
    )


def prefilter_duplicates(
    df: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame:
    """Return candidate duplicates by ``keys``, shuffling only the key hashes.

    Hashes are counted in tasks of about ``rows_per_task``. Collisions cause false positives, never false negatives.
    """
    hashed = extend(df, _hash=f"xxhash64({', '.join(keys)})")
    hash_counts = (
        deal_by_key(hashed.select("_hash"), ["_hash"], rows_per_task)
        .groupBy("_hash", "_lot", "_hot")
        .count()
    )
    return prefilter_by_keys(
        hashed, hash_counts.filter("count > 1 OR _hot").select("_hash")
    ).drop("_hash")


def _salt_count(df: DataFrame, key_hash: str) -> str | None:
    """Return a SQL expression for the number of salts a row's key needs, or None if there are no hot keys."""
    map_entries = ", ".join(
        f"{hash_value}L, {slice_cnt}"
        for hash_value, slice_cnt in _find_hot_keys(df, key_hash)
    )
    return (
        f"coalesce(try_element_at(map({map_entries}), {key_hash}), 1)"
        if map_entries
        else None
    )


def _find_hot_keys(df: DataFrame, key_hash: str) -> list[tuple[int, int]]:
    """Return the hashes of the most frequent keys, each with the estimated number of slices its rows would fill."""
    slice_rows = rows_per_slice(df)
    if (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        < slice_rows
    ):
        return []
    fraction = min(_SAMPLES_PER_SLICE / slice_rows, 1.0)
    sampled = (
        project(df, key_hash=key_hash).sample(fraction, seed=0).groupBy("key_hash")
    )
    hot_keys = sampled.agg(
        *aliased_columns(slice_cnt=f"ceil(count(*) / {fraction * slice_rows})")
    ).filter("slice_cnt > 1")
    return hot_keys.orderBy(desc("slice_cnt")).limit(_MAX_HOT_KEYS).collect()
