"""Shared helpers for corpus operators: table paths, word splitting and document deduplication."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    max_by,
    octet_length,
    regexp_extract_all,
    struct,
    to_json,
    transform,
)

from tickloom.operators.joins import fits_broadcast

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``conversations`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly or inside lambdas."""
    return transform(array(value), func)[0]


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate on ``id_col``, for operators that need a unique id to compare or join rows.

    Rows with a null id are dropped. For duplicate ids, the row with the greatest ``text_col`` value is kept.
    Uniqueness is checked on the id column first, to avoid shuffling the text when there are no duplicates.
    """
    df = df.filter(col(id_col).isNotNull())
    if (
        df.groupBy(id_col)
        .agg(count("*").alias("row_cnt"))
        .filter("row_cnt > 1")
        .isEmpty()
    ):
        return df
    ranked_df = df.select(
        id_col,
        struct("*").alias("row"),
        struct(text_col, to_json(struct("*"))).alias("rank"),
    )
    return (
        ranked_df.groupBy(id_col)
        .agg(max_by("row", "rank").alias("row"))
        .select("row.*")
    )


def join_by_id(
    df: DataFrame, lookup_df: DataFrame, how: str = "inner", id_col: str = "doc_id"
) -> DataFrame:
    """Join a wide ``df`` to a flat, materialized ``lookup_df``, which is broadcast only if its measured size is small."""
    return df.join(
        broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df, id_col, how
    )


def total_bytes(df: DataFrame, text_col: str = "text") -> int:
    """Return the total size of ``text_col`` in bytes, which operators use to choose their bucket count."""
    return df.agg(F.sum(octet_length(text_col))).first()[0] or 0
