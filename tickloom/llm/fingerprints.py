"""Bottom-k fingerprints: the k smallest hashes of a text's word shingles, using built-in Spark expressions.

The smallest hashes are a uniform sample of the shingles, and the sampling is consistent across texts. See
Broder, "On the resemblance and containment of documents" (1997), and Beyer et al., "On synopses for
distinct-value estimation under multiset operations" (SIGMOD 2007).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    explode_outer,
    get,
    lit,
    lpad,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tickloom.llm.corpus import let, words

_MAX_HASH = 2**63 - 1


@dataclass(frozen=True)
class BottomK:
    """Builds and compares fingerprints, which are ascending arrays of at most ``k`` longs.

    Estimates are exact for texts with fewer than ``k`` distinct shingles, and otherwise have an error of about
    ``1 / sqrt(k)``. Only fingerprints built with the same settings can be compared or merged.
    """

    k: int = 128
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.k < 2 or self.shingle_words < 1:
            raise ValueError("k must be 2 or more, and shingle_words 1 or more")

    def of(self, text: Column | str) -> Column:
        """Compute the fingerprint of the full text.

        A text shorter than ``shingle_words`` is one shingle. Null text or text with no words gives an empty array.
        """

        def hash_shingles(tokens: Column) -> Column:
            token_cnt = size(tokens)
            width = self.shingle_words
            starts = sequence(lit(0), token_cnt - width)
            shingles = transform(
                starts,
                lambda start: xxhash64(*(tokens[start + i] for i in range(width))),
            )
            return (
                when(token_cnt >= width, shingles)
                .when(token_cnt > 0, array(xxhash64(tokens)))
                .otherwise(array())
            )

        return self._least(let(words(text), hash_shingles))

    def merge(self, left: Column, right: Column) -> Column:
        """Return the fingerprint of the union of two shingle sets.

        Merging chunks that overlap by ``shingle_words - 1`` words gives the fingerprint of the full text.
        """
        return self._least(concat(left, right))

    def distinct_shingles(self, fingerprint: Column) -> Column:
        """Estimate the number of distinct shingles from the k-th smallest hash."""
        normalized_hash = self._horizon(fingerprint).cast("double") / 2.0**64 + 0.5
        return when(size(fingerprint) < self.k, size(fingerprint)).otherwise(
            (self.k - 1) / normalized_hash
        )

    def resemblance(self, left: Column, right: Column) -> Column:
        """Estimate the Jaccard similarity, returning 1 for two empty fingerprints."""
        size_sum = self._count_up_to(left, right) + self._count_up_to(right, left)
        return let(
            size(array_intersect(left, right)),
            lambda overlap: _safe_ratio(overlap, size_sum - overlap, lit(1.0)),
        )

    def containment(self, query: Column, reference: Column) -> Column:
        """Estimate the fraction of ``query`` contained in ``reference``, returning 1 if ``query`` is empty.

        Returns null if ``query`` is so much smaller that none of its hashes fall in the range ``reference`` samples.
        """
        overlap = size(array_intersect(query, reference))
        return _safe_ratio(
            overlap, self._count_up_to(query, reference), when(size(query) == 0, 1.0)
        )

    def _least(self, hashes: Column) -> Column:
        return F.slice(sort_array(array_distinct(hashes)), 1, self.k)

    def _horizon(self, fingerprint: Column) -> Column:
        """Return the threshold up to which a fingerprint contains every hash of its text."""
        return coalesce(get(fingerprint, self.k - 1), lit(_MAX_HASH))

    def _count_up_to(self, fingerprint: Column, other: Column) -> Column:
        return let(
            self._horizon(other),
            lambda threshold: size(F.filter(fingerprint, lambda h: h <= threshold)),
        )


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Encode a fingerprint as a string with 16 hexadecimal digits per hash."""
    return array_join(transform(fingerprint, lambda h: lpad(F.hex(h), 16, "0")), "")


def with_fingerprint(
    df: DataFrame,
    text_col: str = "text",
    output_col: str = "fingerprint",
    sketch: BottomK = BottomK(),
) -> DataFrame:
    """Add the fingerprint of the full ``text_col`` as ``output_col``, replacing any column of that name.

    Rows are processed independently without a shuffle, so duplicate rows, null ids and empty inputs pass through.
    Null and empty texts get an empty fingerprint.
    """
    return df.withColumn(output_col, sketch.of(text_col))


def merge_fingerprints(
    df: DataFrame, keys: Sequence[str], sketch: BottomK = BottomK()
) -> DataFrame:
    """Group by ``keys`` and return each group's merged ``fingerprint`` and ``distinct_shingles`` estimate.

    Null keys form their own group. Hashes are distributed across all tasks, and each task emits only its k
    smallest per group, so groups can be arbitrarily large.
    """
    hashes = df.select(
        struct(*keys).alias("key"), explode_outer("fingerprint").alias("hash")
    ).distinct()
    rank = row_number().over(Window.partitionBy("key").orderBy(asc_nulls_last("hash")))
    bottom_k = hashes.withColumn("place", rank).filter(col("place") <= sketch.k)
    merged = bottom_k.groupBy("key").agg(
        sort_array(collect_list("hash")).alias("fingerprint")
    )
    estimate = sketch.distinct_shingles(col("fingerprint"))
    return merged.select("key.*", "fingerprint", estimate.alias("distinct_shingles"))


def _safe_ratio(numerator: Column, denominator: Column, default: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), default)
