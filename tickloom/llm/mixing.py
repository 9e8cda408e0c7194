"""Mix sources to target weights by systematic sampling, using built-in Spark operations.

Within a source, a prefix sum assigns each document an interval whose length is its expected number of copies.
All intervals are shifted by one random offset, and a document is emitted once for every integer in its interval.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, coalesce, inline, lit, size, struct

from tickloom.functions.columns import extend, aliased_columns, project
from tickloom.llm.corpus import join_by_id, deduplicate_by_id, words
from tickloom.llm.scratch import ScratchSpace, materialize
from tickloom.operators.joins import fits_broadcast, join_skewed
from tickloom.operators.ordered import total, with_preceding_aggregates

_SIZE_CLASSES_PER_DOUBLING = 16
_SOURCE_KEYS = {"unnamed": "source IS NULL", "name": "coalesce(source, '')"}


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = materialize(
        extend(docs.select("source").distinct(), **_SOURCE_KEYS), "sources"
    )
    ranked = with_preceding_aggregates(
        sources, [], list(_SOURCE_KEYS), place=total("1")
    )
    weight_literals = ", ".join(f"{float(weight)}D" for weight in cycle)
    return project(
        ranked, "source", weight=f"array({weight_literals})[int(place % {len(cycle)})]"
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``source``, ``size`` in words, its source's ``source_size`` and ``target``, and ``copies``.

    ``budget`` times the corpus word count is allocated across sources by ``weights`` (``source``, ``weight``).
    Each target is capped at ``max_copies`` times the source's size, and the excess is redistributed by weight.
    A document's ``copies`` is its ``expected`` count rounded down or up. Documents are ordered by size, so a
    source misses its target by at most about one long document. The result depends on ``seed`` but not on
    partitioning or row order.

    Null is treated as a regular source. Sources without a positive weight get no copies, and duplicate weight
    rows are summed. Null and empty texts have size 0 and no copies. Ids are deduplicated with
    ``deduplicate_by_id``, other columns are ignored, and empty input gives an empty result.
    """
    if budget < 0 or max_copies < 1:
        raise ValueError("budget cannot be negative, and max_copies must be 1 or more")
    docs = deduplicate_by_id(docs)
    doc_sizes = materialize(
        docs.select("doc_id", "source", size(words("text")).cast("long").alias("size")),
        "mix-sizes",
    )
    targets = _compute_targets(doc_sizes, weights, budget, max_copies)
    salted = extend(
        _join_sources(doc_sizes, targets, broadcast=fits_broadcast(targets)),
        # Decimal addition is exact, so sums do not depend on partition boundaries.
        expected="CAST(IF(size > 0, target / source_size, 0) AS decimal(18, 10))",
        size_class=f"int({_SIZE_CLASSES_PER_DOUBLING} * log2(size + 1))",
        # Salt so that slice size and slice count both grow only with the square root of a source's document count.
        salt=f"pmod(xxhash64({seed}L, doc_id), ceil(sqrt(doc_cnt) / {_SIZE_CLASSES_PER_DOUBLING}))",
    )
    offset = f"CAST(pmod(xxhash64({seed}L, source), 1000000000) * 0.000000001BD AS decimal(11, 10))"
    intervals = extend(_with_prefix_sums(salted), reach=f"prefix_sum + {offset}")
    output_cols = ("doc_id", "source", "size", "source_size", "target")
    return project(
        intervals,
        *output_cols,
        expected="double(expected)",
        copies="int(floor(reach) - floor(reach - expected))",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget: float = 1.5,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Repeat each row of ``docs`` by its ``copies`` count from ``plan_mix``, preserving all columns."""
    copies = (
        plan_mix(docs, weights, budget, max_copies, seed)
        .filter("copies > 0")
        .select("doc_id", "copies")
    )
    rows = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    return join_by_id(rows, materialize(copies, "mix-copies")).select(
        inline(array_repeat("row", "copies"))
    )


def _compute_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Compute word targets by water-filling: equal words per unit of weight, up to each source's capacity."""
    weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(*aliased_columns(weight="sum(double(weight))"))
    )
    sources = doc_sizes.groupBy("source").agg(
        *aliased_columns(source_size="sum(size)", doc_cnt="count(*)")
    )
    with ScratchSpace() as scratch:
        sources = scratch.table(
            extend(_join_sources(sources, weights), most=f"{max_copies}D * source_size")
        )
        word_budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
        eligible = extend(
            sources.filter("weight > 0"), full_at="most / weight", **_SOURCE_KEYS
        )
        (total_weight,) = eligible.agg(coalesce(F.sum("weight"), lit(0.0))).first()
        # Sources saturate in this order. Treating any prefix as saturated never overestimates the level, so take the max.
        running_totals = with_preceding_aggregates(
            eligible,
            [],
            ["full_at", *_SOURCE_KEYS],
            given=total("most"),
            spent=total("weight"),
        )
        level_expr = (
            f"try_divide({float(word_budget)}D - given, {total_weight}D - spent)"
        )
        (level,) = running_totals.selectExpr(f"coalesce(max({level_expr}), 0D)").first()
        target_expr = f"least(most, coalesce(weight, 0) * {level}D)"
        return materialize(
            project(sources, "source", "source_size", "doc_cnt", target=target_expr),
            "mix-targets",
        )


def _with_prefix_sums(df: DataFrame) -> DataFrame:
    """Add a per-source prefix sum of ``expected``, computed in slices so no task processes an entire large source."""
    slice_keys = ["source", "size_class", "salt"]
    slices = df.groupBy(*slice_keys).agg(*aliased_columns(length="sum(expected)"))
    cross_slice_sum = "sum(length) OVER (PARTITION BY source ORDER BY size_class, salt ROWS UNBOUNDED PRECEDING)"
    slices = project(
        slices,
        *slice_keys,
        before=f"CAST({cross_slice_sum} AS decimal(30, 10)) - length",
    )
    within_slice_sum = "sum(expected) OVER (PARTITION BY source, size_class, salt ORDER BY size, doc_id ROWS UNBOUNDED PRECEDING)"
    return extend(
        join_skewed(df, slices, slice_keys), prefix_sum=f"before + {within_slice_sum}"
    )


def _join_sources(
    df: DataFrame, lookup: DataFrame, broadcast: bool = False
) -> DataFrame:
    """Perform a null-safe left join on ``source``."""
    lookup = extend(lookup, key="struct(source)").drop("source")
    return join_skewed(
        extend(df, key="struct(source)"), lookup, ["key"], "left", broadcast
    ).drop("key")
