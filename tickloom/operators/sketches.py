"""DataFrame operations for building, merging and deserializing quantile sketches.

Sketches are always aggregated in two stages: counts per group and bucket, then one row per group.
The first stage combines map-side and distributes large groups by bucket; the second collects at most
one row per bucket. The result is a ``sketch`` column for use with ``tickloom.functions.sketch``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions import json_object as js
from tickloom.functions.columns import (
    prevent_filter_pushdown,
    extend,
    aliased_columns,
    project,
    named_struct,
    sum_aggregates,
)
from tickloom.functions.sketch import (
    BUCKETS_TYPE,
    alpha_literal,
    bucket_index,
    sketch_struct,
)
from tickloom.operators.joins import join_skewed
from tickloom.operators.ordered import total, with_preceding_aggregates
from tickloom.settings import SKETCH_ALPHA

_SKETCH_JSON_FIELDS = {
    "_alpha": js.number_field("alpha"),
    "_zeros": js.integer_field("zero_count"),
    "_counts": js.integer_map_field("buckets"),
}


def build_sketches(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    alpha: float = SKETCH_ALPHA,
    weight: str = "1",
    **totals: str,
) -> DataFrame:
    """Build one sketch of ``value`` per key and sum each expression in ``totals``.

    Each row is counted ``weight`` times in the sketch. Rows with a null or NaN value only affect the totals.
    """
    count_expr = f"IF({value} IS NULL OR isnan({value}), 0, {weight})"
    counts = project(df, *keys, id=bucket_index(value, alpha), cnt=count_expr, **totals)
    bucket_counts = counts.groupBy(*keys, "id").agg(
        *aliased_columns(**sum_aggregates("cnt", *totals))
    )
    return bucket_counts.groupBy(*keys).agg(
        *aliased_columns(
            **sum_aggregates(*totals), sketch=collect_sketch(alpha_literal(alpha))
        )
    )


def merge_sketches(
    df: DataFrame, keys: Sequence[str], strict: bool = True, **totals: str
) -> DataFrame:
    """Merge the ``sketch`` column per key and sum each expression in ``totals``.

    Null sketches are ignored; a key with only null sketches yields null. Sketches with different alphas
    cannot be merged: a mismatch fails the job, or yields a null sketch for that key if ``strict=False``.
    """
    zero_bucket_expr = named_struct(id="int(NULL)", cnt="sketch.zero_count")
    buckets_expr = (
        f"inline(concat(array({zero_bucket_expr}), coalesce(sketch.buckets, array())))"
    )
    counts = project(df, *keys, buckets_expr, alpha="sketch.alpha", **totals)
    total_exprs = {name: f"sum({name}) FILTER (WHERE id IS NULL)" for name in totals}
    bucket_counts = counts.groupBy(*keys, "alpha", "id").agg(
        *aliased_columns(cnt="sum(cnt)", **total_exprs)
    )
    on_alpha_mismatch = (
        "raise_error('sketches of different alpha cannot be merged')"
        if strict
        else "NULL"
    )
    sketch_expr = f"""CASE WHEN min(alpha) = max(alpha) THEN {collect_sketch('min(alpha)')}
                      WHEN min(alpha) < max(alpha) THEN {on_alpha_mismatch} END"""
    return bucket_counts.groupBy(*keys).agg(
        *aliased_columns(**sum_aggregates(*totals), sketch=sketch_expr)
    )


def collect_sketch(alpha: str) -> str:
    """Return an aggregate expression that builds a sketch from one (``id``, ``cnt``) row per bucket."""
    return sketch_struct(
        alpha=alpha,
        value_cnt="coalesce(sum(cnt), 0)",
        zero_count="coalesce(sum(IF(id IS NULL, cnt, 0)), 0)",
        buckets="sort_array(collect_list(IF(id IS NOT NULL AND cnt > 0, struct(id, cnt), NULL)))",
    )


def read_sketches(df: DataFrame, json_column: str = "digest_state") -> DataFrame:
    """Add a ``sketch`` column parsed from ``json_column``, or null where the text is not a valid sketch."""
    buckets_expr = f"sort_array(try_cast(map_entries(_counts) AS {BUCKETS_TYPE}))"
    parsed = extend(
        js.parse_fields(df, json_column, _SKETCH_JSON_FIELDS), _buckets=buckets_expr
    )
    # The total is null if any bucket has an invalid index or count, or if the sum overflows.
    value_cnt_expr = """aggregate(_buckets, _zeros,
        (seen, entry) -> IF(entry.id IS NOT NULL AND entry.cnt >= 0, try_add(seen, entry.cnt), NULL))"""
    counted = extend(parsed, _value_cnt=value_cnt_expr)
    is_valid = "_alpha > 0 AND _alpha < 1 AND _zeros >= 0 AND _value_cnt IS NOT NULL"
    sketch_expr = f"IF({is_valid}, {sketch_struct('_alpha', '_value_cnt', '_zeros', '_buckets')}, NULL)"
    return prevent_filter_pushdown(
        project(counted, *df.columns, sketch=sketch_expr), "sketch"
    )


def compute_exact_medians(value_counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ``lower_median`` and ``upper_median`` per key. They are equal for an odd count.

    ``value_counts`` has one row per key and distinct ``value``, with its ``cnt``; it is read more than once.
    Unlike ``median``, this never collects all of a group's values in one task.
    """
    ranked = with_preceding_aggregates(
        value_counts, keys, ["value"], below=total("cnt")
    )
    group_sizes = value_counts.groupBy(*keys).agg(*aliased_columns(size="sum(cnt)"))

    def value_at_rank(rank: str) -> str:
        return f"min(IF(below + cnt > {rank}, value, NULL))"

    median_columns = aliased_columns(
        lower_median=value_at_rank("(size - 1) DIV 2"),
        upper_median=value_at_rank("size DIV 2"),
    )
    return join_skewed(ranked, group_sizes, keys).groupBy(*keys).agg(*median_columns)
