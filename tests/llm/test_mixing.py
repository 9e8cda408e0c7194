"""Tests for source mixing: hand-computed targets and systematic sampling guarantees."""

import random
from collections import Counter

import pytest

from tests.compare import collect_sorted_tuples
from tests.llm.corpora import table
from tickloom.llm.mixing import cyclic_weights, mix_sources, plan_mix

SCHEMA = "doc_id long, source string, text string"


def corpus(spark, sizes_by_source):
    rows = [
        (source, "w " * size or None)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return table(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA)


def make_weights_df(spark, *source_weights):
    return table(spark, source_weights, "source string, weight double")


def test_weights_follow_code_point_order_with_null_last(spark):
    docs_df = corpus(spark, dict.fromkeys([None, "😀", "￿", "a", "B", ""], [1, 1]))
    assert dict(collect_sorted_tuples(cyclic_weights(docs_df, (3, 1, 2)))) == {
        "": 3,
        "B": 1,
        "a": 2,
        "￿": 3,
        "😀": 1,
        None: 2,
    }


def test_redistributes_excess_budget_until_no_source_exceeds_cap(spark, as_if_large):
    docs_df = corpus(spark, {"a": [10], "b": [30, 30, 0], "empty": [0], None: [30]})
    plan_df = plan_mix(
        docs_df,
        make_weights_df(
            spark,
            ("a", 3.0),
            ("b", 1.0),
            ("empty", 5.0),
            (None, 1.0),
            (None, 1.0),
            ("x", 9.0),
        ),
    )
    expected_targets = {("a", 10, 20), ("b", 60, 70), ("empty", 0, 0), (None, 30, 60)}
    assert (
        set(collect_sorted_tuples(plan_df, "source", "source_size", "target"))
        == expected_targets
    )
    assert collect_sorted_tuples(
        plan_df.filter("size != 30 OR source IS NULL"), "doc_id", "copies"
    ) == [(0, 2), (3, 0), (4, 0), (5, 2)]


def test_sampling_meets_source_targets_regardless_of_partitioning(spark):
    rng = random.Random(0)
    sizes = {
        name: [int(rng.lognormvariate(3, 1)) + 1 for _ in range(n)]
        for name, n in (("a", 1500), ("b", 400))
    }
    docs_df = corpus(spark, sizes)
    weights_df = make_weights_df(spark, ("a", 2.0), ("b", 1.0))
    plan = collect_sorted_tuples(plan_mix(docs_df, weights_df, budget=0.9))
    for name in sizes:
        source_rows = [
            (size, *allocation)
            for _, source, size, _, *allocation in plan
            if source == name
        ]
        assert all(abs(copies - expected) < 1 for *_, expected, copies in source_rows)
        assert abs(sum(copies - expected for *_, expected, copies in source_rows)) < 1
        assert abs(
            sum(size * copies for size, *_, copies in source_rows) - source_rows[0][1]
        ) <= max(sizes[name])
    assert (
        collect_sorted_tuples(plan_mix(docs_df.repartition(7), weights_df, budget=0.9))
        == plan
    )
    assert (
        collect_sorted_tuples(plan_mix(docs_df, weights_df, budget=0.9, seed=1)) != plan
    )


def test_emits_one_full_row_per_copy(spark):
    rows = [
        (1, "a", "w " * 100_000),
        (2, "a", "x"),
        (2, "a", "x"),
        (None, "a", "y"),
        (3, "a", ""),
        (4, "b", "z"),
    ]
    docs_df = table(spark, rows, SCHEMA)
    mixed_df = mix_sources(
        docs_df, make_weights_df(spark, ("a", 1.0), ("b", None)), budget=5, max_copies=3
    )
    assert Counter(collect_sorted_tuples(mixed_df)) == dict.fromkeys(
        collect_sorted_tuples(docs_df.filter("doc_id < 3")), 3
    )


def test_empty_input_and_invalid_settings(spark):
    docs_df = corpus(spark, {})
    assert mix_sources(docs_df, cyclic_weights(docs_df, (1,))).collect() == []
    with pytest.raises(ValueError):
        plan_mix(docs_df, make_weights_df(spark), max_copies=0)
