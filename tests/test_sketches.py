"""Tests for quantile sketches: accuracy, merging and serialization."""

import json
import math
import statistics
from collections import Counter
from random import Random

import pytest

from tests.builders import make_df
from tests.compare import assert_dataframes_equal, collect_sorted_tuples
from tickloom.functions.columns import project
from tickloom.functions.sketch import flatten_sketch, quantile, sketch_json
from tickloom.operators.sketches import (
    build_sketches,
    compute_exact_medians,
    merge_sketches,
    read_sketches,
)


def make_sketches_df(spark, alpha=0.01, **groups):
    rows = [{"name": name, "x": x} for name, values in groups.items() for x in values]
    return build_sketches(
        make_df(spark, rows, "name STRING, x DOUBLE"), ["name"], "x", alpha
    )


def flatten_sketches(sketches_df):
    return project(sketches_df, **flatten_sketch("sketch"))


@pytest.mark.parametrize("alpha", [0.01, 0.1])
def test_quantile_relative_error_is_within_alpha(spark, alpha):
    rng = Random(5)
    quantiles = (0, 0.25, 0.5, 0.9, 0.999, 1)
    values = sorted(rng.lognormvariate(0, 4) for _ in range(20_001))
    (estimates,) = collect_sorted_tuples(
        make_sketches_df(spark, alpha, a=values),
        *(quantile("sketch", q) for q in quantiles),
    )
    assert estimates == pytest.approx(
        [values[math.floor(q * 20_000)] for q in quantiles], rel=alpha, abs=0
    )


def test_merged_sketches_match_sketch_of_all_values(spark):
    rng = Random(6)
    groups = {
        "narrow": [rng.uniform(0.1, 5) for _ in range(5000)],
        "wide": [rng.uniform(2, 80) for _ in range(5000)],
        "flat": [0.0] * 7,
    }
    expected_df = make_sketches_df(
        spark, whole=[x for values in groups.values() for x in values]
    )
    assert_dataframes_equal(
        flatten_sketches(merge_sketches(make_sketches_df(spark, **groups), [])),
        flatten_sketches(expected_df),
    )


def test_sketch_json_round_trip_is_lossless(spark):
    sketches_df = make_sketches_df(spark, a=[0.5, 1, 2, 4, 8])
    serialized_df = project(sketches_df, digest_state=sketch_json("sketch"))
    buckets = {"-34": 1, "0": 1, "35": 1, "70": 1, "104": 1}
    assert json.loads(serialized_df.first().digest_state) == {
        "alpha": 0.01,
        "zero_count": 0,
        "buckets": buckets,
    }
    assert collect_sorted_tuples(
        read_sketches(serialized_df), "sketch"
    ) == collect_sorted_tuples(sketches_df, "sketch")
    assert collect_sorted_tuples(
        read_sketches(serialized_df), quantile("sketch", 0.5)
    ) == [(pytest.approx(1.993662),)]


def test_handles_zero_negative_null_and_non_finite_values(spark):
    groups = {
        "a": [0.0] * 10 + [5.0],
        "b": [-1.0, 2.0],
        "c": [None, math.nan],
        "d": [1.0, 1.0, math.inf],
    }
    sketches_df = make_sketches_df(spark, **groups)
    assert collect_sorted_tuples(
        sketches_df,
        "name",
        "sketch.value_cnt",
        "sketch.zero_count",
        quantile("sketch", 0.5),
    ) == [
        ("a", 11, 10, 0.0),
        ("b", 2, 1, 0.0),
        ("c", 0, 0, 0.0),
        ("d", 3, 0, pytest.approx(0.99)),
    ]


def test_merge_rejects_mismatched_alpha(spark):
    mixed_alpha_df = make_sketches_df(spark, 0.01, a=[1.0], b=[1.0]).union(
        make_sketches_df(spark, 0.02, a=[1.0])
    )
    assert collect_sorted_tuples(
        merge_sketches(mixed_alpha_df, ["name"], strict=False),
        "name",
        "sketch.value_cnt",
    ) == [("a", None), ("b", 1)]
    with pytest.raises(Exception, match="different alpha"):
        merge_sketches(mixed_alpha_df, ["name"]).collect()


def test_read_sketches_returns_null_for_invalid_input(spark):
    # The malformed sketches are synthetic.
    expected_counts = {
        '{"buckets": {"10": 1, "-2": 0, "9": 2}, "zero_count": 1, "alpha": 1e-2, "note": []}': 4,
        '{"alpha": 0.01, "zero_count": 0, "buckets": {}}': 0,
        '{"alpha": 0.01, "zero_count": 0, "buckets": {}} x': None,
        '{"alpha": "0.01", "zero_count": 0, "buckets": {}}': None,
        '{"alpha": 0.01, "zero_count": 1.0, "buckets": {}}': None,
        '{"alpha": 0.01, "zero_count": 0}': None,
        **{
            f'{{"alpha": 0.01, "zero_count": 1, "buckets": {{{entry}}}}}': None
            for entry in (
                '"1": -1',
                '"1": null',
                '"1": "1"',
                '"1.5": 1',
                '"": 1',
                '"1": 9223372036854775807',
            )
        },
    }
    parsed_df = read_sketches(
        make_df(
            spark,
            [{"digest_state": text} for text in expected_counts],
            "digest_state STRING",
        )
    )
    assert (
        dict(collect_sorted_tuples(parsed_df, "digest_state", "sketch.value_cnt"))
        == expected_counts
    )


def test_exact_medians(spark, as_if_large):
    rng = Random(7)
    groups = {
        name: [rng.randrange(300) / 7 for _ in range(size)]
        for name, size in zip("abc", (1, 500, 501))
    }
    rows = [
        {"name": name, "value": x, "cnt": cnt}
        for name in groups
        for x, cnt in Counter(groups[name]).items()
    ]
    counts_df = make_df(spark, rows, "name STRING, value DOUBLE, cnt BIGINT")
    assert collect_sorted_tuples(compute_exact_medians(counts_df, ["name"])) == [
        (name, statistics.median_low(values), statistics.median_high(values))
        for name, values in groups.items()
    ]


def test_rejects_out_of_range_parameters(spark):
    with pytest.raises(ValueError):
        quantile("sketch", 1.5)
    with pytest.raises(ValueError):
        make_sketches_df(spark, alpha=1, a=[1.0])
