"""Tests for sliced running aggregates and connected components."""

from collections import Counter
from random import Random

import pytest

from tests.builders import at, make_df
from tests.compare import assert_dataframes_equal, collect_sorted_tuples
from tickloom.functions.columns import extend
from tickloom.operators.components import connected_components
from tickloom.operators.ordered import (
    running_max,
    running_last,
    total,
    with_preceding_aggregates,
    with_slices,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where about half the rows share a hot key and most of those share a timestamp."""
    rng = Random(10)
    rows = [
        {
            "name": rng.choice(
                ["hot"] * 5
                + ["", "it's", "É", "\U0001f33e", f"rare {rng.randrange(99)}"]
            ),
            "time": at(rng.choice([0, 0, 0, rng.randrange(2000) / 1e6])),
            "id": row_id,
            "amount": rng.choice([None, rng.randrange(-50, 50)]),
        }
        for row_id in range(3000)
    ]
    return make_df(spark, rows, "name STRING, time TIMESTAMP, id BIGINT, amount BIGINT")


@pytest.mark.parametrize("keys", [["name"], []])
def test_running_aggregates_match_window_functions(skewed, as_if_large, keys):
    partition_clause = "PARTITION BY name" if keys else ""
    over_clause = f"OVER ({partition_clause} ORDER BY time, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    assert_dataframes_equal(
        with_preceding_aggregates(
            skewed,
            keys,
            ["time", "id"],
            a=total("amount"),
            b=running_max("amount"),
            c=running_last("amount"),
        ),
        extend(
            skewed,
            a=f"coalesce(sum(amount) {over_clause}, 0)",
            b=f"max(amount) {over_clause}",
            c=f"last(amount, true) {over_clause}",
        ),
    )


def test_slices_stay_balanced_under_key_and_timestamp_skew(skewed, as_if_large):
    sliced_df, slice_cnt = with_slices(skewed, ["name"], ["time", "id"])
    rows = collect_sorted_tuples(sliced_df, "name", "_slice", "_split")
    assert max(Counter(slice_id for _, slice_id, _ in rows).values()) < len(rows) / 10
    assert len({row for row in rows if row[2]}) <= 2 * slice_cnt
    slices_per_unsplit_key = Counter(
        name for name, _, is_split in set(rows) if not is_split
    )
    assert set(slices_per_unsplit_key.values()) == {1}


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(11)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((2100, leaf) for leaf in range(2000, 2100)),
        *((rng.randrange(-150, 150), rng.randrange(-150, 150)) for _ in range(170)),
        (5000, 5000),
    ]
    component_ids = {node: node for edge in edges for node in edge}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    components_df = connected_components(
        make_df(spark, [{"a": a, "b": b} for a, b in edges], "a BIGINT, b BIGINT")
    )
    assert collect_sorted_tuples(components_df) == sorted(
        pair for pair in component_ids.items() if pair[0] != pair[1]
    )
