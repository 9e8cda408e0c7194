"""Tests for physical plan properties that affect query scalability."""

import re
from collections import Counter

import pytest

from tests.compare import collect_sorted_tuples
from tickloom.operators.joins import (
    BROADCAST_BYTES_SETTING,
    fits_broadcast,
    join_skewed,
    join_with_adaptive_skew,
    prefilter_by_keys,
)
from tickloom.operators.lateness import with_lateness
from tickloom.plans import alerts, bars, dictionary, ingest, sketches
from tickloom.session import apply_default_conf, override_conf


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query, mode="simple"):
        query(spark, f"{data_root}/sf0.01").explain(mode)
        return capsys.readouterr().out

    return explain


def test_bars_use_partial_aggregation_and_single_shuffle(plan_of):
    for query in (bars.minute_bars, bars.candle_bars):
        assert re.findall(r"\w+Aggregate|Exchange", plan_of(query)) == [
            "HashAggregate",
            "Exchange",
            "HashAggregate",
        ]


def test_flag_filters_are_pushed_down(plan_of):
    assert "Or(EqualTo(limit_up,true),EqualTo(limit_down,true))" in plan_of(
        alerts.limit_alerts, "formatted"
    )
    assert "EqualTo(flash_crash,true)" in plan_of(alerts.flash_bursts, "formatted")


@pytest.mark.parametrize("query", [alerts.flash_bursts])
def test_window_group_limit_applies_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(query))


@pytest.mark.parametrize("query", [dictionary.enrich_bars, dictionary.unmatched_bars])
def test_large_dictionary_avoids_broadcast_and_cartesian_joins(
    plan_of, as_if_large, query
):
    assert not re.search("Broadcast|Cartesian", plan_of(query))


@pytest.mark.parametrize(
    "query",
    [
        ingest.decode_ticks,
        sketches.sketch_merge,
        alerts.flash_bursts,
        bars.smoothed_range,
    ],
)
def test_plan_avoids_python_udfs_single_partition_and_nested_loop_joins(plan_of, query):
    assert not re.search(
        "Python|Pandas|InArrow|SinglePartition|NestedLoop", plan_of(query)
    )


def test_burst_rule_sweep_shares_shuffles_and_preaggregates_before_single_partition(
    plan_of,
):
    plan = plan_of(alerts.burst_rule_sweep)
    assert re.findall(r"Exchange (\w+)", plan) == [
        "SinglePartition",
        *["hashpartitioning"] * 3,
    ]
    assert re.search(
        r"SinglePartition.*\n.*HashAggregate\(keys=\[\], functions=\[partial_", plan
    )


def test_aqe_skew_join_applies_between_aggregations_on_join_key(
    spark, as_if_large, capsys
):
    skewed_df = spark.range(300_000, numPartitions=6).selectExpr(
        "IF(id % 50 = 0, id, 0) AS contract", "rand(1) AS lots"
    )
    means_df = skewed_df.groupBy("contract").avg("lots").toDF("contract", "mean")
    result_df = (
        join_with_adaptive_skew(skewed_df, means_df, ["contract"])
        .groupBy("contract")
        .sum("lots", "mean")
    )
    size_conf_keys = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    with apply_default_conf(
        spark, {f"spark.sql.adaptive.{key}": "100k" for key in size_conf_keys}
    ):
        assert len(result_df.collect()) == 6000
    result_df.explain()
    assert "skew=true" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("how", "row_cnt"), [("inner", 5900), ("left", 6000), ("left_semi", 5900)]
)
def test_skewed_join_salts_identical_rows_without_aqe(spark, as_if_large, how, row_cnt):
    skewed_df = spark.range(6000, numPartitions=30).selectExpr(
        "IF(id % 30 = 0, id, 1) AS contract"
    )
    with override_conf(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        joined_df = join_skewed(
            skewed_df,
            spark.range(3000).selectExpr("int(id) AS contract"),
            ["contract"],
            how,
        )
        partition_sizes = Counter(
            collect_sorted_tuples(joined_df, "spark_partition_id()")
        )
    assert partition_sizes.total() == row_cnt and max(partition_sizes.values()) < 1500


def test_lateness_avoids_shuffle_for_month_of_dense_ticks(spark, capsys):
    ticks_df = spark.range(0, 30 * 86_400, 5).selectExpr(
        "id AS tick_id", "timestamp_seconds(id) AS ts", "ts AS sent_at"
    )
    with_lateness(
        ticks_df, **{f"late_{delay}": delay for delay in (0, 5, 15, 30, 60, 300, 3600)}
    ).explain()
    assert re.findall(r"\w*Exchange", capsys.readouterr().out) == ["BroadcastExchange"]


def test_prefilter_avoids_shuffle_for_large_key_set(spark, as_if_large):
    df = spark.range(1_000_000).selectExpr(
        "id AS span", "spark_partition_id() AS origin"
    )
    filtered_df = prefilter_by_keys(df, spark.range(0, 1_000_000, 10).toDF("span"))
    ((matched_cnt, false_positive_cnt, shuffled_cnt),) = collect_sorted_tuples(
        filtered_df.selectExpr("*", "spark_partition_id() AS task"),
        *(
            "count_if(span % 10 = 0)",
            "count_if(span % 10 != 0)",
            "count_if(task != origin)",
        ),
    )
    assert (matched_cnt, shuffled_cnt) == (100_000, 0) and false_positive_cnt < 3000


def test_fits_broadcast_respects_size_threshold(spark):
    df = spark.range(100).selectExpr("repeat('x', 984) AS contract")
    with apply_default_conf(spark, {BROADCAST_BYTES_SETTING: "100000"}):
        assert fits_broadcast(df) and not fits_broadcast(df, growth=2)


def test_filters_on_decoded_ticks_do_not_reparse_json(plan_of):
    plan = plan_of(
        lambda spark, data_dir: ingest.decode_ticks(spark, data_dir).where(
            "flash_crash AND price > 0"
        )
    )
    assert not re.search(r"Filter .*from_json", plan)


def test_decode_codegen_stays_below_jit_method_size_limit(plan_of):
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", plan_of(ingest.decode_dictionary, "codegen")
    )
    assert method_sizes and max(map(int, method_sizes)) < 8000
