"""Tests for counting duplicate ticks with bounded partition sizes."""

from tests.builders import at, tick, make_ticks_df
from tests.compare import collect_sorted_tuples
from tickloom.operators.feed_quality import find_duplicate_ticks
from tickloom.operators.joins import deal_by_key
from tickloom.operators.ordered import rows_per_slice


def test_task_count_scales_with_input_and_hot_key_duplicates_are_fully_counted(
    spark, as_if_large
):
    hot_key_ticks = [
        tick(0, "HOT", sent_at=at(-i), price_change_pct=(-1) ** i * 0.0)
        for i in range(200)
    ]
    ticks_df = make_ticks_df(spark, [*hot_key_ticks, *map(tick, range(200)), tick(7)])
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "resends")
    actual = collect_sorted_tuples(
        find_duplicate_ticks(ticks_df),
        "first_tick_id",
        "contract_id",
        "copy_cnt",
        "surplus_lots",
    )
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert actual == [(199, "HOT", 200, 398), (207, "A", 2, 2)]

    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup("resends")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert max(
        tracker.getStageInfo(stage_id).numTasks for stage_id in stage_ids
    ) >= ticks_df.count() / rows_per_slice(ticks_df)


def test_full_rows_are_shuffled_only_for_duplicate_ticks(
    spark, as_if_large, monkeypatch
):
    duplicates = [tick(7), tick(9, price_change_pct=-0.0), tick(9)]
    ticks_df = make_ticks_df(spark, [*map(tick, range(200)), *duplicates])
    shuffled_tick_ids = []

    def spy_deal_by_key(df, *args):
        if "price" in df.columns:
            shuffled_tick_ids.extend(collect_sorted_tuples(df, "tick_id"))
        return deal_by_key(df, *args)

    monkeypatch.setattr("tickloom.operators.feed_quality.deal_by_key", spy_deal_by_key)
    monkeypatch.setattr("tickloom.operators.joins.deal_by_key", spy_deal_by_key)
    assert collect_sorted_tuples(
        find_duplicate_ticks(ticks_df), "first_tick_id", "copy_cnt"
    ) == [(7, 2), (9, 3)]
    assert shuffled_tick_ids == [(7,), (9,), (200,), (201,), (202,)]


def test_only_hot_keys_are_split_across_partitions(spark, as_if_large):
    skewed_df = spark.range(0, 600, 1, 12).selectExpr(
        "IF(id % 2 = 0, -1, id % 100) AS key"
    )
    key_partitions_df = (
        deal_by_key(skewed_df, ["key"], 40)
        .selectExpr("key", "_hot", "spark_partition_id() AS task")
        .distinct()
    )
    assert collect_sorted_tuples(
        key_partitions_df.groupBy("key", "_hot").count().filter("count > 1"),
        "key",
        "_hot",
    ) == [(-1, True)]
