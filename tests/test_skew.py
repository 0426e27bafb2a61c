"""Tests that chunked operators match a naive per-group computation and distribute hot keys across tasks."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    floor,
    least,
    lit,
    log2,
    shiftright,
    spark_partition_id,
    when,
)

from playledger.operators import session_hours, skew, transitions
from tests.support import assert_rows, configured

# Disable broadcast joins and partition coalescing so that plans shuffle as they would on large data.
LARGE_DATA_PLANS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def one_hot_key(spark):
    return spark.range(20_000, numPartitions=2).withColumn("key", least("id", lit(5)))


@pytest.mark.parametrize("every", [1, 17])
def test_running_aggregates_match_naive_per_group_computation(spark, every):
    rng = random.Random(every)
    rows = [
        (rng.choice("aaabc"), position, rng.choice([None, *range(-9, 9)]))
        for position in range(-150, 150)
    ]
    result_df = skew.with_running_aggregates(
        spark.createDataFrame(
            rng.sample(rows, len(rows)), "key string, place int, number bigint"
        ),
        keys=["key"],
        chunk=shiftright("place", 3),
        order=["place"],
        keep=col("place") % every == 0,
        least=(F.min, "number"),
        most=(F.max, "number"),
        summed=(F.sum, "number"),
    )

    expected = []
    for key, position, _ in rows:
        group = [
            (other_position, value)
            for other_key, other_position, value in rows
            if other_key == key and value is not None
        ]
        preceding = [
            value for other_position, value in group if other_position < position
        ]
        group_total = sum(value for _, value in group)
        expected.append(
            (
                position,
                min(preceding, default=None),
                max(preceding, default=None),
                sum(preceding),
                group_total,
            )
        )
    expected_filtered = [row for row in expected if row[0] % every == 0]
    assert_rows(
        result_df.select("place", "least", "most", "summed", "summed_overall"),
        expected_filtered,
    )


def test_percentiles_use_exact_nearest_rank(spark):
    rng = random.Random(3)
    values = sorted(
        rng.choice([0, 7, rng.randrange(-(2**63), 2**63), rng.randrange(2**18)])
        for _ in range(301)
    )
    df = spark.createDataFrame(
        [("all", value) for value in values], "key string, number bigint"
    )
    percentiles = (1, 50, 95, 100)
    result_df = skew.compute_distribution(df, ["key"], "number").agg(
        *(skew.percentile("number", p) for p in percentiles)
    )
    assert list(result_df.first()) == [
        values[-(-p * len(values) // 100) - 1] for p in percentiles
    ]


def test_running_aggregates_distribute_hot_key_across_tasks(spark, one_hot_key):
    with configured(spark, LARGE_DATA_PLANS):
        chunk = shiftright("id", 6)
        result_df = skew.with_running_aggregates(
            one_hot_key, keys=["key"], chunk=chunk, order=["id"], n=(F.sum, "id")
        )
        assert largest_task_share(result_df.filter("n >= 0")) < 0.2


def test_salted_join_distributes_hot_key_without_dropping_or_duplicating_rows(
    spark, one_hot_key
):
    lookup_df = spark.createDataFrame(
        [(0, "first"), (5, "hot"), (9, "unused")], "key bigint, name string"
    )
    with configured(spark, LARGE_DATA_PLANS):
        joined_df = skew.salted_left_join(
            one_hot_key, lookup_df, ["key"], skew.hash_salt("id")
        )
        assert largest_task_share(joined_df) < 0.2
        assert_rows(
            joined_df.groupBy("name").count(),
            [("first", 1), (None, 4), ("hot", 19_995)],
        )


def test_salt_bitmap_has_no_false_negatives_and_bounded_false_positives(spark):
    salted_df = spark.range(20_000).select(
        floor(log2(col("id") + 1)).alias("key"), skew.hash_salt("id").alias("salt")
    )
    grouped_df = salted_df.groupBy("key").agg(
        collect_set("salt").alias("salts"), skew.salt_bitmap(col("salt")).alias("seen")
    )
    for salts, candidates in grouped_df.select(
        "salts", skew.candidate_salts("seen")
    ).collect():
        assert set(salts) <= set(candidates)
        assert len(set(candidates)) == len(candidates) <= len(salts) ** 2


def get_max_task_shuffle_records(spark, job_group: str) -> int:
    """Return the maximum number of shuffle records read by any task in a completed job group."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    context.listenerBus().waitUntilEmpty()
    quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 1)
    quantiles[0] = 1.0
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    summaries = [
        context.statusStore().taskSummary(stage_id, 0, quantiles)
        for stage_id in stage_ids
    ]
    return max(
        summary.get().shuffleReadMetrics().readRecords().apply(0)
        for summary in summaries
        if summary.isDefined()
    )


@pytest.mark.parametrize(
    "operator",
    [
        session_hours.session_slices,
        transitions.session_steps,
    ],
)
def test_large_session_with_constant_client_timestamp_does_not_skew_tasks(
    spark, operator
):
    row_id, num_events = col("id"), 120_000
    event_values = {
        "seek": "9",
        "playing": "1,5",
        "bitrate": "800",
        "buffering": "40,seek",
        "error": "E1",
    }
    events_df = spark.range(num_events, numPartitions=4).select(
        when(row_id % 3 == 0, 1_000).otherwise(row_id + 1).alias("tsclient"),
        (row_id + 1).alias("tsserver"),
        when(row_id % 3 == 0, "stopped")
        .otherwise(floor(row_id / 60).cast("string"))
        .alias("sessid"),
        lit(list(event_values))[(row_id % 5).cast("int")].alias("event"),
        lit(list(event_values.values()))[(row_id % 5).cast("int")].alias("value"),
    )
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", operator.__name__)
    with configured(spark, LARGE_DATA_PLANS | {"spark.sql.shuffle.partitions": 64}):
        operator(events_df).write.format("noop").mode("overwrite").save()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert get_max_task_shuffle_records(spark, operator.__name__) < 0.05 * num_events
