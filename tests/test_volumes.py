"""Tests for shuffle volume, storage footprint and per-task load. All events are synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, spark_partition_id

from playledger.functions.times import DAY_MS
from playledger.operators import logs, session_hours, skew
from playledger.plans import mart
from playledger.schemas import EVENT_LOG
from playledger.sources import merge
from playledger.sources.day_table import DayTable
from playledger.sources.inputs import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows,
    configured,
    append_input_file,
    list_parquet_files,
    get_shuffle_keys,
)
from tests.test_mart import NOON_MS, make_session_events
from tests.test_skew import LARGE_DATA_PLANS, get_max_task_shuffle_records
from tests.test_workflows import publish_events


@pytest.fixture
def odd_log(spark, odd_dir):
    return read_table(spark, odd_dir, EVENT_LOG)


@pytest.fixture
def short_sessions(spark):
    row_id = col("id")
    return spark.range(6_000, numPartitions=2).select(
        (row_id + 1).alias("tsclient"),
        (row_id + 9 - row_id % 2 * 5).alias("tsserver"),
        floor(row_id / 10).cast("string").alias("sessid"),
        lit(["playing", "bitrate", "video_id"])[(row_id % 3).cast("int")].alias(
            "event"
        ),
        lit(["1,5", "800", "film"])[(row_id % 3).cast("int")].alias("value"),
    )


@pytest.fixture
def crowds(monkeypatch):
    """Lower the skew threshold so that groups of more than five rows are too large for one task."""
    monkeypatch.setattr(skew, "FEW_ROWS", 5)
    monkeypatch.setattr(skew, "_GROUPS_PER_TASK", 10**6)


def test_deduplication_uses_single_shuffle(short_sessions):
    assert get_shuffle_keys(logs.deduplicate_events(short_sessions)) == [
        ["sessid", "span"]
    ]


def count_rows_per_partition(df) -> list[int]:
    return [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]


def test_chunked_scan_scales_partition_count_to_bound_partition_size(
    spark, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 500)
    df = spark.range(16_000).withColumn("key", col("id") % 2)
    partition_sizes = count_rows_per_partition(
        skew.with_running_aggregates(
            df, keys=["key"], order=["id"], n=(F.sum, "id")
        ).filter("n >= 0")
    )
    assert sum(partition_sizes) == 16_000 and max(partition_sizes) < 1_200


def test_unskewed_slices_are_aggregated_with_single_shuffle(short_sessions):
    assert get_shuffle_keys(session_hours.session_slices(short_sessions)) == [
        ["sessid", "slice"]
    ]


@pytest.mark.usefixtures("crowds")
def test_skewed_slices_are_redistributed_without_changing_mart(spark, odd_log, odd_dir):
    shuffle_keys = get_shuffle_keys(session_hours.session_slices(odd_log))
    assert [len(key) for key in shuffle_keys[:3]] == [5, 3, 3] and min(
        map(len, shuffle_keys)
    ) == 2
    assert shuffle_keys.index(["sessid", "tsclient"]) + 1 == shuffle_keys.index(
        ["sessid", "slice"]
    )
    assert_matches_sql(
        mart.hourly_video_metrics(spark, odd_dir), "hourly_video_metrics", odd_dir
    )


def test_anti_join_avoids_shuffling_unmatched_rows(spark):
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "unmatched")
    with configured(spark, LARGE_DATA_PLANS):
        unmatched_rows = merge.matching(
            spark.range(20_000), ["id"], spark.range(10), "left_anti"
        ).collect()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert sorted(row.id for row in unmatched_rows) == list(range(10, 20_000))
    assert get_max_task_shuffle_records(spark, "unmatched") < 50


@pytest.mark.parametrize("words", [1, 1 << 19])
def test_key_matching_is_exact_regardless_of_key_type_or_bitmap_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(merge, "_BITMAP_WORDS", words)
    stored_rows = [(None,), *zip(range(300))] * 2
    lookup_keys = [(None,), *zip(range(0, 400, 7))] * 2
    stored_df = spark.createDataFrame(stored_rows, "id bigint")
    keys_df = spark.createDataFrame(lookup_keys, "id int")
    assert_rows(
        merge.matching(stored_df, ["id"], keys_df, "left_semi"),
        [row for row in stored_rows if row in lookup_keys],
    )
    assert_rows(
        merge.matching(stored_df, ["id"], keys_df, "left_anti"),
        [row for row in stored_rows if row not in lookup_keys],
    )


def test_only_retained_partitions_are_compacted_and_sorted(
    spark, data_dir, out_dir, monkeypatch
):
    old_events = make_session_events("a", "film")
    recent_events = make_session_events("b", "film", start_ms=NOON_MS + 8 * DAY_MS)
    publish_events(
        append_input_file(data_dir, EVENT_LOG, recent_events + old_events), []
    )
    original_expire = mart.expire
    events_before_expiry = []
    input_order = [event for _, _, _, event, _ in old_events]

    def read_events_per_file() -> list[list[str]]:
        return [
            pq.read_table(file)["event"].to_pylist()
            for file in list_parquet_files(f"{out_dir}/{EVENT_LOG.name}")
        ]

    def expire_spy(*args):
        events_before_expiry.extend(read_events_per_file())
        original_expire(*args)

    monkeypatch.setattr(mart, "expire", expire_spy)
    assert_rows(
        mart.keep_metrics_past_retention(spark, data_dir, out_dir).select("attempts"),
        [(1,), (1,)],
    )
    assert events_before_expiry == [
        input_order,
        input_order,
    ] and read_events_per_file() == [sorted(input_order)]
    assert DayTable(spark, out_dir, EVENT_LOG).version().scattered_days == []
