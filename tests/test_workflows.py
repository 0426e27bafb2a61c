"""Tests for jobs that run sequentially against the same directory. All events are synthetic."""

import json
import time
from datetime import datetime

from playledger import crosscheck
from playledger.functions.times import HOUR_MS, epoch_ms
from playledger.jobs import JOBS
from playledger.plans import estimates, mart
from playledger.schemas import EVENT_COLUMNS, EVENT_LOG, RAW_MESSAGES, REQUESTS
from playledger.sources import housekeeping
from playledger.sources.day_table import DayTable
from playledger.sources.merge import upsert
from playledger.streaming import logs as log_streams
from playledger.streaming.live_logs import maintain_live_logs
from playledger.streaming.sessions import stream_session_last_seen
from tests import odd_tables
from tests.support import (
    assert_matches_sql,
    assert_rows,
    configured,
    append_input_file,
    query_duckdb,
    create_df,
    list_parquet_files,
    collect_sorted_rows,
)
from tests.test_mart import NOON_MS, make_session_events


def publish_events(data_dir: str, events: list[tuple]) -> str:
    messages = (json.dumps(dict(zip(EVENT_COLUMNS, event))) for event in events)
    return append_input_file(
        data_dir,
        RAW_MESSAGES,
        [
            (0, offset, datetime(2025, 11, 2), message)
            for offset, message in enumerate(messages)
        ],
    )


def assert_survives_log_expiry(spark, data_dir: str, out_dir: str) -> list[tuple]:
    initial_metrics, post_cutoff_metrics = (
        collect_sorted_rows(
            query_duckdb(data_dir, crosscheck.build_reference_sql(name))
        )
        for name in ("hourly_video_metrics", "metrics_after_the_horizon")
    )
    expected = [
        row for row in initial_metrics if row[0] < datetime(2025, 11, 1, 10)
    ] + post_cutoff_metrics
    assert_rows(mart.keep_metrics_past_retention(spark, data_dir, out_dir), expected)
    return expected


def test_sample_mart_survives_log_expiry(spark, sample_dir, out_dir):
    assert_survives_log_expiry(spark, sample_dir, out_dir)


def test_sessions_spanning_retention_cutoff_keep_metrics_from_expired_events(
    spark, data_dir, out_dir
):
    start_ms = epoch_ms("2025-11-01 08:00")
    # Remap server timestamps to the hours around the retention cutoff so that rows arrive out of order across it.
    events = [
        (tsclient, start_ms + tsserver * 7_919 % (4 * HOUR_MS), *rest)
        for tsclient, tsserver, *rest in odd_tables.events()
    ]
    append_input_file(
        data_dir, EVENT_LOG, [event for i, event in enumerate(events) if i % 3]
    )
    publish_events(data_dir, [event for i, event in enumerate(events) if i % 3 < 2])
    expected = assert_survives_log_expiry(spark, data_dir, out_dir)
    assert_rows(mart.keep_metrics_past_retention(spark, data_dir, out_dir), expected)
    assert_rows(
        mart.upsert_hourly_metrics(spark, out_dir, out_dir).drop("action"), expected
    )


def test_refresh_after_rebuild_replays_topic_from_earliest_offset(
    spark, data_dir, out_dir
):
    publish_events(
        append_input_file(data_dir, EVENT_LOG, make_session_events("a", "film")),
        make_session_events("b", "film"),
    )
    jobs = (
        mart.refresh_metrics_for_new_events,
        mart.hourly_video_metrics,
        mart.refresh_metrics_for_new_events,
    )
    assert [job(spark, data_dir, out_dir).first().attempts for job in jobs] == [2, 1, 2]


def test_reassigned_session_is_removed_from_previous_video_estimate(
    spark, data_dir, out_dir
):
    estimates.approx_unique_devices_rollup(
        spark,
        append_input_file(data_dir, EVENT_LOG, make_session_events("a", "old")),
        out_dir,
    )
    append_input_file(
        data_dir, EVENT_LOG, [(NOON_MS, NOON_MS + 2 * HOUR_MS, "a", "video_id", "new")]
    )
    video_estimates_df = estimates.approx_unique_devices_rollup(
        spark, data_dir, out_dir
    ).filter("level = 'video'")
    assert_rows(video_estimates_df.select("video_id", "approx_devices"), [("new", 1)])


def test_snapshot_stays_readable_after_upsert_during_grace_period(spark, out_dir):
    table = DayTable(spark, out_dir, EVENT_LOG)
    snapshot_df = table.append(create_df(spark, EVENT_LOG, [(1, 1, "s", "e", "old")]))
    with configured(spark, trigger_seconds=1):
        upsert(
            table, create_df(spark, EVENT_LOG, [(1, 1, "s", "e", "new")]), ["sessid"]
        )
        table.purge()
    assert_rows(snapshot_df.select("value"), [("old",)])
    table.purge()
    assert len(list_parquet_files(out_dir)) == 1


def test_micro_batches_append_to_registry_until_compaction(
    spark, data_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(housekeeping, "MOST_PIECES", 3)

    def ingest_and_count_rows(arrival_ms: int, *sessids: str) -> int:
        body = json.dumps(
            [
                {"tsclient": 1, "sessid": sessid, "event": "e", "value": "v"}
                for sessid in sessids
            ]
        )
        append_input_file(
            data_dir, REQUESTS, [(arrival_ms, arrival_ms, None, None, body)]
        )
        registry_df = stream_session_last_seen(spark, data_dir, out_dir)
        assert_rows(
            registry_df, [("a", arrival_ms, arrival_ms), ("b", 1, 1), ("c", 1, 1)]
        )
        return spark.read.parquet(*registry_df.inputFiles()).count()

    assert [
        ingest_and_count_rows(1, "a", "b", "c"),
        ingest_and_count_rows(2, "a"),
        ingest_and_count_rows(3, "a"),
    ] == [3, 4, 3]


def test_stream_maintenance_purges_expired_data_from_its_log(spark, data_dir, out_dir):
    future_ms = epoch_ms("2999-01-01")
    publish_events(
        data_dir, [(1, tsserver, "s", "e", "v") for tsserver in (NOON_MS, future_ms)]
    )
    with configured(spark, upkeep_seconds=1):
        log_streams.stream_raw_to_event_log(spark, data_dir, out_dir)
    assert_rows(
        spark.read.parquet(f"{out_dir}/event_log").select("tsserver"), [(future_ms,)]
    )


def test_maintain_live_logs_is_idempotent(spark, odd_dir, out_dir):
    maintain_live_logs(spark, odd_dir, out_dir)
    assert_matches_sql(
        maintain_live_logs(spark, odd_dir, out_dir), "maintain_live_logs", odd_dir
    )
