"""Tests that streaming output is unaffected by arrival order, batch boundaries, failures and restarts."""

import logging
import threading
import time

import pytest
from pyspark.errors import StreamingQueryException

from playledger.jobs import JOBS
from playledger.schemas import DLQ_MESSAGES, EVENT_LOG, RAW_MESSAGES, REQUESTS
from playledger.settings import Settings
from playledger.sources.day_table import DayTable
from playledger.sources.folders import Folder
from playledger.streaming import runner
from playledger.streaming.logs import run_both_log_streams, stream_raw_to_event_log
from playledger.streaming.sessions import (
    SESSION_GAP_MS,
    stream_session_activity,
    stream_startup_times,
)
from tests import odd_tables, plain_rules
from tests.support import (
    assert_matches_sql,
    assert_rows,
    configured,
    append_input_file,
    fail_after,
)

# Maps each stream to its inputs and the table after whose update a failure is injected.
STREAMS = {
    "gateway_route_requests": ([REQUESTS], None),
    "requests_to_hourly_metrics": ([REQUESTS], "event_log"),
    "stream_raw_to_event_log": ([RAW_MESSAGES], "event_log"),
    "stream_dlq_to_invalid_log": ([DLQ_MESSAGES], "invalid_event_log"),
    "run_both_log_streams": ([RAW_MESSAGES, DLQ_MESSAGES], "invalid_event_log"),
    "stream_dedupe_events": ([RAW_MESSAGES], "distinct_events"),
    "stream_hourly_event_counts": ([RAW_MESSAGES], "hourly_event_counts"),
    "stream_reject_rate_alerts": ([RAW_MESSAGES, DLQ_MESSAGES], "reject_rates"),
    "stream_session_last_seen": ([REQUESTS], "session_registry"),
    "stream_session_activity": ([EVENT_LOG], "session_activity"),
    "stream_startup_times": ([EVENT_LOG], "startup_times"),
    "stream_live_viewers": ([EVENT_LOG], "viewing_events"),
    "stream_hourly_video_metrics": ([RAW_MESSAGES], "session_slices"),
}


def fail_after_update_of(monkeypatch, table_name: str | None) -> list:
    def is_target_table(folder: Folder, *_) -> bool:
        return folder.path.endswith(f"/{table_name}")

    return fail_after(monkeypatch, Folder, "publish_text", is_target_table)


def test_restarts_three_times_with_ten_second_delay_then_raises(
    spark, odd_dir, out_dir, monkeypatch
):
    delays, original_sleep = [], time.sleep

    def fake_sleep(seconds: float) -> None:
        is_main_thread = threading.current_thread() is threading.main_thread()
        return delays.append(seconds) if is_main_thread else original_sleep(seconds)

    monkeypatch.setattr(runner.time, "sleep", fake_sleep)
    fail_after(
        monkeypatch,
        DayTable,
        "purge",
        lambda table: table.layout is EVENT_LOG,
        times=99,
    )
    default_restart_config = configured(spark, restarts=Settings().restarts)
    with default_restart_config, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        run_both_log_streams(spark, odd_dir, out_dir)
    assert delays == [10, 10, 10]
    assert not spark.streams.active


def test_undecodable_messages_are_counted(spark, odd_dir, caplog):
    decode_results = [
        plain_rules.decode(message) for *_, message in odd_tables.raw_messages()
    ]
    expected_counts = {
        "received": len(decode_results),
        "undecodable": sum(isinstance(result, str) for result in decode_results),
    }
    with caplog.at_level(logging.INFO, "playledger"):
        stream_raw_to_event_log(spark, odd_dir)
    assert str(expected_counts) in caplog.text


@pytest.mark.parametrize("job", ["gateway_route_requests", "ingest_requests_to_logs"])
def test_rejected_requests_are_counted(spark, odd_dir, caplog, job):
    reject_codes = [
        plain_rules.validate_body(body)[0] for *_, body in odd_tables.requests()
    ]
    with caplog.at_level(logging.INFO, "playledger"):
        JOBS[job](spark, odd_dir)
    assert (
        str(
            {
                "received": len(reject_codes),
                "rejected": len(reject_codes) - reject_codes.count(None),
            }
        )
        in caplog.text
    )


def test_late_event_merges_session_windows_across_midnight(spark, data_dir, out_dir):
    midnight_ms = odd_tables.START_MS

    def ingest_and_sessionize(*offsets_ms: int):
        append_input_file(
            data_dir,
            EVENT_LOG,
            [(0, midnight_ms + ms, "s", "error", "") for ms in offsets_ms],
        )
        return stream_session_activity(spark, data_dir, out_dir).select(
            "start_ms", "last_ms", "events"
        )

    assert (
        ingest_and_sessionize(
            -SESSION_GAP_MS, SESSION_GAP_MS, 2 * SESSION_GAP_MS + 1
        ).count()
        == 3
    )
    assert ingest_and_sessionize().count() == 3
    isolated_ms = midnight_ms + 2 * SESSION_GAP_MS + 1
    assert_rows(
        ingest_and_sessionize(0),
        [
            (midnight_ms - SESSION_GAP_MS, midnight_ms + SESSION_GAP_MS, 3),
            (isolated_ms, isolated_ms, 1),
        ],
    )


def test_session_streams_support_topic_source(spark, odd_dir, data_dir):
    decode_results = [
        plain_rules.decode(message) for *_, message in odd_tables.raw_messages()
    ]
    append_input_file(
        data_dir,
        EVENT_LOG,
        [result for result in decode_results if isinstance(result, tuple)],
    )
    assert_matches_sql(
        stream_startup_times(spark, odd_dir, source="topic"),
        "stream_startup_times",
        data_dir,
    )
