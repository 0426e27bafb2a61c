"""Tests for the persisted mart: a hand-calculated hour, reruns, interrupted runs and late-arriving events."""

import logging

import pytest
from pyspark.sql.functions import unix_millis

from playledger.functions.times import DAY_MS, epoch_ms
from playledger.plans.dashboards import recent_hours
from playledger.plans.mart import (
    hourly_video_metrics,
    mart_concurrency,
    upsert_hourly_metrics,
)
from playledger.schemas import EVENT_LOG, METRIC_NAMES
from tests.support import assert_rows, append_input_file

NOON_MS = epoch_ms("2025-10-26 12:00")


def make_session_events(
    sessid: str, video: str, *timeline: tuple, start_ms=NOON_MS, device="tv"
) -> list[tuple]:
    """Build a synthetic session whose client clock is a day behind. Timeline entries are (ms after start, event, value)."""
    initial_values = {
        "video_id": video,
        "video_name": video.upper(),
        "uadev": device,
        "attempt": "1",
    }
    initial_events = [(0, *event) for event in initial_values.items()]
    return [
        (start_ms + offset_ms - DAY_MS, start_ms + offset_ms, sessid, *event)
        for offset_ms, *event in (*initial_events, *timeline)
    ]


def test_plays_with_microsecond_scale_or_larger_timestamps_never_overlap(
    spark, data_dir, caplog
):
    noon_micros = NOON_MS * 1000
    start_times = [
        noon_micros,
        noon_micros + 432_000_000,
        noon_micros * 1000,
        2**63 - 1,
    ]
    plays = [
        make_session_events(f"s{ms}", "film", (0, "playing", "1,1"), start_ms=ms)
        for ms in start_times
    ]
    append_input_file(data_dir, EVENT_LOG, sum(plays, []))
    columns = (unix_millis("metric_hour"), "concurrent_plays")
    in_range_rows = [(ms, 1) for ms in start_times[:2]]
    assert_rows(
        mart_concurrency(spark, data_dir).select(*columns), [*in_range_rows, (None, 1)]
    )
    assert_rows(hourly_video_metrics(spark, data_dir).select(*columns), in_range_rows)
    assert "no timestamp can hold them: 2" in caplog.text
