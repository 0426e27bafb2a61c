"""Edge-case tests for each job, with hand-calculated expected results. All rows are synthetic."""

import json
import math
from datetime import date, datetime, timedelta

import pytest

from playledger.functions.times import DAY_MS, MINUTE_MS
from playledger.jobs import JOBS
from playledger.schemas import EVENT_LOG, METRIC_NAMES, METRICS_HISTORY, REQUESTS
from tests.support import assert_rows, append_input_file

DAY = date(1970, 1, 1)
EPOCH = datetime(1970, 1, 1)
HOUR, WEEK = timedelta(hours=1), timedelta(days=7)
HALF_HOUR_MS = 30 * MINUTE_MS


@pytest.fixture
def run(spark, data_dir):
    return lambda job, rows, layout=EVENT_LOG: JOBS[job](
        spark, append_input_file(data_dir, layout, rows)
    )


def make_events_at(ms: int, sessid: str, **events: str) -> list[tuple]:
    return [(ms, ms, sessid, event, value) for event, value in events.items()]


def make_mart_row(
    hour: datetime, video: str, title: str = "", **metrics: float | None
) -> tuple:
    return hour, video, title or video, *map(metrics.get, METRIC_NAMES)


def make_request_body(tsclient: int, event: str, value: str) -> str:
    return json.dumps(
        [{"tsclient": tsclient, "sessid": "s", "event": event, "value": value}]
    )


def test_valid_and_malformed_requests_are_routed_to_separate_logs(
    spark, data_dir, out_dir
):
    name_event = (1783682317183, 1783682320000, "s", "video_name", "A Film")
    playing_event = (1783682318587, 1783682320002, "s", "playing", "1783682318587,5.00")
    requests = [
        (n, row[1], None, None, make_request_body(row[0], *row[3:]))
        for n, row in enumerate((name_event, playing_event))
    ]
    JOBS["gateway_route_requests"](
        spark,
        append_input_file(
            data_dir, REQUESTS, [*requests, (2, 7, None, None, "garbage")]
        ),
        out_dir,
    )
    JOBS["run_both_log_streams"](spark, out_dir, out_dir)

    assert_rows(JOBS["scan_event_log"](spark, out_dir), [name_event, playing_event])
    envelope = '{"tsclient":7,"tsserver":7,"sessid":"MALFORMED_JSON_ERROR","event":"MALFORMED","value":"garbage"}'
    assert_rows(JOBS["scan_invalid_log"](spark, out_dir), [("MALFORMED", envelope)])


def test_route_counts_and_resend_rates(spark, run, data_dir):
    valid_body = make_request_body(1, "e", "v")
    requests = [
        (1, 5, None, "A/1 x", valid_body),
        (2, 5, None, "B/2", valid_body),
        (3, 6, None, "", "[]"),
        (4, 7, None, None, None),
    ]
    expected = [
        ("raw", None, 2, 2, 2 * len(valid_body)),
        ("dlq", "EMPTY_BATCH", 1, 1, 2),
        ("dlq", "MALFORMED_JSON", 1, 1, 0),
    ]
    assert_rows(run("route_counts", requests, REQUESTS), expected)
    expected = [
        (DAY, "A/1", 1, 0, 0.0, 0),
        (DAY, "B/2", 1, 1, 1.0, len(valid_body)),
        (DAY, "unknown", 1, 0, 0.0, 0),
    ]
    assert_rows(JOBS["resend_rate_by_player"](spark, data_dir), expected)


def test_schema_drift_counts_every_key_of_every_record(run):
    bodies = [
        '[{"TsClient":1,"TsClient":2,"x ":{"y":1}},5]',
        r'[{"TsClient":1e0,"x ":null}]',
        '[{"a":1},]',
    ]
    drift_df = run(
        "request_schema_drift",
        [(n, n, None, None, body) for n, body in enumerate(bodies)],
        REQUESTS,
    )
    assert_rows(
        drift_df.drop("player"),
        [
            ("TsClient", "integer", True, 2, 1, 0, 0),
            ("TsClient", "number", True, 1, 1, 1, 1),
            ("x ", "object", False, 1, 1, 0, 0),
            ("x ", "null", False, 1, 1, 1, 1),
        ],
    )


def test_error_context_uses_strictly_earlier_rows_and_one_minute_stall_window(run):
    rows = make_events_at(
        39_999, "s", buffering="1,seek", bitrate="800", playing="x"
    ) + make_events_at(40_000, "s", buffering="20,seek")
    rows += make_events_at(
        100_000, "s", error=" E", buffering="300,seek", bitrate="1", playing="1,1"
    ) + make_events_at(5, "t", error="F")
    expected = [
        ("s", 100_000, 100_000, " E", 800.0, 60_001, 1, 20),
        ("t", 5, 5, "F", None, None, 0, 0),
    ]
    assert_rows(run("error_context", rows), expected)


def test_plays_sharing_a_boundary_millisecond_are_concurrent(run):
    rows = (
        make_events_at(10, "a", playing="")
        + make_events_at(500, "a", pause="")
        + make_events_at(500, "b", playing="")
        + make_events_at(120_000, "b", pause="")
    )
    minutes = [EPOCH + timedelta(minutes=n) for n in range(3)]
    expected = [
        (minutes[0], 2, 2, 2, 500),
        (minutes[1], 0, 1, 1, 60_000),
        (minutes[2], 0, 1, 1, 120_000),
    ]
    assert_rows(run("platform_concurrency_by_minute", rows), expected)


def test_visits_and_video_transitions_allow_gaps_up_to_thirty_minutes(
    spark, run, data_dir
):
    rows = make_events_at(
        1, "a", uadev="tv", video_id="x", playing="1,2.5"
    ) + make_events_at(1 + HALF_HOUR_MS, "b", uadev="tv", video_id="y")
    rows += make_events_at(2 + 2 * HALF_HOUR_MS, "c", uadev="tv", video_id="z")
    expected = [
        ("tv", 1, 1_800_001, 2, 2, 2.5),
        ("tv", 3_600_002, 3_600_002, 1, 1, 0.0),
    ]
    assert_rows(run("device_visits", rows), expected)
    assert_rows(JOBS["next_videos_watched"](spark, data_dir), [("x", 1, "y", 1, 1.0)])


def test_bitrate_applies_only_to_later_playing_events(run):
    rows = make_events_at(
        1, "s", video_id="x", bitrate="8000", playing="1,30"
    ) + make_events_at(2, "s", bitrate="1", playing="2,600")
    assert_rows(
        run("delivered_volume_by_video", rows), [(DAY, "x", 10.0, 0.5, 0.6, 8000.0)]
    )


def test_incident_reports_only_the_most_general_root_cause(run):
    sessions = [
        ("x", "1", True),
        ("x", "2", True),
        ("x", "1", False),
        ("x", "2", False),
        ("y", "1", False),
    ]
    rows = []
    for i, (video, network, has_error) in enumerate([*sessions, ("y", "2", False)]):
        rows += make_events_at(
            1, f"s{i}", video_id=video, uadev="P/1 (tv)", geoip=f"10.0.{network}.7"
        )
        rows += make_events_at(2, f"s{i}", error="E") if has_error else []
    assert_rows(run("incident_root_causes", rows), [(DAY, "x", None, None, 4, 2, 1.5)])


def test_anomaly_requires_twelve_baseline_hours_within_thirty_days(run):
    def make_hourly_row(video: str, hour: int, ratio: float) -> tuple:
        return make_mart_row(
            EPOCH + hour * HOUR, video, active_plays=1, rebuffering_ratio=ratio
        )

    rows = [
        make_hourly_row(video, hour, hour % 2 / 4)
        for video in "xy"
        for hour in range(12)
    ]
    stddev = math.sqrt(12 / 11) / 8
    expected = [
        (EPOCH + timedelta(days=30), "x", 1.0, 12, 0.125, stddev, 0.875 / stddev)
    ]
    assert_rows(
        run(
            "rebuffering_anomalies",
            [*rows, make_hourly_row("x", 720, 1), make_hourly_row("y", 721, 1)],
            METRICS_HISTORY,
        ),
        expected,
    )


def test_clock_offset_ignores_lags_more_than_a_week_lower(run):
    week_ms = 7 * DAY_MS
    rows = [(1, 1 + lag, "s", "e", "") for lag in (0, week_ms, week_ms + 1)] + [
        (2**63 - 1, 1, "s", "e", "")
    ]
    expected = [
        (0, 1, 0),
        (0, 1, week_ms),
        (week_ms, week_ms + 1, 1),
        (2 - 2**63, 1, 0),
    ]
    assert_rows(
        run("correct_client_clocks", rows).select(
            "clock_offset_ms", "corrected_ms", "delay_ms"
        ),
        expected,
    )


def test_top_ten_play_share_is_relative_to_all_played_videos(run):
    rows = [make_mart_row(EPOCH, video, plays=1) for video in "abcdefghijk"] + [
        make_mart_row(EPOCH, "n", plays=-1)
    ]
    rows += [
        make_mart_row(EPOCH, "z", "old", plays=5),
        make_mart_row(EPOCH + HOUR, "z", "new", plays=4, total_minutes=2.5),
    ]
    tied_rows = [
        (DAY, position, video, video, 1, 0.0, 0.05)
        for position, video in enumerate("abcdefghi", 2)
    ]
    assert_rows(
        run("top_videos_per_day", rows, METRICS_HISTORY),
        [(DAY, 1, "z", "new", 9, 2.5, 0.45), *tied_rows],
    )


def test_week_start_is_inclusive_and_tied_videos_share_a_rank(run):
    end = datetime(2025, 10, 26, 12)
    rows = [
        make_mart_row(end - WEEK, "x", plays=6),
        make_mart_row(end - WEEK - HOUR, "x", plays=4),
        make_mart_row(end - HOUR, "z"),
    ]
    rows += [
        make_mart_row(end - 2 * WEEK, "y", plays=4),
        make_mart_row(end, "w", plays=9),
    ]
    expected = [
        ("x", 6, 4, 0.5, 1, 1, 0),
        ("y", 0, 4, -1.0, 2, 1, -1),
        ("z", 0, 0, None, 2, 3, 1),
    ]
    assert_rows(run("weekly_video_movers", rows, METRICS_HISTORY), expected)


def test_one_minute_threshold_uses_exact_watch_time_sum(spark, run, data_dir):
    rows = make_events_at(
        1, "a", video_id="x", attempt="1", playing="1,59.9"
    ) + make_events_at(2, "a", playing="2,0.1", ended="")
    rows += make_events_at(
        1, "b", video_id="x", attempt="1", playing="1,59.999999", ended=""
    )
    rows += make_events_at(1, "c", video_id="x", attempt="1") + make_events_at(
        1, "d", video_id="x", playing="unreadable"
    )
    assert_rows(run("playback_funnel", rows), [(DAY, "x", 3, 2, 1, 1, 1 / 3)])
    zero_retention_rows = [
        ("x", minute, 0, 0.0) for minute in (2, 5, 10, 20, 30, 45, 60, 90, 120)
    ]
    assert_rows(
        JOBS["watch_time_retention_curve"](spark, data_dir),
        [("x", 0, 3, 1.0), ("x", 1, 1, 1 / 3), *zero_retention_rows],
    )


def test_startup_time_is_valid_from_zero_to_one_day_and_slow_above_two_seconds(run):
    rows = []
    for startup_ms in (-1, 0, 2_000, 2_001, DAY_MS, DAY_MS + 1):
        rows += [
            *make_events_at(10, f"s{startup_ms}", video_id="x", attempt="1"),
            (10 + startup_ms, 10, f"s{startup_ms}", "playing", ""),
        ]
    assert_rows(
        run("startup_percentiles", rows), [(DAY, "x", 4, 2_000, DAY_MS, DAY_MS, 0.5)]
    )


def test_device_counts_as_returning_only_with_a_new_session(run):
    rows = (
        make_events_at(1, "a", uadev="tv")
        + make_events_at(2, "b", uadev="tv")
        + make_events_at(2 * DAY_MS, "c", uadev="tv")
    )
    rows += (
        make_events_at(DAY_MS - 1, "d", uadev="pad")
        + make_events_at(DAY_MS, "d", playing="")
        + make_events_at(2 * DAY_MS, "e", uadev="box")
    )
    expected = [
        (DAY, 0, 2, 2, 1.0),
        (DAY, 2, 1, 2, 0.5),
        (date(1970, 1, 3), 0, 1, 1, 1.0),
    ]
    assert_rows(run("device_return_cohorts", rows), expected)


def test_error_codes_rank_by_sessions_and_later_playback_determines_phase(run):
    rows = (
        make_events_at(1, "a", error="E") * 2
        + make_events_at(2, "a", error="E")
        + make_events_at(3, "a", error="E")
        + make_events_at(1, "b", error="")
    )
    rows += make_events_at(1, "c", error="E") + make_events_at(2, "c", playing="")
    expected = [(DAY, "start", "", 1, 1, 0.25, 1), (DAY, "start", "E", 3, 1, 0.75, 2)]
    assert_rows(
        run("error_code_breakdown", rows),
        [*expected, (DAY, "playback", "E", 1, 1, 1.0, 1)],
    )


def test_last_bitrate_applies_until_the_last_event(run):
    bitrate_by_time = {10: "100", 20: "400", 25: "400.0", 30: "-1", 40: "200"}
    rows = [
        row
        for ms, kbps in bitrate_by_time.items()
        for row in make_events_at(ms, "s", bitrate=kbps)
    ]
    rows += make_events_at(50, "s", pause="") + make_events_at(1, "t", bitrate="7")
    assert_rows(
        run("session_bitrate_profile", rows),
        [("s", 4, 100.0, 1, 1, 275.0), ("t", 1, 7.0, 0, 0, None)],
    )


def test_out_of_order_detection_ignores_order_within_a_request(run):
    rows = [
        (*timestamps, "s", "e", "")
        for timestamps in ((100, 1), (50, 1), (70, 2), (100, 3), (99, 3))
    ]
    assert_rows(
        run("out_of_order_sessions", rows + make_events_at(1, "t", pause="")),
        [("s", 5, 2, 30)],
    )


def test_event_is_late_only_when_lag_exceeds_ten_minutes(run):
    rows = [
        (1_000_000 - lag, 1_000_000, "s", "e", "")
        for lag in (-1, 0, 0, 600_000, 600_001)
    ]
    assert_rows(
        run("ingest_lag_by_hour", rows),
        [(EPOCH, 4, 1, 1, 0, 600_001, 600_001, 600_001)],
    )


def test_boundary_rebuffering_ratio_falls_into_the_higher_bucket(run):
    rows = make_events_at(1, "a", playing="1,60", ended="") + make_events_at(
        1, "b", playing="1,99", buffering="999,seek"
    )
    rows += make_events_at(
        1, "c", playing="1,99", buffering="1000,seek"
    ) + make_events_at(1, "d", playing="1,0", buffering="5,seek")
    rows += make_events_at(1, "e", playing="1,57", buffering="3000,seek", error="E")
    expected = [
        ("none", 1, 1.0, 1.0, 0.0),
        ("low", 1, 1.65, 0.0, 0.0),
        ("medium", 1, 1.65, 0.0, 0.0),
    ]
    assert_rows(
        run("engagement_by_rebuffering", rows), [*expected, ("high", 1, 0.95, 0.0, 1.0)]
    )
