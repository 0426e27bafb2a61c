"""Compare estimates with exact results on synthetic logs large enough to exceed sketch capacity."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest

from playledger.functions.times import DAY_MS, HOUR_MS
from playledger.plans import estimates
from playledger.schemas import EVENT_LOG
from tests.support import configured, append_input_file

# Rows that every estimate must exclude because they lack a timestamp or session ID.
UNUSABLE_EVENTS = [
    (tsclient, tsserver, sessid, event, value)
    for tsclient, tsserver, sessid in [(1, 0, "odd"), (1, 1, "")]
    for event, value in [("video_id", "odd"), ("uadev", "odd"), ("buffering", "5,odd")]
]


def epoch_ms_to_date(ms: int) -> date:
    return date(1970, 1, 1) + timedelta(days=ms // DAY_MS)


@pytest.fixture(scope="module")
def viewings() -> list[tuple[int, str, str]]:
    """Return (timestamp, video, device) for each session. The first video has about half of the sessions."""
    rng = random.Random(1)
    return [
        (
            1 + rng.randrange(48) * HOUR_MS,
            f"v{int(rng.paretovariate(1)) % 60}",
            f"d{rng.randrange(90_000)}",
        )
        for _ in range(120_000)
    ]


def make_event_log(viewings) -> list[tuple]:
    metadata_events = [
        (1, ms, f"s{ms}-{i}", event, value)
        for i, (ms, video, device) in enumerate(viewings)
        for event, value in [("video_id", video), ("uadev", device)]
    ]
    incomplete_sessions = [
        (1, 1, "no device", "video_id", "v1"),
        (1, 1, "no video", "uadev", "d1"),
    ]
    return (
        metadata_events + metadata_events[:500] + incomplete_sessions + UNUSABLE_EVENTS
    )


def test_device_counts_at_all_rollup_levels_persist_after_events_expire(
    spark, tmp_path, out_dir, viewings
):
    for name, batch in {
        "expired": viewings[:70_000],
        "kept": viewings[50_000:],
    }.items():
        data_dir = append_input_file(tmp_path / name, EVENT_LOG, make_event_log(batch))
        result_df = estimates.approx_unique_devices_rollup(spark, data_dir, out_dir)

    exact_devices = defaultdict(set)
    for ms, video, device in viewings:
        day = epoch_ms_to_date(ms)
        exact_devices["total", None, None].add(device)
        for key in [
            ("day_video", day, video),
            ("day", day, None),
            ("video", None, video),
        ]:
            exact_devices[key].add(device)
    rows = result_df.collect()
    assert Counter(row[:3] for row in rows) == Counter(exact_devices.keys())
    for row in rows:
        assert row.approx_devices == pytest.approx(
            len(exact_devices[row[:3]]), rel=0.05, abs=2
        )


def test_audience_overlap_of_top_videos_is_within_tolerance(spark, data_dir, viewings):
    rows = estimates.approx_audience_overlap(
        spark, append_input_file(data_dir, EVENT_LOG, make_event_log(viewings))
    ).collect()

    audiences = defaultdict(set)
    session_counts = Counter(video for _, video, _ in viewings)
    for _, video, device in viewings:
        audiences[video].add(device)
    top_videos = sorted(
        session_counts, key=lambda video: (-session_counts[video], video)
    )[:50]
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(top_videos), 2))
    for row in rows:
        a = audiences[row.video_a]
        b = audiences[row.video_b]
        intersection_size = len(a & b)
        union_size = len(a) + len(b) - intersection_size
        assert row[2:] == pytest.approx(
            (union_size, intersection_size), abs=max(2, 0.05 * union_size)
        )


def test_stall_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    rng = random.Random(2)
    stalls = [
        (rng.randrange(1, 2 * DAY_MS), "connection", int(rng.lognormvariate(6, 2)))
        for _ in range(60_000)
    ]
    stalls += [
        (1, "seek", 7),
        *[(1, "decoder", duration) for duration in (0, 0, 0, 5, 999_999_999)],
    ]
    events = [
        (1, ms, f"s{i}", "buffering", f"{duration},{cause}")
        for i, (ms, cause, duration) in enumerate(stalls)
    ]
    malformed_events = [
        (1, 1, "s", "buffering", value) for value in ("-1,seek", "5,Seek", "5", "")
    ]
    quantiles_df = estimates.approx_stall_quantiles(
        spark,
        append_input_file(
            data_dir, EVENT_LOG, events * 2 + malformed_events + UNUSABLE_EVENTS
        ),
    )

    exact_durations = defaultdict(list)
    for ms, cause, duration in sorted(stalls, key=lambda stall: stall[2]):
        exact_durations[epoch_ms_to_date(ms), cause].append(duration)
    for row in quantiles_df.collect():
        durations = exact_durations.pop((row.day, row.cause))
        assert row.stalls == len(durations)
        for quantile, estimate in zip((0.5, 0.95, 0.99), row[3:], strict=True):
            ranks = range(
                bisect_left(durations, estimate) + 1,
                bisect_right(durations, estimate) + 1,
            )
            assert any(
                abs(rank - quantile * row.stalls) <= 0.005 * row.stalls + 1
                for rank in ranks
            )
    assert not exact_durations


@pytest.mark.parametrize("batch_rows", [500, 10_000])
def test_heavy_sessions_are_detected_whether_bursty_or_sparse(
    spark, data_dir, batch_rows
):
    rng = random.Random(3)
    sessids = (
        ["hot"] * 13_000
        + ["thin"] * 400
        + ["light"] * 199
        + [f"s{i}" for i in range(26_001)]
    )
    rng.shuffle(sessids)
    rows = [(0, 1, sessid, "e", "") for sessid in sessids + ["burst"] * 400] + [
        (0, DAY_MS, "only", "e", "")
    ]
    append_input_file(data_dir, EVENT_LOG, rows + UNUSABLE_EVENTS)
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        heavy_sessions = estimates.approx_heavy_sessions(spark, data_dir).collect()

    exact_counts = {
        "hot": (13_000, 40_000),
        "thin": (400, 40_000),
        "burst": (400, 40_000),
        "only": (1, 1),
    }
    assert sorted(row.sessid for row in heavy_sessions) == sorted(exact_counts)
    for row in heavy_sessions:
        session_rows, day_rows = exact_counts[row.sessid]
        assert (
            row.day_rows == day_rows
            and abs(row.approx_rows - session_rows) <= 0.005 * day_rows
        )
