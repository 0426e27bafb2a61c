"""The hourly mart: 17 audience and playback-quality metrics per hour and video.

:func:`compute_hourly_metrics` aggregates all of them from :mod:`~playledger.operators.session_hours`.
The other functions each compute one family of metrics directly from the event log, using the same
definitions and reading only the events they need.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    when,
    zeroifnull,
)

from playledger.functions import times
from playledger.functions.arithmetic import ratio, total, rounded_mean
from playledger.functions.times import HOUR_MS
from playledger.functions.values import MILLION
from playledger.operators import sessions
from playledger.operators.intervals import peak_overlap, periods_touched
from playledger.operators.session_hours import (
    MEASUREMENTS,
    with_session_milestones,
    server_hour,
    with_contributions,
    fill_silent_hours,
)
from playledger.operators.timelines import resumed_seeks
from playledger.schemas import (
    MART_COLUMNS,
    MART_KEY,
    MAX_VIDEO_ID_LENGTH,
    MAX_VIDEO_NAME_LENGTH,
)


def _count_outcome(outcome: str) -> Column:
    return count_if(col("outcome") == outcome)


def _mean_measurement(measure: str) -> Column:
    return ratio(F.sum(f"{measure}_millionths") / MILLION, F.sum(f"{measure}_reports"))


def _rebuffering_ratio(stall_ms_col: str) -> Column:
    return ratio(F.sum(stall_ms_col), sessions.total_screen_ms()).cast("float")


# Aggregate expressions over session hours for the metrics derived from sums and counts.
_METRICS: dict[str, Callable[[], Column]] = {
    "attempts": lambda: total("attempts"),
    "plays": lambda: count_if("began"),
    "active_plays": lambda: count("start_ms"),
    "ended_plays": lambda: count_if("ended"),
    "total_minutes": lambda: sessions.total_watched_seconds() / 60,
    "minutes_ended_play": lambda: zeroifnull(avg("ended_micros")) / MILLION / 60,
    "video_startup_time_avg_ms": lambda: rounded_mean(
        F.sum("startup_ms"), count("startup_ms")
    ),
    "video_restart_time_avg_ms": lambda: rounded_mean(
        F.sum("restart_ms"), F.sum("restarts")
    ),
    "video_start_failures": lambda: _count_outcome("start_failure"),
    "video_playback_failures": lambda: _count_outcome("playback_failure"),
    "exit_before_video_start": lambda: _count_outcome("exit_before_start"),
    "average_bitrate_kbps": lambda: _mean_measurement("bitrate"),
    "rebuffering_ratio": lambda: _rebuffering_ratio("stall_ms"),
    "connection_induced_rebuffering_ratio": lambda: _rebuffering_ratio(
        "connection_stall_ms"
    ),
    "average_frame_rate": lambda: _mean_measurement("frame_rate").cast("float"),
}


def _metric_columns(*names: str) -> list[Column]:
    return [_METRICS[name]().alias(name) for name in names]


def _unique_devices() -> Column:
    return count_distinct("uadev").alias("unique_devices")


def _video_name() -> Column:
    return F.max("video_name").alias("video_name")


def _compute_peak_concurrency(session_hours: DataFrame) -> DataFrame:
    peaks = peak_overlap(session_hours.filter(isnotnull("start_ms")), MART_KEY)
    return peaks.select(*MART_KEY, col("peak").cast("int").alias("concurrent_plays"))


def constraint_violation() -> Column:
    """Return the first video ID or name constraint that a row violates, or null if it is valid."""
    return (
        when(coalesce("video_id", lit("")) == "", "NO_VIDEO_ID")
        .when(length("video_id") > MAX_VIDEO_ID_LENGTH, "VIDEO_ID_TOO_LONG")
        .when(isnull("video_name"), "NO_VIDEO_NAME")
        .when(length("video_name") > MAX_VIDEO_NAME_LENGTH, "VIDEO_NAME_TOO_LONG")
    )


def compute_hourly_metrics(session_hours: DataFrame) -> DataFrame:
    """Aggregate session hours into mart rows per hour and video. The input is scanned three times.

    ``sessions`` is the row's session count, and ``reason`` is the constraint it violates, if any.
    Hours outside the supported timestamp range are dropped.
    """
    groups = session_hours.groupBy(MART_KEY)
    totals = groups.agg(count("*").alias("sessions"), *_metric_columns(*_METRICS))
    # The distinct count shuffles one row per device. Run it separately to keep the totals out of that shuffle.
    device_counts = groups.agg(_video_name(), _unique_devices())
    joined = totals.join(device_counts, MART_KEY).join(
        _compute_peak_concurrency(session_hours), MART_KEY, "left"
    )
    return joined.fillna({"concurrent_plays": 0}).select(
        *MART_COLUMNS, "sessions", constraint_violation().alias("reason")
    )


def _join_attributes(
    session_hours: DataFrame, events: DataFrame, *attributes: str
) -> DataFrame:
    """Join the given attributes onto session hours, dropping sessions that are missing any of them."""
    return session_hours.join(
        sessions.get_attributes(events, *attributes).dropna(), "sessid"
    )


def _summarize_session_hours(events: DataFrame, agg_names: Sequence[str]) -> DataFrame:
    return _join_attributes(
        with_session_milestones(sessions.summarize(events, agg_names, server_hour())),
        events,
        "video_id",
    )


def _explode_active_hours(events: DataFrame) -> DataFrame:
    plays = sessions.build_profiles_with_video(
        events, "play_server_ms", "last_server_ms"
    ).filter(sessions.played())
    intervals = plays.withColumns(
        {"start_ms": sessions.play_start_ms(), "end_ms": sessions.play_end_ms()}
    )
    return with_contributions(
        intervals.withColumn("hour_ms", explode(periods_touched(HOUR_MS))),
        "start_ms",
        "end_ms",
    )


def count_plays(events: DataFrame) -> DataFrame:
    """Count attempts, started plays and ended plays."""
    session_hours = _summarize_session_hours(
        events, ["attempts", "play_server_ms", "ended_server_ms"]
    )
    contributions = with_contributions(session_hours, "began", "ended")
    counts = contributions.groupBy(MART_KEY).agg(
        *_metric_columns("attempts", "plays", "ended_plays")
    )
    return counts.filter(greatest("attempts", "plays", "ended_plays") > 0)


def count_active_plays(events: DataFrame) -> DataFrame:
    """Count plays that were active at any point in each hour."""
    return (
        _explode_active_hours(events)
        .groupBy(MART_KEY)
        .agg(*_metric_columns("active_plays"))
    )


def compute_concurrency(events: DataFrame) -> DataFrame:
    """Compute peak concurrent plays in each hour, at millisecond resolution."""
    return _compute_peak_concurrency(_explode_active_hours(events))


def get_device_hours(events: DataFrame) -> DataFrame:
    """Return the video and device for each session hour with events, skipping sessions missing either."""
    session_hours = (
        sessions.filter_valid_events(events).select("sessid", server_hour()).distinct()
    )
    return with_contributions(
        _join_attributes(session_hours, events, "video_id", "uadev")
    ).select(*MART_KEY, "uadev")


def count_unique_devices(events: DataFrame) -> DataFrame:
    """Compute the exact distinct device count."""
    return get_device_hours(events).groupBy(MART_KEY).agg(_unique_devices())


def compute_watch_time(events: DataFrame) -> DataFrame:
    """Compute total minutes watched and the mean watch time of ended plays."""
    session_hours = _summarize_session_hours(
        events, ["watched_micros", "play_server_ms", "ended_server_ms"]
    )
    contributions = with_contributions(session_hours, "ended_micros").dropna(
        how="all", subset=["watched_micros", "ended_micros"]
    )
    return contributions.groupBy(MART_KEY).agg(
        *_metric_columns("total_minutes", "minutes_ended_play")
    )


def compute_startup_time(events: DataFrame) -> DataFrame:
    """Compute the mean latency from a session's first attempt to its first frame."""
    plays = sessions.build_profiles_with_video(
        events, "attempt_client_ms", "play_client_ms", "play_server_ms"
    )
    contributions = with_contributions(
        plays.withColumn("hour_ms", times.hour_ms("play_server_ms")), "startup_ms"
    )
    startups = contributions.filter(isnotnull("startup_ms")).groupBy(MART_KEY)
    return startups.agg(
        count("*").alias("startups"), *_metric_columns("video_startup_time_avg_ms")
    )


def compute_restart_time(events: DataFrame) -> DataFrame:
    """Compute the mean latency from a seek to resumed playback."""
    seeks = resumed_seeks(events).filter(col("restart_ms") <= sessions.MAX_WAIT_MS)
    session_hours = seeks.groupBy("sessid", server_hour()).agg(
        count("*").alias("restarts"), F.sum("restart_ms").alias("restart_ms")
    )
    restarts = with_contributions(
        _join_attributes(session_hours, events, "video_id")
    ).groupBy(MART_KEY)
    return restarts.agg(
        F.sum("restarts").alias("restarts"),
        *_metric_columns("video_restart_time_avg_ms"),
    )


def count_failures(events: DataFrame) -> DataFrame:
    """Count sessions with a start failure, a playback failure or an exit before the first frame."""
    metric_names = (
        "video_start_failures",
        "video_playback_failures",
        "exit_before_video_start",
    )
    profiles = sessions.build_profiles_with_video(
        events,
        "attempt_client_ms",
        "play_server_ms",
        "ended_server_ms",
        "error_server_ms",
        "last_server_ms",
    )
    session_hours = profiles.withColumn(
        "hour_ms", times.hour_ms(coalesce("error_server_ms", "last_server_ms"))
    )
    counts = (
        with_contributions(session_hours, "outcome")
        .groupBy(MART_KEY)
        .agg(*_metric_columns(*metric_names))
    )
    return counts.filter(greatest(*metric_names) > 0)


def compute_quality_metrics(events: DataFrame) -> DataFrame:
    """Compute mean bitrate, overall and connection-induced rebuffering ratios, and mean frame rate."""
    session_hours = with_contributions(
        _summarize_session_hours(events, MEASUREMENTS).dropna(
            how="all", subset=MEASUREMENTS
        )
    )
    return session_hours.groupBy(MART_KEY).agg(
        *_metric_columns(
            "average_bitrate_kbps",
            "rebuffering_ratio",
            "connection_induced_rebuffering_ratio",
            "average_frame_rate",
        )
    )


def find_constraint_violations(events: DataFrame) -> DataFrame:
    """Return each hour and video that violates a mart constraint, with its session count and reason."""
    session_hours = sessions.summarize(
        events, ["play_server_ms", "last_server_ms"], server_hour()
    )
    filled_hours = with_contributions(
        fill_silent_hours(with_session_milestones(session_hours))
    )
    enriched = filled_hours.join(
        sessions.get_attributes(events, "video_id", "video_name"), "sessid", "left"
    )
    counts = (
        enriched.fillna({"video_id": ""})
        .groupBy(MART_KEY)
        .agg(_video_name(), count("*").alias("sessions"))
    )
    return counts.withColumn("reason", constraint_violation()).filter(
        isnotnull("reason")
    )
