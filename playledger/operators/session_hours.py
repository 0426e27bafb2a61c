"""Compute each session's hourly contributions to the mart in two steps.

1. :func:`session_slices` aggregates the event log per session, client time slice and server hour. A
   slice depends only on its own rows, so a late event invalidates only that slice.
2. :func:`build_session_hours` merges a session's slices into one row per hour.

Hours use server time; latencies within a session are measured in client time.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from playledger.functions import times
from playledger.functions.times import HOUR_MS
from playledger.functions.values import is_event
from playledger.operators import sessions
from playledger.operators.sessions import FACTS
from playledger.operators.skew import apply_with_skew_split, preceding_rows_window
from playledger.operators.timelines import (
    client_slice,
    playback_moments,
    playing_ms,
    seeks_at,
)

# Session-level facts.
HOURLY_ATTRIBUTES = ("video_id", "video_name", "uadev")
MILESTONES = (
    "attempt_client_ms",
    "play_client_ms",
    "play_server_ms",
    "ended_server_ms",
    "error_server_ms",
    "last_server_ms",
)
# Additive facts, attributed to the hour of their source events.
MEASUREMENTS = (
    "watched_micros",
    "stall_ms",
    "connection_stall_ms",
    "bitrate_millionths",
    "bitrate_reports",
    "frame_rate_millionths",
    "frame_rate_reports",
)
SLICE_SUMS = ("attempts", *MEASUREMENTS)
HOURLY_SUMS = (*SLICE_SUMS, "restarts", "restart_ms")

# Event types that are counted or summed, and so must be deduplicated.
_COUNTED_EVENTS = ("attempt", "playing", "buffering", "bitrate", "framerate")
_SLICE_FACTS = (*HOURLY_ATTRIBUTES, *MILESTONES, *SLICE_SUMS)


def server_hour() -> Column:
    """Return ``hour_ms``, the hour in which the server received the event."""
    return times.hour_ms("tsserver").alias("hour_ms")


def _aggregate_slice_facts(rows: DataFrame, facts: list[str]) -> DataFrame:
    return rows.groupBy("sessid", client_slice().alias("slice"), server_hour()).agg(
        *sessions.aggregate_exprs(facts)
    )


def _seek_columns() -> list[Column]:
    return [
        col("tsclient").alias("seek_ms"),
        xxhash64("tsserver", "value").alias("seek_tag"),
        col("resume_ms"),
    ]


def _extract_seeks(events: DataFrame) -> DataFrame:
    lookahead_window = preceding_rows_window(["sessid", "slice"], [desc("tsclient")])
    timeline_df = playback_moments(events).withColumn("slice", client_slice())
    with_next_playing_df = timeline_df.withColumn(
        "next_playing_ms", F.min("playing_ms").over(lookahead_window)
    )
    seeks_df = seeks_at(with_next_playing_df.filter("has_seek"), events)
    return seeks_df.select(
        "sessid", client_slice().alias("slice"), server_hour(), *_seek_columns()
    )


def _aggregate_regular_slices(rows: DataFrame) -> DataFrame:
    """Aggregate slices that are each already in a single partition, without another shuffle."""
    # A playing event with the same timestamps as a seek does not count as resuming from it.
    lookahead_window = preceding_rows_window(
        ["sessid", "slice"], [desc("tsclient"), desc("tsserver"), is_event("playing")]
    )
    with_resume_df = rows.distinct().withColumn(
        "resume_ms", F.min(playing_ms()).over(lookahead_window)
    )
    aggregated_df = with_resume_df.groupBy("sessid", "slice", server_hour()).agg(
        *sessions.aggregate_exprs(_SLICE_FACTS),
        collect_list(when(is_event("seek"), struct(*_seek_columns()))).alias("seeks")
    )
    exploded_df = aggregated_df.select("*", inline(array_append("seeks", lit(None))))
    fact_columns = (
        when(isnull("seek_ms"), col(name)).alias(name) for name in _SLICE_FACTS
    )
    return exploded_df.select(
        "sessid", "slice", "hour_ms", *fact_columns, "seek_ms", "seek_tag", "resume_ms"
    )


def _aggregate_skewed_slices(rows: DataFrame) -> DataFrame:
    """Aggregate slices of any size, such as those caused by a frozen client clock.

    Counted events make up most of the log, produce only numeric facts and use hash aggregation. Other
    events go into separate rows, because their string attributes need the slower sort-based aggregation.
    """
    rows = rows.drop("slice")
    is_counted = col("event").isin(*_COUNTED_EVENTS)
    numeric_facts = [
        name for name in _SLICE_FACTS if FACTS[name].event in (*_COUNTED_EVENTS, None)
    ]
    other_facts = [
        name for name in _SLICE_FACTS if FACTS[name].event not in _COUNTED_EVENTS
    ]
    return (
        _aggregate_slice_facts(rows.filter(is_counted).distinct(), numeric_facts)
        .unionByName(
            _aggregate_slice_facts(rows.filter(~is_counted), other_facts),
            allowMissingColumns=True,
        )
        .unionByName(_extract_seeks(rows), allowMissingColumns=True)
    )


def session_slices(events: DataFrame) -> DataFrame:
    """Compute partial aggregates per session, client time ``slice`` and server hour, in one or two rows each.

    Each seek also gets its own row, with its client time in ``seek_ms``, a ``seek_tag`` to distinguish seeks
    with the same timestamp, and ``resume_ms`` if playback resumes within the slice.
    """
    # Other event types only need their timestamps, and their free-text values can be large.
    value = when(
        col("event").isin(*_COUNTED_EVENTS, *HOURLY_ATTRIBUTES, "seek"), col("value")
    ).otherwise("")
    valid_df = (
        sessions.filter_valid_events(events)
        .dropna(subset="event")
        .withColumns({"value": value, "slice": client_slice()})
    )
    return apply_with_skew_split(
        valid_df,
        ["sessid", "slice"],
        _aggregate_regular_slices,
        _aggregate_skewed_slices,
    )


def compute_restart_waits(
    seek_slices: DataFrame, playback_slices: DataFrame
) -> DataFrame:
    """Compute ``restarts`` and ``restart_ms`` for seeks, possibly in several rows per session and hour.

    A seek that does not resume within its slice resumes at the next ``play_client_ms`` in ``playback_slices``.
    """
    group_keys = ["sessid", "slice", "hour_ms", "seek_ms"]
    seeks_df = seek_slices.filter(isnotnull("seek_ms"))
    unresolved_df = (
        seeks_df.filter(isnull("resume_ms"))
        .groupBy(group_keys)
        .agg(count("*").alias("restarts"))
    )
    playback_df = playback_slices.select("sessid", "slice", "play_client_ms").dropna()
    # Look up the resume time once per slice, so the window has a row per slice and hour regardless of event count.
    lookup_df = (
        unresolved_df.select("sessid", "slice")
        .distinct()
        .unionByName(playback_df, allowMissingColumns=True)
    )
    lookahead_window = preceding_rows_window(
        ["sessid"], [desc("slice"), isnotnull("play_client_ms")]
    )
    resume_times_df = lookup_df.withColumn(
        "resume_ms", F.min("play_client_ms").over(lookahead_window)
    ).filter(isnull("play_client_ms"))
    cross_slice_df = unresolved_df.join(resume_times_df, ["sessid", "slice"])
    same_slice_df = seeks_df.select(*group_keys, lit(1).alias("restarts"), "resume_ms")
    restarts_df = same_slice_df.union(cross_slice_df.select(same_slice_df.columns))
    wait_ms = col("resume_ms") - col("seek_ms")
    return restarts_df.filter(wait_ms <= sessions.MAX_WAIT_MS).select(
        "sessid", "hour_ms", "restarts", (col("restarts") * wait_ms).alias("restart_ms")
    )


def _resolve_attributes(slices: DataFrame) -> DataFrame:
    attributes_df = slices.dropna(how="all", subset=HOURLY_ATTRIBUTES)
    return sessions.unwrap_attribute_values(
        attributes_df.groupBy("sessid").agg(*sessions.merge_exprs(HOURLY_ATTRIBUTES)),
        HOURLY_ATTRIBUTES,
    )


def with_session_milestones(session_hours: DataFrame) -> DataFrame:
    """Replace hourly milestones with session-level ones, and add the session's total watch time.

    The input has one row per session and hour, so the window stays small regardless of event count.
    """
    session_window = Window.partitionBy("sessid")
    input_columns = session_hours.columns
    session_columns = {
        name: FACTS[name].merge(name).over(session_window)
        for name in MILESTONES
        if name in input_columns
    }
    if "watched_micros" in input_columns:
        session_columns["session_micros"] = F.sum("watched_micros").over(session_window)
    return session_hours.withColumns(session_columns)


def _is_active() -> Column:
    hour_ms = col("hour_ms")
    return (sessions.play_start_ms() - hour_ms < HOUR_MS) & (
        sessions.play_end_ms() >= hour_ms
    )


def fill_silent_hours(session_hours: DataFrame) -> DataFrame:
    """Gap-fill the hours in which an active play sent no events, marking them ``silent`` with null sums."""
    hour_ms = col("hour_ms")
    filled_ms = col("filled_ms")
    input_columns = session_hours.columns
    next_hour_ms = lead("hour_ms").over(Window.partitionBy("sessid").orderBy("hour_ms"))
    gap_end_ms = least(coalesce(next_hour_ms - 1, hour_ms), sessions.play_end_ms())
    filled_df = session_hours.withColumn(
        "until_ms", when(_is_active(), gap_end_ms).otherwise(hour_ms)
    )
    filled_df = filled_df.withColumn(
        "filled_ms", explode(times.time_sequence("hour_ms", "until_ms", HOUR_MS))
    )
    has_events = filled_ms == hour_ms
    sum_columns = {
        name: when(has_events, col(name))
        for name in HOURLY_SUMS
        if name in input_columns
    }
    return filled_df.withColumns(
        {**sum_columns, "silent": ~has_events, "hour_ms": filled_ms}
    )


def _in_hour(milestone: str) -> Column:
    return times.hour_ms(milestone) == col("hour_ms")


def _last_ms_of_hour() -> Column:
    return times.saturating_add_ms("hour_ms", HOUR_MS - 1)


def _ended() -> Column:
    return sessions.played() & _in_hour("ended_server_ms")


def _outcome() -> Column:
    outcome_ms = coalesce("error_server_ms", "last_server_ms")
    return when(times.hour_ms(outcome_ms) == col("hour_ms"), sessions.outcome())


# Contributions of a session's milestones to the hour ``hour_ms``; null or false where they do not apply.
_CONTRIBUTIONS: dict[str, Callable[[], Column]] = {
    # Whether the play started in this hour, and its startup time.
    "began": lambda: _in_hour("play_server_ms"),
    "startup_ms": lambda: when(_in_hour("play_server_ms"), sessions.startup_ms()),
    # The interval within this hour in which the play was active.
    "start_ms": lambda: when(
        _is_active(), greatest(sessions.play_start_ms(), "hour_ms")
    ),
    "end_ms": lambda: when(
        _is_active(), least(sessions.play_end_ms(), _last_ms_of_hour())
    ),
    # Whether the play ended in this hour, and its total watch time.
    "ended": _ended,
    "ended_micros": lambda: when(_ended(), zeroifnull("session_micros")),
    # The session outcome, attributed to the hour of its first error, or of its last event if it has no error.
    "outcome": _outcome,
}


def with_contributions(session_hours: DataFrame, *names: str) -> DataFrame:
    """Add ``metric_hour`` and the named contributions to rows that have ``hour_ms`` and session milestones."""
    contributions = {name: _CONTRIBUTIONS[name]() for name in names}
    return session_hours.withColumns(
        {"metric_hour": times.timestamp("hour_ms"), **contributions}
    )


def build_session_hours(slices: DataFrame, restarts: DataFrame) -> DataFrame:
    """Build one row of contributions per session and hour. ``slices`` must contain complete sessions.

    ``restarts`` is the output of :func:`compute_restart_waits` for those sessions.
    Sessions without a video are kept under the video id ''. Gap-filled hours have a null device.
    """
    partials_df = slices.unionByName(restarts, allowMissingColumns=True)
    hourly_df = partials_df.groupBy("sessid", "hour_ms").agg(
        *sessions.merge_exprs(MILESTONES),
        *(F.sum(name).alias(name) for name in HOURLY_SUMS)
    )
    contributions_df = with_contributions(
        fill_silent_hours(with_session_milestones(hourly_df)), *_CONTRIBUTIONS
    )
    enriched_df = contributions_df.join(
        _resolve_attributes(slices), "sessid", "left"
    ).fillna({"video_id": ""})
    result_df = enriched_df.withColumn("uadev", when(~col("silent"), col("uadev")))
    return result_df.select(
        "sessid", "metric_hour", *HOURLY_ATTRIBUTES, *HOURLY_SUMS, *_CONTRIBUTIONS
    )
