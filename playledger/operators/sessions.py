"""Aggregate the event log into playback sessions.

Every session *fact* is a minimum, maximum or sum over the session's events. Facts are partially
aggregated before the shuffle and can be merged from partial results, so a hot session id shared by
many players does not overload a single task. A job selects the facts it needs from :data:`FACTS`, and
only the relevant event types are read.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from playledger.functions import times, values
from playledger.functions.arithmetic import total, sum_if
from playledger.functions.times import DAY_MS, MINUTE_MS
from playledger.functions.values import MILLION, is_event
from playledger.operators.skew import salted_left_join
from playledger.schemas import EVENT_COLUMNS

# Order-dependent operations process a session's events in time slices of this length.
SLICE_MS = 5 * MINUTE_MS
# A play's active duration is capped, and waits above the limit are treated as clock errors.
MAX_PLAY_MS = DAY_MS
MAX_WAIT_MS = DAY_MS

# Attributes arrive as events of the same name; the latest non-empty value applies to the whole session.
ATTRIBUTES = ("video_id", "video_name", "uadev", "geoip")
TIMESTAMPED_VALUE_TYPE = "struct<tsclient: bigint, tsserver: bigint, value: string>"


def statement() -> Column:
    """Wrap a non-empty value in a struct that sorts by client timestamp, then server timestamp."""
    return when(col("value") != "", struct("tsclient", "tsserver", "value"))


class Fact(NamedTuple):
    """A session aggregate that applies ``merge`` to ``value`` over one ``event`` type, or over all events.

    ``merge`` is ``F.min``, ``F.max`` or ``F.sum``; ``value`` is a column name or a callable returning a
    column. A fact is null for a session with no matching events.
    """

    merge: Callable[..., Column]
    value: str | Callable[[], Column]
    event: str | None = None

    def aggregate(self) -> Column:
        """Return the aggregate expression that computes this fact from event log rows."""
        value = col(self.value) if isinstance(self.value, str) else self.value()
        return self.merge(when(is_event(self.event), value) if self.event else value)


def _count(event_type: str | None = None) -> Fact:
    return Fact(F.sum, lambda: lit(1), event_type)


def _well_formed_count(event_type: str) -> Fact:
    return Fact(F.sum, lambda: when(values.is_well_formed(event_type), 1), event_type)


def _sum_of_millionths(value_fn: Callable[[], Column], event_type: str) -> Fact:
    return Fact(F.sum, lambda: values.to_millionths(value_fn()), event_type)


FACTS = {
    **{name: Fact(F.max, statement, name) for name in ATTRIBUTES},
    "first_server_ms": Fact(F.min, "tsserver"),
    "last_server_ms": Fact(F.max, "tsserver"),
    "last_client_ms": Fact(F.max, "tsclient"),
    "attempt_client_ms": Fact(F.min, "tsclient", "attempt"),
    "play_client_ms": Fact(F.min, "tsclient", "playing"),
    "play_server_ms": Fact(F.min, "tsserver", "playing"),
    "ended_server_ms": Fact(F.min, "tsserver", "ended"),
    "error_server_ms": Fact(F.min, "tsserver", "error"),
    "events": _count(),
    "attempts": _count("attempt"),
    "errors": _count("error"),
    "seeks": _count("seek"),
    "stalls": _count("buffering"),
    "watched_micros": _sum_of_millionths(values.watched_seconds, "playing"),
    "stall_ms": Fact(F.sum, values.stall_ms, "buffering"),
    "connection_stall_ms": Fact(F.sum, values.connection_stall_ms, "buffering"),
    "bitrate_millionths": _sum_of_millionths(values.bitrate_kbps, "bitrate"),
    "bitrate_reports": _well_formed_count("bitrate"),
    "frame_rate_millionths": _sum_of_millionths(values.frame_rate, "framerate"),
    "frame_rate_reports": _well_formed_count("framerate"),
}

TIMELINE = (
    "events",
    "first_server_ms",
    "last_server_ms",
    "attempt_client_ms",
    "play_client_ms",
    "play_server_ms",
    "ended_server_ms",
    "error_server_ms",
)


# Column expressions over session-level facts.


def first_day() -> Column:
    """Return the session's ``day``, the UTC date of its first event."""
    return times.utc_date("first_server_ms").alias("day")


def played() -> Column:
    """Return whether the session is a play, meaning it has at least one playing event."""
    return isnotnull("play_server_ms")


def play_start_ms() -> Column:
    """Return the first millisecond in which a play is active, or null if the session never played."""
    return col("play_server_ms")


def play_end_ms() -> Column:
    """Return the last millisecond in which a play is active."""
    return least(
        "last_server_ms", times.saturating_add_ms(play_start_ms(), MAX_PLAY_MS)
    )


def startup_ms() -> Column:
    """Return the time from the first attempt to the first frame, or null if unknown or out of range."""
    wait_ms = col("play_client_ms") - col("attempt_client_ms")
    return when(wait_ms.between(0, MAX_WAIT_MS), wait_ms)


def outcome() -> Column:
    """Classify the session outcome. An error takes precedence regardless of when it occurred."""
    has_played = played()
    has_error = isnotnull("error_server_ms")
    return (
        when(has_played & has_error, "playback_failure")
        .when(has_error, "start_failure")
        .when(has_played & isnotnull("ended_server_ms"), "ended")
        .when(has_played, "abandoned")
        .when(isnotnull("attempt_client_ms"), "exit_before_start")
        .otherwise("no_attempt")
    )


def total_watched_seconds() -> Column:
    """Sum watch time in seconds."""
    return total("watched_micros") / MILLION


def total_screen_ms() -> Column:
    """Sum stall time and watch time, the denominator of rebuffering ratios."""
    return total("stall_ms") + total("watched_micros") / 1000


# Aggregation of events into facts.


def _has_valid_timestamps() -> Column:
    return (col("tsclient") > 0) & (col("tsserver") > 0)


def filter_valid_events(events: DataFrame, *event_types: str) -> DataFrame:
    """Keep events with valid timestamps and a session id, optionally limited to the given event types."""
    valid_df = events.select(EVENT_COLUMNS).filter(
        _has_valid_timestamps() & (col("sessid") != "")
    )
    return (
        valid_df.filter(col("event").isin(sorted(event_types)))
        if event_types
        else valid_df
    )


def _prepare_fact_rows(events: DataFrame, facts: Collection[str]) -> DataFrame:
    """Return the valid events needed to compute the given facts.

    Exact duplicates would inflate a sum but cannot change a minimum or maximum, so only the summed
    event types incur the deduplication shuffle.
    """
    event_types = {FACTS[name].event for name in facts}
    summed_types = {FACTS[name].event for name in facts if FACTS[name].merge is F.sum}
    valid_df = (
        filter_valid_events(events)
        if None in event_types
        else filter_valid_events(events, *event_types)
    )
    if not summed_types:
        return valid_df
    if None in summed_types or summed_types == event_types:
        return valid_df.distinct()
    is_summed = col("event").isin(sorted(summed_types))
    min_max_events_df = valid_df.filter(~is_summed)
    if event_types.isdisjoint(ATTRIBUTES):
        min_max_events_df = min_max_events_df.withColumn("value", lit(""))
    return valid_df.filter(is_summed).distinct().unionByName(min_max_events_df)


def aggregate_exprs(facts: Collection[str]) -> list[Column]:
    """Return expressions that aggregate events into facts. Summed events must already be deduplicated."""
    return [FACTS[name].aggregate().alias(name) for name in facts]


def merge_exprs(facts: Collection[str]) -> list[Column]:
    """Return expressions that merge partial aggregates of the given facts."""
    return [FACTS[name].merge(name).alias(name) for name in facts]


def summarize(
    events: DataFrame, facts: Sequence[str], *group_keys: Column
) -> DataFrame:
    """Aggregate facts by session and any additional grouping columns."""
    return (
        _prepare_fact_rows(events, facts)
        .groupBy("sessid", *group_keys)
        .agg(*aggregate_exprs(facts))
    )


def unwrap_attribute_values(df: DataFrame, names: Collection[str]) -> DataFrame:
    """Replace each named attribute's timestamped struct (see :func:`statement`) with its ``value`` field."""
    return df.withColumns({name: col(f"{name}.value") for name in names})


def get_attributes(events: DataFrame, *names: str) -> DataFrame:
    """Return the named attributes for each session that has an event for any of them."""
    return unwrap_attribute_values(summarize(events, names), names)


def build_profiles(events: DataFrame, *columns: str) -> DataFrame:
    """Return the named facts and attributes for each session with an event relevant to one of the facts.

    Attributes are aggregated separately: strings need sort-based aggregation, and few events set them.
    """
    facts_df = summarize(events, [name for name in columns if name not in ATTRIBUTES])
    attribute_names = [name for name in columns if name in ATTRIBUTES]
    return (
        facts_df.join(get_attributes(events, *attribute_names), "sessid", "left")
        if attribute_names
        else facts_df
    )


def build_profiles_with_video(events: DataFrame, *columns: str) -> DataFrame:
    """Return :func:`build_profiles` rows with ``video_id``, keeping only sessions that have one."""
    return build_profiles(events, "video_id", *columns).filter(isnotnull("video_id"))


# Session tables.


def build_attribute_table(events: DataFrame) -> DataFrame:
    """Build one row per session with its four attributes and distinct video count."""
    video_id = when(is_event("video_id") & (col("value") != ""), col("value"))
    events_by_session = filter_valid_events(events, *ATTRIBUTES).groupBy("sessid")
    attributes_df = events_by_session.agg(
        *aggregate_exprs(ATTRIBUTES), count_distinct(video_id).alias("video_count")
    )
    session_ids_df = filter_valid_events(events).select("sessid").distinct()
    return session_ids_df.join(
        unwrap_attribute_values(attributes_df, ATTRIBUTES), "sessid", "left"
    ).fillna({"video_count": 0})


def build_fact_table(events: DataFrame) -> DataFrame:
    """Build one row per session with its timeline, watch time and outcome."""
    return summarize(events, [*TIMELINE, "watched_micros"]).select(
        "sessid",
        *TIMELINE,
        (zeroifnull("watched_micros") / MILLION).alias("watched_seconds"),
        outcome().alias("outcome"),
    )


def with_attributes(events: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join deduplicated valid events to :func:`get_attributes` output, dropping sessions without a video."""
    enriched_df = salted_left_join(
        filter_valid_events(events).distinct(),
        attributes,
        ["sessid"],
        times.floor_to("tsserver", SLICE_MS),
    )
    return enriched_df.filter(isnotnull("video_id")).select(*EVENT_COLUMNS, *ATTRIBUTES)


def count_excluded_rows(events: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return one row counting the events that :func:`with_attributes` excludes, by first failed check."""
    has_timestamps = col("has_times")
    has_session = col("sessid") != ""
    counts_df = events.groupBy(
        "sessid", _has_valid_timestamps().alias("has_times")
    ).count()
    return counts_df.join(attributes, "sessid", "left").agg(
        sum_if(~has_timestamps, "count").alias("no_time"),
        sum_if(has_timestamps & ~has_session, "count").alias("no_session"),
        sum_if(has_timestamps & has_session & isnull("video_id"), "count").alias(
            "no_video"
        ),
    )
