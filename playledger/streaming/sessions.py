"""Streaming session tables: last-seen times, activity intervals and startup times.

Each micro-batch appends the rows it changes. For each key, the row with the latest ``batch`` is current;
adjacent or overlapping activity intervals are merged.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    explode,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from playledger.functions import times
from playledger.functions.times import MINUTE_MS
from playledger.functions.values import is_event
from playledger.operators import requests
from playledger.operators.intervals import merge_spans
from playledger.operators.sessions import SLICE_MS, filter_valid_events
from playledger.schemas import Layout
from playledger.sources.day_table import DayTable
from playledger.sources.merge import newest
from playledger.sources.workspace import resolve_output_folder
from playledger.streaming.gateway import stream_routed_requests
from playledger.streaming.logs import read_event_stream
from playledger.streaming.runner import MicroBatch, write_changelog

__all__ = [
    "stream_session_last_seen",
    "stream_session_activity",
    "stream_startup_times",
]

SESSION_GAP_MS = 30 * MINUTE_MS
STARTUP_LIMIT_MS = MINUTE_MS

SESSION_REGISTRY = Layout(
    "session_registry",
    {
        "sessid": "string",
        "last_seen_ms": "bigint",
        "records": "bigint",
        "batch": "bigint",
    },
    time=None,
    order=("sessid",),
)
SESSION_ACTIVITY = Layout(
    "session_activity",
    {
        "sessid": "string",
        "start_ms": "bigint",
        "end_ms": "bigint",
        "events": "bigint",
        "errors": "bigint",
    },
    time="end_ms",
    order=("sessid",),
)
STARTUP_TIMES = Layout(
    "startup_times",
    {
        "sessid": "string",
        "attempt_ms": "bigint",
        "playing_ms": "bigint",
        "startup_ms": "bigint",
        "started": "boolean",
        "batch": "bigint",
    },
    time=None,
    order=("sessid",),
)


def stream_session_last_seen(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain the session registry: the latest server time and the count of each session's accepted records."""
    registry = DayTable(spark, resolve_output_folder(spark, out_dir), SESSION_REGISTRY)
    by_session = requests.get_accepted_events(
        stream_routed_requests(spark, data_dir)
    ).groupBy("sessid")
    stats_df = by_session.agg(
        F.max("tsserver").alias("last_seen_ms"), count("*").alias("records")
    )

    def get_changes(batch: MicroBatch) -> DataFrame:
        return batch.rows.withColumn("batch", lit(batch.number))

    return write_changelog(
        stats_df, registry, get_changes, partial(newest, keys=["sessid"]), "update"
    ).drop("batch")


def _sessionize(spans: DataFrame) -> DataFrame:
    return merge_spans(spans, "sessid", SESSION_GAP_MS, ["events", "errors"])


def stream_session_activity(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    source: str = "log"
) -> DataFrame:
    """Group each session's events into activity intervals, using a 30-minute inactivity gap.

    Spark's session windows would require a watermark. Here the stored intervals act as the state, so an
    arbitrarily late event can still extend an interval or merge two.
    """
    table = DayTable(spark, resolve_output_folder(spark, out_dir), SESSION_ACTIVITY)
    events_df = read_event_stream(data_dir, source, table).filter(
        "tsserver > 0 AND sessid <> ''"
    )
    spans_df = events_df.select(
        "sessid",
        col("tsserver").alias("start_ms"),
        col("tsserver").alias("end_ms"),
        lit(1).alias("events"),
        is_event("error").cast("int").alias("errors"),
    )
    activity_df = write_changelog(
        spans_df, table, lambda batch: _sessionize(batch.rows), _sessionize, "append"
    )
    return activity_df.withColumnRenamed("end_ms", "last_ms")


def _match_attempts_to_playback(slices_df: DataFrame) -> DataFrame:
    """Match each attempt to the first playing event at or after it in its slice, within ``STARTUP_LIMIT_MS``."""

    def to_event_structs(times_col: str, playing: bool) -> Column:
        return transform(
            times_col, lambda ms: struct(ms.alias("ms"), lit(playing).alias("playing"))
        )

    events = concat(
        to_event_structs("attempts", playing=False),
        to_event_structs("playback", playing=True),
    )
    events_df = slices_df.filter(size("attempts") > 0).select(
        "sessid", "slice", inline(events)
    )
    ms, next_ms = col("ms"), col("next_ms")
    lookahead_window = Window.partitionBy("sessid", "slice").orderBy(ms.desc())
    with_next_df = events_df.withColumn(
        "next_ms", F.min(when(col("playing"), ms)).over(lookahead_window)
    )
    playing_ms = when(next_ms - ms <= STARTUP_LIMIT_MS, next_ms)
    return with_next_df.filter(~col("playing")).select(
        "sessid",
        ms.alias("attempt_ms"),
        playing_ms.alias("playing_ms"),
        (playing_ms - ms).alias("startup_ms"),
        playing_ms.isNotNull().alias("started"),
    )


def stream_startup_times(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    source: str = "log"
) -> DataFrame:
    """Match each attempt to the playback that follows within a minute, regardless of arrival order.

    The state holds the distinct attempt and playback timestamps per session and client-time slice, so
    the slice length in milliseconds bounds the size of an entry. Playback in a slice's first minute is
    also copied to the previous slice, which makes each entry self-contained.
    """
    tsclient = col("tsclient")
    lookback_start_ms = when(
        is_event("playing"), tsclient - STARTUP_LIMIT_MS
    ).otherwise(tsclient)
    slice_starts = times.time_sequence(
        times.floor_to(lookback_start_ms, SLICE_MS), tsclient, SLICE_MS
    )
    table = DayTable(spark, resolve_output_folder(spark, out_dir), STARTUP_TIMES)
    events_df = filter_valid_events(
        read_event_stream(data_dir, source, table), "attempt", "playing"
    )
    by_slice = events_df.withColumn("slice", explode(slice_starts)).groupBy(
        "sessid", "slice"
    )
    slices_df = by_slice.agg(
        collect_set(when(is_event("attempt"), tsclient)).alias("attempts"),
        collect_set(when(is_event("playing"), tsclient)).alias("playback"),
    )

    def get_changes(batch: MicroBatch) -> DataFrame:
        return _match_attempts_to_playback(batch.rows).withColumn(
            "batch", lit(batch.number)
        )

    get_latest_records = partial(newest, keys=["sessid", "attempt_ms"])
    return write_changelog(
        slices_df, table, get_changes, get_latest_records, "update"
    ).drop("batch")
