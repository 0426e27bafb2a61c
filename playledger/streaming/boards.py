"""Streaming per-video aggregates: the hourly mart and the live viewers dashboard.

Most events have no video ID, and the event that provides it may arrive last or be corrected. Both jobs
therefore store partial aggregates per session and recompute a session whenever it receives an event.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from playledger.functions import times
from playledger.functions.times import MINUTE_MS
from playledger.functions.values import is_event
from playledger.operators import sessions
from playledger.plans.mart_store import MartStore
from playledger.schemas import EVENT_LOG, RAW_TOPIC, Layout
from playledger.sources.day_table import DayTable
from playledger.sources.housekeeping import compact_changes
from playledger.sources.merge import (
    ChangeTracker,
    IncrementalRollup,
    SessionDayIndex,
    append_missing,
    collect_distinct_days,
)
from playledger.sources.workspace import resolve_output_folder
from playledger.streaming.logs import stream_decoded_topic, read_event_stream
from playledger.streaming.runner import MicroBatch, for_each_batch, run

__all__ = ["stream_hourly_video_metrics", "stream_live_viewers"]

WINDOW_MS = 5 * MINUTE_MS

VIEWING_EVENTS = EVENT_LOG.variant("viewing_events")
SESSION_WINDOWS = Layout(
    "session_windows",
    {
        "sessid": "string",
        "window_ms": "bigint",
        "video_id": sessions.TIMESTAMPED_VALUE_TYPE,
        "play_server_ms": "bigint",
        "watched_micros": "double",
        "session_video": "string",
    },
    time="window_ms",
)
LIVE_VIEWERS = Layout(
    "live_viewers",
    {
        "window_start": "timestamp",
        "video_id": "string",
        "viewers": "bigint",
        "watched_seconds": "double",
    },
    time="window_start",
    order=("window_start", "video_id"),
)


def stream_hourly_video_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update the hourly mart from the raw topic. Late events update the hours they belong to."""
    out_dir = resolve_output_folder(spark, out_dir)
    mart = MartStore(spark, out_dir)

    def process_batch(batch: MicroBatch) -> None:
        mart.purge()
        mart.refresh(batch.rows)

    run(
        spark,
        out_dir,
        hourly_video_metrics=for_each_batch(
            stream_decoded_topic(spark, data_dir, RAW_TOPIC), process_batch
        ),
    )
    mart.purge()
    return mart.read()


def _window_start_ms() -> Column:
    return times.floor_to("tsserver", WINDOW_MS).alias("window_ms")


def _aggregate_session_windows(distinct_events: DataFrame) -> DataFrame:
    """Aggregate events by session and window, with separate rows for playback metrics and the video ID."""

    def aggregate_events(event_type: str, *fields: str) -> DataFrame:
        events_df = distinct_events.filter(is_event(event_type))
        return events_df.groupBy("sessid", _window_start_ms()).agg(
            *sessions.aggregate_exprs(fields)
        )

    playback_df = aggregate_events("playing", "play_server_ms", "watched_micros")
    return playback_df.unionByName(
        aggregate_events("video_id", "video_id"), allowMissingColumns=True
    )


def _with_session_video(windows: DataFrame) -> DataFrame:
    return windows.withColumn(
        "session_video", F.max("video_id").over(Window.partitionBy("sessid"))["value"]
    )


def _recompute_session_windows(
    new_events_df: DataFrame, log: DayTable, existing_df: DataFrame
) -> DataFrame:
    """Return all windows of the sessions with new events, re-aggregating only the windows containing those events."""
    join_keys = ["sessid", "window_ms"]
    affected_df = new_events_df.select("sessid", _window_start_ms()).distinct()
    events_df = log.read(
        collect_distinct_days(new_events_df, log.layout.day_column)
    ).select("*", _window_start_ms())
    recomputed_df = _aggregate_session_windows(
        events_df.join(affected_df, join_keys, "left_semi")
    )
    unchanged_df = existing_df.join(
        affected_df.select("sessid").distinct(), "sessid", "left_semi"
    ).join(affected_df, join_keys, "left_anti")
    return _with_session_video(
        recomputed_df.union(unchanged_df.select(recomputed_df.columns))
    )


def _dashboard_key() -> list[Column]:
    return [
        times.timestamp("window_ms").alias("window_start"),
        col("session_video").alias("video_id"),
    ]


def _aggregate_viewers(windows: DataFrame) -> DataFrame:
    playback_df = windows.filter(sessions.played() & isnotnull("session_video"))
    return playback_df.groupBy(_dashboard_key()).agg(
        count("*").alias("viewers"),
        sessions.total_watched_seconds().alias("watched_seconds"),
    )


def stream_live_viewers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    source: str = "log"
) -> DataFrame:
    """Maintain the number of playing sessions and their total watch time per video and five-minute window."""
    out_dir = resolve_output_folder(spark, out_dir)
    tables = [
        DayTable(spark, out_dir, layout)
        for layout in (VIEWING_EVENTS, SESSION_WINDOWS, LIVE_VIEWERS)
    ]
    log, windows, dashboard = tables
    session_days = SessionDayIndex(windows)
    rollup = IncrementalRollup(
        windows, _dashboard_key(), _aggregate_viewers, {dashboard: "true"}
    )

    def process_batch(batch: MicroBatch) -> None:
        append_missing(log, batch.rows)
        tracker = ChangeTracker(log, windows)
        if not windows.version().folders:
            windows.append(
                _with_session_video(_aggregate_session_windows(log.read())),
                tracker.marks,
            )
        elif tracker.appends:
            days = session_days.touch(tracker.rows())
            rollup.replace_sessions(
                _recompute_session_windows(tracker.rows(), log, windows.read(days)),
                days,
                tracker.marks,
            )
        rollup.catch_up()
        compact_changes(log)
        for table in (*tables, session_days.index):
            table.purge()

    events_df = sessions.filter_valid_events(
        read_event_stream(data_dir, source, dashboard), "video_id", "playing"
    )
    run(spark, out_dir, live_viewers=for_each_batch(events_df, process_batch))
    return dashboard.read().drop("event_date")
