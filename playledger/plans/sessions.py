"""Jobs that derive attributes, timelines and event-level details for playback sessions."""

import logging

from pyspark.sql import DataFrame, SparkSession

from playledger.operators import sessions, timelines
from playledger.schemas import EVENT_LOG, Layout
from playledger.sources.inputs import read_table
from playledger.sources.merge import store
from playledger.sources.workspace import materialize

__all__ = [
    "session_attributes",
    "session_facts",
    "enriched_events",
    "seek_resume",
    "out_of_order_sessions",
    "session_bitrate_profile",
    "error_context",
    "correct_client_clocks",
]

logger = logging.getLogger(__name__)

CORRECTED_EVENTS = EVENT_LOG.variant(
    "corrected_events",
    clock_offset_ms="bigint",
    corrected_ms="bigint",
    delay_ms="bigint",
)
SESSION_FACTS = Layout(
    "session_facts",
    {
        "sessid": "string",
        **dict.fromkeys(sessions.TIMELINE, "bigint"),
        "watched_seconds": "double",
        "outcome": "string",
    },
    time="first_server_ms",
    order=("sessid",),
)


def session_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each session's video, title, device and IP address from its attribute events."""
    return sessions.build_attribute_table(read_table(spark, data_dir, EVENT_LOG))


def session_facts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a fact table with the timeline, watch time and outcome of each session."""
    return store(
        sessions.build_fact_table(read_table(spark, data_dir, EVENT_LOG)),
        out_dir,
        SESSION_FACTS,
    )


def enriched_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich deduplicated events with session attributes and log the number of excluded rows."""
    events = read_table(spark, data_dir, EVENT_LOG)
    attributes = materialize(sessions.get_attributes(events, *sessions.ATTRIBUTES))
    excluded_counts = sessions.count_excluded_rows(events, attributes).first()
    logger.info("Rows left out of the enriched events: %s", excluded_counts.asDict())
    return sessions.with_attributes(events, attributes)


def seek_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each seek to the next playing event and measure the resume latency."""
    return timelines.resumed_seeks(read_table(spark, data_dir, EVENT_LOG))


def out_of_order_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sessions whose events reached the server out of order, and by how much."""
    return timelines.overtaken_sessions(read_table(spark, data_dir, EVENT_LOG))


def session_bitrate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bitrate adaptation per session: initial bitrate, switches and time-weighted mean."""
    return timelines.bitrate_profiles(read_table(spark, data_dir, EVENT_LOG))


def error_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the player state immediately before each error."""
    return timelines.error_contexts(read_table(spark, data_dir, EVENT_LOG))


def correct_client_clocks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each event with its arrival delay and its event time corrected for client clock skew."""
    corrected_df = timelines.corrected_clocks(read_table(spark, data_dir, EVENT_LOG))
    return store(corrected_df, out_dir, CORRECTED_EVENTS)
