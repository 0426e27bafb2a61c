"""Schemas, day partitioning and sort orders of the tables shared across jobs."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, unix_millis

from playledger.functions.times import AFTER_CALENDAR, day_key


@dataclass(frozen=True)
class Layout:
    """A table's schema, partitioning and sort order.

    ``time`` names the timestamp or epoch-millisecond column whose UTC day is the partition key.
    If it is not set, all rows go to partition 0.
    ``order`` is the sort order within each file, which enables data skipping on lookups.
    """

    name: str
    columns: Mapping[str, str]
    time: str | None
    order: tuple[str, ...] = ()
    day_column: str = "event_date"

    @property
    def schema(self) -> str:
        """The schema as a DDL string, excluding the partition column."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def day(self) -> Column:
        """Return the partition key as yyyymmdd. A null timestamp means the value overflowed its type."""
        if not self.time:
            return lit(0).alias(self.day_column)
        if self.columns[self.time] != "timestamp":
            return day_key(self.time).alias(self.day_column)
        return coalesce(day_key(unix_millis(self.time)), lit(AFTER_CALENDAR)).alias(
            self.day_column
        )

    def variant(self, name: str, **extra_columns: str) -> "Layout":
        """Return a copy of this layout with a new table name and optional extra columns."""
        return replace(self, name=name, columns={**self.columns, **extra_columns})


REQUESTS = Layout(
    "ingest_requests",
    {
        "request_id": "bigint",
        "arrival_ms": "bigint",
        "forwarded_for": "string",
        "user_agent": "string",
        "body": "string",
    },
    time="arrival_ms",
)

# Logical topic names for accepted records and the dead-letter queue.
RAW_TOPIC = "raw"
DLQ_TOPIC = "dlq"

RAW_MESSAGES = Layout(
    "raw_messages",
    {
        "topic_partition": "bigint",
        "topic_offset": "bigint",
        "broker_ts": "timestamp",
        "message": "string",
    },
    time="broker_ts",
)
DLQ_MESSAGES = RAW_MESSAGES.variant("dlq_messages")

EVENT_LOG = Layout(
    "event_log",
    {
        "tsclient": "bigint",
        "tsserver": "bigint",
        "sessid": "string",
        "event": "string",
        "value": "string",
    },
    time="tsserver",
    order=("event", "tsserver", "sessid"),
)
EVENT_COLUMNS = list(EVENT_LOG.columns)

INVALID_EVENT_LOG = Layout(
    "invalid_event_log",
    {
        "tsserver": "bigint",
        "gateway_ip": "string",
        "uadev": "string",
        "error_reason": "string",
        "raw_payload": "string",
    },
    time="tsserver",
    order=("error_reason", "tsserver"),
)

# Retention period of each log, in days since a row was received.
RETENTION_DAYS = {EVENT_LOG.name: 7, INVALID_EVENT_LOG.name: 3}

HOURLY_VIDEO_METRICS = Layout(
    "hourly_video_metrics",
    {
        "metric_hour": "timestamp",
        "video_id": "string",
        "video_name": "string",
        "attempts": "bigint",
        "plays": "bigint",
        "active_plays": "bigint",
        "ended_plays": "bigint",
        "concurrent_plays": "int",
        "unique_devices": "bigint",
        "total_minutes": "double",
        "minutes_ended_play": "double",
        "video_startup_time_avg_ms": "int",
        "video_restart_time_avg_ms": "int",
        "video_start_failures": "bigint",
        "video_playback_failures": "bigint",
        "exit_before_video_start": "bigint",
        "average_bitrate_kbps": "double",
        "rebuffering_ratio": "float",
        "connection_induced_rebuffering_ratio": "float",
        "average_frame_rate": "float",
    },
    time="metric_hour",
    order=("video_id", "metric_hour"),
    day_column="metric_date",
)
METRICS_HISTORY = HOURLY_VIDEO_METRICS.variant("metrics_history")
MART_COLUMNS = list(HOURLY_VIDEO_METRICS.columns)
MART_KEY = ["metric_hour", "video_id"]
METRIC_NAMES = [name for name in MART_COLUMNS if name not in (*MART_KEY, "video_name")]

# Maximum video ID and title lengths accepted by the mart, in code points.
MAX_VIDEO_ID_LENGTH = 32
MAX_VIDEO_NAME_LENGTH = 100

# Input tables that jobs read from their data folder.
INPUTS = (
    REQUESTS,
    RAW_MESSAGES,
    DLQ_MESSAGES,
    EVENT_LOG,
    INVALID_EVENT_LOG,
    METRICS_HISTORY,
)
