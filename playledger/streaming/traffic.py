"""Streaming traffic counts for the topics. Spark maintains the running totals and each update is upserted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, window

from playledger.functions.times import utc_hour
from playledger.schemas import DLQ_TOPIC, RAW_TOPIC, Layout
from playledger.sources.topics import open_topics
from playledger.streaming.logs import stream_decoded_topic
from playledger.streaming.runner import upsert_stream

__all__ = ["stream_hourly_event_counts", "stream_reject_rate_alerts"]

HOURLY_EVENT_COUNTS = Layout(
    "hourly_event_counts",
    {"hour_start": "timestamp", "event": "string", "events": "bigint"},
    time="hour_start",
)
REJECT_RATES = Layout(
    "reject_rates",
    {
        "window_start": "timestamp",
        "raw_count": "bigint",
        "dlq_count": "bigint",
        "dlq_share": "double",
        "alert": "boolean",
    },
    time="window_start",
)


def stream_hourly_event_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Maintain counts of the raw topic's events by server hour and event type."""
    groups = stream_decoded_topic(spark, data_dir, RAW_TOPIC).groupBy(
        utc_hour("tsserver").alias("hour_start"), "event"
    )
    counts_df = groups.agg(count("*").alias("events"))
    return upsert_stream(
        counts_df, out_dir, HOURLY_EVENT_COUNTS, ["hour_start", "event"]
    )


def stream_reject_rate_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    min_dead_letters: int = 5,
    min_percent: int = 10,
) -> DataFrame:
    """Count raw and DLQ messages in one-hour windows sliding every 15 minutes, and flag high dead-letter rates."""
    topics = open_topics(spark, data_dir)
    messages_df = topics.stream(RAW_TOPIC).unionByName(topics.stream(DLQ_TOPIC))
    counts_df = messages_df.groupBy(window("broker_ts", "1 hour", "15 minutes")).agg(
        count_if(col("topic") == RAW_TOPIC).alias("raw_count"),
        count_if(col("topic") == DLQ_TOPIC).alias("dlq_count"),
    )
    dlq_count = col("dlq_count")
    total_count = col("raw_count") + dlq_count
    rates_df = counts_df.withColumns(
        {
            "window_start": col("window.start"),
            "dlq_share": dlq_count / total_count,
            "alert": (dlq_count >= min_dead_letters)
            & (100 * dlq_count >= min_percent * total_count),
        }
    )
    return upsert_stream(rates_df, out_dir, REJECT_RATES, ["window_start"])
