"""Ingestion reports on player requests and topic messages, and jobs that handle rejected records."""

from pyspark.sql import DataFrame, SparkSession

from playledger.functions.times import epoch_ms
from playledger.operators import dead_letters, messages, requests
from playledger.schemas import (
    DLQ_TOPIC,
    EVENT_COLUMNS,
    EVENT_LOG,
    INVALID_EVENT_LOG,
    RAW_TOPIC,
    RAW_MESSAGES,
    REQUESTS,
)
from playledger.sources.inputs import read_table
from playledger.sources.merge import upsert_output
from playledger.sources.topics import open_topics
from playledger.sources.workspace import make_unique_path, resolve_output_folder

__all__ = [
    "validate_requests",
    "route_counts",
    "reject_rate_by_player",
    "resend_rate_by_player",
    "request_schema_drift",
    "session_last_seen_by_request",
    "reject_log_with_headers",
    "quarantine_undecodable_messages",
    "replay_topic_range",
    "encode_event_messages",
    "salvage_rejected_records",
    "reject_payload_patterns",
]

REJECT_LOG = INVALID_EVENT_LOG.variant("reject_log", request_id="bigint")
QUARANTINE = RAW_MESSAGES.variant("quarantine", topic="string", reason="string")
RECOVERED_EVENTS = EVENT_LOG.variant("salvaged_events")


def _read_validated_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return requests.validate(read_table(spark, data_dir, REQUESTS))


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation result, with the reject code and the index of the first invalid record."""
    return _read_validated_requests(spark, data_dir).select(
        "request_id", "reject_code", "failed_index", "record_count"
    )


def route_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests, messages and bytes per topic and reject code, for topic capacity planning."""
    return requests.compute_route_totals(_read_validated_requests(spark, data_dir))


def reject_rate_by_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reject rate and most common reject reason per day and player release."""
    return requests.reject_rates(_read_validated_requests(spark, data_dir))


def resend_rate_by_player(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report resent request bodies per day and player release. These duplicates inflate the log and the mart."""
    return requests.count_resends(read_table(spark, data_dir, REQUESTS))


def request_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the keys and value types observed for each player release, and when they were first seen."""
    return requests.profile_record_fields(read_table(spark, data_dir, REQUESTS))


def session_last_seen_by_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each session was last seen in the first record of an accepted request."""
    return requests.attribute_requests_to_sessions(
        _read_validated_requests(spark, data_dir)
    )


def reject_log_with_headers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store rejected requests, partitioned by day, with their sender, specific reject reason and raw body."""
    rejects = requests.get_rejects_with_headers(
        _read_validated_requests(spark, data_dir)
    )
    return upsert_output(rejects, out_dir, REJECT_LOG, ["request_id"])


def quarantine_undecodable_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Quarantine the undecodable messages that the log streams skip, with topic, partition, offset and reason."""
    topics = open_topics(spark, data_dir)
    key_columns = ["topic", "topic_partition", "topic_offset"]
    undecodable = messages.find_undecodable(
        topics.read(RAW_TOPIC), topics.read(DLQ_TOPIC)
    )
    return upsert_output(undecodable, out_dir, QUARANTINE, key_columns).select(
        *key_columns, "reason", "message"
    )


def replay_topic_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start: str = "2025-11-01 18:00",
    end: str = "2025-11-01 20:00"
) -> DataFrame:
    """Read raw messages and their offsets from both topics, for broker timestamps in ``[start, end)``."""
    topics = open_topics(spark, data_dir)
    time_range_ms = (epoch_ms(start), epoch_ms(end))
    all_messages = topics.read(RAW_TOPIC, time_range_ms).unionByName(
        topics.read(DLQ_TOPIC, time_range_ms)
    )
    return messages.filter_by_broker_time(all_messages, *time_range_ms)


def encode_event_messages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the event log to a new directory as newline-delimited topic messages for a downstream consumer."""
    path = make_unique_path(resolve_output_folder(spark, out_dir), "event_messages")
    messages.encode(read_table(spark, data_dir, EVENT_LOG)).select(
        "message"
    ).write.text(path)
    return spark.read.text(path).toDF("message")


def salvage_rejected_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Recover valid records from rejected requests and store them with the event log's layout."""
    recovered_events = dead_letters.recover_valid_events(
        read_table(spark, data_dir, INVALID_EVENT_LOG)
    )
    return upsert_output(recovered_events, out_dir, RECOVERED_EVENTS, EVENT_COLUMNS)


def reject_payload_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the invalid event log by payload failure pattern, so that each client bug appears as one row."""
    return dead_letters.summarize_failure_patterns(
        read_table(spark, data_dir, INVALID_EVENT_LOG)
    )
