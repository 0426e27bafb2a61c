"""Scans, lookups, and completeness and data quality checks for the event log and the invalid event log."""

from pyspark.sql import DataFrame, SparkSession

from playledger.functions.times import epoch_ms
from playledger.operators import logs, messages
from playledger.schemas import EVENT_COLUMNS, EVENT_LOG, INVALID_EVENT_LOG, RAW_TOPIC
from playledger.sources.inputs import read_table
from playledger.sources.topics import open_topics

__all__ = [
    "scan_event_log",
    "scan_invalid_log",
    "event_lookup",
    "reason_lookup",
    "parse_event_values",
    "delivery_reconciliation",
    "event_log_daily_profile",
    "ingest_lag_by_hour",
]


def scan_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored events."""
    return read_table(spark, data_dir, EVENT_LOG).select(EVENT_COLUMNS)


def scan_invalid_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error reason and raw payload of every stored dead letter."""
    return read_table(spark, data_dir, INVALID_EVENT_LOG).select(
        "error_reason", "raw_payload"
    )


def event_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    event: str = "seek",
    start: str = "2025-10-28 18:00",
    end: str = "2025-10-31 06:00",
) -> DataFrame:
    """Return events of the given type received in ``[start, end)``."""
    return logs.find_events(
        read_table(spark, data_dir, EVENT_LOG), event, epoch_ms(start), epoch_ms(end)
    )


def reason_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    reason: str = "MALFORMED",
    start: str = "2025-10-29 12:00",
    end: str = "2025-10-31 12:00",
) -> DataFrame:
    """Return payloads rejected for the given reason in ``[start, end)``."""
    invalid_log = read_table(spark, data_dir, INVALID_EVENT_LOG)
    return logs.find_rejects(invalid_log, reason, epoch_ms(start), epoch_ms(end))


def parse_event_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse measurement event values into typed columns and flag those that fail to parse."""
    return logs.parse_measurements(read_table(spark, data_dir, EVENT_LOG))


def delivery_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw topic with the event log by hour to find missing or duplicate events."""
    published_events = messages.decode_events(
        open_topics(spark, data_dir).read(RAW_TOPIC)
    )
    return logs.reconcile(published_events, read_table(spark, data_dir, EVENT_LOG))


def event_log_daily_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile event log volume and data quality issues per day and event type."""
    return logs.profile_by_day(read_table(spark, data_dir, EVENT_LOG))


def ingest_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the hourly lag between client and server timestamps to detect late data and clock skew."""
    return logs.compute_hourly_lag(read_table(spark, data_dir, EVENT_LOG))
