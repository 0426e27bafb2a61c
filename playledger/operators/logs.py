"""Lookups on the event and invalid logs, plus completeness and data quality reports for the event log."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    octet_length,
    when,
    zeroifnull,
)

from playledger.functions import times, values
from playledger.functions.arithmetic import total, sum_if
from playledger.functions.times import MINUTE_MS, day_key_from_ms
from playledger.operators.sessions import filter_valid_events
from playledger.operators.skew import (
    compute_distribution,
    apply_with_skew_split,
    percentile,
    time_bucket,
)
from playledger.schemas import EVENT_COLUMNS, EVENT_LOG, INVALID_EVENT_LOG


def _is_measurement() -> Column:
    return col("event").isin(*values.VALUE_PATTERNS)


def filter_by_server_time(log: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    """Filter to rows with ``tsserver`` in [from_ms, to_ms).

    Spark cannot prune date partitions from a time range, so partitioned logs also get a date filter.
    """
    filtered = log.filter(col("tsserver").between(from_ms, to_ms - 1))
    if "event_date" in log.columns:
        filtered = filtered.filter(
            col("event_date").between(
                day_key_from_ms(from_ms), day_key_from_ms(to_ms - 1)
            )
        )
    return filtered


def filter_by_days(log: DataFrame, days: Collection[int]) -> DataFrame:
    """Filter to the given days (yyyymmdd), pruning date partitions if the log has them."""
    day = (
        col("event_date") if "event_date" in log.columns else times.day_key("tsserver")
    )
    return log.filter(day.isin(list(days)))


def find_events(
    events: DataFrame, event_type: str, from_ms: int, to_ms: int
) -> DataFrame:
    """Return events of the given type within a server time range."""
    return (
        filter_by_server_time(events, from_ms, to_ms)
        .filter(values.is_event(event_type))
        .select(EVENT_COLUMNS)
    )


def find_rejects(
    invalid: DataFrame, reason: str, from_ms: int, to_ms: int
) -> DataFrame:
    """Return payloads rejected for the given reason within a server time range."""
    rejects = filter_by_server_time(invalid, from_ms, to_ms).filter(
        col("error_reason") == reason
    )
    return rejects.select("tsserver", "error_reason", "raw_payload")


def parse_measurements(events: DataFrame) -> DataFrame:
    """Return playing, buffering, bitrate and framerate events with values parsed into typed columns."""
    return events.filter(_is_measurement()).select(
        *EVENT_COLUMNS,
        values.is_well_formed(*values.VALUE_PATTERNS).alias("well_formed"),
        values.reported_ms().alias("reported_ms"),
        values.watched_seconds().alias("watched_seconds"),
        values.stall_ms().alias("stall_ms"),
        values.stall_cause().alias("stall_cause"),
        values.bitrate_kbps().alias("bitrate_kbps"),
        values.frame_rate().alias("frame_rate"),
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events that were stored or sent repeatedly, keeping the earliest valid server time."""
    valid_tsserver = when(col("tsserver") > 0, col("tsserver"))

    def dedupe(df: DataFrame) -> DataFrame:
        deliveries = df.groupBy(*EVENT_COLUMNS, "span").count()
        records = deliveries.groupBy(
            "tsclient", "sessid", "event", "value", "span"
        ).agg(
            zeroifnull(F.min(valid_tsserver)).alias("tsserver"),
            F.sum("count").alias("copies"),
            count("*").alias("deliveries"),
        )
        return records.select(*EVENT_COLUMNS, "copies", "deliveries")

    return apply_with_skew_split(
        events.withColumn("span", time_bucket("tsclient")),
        ["sessid", "span"],
        dedupe,
        dedupe,
    )


def reconcile(published: DataFrame, stored: DataFrame) -> DataFrame:
    """Reconcile events published to the topic with those stored in the log, per server hour.

    Both sides are counted in a single aggregation, which avoids a many-to-many join on duplicate rows.
    """
    in_topic = col("in_topic")
    topic_count = col("sent")
    log_count = col("kept")
    combined = published.select(
        *EVENT_COLUMNS, lit(True).alias("in_topic")
    ).unionByName(stored.select(*EVENT_COLUMNS, lit(False).alias("in_topic")))
    counts = combined.groupBy(EVENT_COLUMNS).agg(
        count_if(in_topic).alias("sent"), count_if(~in_topic).alias("kept")
    )
    return counts.groupBy(times.utc_hour("tsserver").alias("server_hour")).agg(
        F.sum(topic_count).alias("published"),
        F.sum(log_count).alias("stored"),
        count_if((topic_count > 0) & (log_count > 0)).alias("matched"),
        count_if(log_count == 0).alias("missing"),
        count_if(topic_count == 0).alias("log_only"),
        total(
            when((topic_count > 0) & (log_count > topic_count), log_count - topic_count)
        ).alias("extra_copies"),
    )


def profile_by_day(events: DataFrame) -> DataFrame:
    """Compute volume and data quality metrics per date partition and event type."""
    quality_checks = {
        "no_client_time": col("tsclient") <= 0,
        "no_sessid": col("sessid") == "",
        "empty_values": col("value") == "",
        "malformed_values": _is_measurement()
        & ~values.is_well_formed(*values.VALUE_PATTERNS),
    }
    counts = events.groupBy(EVENT_COLUMNS).count()
    return counts.groupBy(EVENT_LOG.day(), "event").agg(
        F.sum("count").alias("row_count"),
        count("*").alias("distinct_rows"),
        count_distinct(when(col("sessid") != "", col("sessid"))).alias("sessions"),
        *(
            sum_if(condition, "count").alias(name)
            for name, condition in quality_checks.items()
        ),
        F.max(length("value")).alias("longest_value"),
    )


def compute_hourly_lag(
    events: DataFrame, late_threshold_ms: int = 10 * MINUTE_MS
) -> DataFrame:
    """Compute exact percentiles of ingestion lag (server time minus client time) per server hour."""
    lag_ms = col("lag_ms")
    df = filter_valid_events(events).distinct()
    lags = df.select(times.hour_ms("tsserver"), col("tsserver") - col("tsclient")).toDF(
        "server_hour", "lag_ms"
    )
    by_hour = compute_distribution(lags, ["server_hour"], "lag_ms").groupBy(
        "server_hour"
    )
    hourly_stats = by_hour.agg(
        F.sum("occurrences").alias("events"),
        sum_if(lag_ms < 0, "occurrences").alias("ahead_events"),
        sum_if(lag_ms > late_threshold_ms, "occurrences").alias("late_events"),
        *(
            percentile("lag_ms", percent).alias(f"p{percent}_ms")
            for percent in (50, 95, 99)
        ),
        F.max(lag_ms).alias("max_ms"),
    )
    return hourly_stats.withColumn("server_hour", times.timestamp("server_hour"))


def summarize_logs(events: DataFrame, invalid: DataFrame) -> DataFrame:
    """Summarize both logs by log name, day and ``kind`` (event type or error reason)."""
    combined = events.select(lit(EVENT_LOG.name), "tsserver", "event", "value").union(
        invalid.select(
            lit(INVALID_EVENT_LOG.name), "tsserver", "error_reason", "raw_payload"
        )
    )
    renamed = combined.toDF("log_name", "tsserver", "kind", "payload")
    return renamed.groupBy("log_name", EVENT_LOG.day(), "kind").agg(
        count("*").alias("row_count"),
        F.sum(octet_length("payload")).alias("payload_bytes"),
        F.min("tsserver").alias("first_tsserver"),
        F.max("tsserver").alias("last_tsserver"),
    )
