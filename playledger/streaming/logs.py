"""Stream the topics into the event log and the invalid event log. Undecodable messages are counted and skipped.

If ``spark.playledger.jdbc_url`` is set, each log is also written to that database. If
``spark.playledger.upkeep_seconds`` is set, each stream also runs retention and compaction at that wall-clock interval.
"""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import DataStreamWriter

from playledger.operators import logs, messages
from playledger.schemas import (
    DLQ_TOPIC,
    EVENT_LOG,
    INVALID_EVENT_LOG,
    RAW_TOPIC,
    RETENTION_DAYS,
)
from playledger.settings import Settings
from playledger.sources.database import Database
from playledger.sources.day_table import DayTable
from playledger.sources.housekeeping import (
    compact,
    expire,
    compact_changes,
    retention_cutoff_ms,
)
from playledger.sources.inputs import stream_table_appends
from playledger.sources.merge import append_missing
from playledger.sources.topics import open_topics
from playledger.sources.workspace import resolve_output_folder
from playledger.streaming.runner import MicroBatch, checkpoint_dir, for_each_batch, run

__all__ = [
    "stream_raw_to_event_log",
    "stream_dlq_to_invalid_log",
    "run_both_log_streams",
    "stream_dedupe_events",
]

DISTINCT_EVENTS = EVENT_LOG.variant("distinct_events")

_DECODERS = {RAW_TOPIC: messages.decode_raw, DLQ_TOPIC: messages.decode_dead_letters}
LOG_LAYOUTS = {RAW_TOPIC: EVENT_LOG, DLQ_TOPIC: INVALID_EVENT_LOG}


def stream_decoded_topic(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    """Read a topic as a stream of decoded log rows."""
    return decoded(open_topics(spark, data_dir).stream(topic), topic)


def decoded(messages_df: DataFrame, topic: str) -> DataFrame:
    """Decode a message stream into log rows. Undecodable messages are dropped and counted in query progress."""
    parsed_df = _DECODERS[topic](messages_df.select("message"))
    log_df = parsed_df.select("decoded", *LOG_LAYOUTS[topic].columns)
    undecodable_count = count_if(~col("decoded")).alias("undecodable")
    observed_df = log_df.observe(
        "messages", count("*").alias("received"), undecodable_count
    )
    return observed_df.filter("decoded").drop("decoded")


def read_event_stream(data_dir: str, source: str, target: DayTable) -> DataFrame:
    """Return the input event stream for ``target``, from the event log ('log') or the decoded raw topic ('topic')."""
    spark = target.spark
    if source == "log":
        return stream_table_appends(
            spark, data_dir, EVENT_LOG, checkpoint_dir(target.root, target.layout.name)
        )
    if source == "topic":
        return stream_decoded_topic(spark, data_dir, RAW_TOPIC)
    raise ValueError(f"The source of events is 'log' or 'topic', not {source!r}.")


def _build_log_writer(
    stream_df: DataFrame, log: DayTable, database: Database | None
) -> DataStreamWriter:
    maintenance_interval_seconds, last_maintenance_time = (
        Settings.of(log.spark).upkeep_seconds,
        0.0,
    )

    def process_batch(batch: MicroBatch) -> None:
        nonlocal last_maintenance_time
        appended_df = batch.append_once(log, batch.rows)
        if database:
            is_new_batch = appended_df is not None
            database.load(
                log.layout,
                appended_df if is_new_batch else batch.rows,
                log,
                all_new=is_new_batch,
            )
        if (
            maintenance_interval_seconds
            and (now := time.time()) - last_maintenance_time
            >= maintenance_interval_seconds
        ):
            expire(
                log,
                retention_cutoff_ms(int(now * 1000), RETENTION_DAYS[log.layout.name]),
            )
            compact(log)
            last_maintenance_time = now
        log.purge()

    if database:
        database.create(log.layout)
    return for_each_batch(stream_df, process_batch)


def _populate_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None, *topics: str
) -> list[DataFrame]:
    out_dir = resolve_output_folder(spark, out_dir)
    database = Database(spark, out_dir) if Settings.of(spark).jdbc_url else None
    tables = {topic: DayTable(spark, out_dir, LOG_LAYOUTS[topic]) for topic in topics}
    writers = {
        log.layout.name: _build_log_writer(
            stream_decoded_topic(spark, data_dir, topic), log, database
        )
        for topic, log in tables.items()
    }
    run(spark, out_dir, **writers)
    return [log.read() for log in tables.values()]


def stream_raw_to_event_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the raw topic and append each message to the event log exactly once."""
    return _populate_logs(spark, data_dir, out_dir, RAW_TOPIC)[0]


def stream_dlq_to_invalid_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode the dead-letter topic and append each message to the invalid event log exactly once."""
    return _populate_logs(spark, data_dir, out_dir, DLQ_TOPIC)[0]


def run_both_log_streams(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run both log streams concurrently, restarting on failure, and return a summary of the logs."""
    return logs.summarize_logs(
        *_populate_logs(spark, data_dir, out_dir, RAW_TOPIC, DLQ_TOPIC)
    ).drop("payload_bytes")


def stream_dedupe_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and store events from the raw topic, regardless of how often or how late duplicates arrive.

    Events are deduplicated against the stored log, which avoids a separate, unbounded state store. Each
    micro-batch reads only the server time ranges that it covers.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    log = DayTable(spark, out_dir, DISTINCT_EVENTS)

    def process_batch(batch: MicroBatch) -> None:
        append_missing(log, batch.rows)
        compact_changes(log)
        log.purge()

    run(
        spark,
        out_dir,
        distinct_events=for_each_batch(
            stream_decoded_topic(spark, data_dir, RAW_TOPIC), process_batch
        ),
    )
    return log.read().drop("event_date")
