"""Route player requests to the topics, or ingest them directly into both logs and the downstream mart."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from playledger.operators import messages, requests
from playledger.plans.mart import hourly_video_metrics
from playledger.plans.mart_store import MartStore
from playledger.schemas import EVENT_COLUMNS, EVENT_LOG, INVALID_EVENT_LOG, REQUESTS
from playledger.settings import Settings
from playledger.sources.day_table import DayTable
from playledger.sources.housekeeping import horizon_ms
from playledger.sources.inputs import stream_table
from playledger.sources.topics import open_topics
from playledger.sources.workspace import cached, resolve_output_folder
from playledger.streaming.runner import MicroBatch, for_each_batch, run

__all__ = [
    "gateway_route_requests",
    "ingest_requests_to_logs",
    "requests_to_hourly_metrics",
]


def stream_routed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests as routed records and dead-letter envelopes, reporting rejected counts in query progress."""
    validated_df = requests.validate(stream_table(spark, data_dir, REQUESTS))
    metrics = count("*").alias("received"), count("reject_code").alias("rejected")
    return requests.route(validated_df.observe("requests", *metrics))


def gateway_route_requests(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish records from valid requests to the raw topic and invalid requests to the dead-letter topic.

    Returns the decoded contents of both topics after the run.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    topics = open_topics(spark, out_dir)
    run(
        spark,
        out_dir,
        gateway=topics.publisher(
            messages.encode(stream_routed_requests(spark, data_dir))
        ),
    )
    published_df = messages.decode_raw(topics.published())
    return published_df.select("request_id", "record_index", "topic", *EVENT_COLUMNS)


def _ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    on_stored: Callable[[DataFrame], None] = lambda _: None,
) -> tuple[DayTable, DayTable]:
    """Ingest requests into both logs, calling ``on_stored`` with each micro-batch's accepted events."""
    event_log = DayTable(spark, out_dir, EVENT_LOG)
    invalid_log = DayTable(spark, out_dir, INVALID_EVENT_LOG)

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as routed_df:
            batch.append_once(event_log, requests.get_accepted_events(routed_df))
            batch.append_once(invalid_log, requests.get_rejected_envelopes(routed_df))
            on_stored(requests.get_accepted_events(routed_df))
        event_log.purge()
        invalid_log.purge()

    run(
        spark,
        out_dir,
        ingest=for_each_batch(stream_routed_requests(spark, data_dir), process_batch),
    )
    return event_log, invalid_log


def ingest_requests_to_logs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate requests and write them to the event log or the invalid event log, bypassing the topics.

    Returns the rows of both logs.
    """
    events_df, invalid_df = (
        log.read().select(
            lit(log.layout.name).alias("log_name"), "event_date", *log.layout.columns
        )
        for log in _ingest(spark, data_dir, resolve_output_folder(spark, out_dir))
    )
    return events_df.unionByName(invalid_df, allowMissingColumns=True)


def requests_to_hourly_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the pipeline end to end: ingest new requests into both logs, then build the mart from the event log.

    If ``trigger_seconds`` is set, the job runs until stopped and refreshes the mart after every micro-batch instead.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    if not Settings.of(spark).trigger_seconds:
        _ingest(spark, data_dir, out_dir)
        return hourly_video_metrics(spark, out_dir, out_dir)
    log = DayTable(spark, out_dir, EVENT_LOG)
    mart = MartStore(spark, out_dir)

    def refresh_mart(events_df: DataFrame) -> None:
        mart.refresh(events_df, log.read(), horizon_ms(log))
        mart.purge()

    _ingest(spark, data_dir, out_dir, refresh_mart)
    return mart.read()
