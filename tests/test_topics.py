"""End-to-end tests for file-backed topics, and unit tests for Kafka code that does not need a broker."""

from datetime import datetime, timezone

from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from playledger.schemas import DLQ_TOPIC, EVENT_LOG, INVALID_EVENT_LOG, RAW_TOPIC
from playledger.sources.inputs import read_table
from playledger.sources.topics import KafkaTopics, open_topics
from playledger.streaming.gateway import gateway_route_requests, ingest_requests_to_logs
from playledger.streaming.logs import run_both_log_streams
from tests.support import assert_rows, configured, collect_sorted_rows


def open_kafka_topics(spark, **settings) -> KafkaTopics:
    # The broker address is a placeholder; no connection is made.
    with configured(spark, kafka_servers="broker.example:9092", **settings):
        return open_topics(spark, "unused")


def test_ingest_via_topics_matches_direct_ingest(spark, odd_dir, tmp_path):
    topics_dir = str(tmp_path / "by_topics")
    direct_dir = str(tmp_path / "direct")
    gateway_route_requests(spark, odd_dir, topics_dir)
    run_both_log_streams(spark, topics_dir, topics_dir)
    ingest_requests_to_logs(spark, odd_dir, direct_dir)
    for layout in (EVENT_LOG, INVALID_EVENT_LOG):
        assert_rows(
            read_table(spark, topics_dir, layout),
            collect_sorted_rows(read_table(spark, direct_dir, layout)),
        )


def test_kafka_options_reflect_settings(spark):
    topics = open_kafka_topics(spark, dlq_topic="bad", offsets_per_batch=500)
    assert topics.stream_options(DLQ_TOPIC) == {
        "kafka.bootstrap.servers": "broker.example:9092",
        "subscribe": "bad",
        "groupIdPrefix": "playledger-dlq",
        "minPartitions": spark.sparkContext.defaultParallelism,
        "startingOffsets": "latest",
        "maxOffsetsPerTrigger": 500,
    }
    assert topics.source_options(RAW_TOPIC)["subscribe"] == "video.telemetry.raw"
    assert {
        "kafka.acks": "all",
        "kafka.compression.type": "zstd",
    }.items() <= topics.sink_options().items()


def test_kafka_round_trip_deduplicates_routed_messages(spark):
    topics = open_kafka_topics(spark)
    rows = [(7, 2, RAW_TOPIC, '{"é":1}'), (8, 0, DLQ_TOPIC, "{}")]
    routed_df = spark.createDataFrame(
        rows, "request_id bigint, record_index int, topic string, message string"
    )
    records_df = topics.to_records(routed_df).withColumn(
        "value", col("value").cast("binary")
    )
    metadata_columns = {"partition": lit(0), "offset": monotonically_increasing_id()}
    records_df = records_df.union(records_df).withColumns(metadata_columns)
    for row, topic_name in zip(
        rows, ["video.telemetry.raw", "video.telemetry.dlq"], strict=True
    ):
        assert_rows(
            topics.with_origin(records_df.filter(col("topic") == topic_name), row[2]),
            [row],
        )
    headerless_df = records_df.withColumn("headers", F.slice("headers", 1, 0))
    assert topics.with_origin(headerless_df, RAW_TOPIC).count() == 4


def test_kafka_replay_is_bounded_by_timestamp_range():
    assert {
        "startingTimestamp": 5,
        "endingTimestamp": 9,
    }.items() <= KafkaTopics.range_options(5, 9).items()


def test_kafka_records_with_invalid_utf8_or_null_values_are_retained(spark):
    timestamp = datetime(2025, 11, 1)
    rows = [
        (2, 5, timestamp.replace(tzinfo=timezone.utc), value)
        for value in (b"a\xff", None)
    ]
    records_df = spark.createDataFrame(
        rows, "partition int, offset bigint, timestamp timestamp, value binary"
    )
    expected = [
        (RAW_TOPIC, 2, 5, timestamp, text)
        for text in ("a\N{REPLACEMENT CHARACTER}", None)
    ]
    assert_rows(KafkaTopics.from_records(records_df, RAW_TOPIC), expected)
