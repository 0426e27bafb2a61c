"""Raw and dead-letter topics, backed by Kafka if brokers are configured and by files otherwise.

Both backends return (topic, topic_partition, topic_offset, broker_ts, message), where
``topic`` is 'raw' or 'dlq'.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    current_timestamp,
    get,
    lit,
    make_valid_utf8,
    split,
    struct,
    timestamp_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from playledger.schemas import DLQ_TOPIC, DLQ_MESSAGES, RAW_TOPIC, RAW_MESSAGES
from playledger.settings import Settings
from playledger.sources.folders import Folder
from playledger.sources.inputs import read_table, stream_files, stream_table

_EXPORT_LAYOUTS = {RAW_TOPIC: RAW_MESSAGES, DLQ_TOPIC: DLQ_MESSAGES}
_PUBLISHED_DIR = "topics"
_PUBLISHED_SCHEMA = "request_id bigint, record_index int, broker_ts timestamp, message string, topic string"


def _with_topic(messages_df: DataFrame, topic: str) -> DataFrame:
    return messages_df.select(lit(topic).alias("topic"), *RAW_MESSAGES.columns)


@dataclass(frozen=True)
class FolderTopics:
    """Parquet-backed topics. Reads the gateway's output under ``topics/``, falling back to exported tables."""

    spark: SparkSession
    root: str

    def _is_published(self) -> bool:
        return Folder(self.spark, self.root).has(_PUBLISHED_DIR)

    @staticmethod
    def _positioned(published_df: DataFrame, topic: str) -> DataFrame:
        """Filter to ``topic`` and add partition and offset columns.

        Messages are ordered only within a request, so the request ID serves as the partition.
        """
        return published_df.filter(col("topic") == topic).withColumns(
            {
                "topic_partition": col("request_id"),
                "topic_offset": col("record_index").cast("bigint"),
            }
        )

    def read(
        self, topic: str, time_range_ms: tuple[int, int] | None = None
    ) -> DataFrame:
        """Read the topic as a batch, optionally limited to a ``[start, end)`` range of broker timestamps."""
        if self._is_published():
            messages_df = self._positioned(self.published(), topic)
        else:
            messages_df = read_table(self.spark, self.root, _EXPORT_LAYOUTS[topic])
        if time_range_ms:
            start, end = (timestamp_millis(lit(ms)) for ms in time_range_ms)
            messages_df = messages_df.filter(
                (col("broker_ts") >= start) & (col("broker_ts") < end)
            )
        return _with_topic(messages_df, topic)

    def stream(self, topic: str, from_start: bool = False) -> DataFrame:
        """Read the topic as a stream. File sources start from the beginning regardless of ``from_start``."""
        if self._is_published():
            published_df = stream_files(
                self.spark, f"{self.root}/{_PUBLISHED_DIR}", _PUBLISHED_SCHEMA
            )
            return _with_topic(self._positioned(published_df, topic), topic)
        return _with_topic(
            stream_table(self.spark, self.root, _EXPORT_LAYOUTS[topic]), topic
        )

    def publisher(self, messages_df: DataFrame) -> DataStreamWriter:
        """Build an exactly-once stream writer for routed messages, partitioned by topic."""
        broker_ts = current_timestamp().alias("broker_ts")
        writer = messages_df.select(
            "request_id", "record_index", broker_ts, "message", "topic"
        ).writeStream
        options = {"path": f"{self.root}/{_PUBLISHED_DIR}", "compression": "zstd"}
        return writer.format("parquet").partitionBy("topic").options(**options)

    def published(self) -> DataFrame:
        """Read the output of :meth:`publisher`, including request_id, record_index, topic and message."""
        return self.spark.read.schema(_PUBLISHED_SCHEMA).parquet(
            f"{self.root}/{_PUBLISHED_DIR}"
        )


def _record_text() -> Column:
    return make_valid_utf8(col("value").cast("string")).alias("message")


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka-backed topics. Requires Spark's Kafka connector on the classpath."""

    spark: SparkSession
    settings: Settings

    def source_options(self, topic: str) -> dict[str, str | int]:
        """Return options for batch and streaming reads. Splits a topic's few partitions across all cores."""
        return {
            "kafka.bootstrap.servers": self.settings.kafka_servers,
            "subscribe": (
                self.settings.raw_topic
                if topic == RAW_TOPIC
                else self.settings.dlq_topic
            ),
            "groupIdPrefix": f"{self.settings.consumer_group_prefix}-{topic}",
            "minPartitions": self.spark.sparkContext.defaultParallelism,
        }

    def stream_options(self, topic: str) -> dict[str, str | int]:
        """Return options for a streaming read. Starting offsets apply only when no checkpoint exists."""
        options = self.source_options(topic) | {
            "startingOffsets": self.settings.starting_offsets
        }
        if self.settings.offsets_per_batch:
            options["maxOffsetsPerTrigger"] = self.settings.offsets_per_batch
        return options

    @staticmethod
    def range_options(start_ms: int, end_ms: int) -> dict[str, str | int]:
        """Return options that bound a read by each partition's first offsets at or after the broker timestamps."""
        return {
            "startingTimestamp": start_ms,
            "endingTimestamp": end_ms,
            "startingOffsetsByTimestampStrategy": "latest",
        }

    def sink_options(self) -> dict[str, str]:
        """Return producer options that require acks from all in-sync replicas and compress batches."""
        return {
            "kafka.bootstrap.servers": self.settings.kafka_servers,
            "kafka.acks": "all",
            "kafka.compression.type": "zstd",
        }

    @staticmethod
    def from_records(records_df: DataFrame, topic: str) -> DataFrame:
        """Convert Kafka records to the common topic schema."""
        messages_df = records_df.select(
            col("partition").cast("bigint").alias("topic_partition"),
            col("offset").alias("topic_offset"),
            col("timestamp").alias("broker_ts"),
            _record_text(),
        )
        return _with_topic(messages_df, topic)

    def to_records(self, messages_df: DataFrame) -> DataFrame:
        """Convert routed messages to Kafka records, with the request ID and record index in an ``origin`` header.

        Records are unkeyed so that a high-volume session cannot create a hot partition.
        """
        topic_name = when(col("topic") == RAW_TOPIC, self.settings.raw_topic).otherwise(
            self.settings.dlq_topic
        )
        origin = concat_ws(":", "request_id", "record_index").cast("binary")
        headers = array(struct(lit("origin").alias("key"), origin.alias("value")))
        return messages_df.select(
            topic_name.alias("topic"),
            col("message").alias("value"),
            headers.alias("headers"),
        )

    @staticmethod
    def with_origin(records_df: DataFrame, topic: str) -> DataFrame:
        """Convert Kafka records back to routed messages and deduplicate them.

        The publisher may write duplicates. Records from other producers have no ``origin`` header and are all kept.
        """
        header = get(F.filter("headers", lambda header: header["key"] == "origin"), 0)
        origin = split(header["value"].cast("string"), ":")
        messages_df = records_df.select(
            get(origin, 0).try_cast("bigint").alias("request_id"),
            get(origin, 1).try_cast("int").alias("record_index"),
            lit(topic).alias("topic"),
            _record_text(),
            when(header.isNull(), struct("partition", "offset")).alias("stray"),
        )
        return messages_df.distinct().drop("stray")

    def read(
        self, topic: str, time_range_ms: tuple[int, int] | None = None
    ) -> DataFrame:
        """Read the topic as a batch, optionally limited to the offsets between two broker timestamps."""
        reader = self.spark.read.format("kafka").options(**self.source_options(topic))
        if time_range_ms:
            reader = reader.options(**self.range_options(*time_range_ms))
        return self.from_records(reader.load(), topic)

    def stream(self, topic: str, from_start: bool = False) -> DataFrame:
        """Read the topic as a stream. ``from_start`` overrides the configured starting offsets with ``earliest``."""
        reader = self.spark.readStream.format("kafka").options(
            **self.stream_options(topic)
        )
        if from_start:
            reader = reader.option("startingOffsets", "earliest")
        return self.from_records(reader.load(), topic)

    def publisher(self, messages_df: DataFrame) -> DataStreamWriter:
        """Build an at-least-once stream writer that sends each routed message to its topic."""
        return (
            self.to_records(messages_df)
            .writeStream.format("kafka")
            .options(**self.sink_options())
        )

    def published(self) -> DataFrame:
        """Read the retained messages of both topics as (request_id, record_index, topic, message)."""
        reader = self.spark.read.format("kafka").option("includeHeaders", True)
        raw_df, dlq_df = (
            self.with_origin(reader.options(**self.source_options(topic)).load(), topic)
            for topic in (RAW_TOPIC, DLQ_TOPIC)
        )
        return raw_df.unionByName(dlq_df)


def open_topics(spark: SparkSession, root: str) -> FolderTopics | KafkaTopics:
    """Return Kafka-backed topics if brokers are configured, otherwise file-backed topics under ``root``."""
    settings = Settings.of(spark)
    return (
        KafkaTopics(spark, settings)
        if settings.kafka_servers
        else FolderTopics(spark, root)
    )
