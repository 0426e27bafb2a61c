"""Convert between topic messages and log rows.

Decoding never fails or drops a row: an undecodable message gets an error code in ``fault``, one of
NO_MESSAGE, NOT_JSON, NOT_OBJECT and WRONG_TYPE. Decoding supports streaming and does not shuffle.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    isnotnull,
    least,
    lit,
    shiftright,
    struct,
    timestamp_millis,
    when,
)

from playledger.functions import strict_json, wire
from playledger.operators.skew import with_running_aggregates
from playledger.schemas import EVENT_COLUMNS, EVENT_LOG, INVALID_EVENT_LOG

# Defaults for the invalid event log when a dead letter has no sender address or device.
UNKNOWN_ADDRESS = "API_INTERNAL_GATEWAY"
UNKNOWN_DEVICE = "DLQ_ERROR_AGENT"


def with_pushdown_barrier(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that Spark evaluates them only once per row.

    Predicate pushdown copies a regular column's expression into the filter, which would repeat the
    parsing. Filters are not pushed through a generator, so the columns are emitted by one.
    """
    fields = (column.alias(name) for name, column in columns.items())
    return df.select("*", inline(array(struct(*fields))))


def _typed_fields(*tokens: Column) -> Column:
    """Parse the five event fields, using 0 or '' if missing or null, and null on a type mismatch."""
    fields = []
    for (name, data_type), token in zip(EVENT_LOG.columns.items(), tokens, strict=True):
        if data_type == "bigint":
            field = when(token.isNull(), 0).otherwise(
                strict_json.token_to_integer(token)
            )
        else:
            field = when(token.isNull(), "").when(
                strict_json.is_string_token(token), strict_json.token_to_string(token)
            )
        fields.append(field.alias(name))
    return struct(*fields)


def _with_fields(messages: DataFrame) -> DataFrame:
    """Add ``fields``, a struct that is null unless the message is exactly one JSON object."""
    message = col("message")
    strict_fields = strict_json.read_object(message, EVENT_COLUMNS, _typed_fields)
    fields = when(
        wire.is_plain_message(message), wire.parse_plain_message(message)
    ).otherwise(strict_fields)
    return with_pushdown_barrier(messages, fields=fields)


def _with_decode_result(df: DataFrame, required_columns: Iterable[str]) -> DataFrame:
    """Replace ``fields`` with ``decoded`` and ``fault``. Classifying the error requires a second parse."""
    message = col("message")
    is_decoded = col("decoded")
    error_code = (
        when(is_decoded, None)
        .when(col("fields").isNotNull(), "WRONG_TYPE")
        .when(message.isNull(), "NO_MESSAGE")
        .when(strict_json.is_json(message), "NOT_OBJECT")
        .otherwise("NOT_JSON")
    )
    has_required_columns = least(*map(isnotnull, required_columns))
    return (
        df.withColumn("decoded", has_required_columns)
        .withColumn("fault", error_code)
        .drop("fields")
    )


def decode_raw(messages: DataFrame) -> DataFrame:
    """Add the event log columns, ``decoded`` and ``fault`` to raw topic messages."""
    return _with_decode_result(
        _with_fields(messages).select("*", "fields.*"), EVENT_COLUMNS
    )


def decode_dead_letters(messages: DataFrame) -> DataFrame:
    """Add the invalid event log columns, ``decoded`` and ``fault`` to dead-letter topic messages.

    A type mismatch is an error only if the field is used to build the output row.
    """
    event = col("fields.event")
    value = col("fields.value")
    parsed_df = _with_fields(messages).withColumns(
        {
            "tsserver": col("fields.tsserver"),
            "gateway_ip": when(event == "geoip", value).otherwise(UNKNOWN_ADDRESS),
            "uadev": when(event == "uadev", value).otherwise(UNKNOWN_DEVICE),
            "error_reason": when(event == "", col("fields.sessid")).otherwise(event),
            "raw_payload": col("message"),
        }
    )
    return _with_decode_result(parsed_df, INVALID_EVENT_LOG.columns)


def decode_events(messages: DataFrame) -> DataFrame:
    """Return event log rows for the raw messages that decode successfully."""
    return (
        decode_raw(messages.select("message")).filter("decoded").select(EVENT_COLUMNS)
    )


def find_undecodable(raw_messages: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Return the messages from both topics that fail to decode, each with its ``reason``."""
    raw_failures_df, dlq_failures_df = (
        decoded_df.filter(~col("decoded")).select(
            *raw_messages.columns, col("fault").alias("reason")
        )
        for decoded_df in (decode_raw(raw_messages), decode_dead_letters(dead_letters))
    )
    return raw_failures_df.unionByName(dlq_failures_df)


def encode(events: DataFrame) -> DataFrame:
    """Add each event's ``message`` in the wire format. Decoding it returns the original event."""
    return events.withColumn("message", wire.message())


def filter_by_broker_time(messages: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    """Return messages with a broker timestamp in [from_ms, to_ms), numbered from 1 per topic partition."""
    start = timestamp_millis(lit(from_ms))
    end = timestamp_millis(lit(to_ms))
    running_counts_df = with_running_aggregates(
        messages.filter((col("broker_ts") >= start) & (col("broker_ts") < end)),
        keys=["topic", "topic_partition"],
        chunk=shiftright("topic_offset", 16),
        order=["topic_offset"],
        earlier=(F.sum, lit(1)),
    )
    position = (col("earlier") + 1).alias("position")
    return running_counts_df.select(
        "topic", "topic_partition", "topic_offset", position, "broker_ts", "message"
    )
