"""Gateway rules: validate each request as a whole, timestamp it, and route it to a topic.

A request stays in one row until it has been validated, so validation and routing never shuffle, and
both support streaming.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    forall,
    from_json,
    get,
    inline,
    isnotnull,
    least,
    lit,
    octet_length,
    posexplode,
    sha2,
    struct,
    transform,
    try_element_at,
    unhex,
    when,
    zeroifnull,
)

from playledger.functions import labels, strict_json, times, wire
from playledger.functions.arithmetic import total, sum_if
from playledger.operators.messages import (
    UNKNOWN_ADDRESS,
    UNKNOWN_DEVICE,
    with_pushdown_barrier,
)
from playledger.schemas import DLQ_TOPIC, EVENT_COLUMNS, RAW_TOPIC

# Rejection reasons, in the order they are checked.
REJECT_CODES = (
    "MALFORMED_JSON",
    "EMPTY_BATCH",
    "INVALID_TSCLIENT",
    "MISSING_SESSID",
    "MISSING_EVENT",
    "MISSING_VALUE",
)

# The session id and event name of the dead-letter envelope that wraps a rejected body.
ENVELOPE_SESSID = "MALFORMED_JSON_ERROR"
ENVELOPE_EVENT = "MALFORMED"

_TIME_FIELDS = ("tsclient", "tsserver")
_TEXT_FIELDS = ("sessid", "event", "value")
_RECORDS_SCHEMA = (
    "array<struct<tsclient: bigint, sessid: string, event: string, value: string>>"
)


def _has_wrong_type(member: Column) -> Column:
    name, token = member["name"], member["token"]
    is_invalid_time = (
        name.isin(*_TIME_FIELDS) & strict_json.token_to_integer(token).isNull()
    )
    is_invalid_text = name.isin(*_TEXT_FIELDS) & ~strict_json.is_string_token(token)
    return is_invalid_time | is_invalid_text


def _parse_element(element: Column) -> Column:
    def parse_members(members: Column) -> Column:
        def get_last_token(field: str) -> Column:
            matches = F.filter(members, lambda member: member["name"] == field)
            return try_element_at(matches, lit(-1))["token"]

        text_columns = (
            strict_json.token_to_string(get_last_token(field)).alias(field)
            for field in _TEXT_FIELDS
        )
        record = struct(
            strict_json.token_to_integer(get_last_token("tsclient")).alias("tsclient"),
            *text_columns,
        )
        non_object_error = struct(lit("record").alias("name"), element.alias("token"))
        type_error = when(members.isNull(), non_object_error).otherwise(
            get(F.filter(members, _has_wrong_type), 0)
        )
        return struct(record.alias("record"), type_error.alias("mistyped"))

    return strict_json.evaluate_once(strict_json.object_members(element), parse_members)


def parse_elements(body: Column) -> Column:
    """Parse each element separately; return null unless the body is one strict JSON array or JSON null.

    Each result holds the parsed ``record`` and, in ``mistyped``, the name and token of the first member
    with a type mismatch, if any. Keys are case-insensitive and unknown keys are ignored. Every occurrence
    of a duplicate key is type-checked, and the last non-null value is used.
    """
    return transform(strict_json.array_tokens(body), _parse_element)


def record_fault(record: Column) -> Column:
    """Return the reject code for a record's first missing or invalid field, or null if it is valid."""
    reject_code = when(zeroifnull(record["tsclient"]) <= 0, "INVALID_TSCLIENT")
    for field in _TEXT_FIELDS:
        reject_code = reject_code.when(
            coalesce(record[field], lit("")) == "", f"MISSING_{field.upper()}"
        )
    return reject_code


def _well_typed_records(elements: Column) -> Column:
    return when(
        forall(elements, lambda element: element["mistyped"].isNull()),
        elements["record"],
    )


def validate(requests: DataFrame) -> DataFrame:
    """Validate each request ``body``. One invalid record rejects the whole request.

    Adds ``records`` and ``record_count``, both null for a malformed body; ``reject_code``, null for a
    valid request; and ``failed_index``, the index of the first record with a missing or invalid field.
    Most bodies need only one ``from_json`` parse; the rest fall back to the strict parser.
    """
    body = col("body")
    lenient_records = col("lenient")
    strict_records = strict_json.evaluate_once(
        parse_elements(body), _well_typed_records
    )
    parsed_df = with_pushdown_barrier(
        requests.withColumn("lenient", from_json(body, _RECORDS_SCHEMA)),
        records=when(
            strict_json.is_round_trip_equal(body, lenient_records), lenient_records
        ).otherwise(strict_records),
    )
    records = col("records")
    record_errors = col("faults")
    first_error = get(array_compact(record_errors), 0)
    reject_code = (
        when(records.isNull(), "MALFORMED_JSON")
        .when(array_size(records) == 0, "EMPTY_BATCH")
        .otherwise(first_error)
    )
    validated_df = with_pushdown_barrier(
        parsed_df.withColumn("faults", transform(records, record_fault)),
        reject_code=reject_code,
        failed_index=(array_position(record_errors, first_error) - 1).cast("int"),
    )
    return validated_df.withColumn("record_count", array_size(records)).drop(
        "lenient", "faults"
    )


def _is_valid() -> Column:
    return col("reject_code").isNull()


def route(validated_requests: DataFrame) -> DataFrame:
    """Route accepted records to the raw topic and wrap each rejected body in one dead-letter envelope.

    ``tsserver`` is set to the request's arrival time, overriding any value the client sent.
    """
    envelope = struct(
        col("arrival_ms").alias("tsclient"),
        lit(ENVELOPE_SESSID).alias("sessid"),
        lit(ENVELOPE_EVENT).alias("event"),
        coalesce("body", lit("")).alias("value"),
    )
    output_records = when(_is_valid(), col("records")).otherwise(array(envelope))
    exploded_df = validated_requests.select(
        "request_id",
        when(_is_valid(), RAW_TOPIC).otherwise(DLQ_TOPIC).alias("topic"),
        col("arrival_ms").alias("tsserver"),
        posexplode(output_records).alias("record_index", "record"),
    )
    return exploded_df.select("*", "record.*").select(
        "request_id", "record_index", "topic", *EVENT_COLUMNS
    )


def get_accepted_events(routed_records: DataFrame) -> DataFrame:
    """Return event log rows for the records of valid requests."""
    return routed_records.filter(col("topic") == RAW_TOPIC).select(EVENT_COLUMNS)


def get_rejected_envelopes(routed_records: DataFrame) -> DataFrame:
    """Return invalid event log rows for rejected requests, matching their decoded dead-letter envelopes."""
    return routed_records.filter(col("topic") == DLQ_TOPIC).select(
        "tsserver",
        lit(UNKNOWN_ADDRESS).alias("gateway_ip"),
        lit(UNKNOWN_DEVICE).alias("uadev"),
        col("event").alias("error_reason"),
        wire.message().alias("raw_payload"),
    )


def get_rejects_with_headers(validated_requests: DataFrame) -> DataFrame:
    """Return invalid event log rows with the request headers, specific reject code and original body."""
    rejected_df = validated_requests.filter(~_is_valid()).select(
        "request_id",
        col("arrival_ms").alias("tsserver"),
        col("forwarded_for").alias("gateway_ip"),
        col("user_agent").alias("uadev"),
        col("reject_code").alias("error_reason"),
        col("body").alias("raw_payload"),
    )
    return rejected_df.fillna("")


def compute_route_totals(validated_requests: DataFrame) -> DataFrame:
    """Count requests, published messages and body bytes per topic and reject code."""
    topic = when(_is_valid(), RAW_TOPIC).otherwise(DLQ_TOPIC)
    return validated_requests.groupBy(topic.alias("topic"), "reject_code").agg(
        count("*").alias("requests"),
        F.sum(when(_is_valid(), col("record_count")).otherwise(1)).alias("messages"),
        total(octet_length("body")).alias("body_bytes"),
    )


def _most_frequent_reject_code() -> Column:
    """Aggregate to the most frequent reject code, breaking ties alphabetically; null if there are none."""
    negated_counts = [
        struct(
            (-count_if(col("reject_code") == code)).alias("rarity"),
            lit(code).alias("code"),
        )
        for code in REJECT_CODES
    ]
    return when(count("reject_code") > 0, least(*negated_counts)["code"])


def reject_rates(validated_requests: DataFrame) -> DataFrame:
    """Compute the reject rate and most frequent reject code per day and player version."""
    day = times.utc_date("arrival_ms")
    player = labels.player_version_or_unknown("user_agent")
    return validated_requests.groupBy(day.alias("day"), player.alias("player")).agg(
        count("*").alias("requests"),
        count("reject_code").alias("rejected"),
        (count("reject_code") / count("*")).alias("reject_rate"),
        sum_if(_is_valid(), "record_count").alias("accepted_records"),
        _most_frequent_reject_code().alias("top_reason"),
    )


def attribute_requests_to_sessions(validated_requests: DataFrame) -> DataFrame:
    """Group valid requests by their first record's session, returning counts and the latest arrival time."""
    session_ids = col("records.sessid")
    requests_by_session = validated_requests.filter(_is_valid()).groupBy(
        session_ids[0].alias("sessid")
    )
    return requests_by_session.agg(
        F.max("arrival_ms").alias("last_seen_ms"),
        count("*").alias("requests"),
        count_if(array_min(session_ids) != array_max(session_ids)).alias(
            "mixed_requests"
        ),
    )


def count_resends(requests: DataFrame) -> DataFrame:
    """Count requests and bytes that duplicate an earlier request body, per day and player version.

    Each distinct body has one original request, so resends are the total minus the originals. This
    avoids a self-join on duplicate bodies. Bodies are compared by their SHA-256 digests.
    """
    hashed_df = requests.filter(isnotnull("body")).select(
        unhex(sha2("body", 256)).alias("digest"),
        "arrival_ms",
        "request_id",
        labels.player_version_or_unknown("user_agent").alias("player"),
        octet_length("body").alias("bytes"),
    )
    earliest_request = F.min(struct("arrival_ms", "request_id", "player", "bytes"))
    originals_df = (
        hashed_df.groupBy("digest")
        .agg(earliest_request.alias("original"))
        .select("original.*")
    )

    def aggregate_daily(df: DataFrame, count_alias: str, bytes_alias: str) -> DataFrame:
        grouped = df.groupBy(times.utc_date("arrival_ms").alias("day"), "player")
        return grouped.agg(
            count("*").alias(count_alias), F.sum("bytes").alias(bytes_alias)
        )

    totals_df = aggregate_daily(hashed_df, "requests", "bytes")
    joined_df = totals_df.join(
        aggregate_daily(originals_df, "originals", "original_bytes"),
        ["day", "player"],
        "left",
    )
    resend_count = col("requests") - zeroifnull("originals")
    return joined_df.select(
        "day",
        "player",
        "requests",
        resend_count.alias("resent"),
        (resend_count / col("requests")).alias("resend_rate"),
        (col("bytes") - zeroifnull("original_bytes")).alias("resent_bytes"),
    )


def profile_record_fields(requests: DataFrame) -> DataFrame:
    """Compute field counts and first and last seen times per player version, key and JSON type.

    Includes every body that is one strict JSON array, whether accepted or rejected. ``known`` marks the
    keys that the gateway reads; it discards all others.
    """
    player = labels.player_version_or_unknown("user_agent").alias("player")
    records = explode(strict_json.array_tokens(col("body"))).alias("record")
    members_df = requests.select("request_id", "arrival_ms", player, records).select(
        "*", inline(strict_json.raw_object_members(col("record")))
    )
    group_keys = (
        "player",
        col("key").alias("field"),
        strict_json.json_type(col("token")).alias("json_type"),
    )
    stats_df = members_df.groupBy(*group_keys).agg(
        count("*").alias("occurrences"),
        count_distinct("request_id").alias("requests"),
        F.min("arrival_ms").alias("first_seen_ms"),
        F.max("arrival_ms").alias("last_seen_ms"),
    )
    is_known = (
        strict_json.casefold_key(col("field"))
        .isin(*_TIME_FIELDS, *_TEXT_FIELDS)
        .alias("known")
    )
    return stats_df.select(
        *stats_df.columns[: len(group_keys)],
        is_known,
        *stats_df.columns[len(group_keys) :],
    )
