"""Tests for decoding and encoding topic messages. All messages are synthetic, and many are deliberately malformed."""

import json
from datetime import datetime

from playledger.operators import messages
from playledger.schemas import EVENT_COLUMNS, EVENT_LOG, INVALID_EVENT_LOG, RAW_MESSAGES
from tests import odd_tables, plain_rules
from tests.support import assert_rows, create_df


def create_raw_messages_df(spark, payloads):
    rows = [
        (0, offset, datetime(2025, 1, 1), payload)
        for offset, payload in enumerate(payloads)
    ]
    return create_df(spark, RAW_MESSAGES, rows)


def test_decoding_corrupted_messages_matches_reference_implementation(spark):
    originals = odd_tables.JSON_OBJECTS + [
        odd_tables.as_json(row) for row in odd_tables.events()[:60]
    ]
    payloads = (
        odd_tables.NON_OBJECTS
        + originals
        + plain_rules.generate_corrupted_texts(originals, 20_000, seed=2)
    )
    rows = (
        messages.decode_raw(create_raw_messages_df(spark, payloads))
        .orderBy("topic_offset")
        .collect()
    )

    assert {row.fault for row in rows} == {
        None,
        "NO_MESSAGE",
        "NOT_JSON",
        "NOT_OBJECT",
        "WRONG_TYPE",
    }
    for payload, row in zip(payloads, rows, strict=True):
        actual = (
            tuple(row[name] for name in EVENT_COLUMNS) if row.decoded else row.fault
        )
        assert actual == plain_rules.decode(payload), payload


def test_dead_letter_decoding_validates_only_fields_used_in_output(spark):
    valid_messages = [
        '{"tsserver":5,"event":"geoip","value":"192.0.2.1","sessid":7,"tsclient":"x"}',
        '{"event":"uadev","value":"tv"}',
        '{"event":"","sessid":"s4","value":[]}',
        "{}",
    ]
    invalid_messages = [
        '{"event":"geoip","value":5}',
        '{"sessid":5}',
        '{"event":1}',
        '{"tsserver":1.0}',
        "[]",
    ]
    decoded_df = messages.decode_dead_letters(
        create_raw_messages_df(spark, valid_messages + invalid_messages)
    )
    assert_rows(
        decoded_df.filter("decoded").select(*INVALID_EVENT_LOG.columns),
        [
            (5, "192.0.2.1", "DLQ_ERROR_AGENT", "geoip", valid_messages[0]),
            (0, "API_INTERNAL_GATEWAY", "tv", "uadev", valid_messages[1]),
            (0, "API_INTERNAL_GATEWAY", "DLQ_ERROR_AGENT", "s4", valid_messages[2]),
            (0, "API_INTERNAL_GATEWAY", "DLQ_ERROR_AGENT", "", valid_messages[3]),
        ],
    )


def test_encoding_matches_wire_format_byte_for_byte(spark):
    event = (0, -5, "", 'a"b\\u001F/é😀\x7f', "\b\f\n\r\t\x00\x1f<>&\u2028\u2029")
    (message,) = (
        messages.encode(create_df(spark, EVENT_LOG, [event])).select("message").first()
    )
    assert message == (
        '{"tsclient":0,"tsserver":-5,"sessid":"","event":"a\\"b\\\\u001F/é😀\x7f",'
        '"value":"\\b\\f\\n\\r\\t\\u0000\\u001f\\u003c\\u003e\\u0026\\u2028\\u2029"}'
    )


def test_encode_decode_round_trip(spark):
    characters = [*map(chr, range(0x180)), "\u2028", "\ufeff", "\U0010ffff"]
    events = odd_tables.events() + [
        (2**63 - 1, -(2**63), char, f"{char}:,", char * 3) for char in characters
    ]
    encoded_df = messages.encode(create_df(spark, EVENT_LOG, events)).select("message")
    assert_rows(messages.decode_events(encoded_df), events)
    assert sorted(
        tuple(json.loads(row.message).values()) for row in encoded_df.collect()
    ) == sorted(events)
