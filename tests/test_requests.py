"""Tests for request validation and routing. All request bodies are synthetic, and many are deliberately malformed."""

import json

from playledger.functions.times import day_key_from_ms
from playledger.operators import requests
from playledger.schemas import REQUESTS
from playledger.streaming.gateway import ingest_requests_to_logs
from tests import odd_tables, plain_rules
from tests.support import (
    assert_rows,
    append_input_file,
    create_df,
    sort_rows,
    get_physical_plan,
    collect_sorted_rows,
)

VALID_RECORD = odd_tables.JSON_OBJECTS[0]


def create_requests_df(spark, bodies, arrival_ms=1_000):
    rows = [
        (request_id, arrival_ms, None, None, body)
        for request_id, body in enumerate(bodies)
    ]
    return create_df(spark, REQUESTS, rows)


def to_event_row(record: dict, arrival_ms: int) -> tuple:
    return (
        record["tsclient"],
        arrival_ms,
        record["sessid"],
        record["event"],
        record["value"],
    )


def get_validation_results(spark, bodies) -> list[tuple]:
    validated_df = requests.validate(create_requests_df(spark, bodies)).orderBy(
        "request_id"
    )
    return [
        tuple(row)
        for row in validated_df.select(
            "reject_code", "failed_index", "record_count"
        ).collect()
    ]


def test_validation_of_corrupted_bodies_matches_reference_implementation(spark):
    seed_bodies = [body for body in odd_tables.make_edge_case_bodies() if body]
    bodies = odd_tables.make_edge_case_bodies() + plain_rules.generate_corrupted_texts(
        seed_bodies, 20_000, seed=1
    )
    expected = [plain_rules.validate_body(body) for body in bodies]
    assert {code for code, _, _ in expected} == {None, *requests.REJECT_CODES}

    for body, actual, (code, index, records) in zip(
        bodies, get_validation_results(spark, bodies), expected, strict=True
    ):
        assert actual == (code, index, None if records is None else len(records)), body
    accepted_df = requests.get_accepted_events(
        requests.route(requests.validate(create_requests_df(spark, bodies)))
    )
    valid_records = [
        record for code, _, records in expected if code is None for record in records
    ]
    assert_rows(accepted_df, [to_event_row(record, 1_000) for record in valid_records])


def test_type_error_takes_precedence_over_earlier_missing_field(spark):
    bodies = [
        f'[{VALID_RECORD},{{"tsclient":1}},{{}}]',
        f'[{VALID_RECORD},{{"tsclient":1}},{{"value":5}}]',
        "null",
        " [ ] ",
    ]
    assert get_validation_results(spark, bodies) == [
        ("MISSING_SESSID", 1, 3),
        ("MALFORMED_JSON", None, None),
        ("EMPTY_BATCH", None, 0),
        ("EMPTY_BATCH", None, 0),
    ]


def test_rejects_body_with_injected_end_marker(spark):
    suffixes = [',["end"]]}', ',["end"]],"items":[[]', '],"x":[0', ',["\\u0065nd"]]}']
    assert set(
        get_validation_results(
            spark, [f"[{VALID_RECORD}]{suffix}" for suffix in suffixes]
        )
    ) == {("MALFORMED_JSON", None, None)}


def test_large_bodies_and_values_are_fully_parsed(spark):
    spaced_record = odd_tables.JSON_OBJECTS[1]
    escaped_record = json.dumps(
        {"tsclient": 1, "sessid": "a", "event": "e", "value": '"é\\' * 100_000}
    )
    bodies = [
        f"[{','.join([record] * 20_000)}{suffix}]"
        for record in (VALID_RECORD, spaced_record)
        for suffix in ("", ",{}")
    ]
    assert get_validation_results(spark, [*bodies, f"[{escaped_record}]"]) == [
        *[(None, None, 20_000), ("INVALID_TSCLIENT", 20_000, 20_001)] * 2,
        (None, None, 1),
    ]


def test_routes_entire_request_to_one_topic_with_server_timestamp(spark):
    timestamped_record = (
        '{"tsclient":7,"tsserver":3,"sessid":"a","event":"e","value":" v "}'
    )
    invalid_body = f'[{VALID_RECORD},{{"tsclient":7}}]'
    routed_df = requests.route(
        requests.validate(
            create_requests_df(
                spark,
                [f"[{timestamped_record},{timestamped_record}]", invalid_body, None],
                50,
            )
        )
    )
    assert_rows(
        routed_df,
        [
            (0, 0, "raw", 7, 50, "a", "e", " v "),
            (0, 1, "raw", 7, 50, "a", "e", " v "),
            (1, 0, "dlq", 50, 50, "MALFORMED_JSON_ERROR", "MALFORMED", invalid_body),
            (2, 0, "dlq", 50, 50, "MALFORMED_JSON_ERROR", "MALFORMED", ""),
        ],
    )


def test_filtering_on_validation_result_does_not_shuffle_or_reparse(spark, odd_dir):
    validated_df = requests.validate(
        spark.read.parquet(f"{odd_dir}/ingest_requests.parquet")
    )
    filtered_plan = get_physical_plan(
        requests.get_accepted_events(requests.route(validated_df))
    )
    assert filtered_plan.count("from_json") == get_physical_plan(validated_df).count(
        "from_json"
    )
    assert "Exchange" not in filtered_plan


def test_ingest_writes_each_request_to_one_log_exactly_once(spark, data_dir, out_dir):
    request_rows = odd_tables.requests()
    for batch in (request_rows[:300], request_rows[300:], []):
        stored_df = ingest_requests_to_logs(
            spark, append_input_file(data_dir, REQUESTS, batch), out_dir
        )

    expected_events, expected_rejected = [], []
    for _, arrival_ms, _, _, body in request_rows:
        code, _, records = plain_rules.validate_body(body)
        if code is None:
            event_rows = [to_event_row(record, arrival_ms) for record in records]
            expected_events += [
                (
                    "event_log",
                    day_key_from_ms(arrival_ms),
                    *event,
                    None,
                    None,
                    None,
                    None,
                )
                for event in event_rows
            ]
        else:
            envelope = odd_tables.as_json(
                (
                    arrival_ms,
                    arrival_ms,
                    "MALFORMED_JSON_ERROR",
                    "MALFORMED",
                    body or "",
                )
            )
            dlq_fields = (
                "API_INTERNAL_GATEWAY",
                "DLQ_ERROR_AGENT",
                "MALFORMED",
                plain_rules.parse(envelope),
            )
            expected_rejected.append(
                (
                    "invalid_event_log",
                    day_key_from_ms(arrival_ms),
                    None,
                    arrival_ms,
                    None,
                    None,
                    None,
                    *dlq_fields,
                )
            )
    assert_rows(stored_df.filter("log_name = 'event_log'"), expected_events)
    rejected_rows = collect_sorted_rows(
        stored_df.filter("log_name = 'invalid_event_log'")
    )
    assert sort_rows(
        (*row[:-1], plain_rules.parse(row[-1])) for row in rejected_rows
    ) == sort_rows(expected_rejected)
