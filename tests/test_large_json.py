"""Test that valid JSON parses regardless of nesting depth, number length or key length. Inputs are synthetic."""

import json
import random

from pyspark.sql.functions import col, get, length

from playledger.functions import strict_json
from playledger.operators import messages, requests
from playledger.schemas import REQUESTS
from tests.support import assert_rows, create_df

DEEPLY_NESTED_JSON = '[{"]":' * 1_100 + "[]" + "}]" * 1_100
LONG_KEY = "k" * 60_000
VALID = [
    f'"deep":{DEEPLY_NESTED_JSON}',
    f'"number":-{"7" * 1_100}.{"5" * 1_100}',
    f'"{LONG_KEY}" :null',
    f'"wide":[{"[]," * 999}0]',
]
INVALID_JSON_FIELDS = [
    f'"deep":{DEEPLY_NESTED_JSON.replace("[]", "[1,]")}',
    f'"deep":{DEEPLY_NESTED_JSON.replace("[]", "[}")}',
    f'"deep":{DEEPLY_NESTED_JSON[:-1]}',
    f'"number":0{"7" * 1_100}',
    f'"{LONG_KEY}\\q":1',
]


def record(member: str) -> str:
    return f'{{"tsclient":5,{member},"sessid":"s","event":"e","value":"{"1" * 9_000}"}}'


def test_oversized_unknown_field_is_ignored_unless_malformed(spark):
    payloads = list(enumerate(map(record, VALID + INVALID_JSON_FIELDS)))
    requests_df = create_df(
        spark,
        REQUESTS,
        [
            (request_id, 10 + request_id, None, "P/1 x", f"[{text}]")
            for request_id, text in payloads
        ],
    )
    validated_df = requests.validate(requests_df).select(
        "request_id", "reject_code", length(get("records.value", 0))
    )
    valid_ids = range(len(VALID))
    invalid_ids = range(len(VALID), len(payloads))
    assert_rows(
        validated_df,
        [(n, None, 9_000) for n in valid_ids]
        + [(n, "MALFORMED_JSON", None) for n in invalid_ids],
    )

    decoded_df = messages.decode_raw(
        spark.createDataFrame(payloads, "number int, message string")
    )
    expected = [(n, None, 5) for n in valid_ids] + [
        (n, "NOT_JSON", None) for n in invalid_ids
    ]
    assert_rows(decoded_df.select("number", "fault", "tsclient"), expected)

    unknown_fields_df = (
        requests.profile_record_fields(requests_df)
        .filter("NOT known")
        .select("field", "json_type", "first_seen_ms")
    )
    expected = [
        ("deep", "array", 10),
        ("number", "number", 11),
        (LONG_KEY, "null", 12),
        ("wide", "array", 13),
    ]
    assert_rows(unknown_fields_df, expected)


def test_splitting_nested_json_into_layers_preserves_validation_result(
    spark, monkeypatch
):
    monkeypatch.setattr(strict_json, "_SAFE_SIZE", 2)
    rng = random.Random(1)

    def make_nested_value(depth: int):
        children = (
            [make_nested_value(depth - 1) for _ in range(rng.randint(0, 2))]
            if depth
            else []
        )
        return (
            rng.choice(
                [children, {f'["{i}': child for i, child in enumerate(children)}]
            )
            if depth
            else 1
        )

    def is_valid(text: str) -> bool:
        try:
            json.loads(text)
        except ValueError:
            return False
        return True

    # Most of these JSON strings are deliberately corrupted.
    texts = [json.dumps(make_nested_value(7)) for _ in range(1_500)]
    mutation_positions = [rng.randrange(len(text)) for text in texts]
    texts = [
        text[:pos] + rng.choice(["", *'[]{},"']) + text[pos + rng.randint(0, 1) :]
        for text, pos in zip(texts, mutation_positions)
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    assert_rows(
        df.select("text", strict_json.is_json(col("text"))),
        [(text, is_valid(text)) for text in texts],
    )
