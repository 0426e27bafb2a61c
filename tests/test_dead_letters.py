"""Tests for dead-letter handling. The payloads are synthetic, each with one deliberate defect."""

import pytest

from playledger.jobs import JOBS
from playledger.operators import dead_letters
from playledger.plans.intake import reject_payload_patterns
from playledger.schemas import INPUTS, INVALID_EVENT_LOG
from tests.odd_tables import TABLE_GENERATORS, as_json
from tests.support import (
    assert_matches_sql,
    assert_rows,
    append_input_file,
    query_duckdb,
    create_df,
)

# Each function simulates a client bug by corrupting a valid request body.
BODY_CORRUPTIONS = {
    ("MALFORMED_JSON", "no body"): lambda body: "",
    ("MALFORMED_JSON", "cut off"): lambda body: body[: len(body) * 2 // 3],
    ("MALFORMED_JSON", "byte order mark"): lambda body: "\N{ZERO WIDTH NO-BREAK SPACE}"
    + body,
    ("MALFORMED_JSON", "single quotes"): lambda body: body.replace('"', "'"),
    ("MALFORMED_JSON", "stray comma"): lambda body: body[:-1] + ",]",
    ("MALFORMED_JSON", "text after the batch"): lambda body: body + " OK",
    (
        "MALFORMED_JSON",
        "markup instead of JSON",
    ): lambda body: f"<html>{len(body)}</html>",
    (
        "MALFORMED_JSON",
        "plain text instead of JSON",
    ): lambda body: f"retry {len(body)} failed",
    ("MALFORMED_JSON", "control character in a string"): lambda body: body.replace(
        "seek", "se\tek"
    ),
    ("MALFORMED_JSON", "object instead of an array"): lambda body: body[1:-1],
    (
        "MALFORMED_JSON",
        "several objects instead of an array",
    ): lambda body: f"{body[1:-1]}\n"
    * 2,
    ("MALFORMED_JSON", "missing comma"): lambda body: body.replace(",", " ", 1),
    ("MALFORMED_JSON", "record is an array"): lambda body: f"[{body}]",
    ("MALFORMED_JSON", "tsclient is a fractional number"): lambda body: body.replace(
        ",", ".5,", 1
    ),
    ("MALFORMED_JSON", "event is a boolean"): lambda body: body.replace(
        '"seek"', "true"
    ),
    ("EMPTY_BATCH", "empty array"): lambda body: "[]",
    (
        "INVALID_TSCLIENT",
        "tsclient is absent or not positive",
    ): lambda body: body.replace(":", ":-", 1),
    ("MISSING_SESSID", "sessid is absent or empty"): lambda body: body.replace(
        "sessid", "session"
    ),
    ("VALID", "valid batch"): lambda body: body,
}


def make_dead_letter_row(tsserver: int, body: str) -> tuple:
    envelope = as_json((tsserver, tsserver, "MALFORMED_JSON_ERROR", "MALFORMED", body))
    return tsserver, "", "", "MALFORMED", envelope


def test_each_client_bug_maps_to_one_pattern_regardless_of_ids_and_values(spark):
    events = {
        size: (3**size, 0, "s" * size, "seek", str(size)) for size in range(1, 30)
    }
    valid_bodies = {
        size: f"[{as_json(event, 'tsserver')}]" for size, event in events.items()
    }
    rows = [
        make_dead_letter_row(size - 1, corrupt(body))
        for corrupt in BODY_CORRUPTIONS.values()
        for size, body in valid_bodies.items()
    ]
    misrouted_message = as_json((1, 9, "s", "geoip", "192.0.2.1"))
    rows.append((9, "192.0.2.1", "", "geoip", misrouted_message))
    rows += [(0, "", "", "", "{}"), (0, "", "", "s1", '{"sessid":"s1"}')]

    assert_rows(
        dead_letters.summarize_failure_patterns(
            create_df(spark, INVALID_EVENT_LOG, rows)
        ),
        [
            *(
                (*pattern_key, len(valid_bodies), 1, 28, corrupt(valid_bodies[1]))
                for pattern_key, corrupt in BODY_CORRUPTIONS.items()
            ),
            ("STRAY", "geoip message", 1, 9, 9, misrouted_message),
            ("STRAY", "message without event", 2, None, None, "{}"),
        ],
    )


def test_few_patterns_cover_all_rejected_rows(spark, large_sample_dir):
    patterns = reject_payload_patterns(spark, large_sample_dir).collect()
    row_count = query_duckdb(
        large_sample_dir, "SELECT 1 FROM invalid_event_log"
    ).num_rows
    assert sum(pattern.payloads for pattern in patterns) == row_count
    assert len(patterns) < row_count / 50
    unclassified_count = sum(
        pattern.payloads
        for pattern in patterns
        if pattern.pattern == "other broken syntax"
    )
    assert unclassified_count < row_count / 100


@pytest.mark.parametrize(
    "job",
    [
        "reject_log_with_headers",
        "quarantine_undecodable_messages",
        "salvage_rejected_records",
    ],
)
def test_rejected_records_persist_after_source_expiry_without_duplicates(
    spark, odd_dir, tmp_path, out_dir, job
):
    earlier_dir = str(tmp_path / "earlier")
    later_dir = str(tmp_path / "later")
    for layout in INPUTS:
        rows = TABLE_GENERATORS[layout.name]()
        append_input_file(earlier_dir, layout, rows[: len(rows) * 2 // 3])
        append_input_file(later_dir, layout, rows[len(rows) // 3 :])
    JOBS[job](spark, earlier_dir, out_dir)
    assert_matches_sql(JOBS[job](spark, later_dir, out_dir), job, odd_dir)
