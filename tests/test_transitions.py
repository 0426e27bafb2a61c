"""Tests that outcome probabilities match absorbing Markov chains built row by row and solved with NumPy."""

from collections import defaultdict
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
import pytest

from playledger.functions.times import HOUR_MS
from playledger.operators.transitions import compute_outcome_probabilities
from playledger.plans.quality import error_risk_by_event
from playledger.schemas import EVENT_LOG
from tests.support import assert_rows, create_df, collect_sorted_rows

TRANSIENT_STATES = ["attempt", "playing", "seek", "buffering"]
ALL_STATES = [*TRANSIENT_STATES, "error", "ended", "left"]


def get_state_path(rows: list[tuple]) -> list[str]:
    path = [event for _, _, event, _ in rows if event in ALL_STATES[:-1]] + ["left"]
    return path[
        : 1
        + next(step for step, state in enumerate(path) if state not in TRANSIENT_STATES)
    ]


def compute_expected_probabilities(events: list[tuple]) -> list[tuple]:
    sessions = defaultdict(list)
    transition_counts = defaultdict(
        lambda: np.zeros((len(TRANSIENT_STATES), len(ALL_STATES)))
    )
    for tsclient, tsserver, sessid, event, value in sorted(set(events)):
        if tsclient > 0 and tsserver > 0 and sessid:
            sessions[sessid].append((tsclient, tsserver, event, value))
    for rows in sessions.values():
        if video_ids := [
            value for _, _, event, value in rows if event == "video_id" and value
        ]:
            for state, next_state in pairwise(get_state_path(rows)):
                transition_counts[video_ids[-1]][
                    TRANSIENT_STATES.index(state), ALL_STATES.index(next_state)
                ] += 1

    expected = []
    for video_id, counts in transition_counts.items():
        outgoing_counts = counts.sum(axis=1)
        to_transient, to_absorbing = np.hsplit(
            counts / np.maximum(outgoing_counts, 1)[:, None], [len(TRANSIENT_STATES)]
        )
        probabilities = np.linalg.solve(
            np.eye(len(TRANSIENT_STATES)) - to_transient, to_absorbing
        ).tolist()
        expected += [
            (video_id, state, *probabilities[i])
            for i, state in enumerate(TRANSIENT_STATES)
            if outgoing_counts[i]
        ]
    return expected


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_probabilities_match_per_video_markov_chain(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    events = collect_sorted_rows(pq.read_table(f"{data_dir}/event_log.parquet"))
    assert_rows(
        error_risk_by_event(spark, data_dir), compute_expected_probabilities(events)
    )


def test_path_ends_at_first_absorbing_state_and_unreachable_outcomes_are_zero(spark):
    event_types = [
        "video_id",
        "attempt",
        "playing",
        "playing",
        "seek",
        "playing",
        "ended",
        "buffering",
        "error",
    ]
    events = [
        (1 + step * HOUR_MS, 1, "s", event_type, "film")
        for step, event_type in enumerate(event_types)
    ]
    probabilities_df = compute_outcome_probabilities(
        create_df(spark, EVENT_LOG, events)
    )
    assert collect_sorted_rows(probabilities_df) == [
        ("film", state, 0, pytest.approx(1), 0) for state in TRANSIENT_STATES[:3]
    ]
