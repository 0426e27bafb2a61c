"""Markov chain model of the player: observed state transitions and absorption probabilities."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count_if,
    desc,
    first,
    inline,
    last,
    lead,
    lit,
    struct,
    when,
)

from playledger.functions.arithmetic import ratio, sum_if
from playledger.operators import sessions
from playledger.operators.skew import (
    repartition_by_row_count,
    with_range_chunks,
    preceding_rows_window,
)

STATES = ("attempt", "playing", "seek", "buffering")
_TERMINAL_EVENTS = ("error", "ended")
# A session with no terminal event has the outcome 'left'.
OUTCOMES = (*_TERMINAL_EVENTS, "left")


def _is_terminal() -> Column:
    return col("state").isin(*_TERMINAL_EVENTS)


def _count_slice_transitions(events: DataFrame) -> DataFrame:
    """Count the transitions within each slice, up to its first terminal event.

    ``entry`` is the slice's first state. The transition from its last row has a null ``target`` at this stage.
    """
    slice_keys = ["sessid", "slice"]
    order = ["tsclient", "tsserver", "state"]
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order)
    state_events = (
        sessions.filter_valid_events(events, *STATES, *_TERMINAL_EVENTS)
        .distinct()
        .withColumnRenamed("event", "state")
    )
    transitions = repartition_by_row_count(
        with_range_chunks(state_events, ["sessid", *order], "slice"), slice_keys
    ).select(
        *slice_keys,
        "state",
        first("state").over(slice_window).alias("entry"),
        lead("state").over(slice_window).alias("target"),
        count_if(_is_terminal())
        .over(preceding_rows_window(slice_keys, order))
        .alias("closings"),
    )
    return (
        transitions.filter("closings = 0")
        .groupBy(*slice_keys, "entry", "state", "target")
        .count()
    )


def session_steps(events: DataFrame) -> DataFrame:
    """Count transitions (``steps``) from ``state`` to ``target`` per session, up to its first end or error.

    Sessions are split into equal-sized slices. Each slice aggregates to a few rows, so transitions across
    slice boundaries can be resolved with a per-session window.
    """
    session_window = Window.partitionBy("sessid")
    later_slices_window = session_window.orderBy(desc("slice")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    transitions = _count_slice_transitions(events).withColumns(
        {
            "target": coalesce(
                "target", last("entry").over(later_slices_window), lit("left")
            ),
            "closing_slice": F.min(when(_is_terminal(), col("slice"))).over(
                session_window
            ),
        }
    )
    valid_transitions = transitions.filter(
        ~_is_terminal() & (col("slice") <= coalesce("closing_slice", "slice"))
    )
    return valid_transitions.select(
        "sessid", "state", "target", col("count").alias("steps")
    )


def _transition_weight(source: str, target: str) -> Column:
    return col(f"{source}_{target}")


def _eliminate_state(chain: DataFrame, state: str, targets: list[str]) -> DataFrame:
    """Eliminate ``state`` by redistributing its incoming transitions to ``targets`` by transition probability.

    This is subtraction-free Gaussian elimination: it is numerically stable and preserves exact zeros.
    """
    outgoing_weight = reduce(
        operator.add, (_transition_weight(state, target) for target in targets)
    )
    probabilities = {
        f"{state}_{target}": ratio(_transition_weight(state, target), outgoing_weight)
        for target in targets
    }
    updated_weights = {
        f"{source}_{target}": _transition_weight(source, target)
        + _transition_weight(source, state) * _transition_weight(state, target)
        for source in STATES
        for target in targets
        if source != state
    }
    return chain.withColumns(probabilities).withColumns(updated_weights)


def compute_outcome_probabilities(events: DataFrame) -> DataFrame:
    """Compute the absorption probability of each outcome, per video and observed state.

    Each video's transition matrix is one row with a column per state pair, so all videos are solved in parallel.
    """
    transitions = session_steps(events).join(
        sessions.get_attributes(events, "video_id").dropna(), "sessid"
    )
    pair = concat_ws("_", "state", "target").alias("pair")
    counts = transitions.groupBy("video_id", pair).agg(
        F.sum("steps").cast("double").alias("steps")
    )

    targets = [*STATES, *OUTCOMES]
    pair_names = [f"{source}_{target}" for source in STATES for target in targets]
    weights = (sum_if(col("pair") == name, "steps").alias(name) for name in pair_names)
    chain = counts.groupBy("video_id").agg(*weights)
    for state in STATES:
        targets.remove(state)
        chain = _eliminate_state(chain, state, targets)

    state_probabilities = [
        struct(
            lit(state).alias("state"),
            *(
                _transition_weight(state, outcome).alias(f"p_{outcome}")
                for outcome in OUTCOMES
            ),
        )
        for state in STATES
    ]
    return chain.select("video_id", inline(array(*state_probabilities))).filter(
        "p_error + p_ended + p_left > 0"
    )
