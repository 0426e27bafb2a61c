"""Typed measurements parsed from an event's ``value`` string.

Each parser is a column expression over ``event`` and ``value``. It returns null for other event types and
for malformed values.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, rint, substring_index, when

MILLION = 1e6

_INTEGER = "[0-9]{1,9}"
_DECIMAL = _INTEGER + "(?:[.][0-9]{1,6})?"

# The pattern that the entire value must match, per measurement event type.
VALUE_PATTERNS = {
    "playing": "[0-9]{1,18}," + _DECIMAL,
    "buffering": _INTEGER + ",[a-z]+",
    "bitrate": _DECIMAL,
    "framerate": _DECIMAL,
}


def is_event(event_type: str) -> Column:
    """Check whether the row has the given event type. The match is case- and whitespace-sensitive."""
    return col("event") == event_type


def is_well_formed(*event_types: str) -> Column:
    """Check whether the row is one of these measurement events and its value matches that event's pattern."""
    checks = (
        is_event(name) & col("value").rlike(rf"\A{VALUE_PATTERNS[name]}\z")
        for name in event_types
    )
    return reduce(operator.or_, checks)


def reported_ms() -> Column:
    """Parse the client time from a playing event."""
    return when(
        is_well_formed("playing"), substring_index("value", ",", 1).cast("bigint")
    )


def watched_seconds() -> Column:
    """Parse the seconds watched since the previous playing event."""
    return when(
        is_well_formed("playing"), substring_index("value", ",", -1).cast("double")
    )


def stall_ms() -> Column:
    """Parse the stall duration from a buffering event."""
    return when(
        is_well_formed("buffering"), substring_index("value", ",", 1).cast("bigint")
    )


def stall_cause() -> Column:
    """Parse the stall cause reported by the player, such as 'connection' or 'seek'."""
    return when(is_well_formed("buffering"), substring_index("value", ",", -1))


def connection_stall_ms() -> Column:
    """Parse the duration of a stall whose reported cause is 'connection'."""
    return when(col("value").endswith(",connection"), stall_ms())


def bitrate_kbps() -> Column:
    """Parse the bitrate reported by the player."""
    return when(is_well_formed("bitrate"), col("value").cast("double"))


def frame_rate() -> Column:
    """Parse the frames per second reported by the player."""
    return when(is_well_formed("framerate"), col("value").cast("double"))


def to_millionths(measurement: Column) -> Column:
    """Scale a measurement to a whole number of millionths for exact summation.

    Doubles add whole numbers exactly up to 2^53, so the sums compare exactly against thresholds and do not
    depend on row order. Doubles are much faster than decimals and, unlike integers, cannot overflow.
    """
    return rint(measurement * MILLION)
