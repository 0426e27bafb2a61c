"""UTC calendar arithmetic on epoch milliseconds, independent of the session time zone.

Timestamps sent in microseconds, or otherwise far out of range, must not fail a job. Their hour and day are
computed exactly when Spark's types can represent them, and are null otherwise.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    date_from_unix_date,
    floor,
    lit,
    month,
    pmod,
    sequence,
    timestamp_millis,
    when,
)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

MAX_MS = 2**63 - 1
# Timestamps are 64-bit microseconds and dates are 32-bit days, which limits their range on either side of 1970.
MAX_TIMESTAMP_MS = MAX_MS // 1000
_MAX_DATE_MS = (2**31 - 1) * DAY_MS

# Sentinel day keys for times before and after the years whose yyyymmdd fits an integer. Neither is a valid date.
BEFORE_CALENDAR = -(2**31 - 1)
AFTER_CALENDAR = 2**31 - 1
_MAX_DAY_KEY_YEAR = AFTER_CALENDAR // 10000
_DAYS_IN_400_YEARS = 146_097

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)


def _to_column(ms: Column | str) -> Column:
    return col(ms) if isinstance(ms, str) else ms


def floor_to(ms: Column | str, period_ms: int) -> Column:
    """Round ``ms`` down to the start of its epoch-aligned period."""
    ms = _to_column(ms)
    return ms - pmod(ms, period_ms)


def saturating_add_ms(ms: Column | str, delta_ms: int) -> Column:
    """Add a positive duration to ``ms``, capping the result at ``MAX_MS``. Nulls propagate."""
    ms = _to_column(ms)
    return when(ms > MAX_MS - delta_ms, MAX_MS).otherwise(ms + delta_ms)


def hour_ms(ms: Column | str) -> Column:
    """Return the start of the hour in epoch milliseconds."""
    return floor_to(ms, HOUR_MS)


def _null_if_out_of_range(ms: Column | str, max_abs_ms: int) -> Column:
    ms = _to_column(ms)
    return when(ms.between(-max_abs_ms, max_abs_ms), ms)


def timestamp(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp."""
    return timestamp_millis(_null_if_out_of_range(ms, MAX_TIMESTAMP_MS))


def utc_hour(ms: Column | str) -> Column:
    """Return the start of the hour as a timestamp."""
    return timestamp(hour_ms(_null_if_out_of_range(ms, _MAX_DATE_MS)))


def utc_date(ms: Column | str) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    midnight_ms = floor_to(_null_if_out_of_range(ms, _MAX_DATE_MS), DAY_MS)
    return date_from_unix_date(
        call_function("div", midnight_ms, lit(DAY_MS)).cast("int")
    )


def day_key(ms: Column | str) -> Column:
    """Return the day's partition key as a yyyymmdd integer. Keys are monotonic, even for out-of-range times."""
    ms = _to_column(ms)
    date = date_from_unix_date(floor(ms / DAY_MS).cast("int"))
    return (
        when(ms < _year_start_ms(1 - _MAX_DAY_KEY_YEAR), BEFORE_CALENDAR)
        .when(ms >= _year_start_ms(_MAX_DAY_KEY_YEAR + 1), AFTER_CALENDAR)
        .otherwise(F.year(date) * 10000 + month(date) * 100 + F.day(date))
    )


def time_sequence(start_ms: Column | str, end_ms: Column | str, step_ms: int) -> Column:
    """Return an array of times from ``start_ms`` to ``end_ms`` inclusive, in increments of ``step_ms``."""
    return sequence(start_ms, end_ms, lit(step_ms).cast("bigint"))


def epoch_ms(iso_timestamp: str) -> int:
    """Convert an ISO 8601 timestamp to epoch milliseconds, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(iso_timestamp)
    if parsed.tzinfo is None:
        parsed = parsed.replace(tzinfo=timezone.utc)
    return (parsed - _EPOCH) // timedelta(milliseconds=1)


def _year_start_ms(year: int) -> int:
    cycles, year_in_cycle = divmod(year - 2000, 400)
    return (
        epoch_ms(f"{2000 + year_in_cycle}-01-01") + cycles * _DAYS_IN_400_YEARS * DAY_MS
    )


def day_key_from_ms(ms: int) -> int:
    """Compute :func:`day_key` in Python, for a time that is known before the job runs."""
    cycles, days = divmod(ms // DAY_MS, _DAYS_IN_400_YEARS)
    day = _EPOCH + timedelta(days=days)
    year = day.year + 400 * cycles
    if not -_MAX_DAY_KEY_YEAR < year <= _MAX_DAY_KEY_YEAR:
        return AFTER_CALENDAR if year > 0 else BEFORE_CALENDAR
    return year * 10000 + day.month * 100 + day.day


def ceil_to_hour_ms(ms: int) -> int:
    """Return the first hour boundary at or after ``ms``."""
    return ms + -ms % HOUR_MS
