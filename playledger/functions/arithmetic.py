"""Null-safe sums, ratios and means that default to 0."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, try_divide, when, zeroifnull


def total(col: Column | str) -> Column:
    """Sum ``col``, returning 0 if all values are null."""
    return zeroifnull(F.sum(col))


def sum_if(condition: Column, col_name: str) -> Column:
    """Sum ``col_name`` over the rows matching ``condition``, returning 0 if none match."""
    return total(when(condition, F.col(col_name)))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or 0 if either is null or the denominator is 0."""
    return zeroifnull(try_divide(numerator, denominator))


def rounded_mean(value_sum: Column, count: Column) -> Column:
    """Return ``value_sum / count`` rounded half up using exact integer arithmetic, or 0 if ``count`` is 0."""
    rounded = call_function("div", 2 * value_sum + count, 2 * count)
    return when(count > 0, rounded).otherwise(0).cast("int")
