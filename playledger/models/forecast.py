"""Forecast hourly plays as each video's recent level multiplied by a global weekly seasonality.

Most videos have too few plays to estimate their own seasonality, so it is pooled across videos. Missing hours
count as zero without gap filling, because the number of hours in the range is known.

Hours are counted from the epoch. An hour's *slot* is its hour of the week, and its *age* is 0 for the
last hour before the forecast.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    lit,
    pmod,
    posexplode,
    timestamp_millis,
    unix_millis,
    zeroifnull,
)

from playledger.functions.times import HOUR_MS
from playledger.operators.dashboards import filter_by_hour_range
from playledger.schemas import MART_KEY

_HOURS_PER_WEEK = 7 * 24


def _compute_seasonal_factors(plays: np.ndarray, hour_counts: np.ndarray) -> np.ndarray:
    """Return each slot's seasonal factor: the product of its hour-of-day and day-of-week factors.

    Every group is smoothed with one average hour, so a group with no observations gets a factor of 1.
    """
    if not plays.any():
        return np.ones(_HOURS_PER_WEEK)
    plays = plays.reshape(7, 24)
    hour_counts = hour_counts.reshape(7, 24)
    mean = plays.sum() / hour_counts.sum()
    hour_factors = (plays.sum(axis=0) / mean + 1) / (hour_counts.sum(axis=0) + 1)
    day_factors = (plays.sum(axis=1) / mean + 1) / (hour_counts @ hour_factors + 1)
    return np.outer(day_factors, hour_factors).ravel()


def _fit_seasonality(
    history: DataFrame, start_hour: int, decay: float
) -> tuple[np.ndarray, float]:
    """Return the global seasonal factors and the level normalizer: the decay-weighted plays of a level-1 video."""
    # At most 168 rows, one per slot.
    totals = (
        history.groupBy("slot")
        .agg(F.sum("plays").alias("plays"), F.max("age").alias("oldest"))
        .collect()
    )
    plays = np.zeros(_HOURS_PER_WEEK)
    plays[[row.slot for row in totals]] = [row.plays for row in totals]
    min_age = (start_hour - 1 - np.arange(_HOURS_PER_WEEK)) % _HOURS_PER_WEEK
    hour_counts = (
        max((row.oldest for row in totals), default=0) - min_age
    ) // _HOURS_PER_WEEK + 1
    seasonality = _compute_seasonal_factors(plays, hour_counts)
    # A slot's hours are one week apart, so their weights form a geometric series.
    weights = (
        decay**min_age
        * (1 - decay ** (_HOURS_PER_WEEK * hour_counts))
        / (1 - decay**_HOURS_PER_WEEK)
    )
    return seasonality, float(weights @ seasonality)


def forecast_plays(
    mart: DataFrame, from_ms: int, hours: int, half_life_hours: float = 120.0
) -> DataFrame:
    """Return forecast and actual plays for ``hours`` hours starting at ``from_ms``, fitted on earlier rows.

    A video's level is its exponentially weighted mean, so it tracks rising and falling popularity.
    """
    start_hour = from_ms // HOUR_MS
    decay = 0.5 ** (1 / half_life_hours)
    hour = floor(unix_millis("metric_hour") / HOUR_MS)
    history = mart.filter(
        col("metric_hour") < timestamp_millis(lit(start_hour * HOUR_MS))
    ).select(
        "video_id",
        pmod(hour, _HOURS_PER_WEEK).alias("slot"),
        (start_hour - 1 - hour).alias("age"),
        greatest("plays", lit(0)).alias("plays"),
    )
    seasonality, normalizer = _fit_seasonality(history, start_hour, decay)
    level = F.sum(col("plays") * F.pow(decay, "age")) / normalizer
    levels = history.groupBy("video_id").agg(level.alias("level"))

    factors = lit(seasonality[(start_hour + np.arange(hours)) % _HOURS_PER_WEEK])
    forecasts = levels.select("*", posexplode(factors).alias("ahead", "factor")).select(
        timestamp_millis((col("ahead").cast("bigint") + start_hour) * HOUR_MS).alias(
            "metric_hour"
        ),
        "video_id",
        (col("level") * col("factor")).alias("forecast_plays"),
    )
    actuals = filter_by_hour_range(
        mart, start_hour * HOUR_MS, (start_hour + hours) * HOUR_MS
    ).select(*MART_KEY, "plays")
    return forecasts.join(actuals, MART_KEY, "left").select(
        *MART_KEY, zeroifnull("plays").alias("actual_plays"), "forecast_plays"
    )
