"""Dashboard queries on the stored hourly mart. Any of its metrics may be null or implausible."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    col,
    desc,
    explode,
    get,
    greatest,
    grouping_id,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    nanvl,
    pmod,
    row_number,
    sqrt,
    struct,
    timestamp_millis,
    try_divide,
    unix_micros,
    unix_millis,
    var_pop,
    when,
    zeroifnull,
)

from playledger.functions import times
from playledger.functions.arithmetic import total, sum_if
from playledger.functions.times import (
    DAY_MS,
    HOUR_MS,
    MAX_TIMESTAMP_MS,
    day_key_from_ms,
)
from playledger.operators.skew import compute_distribution, hash_salt, salted_left_join
from playledger.schemas import MART_COLUMNS, MART_KEY, METRIC_NAMES


def _timestamp_literal(ms: int) -> Column:
    return timestamp_millis(lit(ms))


def _metric_day() -> Column:
    return times.utc_date(unix_millis("metric_hour"))


def aggregate_by_day_and_video(hourly: DataFrame, **measures: Column) -> DataFrame:
    """Aggregate hourly rows at each ``level``: 'day_video', 'day', 'video' and 'total'."""
    level = get(lit(["day_video", "day", "video", "total"]), grouping_id().cast("int"))
    groups = hourly.withColumn("day", _metric_day()).cube("day", "video_id")
    aggregated = groups.agg(
        level.alias("level"),
        *(measure.alias(name) for name, measure in measures.items()),
    )
    return aggregated.select("level", "day", "video_id", *measures)


def filter_by_hour_range(mart: DataFrame, from_ms: int, to_ms: int) -> DataFrame:
    """Filter to ``metric_hour`` in [from_ms, to_ms), pruning date partitions if the mart has them."""
    df = mart.filter(
        (col("metric_hour") >= _timestamp_literal(from_ms))
        & (col("metric_hour") < _timestamp_literal(to_ms))
    )
    if "metric_date" in mart.columns:
        df = df.filter(
            col("metric_date").between(
                day_key_from_ms(from_ms), day_key_from_ms(to_ms - 1)
            )
        )
    return df


def get_video_trend(
    mart: DataFrame, column: str, value: str, to_ms: int, days: int
) -> DataFrame:
    """Return recent rows where ``column`` (video_id or video_name) equals ``value``, numbered per video."""
    filtered = filter_by_hour_range(mart, to_ms - days * DAY_MS, to_ms).filter(
        col(column) == value
    )
    position = row_number().over(Window.partitionBy("video_id").orderBy("metric_hour"))
    return filtered.select(position.alias("position"), *MART_COLUMNS)


def get_latest_rows(mart: DataFrame, limit: int) -> DataFrame:
    """Return the latest rows with row numbers. Each task emits only its local top ``limit`` rows.

    For a partitioned mart, ``metric_hour`` alone is scanned first to find the date partitions to read.
    """
    sort_cols = [desc("metric_hour"), asc("video_id")]
    if "metric_date" in mart.columns:
        latest_hours = (
            mart.select("metric_hour").orderBy(desc("metric_hour")).limit(limit)
        )
        (oldest_ms,) = latest_hours.select(
            zeroifnull(unix_millis(F.min("metric_hour")))
        ).first()
        mart = filter_by_hour_range(mart, oldest_ms, MAX_TIMESTAMP_MS)
    latest_rows = mart.orderBy(*sort_cols).limit(limit)
    return latest_rows.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("position"), *MART_COLUMNS
    )


def _weighted_mean(value_col: str, weight_col: str) -> Column:
    valid_weight = when(
        isnotnull(value_col) & (col(weight_col) > 0), col(weight_col).cast("double")
    )
    return F.sum(col(value_col) * valid_weight) / F.sum(valid_weight)


def rollup(mart: DataFrame) -> DataFrame:
    """Compute totals and weighted means per day and video, per day, per video and overall."""
    additive_metrics = (
        "attempts",
        "plays",
        "ended_plays",
        "video_start_failures",
        "total_minutes",
    )
    return aggregate_by_day_and_video(
        mart,
        mart_rows=F.count("*"),
        **{name: total(name) for name in additive_metrics},
        peak_video_concurrency=F.max("concurrent_plays"),
        startup_ms=_weighted_mean("video_startup_time_avg_ms", "plays"),
        bitrate_kbps=_weighted_mean("average_bitrate_kbps", "total_minutes"),
    )


def get_top_videos(mart: DataFrame, limit: int) -> DataFrame:
    """Return the most played videos per day, with their share of that day's plays.

    Spark applies the limit before shuffling by day, so no single task receives all of a day's videos.
    """
    videos = mart.groupBy(_metric_day().alias("day"), "video_id").agg(
        max_by("video_name", "metric_hour").alias("video_name"),
        F.sum("plays").alias("plays"),
        total("total_minutes").alias("total_minutes"),
    )
    played_videos = videos.filter("plays > 0")
    daily_totals = played_videos.groupBy("day").agg(F.sum("plays").alias("day_plays"))
    position = row_number().over(
        Window.partitionBy("day").orderBy(desc("plays"), "video_id")
    )
    top_videos = played_videos.withColumn("position", position).filter(
        col("position") <= limit
    )
    play_share = (col("plays") / col("day_plays")).alias("play_share")
    return top_videos.join(daily_totals, "day").select(
        "day",
        "position",
        "video_id",
        "video_name",
        "plays",
        "total_minutes",
        play_share,
    )


def compare_weekly_ranks(mart: DataFrame, to_ms: int) -> DataFrame:
    """Compare each video's plays and rank in the week ending at ``to_ms`` with the prior week.

    Ranks are derived from a histogram of play counts, which avoids sorting the videos. The join key
    is skewed towards a few low play counts, so the rank lookup uses a salted join.
    """
    week_ms = 7 * DAY_MS
    plays = col("plays")
    prior_plays = col("prior_plays")
    is_recent = col("recent")
    in_last_week = col("metric_hour") >= _timestamp_literal(to_ms - week_ms)
    weekly_totals = array(
        struct(lit(True).alias("recent"), sum_if(in_last_week, "plays").alias("plays")),
        struct(
            lit(False).alias("recent"), sum_if(~in_last_week, "plays").alias("plays")
        ),
    )
    by_video = filter_by_hour_range(mart, to_ms - 2 * week_ms, to_ms).groupBy(
        "video_id"
    )
    weekly_plays = by_video.agg(weekly_totals.alias("weeks")).select(
        "video_id", inline("weeks")
    )

    rank = 1 + col("population") - col("smaller") - col("occurrences")
    ranks = compute_distribution(weekly_plays, ["recent"], "plays").select(
        "recent", "plays", rank.alias("rank")
    )
    ranked = salted_left_join(
        weekly_plays, ranks, ["recent", "plays"], hash_salt("video_id")
    )
    comparison = ranked.groupBy("video_id").agg(
        sum_if(is_recent, "plays").alias("plays"),
        sum_if(~is_recent, "plays").alias("prior_plays"),
        sum_if(is_recent, "rank").alias("week_rank"),
        sum_if(~is_recent, "rank").alias("prior_rank"),
    )
    return comparison.select(
        "video_id",
        "plays",
        "prior_plays",
        when(prior_plays > 0, (plays - prior_plays) / prior_plays).alias("growth"),
        "week_rank",
        "prior_rank",
        (col("prior_rank") - col("week_rank")).alias("rank_gain"),
    )


def find_invariant_violations(mart: DataFrame) -> DataFrame:
    """Return one row per mart row and violated metric invariant."""
    # Spark treats NaN as greater than any number. Convert it to null to avoid false violations.
    rebuffering_ratio = nanvl("rebuffering_ratio", lit(None))
    connection_ratio = nanvl("connection_induced_rebuffering_ratio", lit(None))
    rules = {
        "NULL_METRIC": greatest(*map(isnull, METRIC_NAMES)),
        "NEGATIVE_METRIC": least(*METRIC_NAMES) < 0,
        "RATIO_ABOVE_ONE": greatest(rebuffering_ratio, connection_ratio) > 1,
        "CAUSE_ABOVE_TOTAL": connection_ratio > rebuffering_ratio,
        "PEAK_ABOVE_ACTIVE": col("concurrent_plays") > col("active_plays"),
        "PLAYS_ABOVE_ACTIVE": col("plays") > col("active_plays"),
        "NOT_WHOLE_HOUR": unix_micros("metric_hour") % (HOUR_MS * 1000) != 0,
    }
    violations = array(
        *(when(is_violated, rule) for rule, is_violated in rules.items())
    )
    return mart.select(*MART_KEY, explode(violations).alias("rule")).filter(
        isnotnull("rule")
    )


class _Moments(NamedTuple):
    """Count, mean, sum of squared deviations, minimum and maximum of a sample."""

    rows: Column
    mean: Column
    squares: Column
    lowest: Column
    highest: Column

    @classmethod
    def over(cls, column: str, window: WindowSpec) -> "_Moments":
        count = F.count(column).over(window)
        mean, variance = (
            zeroifnull(agg_func(column).over(window)) for agg_func in (avg, var_pop)
        )
        return cls(
            count,
            mean,
            count * variance,
            F.min(column).over(window),
            F.max(column).over(window),
        )

    def pooled(self, other: "_Moments") -> "_Moments":
        """Combine the moments of two samples (Chan, Golub and LeVeque, 1979)."""
        count = self.rows + other.rows
        delta = other.mean - self.mean
        weight = try_divide(other.rows, count)
        sum_squares = self.squares + other.squares + delta * delta * self.rows * weight
        min_value = least(self.lowest, other.lowest)
        max_value = greatest(self.highest, other.highest)
        return _Moments(
            count, self.mean + delta * weight, sum_squares, min_value, max_value
        )


def _with_baseline(hourly: DataFrame, days: int) -> DataFrame:
    """Return each hourly rebuffering ratio with its video's count, mean and stddev over the prior ``days``.

    A sliding window would re-aggregate the whole baseline for every row. Instead, time is bucketed into
    blocks of the baseline's length, and each row is copied into the next block. The baseline combines
    two running aggregates: the block's preceding rows (``own``) and its remaining copies (``echo``).
    """
    block_micros = days * DAY_MS * 1000
    hour_micros = unix_micros("metric_hour")
    shift = col("shift")
    ratio = col("rebuffering_ratio")
    replicated = hourly.withColumn("shift", explode(lit([0, block_micros]))).select(
        *MART_KEY,
        (times.floor_to(hour_micros, block_micros) + shift).alias("block"),
        pmod(hour_micros, block_micros).alias("phase"),
        when(shift == 0, ratio).alias("own"),
        when(shift > 0, ratio).alias("echo"),
    )
    block_window = Window.partitionBy("video_id", "block")
    running_moments = _Moments.over(
        "own", block_window.orderBy("phase").rangeBetween(Window.unboundedPreceding, -1)
    )
    baseline = running_moments.pooled(
        _Moments.over("echo", block_window.orderBy(desc("phase")))
    )
    with_stats = replicated.select(
        *MART_KEY,
        col("own").alias("rebuffering_ratio"),
        baseline.rows.alias("baseline_rows"),
        baseline.mean.alias("baseline_mean"),
        sqrt(try_divide(baseline.squares, baseline.rows - 1)).alias("baseline_stddev"),
        (baseline.lowest < baseline.highest).alias("varies"),
    )
    return with_stats.filter(ratio.isNotNull())


def detect_stall_anomalies(
    mart: DataFrame, days: int = 30, min_rows: int = 12, z_threshold: float = 3.0
) -> DataFrame:
    """Find hours whose rebuffering z-score against the video's trailing baseline exceeds ``z_threshold``."""
    ratio = col("rebuffering_ratio")
    hourly = _with_baseline(
        mart.filter((col("active_plays") > 0) & ratio.between(0, 1)), days
    )
    eligible = hourly.filter(col("varies") & (col("baseline_rows") >= min_rows)).drop(
        "varies"
    )
    scored = eligible.withColumn(
        "z_score", try_divide(ratio - col("baseline_mean"), "baseline_stddev")
    )
    return scored.filter(col("z_score") > z_threshold)
