"""Sketch-based estimates for queries whose exact answer would require shuffling every device or row."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    row_number,
    sequence,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from playledger.functions import times, values
from playledger.operators import mart, sessions
from playledger.operators.dashboards import aggregate_by_day_and_video
from playledger.schemas import MART_KEY

# Sketches have 2^14 slots, which gives a standard error of 0.8%.
_SKETCH_BITS = 14
_STALL_PERCENTILES = (50, 95, 99)


def build_device_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of ``devices`` per hour and video. Each sketch is at most 16 kB."""
    sketch = hll_sketch_agg("uadev", _SKETCH_BITS)
    return mart.get_device_hours(events).groupBy(MART_KEY).agg(sketch.alias("devices"))


def find_hours_with_attribute_changes(events: DataFrame) -> DataFrame:
    """Return each ``metric_hour`` containing events from a session whose video or device changed."""
    attribute_groups = (
        sessions.filter_valid_events(events, "video_id", "uadev")
        .filter("value <> ''")
        .groupBy("sessid", "event")
    )
    changed_sessions = attribute_groups.agg(
        (F.min("value") != F.max("value")).alias("changed")
    ).filter("changed")
    session_hours = (
        sessions.filter_valid_events(events)
        .select("sessid", times.utc_hour("tsserver").alias("metric_hour"))
        .distinct()
    )
    return (
        session_hours.join(changed_sessions, "sessid", "left_semi")
        .select("metric_hour")
        .distinct()
    )


def union_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches by hour and video. A device that appears in multiple sketches is counted once."""
    return sketches.groupBy(MART_KEY).agg(hll_union_agg("devices").alias("devices"))


def roll_up_devices(sketches: DataFrame) -> DataFrame:
    """Estimate distinct devices per day and video, per day, per video and overall from hourly sketches."""
    return aggregate_by_day_and_video(
        sketches, approx_devices=hll_sketch_estimate(hll_union_agg("devices"))
    )


def estimate_stall_quantiles(
    events: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate p50, p95 and p99 stall duration per day and cause, each within ``rank_error`` of its true rank."""
    stalls = (
        sessions.filter_valid_events(events, "buffering")
        .filter(values.is_well_formed("buffering"))
        .distinct()
    )
    probabilities = [percent / 100 for percent in _STALL_PERCENTILES]
    stall_stats = stalls.groupBy(
        times.utc_date("tsserver").alias("day"), values.stall_cause().alias("cause")
    ).agg(
        count("*").alias("stalls"),
        percentile_approx(values.stall_ms(), probabilities, int(1 / rank_error)).alias(
            "lengths"
        ),
    )
    percentile_columns = {
        f"p{percent}_ms": get("lengths", index)
        for index, percent in enumerate(_STALL_PERCENTILES)
    }
    return stall_stats.withColumns(percentile_columns).drop("lengths")


def find_heavy_hitter_sessions(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find sessions with at least ``min_share`` of a day's rows, using exact counts with map-side aggregation."""
    valid_events = events.filter((col("tsserver") > 0) & (col("sessid") != ""))
    by_session = valid_events.groupBy(times.utc_date("tsserver").alias("day"), "sessid")
    session_counts = by_session.agg(count("*").alias("approx_rows"))
    daily_totals = session_counts.groupBy("day").agg(
        F.sum("approx_rows").alias("day_rows")
    )
    return session_counts.join(daily_totals, "day").filter(
        col("approx_rows") / col("day_rows") >= min_share
    )


def estimate_audience_overlap(events: DataFrame, num_videos: int = 50) -> DataFrame:
    """Estimate combined reach and shared devices for each pair of the top videos by session count.

    Only the top videos' audiences are aggregated into theta sketches, and only those sketches are paired.
    """
    viewers = sessions.get_attributes(events, "video_id", "uadev").dropna()
    top_videos = (
        viewers.groupBy("video_id")
        .count()
        .orderBy(desc("count"), "video_id")
        .limit(num_videos)
    )
    numbered_videos = top_videos.select(
        "video_id", row_number().over(Window.orderBy("video_id")).alias("number")
    )
    # The limit bounds the broadcast size, and each top video's sessions are sketched before the shuffle.
    viewers_by_video = viewers.join(broadcast(numbered_videos), "video_id").groupBy(
        "video_id", "number"
    )
    audiences = viewers_by_video.agg(
        theta_sketch_agg("uadev", _SKETCH_BITS).alias("devices")
    )

    preceding_numbers = sequence(lit(0), col("number") - 1)
    audiences_a = audiences.withColumnsRenamed({"video_id": "video_a", "devices": "a"})
    audiences_b = audiences.withColumnsRenamed({"video_id": "video_b", "devices": "b"})
    pairs = audiences_b.withColumn("number", explode(preceding_numbers)).join(
        audiences_a, "number"
    )
    return pairs.select(
        "video_a",
        "video_b",
        theta_sketch_estimate(theta_union("a", "b", _SKETCH_BITS)).alias(
            "approx_reach"
        ),
        theta_sketch_estimate(theta_intersection("a", "b")).alias("approx_shared"),
    )
