"""Reports on audience size, engagement and retention."""

from pyspark.sql import DataFrame, SparkSession

from playledger.operators import audience, timelines
from playledger.schemas import EVENT_LOG
from playledger.sources.inputs import read_table

__all__ = [
    "platform_concurrency_by_minute",
    "delivered_volume_by_video",
    "playback_funnel",
    "watch_time_retention_curve",
    "engagement_by_rebuffering",
    "device_visits",
    "next_videos_watched",
    "device_return_cohorts",
    "device_households",
]


def platform_concurrency_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent plays per minute across all videos. Per-video peaks are not additive."""
    return audience.plays_by_minute(read_table(spark, data_dir, EVENT_LOG))


def delivered_volume_by_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gigabytes played per day and video, to verify and allocate delivery costs."""
    return timelines.delivered_volume(read_table(spark, data_dir, EVENT_LOG))


def playback_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per day and video at each funnel stage: attempt, playback, first minute and completion."""
    return audience.funnel(read_table(spark, data_dir, EVENT_LOG))


def watch_time_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each video's retention curve: the share of plays that last at least N minutes."""
    return audience.retention_curves(read_table(spark, data_dir, EVENT_LOG))


def engagement_by_rebuffering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report watch time and completion by level of rebuffering."""
    return audience.engagement_by_stalling(read_table(spark, data_dir, EVENT_LOG))


def device_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each device's overlapping and back-to-back sessions into viewing visits."""
    return audience.sessionize_visits(read_table(spark, data_dir, EVENT_LOG))


def next_videos_watched(
    spark: SparkSession, data_dir: str, *, limit: int = 5
) -> DataFrame:
    """For each video, rank the other videos that viewers most often start next."""
    return audience.next_videos(read_table(spark, data_dir, EVENT_LOG), limit)


def device_return_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into cohorts by first-seen date and count returning devices on each later day."""
    return audience.return_cohorts(read_table(spark, data_dir, EVENT_LOG))


def device_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group devices into households by shared private addresses."""
    return audience.assign_households(read_table(spark, data_dir, EVENT_LOG))
