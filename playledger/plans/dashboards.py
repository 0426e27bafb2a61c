"""Dashboard queries on the stored history of the hourly mart."""

from pyspark.sql import DataFrame, SparkSession

from playledger.functions.times import epoch_ms
from playledger.operators import dashboards
from playledger.schemas import METRICS_HISTORY
from playledger.sources.inputs import read_table

__all__ = [
    "video_trend",
    "recent_hours",
    "metrics_rollup",
    "top_videos_per_day",
    "weekly_video_movers",
    "audit_stored_metrics",
    "rebuffering_anomalies",
]


def video_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    video_id: str = "vd-premiere-01",
    title: str = "",
    as_of: str = "2025-10-26 12:00",
    days: int = 30,
) -> DataFrame:
    """Return hourly metrics for the last ``days`` days, filtered by ``title`` if given, otherwise by ``video_id``."""
    history = read_table(spark, data_dir, METRICS_HISTORY)
    filter_column, filter_value = (
        ("video_name", title) if title else ("video_id", video_id)
    )
    return dashboards.get_video_trend(
        history, filter_column, filter_value, epoch_ms(as_of), days
    )


def recent_hours(spark: SparkSession, data_dir: str, *, limit: int = 100) -> DataFrame:
    """Return the latest mart rows for a live dashboard."""
    return dashboards.get_latest_rows(
        read_table(spark, data_dir, METRICS_HISTORY), limit
    )


def metrics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the mart to days, videos and a grand total, using weighted averages."""
    return dashboards.rollup(read_table(spark, data_dir, METRICS_HISTORY))


def top_videos_per_day(
    spark: SparkSession, data_dir: str, *, limit: int = 10
) -> DataFrame:
    """Rank each day's most played videos, with their share of the day's plays."""
    return dashboards.get_top_videos(
        read_table(spark, data_dir, METRICS_HISTORY), limit
    )


def weekly_video_movers(
    spark: SparkSession, data_dir: str, *, as_of: str = "2025-10-26 12:00"
) -> DataFrame:
    """Compare each video's plays and rank week over week."""
    return dashboards.compare_weekly_ranks(
        read_table(spark, data_dir, METRICS_HISTORY), epoch_ms(as_of)
    )


def audit_stored_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rows that violate a metric invariant."""
    return dashboards.find_invariant_violations(
        read_table(spark, data_dir, METRICS_HISTORY)
    )


def rebuffering_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag hours in which a video's rebuffering far exceeds its trailing 30-day baseline."""
    return dashboards.detect_stall_anomalies(
        read_table(spark, data_dir, METRICS_HISTORY)
    )
