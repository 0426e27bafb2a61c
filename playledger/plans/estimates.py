"""Estimates with known error bounds, for queries that are too expensive to compute exactly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from playledger.operators import sketches
from playledger.operators.sessions import MAX_PLAY_MS
from playledger.schemas import EVENT_LOG, HOURLY_VIDEO_METRICS, Layout
from playledger.sources.day_table import DayTable
from playledger.sources.housekeeping import horizon_ms
from playledger.sources.inputs import read_table
from playledger.sources.merge import collect_distinct_days
from playledger.sources.workspace import cached, resolve_output_folder

__all__ = [
    "approx_unique_devices_rollup",
    "approx_stall_quantiles",
    "approx_heavy_sessions",
    "approx_audience_overlap",
]

DEVICE_SKETCHES = Layout(
    "device_sketches",
    {"metric_hour": "timestamp", "video_id": "string", "devices": "binary"},
    time="metric_hour",
    order=HOURLY_VIDEO_METRICS.order,
    day_column="metric_date",
)


def _merge_sketches(
    table: DayTable, event_log: DataFrame, expired_before_ms: int
) -> None:
    """Merge the event log's sketches into the stored ones, which may cover events that have since expired.

    HyperLogLog sketches do not support deletion, so an hour with a session whose video or device changed is
    overwritten instead, provided the log still has all events for every play in that hour.
    """
    new_sketches = sketches.build_device_sketches(event_log)
    if not table.version().folders:
        table.append(new_sketches)
        return
    complete_from_ms = expired_before_ms + MAX_PLAY_MS if expired_before_ms else 0
    hours_to_replace = sketches.find_hours_with_attribute_changes(event_log).filter(
        unix_millis("metric_hour") >= complete_from_ms
    )

    def merge_with_existing(existing_sketches: DataFrame) -> DataFrame:
        retained_sketches = existing_sketches.join(
            hours_to_replace, "metric_hour", "left_anti"
        )
        return sketches.union_sketches(
            retained_sketches.select(new_sketches.columns).union(new_sketches)
        )

    with cached(new_sketches):
        table.rewrite(
            collect_distinct_days(new_sketches, table.layout.day()), merge_with_existing
        )


def approx_unique_devices_rollup(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate distinct devices per day, per video and overall from stored hourly sketches.

    Sketches from earlier runs stay in the table, so the estimates extend beyond the log's retention period.
    """
    table = DayTable(spark, resolve_output_folder(spark, out_dir), DEVICE_SKETCHES)
    _merge_sketches(
        table,
        read_table(spark, data_dir, EVENT_LOG),
        horizon_ms(DayTable(spark, data_dir, EVENT_LOG)),
    )
    return sketches.roll_up_devices(table.read())


def approx_stall_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of stall duration per day and cause."""
    return sketches.estimate_stall_quantiles(read_table(spark, data_dir, EVENT_LOG))


def approx_heavy_sessions(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Detect runaway or shared session IDs that account for at least ``share`` of a day's events."""
    return sketches.find_heavy_hitter_sessions(
        read_table(spark, data_dir, EVENT_LOG), share
    )


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, *, videos: int = 50
) -> DataFrame:
    """Estimate shared devices and combined reach for each pair of top videos."""
    return sketches.estimate_audience_overlap(
        read_table(spark, data_dir, EVENT_LOG), videos
    )
