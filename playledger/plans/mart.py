"""Plans that build, upsert and refresh the hourly mart, plus one plan per metric group."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, unix_millis, when

from playledger.functions.times import epoch_ms
from playledger.operators import mart
from playledger.plans.mart_store import MART_REJECTS, MartStore
from playledger.schemas import (
    EVENT_LOG,
    MART_COLUMNS,
    MART_KEY,
    METRICS_HISTORY,
    RAW_TOPIC,
    RETENTION_DAYS,
)
from playledger.sources.database import Database
from playledger.sources.day_table import DayTable, create_empty_df
from playledger.sources.housekeeping import (
    compact,
    expire,
    horizon_ms,
    retention_cutoff_ms,
)
from playledger.sources.inputs import list_tables, read_table
from playledger.sources.mart_database import MartDatabase, broken_limit
from playledger.sources.merge import append_missing, store, upsert
from playledger.sources.topics import open_topics
from playledger.sources.workspace import cached, resolve_output_folder, staged
from playledger.streaming.logs import decoded
from playledger.streaming.runner import for_each_batch, run

__all__ = [
    "hourly_video_metrics",
    "upsert_hourly_metrics",
    "upsert_metrics_into_database",
    "refresh_metrics_for_new_events",
    "keep_metrics_past_retention",
    "mart_plays",
    "mart_active_plays",
    "mart_concurrency",
    "mart_devices",
    "mart_watch_time",
    "mart_startup",
    "mart_restart",
    "mart_failures",
    "mart_quality",
    "mart_rejects",
]

logger = logging.getLogger(__name__)

DATABASE_REJECTS = METRICS_HISTORY.variant("database_rejects", reason="string")


def _read_log_and_horizon(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int]:
    return read_table(spark, data_dir, EVENT_LOG), horizon_ms(
        DayTable(spark, data_dir, EVENT_LOG)
    )


def _build_mart_store(spark: SparkSession, data_dir: str, out_dir: str) -> MartStore:
    tables = MartStore(spark, out_dir)
    tables.build(*_read_log_and_horizon(spark, data_dir))
    missing_video_count, invalid_hour_count = tables.sessions_left_out()
    logger.info(
        "Sessions left out of the mart for lack of a video: %d", missing_video_count
    )
    if invalid_hour_count:
        logger.warning(
            "Session hours left out of the mart because no timestamp can hold them: %d",
            invalid_hour_count,
        )
    return tables


def hourly_video_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and store the mart: 17 audience and playback-quality metrics per hour and video.

    An existing mart retains the hours whose events have since expired from the log.
    """
    return _build_mart_store(
        spark, data_dir, resolve_output_folder(spark, out_dir)
    ).read()


def _read_existing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    if METRICS_HISTORY.name in list_tables(spark, data_dir):
        return read_table(spark, data_dir, METRICS_HISTORY)
    logger.info(
        "There is no %s in %s, so it starts empty", METRICS_HISTORY.name, data_dir
    )
    return create_empty_df(spark, METRICS_HISTORY.schema)


def _get_mergeable_rows(tables: MartStore, history_df: DataFrame) -> DataFrame:
    """Return the mart rows, excluding rows for incomplete hours whose key already exists in the history."""
    metrics_df = tables.read()
    if not (complete_from_ms := tables.complete_from_ms()):
        return metrics_df
    return metrics_df.join(
        history_df.filter(unix_millis("metric_hour") < complete_from_ms),
        MART_KEY,
        "left_anti",
    )


def upsert_hourly_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the event log's metrics into a stored copy of the mart's history, keyed by hour and video.

    Returns the merged table. ``action`` indicates whether a row was inserted, updated or kept.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    tables = _build_mart_store(spark, data_dir, out_dir)
    existing_df = _read_existing_history(spark, data_dir)
    history_table = DayTable(spark, out_dir, METRICS_HISTORY)
    if not history_table.version().number:
        history_table.overwrite(existing_df)
    updates_df = _get_mergeable_rows(tables, history_table.read())
    upsert(
        history_table,
        updates_df.subtract(
            history_table.read(tables.metrics.version().days).select(MART_COLUMNS)
        ),
        MART_KEY,
    )
    history_table.purge()

    existing_keys_df = existing_df.select(*MART_KEY, lit(True).alias("was_stored"))
    update_keys_df = updates_df.select(*MART_KEY, lit(True).alias("is_fresh"))
    merged_df = (
        history_table.read()
        .join(update_keys_df, MART_KEY, "left")
        .join(existing_keys_df, MART_KEY, "left")
    )
    action = (
        when(isnull("is_fresh"), "kept")
        .when(col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return merged_df.select(*MART_COLUMNS, action.alias("action"))


def upsert_metrics_into_database(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sync the mart to an SQL table: backfill missing history, then upsert the event log's metrics.

    Rows that violate the table's constraints go to ``database_rejects``. Returns the resulting database table.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    tables = _build_mart_store(spark, data_dir, out_dir)
    history_df = _read_existing_history(spark, data_dir).select(MART_COLUMNS)
    candidates_df = history_df.union(tables.read())
    reason = broken_limit()
    store(
        candidates_df.withColumn("reason", reason).filter(reason.isNotNull()),
        out_dir,
        DATABASE_REJECTS,
    )

    db_table = MartDatabase(Database(spark, out_dir))
    valid_df = candidates_df.filter(reason.isNull())
    db_table.create()
    with staged(
        history_df.filter(reason.isNull()).join(
            db_table.read(valid_df), MART_KEY, "left_anti"
        )
    ) as missing_df:
        db_table.upsert(missing_df)
    with staged(
        _get_mergeable_rows(tables, db_table.read(valid_df)).filter(reason.isNull())
    ) as updates_df:
        db_table.upsert(updates_df)
    return db_table.read(valid_df)


def _consume_new_events(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    name: str,
    take: Callable[[DataFrame], None],
):
    """Pass raw topic micro-batches to ``take``, from the named query's checkpoint or, if none, the earliest offset."""
    events_df = decoded(
        open_topics(spark, data_dir).stream(RAW_TOPIC, from_start=True), RAW_TOPIC
    )
    run(
        spark,
        out_dir,
        once=True,
        **{name: for_each_batch(events_df, lambda batch: take(batch.rows))},
    )


def refresh_metrics_for_new_events(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the mart from the raw topic, rewriting only the day partitions that change.

    The first run builds the mart from the event log.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    tables, (log_df, horizon) = MartStore(spark, out_dir), _read_log_and_horizon(
        spark, data_dir
    )
    if not tables.is_built():
        tables.build(log_df, horizon)
    query_name = f"mart_refresh_{tables.build_number()}"
    _consume_new_events(
        spark,
        data_dir,
        out_dir,
        query_name,
        lambda events_df: tables.refresh(events_df, log_df, horizon),
    )
    tables.purge()
    return tables.read()


def keep_metrics_past_retention(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: str = "2025-11-08 09:30",
    days: int = RETENTION_DAYS[EVENT_LOG.name],
) -> DataFrame:
    """Build the mart, apply retention to the log only, then add the raw topic's new events to both.

    Hours that may have lost events are frozen. In later hours, a session retains the attributes, start and
    watch time derived from its expired events. Returns the mart.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    tables = MartStore(spark, out_dir)
    log_table = DayTable(spark, out_dir, EVENT_LOG)
    # Defer compaction and sorting until after expiry so that only retained partitions are processed.
    if is_new_copy := not log_table.version().number:
        log_table.append_unsorted(read_table(spark, data_dir, EVENT_LOG))
    if not tables.is_built():
        tables.build(log_table.read(), horizon_ms(log_table))
    expire(log_table, retention_cutoff_ms(epoch_ms(as_of), days))
    if is_new_copy:
        compact(log_table)

    def process_batch(events_df: DataFrame) -> None:
        with cached(
            events_df.filter(col("tsserver") >= horizon_ms(log_table))
        ) as unexpired_df:
            tables.refresh(unexpired_df, log_table.read(), horizon_ms(log_table))
            append_missing(log_table, unexpired_df)

    _consume_new_events(spark, data_dir, out_dir, "mart_and_log_refresh", process_batch)
    tables.purge()
    return tables.read()


def mart_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attempts, plays and ended plays per hour and video."""
    return mart.count_plays(read_table(spark, data_dir, EVENT_LOG))


def mart_active_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the plays that were active at any time in each hour, per video."""
    return mart.count_active_plays(read_table(spark, data_dir, EVENT_LOG))


def mart_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent plays per hour and video."""
    return mart.compute_concurrency(read_table(spark, data_dir, EVENT_LOG))


def mart_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct device count per hour and video."""
    return mart.count_unique_devices(read_table(spark, data_dir, EVENT_LOG))


def mart_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total minutes watched and the average duration of ended plays, per hour and video."""
    return mart.compute_watch_time(read_table(spark, data_dir, EVENT_LOG))


def mart_startup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average latency from attempt to first frame, per hour and video."""
    return mart.compute_startup_time(read_table(spark, data_dir, EVENT_LOG))


def mart_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average latency from a seek to resumed playback, per hour and video."""
    return mart.compute_restart_time(read_table(spark, data_dir, EVENT_LOG))


def mart_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count start failures, playback failures and exits before video start, per hour and video."""
    return mart.count_failures(read_table(spark, data_dir, EVENT_LOG))


def mart_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean bitrate, mean frame rate and both rebuffering ratios, per hour and video."""
    return mart.compute_quality_metrics(read_table(spark, data_dir, EVENT_LOG))


def mart_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store the (hour, video) rows that violate the mart's id and title constraints, with the rejection reason."""
    return store(
        mart.find_constraint_violations(read_table(spark, data_dir, EVENT_LOG)),
        out_dir,
        MART_REJECTS,
    )
