"""Maintain both logs as live tables by alternating streaming appends with maintenance, and audit row counts.

Audit counts are committed together with the change they describe, so an interrupted or repeated run
neither loses counts nor double-counts rows.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_millis
from pyspark.sql.streaming import DataStreamWriter

from playledger.functions.arithmetic import sum_if
from playledger.functions.times import day_key_from_ms, epoch_ms
from playledger.schemas import RETENTION_DAYS
from playledger.sources.day_table import DayTable
from playledger.sources.housekeeping import (
    compact,
    expire,
    retention_cutoff_ms,
    warn_unused_storage,
)
from playledger.sources.inputs import read_table
from playledger.sources.topics import open_topics
from playledger.sources.workspace import cached, resolve_output_folder
from playledger.streaming.logs import LOG_LAYOUTS, decoded
from playledger.streaming.runner import MicroBatch, for_each_batch, run

__all__ = ["maintain_live_logs"]

_RECORDED_STATS = ("initial_rows", "appended_rows", "expired_rows")
_COMPUTED_STATS = ("kept_rows", "rows_on_disk")


def _build_count_markers(log: DayTable, stat: str, df: DataFrame) -> dict[str, int]:
    """Build commit markers that increment an audit statistic by the daily row counts of ``df``."""
    markers = log.version().marks
    counts = df.groupBy(log.layout.day()).count().collect()
    return {
        f"{stat} {day}": markers.get(f"{stat} {day}", 0) + count
        for day, count in counts
    }


def _build_append_writer(
    log: DayTable, messages_df: DataFrame, topic: str
) -> DataStreamWriter:
    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df:
            batch.append_once(
                log, batch_df, **_build_count_markers(log, "appended_rows", batch_df)
            )

    return for_each_batch(decoded(messages_df, topic), process_batch)


def _run_maintenance(log: DayTable, as_of_ms: int) -> None:
    cutoff_ms = retention_cutoff_ms(as_of_ms, RETENTION_DAYS[log.layout.name])
    candidates_df = log.read(
        [day for day in log.version().days if day <= day_key_from_ms(cutoff_ms)]
    )
    expire(
        log,
        cutoff_ms,
        _build_count_markers(
            log, "expired_rows", candidates_df.filter(col("tsserver") < cutoff_ms)
        ),
    )
    compact(log)
    warn_unused_storage(log)


def _audit_row_counts(log: DayTable) -> DataFrame:
    """Return each day's recorded statistics, readable row count, and row count across all of the log's files."""
    markers = (
        (*name.split(), count)
        for name, count in log.version().marks.items()
        if name.startswith(_RECORDED_STATS)
    )
    recorded_stats = [(stat, int(day), count) for stat, day, count in markers]
    stats_df = log.spark.createDataFrame(
        recorded_stats, "figure string, event_date int, count bigint"
    )
    on_disk_df = log.spark.read.schema(log.layout.schema).parquet(
        log.path, recursiveFileLookup=True
    )
    for stat, df in zip(_COMPUTED_STATS, (log.read(), on_disk_df)):
        stats_df = stats_df.union(df.groupBy(lit(stat), log.layout.day()).count())
    totals = (
        sum_if(col("figure") == stat, "count").alias(stat)
        for stat in (*_RECORDED_STATS, *_COMPUTED_STATS)
    )
    return stats_df.groupBy(lit(log.layout.name).alias("log_name"), "event_date").agg(
        *totals
    )


def maintain_live_logs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    pause_at: str = "2025-11-02 09:30",
    as_of: str = "2025-11-04 18:00",
) -> DataFrame:
    """Maintain both logs as live tables and return daily counts of initial, appended, expired and retained rows.

    The logs are initialized from ``data_dir``. Messages with a broker timestamp before ``pause_at`` are appended
    first, followed by retention and compaction as of that time. The remaining messages are then appended and
    maintenance runs again as of ``as_of``. Storage written by this call is reclaimed after the grace period;
    ``rows_on_disk`` counts the rows still on disk, including those from earlier calls.
    """
    out_dir, topics = resolve_output_folder(spark, out_dir), open_topics(
        spark, data_dir
    )
    logs = {
        topic: DayTable(spark, out_dir, layout) for topic, layout in LOG_LAYOUTS.items()
    }
    for log in logs.values():
        if not log.version().number:
            initial_df = read_table(spark, data_dir, log.layout)
            log.overwrite(
                initial_df, _build_count_markers(log, "initial_rows", initial_df)
            )

    is_before_pause = unix_millis("broker_ts") < epoch_ms(pause_at)
    for period, period_filter, maintenance_time in (
        ("before", is_before_pause, pause_at),
        ("after", ~is_before_pause, as_of),
    ):
        writers = {
            f"{log.layout.name}_{period}_pause": _build_append_writer(
                log, topics.stream(topic, True).filter(period_filter), topic
            )
            for topic, log in logs.items()
        }
        run(spark, out_dir, once=True, **writers)
        for log in logs.values():
            _run_maintenance(log, epoch_ms(maintenance_time))
    event_counts_df, invalid_counts_df = map(_audit_row_counts, logs.values())
    return event_counts_df.union(invalid_counts_df)
