"""Table compaction and retention. Both are safe to run while streams are appending."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playledger.functions.times import DAY_MS, SECOND_MS, day_key_from_ms
from playledger.sources.day_table import (
    DayTable,
    CommitMarkers,
    find_unreferenced_folders,
)
from playledger.sources.folders import Folder

logger = logging.getLogger(__name__)

# A partition that micro-batches append to is compacted once it spans this many folders.
MOST_PIECES = 32

_HORIZON_KEY = "horizon_ms"


def compact(log: DayTable) -> None:
    """Compact each fragmented day partition into a few sorted files."""
    if fragmented_days := log.version().scattered_days:
        log.rewrite(fragmented_days, lambda df: df)
        log.purge()


def compact_changes(
    table: DayTable, transform: Callable[[DataFrame], DataFrame] = lambda df: df
) -> None:
    """Compact partitions that span at least :data:`MOST_PIECES` folders, applying ``transform`` to their rows."""
    if fragmented_days := table.version().days_in_pieces(MOST_PIECES):
        table.rewrite(fragmented_days, transform)


def retention_cutoff_ms(as_of_ms: int, days: int) -> int:
    """Return the earliest server time less than ``days`` days before ``as_of_ms``, compared in whole seconds."""
    return (as_of_ms // SECOND_MS + 1) * SECOND_MS - days * DAY_MS


def horizon_ms(log: DayTable) -> int:
    """Return the server time before which a log's rows have been expired, or 0 if retention has never run."""
    return log.version().marks.get(_HORIZON_KEY, 0)


def expire(log: DayTable, before_ms: int, marks: CommitMarkers | None = None) -> None:
    """Remove rows received before ``before_ms`` and advance the log's :func:`horizon_ms` to that time.

    Fully expired partitions are dropped without a scan and later ones are untouched. Only the boundary
    partition is rewritten, and only if it contains expired rows.
    """
    boundary_day = day_key_from_ms(before_ms)
    is_retained = col("tsserver") >= before_ms
    days = [day for day in log.version().days if day < boundary_day]
    if not log.read([boundary_day]).filter(~is_retained).isEmpty():
        days.append(boundary_day)
    if days or before_ms > horizon_ms(log):
        retention_filter = (col(log.layout.day_column) == boundary_day) & is_retained
        updated_marks = {**(marks or {}), _HORIZON_KEY: max(before_ms, horizon_ms(log))}
        log.rewrite(days, lambda df: df.filter(retention_filter), updated_marks)
    log.purge()


def warn_unused_storage(table: DayTable) -> None:
    """Log a warning about unreferenced folders that this run is not allowed to delete."""
    if unreferenced := find_unreferenced_folders(table.spark, table.path):
        total_bytes = sum(Folder(table.spark, folder).size() for folder in unreferenced)
        message = (
            "%s leaves %d bytes in %d unused folders; `playledger unused` lists them"
        )
        logger.warning(message, table.layout.name, total_bytes, len(unreferenced))
