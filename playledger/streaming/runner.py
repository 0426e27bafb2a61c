"""Run checkpointed streaming queries and restart them on failure."""

import logging
import time
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from playledger.schemas import Layout
from playledger.settings import Settings
from playledger.sources.day_table import DayTable
from playledger.sources.housekeeping import compact_changes
from playledger.sources.merge import upsert
from playledger.sources.workspace import resolve_output_folder

logger = logging.getLogger(__name__)

_POLL_SECONDS = 1


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch, along with its stream ID and batch ID.

    Spark replays the last batch after a restart. A table that commits :attr:`marks` together with
    the rows can detect the replay and skip it.
    """

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def marks(self) -> dict[str, int]:
        """The commit marker a table stores to record that this batch was written."""
        return {self.stream_id: self.number}

    def is_in(self, table: DayTable) -> bool:
        """Return whether this batch has already been committed to the table."""
        return table.version().marks.get(self.stream_id, -1) >= self.number

    def append_once(
        self, table: DayTable, df: DataFrame, **extra_marks: int
    ) -> DataFrame | None:
        """Idempotently append rows derived from this batch. Return the stored rows, or None on a replay.

        The rows are written without a shuffle. Compaction merges the files later.
        """
        if self.is_in(table):
            return None
        return table.append(
            df,
            self.marks | extra_marks,
            gather=False,
            name=f"{self.stream_id}-{self.number}",
        )


def checkpoint_dir(out_dir: str, stream_name: str) -> str:
    """Return the checkpoint location that holds a stream's offsets and state."""
    return f"{out_dir}/checkpoints/{stream_name}"


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[MicroBatch], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` on each micro-batch."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(MicroBatch(batch_df, stream_id, batch_id))

    return stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)


class _SupervisedStream:
    """A streaming query that is restarted on failure, up to the configured limit."""

    def __init__(
        self, name: str, writer: DataStreamWriter, out_dir: str, settings: Settings
    ):
        self.name, self.settings = name, settings
        self.restarts_left = settings.restarts
        self.last_reported = -1
        trigger = {"processingTime": f"{settings.trigger_seconds} seconds"}
        self.writer = (
            writer.queryName(f"{name}_{zlib.crc32(out_dir.encode()):08x}")
            .option("checkpointLocation", checkpoint_dir(out_dir, name))
            .trigger(
                **(trigger if settings.trigger_seconds else {"availableNow": True})
            )
        )
        self.query: StreamingQuery = self.writer.start()

    def has_finished(self) -> bool:
        """Poll the query for termination. On failure, restart it, or re-raise if no restarts remain."""
        try:
            return bool(self.query.awaitTermination(_POLL_SECONDS))
        except StreamingQueryException as error:
            if not self.restarts_left:
                raise
            logger.warning(
                "Stream %s failed, %d restarts left: %s",
                self.name,
                self.restarts_left,
                error,
            )
        finally:
            self._report()
        self.restarts_left -= 1
        time.sleep(self.settings.restart_delay_seconds)
        self.query = self.writer.start()
        return False

    def _report(self) -> None:
        for progress in self.query.recentProgress:
            if progress.batchId > self.last_reported and progress.numInputRows:
                self.last_reported = progress.batchId
                metrics = {
                    name: row.asDict() for name, row in progress.observedMetrics.items()
                }
                logger.info(
                    "Stream %s, batch %d: %s",
                    self.name,
                    progress.batchId,
                    metrics or "done",
                )


def run(
    spark: SparkSession,
    out_dir: str,
    *,
    once: bool = False,
    **writers: DataStreamWriter,
) -> None:
    """Run the named streams concurrently, each with its own checkpoint, until all have terminated.

    A failed stream is restarted from its checkpoint up to the configured limit. After that, all streams
    are stopped and the error is raised. With ``once``, ``availableNow`` overrides any configured trigger.
    """
    settings, streams = Settings.of(spark), []
    if once:
        settings = replace(settings, trigger_seconds=0)
    try:
        for name, writer in writers.items():
            streams.append(_SupervisedStream(name, writer, out_dir, settings))
        while streams:
            streams = [stream for stream in streams if not stream.has_finished()]
    finally:
        for stream in streams:
            stream.query.stop()


def write_changelog(
    stream_df: DataFrame,
    table: DayTable,
    get_changes: Callable[[MicroBatch], DataFrame],
    merge_changes: Callable[[DataFrame], DataFrame],
    output_mode: str,
) -> DataFrame:
    """Append each micro-batch's changes to a table and return the current state, built by ``merge_changes``.

    The cost of a micro-batch depends on its changes, not on the table size. The changelog is compacted periodically.
    """

    def write_batch(batch: MicroBatch) -> None:
        if batch.is_in(table):
            # Spark commits a batch's state only if its rows are consumed.
            batch.rows.write.format("noop").mode("append").save()
        else:
            table.append(get_changes(batch), batch.marks)
        compact_changes(table, merge_changes)
        table.purge()

    run(
        table.spark,
        table.root,
        **{table.layout.name: for_each_batch(stream_df, write_batch, output_mode)},
    )
    return merge_changes(table.read().drop(table.layout.day_column))


def upsert_stream(
    aggregated_df: DataFrame, out_dir: str | None, layout: Layout, keys: Sequence[str]
) -> DataFrame:
    """Upsert the updates of a streaming aggregation into a table and return the table's rows.

    Intended for tables with few rows per day. A key must always map to the same day partition.
    """
    spark = aggregated_df.sparkSession
    out_dir = resolve_output_folder(spark, out_dir)
    table = DayTable(spark, out_dir, layout)

    def upsert_batch(batch: MicroBatch) -> None:
        table.purge()
        upsert(table, batch.rows, keys)

    run(
        spark,
        out_dir,
        **{layout.name: for_each_batch(aggregated_df, upsert_batch, "update")},
    )
    table.purge()
    return table.read().drop(layout.day_column)
