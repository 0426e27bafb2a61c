"""Day-partitioned Parquet tables with atomic commits.

Overwriting a partition in place deletes it before its replacement exists, so an interrupted job can
lose rows. A folder written by Spark's file sink cannot be compacted or expired at all. Instead, every
write here is a regular partitioned Parquet write to a new folder, followed by a small JSON manifest
that lists the partition folders making up the table::

    event_log/write=3f2a.../event_date=20251101/part-....parquet
    event_log/_versions/0000000007.json

An interrupted job leaves at most an unreferenced folder. Folders removed from the table are deleted only
by the run that wrote them, after a grace period for readers; :func:`find_unreferenced_folders` lists the
rest. A folder's name prefix identifies appends, so that a stream can read only appended rows.
"""

import json
import threading
import time
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline
from pyspark.sql.types import StructType

from playledger.schemas import Layout
from playledger.settings import Settings
from playledger.sources.folders import Folder
from playledger.sources.workspace import COMPRESSION, spark_setting

VERSIONS_DIR = "_versions"
_RETAINED_VERSIONS = 20
# A task writing unsorted rows to more partitions than this falls back to sorting the remaining rows by day.
_MAX_OPEN_FILES = 32
_WRITE_PREFIX = "write="
APPEND_PREFIX = "write=new-"
_LOOSE_APPEND_PREFIX = "write=new-loose-"
# A local rename silently overwrites its target, so serialize commits across an application's threads.
_COMMIT_LOCK = threading.Lock()

CommitMarkers = Mapping[str, int]


class ConcurrentRewriteError(RuntimeError):
    """Another job replaced the partitions being rewritten. It is safe to retry."""


@dataclass(frozen=True)
class Version:
    """A table snapshot.

    ``folders`` maps each partition folder to the version that added it, and ``changed_in`` maps each
    day to the version that last modified it. ``marks`` holds markers that writers commit together with
    their rows, such as the last micro-batch applied.
    """

    number: int = 0
    folders: dict[str, int] = field(default_factory=dict)
    changed_in: dict[str, int] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)

    @property
    def days(self) -> list[int]:
        """The non-empty day partitions, as yyyymmdd."""
        return sorted({_parse_partition_day(folder) for folder in self.folders})

    @property
    def scattered_days(self) -> list[int]:
        """The fragmented partitions: those that span multiple folders or were written without rebalancing."""
        unbalanced_days = {
            _parse_partition_day(path)
            for path in self.folders
            if path.startswith(_LOOSE_APPEND_PREFIX)
        }
        return sorted(unbalanced_days.union(self.days_in_pieces(2)))

    def days_in_pieces(self, min_folders: int) -> list[int]:
        """Return the day partitions that span at least ``min_folders`` folders."""
        return sorted(
            day
            for day, n in Counter(map(_parse_partition_day, self.folders)).items()
            if n >= min_folders
        )

    def folders_of(self, days: Iterable[int] | None) -> list[str]:
        """Return the partition folders for ``days``, or all of them if ``days`` is None."""
        selected_days = set(self.days if days is None else days)
        return [
            folder
            for folder in self.folders
            if _parse_partition_day(folder) in selected_days
        ]

    def after(
        self, added: Collection[str], removed: Collection[str], marks: CommitMarkers
    ) -> "Version":
        """Return the next version, with the given folder changes and commit markers applied."""
        number = self.number + 1
        folders = {
            folder: self.folders[folder]
            for folder in self.folders.keys() - set(removed)
        }
        folders.update(dict.fromkeys(added, number))
        changed_days = {
            str(_parse_partition_day(folder)): number for folder in (*added, *removed)
        }
        return Version(
            number, folders, self.changed_in | changed_days, {**self.marks, **marks}
        )


def _parse_partition_day(folder: str) -> int:
    return int(folder.rpartition("=")[2])


def _version_file(number: int) -> str:
    return f"{VERSIONS_DIR}/{number:010}.json"


def _read_latest_version(table: Folder) -> Version:
    names = table.names(VERSIONS_DIR)
    return (
        Version(**json.loads(table.read_text(f"{VERSIONS_DIR}/{names[-1]}")))
        if names
        else Version()
    )


def _list_day_folders(table: Folder, write_dir: str) -> list[str]:
    return [f"{write_dir}/{name}" for name in table.names(write_dir) if "=" in name]


def _list_stored_folders(table: Folder) -> list[str]:
    write_dirs = [name for name in table.names() if name.startswith(_WRITE_PREFIX)]
    return [
        folder
        for write_dir in write_dirs
        for folder in _list_day_folders(table, write_dir)
    ]


def find_unreferenced_folders(spark: SparkSession, table_path: str) -> list[str]:
    """List partition folders not in the latest version. Their owner may delete them while no job is running."""
    table = Folder(spark, table_path)
    live_folders = _read_latest_version(table).folders
    return [
        f"{table.path}/{folder}"
        for folder in _list_stored_folders(table)
        if folder not in live_folders
    ]


def _is_pending(folder: str, version: Version) -> bool:
    """Return whether a folder holds a micro-batch that is written but not yet committed."""
    stream, _, batch_id = (
        folder.partition("/")[0].removeprefix(_LOOSE_APPEND_PREFIX).rpartition("-")
    )
    return (
        folder.startswith(_LOOSE_APPEND_PREFIX)
        and bool(stream)
        and int(batch_id) > version.marks.get(stream, -1)
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    return (
        spark.range(0).select(inline(array().cast(f"array<struct<{schema}>>"))).limit(0)
    )


class DayTable:
    """A versioned, day-partitioned table under ``root``. It reads as empty until the first write creates it."""

    def __init__(self, spark: SparkSession, root: str, layout: Layout):
        self.spark = spark
        self.layout = layout
        self._folder = Folder(spark, f"{root}/{layout.name}")
        self.root, self.path = root, self._folder.path
        self._own_writes: dict[str, set[str]] = {}
        self._own_versions: list[int] = []
        self._unused_since: dict[str, float] = {}

    def version(self) -> Version:
        """Return the latest version, or version 0 if the table has never been written."""
        return _read_latest_version(self._folder)

    def read(self, days: Iterable[int] | None = None) -> DataFrame:
        """Read the given day partitions (all by default), with the partition column last."""
        return self.read_folders(self.version().folders_of(days))

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the given partition folders of a version, with the partition column last."""
        schema = f"{self.layout.schema}, write string, {self.layout.day_column} int"
        if not folders:
            return create_empty_df(self.spark, schema).drop("write")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(
            *(f"{self.path}/{folder}" for folder in sorted(folders))
        ).drop("write")

    def starting_point(self) -> dict[str, list[str]]:
        """Return a new stream's start position: rewritten folders to read besides appends, and appends to skip."""
        stored = _list_stored_folders(self._folder)
        version = self.version()
        stale = [
            folder
            for folder in stored
            if folder not in version.folders and not _is_pending(folder, version)
        ]
        return {
            "rewritten": [
                folder
                for folder in version.folders
                if not folder.startswith(APPEND_PREFIX)
            ],
            "skipped": [folder for folder in stale if folder.startswith(APPEND_PREFIX)],
        }

    def conform(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema and add the partition column."""
        typed_df = df.select(*self.layout.columns).to(
            StructType.fromDDL(self.layout.schema)
        )
        return typed_df.select("*", self.layout.day())

    def append(
        self,
        df: DataFrame,
        marks: CommitMarkers | None = None,
        *,
        gather: bool = True,
        name: str = "",
    ) -> DataFrame:
        """Append ``df`` to the table and return the rows as written.

        ``gather=False`` skips rebalancing, which avoids a shuffle but produces more files.
        Micro-batches pass ``<stream>-<batch_id>`` as ``name`` to make the write idempotent.
        """
        added = self._write(
            df,
            (APPEND_PREFIX if gather else _LOOSE_APPEND_PREFIX)
            + (name or uuid.uuid4().hex),
        )
        self._publish(added, (), marks)
        return self.read_folders(added)

    def append_unsorted(self, df: DataFrame) -> None:
        """Append ``df`` without a shuffle or sort. Compaction rebalances and sorts the rows later."""
        with spark_setting(
            df.sparkSession,
            "spark.sql.maxConcurrentOutputFileWriters",
            str(_MAX_OPEN_FILES),
        ):
            self._publish(
                self._write(df, _LOOSE_APPEND_PREFIX + uuid.uuid4().hex, sort=False),
                (),
                None,
            )

    def overwrite(self, df: DataFrame, marks: CommitMarkers | None = None) -> DataFrame:
        """Overwrite the entire table with ``df`` and return the rows as written."""
        replaced = self.version().folders
        added = self._write(df, _WRITE_PREFIX + uuid.uuid4().hex)
        self._publish(added, replaced, marks)
        return self.read_folders(added)

    def rewrite(
        self,
        days: Collection[int],
        transform: Callable[[DataFrame], DataFrame],
        marks: CommitMarkers | None = None,
    ) -> None:
        """Rewrite the given day partitions by applying ``transform``. Concurrent appends are preserved."""
        replaced = self.version().folders_of(days)
        added = (
            self._write(
                transform(self.read_folders(replaced)), _WRITE_PREFIX + uuid.uuid4().hex
            )
            if days
            else []
        )
        self._publish(added, replaced, marks)

    def drop(self, days: Collection[int]) -> None:
        """Drop the given day partitions without reading them."""
        if removed := self.version().folders_of(days):
            self._publish((), removed, None)

    def purge(self) -> None:
        """Delete folders this instance wrote once unreferenced for the grace period, and prune its old manifests."""
        live_folders = self.version().folders.keys()
        now = time.monotonic()
        cutoff = now - Settings.of(self.spark).grace_seconds
        for write_dir, folders in list(self._own_writes.items()):
            for folder in folders - live_folders:
                if self._unused_since.setdefault(folder, now) <= cutoff:
                    self._folder.delete(folder)
                    folders.remove(folder)
                    del self._unused_since[folder]
            if not folders:
                self._folder.delete(write_dir)
                del self._own_writes[write_dir]
        while len(self._own_versions) > _RETAINED_VERSIONS:
            self._folder.delete(_version_file(self._own_versions.pop(0)))

    def _write(self, df: DataFrame, write_dir: str, *, sort: bool = True) -> list[str]:
        """Atomically write ``df`` to ``write_dir``, unless it already exists, and return its partition folders.

        Rebalancing coalesces each day into a few files sized by ``spark.sql.adaptive.advisoryPartitionSizeInBytes``
        and splits a large day across as many tasks as needed.
        """
        if self._folder.has(write_dir):
            return _list_day_folders(self._folder, write_dir)
        day_column = self.layout.day_column
        conformed_df = self.conform(df)
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        if not write_dir.startswith(_LOOSE_APPEND_PREFIX):
            conformed_df = conformed_df.hint("rebalance", day_column)
        output_df = (
            conformed_df.sortWithinPartitions(day_column, *self.layout.order)
            if sort
            else conformed_df
        )
        try:
            output_df.write.partitionBy(day_column).parquet(
                f"{self.path}/{staging_dir}", compression=COMPRESSION
            )
            if not _list_day_folders(self._folder, staging_dir):
                return []
            self._folder.publish_folder(staging_dir, write_dir)
        finally:
            self._folder.delete(staging_dir)
        folders = _list_day_folders(self._folder, write_dir)
        self._own_writes[write_dir] = set(folders)
        return folders

    def _publish(
        self,
        added: Collection[str],
        removed: Collection[str],
        marks: CommitMarkers | None,
    ) -> None:
        """Commit a change on top of the latest version, retrying if another job commits first."""
        with _COMMIT_LOCK:
            while True:
                base_version = self.version()
                if not base_version.folders.keys() >= set(removed):
                    raise ConcurrentRewriteError(
                        f"{self.path} changed while it was being rewritten"
                    )
                new_version = base_version.after(added, removed, marks or {})
                if self._folder.publish_text(
                    _version_file(new_version.number), json.dumps(asdict(new_version))
                ):
                    break
            self._own_versions.append(new_version.number)
