"""Idempotent merge operations that modify only the affected day partitions of a table."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bool_and,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    floor,
    least,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from playledger.functions.times import (
    DAY_MS,
    HOUR_MS,
    day_key,
    floor_to,
    saturating_add_ms,
)
from playledger.operators.skew import apply_with_skew_split, time_bucket
from playledger.schemas import EVENT_LOG, Layout
from playledger.sources.day_table import APPEND_PREFIX, DayTable, CommitMarkers
from playledger.sources.housekeeping import compact_changes
from playledger.sources.workspace import cached, resolve_output_folder, staged

_MAX_TIME_RANGES = 200
# Maximum size of the Bloom filter bitmap, in 64-bit words.
_BITMAP_WORDS = 1 << 19


def store(df: DataFrame, out_dir: str | None, layout: Layout) -> DataFrame:
    """Overwrite a job's output table with ``df`` and return the stored rows."""
    spark = df.sparkSession
    return (
        DayTable(spark, resolve_output_folder(spark, out_dir), layout)
        .overwrite(df)
        .select(df.columns)
    )


def upsert_output(
    df: DataFrame, out_dir: str | None, layout: Layout, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``df`` into a job's output table on ``keys`` and return the full table.

    Rows written by earlier runs are retained even after their source data has expired.
    """
    spark = df.sparkSession
    table = DayTable(spark, resolve_output_folder(spark, out_dir), layout)
    upsert(table, df, keys)
    return table.read().select(df.columns)


def collect_distinct_days(df: DataFrame, day: Column | str) -> list[int]:
    """Return the sorted distinct values of a day column. Dates have low cardinality, so collecting is safe."""
    return sorted(row[0] for row in df.select(day).distinct().collect())


def build_server_time_filter(df: DataFrame) -> Column:
    """Build a predicate covering the ``tsserver`` range of ``df`` within each hour.

    Duplicates share the server time of the original row, so only these ranges of a log can contain them.
    Falls back to a single overall range if the rows fall in more than ``_MAX_TIME_RANGES`` distinct hours.
    """
    bounds = F.min("tsserver"), F.max("tsserver")
    ranges = (
        df.groupBy(floor(col("tsserver") / HOUR_MS))
        .agg(*bounds)
        .take(_MAX_TIME_RANGES + 1)
    )
    if len(ranges) > _MAX_TIME_RANGES:
        ranges = df.agg(*bounds).collect()
    # The SQL parser turns a long OR chain into a balanced expression tree, avoiding deep nesting.
    return expr(
        " OR ".join(
            f"tsserver >= {start} AND tsserver <= {end}" for *_, start, end in ranges
        )
        or "false"
    )


def append_missing(log: DayTable, df: DataFrame) -> DataFrame:
    """Deduplicate ``df``, append the rows not already in the event log, and return them as stored."""
    columns = list(log.layout.columns)

    def deduplicate_new_rows(flagged_df: DataFrame) -> DataFrame:
        return (
            flagged_df.groupBy(*columns, "span")
            .agg(bool_and("is_new").alias("is_new"))
            .filter("is_new")
        )

    with cached(df.select(*columns, lit(True).alias("is_new"))) as incoming_df:
        combined_df = incoming_df
        if log.version().folders:
            existing_df = log.read(
                collect_distinct_days(incoming_df, EVENT_LOG.day())
            ).filter(build_server_time_filter(incoming_df))
            combined_df = incoming_df.union(existing_df.select(*columns, lit(False)))
        bucketed_df = combined_df.withColumn("span", time_bucket("tsserver"))
        return log.append(
            apply_with_skew_split(
                bucketed_df,
                ["sessid", "span"],
                deduplicate_new_rows,
                deduplicate_new_rows,
            )
        )


def newest(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``batch`` for each key."""
    return (
        changes.groupBy(*keys)
        .agg(max_by(struct("*"), "batch").alias("row"))
        .select("row.*")
    )


def _symmetric_difference(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between the two DataFrames."""
    signed_df = old_df.withColumn("sign", lit(-1)).unionByName(
        new_df.withColumn("sign", lit(1))
    )
    net_counts_df = signed_df.groupBy(old_df.columns).agg(
        F.sum("sign").alias("balance")
    )
    return net_counts_df.filter("balance <> 0").drop("balance")


def _bitmap_position(*columns: Column | str) -> tuple[Column, Column]:
    key_hash = xxhash64(*columns)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), pmod(key_hash, 64).cast("int")
    )
    return pmod(shiftright(key_hash, 6), _BITMAP_WORDS), bit_mask


def split_by_bloom_filter(
    df: DataFrame, columns: Sequence[Column | str], keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``columns`` may match ``keys`` and rows that cannot match.

    The keys are hashed into a bitmap of bounded size, so the false positive rate grows with the number of keys.
    """
    fields = df.select(*columns).schema
    word_index, bit_mask = _bitmap_position(
        *(
            col(name).try_cast(field.dataType)
            for name, field in zip(keys.columns, fields)
        )
    )
    bitmap_df = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    word_index, bit_mask = _bitmap_position(*columns)
    joined_df = df.join(broadcast(bitmap_df), word_index == col("_word"), "left")
    may_match = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return joined_df.filter(may_match).select(df.columns), joined_df.filter(
        ~may_match
    ).select(df.columns)


def matching(
    df: DataFrame, columns: Sequence[Column | str], keys: DataFrame, how: str
) -> DataFrame:
    """Perform a null-safe semi or anti join, comparing ``columns`` with all columns of ``keys``.

    Only the candidate rows returned by :func:`split_by_bloom_filter` are shuffled.
    """
    candidates_df, unmatched_df = split_by_bloom_filter(df, columns, keys)
    joined_df = candidates_df.join(
        keys.select(struct("*").alias("wanted")), struct(*columns) == col("wanted"), how
    )
    return joined_df.union(unmatched_df) if how == "left_anti" else joined_df


def filter_by_sessions(df: DataFrame, sessions_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose session ID appears in ``sessions_df``."""
    candidates_df, _ = split_by_bloom_filter(
        df, ["sessid"], sessions_df.select("sessid")
    )
    return candidates_df.join(
        sessions_df.select("sessid").distinct(), "sessid", "left_semi"
    )


def upsert_days(
    table: DayTable,
    updates_df: DataFrame,
    keys: Sequence[str],
    days: Collection[int],
    markers: CommitMarkers | None = None,
) -> None:
    """Upsert ``updates_df`` into the given day partitions, replacing all existing rows with matching ``keys``."""
    incoming_df = table.conform(updates_df).filter(
        col(table.layout.day_column).isin(list(days))
    )

    def merge_updates(existing_df: DataFrame) -> DataFrame:
        return matching(
            existing_df, keys, updates_df.select(*keys), "left_anti"
        ).unionByName(incoming_df)

    table.rewrite(days, merge_updates, markers)


def upsert(table: DayTable, updates_df: DataFrame, keys: Sequence[str]) -> None:
    """Upsert rows, reading only the affected day partitions. Assumes a key never moves to another day."""
    if not table.version().folders:
        table.append(updates_df)
        return
    with cached(updates_df):
        upsert_days(
            table,
            updates_df,
            keys,
            collect_distinct_days(updates_df, table.layout.day()),
        )


def _overwrite_changed_days(
    table: DayTable,
    updates_df: DataFrame,
    days: Collection[int],
    markers: CommitMarkers,
) -> None:
    """Overwrite the given day partitions with ``updates_df``, skipping unchanged partitions."""
    if not table.version().folders_of(days):
        table.append(updates_df, markers)
        return
    day = table.layout.day_column
    conformed_df = table.conform(updates_df)
    changed_days = collect_distinct_days(
        _symmetric_difference(table.read(days), conformed_df), day
    )
    table.rewrite(
        changed_days,
        lambda _: conformed_df.filter(col(day).isin(changed_days)),
        markers,
    )


def _replace_keys(
    table: DayTable,
    updates_df: DataFrame,
    keys: DataFrame,
    days: Collection[int],
    markers: CommitMarkers,
):
    """Replace the rows matching ``keys`` in ``days`` with ``updates_df``, skipping unchanged partitions."""
    day = table.layout.day_column
    conformed_df = table.conform(updates_df)
    existing_df = matching(table.read(days), keys.columns, keys, "left_semi")
    changed_days = collect_distinct_days(
        _symmetric_difference(existing_df, conformed_df), day
    )
    incoming_df = conformed_df.filter(col(day).isin(changed_days))
    table.rewrite(
        changed_days,
        lambda df: matching(df, keys.columns, keys, "left_anti").union(incoming_df),
        markers,
    )


class SessionDayIndex:
    """A narrow, lazily built index of the day partitions in which a table has rows for each session."""

    def __init__(self, table: DayTable):
        columns = {"sessid": "string", "day_ms": "bigint"}
        layout = Layout(
            f"{table.layout.name}_days", columns, time=None, order=("sessid",)
        )
        self._table = table
        self.index = DayTable(table.spark, table.root, layout)

    def touch(self, events: DataFrame) -> list[int]:
        """Add ``events`` to the index and return all days associated with their sessions.

        Also includes the day after each indexed day except a session's last, because playback may have
        continued through it without emitting events.
        """

        def to_index_entries(df: DataFrame, time_column: str) -> DataFrame:
            return df.select("sessid", floor_to(time_column, DAY_MS).alias("day_ms"))

        new_entries_df = to_index_entries(events, "tsserver")
        if not self.index.version().folders:
            new_entries_df = new_entries_df.union(
                to_index_entries(self._table.read(), self._table.layout.time)
            )
        self.index.append(new_entries_df.distinct())
        compact_changes(self.index, lambda df: df.distinct())

        session_days_df = filter_by_sessions(self.index.read(), events)
        day_ms = col("day_ms")
        next_day_ms = least(
            saturating_add_ms(day_ms, DAY_MS),
            F.max(day_ms).over(Window.partitionBy("sessid")),
        )
        affected_days_df = session_days_df.select(
            day_ms, next_day_ms.alias("next_ms")
        ).select(explode(array(day_ms, "next_ms")))
        return collect_distinct_days(affected_days_df, day_key("col"))


class ChangeTracker:
    """Tracks changes to a source table since its derived tables were last updated.

    A derived table records its progress by committing :attr:`marks` together with its new rows, so changes
    left unprocessed by an interrupted job are picked up by the next run.
    """

    def __init__(self, source: DayTable, *derived_tables: DayTable):
        latest = source.version()
        marker_key = f"{source.layout.name}_version"
        processed_version = min(
            table.version().marks.get(marker_key, 0) for table in derived_tables
        )
        self._source = source
        self.appends = [
            name
            for name, version in latest.folders.items()
            if version > processed_version and name.startswith(APPEND_PREFIX)
        ]
        self.days = sorted(
            int(day)
            for day, version in latest.changed_in.items()
            if version > processed_version
        )
        self.marks = {marker_key: latest.number}

    def rows(self) -> DataFrame:
        """Return the newly appended rows, excluding any that have since been rewritten."""
        return self._source.read_folders(self.appends)


class IncrementalRollup:
    """Incrementally maintains target tables derived per key from a source table by ``transform``.

    ``keys`` are column expressions over the source, and all rows for a key must be in one day partition.
    Each target receives the derived rows that satisfy its SQL predicate.
    """

    def __init__(
        self,
        source: DayTable,
        keys: Sequence[Column | str],
        transform: Callable[[DataFrame], DataFrame],
        targets: Mapping[DayTable, str],
    ):
        self._source = source
        self._keys = keys
        self._derive = transform
        self._targets = targets

    def catch_up(self) -> None:
        """Recompute each day that changed in the source, e.g. after a full build or an interrupted update."""
        tracker = ChangeTracker(self._source, *self._targets)
        if not tracker.days and all(
            target.version().number for target in self._targets
        ):
            return
        with cached(self._derive(self._source.read(tracker.days))) as derived_df:
            for target, condition in self._targets.items():
                _overwrite_changed_days(
                    target, derived_df.filter(condition), tracker.days, tracker.marks
                )

    def replace_sessions(
        self, updates_df: DataFrame, days: Collection[int], markers: CommitMarkers
    ) -> None:
        """Replace the source rows of the updated sessions, which must lie in ``days``, and recompute changed keys."""
        self.catch_up()
        source = self._source
        with staged(source.conform(updates_df)) as conformed_df:
            existing_df = filter_by_sessions(source.read(days), conformed_df)
            with staged(_symmetric_difference(existing_df, conformed_df)) as diff_df:
                changed_days = collect_distinct_days(diff_df, source.layout.day_column)
                upsert_days(source, conformed_df, ["sessid"], changed_days, markers)
                if changed_days:
                    self._redo(diff_df.select(*self._keys).distinct(), changed_days)

    def _redo(self, keys: DataFrame, days: Collection[int]) -> None:
        markers = ChangeTracker(self._source, *self._targets).marks
        with staged(
            matching(self._source.read(days), self._keys, keys, "left_semi")
        ) as source_df:
            with staged(self._derive(source_df)) as derived_df:
                for target, condition in self._targets.items():
                    _replace_keys(
                        target, derived_df.filter(condition), keys, days, markers
                    )
