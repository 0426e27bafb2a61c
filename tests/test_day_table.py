"""Test that changes to a day-partitioned table are atomic and that no run deletes another run's files."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from playledger.functions.times import (
    AFTER_CALENDAR,
    BEFORE_CALENDAR,
    DAY_MS,
    day_key_from_ms,
)
from playledger.schemas import EVENT_LOG
from playledger.sources.day_table import (
    ConcurrentRewriteError,
    DayTable,
    find_unreferenced_folders,
)
from playledger.sources.folders import Folder
from tests.support import assert_rows, create_df, list_parquet_files

FIRST, SECOND = 19700101, 19700102


def create_events_df(spark, *server_times):
    return create_df(spark, EVENT_LOG, [(1, ms, "s", "e", "v") for ms in server_times])


def read_server_times(table: DayTable) -> list[int]:
    return sorted(row.tsserver for row in table.read().collect())


@pytest.fixture
def table(spark, out_dir) -> DayTable:
    table = DayTable(spark, out_dir, EVENT_LOG)
    table.append(create_events_df(spark, 1, DAY_MS), {"batch": 1})
    return table


def test_unwritten_table_is_empty_with_expected_schema(spark, out_dir):
    df = DayTable(spark, out_dir, EVENT_LOG).read()
    assert df.dtypes == [*EVENT_LOG.columns.items(), ("event_date", "int")]
    assert df.isEmpty()


def test_day_keys_use_utc_and_clamp_out_of_range_dates(spark, out_dir):
    day_key_by_ms = {
        0: FIRST,
        DAY_MS - 1: FIRST,
        DAY_MS: SECOND,
        -1: 19691231,
        146_097 * 100 * DAY_MS - 1: 419691231,
    }
    day_key_by_ms |= {
        -146_097 * 5 * DAY_MS: -30 * 10000 + 101,
        2**63 - 1: AFTER_CALENDAR,
        -(2**63): BEFORE_CALENDAR,
    }
    assert {ms: day_key_from_ms(ms) for ms in day_key_by_ms} == day_key_by_ms
    stored_df = DayTable(spark, out_dir, EVENT_LOG).append(
        create_events_df(spark, *day_key_by_ms)
    )
    assert_rows(stored_df.select("tsserver", "event_date"), day_key_by_ms.items())


def test_failed_rewrite_leaves_rows_and_progress_markers_unchanged(table):
    with pytest.raises(PySparkException):
        table.rewrite(
            [FIRST],
            lambda df: df.withColumn("value", raise_error("stop")),
            {"batch": 2},
        )
    assert read_server_times(table) == [1, DAY_MS]
    assert table.version().marks == {"batch": 1}


def test_rewrite_preserves_concurrently_appended_rows(spark, out_dir, table):
    def transform_with_concurrent_append(df):
        DayTable(spark, out_dir, EVENT_LOG).append(create_events_df(spark, 5))
        return df.withColumn("tsserver", lit(2))

    table.rewrite([FIRST], transform_with_concurrent_append)
    assert read_server_times(table) == [2, 5, DAY_MS]


def test_rewrite_cannot_restore_a_concurrently_dropped_partition(spark, out_dir, table):
    def transform_with_concurrent_drop(df):
        DayTable(spark, out_dir, EVENT_LOG).drop([FIRST])
        return df

    with pytest.raises(ConcurrentRewriteError):
        table.rewrite([FIRST], transform_with_concurrent_drop)
    assert read_server_times(table) == [DAY_MS]


def test_purge_deletes_only_folders_written_by_the_same_run(spark, out_dir, table):
    files = list_parquet_files(out_dir)
    other_writer = DayTable(spark, out_dir, EVENT_LOG)
    other_writer.drop([FIRST])
    other_writer.purge()
    assert list_parquet_files(out_dir) == files
    (unreferenced_folder,) = find_unreferenced_folders(spark, table.path)
    assert unreferenced_folder.endswith(f"event_date={FIRST}")

    table.purge()
    assert [file.parent.name for file in list_parquet_files(out_dir)] == [
        f"event_date={SECOND}"
    ]
    assert find_unreferenced_folders(spark, table.path) == []


def test_partitions_stay_fragmented_until_rewritten(spark, table):
    assert table.version().scattered_days == []
    table.append(create_events_df(spark, 2))
    table.append(create_events_df(spark, 2 * DAY_MS), gather=False)
    assert table.version().scattered_days == [FIRST, 19700103]
    table.rewrite([FIRST, 19700103], lambda df: df)
    assert table.version().scattered_days == []


def test_published_file_is_never_overwritten(spark, out_dir):
    folder = Folder(spark, out_dir)
    assert folder.publish_text("notes/1", "first é")
    assert not folder.publish_text("notes/1", "second")
    assert (folder.names(), folder.read_text("notes/1")) == (["notes"], "first é")
