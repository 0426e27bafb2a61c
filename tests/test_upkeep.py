"""Tests for how compaction, retention and backfill affect a log table's files."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, md5, when

from playledger.functions.times import DAY_MS
from playledger.schemas import EVENT_LOG, INVALID_EVENT_LOG
from playledger.sources.day_table import DayTable
from tests.support import configured, list_parquet_files


def test_large_date_partition_is_split_into_evenly_sized_files(spark, out_dir):
    events_df = spark.range(80_000, numPartitions=16).select(
        col("id").alias("tsclient"),
        when(col("id") % 100 == 0, DAY_MS).otherwise(1).alias("tsserver"),
        *(
            md5(col("id").cast("string")).alias(name)
            for name in ("sessid", "event", "value")
        ),
    )
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}):
        DayTable(spark, out_dir, EVENT_LOG).append(events_df)
    files = list_parquet_files(out_dir)
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in files
        if file.parent.name == "event_date=19700101"
    ]
    assert len(files) - len(row_counts) == 1
    assert 2 < len(row_counts) < 16 and max(row_counts) <= 1.5 * sum(row_counts) / len(
        row_counts
    )
