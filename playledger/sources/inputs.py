"""Batch and streaming readers that load input tables with their declared schemas."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string

from playledger.schemas import Layout
from playledger.settings import Settings
from playledger.sources.day_table import APPEND_PREFIX, VERSIONS_DIR, DayTable
from playledger.sources.folders import Folder

_PARQUET_SUFFIX = ".parquet"
_START_POSITION_FILE = "starting_point.json"


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """List the tables in a data folder by name."""
    folder = Folder(spark, data_dir)
    tables = (
        name
        for name in folder.names()
        if name.endswith(_PARQUET_SUFFIX) or folder.has(f"{name}/{VERSIONS_DIR}")
    )
    return sorted({name.removesuffix(_PARQUET_SUFFIX) for name in tables})


def read_table(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Read a versioned table from ``data_dir``, falling back to the file or folder ``<name>.parquet``.

    Day-partitioned tables also include their partition column.
    """
    folder = Folder(spark, data_dir)
    name = layout.name + _PARQUET_SUFFIX
    if folder.names(f"{layout.name}/{VERSIONS_DIR}"):
        return DayTable(spark, data_dir, layout).read()
    return spark.read.schema(layout.schema).parquet(f"{folder.path}/{name}")


def stream_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream Parquet files in micro-batches of the configured size."""
    reader = spark.readStream.schema(schema)
    if max_files := Settings.of(spark).files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def stream_table(spark: SparkSession, data_dir: str, layout: Layout) -> DataFrame:
    """Stream ``<name>.parquet``, which is either a folder of incoming files or a single file."""
    folder = Folder(spark, data_dir)
    name = layout.name + _PARQUET_SUFFIX
    # The file source only accepts folders and glob patterns, so match a single file with a glob.
    pattern = f"{{{name}}}" if folder.is_file(name) else name
    return stream_files(spark, f"{folder.path}/{pattern}", layout.schema).select(
        *layout.columns
    )


def stream_table_appends(
    spark: SparkSession, data_dir: str, layout: Layout, state_dir: str
) -> DataFrame:
    """Stream a versioned table's initial snapshot and later appends, or fall back to :func:`stream_table`.

    Rows later rewritten by compaction or retention are not reprocessed. The start position is saved in ``state_dir``.
    """
    table = DayTable(spark, data_dir, layout)
    state = Folder(spark, state_dir)
    if not table.version().number:
        return stream_table(spark, data_dir, layout)
    if not state.has(_START_POSITION_FILE):
        state.publish_text(_START_POSITION_FILE, json.dumps(table.starting_point()))
    start = json.loads(state.read_text(_START_POSITION_FILE))
    folder = format_string(
        f"write=%s/{layout.day_column}=%s", "write", layout.day_column
    )
    should_read = folder.isin(start["rewritten"]) | (
        folder.startswith(APPEND_PREFIX) & ~folder.isin(start["skipped"])
    )
    stream_df = stream_files(
        spark, table.path, f"{layout.schema}, write string, {layout.day_column} int"
    )
    return stream_df.filter(should_read).select(*layout.columns)


def get_or_seed_table(
    spark: SparkSession, data_dir: str, out_dir: str, layout: Layout
) -> DayTable:
    """Return the table in ``out_dir``, seeding it from ``data_dir`` if it has never been written."""
    table = DayTable(spark, out_dir, layout)
    if not table.version().number:
        table.overwrite(read_table(spark, data_dir, layout))
    return table
