"""Scratch space for a job, in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from playledger.settings import Settings
from playledger.sources.folders import Folder

logger = logging.getLogger(__name__)

COMPRESSION = "zstd"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Falls back to a temporary folder in local mode only."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="playledger-"))
    return spark.sparkContext.getCheckpointDir()


def make_unique_path(parent: str, prefix: str) -> str:
    """Return a unique path under ``parent``."""
    return f"{parent}/{prefix}-{uuid.uuid4().hex[:16]}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, falling back to the configured output folder and then to a new unique path."""
    if folder := out_dir or Settings.of(spark).output_dir:
        return folder
    folder = make_unique_path(get_shared_folder(spark), "playledger/output")
    logger.info("No output folder was named; tables go to %s", folder)
    return folder


def _get_staging_folder(spark: SparkSession) -> Folder:
    return Folder(spark, f"{get_shared_folder(spark)}/playledger/stages")


def _write_and_reload(rows: DataFrame, path: str, **options: str) -> DataFrame:
    rows.write.options(**options).parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to the shared folder and read them back.

    This avoids recomputation, protects against executor loss, and gives Spark accurate size
    statistics for choosing a join strategy.
    """
    return _write_and_reload(
        rows, f"{_get_staging_folder(rows.sparkSession).path}/{uuid.uuid4().hex}"
    )


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """:func:`materialize` rows for the duration of the ``with`` block and delete the files on exit."""
    staging_folder = _get_staging_folder(rows.sparkSession)
    name = uuid.uuid4().hex
    try:
        yield _write_and_reload(rows, f"{staging_folder.path}/{name}")
    finally:
        staging_folder.delete(name)


@contextmanager
def spark_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark config value for the duration of the ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


class Scratch:
    """Context manager that stores the intermediate tables of a multi-step computation and deletes them on exit.

    A materialized step survives executor loss, so its shuffle files are cleaned up immediately. Peak disk
    usage is therefore that of the largest step rather than the sum of all steps.

    Set ``packed`` for tables that hold whole arrays per cell, which do not need Parquet dictionary encoding.
    """

    def __init__(self, spark: SparkSession, *, packed: bool = False):
        self._spark = spark
        self._folder = _get_staging_folder(spark)
        self._options = {"parquet.enable.dictionary": "false"} if packed else {}
        self._names: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self.drop(*self._names)

    def store(self, rows: DataFrame) -> DataFrame:
        """Write rows to the shared folder and read them back."""
        name = uuid.uuid4().hex
        with spark_setting(self._spark, _SHUFFLE_CLEANUP_KEY, "true"):
            table = _write_and_reload(
                rows, f"{self._folder.path}/{name}", **self._options
            )
        self._names[table] = name
        return table

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize rows as a table that is not deleted on exit."""
        table = self.store(rows)
        del self._names[table]
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete the given intermediate tables. Later steps must not read them."""
        for table in tables:
            self._folder.delete(self._names.pop(table))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for the duration of the ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
