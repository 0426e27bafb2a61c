"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    from_json,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    struct,
    transform,
)

from playledger.sources.workspace import Scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Number of low bits that monotonically_increasing_id() uses for the row number within a partition.
_ROW_BITS = 33


def read(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """Read the ``<table>.parquet`` file or directory from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by ``doc_id``, keeping all columns.

    Rows with a null ID cannot be referenced and are dropped. Among duplicates, the row whose text sorts last
    is kept. IDs are checked first to avoid shuffling a table that has no duplicates.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    if not valid_docs.groupBy("doc_id").count().filter("count > 1").count():
        return valid_docs
    max_row = max_by(struct("*"), struct("text", struct("*").cast("string")))
    return valid_docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def get_deduplicated_texts(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text``, deduplicated with :func:`deduplicate_documents`."""
    return deduplicate_documents(
        docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to results that will be joined to the texts on ``doc_id``.

    This avoids sorting the texts. The results grow with the corpus, so they are never broadcast.
    """
    return df.hint("shuffle_hash")


def assign_fold(n_folds: int) -> Column:
    """Return a document's zero-based fold: the CRC-32 of its ID as a string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string")) % n_folds


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if lambdas in ``func`` reference it repeatedly."""
    return transform(array(value), func)[0]


def add_global_index(
    scratch: Scratch, df: DataFrame, *order_by: Column | str
) -> DataFrame:
    """Add each row's zero-based ``index`` in the global sort order and its range partition ID, ``chunk``.

    Rows are range-partitioned, sorted and materialized; only partition sizes are collected to the driver.
    """
    sorted_df = scratch.store(
        df.orderBy(*order_by).withColumn("index", monotonically_increasing_id())
    )
    partition_id = shiftright("index", _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = [0]
    for i in range(max(partition_sizes, default=0)):
        offsets.append(offsets[-1] + partition_sizes.get(i, 0))
    offset = from_json(lit(str(offsets)), "array<long>")[partition_id]
    return sorted_df.withColumns(
        {"chunk": partition_id, "index": offset + col("index") % (1 << _ROW_BITS)}
    )
