"""Window aggregations and joins for skewed data, where a group may be too large for one task.

A window partitioned by session, hour or video sends each group to a single task, and one group
can hold a third of all rows. These operators split groups into chunks that are processed
independently, and send only one summary row per chunk through the per-group task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    desc,
    flatten,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from playledger.sources.workspace import materialize

_SALT_BASE = 32
NUM_SALTS = _SALT_BASE**2
_CHUNKS_PER_TASK = 16

ROWS_PER_TASK = 400_000
# Groups up to this size are not worth splitting.
FEW_ROWS = 1_000
_DEFAULT_TASKS = 64
_GROUPS_PER_TASK = 4
_NUM_BUCKETS = 1 << 20
_MAX_HOT_BUCKETS = 4096

# Functions that merge an aggregate over preceding chunks with the same aggregate within a chunk.
_COMBINERS = {
    F.min: least,
    F.max: greatest,
    F.sum: lambda prefix_sum, chunk_sum: zeroifnull(prefix_sum) + zeroifnull(chunk_sum),
}


def preceding_rows_window(
    partition: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    """Return a window over all preceding rows, excluding the current row."""
    return (
        Window.partitionBy(*partition)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count that limits each task to about :data:`ROWS_PER_TASK` rows to sort or aggregate.

    Spark would size partitions by compressed bytes, but a session's rows are ten times larger in memory.
    """
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(min(shuffle_partitions, _DEFAULT_TASKS), -(-rows // ROWS_PER_TASK))


def repartition_by_row_count(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys``, deriving the partition count from the row count. ``rows`` should be cheap to count."""
    return rows.repartition(
        estimate_num_partitions(rows.sparkSession, rows.count()), *keys
    )


def time_bucket(ms: str) -> Column:
    """Return a key that splits a long session into buckets of about 70 minutes, for any 64-bit timestamp."""
    return shiftright(ms, 22)


def apply_with_skew_split(
    rows: DataFrame,
    keys: Sequence[str],
    transform_regular: Callable[[DataFrame], DataFrame],
    transform_skewed: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform_regular`` to groups that fit in one task and ``transform_skewed`` to the rest.

    Both must produce the same result. ``transform_regular`` receives rows partitioned by ``keys``, so its
    aggregations and windows that include the keys reuse that shuffle. ``transform_skewed`` receives rows without
    repartitioning and must distribute each group across tasks itself.

    An initial pass counts rows per hash bucket of the keys. Only the largest buckets' counts are collected.
    """
    bucket = pmod(xxhash64(*keys), _NUM_BUCKETS)
    counts = rows.select(bucket.alias("bucket")).rollup("bucket").count()
    bucket_sizes = dict(
        counts.orderBy(desc("count"), "bucket").take(_MAX_HOT_BUCKETS + 1)
    )
    total_rows = bucket_sizes.pop(None, 0)
    num_partitions = estimate_num_partitions(rows.sparkSession, total_rows)
    hot_buckets = [
        bucket_id
        for bucket_id, size in bucket_sizes.items()
        if size > max(FEW_ROWS, total_rows // (num_partitions * _GROUPS_PER_TASK))
    ]
    result = transform_regular(
        rows.filter(~bucket.isin(hot_buckets)).repartition(num_partitions, *keys)
    )
    return (
        transform_skewed(rows.filter(bucket.isin(hot_buckets)))
        .select(result.columns)
        .union(result)
        if hot_buckets
        else result
    )


def with_running_aggregates(
    rows: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    chunk: Column | None = None,
    keep: Column | bool = True,
    **aggregates: tuple[Callable[..., Column], Column | str],
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same ``keys``.

    Equivalent to a window partitioned by ``keys`` and ordered by ``chunk``, then ``order``, except that
    no task sorts more than one chunk of a group. Keys and chunks must not be null. Pass ``chunk`` only if
    its size is bounded for any input; by default, rows are chunked by :func:`with_range_chunks`.

    Each extra keyword maps a new column name to a pair of ``F.min``, ``F.max`` or ``F.sum`` and the value to
    aggregate. A sum over no rows is 0. The column ``<name>_overall`` holds the same aggregate over the
    whole group. Only rows matching the ``keep`` predicate are returned, and chunks with no matching
    rows skip the window.
    """
    if is_materialized := chunk is None:
        rows = with_range_chunks(rows, [*keys, *order], "_chunk")
        chunk = col("_chunk")
    chunk_keys = [*keys, "_chunk"]
    # With a nullable chunk, Spark would add a filter to only one side of the join and compute ``rows`` twice.
    chunked = rows.withColumns({"_chunk": zeroifnull(chunk), "_keep": lit(keep)})
    chunk_summaries = chunked.groupBy(chunk_keys).agg(
        bool_or("_keep").alias("_needed"),
        *(
            aggregate(value).alias(name)
            for name, (aggregate, value) in aggregates.items()
        ),
    )

    preceding_chunks_window = preceding_rows_window(keys, ["_chunk"])
    group_window = Window.partitionBy(*keys)
    within_chunk_window = preceding_rows_window(chunk_keys, order)
    cross_chunk_columns, running_columns = [], {}
    for name, (aggregate, value) in aggregates.items():
        cross_chunk_columns.append(
            aggregate(name).over(preceding_chunks_window).alias(name)
        )
        cross_chunk_columns.append(
            aggregate(name).over(group_window).alias(f"{name}_overall")
        )
        running_columns[name] = _COMBINERS[aggregate](
            name, aggregate(value).over(within_chunk_window)
        )

    cross_chunk_aggregates = chunk_summaries.select(
        *chunk_keys, "_needed", *cross_chunk_columns
    ).filter("_needed")
    if is_materialized:
        chunked = repartition_by_row_count(chunked, chunk_keys)
    result = chunked.join(cross_chunk_aggregates, chunk_keys).withColumns(
        running_columns
    )
    return result.filter("_keep").drop("_chunk", "_keep", "_needed")


def with_distinct_running_aggregates(
    rows: DataFrame,
    *,
    keys: Sequence[str],
    order: Sequence[Column | str],
    prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    keep: Column | bool = True,
    **aggregates: tuple[Callable[..., Column], Column | str],
) -> DataFrame:
    """Deduplicate rows, then apply ``prepare`` and :func:`with_running_aggregates`, omitting ``_overall`` columns.

    Groups that fit in one task are deduplicated and aggregated with a single shuffle. Only larger ones are chunked.
    """

    def aggregate_regular(groups: DataFrame) -> DataFrame:
        window = preceding_rows_window(keys, order)
        running_columns = {}
        for name, (aggregate, value) in aggregates.items():
            running_value = aggregate(value).over(window)
            running_columns[name] = (
                zeroifnull(running_value) if aggregate is F.sum else running_value
            )
        return prepare(groups.distinct()).withColumns(running_columns).filter(lit(keep))

    def aggregate_skewed(groups: DataFrame) -> DataFrame:
        return with_running_aggregates(
            prepare(groups.distinct()), keys=keys, order=order, keep=keep, **aggregates
        )

    return apply_with_skew_split(rows, keys, aggregate_regular, aggregate_skewed)


def compute_distribution(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return one row per group and distinct integer ``value``, with its frequency and the count of smaller values.

    Adds the columns ``occurrences``, ``smaller`` and ``population``. Equal values are aggregated
    before sorting, so a chunk has at most 65,536 rows.
    """
    counts = rows.groupBy(*keys, value).agg(count("*").alias("occurrences"))
    ranked = with_running_aggregates(
        counts,
        keys=keys,
        chunk=shiftright(value, 16),
        order=[value],
        smaller=(F.sum, "occurrences"),
    )
    return ranked.withColumnRenamed("smaller_overall", "population")


def percentile(value: str, percent: int) -> Column:
    """Aggregate :func:`compute_distribution` output to the value at rank ceil(percent * population / 100)."""
    reaches_rank = (col("smaller") + col("occurrences")) * 100 >= percent * col(
        "population"
    )
    return F.min(when(reaches_rank, col(value)))


def with_range_chunks(
    rows: DataFrame, order: Sequence[Column | str], name: str = "chunk"
) -> DataFrame:
    """Add a chunk ID that increases with ``order`` and splits the rows evenly, with several chunks per task.

    Chunks are sized by row count, so they stay balanced when timestamps repeat or the sort key has many ties.
    The sort's range boundaries are sampled, so the result is materialized to keep it stable downstream.
    """
    sorted_rows = rows.orderBy(*order, xxhash64(*rows.columns))
    materialized = materialize(
        sorted_rows.withColumn(name, monotonically_increasing_id())
    )
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows_per_chunk = (
        min(materialized.count() // shuffle_partitions, ROWS_PER_TASK)
        // _CHUNKS_PER_TASK
    )
    return materialized.withColumn(name, shiftright(name, rows_per_chunk.bit_length()))


def hash_salt(*columns: str) -> Column:
    """Return a hash-based salt that evenly distributes rows with different values in ``columns``."""
    return pmod(xxhash64(*columns), NUM_SALTS)


def salt_bitmap(salt: Column) -> Column:
    """Aggregate a group's salts into a 64-bit bitmap with one bit per high and per low base-32 digit.

    If the group is aggregated anyway, this avoids the two shuffles :func:`salted_left_join` uses to find its salts.
    """
    one = lit(1).cast("long")
    low_position = salt % _SALT_BASE
    high_position = _SALT_BASE + floor(salt / _SALT_BASE)
    low_bit, high_bit = (
        call_function("shiftleft", one, position.cast("int"))
        for position in (low_position, high_position)
    )
    return bit_or(low_bit.bitwiseOR(high_bit))


def candidate_salts(bitmap_column: str) -> Column:
    """Decode a :func:`salt_bitmap` of k salts into an array of at most k * k candidates that includes all k."""

    def decode_digits(bit_offset: int) -> Column:
        return F.filter(
            lit(list(range(_SALT_BASE))),
            lambda digit: bit_get(bitmap_column, digit + bit_offset) == 1,
        )

    def combine_with_low_digits(high: Column) -> Column:
        return transform(decode_digits(0), lambda low: high * _SALT_BASE + low)

    return flatten(transform(decode_digits(_SALT_BASE), combine_with_low_digits))


def salted_left_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], salt: Column
) -> DataFrame:
    """Left-join ``lookup``, which must have one row per key, salting the join key to spread hot keys across tasks.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no overhead.
    """
    salted = rows.withColumn("_salt", salt)
    replicated_lookup = (
        salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    )
    return salted.join(replicated_lookup, [*keys, "_salt"], "left").drop("_salt")
