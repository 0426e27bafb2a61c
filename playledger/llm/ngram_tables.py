"""Counting, backoff weighting and lookup for a sharded n-gram table of a single order.

An n-gram is a row of word ids: its context in reverse order (nearest word first), then the predicted word.
A shard is one table row of packed, sorted columns. It stores the ``context_<i>`` words, number of ``followers``
and ``backoff`` weight of each context, and the ``word`` and ``count`` of each follower.

Each text block emits one *packet* per shard: a row with the deduplicated n-grams of that ``block`` that map to
the shard. Each packet gets a *reply* with the ``count`` of its n-grams and, for unseen n-grams, the ``backoff``
weight of their context, which is 1 if the context is also unseen.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    asc_nulls_first,
    col,
    explode,
    inline,
    least,
    lit,
    posexplode,
    sequence,
)

from playledger.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    find_in_sorted,
    offsets_to_group_ids,
    slice_by_size,
    concat_ranges,
    find_run_offsets,
)
from playledger.llm.batches import (
    as_one_list,
    make_batch_builder,
    map_batches,
    iter_single_row_batches,
)
from playledger.llm.good_turing import MAX_DISCOUNTED, Discounts, backoff_weights
from playledger.llm.varints import (
    pack,
    pack_floats,
    unpack,
    unpack_floats,
    get_value_offsets,
)
from playledger.sources.workspace import Scratch

Columns = Sequence[np.ndarray]

LOOKUP_RESULT_COLUMNS = ("count", "backoff")

_ID_BITS = 36
_HASH_MULTIPLIER = 0x61C8864680B583EB
_PACKET_BYTES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Sharding:
    """Skew-aware assignment of n-grams to shards.

    N-grams are hash-partitioned by their nearest context word. If that word occurs more than ``part_tokens``
    times, the next word splits them into parts, and so on up to the predicted word. Even a context covering a
    third of all tokens is thus distributed evenly, while each infrequent context stays within one shard.
    """

    n_shards: int
    part_tokens: int

    def parts(self, counts: np.ndarray) -> np.ndarray:
        """Return the number of parts to split each context into, given its count."""
        return counts // self.part_tokens + 1

    def home(self, context: Columns, counts: Columns) -> np.ndarray:
        """Return the shard of a context's first part. ``counts[i]`` is the count of its nearest i + 1 words."""
        hashes = context[0] * _HASH_MULTIPLIER
        for words, count in zip(context[1:], counts):
            hashes += words % self.parts(count)
            hashes *= _HASH_MULTIPLIER
        return ((hashes.view(np.uint64) >> 32).view(np.int64) * self.n_shards) >> 32

    def shard(self, home_shard: np.ndarray, part: np.ndarray) -> np.ndarray:
        """Return the shard of a context part. Parts map to consecutive shards, wrapping around."""
        unwrapped = home_shard + part
        return unwrapped - unwrapped // self.n_shards * self.n_shards


def word_columns(order: int) -> list[str]:
    """Return the names of the packed columns that hold n-gram word ids."""
    return [*(f"context_{distance}" for distance in range(1, order)), "word"]


def training_columns(order: int) -> list[str]:
    """Return the names of the packed columns required for training.

    The word columns are followed by each n-gram's count in the block, its number of context parts, and the
    count and context total of the lower-order n-gram, which omits the furthest word.
    """
    return [*word_columns(order), "count", "parts", "shorter_count", "shorter_total"]


def packed_schema(names: Sequence[str]) -> str:
    """Return the DDL schema for rows with a shard id and the given packed columns."""
    return ", ".join(["shard long", *(f"{name} binary" for name in names)])


def group_rows(columns: Columns) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct row, in sorted row order, and the group id of every row.

    Uses a radix sort in which each digit packs as many columns as fit into one integer alongside the row
    position. Sorting these integers is several times faster than an argsort on the keys.
    """
    positions = np.arange(len(columns[0]))
    position_bits = len(positions).bit_length()
    digits = []
    free_bits = 0
    for column in columns:
        bits = int(column.max(initial=1)).bit_length()
        if bits <= free_bits:
            digits[-1] = (digits[-1] << bits) | column
        else:
            digits.append(column)
            free_bits = 63 - position_bits
        free_bits -= bits

    order = None
    for digit in reversed(digits):
        keys = (digit if order is None else digit.take(order)) << position_bits
        keys |= positions
        keys.sort()
        permutation = keys & ((1 << position_bits) - 1)
        order = permutation if order is None else order.take(permutation)
    is_group_start = run_start_mask(
        keys >> position_bits, *(digit.take(order) for digit in digits[1:])
    )
    group_ids = np.empty(len(order), np.int32)
    group_ids[order] = np.cumsum(is_group_start, dtype=np.int32) - 1
    return order.compress(is_group_start), group_ids


def sort_ngrams_by_shard(
    shards: np.ndarray, *words: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices that sort n-grams by shard, and a mask of those that differ from their predecessor.

    A single fast sort on the low bits of the word ids makes most, but not all, equal n-grams adjacent.
    """
    position_bits = len(shards).bit_length()
    word_bits = (63 - position_bits - int(shards.max()).bit_length()) // len(words)
    keys = shards.copy()
    for column in words:
        keys <<= word_bits
        keys |= column & ((1 << word_bits) - 1)
    keys <<= position_bits
    keys |= np.arange(len(keys))
    keys.sort()
    is_run_start = run_start_mask(keys >> position_bits)
    keys &= (1 << position_bits) - 1
    ties = np.flatnonzero(~is_run_start)
    current = keys.take(ties)
    previous = keys.take(ties - 1)
    for column in words:
        is_run_start[ties[column.take(current) != column.take(previous)]] = True
    return keys, is_run_start


def _group_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Group rows already sorted by shard, yielding each shard id with its rows in small batches."""

    def iter_chunks() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in pairwise(
                find_run_offsets(batch["shard"].to_numpy()).tolist()
            ):
                shard_rows = batch[start:stop]
                for row_slice in slice_by_size(
                    pc.binary_length(shard_rows["word"]).to_numpy(),
                    _PACKET_BYTES_PER_BATCH,
                ):
                    yield shard_rows[row_slice]

    return groupby(iter_chunks(), key=lambda chunk: chunk["shard"][0].as_py())


def _count_ngrams(
    order: int, shorter: Discounts, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield each shard's n-gram counts, counts of counts for small frequencies, and packet replies.

    Split contexts are also emitted separately, each with only its first follower word, so that they can be
    aggregated without reading the rest of the shard.
    """
    for shard, chunks in _group_by_shard(batches):
        packets = pa.concat_batches(list(chunks))
        columns = (unpack(packets[name]) for name in training_columns(order))
        *ngrams, counts, parts, shorter_counts, shorter_totals = columns
        unique_idx, group_ids = group_rows(ngrams)
        counts = np.bincount(group_ids, counts).astype(np.int64)
        *context, words = (column.take(unique_idx) for column in ngrams)
        offsets = find_run_offsets(*context)
        starts, counts_of_counts = offsets[:-1], np.bincount(
            np.minimum(counts, MAX_DISCOUNTED + 2)
        )
        shorter_mass = np.add.reduceat(
            shorter.probabilities(shorter_counts, shorter_totals).take(unique_idx),
            starts,
        )

        context, followers, parts = (
            [column[starts] for column in context],
            np.diff(offsets),
            parts[unique_idx[starts]],
        )
        table_cols = *map(
            pack, (*context, words, counts, followers, parts)
        ), pack_floats(shorter_mass)
        split_idx = np.flatnonzero(parts > 1)
        split_cols = (
            *(column[split_idx] for column in context),
            words[starts[split_idx]],
            counts[concat_ranges(starts[split_idx], followers[split_idx])],
        )
        split_cols = *map(
            pack, (*split_cols, followers[split_idx], parts[split_idx])
        ), pack_floats(shorter_mass[split_idx])
        replies = packets["block"], pack(
            counts.take(group_ids), get_value_offsets(packets["count"])
        )
        yield [shard], *table_cols, *split_cols, *map(
            as_one_list, (counts_of_counts, *replies)
        )


def _context_sums(shard: pa.RecordBatch, discounts: Discounts) -> Columns:
    """Sum counts, discount amounts and lower-order probabilities over each context's followers in this shard."""
    counts = unpack(shard["count"])
    starts = sizes_to_offsets(unpack(shard["followers"]))[:-1]
    totals, discount_mass = (
        np.add.reduceat(values, starts) for values in (counts, discounts.lost(counts))
    )
    return totals, discount_mass, unpack_floats(shard["taken"])


def _compute_backoff_weights(
    order: int, discounts: Discounts, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Add backoff weights to counted shards. Split contexts get 1 here and their actual weight in a second row."""
    for shard in iter_single_row_batches(batches):
        backoff = np.where(
            unpack(shard["parts"]) == 1,
            backoff_weights(*_context_sums(shard, discounts)),
            1,
        )
        yield *shard.select(
            ["shard", *word_columns(order), "count", "followers"]
        ).columns, pack_floats(backoff)


def _table_schema(order: int) -> str:
    return packed_schema([*word_columns(order), "count", "followers", "backoff"])


def _build_split_context_rows(
    split_contexts: DataFrame, order: int, discounts: Discounts, sharding: Sharding
) -> DataFrame:
    """Build table rows with the backoff weights of split contexts, replicated to each shard that holds a part."""
    build_batch = make_batch_builder(_table_schema(order))

    def compute_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for shard in iter_single_row_batches(batches):
            *context, words, parts = (
                unpack(shard[name]) for name in (*word_columns(order), "parts")
            )
            home_shard = sharding.shard(shard["shard"].to_numpy(), -(words % parts))
            yield *context, home_shard, parts, *_context_sums(shard, discounts)

    def build_table_row(key: tuple, rows: pa.Table) -> pa.Table:
        rows, empty = rows.sort_by(
            [(name, "ascending") for name in context_cols]
        ), np.zeros(0, np.int64)
        backoff = backoff_weights(*(rows[name].to_numpy() for name in sum_cols))
        packed = map(
            pack,
            (
                *(rows[name].to_numpy() for name in context_cols),
                empty,
                empty,
                np.zeros(len(rows), np.int64),
            ),
        )
        return pa.Table.from_batches(
            [build_batch([[key[0].as_py()], *packed, pack_floats(backoff)])]
        )

    context_cols = word_columns(order)[:-1]
    sum_cols = ("total", "lost", "taken")
    keys = [*context_cols, "home", "parts"]
    schema = f"{', '.join(f'{key} long' for key in keys)}, total long, lost double, taken double"
    totals = (
        map_batches(split_contexts, compute_partial_sums, schema)
        .groupBy(keys)
        .sum(*sum_cols)
        .toDF(*keys, *sum_cols)
    )
    last_shard = col("home") + least("parts", lit(sharding.n_shards)) - 1
    replicated = totals.withColumn("shard", explode(sequence("home", last_shard)))
    replicated = replicated.withColumn("shard", col("shard") % sharding.n_shards)
    return replicated.groupBy("shard").applyInArrow(
        build_table_row, _table_schema(order)
    )


def build_table(
    scratch: Scratch,
    packets: DataFrame,
    order: int,
    shorter: Discounts,
    sharding: Sharding,
) -> tuple[DataFrame, Discounts, DataFrame]:
    """Count the n-grams in packets of :func:`training_columns`, and store them with their backoff weights.

    Returns the table, which outlives ``scratch``, its discounts, and the replies to the packets.
    """
    names = [*word_columns(order), "count", "followers", "parts", "taken"]
    schema = packed_schema([*names, *(f"divided_{name}" for name in names)])
    schema += ", seen array<long>, blocks array<long>, replies array<binary>"
    partitioned = packets.repartition("shard").sortWithinPartitions("shard")
    counted = scratch.store(
        map_batches(partitioned, partial(_count_ngrams, order, shorter), schema)
    )
    counts_of_counts = (
        counted.select(posexplode("seen").alias("times", "ngrams"))
        .groupBy("times")
        .sum("ngrams")
    )
    discounts = Discounts.estimate(dict(counts_of_counts.collect()))

    weighted = map_batches(
        counted.select("shard", *names),
        partial(_compute_backoff_weights, order, discounts),
        _table_schema(order),
    )
    split_contexts = counted.select(
        "shard", *(col(f"divided_{name}").alias(name) for name in names)
    )
    table = scratch.result(
        weighted.union(
            _build_split_context_rows(split_contexts, order, discounts, sharding)
        )
    )
    replies = counted.select(
        "shard", inline(arrays_zip("blocks", "replies")).alias("block", "count")
    )
    replies = scratch.store(replies.withColumn("backoff", lit(b"")))
    scratch.drop(counted)
    return table, discounts, replies


class _Trie:
    """A trie over one table row, with a sorted key array per level. Each key packs a parent index and a word id."""

    def __init__(self, row: pa.RecordBatch, order: int):
        *context, words = (unpack(row[name]) for name in word_columns(order))
        self.levels, nodes = [], 0
        for column in context:
            keys = (nodes << _ID_BITS) | column
            is_new_node = run_start_mask(keys)
            self.levels.append(keys[is_new_node])
            nodes = np.cumsum(is_new_node) - 1
        self.leaves = (
            offsets_to_group_ids(sizes_to_offsets(unpack(row["followers"]))) << _ID_BITS
        ) | words
        # Missing keys resolve to index -1, so append the default values at the end.
        self.counts = np.append(unpack(row["count"]), 0)
        self.backoff = np.append(unpack_floats(row["backoff"]), 1.0)

    def look_up(self, ngrams: Columns) -> Columns:
        """Return the count of each n-gram and the backoff weight of its context."""
        nodes = 0
        for level, column in zip(self.levels, ngrams):
            nodes = find_in_sorted(level, (nodes << _ID_BITS) | column)
        leaves = find_in_sorted(self.leaves, (nodes << _ID_BITS) | ngrams[-1])
        return self.counts[leaves], self.backoff[nodes]


def _lookup_packets(packets: pa.RecordBatch, tries: list[_Trie], order: int) -> tuple:
    ngrams = [unpack(packets[name]) for name in word_columns(order)]
    offsets = get_value_offsets(packets["word"])
    counts = np.zeros(offsets[-1], np.int64)
    backoff = np.ones(offsets[-1])
    for found_counts, found_backoff in (trie.look_up(ngrams) for trie in tries):
        counts = counts + found_counts
        backoff = backoff * found_backoff
    weights = pack_floats(backoff[counts == 0], sizes_to_offsets(counts == 0)[offsets])
    return packets["shard"], pack(counts, offsets), weights, packets["block"]


def lookup_ngrams(table: DataFrame, packets: DataFrame, order: int) -> DataFrame:
    """Return a reply for each packet of :func:`word_columns`. Tasks stream packets, so any number is supported."""

    def lookup_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, chunks in _group_by_shard(batches):
            tries = []
            for rows in chunks:
                n_table_rows = rows["block"].null_count
                tries += [
                    _Trie(row, order)
                    for row in iter_single_row_batches([rows[:n_table_rows]])
                ]
                yield _lookup_packets(rows[n_table_rows:], tries, order)

    combined = table.unionByName(packets, allowMissingColumns=True).repartition("shard")
    table_rows_first = combined.sortWithinPartitions("shard", asc_nulls_first("block"))
    return map_batches(
        table_rows_first,
        lookup_partition,
        f"{packed_schema(LOOKUP_RESULT_COLUMNS)}, block long",
    )
