"""Near-duplicate detection with SimHash and multi-index hashing (Norouzi, Punjani and Fleet, CVPR 2012).

Each fingerprint is split into segments, and each segment is the key of an index table. Fingerprints that differ
in few bits differ in far fewer within at least one segment, so probing a small Hamming ball around each segment
finds them all. Every candidate pair is verified using its full Hamming distance.

Fingerprints are deduplicated first. Large buckets are split into cells of bounded size, cells are compared
pairwise, and each task emits only a spanning forest of the edges it finds.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    from_json,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from playledger.llm.arrays import slice_by_size, concat_ranges
from playledger.llm.batches import (
    get_list_offsets,
    map_batches,
    split_words,
    make_text_udf,
)
from playledger.llm.corpus import (
    hint_shuffle_hash,
    deduplicate_documents,
    get_deduplicated_texts,
)
from playledger.operators.components import (
    connected_components,
    local_connected_components,
)
from playledger.sources.workspace import Scratch

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)
_TABLE_BITS = 6
_PAIRS_PER_BATCH = 1 << 18
# Approximate cost of shuffling one probe, measured in fingerprint comparisons.
_PROBE_COST = 20


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words, offsets = split_words(texts, lower=True)
    n_words = np.diff(offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    starts = concat_ranges(offsets[:-1], n_shingles)
    stops = np.minimum(starts + shingle_words, np.repeat(offsets[1:], n_shingles))
    data = words.data.tobytes()
    byte_ranges = zip(words.bounds[starts].tolist(), (words.bounds[stops] - 1).tolist())
    hashes = np.array(
        [xxh64_intdigest(data[start:end], _SEED) for start, end in byte_ranges], "<u8"
    )

    bin_offsets = np.repeat(256 * np.arange(len(n_shingles)), n_shingles)
    histograms = (
        np.bincount(bin_offsets + byte, None, 256 * len(n_shingles))
        for byte in hashes.view("8u1").T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None], bitorder="little").view("<i8")
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the 64-bit SimHash of the full text as a long.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's word shingles, after ASCII
    lowercasing. A text with fewer than ``shingle_words`` words is a single shingle. Null texts and texts with no
    words have fingerprint 0.
    """
    return make_text_udf(partial(_compute_fingerprints, shingle_words), "long")(text)


class _IndexTable(NamedTuple):
    """An index on the ``width`` bits starting at bit ``shift``, probed within a Hamming ``radius``."""

    number: int
    shift: int
    width: int
    radius: int

    def key(self) -> Column:
        """Return the bucket key: the fingerprint's segment, with the table number in the low bits."""
        segment = shiftrightunsigned("fingerprint", self.shift).bitwiseAND(
            (1 << self.width) - 1
        )
        return shiftleft(segment, _TABLE_BITS) + self.number

    def ball(self) -> list[int]:
        """Return the XOR masks that map a key to every key within the Hamming radius."""
        bits = [1 << (_TABLE_BITS + bit) for bit in range(self.width)]
        return [
            sum(flipped)
            for n_flips in range(self.radius + 1)
            for flipped in combinations(bits, n_flips)
        ]

    def cost(self, n_fingerprints: int) -> float:
        """Estimate the lookup cost per fingerprint, assuming uniformly distributed segments."""
        n_probes = sum(
            math.comb(self.width, n_flips) for n_flips in range(self.radius + 1)
        )
        return n_probes * (_PROBE_COST + n_fingerprints / 2**self.width)


def _plan_index_tables(segments: int, max_distance: int) -> list[_IndexTable]:
    """Plan index tables such that the sum of (radius + 1) exceeds ``max_distance``, so no matching pair is missed."""
    bit_ranges = pairwise(-(-64 * i // segments) for i in range(segments + 1))
    tables = [
        _IndexTable(n, low, high - low, (max_distance - n) // segments)
        for n, (low, high) in enumerate(bit_ranges)
    ]
    return [table for table in tables if table.radius >= 0]


def _find_cell_pairs(
    scratch: Scratch, fingerprints: DataFrame, tables: list[_IndexTable], cell_size: int
) -> DataFrame:
    """Return the unique pairs of cells (``these``, ``those``) whose keys are within their table's radius."""
    entries = fingerprints.select(
        "fingerprint", explode(array([table.key() for table in tables])).alias("key")
    )
    cell_counts = scratch.store(
        entries.groupBy("key").agg(ceil(F.count("*") / cell_size).alias("cells"))
    )
    salted = entries.join(cell_counts, "key").withColumn(
        "cell", pmod(xxhash64("fingerprint"), col("cells"))
    )
    cells = scratch.store(
        salted.groupBy("key", "cell").agg(collect_list("fingerprint").alias("those"))
    )

    probe_masks = from_json(
        lit(str([table.ball() for table in tables])), "array<array<long>>"
    )
    left_cells = cells.toDF("own_key", "own_cell", "these")
    masked = left_cells.withColumn(
        "mask", explode(probe_masks[(col("own_key") % (1 << _TABLE_BITS)).cast("int")])
    )
    probes = masked.withColumn("key", col("own_key").bitwiseXOR(col("mask"))).filter(
        "key >= own_key"
    )
    first_cell = when(col("mask") == 0, col("own_cell")).otherwise(0)
    matched = probes.join(cell_counts, "key").withColumn(
        "cell", explode(sequence(first_cell, col("cells") - 1))
    )
    has_candidates = (
        (col("mask") != 0) | (col("cell") != col("own_cell")) | (size("these") > 1)
    )
    return (
        matched.filter(has_candidates)
        .join(cells, ["key", "cell"])
        .select("these", "those")
    )


def _verify(max_distance: int, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Compare the fingerprints in each cell pair and yield edges connecting those within ``max_distance``."""
    for batch in batches:
        left, right = (column.flatten().to_numpy() for column in batch.columns)
        left_sizes = np.diff(get_list_offsets(batch["these"]))
        right_offsets = get_list_offsets(batch["those"])
        starts = np.repeat(right_offsets[:-1], left_sizes)
        counts = np.repeat(np.diff(right_offsets), left_sizes)
        for chunk in slice_by_size(counts, _PAIRS_PER_BATCH):
            a = np.repeat(left[chunk], counts[chunk])
            b = right[concat_ranges(starts[chunk], counts[chunk])]
            is_match = (np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance) & (
                a != b
            )
            nodes, endpoints = np.unique(
                np.concatenate([a[is_match], b[is_match]]), return_inverse=True
            )
            roots = nodes[
                local_connected_components(*np.split(endpoints, 2), len(nodes))
            ]
            yield nodes[nodes != roots], roots[nodes != roots]


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    segments: int | None = None,
    cell_size: int = 256,
) -> DataFrame:
    """Return each ``doc_id`` with its :func:`fingerprint` and ``component_id``, the minimum id in its component.

    Fingerprints are connected if they differ in at most ``max_distance`` bits. Null and empty texts have
    fingerprint 0 and are matched like any other. Rows with a null id are dropped, rows that share an id are
    treated as one document, and other columns are ignored.

    ``segments`` (2 to 64) and ``cell_size`` only affect how the work is partitioned. The default is three
    segments, or two when there are enough fingerprints that longer keys offset the cost of larger Hamming balls.
    """
    with Scratch(docs.sparkSession) as scratch:
        hashed = get_deduplicated_texts(docs).select(
            "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
        )
        hashed = scratch.store(hashed)
        fingerprints = scratch.store(
            hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        n_fingerprints = fingerprints.count()
        layouts = [
            _plan_index_tables(count, max_distance)
            for count in ([segments] if segments else [2, 3])
        ]
        tables = min(
            layouts,
            key=lambda layout: sum(table.cost(n_fingerprints) for table in layout),
        )

        cell_pairs = _find_cell_pairs(scratch, fingerprints, tables, cell_size)
        edges = scratch.store(
            map_batches(cell_pairs, partial(_verify, max_distance), "a long, b long")
        )
        components = (
            connected_components(edges)
            .toDF("fingerprint", "component")
            .join(fingerprints, "fingerprint")
        )
        canonical_ids = scratch.store(
            components.groupBy("component").agg(F.min("first_id").alias("leader"))
        )
        fingerprint_to_id = components.join(canonical_ids, "component").select(
            "fingerprint", "leader"
        )
        clusters = fingerprints.join(fingerprint_to_id, "fingerprint", "left")
        clusters = scratch.store(
            clusters.select(
                "fingerprint", least("leader", "first_id").alias("component_id")
            )
        )
        return scratch.result(
            hashed.join(clusters, "fingerprint").select(
                "doc_id", "fingerprint", "component_id"
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum id in each :func:`find_near_duplicates` component, preserving all columns."""
    canonical_ids = find_near_duplicates(docs, shingle_words, max_distance).filter(
        "doc_id = component_id"
    )
    return deduplicate_documents(docs).join(
        hint_shuffle_hash(canonical_ids), "doc_id", "left_semi"
    )
