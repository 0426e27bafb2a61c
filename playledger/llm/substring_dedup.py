"""Remove repeated word sequences using super-k-mer partitioning, as in genomic k-mer counters.

A window's *minimiser* is its word n-gram with the smallest hash. Consecutive windows usually share a minimiser
and are shuffled to its bucket as one packed string, a super-k-mer. Within a bucket, windows are sorted and
counted by their words, so hashes only affect partitioning and never whether a window counts as a duplicate.
See :mod:`anchors` for how shuffle volume and bucket sizes are limited.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from playledger.llm import anchors
from playledger.llm.arrays import (
    sizes_to_offsets,
    hash_rows,
    offsets_to_group_ids,
    slice_by_size,
    concat_ranges,
    find_run_offsets,
    sliding_min,
)
from playledger.llm.batches import (
    BLOCK_BYTES,
    Bytes,
    as_lists,
    get_list_offsets,
    flatten_list_fields,
    map_batches,
    map_blocks,
    split_words,
    find_word_boundaries,
)
from playledger.llm.corpus import hint_shuffle_hash, get_deduplicated_texts
from playledger.sources.workspace import Scratch

_POSITION_MASK = np.uint64(0xFFFFFFFF)


@dataclass(frozen=True)
class _WindowProcessor:
    """Executor-side processing steps for windows of ``width`` words."""

    width: int
    minimiser_words: int

    def super_kmers(self, block: pa.RecordBatch) -> Iterator[tuple]:
        """Yield each super-k-mer's segment, with its minimiser as the anchor. Hash ties go to the leftmost n-gram."""
        words, doc_offsets = split_words(block["text"])
        window_counts = np.maximum(np.diff(doc_offsets) - self.width + 1, 0)
        if not window_counts.any():
            return
        encoded = words.to_arrow().dictionary_encode()
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_pylist()), np.uint64
        )
        hashes = hash_rows(
            *sliding_window_view(
                word_hashes[encoded.indices.to_numpy()], self.minimiser_words
            ).T
        )
        indexed_hashes = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )

        starts = concat_ranges(doc_offsets[:-1], window_counts)
        min_positions = (
            sliding_min(indexed_hashes, self.width - self.minimiser_words + 1)[starts]
            & _POSITION_MASK
        )
        run_offsets = find_run_offsets(min_positions)
        run_starts = run_offsets[:-1]
        rows = offsets_to_group_ids(sizes_to_offsets(window_counts))[run_offsets[:-1]]
        minimisers = hashes[min_positions[run_starts]].view(np.int64)
        yield block["doc_id"].take(rows), starts[run_starts] - doc_offsets[
            rows
        ], np.diff(run_offsets), minimisers

    def pack(self, block: pa.RecordBatch) -> Iterator[tuple]:
        """Yield each candidate super-k-mer with its words packed into one string."""
        words, doc_offsets = split_words(block["text"])
        rows, starts, window_counts, minimisers = flatten_list_fields(
            block["stretches"], "start", "windows", "anchor"
        )
        first_words = doc_offsets[rows] + starts
        sizes = (
            words.bounds[first_words + window_counts + self.width - 1]
            - words.bounds[first_words]
        )
        for part in slice_by_size(sizes, BLOCK_BYTES):
            packed = words.cut(words.bounds[first_words[part]], sizes[part])
            yield block["doc_id"].take(rows[part]), starts[part], window_counts[
                part
            ], minimisers[part], packed

    def _counted(
        self, batch: pa.RecordBatch
    ) -> tuple[Bytes, np.ndarray, np.ndarray, np.ndarray]:
        """Sort and count the windows in a batch of super-k-mers, weighting each super-k-mer by its ``copies``.

        Return the words, each window's first word index and duplicate group id, and each group's total count.
        """
        words, offsets = split_words(batch["packed"])
        codes = words.to_arrow().dictionary_encode().indices.to_numpy()
        window_counts = batch["windows"].to_numpy()
        first_words = concat_ranges(offsets[:-1], window_counts)
        window_codes = sliding_window_view(codes, self.width)[first_words]
        _, group_ids = np.unique(
            window_codes.view(f"S{codes.itemsize * self.width}").ravel(),
            return_inverse=True,
        )
        counts = np.bincount(
            group_ids, np.repeat(batch["copies"].to_numpy(), window_counts)
        ).astype(np.int64)
        return words, first_words, group_ids, counts

    def occurs_once(self, buckets: pa.RecordBatch) -> np.ndarray:
        """Return a mask of the windows that occur exactly once. The batch must contain complete buckets."""
        *_, group_ids, counts = self._counted(buckets)
        return counts[group_ids] == 1

    def distinct_windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Deduplicate windows within each super-k-mer batch, yielding their words, count and one location."""
        for batch in batches:
            words, first_words, group_ids, counts = self._counted(batch)
            representatives = np.empty(len(counts), np.int64)
            offsets = sizes_to_offsets(batch["windows"].to_numpy())
            representatives[group_ids] = np.arange(len(group_ids))
            rows = offsets_to_group_ids(offsets)[representatives]
            byte_starts = words.bounds[first_words[representatives]]
            starts = batch["start"].to_numpy()[rows] + representatives - offsets[rows]
            sizes = (
                words.bounds[first_words[representatives] + self.width] - byte_starts
            )
            for part in slice_by_size(sizes, BLOCK_BYTES):
                yield words.cut(byte_starts[part], sizes[part]), counts[part], batch[
                    "doc_id"
                ].take(rows[part]), starts[part]


def _find_unique_in_skewed_buckets(
    skewed: DataFrame, processor: _WindowProcessor
) -> DataFrame:
    """Find the windows that occur exactly once in skewed buckets by grouping on the window contents.

    Near-duplicates share most of their windows, so each task pre-aggregates by minimiser before emitting rows.
    """
    schema = "window binary, copies long, doc_id long, start int"
    partial_counts = map_batches(
        skewed.sortWithinPartitions("anchor"), processor.distinct_windows, schema
    )
    total_counts = partial_counts.groupBy("window").agg(
        F.sum("copies").alias("copies"),
        F.min("doc_id").alias("doc_id"),
        F.min("start").alias("start"),
    )
    return total_counts.filter("copies = 1").select(
        "doc_id", "start", lit(1).alias("windows")
    )


def _remove_words(block: pa.RecordBatch) -> Iterator[tuple]:
    texts = Bytes.of(block["text"])
    starts, ends = find_word_boundaries(texts)
    doc_offsets = np.searchsorted(starts, texts.bounds)
    rows, span_starts, sizes = flatten_list_fields(block["spans"], "start", "size")
    first_words = doc_offsets[rows] + span_starts
    cleaned = texts.without(
        starts[first_words], ends[first_words + sizes - 1] - starts[first_words]
    )
    list_offsets = get_list_offsets(block["spans"])
    spans = as_lists(block["spans"].flatten(), list_offsets)
    yield block["doc_id"], np.diff(doc_offsets), np.diff(
        sizes_to_offsets(sizes)[list_offsets]
    ), spans, cleaned


def remove_repeated_windows(
    docs: DataFrame,
    width: int = 35,
    minimiser_words: int = 8,
    bucket_limit: int = anchors.BUCKET_LIMIT,
) -> DataFrame:
    """Remove every word covered by a ``width``-word window that also occurs elsewhere, even in the same text.

    All occurrences are removed, including the first. The result has one row per ``doc_id`` with ``n_words``,
    ``n_removed``, the removed ``spans`` (zero-based start and size, in words) and the remaining ``text`` with
    its original whitespace.

    Null texts are treated as empty, and texts shorter than a window are unchanged. Rows with a null id are
    dropped, rows that share an id are treated as one document, and other columns are ignored.
    ``minimiser_words`` and ``bucket_limit`` only affect partitioning.
    """
    texts = get_deduplicated_texts(docs)
    processor = _WindowProcessor(width, min(minimiser_words, width))
    anchor_schema = f"{anchors.SEGMENT_SCHEMA}, anchor long"
    with Scratch(docs.sparkSession) as scratch:
        candidates = anchors.find_candidate_documents(
            scratch, texts, map_blocks(texts, processor.super_kmers, anchor_schema)
        )
        packed = map_blocks(
            candidates, processor.pack, f"{anchor_schema}, packed binary"
        )
        # Only a super-k-mer that occurs once can contain a unique window, so the locations of the rest do not matter.
        distinct_kmers = packed.groupBy("anchor", "windows", "packed").agg(
            count("*").alias("copies"),
            F.min("doc_id").alias("doc_id"),
            F.min("start").alias("start"),
        )
        bucketed, skewed = anchors.split_by_bucket_size(
            scratch, distinct_kmers, bucket_limit
        )
        unique_windows = anchors.find_retained_windows(
            bucketed, processor.occurs_once
        ).union(_find_unique_in_skewed_buckets(skewed, processor))
        spans = scratch.result(
            anchors.find_repeated_spans(candidates, unique_windows, width)
        )

    schema = f"doc_id long, n_words long, n_removed long, {anchors.SPANS_SCHEMA}, text binary"
    cleaned = map_blocks(
        texts.join(hint_shuffle_hash(spans), "doc_id", "left"), _remove_words, schema
    )
    return cleaned.withColumn("text", col("text").cast("string"))
