"""Helpers shared by the two searches for duplicate text windows.

Both assign each window an *anchor*, a hash of a content-defined part of the window, so identical windows have
identical anchors. Consecutive windows with the same anchor at the same position form a *segment* (listed in
the ``stretches`` column): a ``doc_id``, the ``start`` of its first window, and the number of ``windows``.

A segment whose anchor is unique in the corpus has no duplicate windows, so its text is never shuffled. All
other segments are candidates. Identical candidates are merged before the shuffle, and the rest are bucketed by
anchor. Each bucket emits the windows it *retains* (the ``cleared`` column), at most one per distinct window, so
results never have to be joined back to the copies of a passage, however many there are.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from playledger.llm.arrays import (
    sizes_to_offsets,
    offsets_to_group_ids,
    slice_by_size,
    concat_ranges,
    find_run_offsets,
    find_true_runs,
)
from playledger.llm.batches import (
    BLOCK_BYTES,
    as_lists,
    flatten_list_fields,
    map_batches,
)
from playledger.llm.corpus import hint_shuffle_hash
from playledger.sources.workspace import Scratch

SEGMENT_SCHEMA = "doc_id long, start int, windows int"
SPANS_SCHEMA = "spans array<struct<start: int, size: int>>"

# Maximum number of distinct segments per bucket. Windows in larger buckets are grouped individually.
BUCKET_LIMIT = 500


def find_candidate_documents(
    scratch: Scratch, texts_df: DataFrame, segments_df: DataFrame
) -> DataFrame:
    """Return documents with segments whose ``anchor`` occurs more than once, each with a list of those segments.

    The result is materialized so that the text shuffle is released before the segment shuffle starts.
    """
    materialized_df = scratch.store(segments_df)
    duplicate_anchors_df = scratch.store(
        materialized_df.groupBy("anchor").count().filter("count > 1").select("anchor")
    )
    segment_list = collect_list(struct(*materialized_df.drop("doc_id").columns)).alias(
        "stretches"
    )
    doc_segments_df = scratch.store(
        materialized_df.join(duplicate_anchors_df, "anchor")
        .groupBy("doc_id")
        .agg(segment_list)
    )
    scratch.drop(materialized_df, duplicate_anchors_df)
    candidates_df = scratch.store(
        texts_df.join(hint_shuffle_hash(doc_segments_df), "doc_id")
    )
    scratch.drop(doc_segments_df)
    return candidates_df


def split_by_bucket_size(
    scratch: Scratch, segments_df: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Split distinct segments into those in anchor buckets of at most ``limit`` rows and those in larger ones."""
    materialized_df = scratch.store(segments_df)
    hot_keys_df = scratch.store(
        materialized_df.groupBy("anchor")
        .count()
        .filter(col("count") > limit)
        .select("anchor")
    )
    return materialized_df.join(
        hot_keys_df, "anchor", "left_anti"
    ), materialized_df.join(hot_keys_df, "anchor", "left_semi")


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rechunk batches sorted by anchor so that no bucket is split across batches."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_bucket_start = int(find_run_offsets(batch["anchor"].to_numpy())[-2])
        pending = [batch[last_bucket_start:]]
        if last_bucket_start:
            yield batch[:last_bucket_start]
    yield from pending


def find_retained_windows(
    segments_df: DataFrame, mask_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    """Return the runs of consecutive windows that ``mask_fn`` retains.

    ``mask_fn`` receives the segments of one or more complete buckets in corpus order and returns a boolean per window.
    """

    def extract_retained_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in _align_batches_to_buckets(batches):
            batch = batch.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            is_retained = mask_fn(batch)
            offsets = sizes_to_offsets(batch["windows"].to_numpy())
            segment_ids = offsets_to_group_ids(offsets)
            runs = find_run_offsets(segment_ids, is_retained)
            starts = runs[:-1][is_retained[runs[:-1]]]
            sizes = np.diff(runs)[is_retained[runs[:-1]]]
            rows = segment_ids[starts]
            yield batch["doc_id"].take(rows), batch["start"].to_numpy()[
                rows
            ] + starts - offsets[rows], sizes

    return map_batches(
        segments_df.repartition("anchor").sortWithinPartitions("anchor"),
        extract_retained_runs,
        SEGMENT_SCHEMA,
    )


def _compute_covered_spans(
    batch: pa.RecordBatch, doc_offsets: np.ndarray, window_size: int
) -> pa.ListArray:
    """Compute each document's spans using one flat mask, in which ``doc_offsets`` delimits the documents."""
    mask = np.zeros(doc_offsets[-1], bool)
    for col_name, is_candidate in (("stretches", True), ("cleared", False)):
        rows, starts, window_counts = flatten_list_fields(
            batch[col_name], "start", "windows"
        )
        mask[concat_ranges(doc_offsets[rows] + starts, window_counts)] = is_candidate
    starts, window_counts = find_true_runs(mask)
    mask[
        concat_ranges(starts + window_counts, np.full_like(starts, window_size - 1))
    ] = True
    starts, sizes = find_true_runs(mask)
    span_offsets = np.searchsorted(starts, doc_offsets)
    spans = pa.StructArray.from_arrays(
        [starts - doc_offsets[offsets_to_group_ids(span_offsets)], sizes],
        ["start", "size"],
    )
    return as_lists(spans, span_offsets)


def find_repeated_spans(
    candidates_df: DataFrame, retained_df: DataFrame, window_size: int
) -> DataFrame:
    """Return, per candidate ``doc_id``, the maximal ``spans`` covered by its non-retained candidate windows."""

    def compute_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            rows, starts, window_counts = flatten_list_fields(
                batch["stretches"], "start", "windows"
            )
            mask_sizes = (
                np.maximum.reduceat(starts + window_counts, find_run_offsets(rows)[:-1])
                + window_size
            )
            for chunk in slice_by_size(mask_sizes, BLOCK_BYTES):
                yield batch["doc_id"][chunk], _compute_covered_spans(
                    batch[chunk], sizes_to_offsets(mask_sizes[chunk]), window_size
                )

    retained_by_doc_df = retained_df.groupBy("doc_id").agg(
        collect_list(struct("start", "windows")).alias("cleared")
    )
    return map_batches(
        candidates_df.drop("text").join(retained_by_doc_df, "doc_id", "left"),
        compute_spans,
        f"doc_id long, {SPANS_SCHEMA}",
    )
