"""Deduplicate long byte substrings by finding runs of adjacent matches in the corpus's suffix order.

The corpus is split into phrases by :mod:`prefix_free_parse`, and phrase occurrences are partitioned by closing
trigger. Each task combines the suffix arrays of its partition of the dictionary and the parse, and retains the
earliest suffix in every run. Duplicates are identified by comparing bytes, never by hash alone. See
:mod:`anchors` for how shuffle volume and partition sizes are limited.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, sequence, struct

from playledger.llm import anchors
from playledger.llm.arrays import sizes_to_offsets, slice_by_size
from playledger.llm.batches import (
    BLOCK_BYTES,
    Bytes,
    as_lists,
    get_list_offsets,
    flatten_list_fields,
    map_blocks,
)
from playledger.llm.corpus import hint_shuffle_hash, get_deduplicated_texts
from playledger.llm.prefix_free_parse import PrefixFreeParser
from playledger.sources.workspace import Scratch


def _parse_phrases(parsing: PrefixFreeParser, block: pa.RecordBatch) -> Iterator[tuple]:
    """Yield, for each phrase, the segment of windows that start in it, its trigger hash and its size."""
    data, doc_offsets = Bytes.of(block["text"])
    if len(data) < parsing.length:
        return
    triggers, hashes = parsing.triggers(data)
    rows = np.searchsorted(doc_offsets, triggers, "right") - 1
    starts = np.maximum(np.append(0, triggers[:-1] + 1), doc_offsets[rows])
    window_counts = (
        np.minimum(triggers, doc_offsets[rows + 1] - parsing.length) - starts + 1
    )
    columns = (
        starts - doc_offsets[rows],
        window_counts,
        hashes,
        triggers + parsing.trigger_bytes - starts,
    )
    yield block["doc_id"].take(rows[window_counts > 0]), *(
        column[window_counts > 0] for column in columns
    )


def _extract_phrase_bytes(
    parsing: PrefixFreeParser, block: pa.RecordBatch
) -> Iterator[tuple]:
    """Yield each candidate phrase occurrence with its bytes and the lookahead bytes that follow it (``sequel``)."""
    texts = Bytes.of(block["text"])
    rows, starts, window_counts, hashes, sizes = flatten_list_fields(
        block["stretches"], "start", "windows", "anchor", "size"
    )
    byte_starts = texts.bounds[rows] + starts
    total_sizes = window_counts + parsing.length - 1
    for part in slice_by_size(total_sizes, BLOCK_BYTES):
        phrases = texts.cut(byte_starts[part], sizes[part])
        lookaheads = texts.cut(
            byte_starts[part] + sizes[part], total_sizes[part] - sizes[part]
        )
        yield block["doc_id"].take(rows[part]), starts[part], window_counts[
            part
        ], hashes[part], phrases, lookaheads


def _is_earliest(parsing: PrefixFreeParser, occurrences: pa.RecordBatch) -> np.ndarray:
    """Return a mask of each substring's first occurrence. The phrase occurrences must be in corpus order."""
    order, matches = parsing.suffix_order(occurrences["phrase"], occurrences["sequel"])
    is_earliest = np.zeros(len(order), bool)
    is_earliest[np.minimum.reduceat(order, np.flatnonzero(~matches))] = True
    return is_earliest


def _get_earliest_by_key(df: DataFrame, *keys: str) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.min(struct("doc_id", "start")).alias("place"))
        .select(*keys, "place.*")
    )


def _find_earliest_in_skewed_buckets(skewed: DataFrame, length: int) -> DataFrame:
    """Find the first occurrence of each substring in skewed buckets by grouping on the substring itself."""
    exploded = skewed.withColumn(
        "offset", explode(sequence(lit(0), col("windows") - 1))
    )
    substring = F.substring(concat("phrase", "sequel"), col("offset") + 1, length)
    substrings = exploded.select(
        "doc_id",
        (col("start") + col("offset")).alias("start"),
        substring.alias("string"),
    )
    return _get_earliest_by_key(substrings, "string").select(
        "doc_id", "start", lit(1).alias("windows")
    )


def _remove_bytes(block: pa.RecordBatch) -> Iterator[tuple]:
    texts = Bytes.of(block["text"])
    list_offsets = get_list_offsets(block["spans"])
    rows, starts, sizes = flatten_list_fields(block["spans"], "start", "size")
    spans = as_lists(block["spans"].flatten(), list_offsets)
    cleaned = texts.without(texts.bounds[rows] + starts, sizes)
    yield block["doc_id"], np.diff(texts.bounds), np.diff(
        sizes_to_offsets(sizes)[list_offsets]
    ), spans, cleaned


def remove_later_copies(
    docs: DataFrame, length: int = 100, bucket_limit: int = anchors.BUCKET_LIMIT
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that also occurs earlier in the corpus.

    Earlier means a smaller ``doc_id`` or a smaller offset in the same text; occurrences may overlap. The result
    has one row per ``doc_id`` with ``n_bytes``, ``n_removed``, the maximal removed ``spans`` (zero-based start
    and size) and the remaining bytes in ``kept``. That column is binary because a span may end mid-character.

    Null texts are treated as empty, and texts shorter than ``length`` are unchanged. Rows with a null id are
    dropped, rows that share an id are treated as one document, and other columns are ignored.
    ``bucket_limit`` only affects partitioning.
    """
    parsing = PrefixFreeParser(length)
    texts = get_deduplicated_texts(docs)
    anchor_schema = f"{anchors.SEGMENT_SCHEMA}, anchor long"
    with Scratch(docs.sparkSession) as scratch:
        phrases = map_blocks(
            texts, partial(_parse_phrases, parsing), f"{anchor_schema}, size int"
        )
        candidates = anchors.find_candidate_documents(scratch, texts, phrases)
        phrase_bytes = map_blocks(
            candidates,
            partial(_extract_phrase_bytes, parsing),
            f"{anchor_schema}, phrase binary, sequel binary",
        )
        distinct_phrases = _get_earliest_by_key(
            phrase_bytes, "anchor", "windows", "phrase", "sequel"
        )
        bucketed, skewed = anchors.split_by_bucket_size(
            scratch, distinct_phrases, bucket_limit
        )
        earliest = anchors.find_retained_windows(
            bucketed, partial(_is_earliest, parsing)
        )
        earliest = earliest.union(_find_earliest_in_skewed_buckets(skewed, length))
        spans = scratch.result(
            anchors.find_repeated_spans(candidates, earliest, length)
        )

    schema = f"doc_id long, n_bytes long, n_removed long, {anchors.SPANS_SCHEMA}, kept binary"
    return map_blocks(
        texts.join(hint_shuffle_hash(spans), "doc_id", "left"), _remove_bytes, schema
    )
