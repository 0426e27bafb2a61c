import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playledger.llm import queries
from playledger.llm.prefix_free_parse import PrefixFreeParser
from playledger.llm.suffix_dedup import remove_later_copies
from tests.llm.samples import (
    create_documents_df,
    make_passages_corpus,
    with_edge_case_ids,
)


def brute_force_dedup(texts: dict, length: int) -> dict[int, tuple]:
    """Return (byte count, removed byte count, removed span count, kept bytes) for each document."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed_mask[start : start + length] = True
            seen.add(data[start : start + length])
        n_spans = np.count_nonzero(np.diff(removed_mask.astype(int), prepend=0) == 1)
        results[doc_id] = (
            len(data),
            removed_mask.sum(),
            n_spans,
            np.frombuffer(data, np.uint8)[~removed_mask].tobytes(),
        )
    return results


@settings(max_examples=150, deadline=None)
@given(st.integers(9, 40), st.integers(0, 1 << 30))
def test_prefix_free_parse_yields_sorted_suffix_order(length, seed):
    rng = random.Random(seed)
    parser = PrefixFreeParser(length)
    patterns = [
        bytes(rng.choices(b"\x00\x01\xff", k=rng.randint(1, 30))) for _ in range(3)
    ]
    data = b"".join(rng.choices(patterns, k=45))
    triggers = parser.triggers(np.frombuffer(data, np.uint8))[0].tolist()
    last_start = len(data) - length
    phrase_bounds = [
        (
            prev_trigger + 1,
            trigger + parser.trigger_bytes,
            min(trigger, last_start) + length,
        )
        for prev_trigger, trigger in zip([-1, *triggers], triggers)
        if prev_trigger < last_start
    ]
    phrases = pa.array(
        [data[start:phrase_end] for start, phrase_end, _ in phrase_bounds]
    )
    order, matches_previous = parser.suffix_order(
        phrases,
        pa.array(
            [
                data[phrase_end:context_end]
                for _, phrase_end, context_end in phrase_bounds
            ]
        ),
    )
    substrings = [data[start : start + length] for start in order]
    assert sorted(order) == list(range(last_start + 1))
    assert substrings == sorted(substrings)
    assert matches_previous.tolist() == [
        previous == current
        for previous, current in zip([None, *substrings], substrings)
    ]


@pytest.mark.parametrize(("length", "bucket_limit"), [(100, 3), (13, 500)])
@pytest.mark.usefixtures("many_tasks")
def test_matches_brute_force_regardless_of_partitioning(spark, length, bucket_limit):
    texts = make_passages_corpus(length)
    rows = remove_later_copies(
        create_documents_df(spark, with_edge_case_ids(texts)), length, bucket_limit
    ).collect()
    actual = {
        row.doc_id: (row.n_bytes, row.n_removed, len(row.spans), bytes(row.kept))
        for row in rows
    }
    assert len(rows) == len(texts)
    assert actual == brute_force_dedup(texts, length)


def test_keeps_first_occurrence_and_respects_document_boundaries(spark):
    rows = [
        (7, "<0123456789>"),
        (2, "0123456789"),
        (3, "01234"),
        (4, "56789"),
        (5, "a" * 12),
    ]
    cleaned_rows = sorted(
        remove_later_copies(create_documents_df(spark, rows), length=10).collect()
    )
    assert [bytes(row.kept) for row in cleaned_rows] == [
        b"0123456789",
        b"01234",
        b"56789",
        b"a",
        b"<>",
    ]
    assert [tuple(span) for row in cleaned_rows for span in row.spans] == [
        (1, 11),
        (1, 10),
    ]


def test_query_digests_match_brute_force_on_sample_data(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, *counts, hashlib.sha256(kept_bytes).hexdigest())
        for doc_id, (*counts, kept_bytes) in brute_force_dedup(texts, 100).items()
    ]
    assert (
        sorted(map(tuple, queries.repeated_bytes(spark, sample_dir).collect()))
        == expected
    )


def test_empty_table(spark):
    assert remove_later_copies(create_documents_df(spark, [])).collect() == []
