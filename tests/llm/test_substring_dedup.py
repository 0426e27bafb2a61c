import hashlib
from collections import Counter

import pyarrow as pa
import pytest

from playledger.llm import queries
from playledger.llm.substring_dedup import _WindowProcessor, remove_repeated_windows
from tests.llm.samples import (
    create_documents_df,
    make_passages_corpus,
    with_edge_case_ids,
    split_words,
)


def reference_kept_words(texts: dict, width: int) -> dict[int, list[str]]:
    words_by_doc = {doc_id: split_words(text) for doc_id, text in texts.items()}
    windows_by_doc = {
        doc_id: list(zip(*(words[offset:] for offset in range(width))))
        for doc_id, words in words_by_doc.items()
    }
    window_counts = Counter(
        window for windows in windows_by_doc.values() for window in windows
    )
    kept_words_by_doc = {}
    for doc_id, words in words_by_doc.items():
        duplicate_starts = [
            start
            for start, window in enumerate(windows_by_doc[doc_id])
            if window_counts[window] > 1
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        kept_words_by_doc[doc_id] = [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]
    return kept_words_by_doc


@pytest.mark.parametrize(
    ("width", "minimiser_words", "bucket_limit"), [(35, 8, 3), (3, 1, 500)]
)
@pytest.mark.usefixtures("many_tasks")
def test_matches_brute_force_regardless_of_partitioning(
    spark, width, minimiser_words, bucket_limit
):
    texts = make_passages_corpus(width)
    result = remove_repeated_windows(
        create_documents_df(spark, with_edge_case_ids(texts)),
        width,
        minimiser_words,
        bucket_limit,
    )
    expected, result = reference_kept_words(texts, width), result.collect()
    assert sorted(row.doc_id for row in result) == sorted(texts)
    for row in result:
        assert split_words(row.text) == expected[row.doc_id]
        assert row.n_words == len(split_words(texts[row.doc_id]))
        assert (
            row.n_removed
            == row.n_words - len(expected[row.doc_id])
            == sum(span.size for span in row.spans)
        )


def test_removes_all_occurrences_and_preserves_surrounding_whitespace(spark):
    rows = [(1, "a\nb c d\ne"), (2, "b  c\td f"), (3, "b c"), (4, "d g")]
    cleaned_rows = sorted(
        remove_repeated_windows(create_documents_df(spark, rows), width=3).collect()
    )
    assert [
        (row.text, [tuple(span) for span in row.spans]) for row in cleaned_rows
    ] == [
        ("a\n\ne", [(1, 3)]),
        (" f", [(0, 3)]),
        ("b c", []),
        ("d g", []),
    ]


def test_aggregates_each_shared_window_into_one_row():
    near_duplicates = [
        {
            "doc_id": n,
            "start": 10,
            "windows": 4,
            "copies": 1,
            "packed": f"a b c d e {n} ".encode(),
        }
        for n in range(50)
    ]
    ((windows, counts, doc_ids, starts),) = _WindowProcessor(3, 1).distinct_windows(
        [pa.RecordBatch.from_pylist(near_duplicates)]
    )
    rows = sorted(zip(windows.to_pylist(), counts, doc_ids.to_pylist(), starts))
    assert rows[3:] == sorted((f"d e {n} ".encode(), 1, n, 13) for n in range(50))
    assert [row[:2] for row in rows[:3]] == [
        (b"a b c ", 50),
        (b"b c d ", 50),
        (b"c d e ", 50),
    ]


def test_query_digests_match_brute_force_on_sample_data(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        doc_id: (
            len(split_words(texts[doc_id])) - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for doc_id, kept_words in reference_kept_words(texts, 35).items()
    }
    rows = queries.repeated_substrings(spark, sample_dir).collect()
    assert {row.doc_id: (row.n_removed, row.kept_sha256) for row in rows} == expected


def test_empty_table(spark):
    assert remove_repeated_windows(create_documents_df(spark, [])).collect() == []
