import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from playledger.llm import queries
from playledger.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lowercase_ascii,
    generate_text,
    with_edge_case_ids,
    split_words,
)


def reference_fingerprint(text: str | None) -> int:
    words = split_words(lowercase_ascii(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def brute_force_clusters(texts: dict, max_distance: int) -> list[tuple]:
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    component_ids = {doc_id: doc_id for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        if (
            fingerprints[left_id] ^ fingerprints[right_id]
        ).bit_count() <= max_distance and component_ids[left_id] != component_ids[
            right_id
        ]:
            min_id, max_id = sorted((component_ids[left_id], component_ids[right_id]))
            component_ids = {
                doc_id: min_id if component_id == max_id else component_id
                for doc_id, component_id in component_ids.items()
            }
    return [
        (doc_id, fingerprints[doc_id], component_ids[doc_id])
        for doc_id in sorted(texts)
    ]


def make_near_duplicate_corpus() -> dict:
    """Build a corpus with chains of incrementally edited texts, many near-duplicates of one text, and edge cases."""
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS, "ONE two", "one TWO", "É a", "é a"]
    for _ in range(6):
        words = generate_text(rng, 250).split()
        for _ in range(20):
            words[rng.randrange(len(words))] = generate_text(rng, 1)
            texts.append(" ".join(words))
    common_prefix = generate_text(rng, 60)
    texts += [f"{common_prefix} {generate_text(rng, 1)}" for _ in range(80)] + [
        generate_text(rng, 60_000)
    ]
    return dict(zip(rng.sample(range(-100, 10_000), len(texts)), texts))


@pytest.mark.parametrize(
    ("max_distance", "segments", "cell_size"), [(4, None, 4), (4, 2, 256), (3, 5, 256)]
)
@pytest.mark.usefixtures("many_tasks")
def test_matches_brute_force_regardless_of_partitioning(
    spark, max_distance, segments, cell_size
):
    texts = make_near_duplicate_corpus()
    rows = find_near_duplicates(
        create_documents_df(spark, with_edge_case_ids(texts)),
        4,
        max_distance,
        segments,
        cell_size,
    ).collect()
    expected = brute_force_clusters(texts, max_distance)
    assert (
        sorted(
            (row.doc_id, row.fingerprint % (1 << 64), row.component_id) for row in rows
        )
        == expected
    )
    assert (
        10
        < len({component_id for _, _, component_id in expected})
        < len({fingerprint for _, fingerprint, _ in expected}) - 50
    )


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    docs_df = create_documents_df(
        spark,
        [
            (5, "a b c"),
            (3, "A  B\nC"),
            (3, "A  B\nC"),
            (9, "d e f"),
            (8, None),
            (7, ""),
        ],
    )
    cleaned_df = drop_near_duplicates(docs_df)
    assert cleaned_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in cleaned_df.collect()) == [3, 7, 9]


def test_query_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = dict(
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in brute_force_clusters(texts, 4)
    ]
    assert (
        sorted(map(tuple, queries.simhash_groups(spark, sample_dir).collect()))
        == expected
    )


def test_empty_table(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).collect() == []
