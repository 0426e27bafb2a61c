import math
import random
from collections import Counter

import numpy as np
import pytest

from playledger.llm import queries
from playledger.llm.bm25 import Bm25Index
from playledger.llm.corpus import read
from playledger.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
    split_items,
)
from tests.llm.samples import EDGE_CASE_TEXTS, create_documents_df, generate_text

ITEMS_SCHEMA = "item_id long, question string, answer string"


def brute_force_shares(entries: list[list[int]], query: set[int]) -> list[float]:
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = np.mean(list(map(len, entries)))
    shares = []
    for entry in entries:
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / mean_length)
        term_scores = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * tf
            / (tf + length_norm)
            for term, tf in Counter(entry).items()
        }
        shares.append(
            sum(score for term, score in term_scores.items() if term in query)
            / sum(term_scores.values())
        )
    return shares


@pytest.mark.parametrize("threshold", [0.1, 0.4, 0.999])
def test_wand_search_matches_brute_force_scoring(threshold):
    rng = random.Random(1)
    weights = [1 / (rank + 1) for rank in range(400)]
    entries = [
        rng.choices(range(400), weights, k=rng.randint(1, 25)) for _ in range(150)
    ] + [[399]]
    search_queries = [
        rng.choices(range(400), weights, k=rng.randint(0, 60)) for _ in range(120)
    ] + entries[:20]

    def flatten(term_lists: list[list[int]]) -> np.ndarray:
        return np.array(
            [(i, term) for i, terms in enumerate(term_lists) for term in terms]
        ).T

    hits = [
        hit
        for batch in Bm25Index(*flatten(entries)).search(
            *flatten(search_queries), threshold
        )
        for hit in zip(*batch)
    ]
    expected = {
        (query_id, entry_id): share
        for query_id, terms in enumerate(search_queries)
        for entry_id, share in enumerate(brute_force_shares(entries, set(terms)))
        if share >= threshold
    }
    assert len(hits) == len(expected) > 20
    assert {
        (query_id, entry_id): score for query_id, entry_id, score in hits
    } == pytest.approx(expected)


@pytest.mark.parametrize("shard_bytes", [1 << 20, 6_000])
def test_finds_quotes_at_any_position_without_false_positives(spark, shard_bytes):
    rng = random.Random(2)
    items = [
        (item_id, generate_text(rng, 30) + "?", generate_text(rng, 12))
        for item_id in range(30)
    ]
    items += [
        (30, generate_text(rng, 300), None),
        (31, None, ""),
        (None, generate_text(rng, 20), "yes"),
        items[0],
    ]
    item_texts = {
        item_id: f"{question} {answer or ''}" for item_id, question, answer in items
    }
    edited = item_texts[3].split()
    shuffled = rng.sample(item_texts[5].split(), 42)
    edited[9] = edited[20] = "changed"
    quotes = {
        (0,): item_texts[0],
        (1, 2): f"{item_texts[1].upper().replace(' ', ',\n')} “{items[2][1]}”",
        (3,): " ".join(edited),
        (30,): item_texts[30],
        (None,): item_texts[None],
        (): " ".join(shuffled + item_texts[6].split()[:7]),
    }
    cases = [
        (item_ids, f"{generate_text(rng, n)} {text} {generate_text(rng, 20)}")
        for item_ids, text in quotes.items()
        for n in (0, 47)
    ]
    cases += [
        ((30,), f"{generate_text(rng, 40)} {' '.join(item_texts[30].split()[100:113])}")
    ]
    cases += [
        ((4,), f"{generate_text(rng, 60_000)} {item_texts[4]}"),
        *(((), text) for text in EDGE_CASE_TEXTS),
    ]
    docs_df = create_documents_df(
        spark, [(doc_id, text) for doc_id, (_, text) in enumerate(cases)]
    )

    leaks = find_leaks(
        docs_df, spark.createDataFrame(items, ITEMS_SCHEMA), shard_bytes=shard_bytes
    ).collect()
    expected = Counter(
        (doc_id, item_id)
        for doc_id, (item_ids, _) in enumerate(cases)
        for item_id in item_ids
    )
    assert Counter(leak[:2] for leak in leaks) == expected
    overlaps = {
        leak.item_id: (leak.question_overlap, leak.answer_overlap) for leak in leaks
    }
    assert (overlaps[0], overlaps[2], overlaps[3]) == ((1, 1), (1, 0), (28 / 30, 1))


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("shard_bytes", [1 << 20, 400])
def test_bm25_scores_are_independent_of_benchmark_sharding(spark, shard_bytes):
    # Synthetic items with varying term frequencies and entry lengths.
    common_words = [f"common{position}" for position in range(10)]
    entries = [
        common_words[: i % 6] + [f"w{i}x{position}" for position in range(11)]
        for i in range(8)
    ]
    quotes = [entry[:10] for entry in entries]
    items = [
        (item_id, " ".join(entry[:-2]), " ".join(entry[-2:]))
        for item_id, entry in enumerate(entries)
    ]
    entries += [common_words[::-1], common_words[::2] * 2]
    items += [
        (8, " ".join(entries[-2]), " ".join(entries[-1])),
        (9, None, "?"),
        items[0],
    ]
    docs_df = create_documents_df(
        spark, [(doc_id, " ".join(quote)) for doc_id, quote in enumerate(quotes)]
    )

    leaks = find_leaks(
        docs_df, spark.createDataFrame(items, ITEMS_SCHEMA), shard_bytes=shard_bytes
    ).collect()
    expected = {
        (i, i): brute_force_shares(entries, set(quote))[i]
        for i, quote in enumerate(quotes)
    }
    assert len(leaks) == len(expected)
    assert {leak[:2]: leak.bm25 for leak in leaks} == pytest.approx(expected, rel=1e-12)


def test_reports_and_drops_contaminated_rows_with_duplicate_or_null_ids(spark):
    docs_df = create_documents_df(
        spark,
        [(1, "what is it? this")] * 2 + [(2, "clean"), (None, "What is it, this")],
    )
    leaks_df = find_leaks(
        docs_df, spark.createDataFrame([(7, "What is it?", "This.")], ITEMS_SCHEMA)
    )
    report = contamination_report(docs_df, leaks_df).orderBy("doc_id").collect()
    assert [row[:3] for row in report] == [
        (None, True, [7]),
        (1, True, [7]),
        (2, False, []),
    ]
    assert (
        drop_contaminated(docs_df, leaks_df).collect()
        == docs_df.filter("doc_id = 2").collect()
    )


def test_splits_items_into_question_and_answer(spark):
    texts = ["Read. Why? Because. So.", "One. Two. Three.", "Only 2.5 words.", None]
    items_df = split_items(
        spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")
    )
    expected = [
        ("Read. Why?", " Because. So."),
        ("One. Two.", " Three."),
        (texts[2], ""),
        (None, None),
    ]
    assert [row[1:] for row in sorted(items_df.collect())] == expected


def test_query_flags_sample_documents_that_quote_benchmark_items(spark, sample_dir):
    items = [
        (item_id, " ".join(text.split()))
        for item_id, text in read(spark, sample_dir, "benchmark").collect()
    ]
    expected = {
        row.doc_id: sorted(
            item_id for item_id, text in items if text in " ".join(row.text.split())
        )
        for row in read(spark, sample_dir).collect()
    }
    report = queries.benchmark_contamination(spark, sample_dir).collect()
    assert {row.doc_id: row.item_ids for row in report} == expected


def test_empty_tables(spark):
    items_df = spark.createDataFrame([(1, "a b", "c")], ITEMS_SCHEMA)
    assert find_leaks(create_documents_df(spark, []), items_df).collect() == []
    assert (
        find_leaks(
            create_documents_df(spark, [(1, "a b c")]), items_df.limit(0)
        ).collect()
        == []
    )
