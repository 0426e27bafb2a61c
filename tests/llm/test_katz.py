import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from playledger.llm import katz, queries, token_blocks, varints
from playledger.llm.arrays import sizes_to_offsets
from playledger.llm.good_turing import Discounts
from playledger.llm.ngram_tables import Sharding, group_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    lowercase_ascii,
    generate_text,
    split_words,
)

END_TOKEN = None


class ReferenceKatz:
    """Reference implementation of Katz backoff, using the textbook recursion over dictionaries."""

    def __init__(self, texts: list, order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for *context, word in self.ngrams(text):
                for offset in range(order):
                    self.followers[tuple(context[offset:])][word] += 1
        self.seen = Counter(
            (len(context), n)
            for context, counts in self.followers.items()
            for n in counts.values()
        )
        self.discounted, self.backoff = cache(self._discounted), cache(self._backoff)

    def ngrams(self, text):
        tokens = (
            [END_TOKEN] * (self.order - 1)
            + split_words(lowercase_ascii(text))
            + [END_TOKEN]
        )
        return zip(*(tokens[offset:] for offset in range(self.order)))

    def ratio(self, context_length: int, count: int) -> float:
        singletons = self.seen[context_length, 1]
        cutoff_mass = 6 * self.seen[context_length, 6]
        if count > 5 or singletons <= cutoff_mass:
            return 1 - 0.01 / count
        good_turing_count = (
            (count + 1)
            * self.seen[context_length, count + 1]
            / self.seen[context_length, count]
        )
        ratio = (good_turing_count / count - cutoff_mass / singletons) / (
            1 - cutoff_mass / singletons
        )
        return ratio if 0 < ratio < 1 else 1 - 0.01 / count

    def _discounted(self, context: tuple) -> dict:
        counts = self.followers.get(context, {})
        discounted_counts = {
            word: count * self.ratio(len(context), count)
            for word, count in counts.items()
        }
        total = sum(counts.values())
        return {word: count / total for word, count in discounted_counts.items()}

    def _backoff(self, context: tuple) -> float:
        probs = self.discounted(context)
        return (1 - math.fsum(probs.values())) / (
            1 - math.fsum(self.chance(context[1:], word) for word in probs)
        )

    def chance(self, context: tuple, word) -> float:
        if word in self.discounted(context):
            return self.discounted(context)[word]
        return (
            self.backoff(context) * self.chance(context[1:], word)
            if context
            else self.unknown()
        )

    @cache
    def unknown(self) -> float:
        return 1 - math.fsum(self.discounted(()).values())

    def row(self, text) -> tuple:
        counts = self.followers[()]
        ngrams = list(self.ngrams(text))
        total = counts.total()
        unigram_score = sum(
            math.log10((counts[ngram[-1]] + 1) / (total + len(counts) + 1))
            for ngram in ngrams
        )
        score = sum(math.log10(self.chance(ngram[:-1], ngram[-1])) for ngram in ngrams)
        return (
            len(ngrams),
            sum(ngram[-1] in counts for ngram in ngrams),
            total,
            unigram_score,
            score,
        )


@pytest.mark.usefixtures("many_tasks")
def test_four_gram_scores_match_reference(spark):
    rng = random.Random(4)
    texts = [generate_text(rng, rng.randint(1, 80)) for _ in range(90)]
    texts += [
        " ".join(f"Hot pair {generate_text(rng, 1)}" for _ in range(60))
        for _ in range(30)
    ]
    texts += ["same " * 900, *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, texts[0]]
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (None, "no id"),
        (-3, generate_text(rng, 60_000)),
    ]
    _, scores = katz.train_and_score(
        create_documents_df(spark, rows),
        col("doc_id") % 3 != 0,
        order=4,
        shard_tokens=700,
    )
    reference = ReferenceKatz(
        [text for doc_id, text in rows if doc_id and doc_id % 3], 4
    )
    scores = scores.collect()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scores:
        assert row.trains == bool(row.doc_id and row.doc_id % 3)
        assert row[2:] == pytest.approx(reference.row(dict(rows)[row.doc_id]), rel=1e-9)


def test_saved_model_probabilities_sum_to_one_per_context(spark, out_dir):
    rng = random.Random(5)
    texts = [generate_text(rng, 30, "a b c d") for _ in range(20)] + ["x y"] * 9
    model, _ = katz.train_and_score(
        create_documents_df(spark, list(enumerate(texts))), order=2
    )
    model.save(out_dir)
    model = katz.KatzModel.load(spark, out_dir)
    reference = ReferenceKatz(texts, 2)
    words = sorted({word for text in texts for word in text.split()} | {"unseen"})
    probes = [
        f"{context} {word}" for context in ("a", "x", "unseen") for word in ["", *words]
    ]
    scores = dict(
        katz.score(create_documents_df(spark, list(enumerate(probes))), model)
        .select("doc_id", "score")
        .collect()
    )
    totals = Counter()
    for doc_id, probe in enumerate(probes):
        context, *next_words = probe.split()
        boundary_prob = reference.chance((END_TOKEN,), context) * math.prod(
            reference.chance((word,), END_TOKEN) for word in next_words
        )
        totals[context] += 10 ** scores[doc_id] / boundary_prob
    assert list(totals.values()) == pytest.approx([1, 1, 1], abs=1e-12)


def test_query_matches_reference_across_multiple_volumes_and_blocks(
    spark, sample_root, monkeypatch
):
    monkeypatch.setattr(token_blocks, "VOLUME_BYTES", 100_000)
    monkeypatch.setattr(token_blocks, "BLOCK_TOKENS", 3_000)
    monkeypatch.setattr(katz, "_TABULATED_IDS", 50)
    input_dir = str(sample_root / "sf0.001")
    texts = dict(
        spark.read.parquet(f"{input_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceKatz(
        [text for doc_id, text in texts.items() if doc_id not in held_out_ids], 3
    )
    rows = queries.katz_scores(spark, input_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.held_out == (row.doc_id in held_out_ids)
        assert row[2:] == pytest.approx(reference.row(texts[row.doc_id]), rel=1e-9)


def test_empty_training_set_treats_all_words_as_unknown(spark):
    model, scores_df = katz.train_and_score(create_documents_df(spark, []), order=2)
    assert scores_df.collect() == []
    assert katz.score(create_documents_df(spark, [(1, "a b")]), model).collect() == [
        (1, False, 3, 0, 0, 0.0, 0.0)
    ]


def test_discounted_mass_equals_singleton_count():
    count_of_counts = {1: 1000, 2: 300, 3: 150, 4: 90, 5: 60, 6: 40, 50: 3}
    discounts = Discounts.estimate(count_of_counts).lost(
        np.array(list(count_of_counts))
    )
    assert discounts[:5] @ list(count_of_counts.values())[:5] == pytest.approx(1000)
    assert discounts[-2:].tolist() == [0.01, 0.01]


def test_skewed_context_is_distributed_evenly_across_shards():
    sharding = Sharding(n_shards=20, part_tokens=1000)
    words = np.arange(100_000)
    context = [np.ones_like(words)] * 2
    counts = np.full_like(words, len(words))
    shards = sharding.shard(
        sharding.home(context, [counts]), words % sharding.parts(counts)
    )
    assert np.bincount(shards).max() < 1.3 * len(words) / 20


def test_group_rows_handles_ids_too_wide_for_single_key():
    columns = np.random.default_rng(0).integers(0, 3, (4, 500)) << 33
    distinct_indices, group_ids = group_rows(list(columns))
    distinct_rows, expected_ids = np.unique(columns.T, axis=0, return_inverse=True)
    assert (columns.T[distinct_indices] == distinct_rows).all() and (
        group_ids == expected_ids
    ).all()


@given(st.lists(st.lists(st.integers(0, (1 << 56) - 1))))
def test_packed_integers_round_trip(groups):
    values = np.array(sum(groups, []), np.int64)
    offsets = sizes_to_offsets(list(map(len, groups)))
    packed = varints.pack(values, offsets)
    assert [
        varints.unpack(packed[i : i + 1]).tolist() for i in range(len(groups))
    ] == groups
    assert varints.get_value_offsets(packed).tolist() == offsets.tolist()
