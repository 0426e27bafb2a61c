import random
import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import avg, col

from playledger.llm import quality
from playledger.llm.corpus import read
from playledger.llm.decision_lists import DecisionList, learn_decision_list
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    split_words,
)
from tests.support import get_physical_plan

KEEP_ALL = DecisionList((), True)
BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
]


def reference_base_features(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = list(zip(*(words[offset:] for offset in range(5))))
    window_counts = Counter(windows)
    n_repeat_words = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(5)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 5 * n_repeat_words > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
        not base_failed,
    )


def test_statistics_match_brute_force_without_python_udf_or_shuffle(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b\n", "<é>\t", " \n", "🙂 "], k=rng.randint(0, 60)))
        for _ in range(200)
    ]
    text_at_threshold = f"1 2 3 4 5 {' '.join(map(str, range(10, 50)))} 1 2 3 4 5"
    texts += [
        *EDGE_CASE_TEXTS,
        text_at_threshold,
        text_at_threshold.replace(" 10", ""),
        "x " * 5,
        "x " * 6,
        generate_text(rng, 50_000) * 2,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, text_at_threshold)]
    classified_df = quality.apply_rules(create_documents_df(spark, rows), KEEP_ALL)
    actual = Counter(
        map(tuple, classified_df.select("doc_id", *BASE_COLUMNS).collect())
    )
    assert actual == Counter(
        (doc_id, *reference_base_features(text)) for doc_id, text in rows
    )
    assert not re.search(
        "Python|Exchange", get_physical_plan(classified_df).partition("\n\n")[0]
    )


def test_sequential_covering_recovers_true_rules_despite_label_noise(spark):
    rng = np.random.default_rng(0)
    features = dict(zip("xyzw", rng.random((4, 4_000))))
    is_low_quality = ((features["x"] > 0.7) & (features["y"] <= 0.5)) | (
        features["z"] <= 0.1
    )
    rules = learn_decision_list(
        features, ~is_low_quality ^ (rng.random(len(is_low_quality)) < 0.03)
    )

    features_df = spark.createDataFrame(
        np.column_stack(list(features.values())).tolist(), list(features)
    )
    predictions = features_df.select(rules.verdict(), rules.deciding_rule()).collect()
    assert np.mean([is_kept for is_kept, _ in predictions] == ~is_low_quality) > 0.99
    assert all(is_kept == (rule is None) for is_kept, rule in predictions)
    assert len(rules.rules) <= 4 and rules.sql().startswith("CASE WHEN")


def test_learned_rules_predict_held_out_labels(spark, sample_dir):
    docs_df = read(spark, sample_dir)
    labels_df = read(spark, sample_dir, "labels")
    rules = quality.learn_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    classified_df = (
        quality.apply_rules(docs_df, rules)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .filter("NOT base_failed")
    )
    pass_rate_by_label = dict(
        classified_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rate_by_label[1] > 0.98 and pass_rate_by_label[0] < 0.25


def test_learns_no_rules_without_documents_or_usable_labels(spark):
    labels_df = spark.createDataFrame(
        [(1, None), (None, 0), (2, 0), (2, 1)], "doc_id long, quality int"
    )
    assert (
        quality.learn_rules(
            create_documents_df(spark, [(1, "a b c d e f g h i j"), (2, None)]),
            labels_df,
        )
        == KEEP_ALL
    )
    assert quality.learn_rules(create_documents_df(spark, []), labels_df) == KEEP_ALL
    assert quality.apply_rules(create_documents_df(spark, []), KEEP_ALL).collect() == []
