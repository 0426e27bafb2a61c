"""A quality filter: fixed checks for short and repetitive texts, then a decision list learned from labels.

Statistics and predictions are row-level Spark SQL expressions, so filtering needs neither a shuffle nor
Python on the executors.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from playledger.llm.corpus import WORD_PATTERN, evaluate_once
from playledger.llm.decision_lists import DecisionList, learn_decision_list

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MAX_EXAMPLES = 20_000

# Features available to rules besides n_words. Each is a ratio of two statistics, or 0 if the denominator is 0.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
}
FEATURES = (*RATIOS, "n_words")


def _repeated_window_starts(ordered: Column) -> Column:
    """Return the sorted start positions of repeated windows, given sorted (window, start) pairs."""

    def is_repeated(entry: Column, i: Column) -> Column:
        return entry["window"].isin(
            get(ordered, i - 1)["window"], get(ordered, i + 1)["window"]
        )

    return sort_array(F.filter(ordered, is_repeated)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the union of the windows at the given sorted start positions."""
    increments = transform(
        starts, lambda start, i: least(lit(WINDOW_WORDS), start - get(starts, i - 1))
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in windows that occur more than once. The sort is skipped for texts with no such window."""

    def count_from_windows(windows: Column) -> Column:
        indexed = transform(
            windows, lambda window, i: struct(window.alias("window"), i.alias("start"))
        )
        n_covered = evaluate_once(
            evaluate_once(sort_array(indexed), _repeated_window_starts),
            _count_covered_words,
        )
        return when(size(array_distinct(windows)) < size(windows), n_covered).otherwise(
            0
        )

    starts = sequence(lit(1), size(words) - WINDOW_WORDS + 1)
    windows = transform(
        starts, lambda start: array_join(F.slice(words, start, WINDOW_WORDS), " ")
    )
    return when(
        size(words) > WINDOW_WORDS, evaluate_once(windows, count_from_windows)
    ).otherwise(0)


def compute_text_stats(text: Column) -> Column:
    """Return a struct of counts over the full text, all 0 for null input. Blank lines are not counted."""
    text = coalesce(text, lit(""))

    def build_stats(words: Column, lines: Column) -> Column:
        columns = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_distinct_words": size(array_distinct(words)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in columns.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return evaluate_once(
        all_words,
        lambda words: evaluate_once(
            non_blank_lines, lambda lines: build_stats(words, lines)
        ),
    )


def _compute_features(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return the passthrough columns, text statistics, ratio features and ``base_failed``."""
    # A generator prevents predicate pushdown from duplicating the statistics expressions in downstream filters.
    stats = docs.select(
        *passthrough_cols, inline(array(compute_text_stats(col("text"))))
    )
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    ratios = {
        name: zeroifnull(try_divide(*operands)) for name, operands in RATIOS.items()
    }
    return stats.withColumns(
        ratios | {"base_failed": (col("n_words") < MIN_WORDS) | too_repetitive}
    )


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Train a decision list from ``labels`` (doc_id, quality 0 or 1) on texts that pass the fixed checks.

    At most ``max_examples`` labelled documents are sampled by id hash, and only their statistics are collected
    to the driver. Null ids and labels are ignored, and a document with conflicting labels counts as low
    quality. With no training examples, the list keeps everything.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("boolean")).dropna()
    resolved_labels = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("good"))
    sample = resolved_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled = docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    features = _compute_features(labelled, "doc_id", "good").filter(~col("base_failed"))
    examples = (
        features.groupBy(xxhash64("doc_id"))
        .agg(F.max(struct("good", *FEATURES)))
        .collect()
    )
    matrix = np.array([example for _, example in sorted(examples)], float).reshape(
        -1, 1 + len(FEATURES)
    )
    return learn_decision_list(dict(zip(FEATURES, matrix.T[1:])), matrix[:, 0] > 0)


def apply_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return ``doc_id``, :func:`compute_text_stats` fields, ``base_failed``, ``kept`` and the deciding ``rule`` per row.

    A text fails the fixed checks if it has fewer than 10 words (including null and empty texts), or if more than
    20% of its words are in repeated 5-word windows. Otherwise the rules decide. Texts are never truncated.
    Duplicate rows and null ids are evaluated like any other row; other columns are ignored.
    """
    passed = ~col("base_failed")
    decision_cols = {
        "kept": passed & rules.verdict(),
        "rule": when(passed, rules.deciding_rule()),
    }
    return _compute_features(docs, "doc_id").withColumns(decision_cols).drop(*RATIOS)


def filter_by_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the rows that :func:`apply_rules` keeps, unchanged. The filter is row-level, so no text is shuffled."""
    features = _compute_features(docs.select(struct("*").alias("row"), "text"), "row")
    return features.filter(~col("base_failed") & rules.verdict()).select("row.*")
