"""CLI for corpus processing jobs: ``python -m playledger.llm <job> <data_dir> [options]``.

Each job reads the ``documents`` table from a data directory. To chain jobs, save a result that has ``doc_id``
and ``text`` columns as ``documents.parquet`` in another directory and use that as the next job's input.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from playledger.cli import run_command
from playledger.llm import (
    bpe,
    decontamination,
    katz,
    language,
    licenses,
    line_dedup,
    quality,
    simhash,
    substring_dedup,
    suffix_dedup,
)
from playledger.llm.corpus import read
from playledger.sources.folders import Folder

logger = logging.getLogger(__name__)


def filter_quality(
    spark: SparkSession, data_dir: str, *, max_examples: int = quality.MAX_EXAMPLES
) -> DataFrame:
    """Keep documents that pass the fixed quality checks and the rules learned from the ``labels`` table."""
    docs_df = read(spark, data_dir)
    rules = quality.learn_rules(docs_df, read(spark, data_dir, "labels"), max_examples)
    logger.info("Documents are kept by the rules %s", rules.sql())
    return quality.filter_by_rules(docs_df, rules)


def filter_languages(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Keep documents that are likely to be in one of the languages learned from the ``lang`` column.

    Loads the model from ``model_dir`` if one exists. Otherwise trains one and saves it to ``model_dir``, if set.
    """
    docs_df = read(spark, data_dir)
    if model_dir and Folder(spark, model_dir).names():
        return language.filter_by_language_score(
            docs_df, language.LanguageModel.load(spark, model_dir)
        )
    model = language.train_language_model(docs_df)
    if model_dir:
        model.save(spark, model_dir)
    return language.filter_by_language_score(docs_df, model)


def drop_leaks(
    spark: SparkSession, data_dir: str, *, benchmark_dir: str | None = None
) -> DataFrame:
    """Drop documents that quote an item of the ``benchmark`` table in ``benchmark_dir`` (default: ``data_dir``)."""
    docs_df = read(spark, data_dir)
    benchmark_items = decontamination.split_items(
        read(spark, benchmark_dir or data_dir, "benchmark")
    )
    return decontamination.drop_contaminated(
        docs_df, decontamination.find_leaks(docs_df, benchmark_items)
    )


def drop_near_duplicates(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = simhash.SHINGLE_WORDS,
    max_distance: int = simhash.MAX_DISTANCE,
) -> DataFrame:
    """Keep one document per cluster, linking SimHash fingerprints within a Hamming distance of ``max_distance``."""
    return simhash.drop_near_duplicates(
        read(spark, data_dir), shingle_words, max_distance
    )


def drop_repeated_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    min_lines: int = line_dedup.MIN_LINES,
    min_chars: int = line_dedup.MIN_CHARS,
) -> DataFrame:
    """Deduplicate lines, keeping the first. Lines under ``min_chars`` need a run of ``min_lines`` to be dropped."""
    return line_dedup.drop_repeated_lines(read(spark, data_dir), min_lines, min_chars)


def drop_repeated_words(
    spark: SparkSession, data_dir: str, *, width: int = 35
) -> DataFrame:
    """Remove windows of ``width`` words that occur more than once, and return each text with its removed spans."""
    return substring_dedup.remove_repeated_windows(read(spark, data_dir), width)


def drop_repeated_bytes(
    spark: SparkSession, data_dir: str, *, length: int = 100
) -> DataFrame:
    """Deduplicate ``length``-byte substrings, keeping the first, and return the remaining bytes and removed spans."""
    return suffix_dedup.remove_later_copies(read(spark, data_dir), length)


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses named in each document and score its permissiveness."""
    return licenses.scan_licenses(read(spark, data_dir)).select(
        "doc_id", "labels", "score"
    )


def score_texts(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None, order: int = 3
) -> DataFrame:
    """Score each document with an n-gram model of the given ``order`` trained on the whole corpus.

    Loads the model from ``model_dir`` if one exists. Otherwise trains one and saves it to ``model_dir``, if set.
    """
    docs_df = read(spark, data_dir)
    if model_dir and Folder(spark, model_dir).names():
        return katz.score(docs_df, katz.KatzModel.load(spark, model_dir))
    model, scores_df = katz.train_and_score(docs_df, order=order)
    if model_dir:
        model.save(model_dir)
    return scores_df


def tokenize(
    spark: SparkSession, data_dir: str, *, ranks_path: str | None = None
) -> DataFrame:
    """Tokenize each document with the vocabulary in the local file ``ranks_path``, or in TOKENIZER_DIR if unset."""
    return bpe.tokenize(read(spark, data_dir), bpe.Tokenizer.load(ranks_path))


JOBS = {
    job.__name__: job
    for job in (
        filter_quality,
        filter_languages,
        drop_leaks,
        drop_near_duplicates,
        drop_repeated_lines,
        drop_repeated_words,
        drop_repeated_bytes,
        scan_licenses,
        score_texts,
        tokenize,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named on the command line, and print or save its result."""
    run_command(
        "playledger.llm", "Preparation of text corpora on Spark.", JOBS, {}, argv
    )
