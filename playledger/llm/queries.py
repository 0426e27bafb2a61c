"""Queries that run each operator with its production settings on the ``documents`` in a data directory."""

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, lpad, regexp_replace, sha2, size, trim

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
from playledger.llm.batches import get_list_offsets, make_text_udf
from playledger.llm.corpus import assign_fold, read


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute text statistics for each document and classify it with rules learned from ``labels``."""
    docs = read(spark, data_dir)
    return quality.apply_rules(
        docs, quality.learn_rules(docs, read(spark, data_dir, "labels"))
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which ``benchmark`` items have leaked into each document."""
    docs = read(spark, data_dir)
    items = decontamination.split_items(read(spark, data_dir, "benchmark"))
    return decontamination.contamination_report(
        docs, decontamination.find_leaks(docs, items)
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One of five folds is ``held_out`` from training."""
    docs = read(spark, data_dir)
    held_out = assign_fold(5).eqNullSafe(0)
    predictions = language.identify_languages(
        docs, language.train_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of repeated 35-word windows and hash the remaining words, joined by spaces."""
    cleaned = substring_dedup.remove_repeated_windows(read(spark, data_dir), width=35)
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licenses mentioned in each document and rate how freely it may be reused."""
    return licenses.scan_licenses(read(spark, data_dir))


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model. One of seven folds is ``held_out`` from training."""
    _, scores = katz.train_and_score(
        read(spark, data_dir), trains=~assign_fold(7).eqNullSafe(2), order=3
    )
    return scores.withColumn("trains", ~col("trains")).withColumnRenamed(
        "trains", "held_out"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by SimHash of 4-word shingles, transitively linking those within Hamming distance 4."""
    groups = simhash.find_near_duplicates(
        read(spark, data_dir), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines and runs of lines of any length across the corpus, keeping the first occurrence."""
    return line_dedup.remove_repeated_lines(read(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, and hash its token ids (32-bit little-endian) and decoded bytes."""
    tokenizer = bpe.Tokenizer.load(ranks_path)

    def compute_digests(texts: pa.Array) -> list[tuple]:
        encoded = tokenizer.encode_texts(texts)
        token_ids = encoded.flatten().to_numpy().astype("<u4")
        decoded = tokenizer.decode_lists(encoded).to_pylist()
        return [
            (
                stop - start,
                hashlib.sha256(token_ids[start:stop]).hexdigest(),
                hashlib.sha256(data).hexdigest(),
            )
            for (start, stop), data in zip(
                pairwise(get_list_offsets(encoded).tolist()), decoded
            )
        ]

    round_trip = make_text_udf(
        compute_digests, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )(col("text"))
    return (
        read(spark, data_dir)
        .select("doc_id", round_trip.alias("trip"))
        .select("doc_id", "trip.*")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove later occurrences of repeated 100-byte strings and hash the remaining bytes."""
    cleaned = suffix_dedup.remove_later_copies(read(spark, data_dir), length=100)
    n_spans = size("spans").cast("long")
    digest = sha2("kept", 256)
    return cleaned.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )
