"""Language identification using sparse multinomial logistic regression on TF-IDF character n-grams.

The weights are trained with FTRL-Proximal and an elastic-net penalty (McMahan et al., KDD 2013). Each task
trains on one shard of the examples, and Spark averages the shard states after every epoch (McDonald,
Hall and Mann, NAACL 2010). The model is then calibrated by temperature scaling on held-out examples.

N-grams are hashed into 2^18 buckets, so the data collected to the driver or sent to tasks is bounded by the
number of buckets times the number of languages.
"""

import json
import math
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    floor,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from playledger.llm.arrays import offsets_to_group_ids, find_run_offsets
from playledger.llm.batches import (
    as_lists,
    as_strings,
    make_batch_builder,
    iter_block_slices,
    to_code_points,
    map_batches,
    map_characters,
    make_text_udf,
)
from playledger.sources.folders import Folder
from playledger.sources.workspace import Scratch

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_LONGEST_NGRAM = 4
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
_MULTIPLIER = np.uint32(0x9E3779B1)
_GAP, _MARK = 1, 1 << 21
_SHARD_EXAMPLES = 500
_CALIBRATE_EVERY = 10


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_examples`` caps the labeled sample, which is balanced across languages."""

    max_examples: int = 12_000
    epochs: int = 3
    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.005
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute FTRL weights from gradient sums ``z`` and squared gradient sums ``n``; zero where |z| <= l1."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


class _SparseVectors(NamedTuple):
    """Sparse vectors in compressed sparse row (CSR) format, with one row per text."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


def _normalize_char(character: str) -> int:
    """Map letters to lowercase code points, offset combining marks by ``_MARK``, and map the rest to ``_GAP``."""
    if character.isalpha():
        return ord(character.lower()[0])
    return (
        _MARK + ord(character)
        if unicodedata.category(character).startswith("M")
        else _GAP
    )


def _count_ngrams(texts: pa.Array) -> _SparseVectors:
    """Count n-grams per hash bucket for each text in a block. Texts without letters have no n-grams."""
    code_points, offsets = to_code_points([f" {text} " for text in as_strings(texts)])
    symbols = map_characters(code_points, _normalize_char)
    row_ids = offsets_to_group_ids(offsets, np.uint32)
    is_word_char = symbols != _GAP
    has_letter = np.logical_or.reduceat(is_word_char & (symbols < _MARK), offsets[:-1])
    keep_mask = is_word_char | np.roll(is_word_char, 1)
    keep_mask[offsets[:-1]] = True
    keep_mask &= np.repeat(has_letter, np.diff(offsets))
    symbols = symbols[keep_mask]
    row_ids = row_ids[keep_mask] << _BUCKET_BITS

    keys = []
    hashes = np.zeros(len(symbols), np.uint32)
    for shift in range(min(_LONGEST_NGRAM, len(symbols) + 1)):
        n_windows = len(symbols) - shift
        hashes = ((hashes ^ (hashes >> 15))[:n_windows] + symbols[shift:]) * _MULTIPLIER
        is_valid = row_ids[:n_windows] == row_ids[shift:] if shift else symbols != _GAP
        keys.append((row_ids[:n_windows] | (hashes >> (32 - _BUCKET_BITS)))[is_valid])
    keys = np.sort(np.concatenate(keys))
    run_offsets = find_run_offsets(keys)
    distinct_keys = keys[run_offsets[:-1]].astype(np.int64)
    row_offsets = np.searchsorted(distinct_keys, np.arange(len(texts) + 1) * _BUCKETS)
    return _SparseVectors(
        distinct_keys & (_BUCKETS - 1), np.diff(run_offsets), row_offsets
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
    """Compute L2-normalized TF-IDF vectors with sublinear term frequency."""
    buckets, counts, offsets = _count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    norms = np.sqrt(
        np.bincount(offsets_to_group_ids(offsets), values * values, len(texts))
    )
    return _SparseVectors(
        buckets, values / np.repeat(norms, np.diff(offsets)).astype(np.float32), offsets
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=-1, keepdims=True)
    return shifted - np.log(np.exp(shifted).sum(axis=-1, keepdims=True))


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return as_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``weights`` has a row per bucket not zeroed by L1, and a final zero row for the rest."""

    languages: tuple[str, ...]
    idf: np.ndarray
    row_of_bucket: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    @classmethod
    def of(
        cls, languages: Iterable[str], idf: np.ndarray, weights: np.ndarray
    ) -> "LanguageModel":
        """Build an uncalibrated model from a dense weight matrix with one row per bucket."""
        is_nonzero = weights.any(axis=1)
        row_of_bucket = np.where(
            is_nonzero, np.cumsum(is_nonzero) - 1, is_nonzero.sum()
        ).astype(np.int32)
        return cls(
            tuple(languages),
            idf,
            row_of_bucket,
            np.pad(weights[is_nonzero], ((0, 1), (0, 0))),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new directory so it can be reused on unlabeled corpora."""
        weights = _matrix_to_list_array(self.weights[self.row_of_bucket])
        buckets = pa.table(
            {"bucket": np.arange(len(self.idf)), "idf": self.idf, "weights": weights}
        )
        spark.createDataFrame(buckets).write.parquet(
            f"{folder}/buckets", compression="zstd"
        )
        metadata = {"languages": self.languages, "temperature": self.temperature}
        Folder(spark, folder).publish_text("summary.json", json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LanguageModel":
        """Load a model written by :meth:`save`."""
        metadata = json.loads(Folder(spark, folder).read_text("summary.json"))
        buckets = spark.read.parquet(f"{folder}/buckets").toArrow().sort_by("bucket")
        shape = len(buckets), len(metadata["languages"])
        weights = (
            buckets["weights"].combine_chunks().flatten().to_numpy().reshape(shape)
        )
        return replace(
            cls.of(metadata["languages"], buckets["idf"].to_numpy(), weights),
            temperature=metadata["temperature"],
        )

    def logits(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return uncalibrated per-language logits for a block of texts, and a mask of texts containing a letter."""
        buckets, values, offsets = _tf_idf(texts, self.idf)
        weights = self.weights.take(self.row_of_bucket[buckets], axis=0)
        logits = [
            values[start:stop] @ weights[start:stop]
            for start, stop in pairwise(offsets.tolist())
        ]
        return np.array(logits, float), np.diff(offsets) > 0

    def predict(self, text_col: Column | str) -> Column:
        """Return a struct column with the most likely language, ``lang_pred``, and its probability, ``score``."""

        def predict_batch(texts: pa.Array) -> list[tuple]:
            if not self.languages:
                return [(UNDETERMINED, 0.0)] * len(texts)
            logits, has_letter = self.logits(texts)
            scores = np.exp(_log_softmax(logits / self.temperature).max(axis=1))
            return [
                (
                    (self.languages[label], float(score))
                    if is_valid
                    else (UNDETERMINED, 0.0)
                )
                for label, score, is_valid in zip(
                    logits.argmax(axis=1), scores, has_letter
                )
            ]

        return make_text_udf(predict_batch, "lang_pred string, score double")(text_col)


def _compute_idf(labeled_df: DataFrame, n_documents: int) -> np.ndarray:
    """Compute each bucket's smoothed IDF over all labeled documents by summing dense per-task counts in Spark."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        doc_counts = np.zeros(_BUCKETS, np.int64)
        for batch in batches:
            for block in iter_block_slices(batch["text"]):
                np.add.at(doc_counts, _count_ngrams(batch["text"][block]).columns, 1)
        yield np.flatnonzero(doc_counts), doc_counts[doc_counts > 0]

    partial_counts_df = map_batches(
        labeled_df.select("text"), count_doc_freqs, "bucket long, documents long"
    )
    counts = partial_counts_df.groupBy("bucket").sum("documents").toArrow()
    doc_freqs = np.bincount(counts[0].to_numpy(), counts[1].to_numpy(), _BUCKETS)
    return (1 + np.log((1 + n_documents) / (1 + doc_freqs))).astype(np.float32)


def _sample_examples(
    labeled_df: DataFrame, lang_counts: dict[str, int], limit: int
) -> DataFrame:
    """Sample up to ``limit`` texts, with their language index (``label``) and random per-language rank (``turn``)."""
    label = array_position(lit(list(lang_counts)), col("lang")).cast("int") - 1
    keyed_df = labeled_df.select(
        xxhash64("text", "lang").alias("key"), label.alias("label"), "text"
    )
    sort_key = (
        pmod("key", lit(1 << 40)).cast("double")
        * lit(list(lang_counts.values()))[col("label")]
    )
    sampled_df = (
        keyed_df.select("key", "label").distinct().orderBy(sort_key, "key").limit(limit)
    )
    ranked_df = sampled_df.withColumn(
        "turn", row_number().over(Window.partitionBy("label").orderBy("key"))
    )
    return (
        keyed_df.join(broadcast(ranked_df), ["key", "label"])
        .select("label", "turn", "text")
        .distinct()
    )


def _train_epoch(
    examples_df: DataFrame,
    n_shards: int,
    idf: np.ndarray,
    state: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Train each shard for one epoch and return the FTRL state (z, n) averaged over the shards."""
    schema = "cell long, z double, n double"
    build_batch = make_batch_builder(schema)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("turn", "ascending"), ("label", "ascending")])
        texts = shard["text"].combine_chunks()
        labels = shard["label"].to_numpy()
        z, n = state.copy()
        for block in iter_block_slices(texts):
            vectors = _tf_idf(texts[block], idf)
            for label, (start, stop) in zip(labels[block], pairwise(vectors.bounds)):
                buckets = vectors.columns[start:stop]
                values = vectors.values[start:stop]
                old_z = z.take(buckets, axis=0)
                old_n = n.take(buckets, axis=0)
                weights = config.weights(old_z, old_n)
                errors = np.exp(_log_softmax(values @ weights))
                errors[label] -= 1
                gradient = np.outer(values, errors)
                n[buckets] = new_n = old_n + gradient * gradient
                z[buckets] = (
                    old_z
                    + gradient
                    - (np.sqrt(new_n) - np.sqrt(old_n)) / config.alpha * weights
                )
        deltas = (z - state[0]).ravel(), (n - state[1]).ravel()
        changed_cells = np.flatnonzero((deltas[0] != 0) | (deltas[1] != 0))
        return pa.Table.from_batches(
            [
                build_batch(
                    [changed_cells, deltas[0][changed_cells], deltas[1][changed_cells]]
                )
            ]
        )

    sharded_df = examples_df.withColumn(
        "shard", floor(col("turn") / _CALIBRATE_EVERY) % n_shards
    )
    delta_sums = (
        sharded_df.groupBy("shard")
        .applyInArrow(train_shard, schema)
        .groupBy("cell")
        .sum("z", "n")
        .toArrow()
    )
    averaged_state = state.copy()
    averaged_state.reshape(2, -1)[:, delta_sums[0].to_numpy()] += (
        np.array([delta_sums[1], delta_sums[2]]) / n_shards
    )
    return averaged_state


def _fit_temperature(
    model: LanguageModel, examples_df: DataFrame, smoothing: float
) -> float:
    """Find the temperature that minimizes log loss on the given examples.

    Label smoothing spreads the fraction ``smoothing`` of each label over all languages, as in Platt scaling.
    Without it, perfectly classified examples would drive the temperature to zero.
    """
    logits_udf = make_text_udf(
        lambda texts: _matrix_to_list_array(model.logits(texts)[0]), "array<double>"
    )
    rows = sorted(examples_df.select("label", logits_udf("text")).collect())
    if not rows:
        return 1.0
    labels, logits = map(np.array, zip(*rows))
    targets = (1 - smoothing) * np.eye(len(model.languages))[labels] + smoothing / len(
        model.languages
    )
    low, high = 1 / 64, 64.0
    while high / low > 1.0001:
        mid = math.sqrt(low * high)
        is_overconfident = (
            (np.exp(_log_softmax(logits / mid)) - targets) * logits
        ).sum() > 0
        low, high = (mid, high) if is_overconfident else (low, mid)
    return high


def train_language_model(
    docs_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model to predict ``lang`` from ``text``, using rows that have a label and at least one letter.

    Document frequencies are computed over all such rows. Weights and temperature are fitted on at most
    ``config.max_examples`` distinct full texts, with every tenth held out for calibration. If no rows qualify,
    the model has no languages. Raises ValueError if there are more than :data:`MAX_LANGUAGES` distinct labels.
    """
    labeled_df = docs_df.select("text", "lang").filter(
        col("lang").isNotNull() & col("text").rlike(r"\p{L}")
    )
    lang_counts = dict(
        labeled_df.groupBy("lang")
        .count()
        .orderBy("lang")
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang has more than {MAX_LANGUAGES} different values."
        )
    if not lang_counts:
        return LanguageModel.of((), np.ones(0), np.zeros((0, 0)))

    idf = _compute_idf(labeled_df, sum(lang_counts.values()))
    with Scratch(docs_df.sparkSession) as scratch:
        examples_df = scratch.store(
            _sample_examples(labeled_df, lang_counts, config.max_examples)
        )
        n_examples = examples_df.count()
        is_holdout = col("turn") % _CALIBRATE_EVERY == 0
        state = np.zeros((2, _BUCKETS, len(lang_counts)), np.float32)
        for _ in range(config.epochs):
            state = _train_epoch(
                examples_df.filter(~is_holdout),
                -(-n_examples // _SHARD_EXAMPLES),
                idf,
                state,
                config,
            )

        model = LanguageModel.of(lang_counts, idf, config.weights(*state))
        temperature = _fit_temperature(
            model, examples_df.filter(is_holdout), 1 / (n_examples + 2)
        )
        return replace(model, temperature=temperature)


def identify_languages(docs_df: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, ``lang_pred`` and its probability ``score``, based only on the full text.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model has no languages.
    Ties resolve to the language that sorts first. Duplicate rows and null IDs are classified normally; other
    columns are ignored.
    """
    return docs_df.select("doc_id", model.predict("text").alias("guess")).select(
        "doc_id", "guess.*"
    )


def filter_by_language_score(
    docs_df: DataFrame, model: LanguageModel, min_score: float | None = None
) -> DataFrame:
    """Return the rows, unchanged, whose predicted language has a probability of at least ``min_score``.

    The default threshold is 1/2, or 2/3 for a two-language model, where a text in neither language still scores
    1/2. A model with fewer languages cannot discriminate, so only texts without letters are dropped.
    """
    if not model.languages:
        return docs_df.filter(col("text").rlike(r"\p{L}"))
    if min_score is None:
        min_score = 2 / 3 if len(model.languages) == 2 else 1 / 2
    prediction = model.predict("text")
    return docs_df.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
