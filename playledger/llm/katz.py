"""Text scoring with a Katz backoff n-gram language model.

The probability of a word seen after its context is its Good-Turing discounted count divided by the context
count. Otherwise it is the word's probability given the next shorter context, times the context's backoff
weight. The probability mass discounted from unigrams is assigned to the unknown word. No n-grams are pruned.

The model is built one order at a time. :mod:`token_blocks` send their distinct n-grams to the shards of that
order's :mod:`ngram_tables` and keep the lookup results to compute each token's probability. Training blocks
receive their results while the table is built; the other blocks query the finished table.

Only the word count histogram is collected to the driver, and N tokens yield fewer than sqrt(2N) distinct counts.
"""

import json
from collections.abc import Iterator, Mapping
from dataclasses import astuple, dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_list, lit, sort_array, struct

from playledger.llm import ngram_tables, token_blocks
from playledger.llm.arrays import sizes_to_offsets, find_run_offsets
from playledger.llm.batches import map_batches, iter_single_row_batches
from playledger.llm.good_turing import Discounts
from playledger.llm.ngram_tables import (
    Columns,
    Sharding,
    sort_ngrams_by_shard,
    packed_schema,
)
from playledger.llm.varints import pack, unpack, unpack_floats
from playledger.sources.folders import Folder
from playledger.sources.workspace import Scratch

_PARTS_PER_SHARD = 16
_TABULATED_IDS = 1 << 20
_SCORES_SCHEMA = (
    "doc_id long, trains boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double"
)


class Unigrams:
    """Unigram counts. Word IDs are assigned by descending count, so the count histogram determines every count."""

    def __init__(self, words_per_count: Mapping[int, int]):
        self.words_per_count = words_per_count
        counts_desc = sorted(words_per_count, reverse=True)
        self._counts = np.array([0, *counts_desc])
        histogram = np.array([0, *map(words_per_count.get, counts_desc)])
        self._last_ids = np.cumsum(histogram)
        self.n_words, self.n_tokens = int(histogram.sum()), int(
            histogram @ self._counts
        )
        self.discounts = Discounts.estimate(words_per_count)
        self._unknown = (
            histogram @ self.discounts.lost(self._counts) / self.n_tokens
            if self.n_tokens
            else 1.0
        )

    @cached_property
    def _frequent(self) -> np.ndarray:
        return np.repeat(
            self._counts,
            np.diff(np.minimum(self._last_ids, _TABULATED_IDS), prepend=-1),
        )

    def counts(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the count of each word in the training corpus."""
        counts = self._frequent.take(word_ids, mode="clip")
        rare_indices = np.flatnonzero(word_ids > _TABULATED_IDS)
        counts[rare_indices] = self._counts[
            np.searchsorted(self._last_ids, word_ids[rare_indices])
        ]
        return counts

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        """Return the unigram probabilities of words with the given counts."""
        return np.where(
            counts > 0,
            self.discounts.probabilities(counts, self.n_tokens),
            self._unknown,
        )


@dataclass(frozen=True)
class ModelSummary:
    """Lightweight model parameters shipped to tasks. ``discounts[n - 1]`` holds the discounts for order n."""

    unigrams: Unigrams
    sharding: Sharding
    discounts: tuple[Discounts, ...]


@dataclass(frozen=True)
class KatzModel:
    """A model summary with the materialized ``vocabulary`` and n-gram ``tables`` for orders 2 and above."""

    summary: ModelSummary
    vocabulary: DataFrame
    tables: tuple[DataFrame, ...]

    def save(self, folder: str) -> None:
        """Copy the model from the shared directory to a new directory."""
        self.vocabulary.write.parquet(f"{folder}/vocabulary")
        for order, table_df in enumerate(self.tables, 2):
            table_df.write.parquet(f"{folder}/order_{order}", compression="zstd")
        metadata = {
            "words_per_count": list(self.summary.unigrams.words_per_count.items()),
            "sharding": astuple(self.summary.sharding),
            "losses": [discounts.losses for discounts in self.summary.discounts],
        }
        Folder(self.vocabulary.sparkSession, folder).publish_text(
            "summary.json", json.dumps(metadata)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "KatzModel":
        """Load a model written by :meth:`save`."""
        metadata = json.loads(Folder(spark, folder).read_text("summary.json"))
        discounts = tuple(Discounts(tuple(losses)) for losses in metadata["losses"])
        summary = ModelSummary(
            Unigrams(dict(metadata["words_per_count"])),
            Sharding(*metadata["sharding"]),
            discounts,
        )
        tables = tuple(
            spark.read.parquet(f"{folder}/order_{order}")
            for order in range(2, len(discounts) + 1)
        )
        return cls(summary, spark.read.parquet(f"{folder}/vocabulary"), tables)


class _Block:
    """A token block and the n-gram lookup results joined to it so far."""

    def __init__(self, row: pa.RecordBatch, summary: ModelSummary):
        self.row, self.summary = row, summary
        self.tokens = unpack(row["tokens"])
        self.sizes = row["sizes"].flatten().to_numpy()
        self.starts = sizes_to_offsets(self.sizes)[:-1]
        self._counts = {1: summary.unigrams.counts(self.tokens)}
        self._context_counts = {
            1: np.broadcast_to(summary.unigrams.n_tokens, len(self.tokens))
        }
        self._sent_as: dict[int, np.ndarray] = {}

    def _previous(self, values: np.ndarray, fill_value: int | np.ndarray) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def _replied(self, order: int, column: str) -> pa.Array:
        return self.row[f"replies_{order}"].flatten().field(column)

    def _by_token(self, order: int, ngram_values: np.ndarray) -> np.ndarray:
        """Expand one value per distinct n-gram, in packet order, to one value per token."""
        if order not in self._sent_as:
            sort_indices, is_first = sort_ngrams_by_shard(*self.ngrams(order))
            self._sent_as[order] = np.empty(len(sort_indices), np.int32)
            self._sent_as[order][sort_indices] = np.cumsum(is_first, dtype=np.int32) - 1
        return ngram_values.take(self._sent_as[order])

    def counts(self, order: int) -> np.ndarray:
        """Return the count of the n-gram ending at each token."""
        if order not in self._counts:
            self._counts[order] = self._by_token(
                order, unpack(self._replied(order, "count"))
            )
        return self._counts[order]

    def context_counts(self, order: int) -> np.ndarray:
        """Return the count of the (n-1)-gram before each token, or the document count at the start of a document."""
        if order not in self._context_counts:
            self._context_counts[order] = self._previous(
                self.counts(order - 1), self.counts(1)[-1]
            )
        return self._context_counts[order]

    def ngrams(self, order: int) -> Columns:
        """Return the shard and word IDs of each token's n-gram, left-padding documents with end-of-text tokens."""
        sharding, context = self.summary.sharding, []
        for _ in range(1, order):
            context.append(
                self._previous(context[-1] if context else self.tokens, self.tokens[-1])
            )
        *shorter_counts, full_counts = (
            self.context_counts(n) for n in range(2, order + 1)
        )
        shards = sharding.shard(
            sharding.home(context, shorter_counts),
            self.tokens % sharding.parts(full_counts),
        )
        return shards, *context, self.tokens

    def probabilities(self, order: int) -> np.ndarray:
        """Compute every token's probability with a vectorized Katz backoff recursion."""
        if order == 1:
            return self.summary.unigrams.probabilities(self.counts(1))
        seen_probs = self.summary.discounts[order - 1].probabilities(
            self.counts(order), self.context_counts(order)
        )
        if self.counts(order).all():
            return seen_probs
        is_unseen = unpack(self._replied(order, "count")) == 0
        backoff_weights = np.zeros(len(is_unseen))
        backoff_weights[is_unseen] = unpack_floats(self._replied(order, "backoff"))
        return seen_probs + self._by_token(order, backoff_weights) * self.probabilities(
            order - 1
        )


def _build_packets(block: _Block, shards: np.ndarray, *columns: np.ndarray) -> tuple:
    offsets = find_run_offsets(shards)
    block_ids = np.full(len(offsets) - 1, block.row["block"][0].as_py())
    return (
        shards[offsets[:-1]],
        *(pack(column, offsets) for column in columns),
        block_ids,
    )


def _build_training_packets(block: _Block, order: int) -> tuple:
    ngrams = block.ngrams(order)
    sort_indices, is_first = sort_ngrams_by_shard(*ngrams)
    run_starts = np.flatnonzero(is_first)
    indices = sort_indices.take(run_starts)
    counts = np.diff(run_starts, append=len(sort_indices))
    n_parts = block.summary.sharding.parts(block.context_counts(order).take(indices))
    lower_order_counts = (
        block.counts(order - 1).take(indices),
        block.context_counts(order - 1)[indices],
    )
    return _build_packets(
        block,
        *(column.take(indices) for column in ngrams),
        counts,
        n_parts,
        *lower_order_counts,
    )


def _build_lookup_packets(block: _Block, order: int) -> tuple:
    ngrams = block.ngrams(order)
    sort_indices, is_first = sort_ngrams_by_shard(*ngrams)
    return _build_packets(
        block, *(column.take(sort_indices[is_first]) for column in ngrams)
    )


def _score_documents(block: _Block, order: int) -> tuple:
    katz_probs = block.probabilities(order)
    unigrams = block.summary.unigrams
    add_one_probs = (block.counts(1) + 1) / (unigrams.n_tokens + unigrams.n_words + 1)
    n_known = np.add.reduceat(block.counts(1) > 0, block.starts, dtype=np.int64)
    scores = (
        np.add.reduceat(np.log10(probs), block.starts)
        for probs in (add_one_probs, katz_probs)
    )
    is_training = np.full(len(n_known), block.row["trains"][0].as_py())
    train_tokens = np.full(len(n_known), unigrams.n_tokens)
    return (
        block.row["doc_ids"].flatten(),
        is_training,
        block.sizes,
        n_known,
        train_tokens,
        *scores,
    )


def _map_token_blocks(
    blocks_df: DataFrame, block_fn, summary: ModelSummary, order: int, schema: str
) -> DataFrame:
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return (
            block_fn(_Block(row, summary), order)
            for row in iter_single_row_batches(batches)
        )

    return map_batches(blocks_df, process_batches, schema)


def _lookup_block_ngrams(
    blocks_df: DataFrame, table_df: DataFrame, summary: ModelSummary, order: int
) -> DataFrame:
    schema = f"{packed_schema(ngram_tables.word_columns(order))}, block long"
    return ngram_tables.lookup_ngrams(
        table_df,
        _map_token_blocks(blocks_df, _build_lookup_packets, summary, order, schema),
        order,
    )


def _join_lookup_results(
    blocks_df: DataFrame, results_df: DataFrame, order: int
) -> DataFrame:
    """Join the lookup results for one n-gram order to their blocks."""
    sorted_results = sort_array(
        collect_list(struct("shard", *ngram_tables.LOOKUP_RESULT_COLUMNS))
    )
    return blocks_df.join(
        results_df.groupBy("block").agg(sorted_results.alias(f"replies_{order}")),
        "block",
    )


def _materialize_and_release(
    scratch: Scratch, df: DataFrame, *source_dfs: DataFrame
) -> DataFrame:
    materialized_df = scratch.store(df)
    scratch.drop(*source_dfs)
    return materialized_df


def _encode_documents(
    scratch: Scratch, docs_df: DataFrame, trains: Column | bool
) -> DataFrame:
    is_training = coalesce(lit(trains), lit(False)).alias("trains")
    return token_blocks.build_encoded_chunks(
        scratch, docs_df.select(col("doc_id").cast("long"), "text", is_training)
    )


def _build_model_summary(vocab_df: DataFrame, shard_tokens: int) -> ModelSummary:
    unigrams = Unigrams(dict(vocab_df.groupBy("count").count().collect()))
    n_partitions = int(vocab_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(n_partitions, -(-unigrams.n_tokens // shard_tokens))
    sharding = Sharding(
        n_shards, max(2, unigrams.n_tokens // (n_shards * _PARTS_PER_SHARD))
    )
    return ModelSummary(unigrams, sharding, (unigrams.discounts,))


def train_and_score(
    docs_df: DataFrame,
    trains: Column | bool = True,
    order: int = 3,
    shard_tokens: int = 1 << 19,
) -> tuple[KatzModel, DataFrame]:
    """Train a model on the rows where ``trains`` is true, and return it with the :func:`score` of all rows.

    Duplicate rows are counted once per occurrence. Without training rows, every word is unknown and every text
    has probability 1. ``shard_tokens``, the number of training tokens per shard, only affects partitioning.
    """
    with Scratch(docs_df.sparkSession, packed=True) as scratch:
        encoded_df = _encode_documents(scratch, docs_df, trains)
        vocab_df = token_blocks.build_vocabulary(encoded_df)
        summary, tables = _build_model_summary(vocab_df, shard_tokens), []
        blocks_df = scratch.store(
            token_blocks.build_token_id_blocks(encoded_df, vocab_df)
        )
        scratch.drop(encoded_df)
        for n in range(2, order + 1):
            schema = f"{packed_schema(ngram_tables.training_columns(n))}, block long"
            packets_df = _map_token_blocks(
                blocks_df.filter("trains"), _build_training_packets, summary, n, schema
            )
            table_df, discounts, train_results_df = ngram_tables.build_table(
                scratch, packets_df, n, summary.discounts[-1], summary.sharding
            )
            summary = replace(summary, discounts=(*summary.discounts, discounts))
            tables.append(table_df)
            eval_results_df = scratch.store(
                _lookup_block_ngrams(
                    blocks_df.filter("NOT trains"), table_df, summary, n
                )
            )
            joined_df = _join_lookup_results(
                blocks_df, train_results_df.unionByName(eval_results_df), n
            )
            blocks_df = (
                joined_df
                if n == order
                else _materialize_and_release(
                    scratch, joined_df, blocks_df, train_results_df, eval_results_df
                )
            )
        scores_df = scratch.result(
            _map_token_blocks(
                blocks_df, _score_documents, summary, order, _SCORES_SCHEMA
            )
        )
    return KatzModel(summary, vocab_df, tuple(tables)), scores_df


def score(docs_df: DataFrame, model: KatzModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, the log10 probability of its full text under the model.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-text token is appended. A null or empty
    text has only that token. ``n_known`` is how many of the ``n_tokens`` occur among the ``train_tokens``, and
    ``base_score`` is the add-one smoothed unigram score. ``trains`` indicates whether this call trained on the row.
    Duplicate rows and null IDs are scored normally; other columns are ignored.
    """
    with Scratch(docs_df.sparkSession, packed=True) as scratch:
        blocks_df = scratch.store(
            token_blocks.build_token_id_blocks(
                _encode_documents(scratch, docs_df, False), model.vocabulary
            )
        )
        for n, table_df in enumerate(model.tables, 2):
            joined_df = _join_lookup_results(
                blocks_df,
                _lookup_block_ngrams(blocks_df, table_df, model.summary, n),
                n,
            )
            blocks_df = _materialize_and_release(scratch, joined_df, blocks_df)
        return scratch.result(
            _map_token_blocks(
                blocks_df,
                _score_documents,
                model.summary,
                len(model.tables) + 1,
                _SCORES_SCHEMA,
            )
        )
