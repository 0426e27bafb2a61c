"""Detect benchmark test items that have leaked into training texts.

Items are split into entries of at most half a passage and indexed with BM25. Passages overlap by half, so a quoted
entry always fits within one passage. Every passage is run as a query, and each retrieved item is verified by
the word n-gram overlap between its question and answer and the text around the passage.

The index is shipped to the executors, so the texts are never shuffled. Benchmarks too large for that are split
into size-bounded shards, and the corpus is scanned once per shard. BM25 statistics are computed over the whole
benchmark, so sharding does not affect the results.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    inline,
    left,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    shiftright,
    sort_array,
    substr,
    xxhash64,
    zeroifnull,
)

from playledger.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    offsets_to_group_ids,
    concat_ranges,
    find_true_runs,
)
from playledger.llm.batches import (
    Bytes,
    as_strings,
    to_code_points,
    map_blocks,
    map_characters,
    make_text_udf,
)
from playledger.llm.bm25 import Bm25Index, CollectionStats
from playledger.operators.skew import with_running_aggregates
from playledger.sources.workspace import Scratch

_LEAK_SCHEMA = "item_id long, bm25 double, question_overlap double, answer_overlap double, overlap double"
_WORD_COUNTS_SCHEMA = "word binary, holders long, uses long, entries_opened long"
_ITEM_BYTES = 64


@dataclass(frozen=True)
class MatchConfig:
    """Parameters and thresholds for leak detection.

    A passage of ``passage_words`` words retrieves entries with a normalized BM25 score of at least ``min_bm25``.
    An item's word is *matched* if it is part of an n-gram of ``ngram`` words that also occurs in the text.
    An item has leaked if the matched fraction of its question or answer is at least ``min_overlap`` and at
    least ``min_words`` of its words match (all of them, for shorter items). It has also leaked, regardless
    of its length, if ``sure_words`` consecutive words match.
    """

    passage_words: int = 32
    min_bm25: float = 0.4
    ngram: int = 4
    min_overlap: float = 0.5
    min_words: int = 10
    sure_words: int = 13


def split_items(benchmark: DataFrame) -> DataFrame:
    """Split each item's ``text``, returning ``item_id``, ``question`` and ``answer``.

    The answer is the text after the last question mark, falling back to the last sentence. A single-sentence
    item is treated as a question with an empty answer.
    """
    ends = (
        length(regexp_extract("text", rf"(?s)^(.*{delimiter})\s+\S", 1))
        for delimiter in (r"\?", r"[.!:]")
    )
    split_pos = coalesce(*(nullif(end, lit(0)) for end in ends), length("text"))
    question = left("text", split_pos)
    answer = substr("text", split_pos + 1)
    return benchmark.select(
        "item_id", question.alias("question"), answer.alias("answer")
    )


def _is_word_char(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


def _extract_normalized_words(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """Return the NFKC-normalized, case-folded alphanumeric words and the word offsets of the texts."""
    code_points, offsets = to_code_points(
        [unicodedata.normalize("NFKC", text).casefold() + " " for text in texts]
    )
    in_word = map_characters(code_points, _is_word_char).astype(bool)
    starts, sizes = find_true_runs(in_word)
    words = Bytes(
        code_points[in_word].view(np.uint8),
        code_points.itemsize * sizes_to_offsets(sizes),
    )
    return words.to_arrow(), np.searchsorted(starts, offsets)


def _ngrams(terms: list[int], size: int) -> Iterator[tuple]:
    return zip(*(terms[offset:] for offset in range(size)))


def _split_into_entries(
    word_offsets: np.ndarray, config: MatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Split items into index entries, returning each word's entry ID and the entry offsets of the items."""
    sizes = np.diff(word_offsets)
    item = offsets_to_group_ids(word_offsets)
    n_entries = -(-sizes // (config.passage_words // 2))
    offsets = sizes_to_offsets(n_entries)
    return (
        offsets[item]
        + concat_ranges(np.zeros_like(sizes), sizes) * n_entries[item] // sizes[item],
        offsets,
    )


def _count_words(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Compute counts for each ``word`` in the items.

    ``holders`` is the number of entries containing the word (its document frequency), ``uses`` is its total
    number of occurrences, and ``entries_opened`` is the number of entries that start with it.
    """

    def count_block(block: pa.RecordBatch) -> Iterator[list]:
        words, offsets = _extract_normalized_words(as_strings(block["text"]))
        encoded, (entries, _) = words.dictionary_encode(), _split_into_entries(
            offsets, config
        )
        terms = encoded.indices.to_numpy()
        n_terms = len(encoded.dictionary)
        if n_terms:
            entry_terms = np.unique(entries * n_terms + terms) % n_terms
            first_terms = terms[run_start_mask(entries)]
            yield [
                encoded.dictionary,
                *(
                    np.bincount(x, minlength=n_terms)
                    for x in (entry_terms, terms, first_terms)
                ),
            ]

    counts = map_blocks(
        items.select(concat_ws(" ", "question", "answer").alias("text")),
        count_block,
        _WORD_COUNTS_SCHEMA,
    )
    return counts.groupBy("word").agg(
        *(F.sum(name).alias(name) for name in counts.columns[1:])
    )


class _BenchmarkShard:
    """A benchmark shard holding its items' term IDs (question followed by answer) and their BM25 index."""

    def __init__(
        self, items: pa.Table, counts: pa.Table, totals: Row, config: MatchConfig
    ):
        """Index the shard. The word ``counts`` and entry ``totals`` must be computed over the whole benchmark."""
        self.ids = items["item_id"].to_pylist()
        self.matching = config
        qa_pairs = zip(as_strings(items["question"]), as_strings(items["answer"]))
        words, offsets = _extract_normalized_words(
            [text for pair in qa_pairs for text in pair]
        )
        encoded = words.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.terms = encoded.indices.to_numpy()
        self.bounds = offsets[::2]
        self.answer_starts = offsets[1::2]

        entries, entry_offsets = _split_into_entries(self.bounds, config)
        self.item_of_entry = offsets_to_group_ids(entry_offsets)
        doc_freq = counts["holders"].take(
            pc.index_in(self.vocabulary, counts["word"].cast(self.vocabulary.type))
        )
        stats = CollectionStats(
            doc_freq.to_numpy(), totals.n_entries, totals.mean_length
        )
        self.index = Bm25Index(entries, self.terms, stats) if len(entries) else None

    def _retrieve(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> dict[tuple[int, int], dict[int, float]]:
        """Map each (text, item) pair to the start offsets and scores of the passages that retrieve the item."""
        stride = self.matching.passage_words // 2
        passage_offsets = sizes_to_offsets(
            np.maximum(1, -(-np.diff(offsets) // stride) - 1)
        )
        text_ids = offsets_to_group_ids(passage_offsets)
        starts = (
            offsets[text_ids]
            + (np.arange(len(text_ids)) - passage_offsets[text_ids]) * stride
        )
        sizes = np.minimum(2 * stride, offsets[text_ids + 1] - starts)
        queries = offsets_to_group_ids(sizes_to_offsets(sizes))
        query_terms = terms[concat_ranges(starts, sizes)]

        retrieved = defaultdict(dict)
        for hits in self.index.search(
            queries[query_terms >= 0],
            query_terms[query_terms >= 0],
            self.matching.min_bm25,
        ):
            hit_columns = (
                text_ids[hits.queries],
                self.item_of_entry[hits.entries],
                starts[hits.queries],
                hits.scores,
            )
            for row, item, start, score in zip(
                *(column.tolist() for column in hit_columns)
            ):
                retrieved[row, item][start] = max(
                    score, retrieved[row, item].get(start, 0.0)
                )
        return retrieved

    def _shared(self, item_terms: list[int], context_terms: list[int]) -> list[bool]:
        """Return a mask of the item's words covered by an n-gram that also occurs in the context."""
        size = min(self.matching.ngram, len(item_terms))
        context_ngrams = set(_ngrams(context_terms, size))
        matched = [False] * len(item_terms)
        for start, ngram in enumerate(_ngrams(item_terms, size)):
            if ngram in context_ngrams:
                matched[start : start + size] = [True] * size
        return matched

    def _verify(
        self, item: int, terms: np.ndarray, passage_starts: list[int]
    ) -> tuple | None:
        """Return the question, answer and overall overlap for the best passage, or None if there is no leak."""
        item_terms = self.terms[self.bounds[item] : self.bounds[item + 1]].tolist()
        split = self.answer_starts[item] - self.bounds[item]
        config = self.matching
        leaks = []
        for start in passage_starts:
            context_terms = terms[
                max(0, start - len(item_terms)) : start
                + config.passage_words
                + len(item_terms)
            ]
            matched = self._shared(item_terms, context_terms.tolist())
            overlaps = tuple(
                sum(part) / max(1, len(part))
                for part in (matched[:split], matched[split:], matched)
            )
            if all(matched):
                return overlaps
            meets_thresholds = (
                sum(matched) >= config.min_words and max(overlaps) >= config.min_overlap
            )
            if meets_thresholds or bytes([True] * config.sure_words) in bytes(matched):
                leaks.append(overlaps)
        return max(leaks, key=lambda overlaps: overlaps[::-1], default=None)

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the leaks found in each text of a block."""
        results = [[] for _ in range(len(texts))]
        if self.index is None:
            return results
        words, offsets = _extract_normalized_words(as_strings(texts))
        terms = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy()
        for (row, item), passages in sorted(self._retrieve(terms, offsets).items()):
            starts = [start - offsets[row] for start in passages]
            if overlaps := self._verify(
                item, terms[offsets[row] : offsets[row + 1]], starts
            ):
                results[row].append(
                    (self.ids[item], min(1.0, max(passages.values())), *overlaps)
                )
        return results


def _deduplicate_items(items: DataFrame) -> DataFrame:
    text_columns = (
        coalesce(name, lit("")).alias(name) for name in ("question", "answer")
    )
    return items.select(col("item_id").cast("long"), *text_columns).distinct()


def _split_into_shards(
    items: DataFrame, shard_bytes: int, scratch: Scratch
) -> list[DataFrame]:
    """Split deduplicated items into shards of at most ``shard_bytes``, not counting each shard's last item."""
    columns = items.columns
    size = octet_length("question") + octet_length("answer") + _ITEM_BYTES
    total_bytes = items.agg(zeroifnull(F.sum(size))).first()[0]
    if total_bytes <= shard_bytes:
        return [items]
    chunk = shiftright(xxhash64(*columns), 48)
    offset_df = scratch.store(
        with_running_aggregates(
            items, keys=[], chunk=chunk, order=columns, before=(F.sum, size)
        )
    )
    bounds = range(0, total_bytes + shard_bytes, shard_bytes)
    return [
        offset_df.filter(col("before").between(low, high - 1)).select(columns)
        for low, high in pairwise(bounds)
    ]


def _find_shard_leaks(
    text_col: str, shard: DataFrame, counts: DataFrame, totals: Row, config: MatchConfig
) -> Column:
    table = shard.toArrow()
    shard_words = _count_words(shard, config).select("word")
    shard_counts = (
        counts.join(shard_words, "word", "left_semi")
        .select("word", "holders")
        .toArrow()
    )
    index = _BenchmarkShard(
        table.sort_by([(name, "ascending") for name in table.column_names]),
        shard_counts,
        totals,
        config,
    )
    return make_text_udf(index.leaks, f"array<struct<{_LEAK_SCHEMA}>>")(text_col)


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    config: MatchConfig = MatchConfig(),
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Return one row per input row and benchmark item (item_id, question, answer) that has leaked into its text.

    The columns are ``doc_id``, ``item_id``, the normalized ``bm25`` score, and the fractions of matched item words:
    ``question_overlap``, ``answer_overlap`` and ``overlap``. Matching ignores case, punctuation and whitespace, and
    texts are never truncated. Null and empty texts and items match nothing. Items are deduplicated, null IDs
    are preserved, and other columns are ignored.

    ``shard_bytes`` limits how much of the benchmark is indexed at a time. It does not affect leaks or scores.
    """
    with Scratch(docs.sparkSession) as scratch:
        distinct_items = scratch.store(_deduplicate_items(items))
        counts = scratch.store(_count_words(distinct_items, config))
        n_entries = F.sum("entries_opened")
        totals = counts.agg(
            n_entries.alias("n_entries"),
            (F.sum("uses") / n_entries).alias("mean_length"),
        ).first()
        shard_leaks = [
            scratch.result(
                docs.select(
                    "doc_id",
                    inline(_find_shard_leaks("text", shard, counts, totals, config)),
                )
            )
            for shard in _split_into_shards(distinct_items, shard_bytes, scratch)
        ]
    return reduce(DataFrame.unionByName, shard_leaks)


def contamination_report(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Summarize leaks per ``doc_id``: a ``contaminated`` flag, the leaked item IDs and the maximum of each metric.

    Rows with the same ID are grouped together, as are rows with a null ID. All metrics are 0 for clean documents.
    """
    metrics = ("bm25", "question_overlap", "answer_overlap", "overlap")
    combined_df = leaks.unionByName(docs.select("doc_id"), allowMissingColumns=True)
    return combined_df.groupBy("doc_id").agg(
        (count("overlap") > 0).alias("contaminated"),
        sort_array(collect_set("item_id")).alias("item_ids"),
        *(zeroifnull(F.max(metric)).alias(metric) for metric in metrics),
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop all rows whose ``doc_id`` has a leak. The join is null-safe, so null IDs are kept or dropped together."""
    contaminated_ids = leaks.select(col("doc_id").alias("tainted_id"))
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["tainted_id"]),
        "left_anti",
    )
