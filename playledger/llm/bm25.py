"""A BM25 inverted index with batched block-max WAND search (Ding and Suel, SIGIR 2011).

A query is a set of terms. BM25 scores are normalized by each entry's maximum possible score, so a single
threshold works for both long and short entries. Posting lists are split into blocks at fixed entry ID
boundaries (Dimopoulos, Nepomnyachiy and Suel, WSDM 2013). A block is skipped unless the sum of the block maxima
for the query's terms reaches the threshold. In the remaining blocks, all queries' WAND cursors advance in lockstep.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from playledger.llm.arrays import run_start_mask, slice_by_size, concat_ranges

BLOCK = 4

_K1, _B = 1.2, 0.75
_ROUNDING_TOLERANCE = 1e-9
_CURSORS_PER_BATCH = 1 << 17


class Hits(NamedTuple):
    """Search results as parallel arrays of query IDs, entry IDs and scores."""

    queries: np.ndarray
    entries: np.ndarray
    scores: np.ndarray


class CollectionStats(NamedTuple):
    """Collection-wide statistics: document frequency per term (``holders``), entry count and mean entry length."""

    holders: np.ndarray
    n_entries: int
    mean_length: float


class Bm25Index:
    """An inverted index that stores all posting lists as contiguous blocks.

    ``first_block[term]`` is the offset of a term's first block. For each block, ``span`` identifies the range of
    :data:`BLOCK` entries it covers, ``impacts`` holds the term's contribution to each entry's score, and
    ``maximum`` is the largest impact. ``seek[block, slot]`` is the first posting at or after a slot.
    """

    def __init__(
        self,
        entries: np.ndarray,
        terms: np.ndarray,
        stats: CollectionStats | None = None,
    ):
        """Build the index from the zero-based entry ID and term ID of each word occurrence.

        When indexing part of a collection, pass the full collection's ``stats``, using the same term IDs.
        """
        lengths = np.bincount(entries)
        postings, term_freq = np.unique(
            terms.astype(np.int64) * len(lengths) + entries, return_counts=True
        )
        term, entry = np.divmod(postings, len(lengths))
        doc_freq, n_entries, mean_length = stats or CollectionStats(
            np.bincount(term), len(lengths), lengths.mean()
        )
        idf = np.log(1 + (n_entries - doc_freq + 0.5) / (doc_freq + 0.5))
        saturation = _K1 * (1 - _B + _B * lengths[entry] / mean_length)
        impact = idf[term] * term_freq * (_K1 + 1) / (term_freq + saturation)

        is_block_start = run_start_mask(term, entry // BLOCK)
        self.n_terms = len(doc_freq)
        self.n_spans = -(-len(lengths) // BLOCK)
        self.first_block = np.searchsorted(
            term[is_block_start], np.arange(self.n_terms + 1)
        )
        self.span = entry[is_block_start] // BLOCK
        self.impacts = np.zeros((len(self.span), BLOCK + 1))
        self.impacts[np.cumsum(is_block_start) - 1, entry % BLOCK] = (
            impact / np.bincount(entry, impact)[entry]
        )
        self.maximum = self.impacts.max(axis=1)
        slots = np.where(self.impacts > 0, np.arange(BLOCK + 1), BLOCK).astype(np.int8)
        self.seek = np.minimum.accumulate(slots[:, ::-1], axis=1)[:, ::-1].copy()

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[Hits]:
        """Yield all hits scoring at least ``threshold`` for queries given as (query, term) pairs."""
        threshold -= _ROUNDING_TOLERANCE
        pairs = np.sort(queries * self.n_terms + terms)
        queries, terms = np.divmod(pairs[run_start_mask(pairs)], self.n_terms)
        n_blocks = np.diff(self.first_block)[terms]
        for batch in slice_by_size(
            np.bincount(queries, n_blocks) + self.n_spans, _CURSORS_PER_BATCH
        ):
            rows = slice(*np.searchsorted(queries, [batch.start, batch.stop]))
            blocks = concat_ranges(self.first_block[terms[rows]], n_blocks[rows])
            query_spans = (
                np.repeat((queries[rows] - batch.start) * self.n_spans, n_blocks[rows])
                + self.span[blocks]
            )
            is_candidate = np.bincount(query_spans, self.maximum[blocks]) >= threshold
            candidate_idx = np.flatnonzero(is_candidate[query_spans])
            query, span = np.divmod(np.flatnonzero(is_candidate), self.n_spans)
            search_ids = (np.cumsum(is_candidate) - 1)[query_spans[candidate_idx]]
            for matches, slots, scores in self._wand(
                search_ids, blocks[candidate_idx], len(query), threshold
            ):
                yield Hits(
                    query[matches] + batch.start, span[matches] * BLOCK + slots, scores
                )

    def _wand(
        self,
        search_ids: np.ndarray,
        blocks: np.ndarray,
        n_searches: int,
        threshold: float,
    ) -> Iterator:
        """Run WAND for each search, a (query, span) pair with one cursor per matching term block.

        The pivot is the first slot where the cumulative block maxima of the cursors reach the threshold. Lagging
        cursors skip ahead to it. If none are lagging, the pivot is fully scored and its cursors advance.
        """
        slots = self.seek[blocks, 0]
        while len(blocks):
            upper_bounds = np.bincount(
                search_ids * BLOCK + slots, self.maximum[blocks], n_searches * BLOCK
            )
            pivots = (upper_bounds.reshape(-1, BLOCK).cumsum(axis=1) < threshold).sum(
                axis=1
            )
            pivot = pivots[search_ids]
            lagging = np.bincount(search_ids[slots < pivot], minlength=n_searches) > 0
            scored = (slots == pivot) & ~lagging[search_ids]
            scores = np.bincount(
                search_ids[scored], self.impacts[blocks[scored], slots[scored]]
            )
            if len(matches := np.flatnonzero(scores >= threshold)):
                yield matches, pivots[matches], scores[matches]
            slots = self.seek[blocks, np.maximum(slots, pivot) + scored]
            active = slots < BLOCK
            search_ids = search_ids[active]
            blocks = blocks[active]
            slots = slots[active]
