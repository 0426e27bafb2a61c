"""Byte-level BPE as a tree reduction: encode each half of a string, then re-encode around the boundary.

A token pair is *stable* if re-encoding its bytes gives the same two tokens. A sequence is the encoding of
its bytes if and only if all adjacent pairs are stable: the first merge across any token boundary would also
occur in that pair alone. Two encodings can therefore be joined by re-encoding a window around their
boundary and expanding it until the pairs at both edges are stable. The result is the encoding of the
concatenated bytes, which makes the join associative, with the empty sequence as its identity.

Each text is encoded within a single task, so no shuffle is needed.
"""

import base64
import heapq
import os
import struct
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame

from playledger.llm.arrays import sizes_to_offsets, concat_ranges
from playledger.llm.batches import (
    as_bytes,
    as_lists,
    as_strings,
    get_list_offsets,
    make_text_udf,
)

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern for the vocabulary in RANKS_FILE. Tokens never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_LEAF_BYTES = 8
_MAX_CACHE_ENTRIES = 250_000
_MAX_CACHE_KEY_LENGTH = 48

Tokens = tuple[int, ...]


def _get_unicode_substitutions(texts: list[str]) -> dict[int, str]:
    """Map letters and numbers defined only in the latest Unicode versions to a placeholder symbol.

    The ``regex`` package uses newer Unicode data than Arrow and tokenizer libraries, which treat these as symbols.
    """
    alnum_chars = regex.findall(
        r"[\p{L}\p{N}]",
        "".join(set().union(*(text for text in texts if not text.isascii()))),
    )
    arrow_alnum_mask = pc.utf8_is_alnum(pa.array(alnum_chars, pa.string())).to_pylist()
    return {
        ord(character): "?"
        for character, is_alnum in zip(alnum_chars, arrow_alnum_mask)
        if not is_alnum
    }


class _BoundedCache(dict):
    """A memoization cache for short keys, cleared when full to bound its size."""

    def __init__(self, compute: Callable):
        super().__init__()
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


class Tokenizer:
    """A byte-level BPE tokenizer. Each token's rank is both its merge priority and its ID."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.ranks, self.pattern = ranks, pattern

    @classmethod
    def load(cls, path: str | None = None, pattern: str = SPLIT_PATTERN) -> "Tokenizer":
        """Load a local file with one Base64 token and its rank per line, by default from $TOKENIZER_DIR."""
        fields = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], RANKS_FILE))
            .read_bytes()
            .split()
        )
        return cls(
            dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]))),
            pattern,
        )

    def __reduce__(self):
        return type(self), (self.ranks, self.pattern)

    @cached_property
    def _spellings(self) -> list[bytes | None]:
        id_to_token = {rank: token for token, rank in self.ranks.items()}
        return [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)]

    @cached_property
    def _leaves(self) -> pa.Array:
        return pa.array(self._spellings, pa.binary())

    @cached_property
    def _merged(self) -> _BoundedCache:
        return _BoundedCache(self.merge)

    @cached_property
    def _packed(self) -> _BoundedCache:
        return _BoundedCache(self._pack_piece)

    def merge(self, data: bytes) -> Tokens:
        """Encode bytes by repeatedly merging the lowest-ranked pair, choosing the leftmost on ties."""
        get_rank, size = self.ranks.get, len(data)
        token_end = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        pairs = [(get_rank(data[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1)]
        heap = sorted([pair for pair in pairs if pair[0] is not None])
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if token_end[start] != middle or token_end[middle] != end:
                continue
            token_end[start], token_end[middle], prev_start[end] = end, 0, start
            if start and (rank := get_rank(data[prev_start[start] : end])) is not None:
                heapq.heappush(heap, (rank, prev_start[start], start, end))
            if (
                end < size
                and (rank := get_rank(data[start : token_end[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, end, token_end[end]))
        return tuple(
            [
                get_rank(data[start:end])
                for start, end in enumerate(token_end[:size])
                if end
            ]
        )

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine the encodings of two strings into the encoding of their concatenation."""
        if not left or not right:
            return left + right
        token_bytes = self._spellings
        merge_cache = self._merged
        n_left = n_right = 1
        while True:
            window = merge_cache[
                b"".join(
                    [token_bytes[token] for token in left[-n_left:] + right[:n_right]]
                )
            ]
            prefix, suffix = left[:-n_left], right[n_right:]
            left_stable = (
                not prefix
                or window[0] == left[-n_left]
                or self._stable(prefix[-1], window[0])
            )
            right_stable = (
                not suffix
                or window[-1] == right[n_right - 1]
                or self._stable(window[-1], suffix[0])
            )
            if left_stable and right_stable:
                return prefix + window + suffix
            n_left, n_right = n_left if left_stable else 2 * n_left, (
                n_right if right_stable else 2 * n_right
            )

    def _stable(self, first: int, second: int) -> bool:
        return self._merged[self._spellings[first] + self._spellings[second]] == (
            first,
            second,
        )

    def reduce(self, data: bytes) -> Tokens:
        """Recursively encode both halves and join them, producing the same tokens as :meth:`merge`."""
        if len(data) <= _LEAF_BYTES:
            return self._merged[data]
        middle = len(data) // 2
        return self.join(self.reduce(data[:middle]), self.reduce(data[middle:]))

    def _pack_piece(self, piece: str) -> bytes:
        """Encode one pattern match as packed 32-bit token IDs. A match already in the vocabulary is not split."""
        data = piece.encode()
        tokens = (self.ranks[data],) if data in self.ranks else self.reduce(data)
        return struct.pack(f"<{len(tokens)}i", *tokens)

    def _split(self, text: str, substitutions: dict[int, str]) -> list[str]:
        if not substitutions:
            return regex.findall(self.pattern, text)
        return [
            text[slice(*match.span())]
            for match in regex.finditer(self.pattern, text.translate(substitutions))
        ]

    def encode_texts(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token IDs."""
        strings = as_strings(texts)
        encode_piece = self._packed.__getitem__
        substitutions = _get_unicode_substitutions(strings)
        encoded = [
            b"".join(map(encode_piece, self._split(text, substitutions)))
            for text in strings
        ]
        return as_lists(
            np.frombuffer(b"".join(encoded), "<i4"),
            sizes_to_offsets(list(map(len, encoded))) // 4,
        )

    def decode_lists(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token IDs to bytes using a pairwise tree reduction, vectorized across lists."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = get_list_offsets(ids)
        nodes = self._leaves.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._leaves)))
        )
        while (sizes := np.diff(offsets)).max(initial=0) > 2:
            n_parents = (sizes + 1) // 2
            first_children = np.repeat(offsets[:-1], n_parents) + 2 * concat_ranges(
                np.zeros_like(n_parents), n_parents
            )
            nodes = pc.binary_join(
                as_lists(nodes, np.append(first_children, offsets[-1])), b""
            )
            offsets = sizes_to_offsets(n_parents)
        return pc.binary_join(as_lists(nodes, offsets), b"")


def encode(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Encode the full text as token IDs, without special tokens. Null or empty text gives an empty array."""
    return make_text_udf(tokenizer.encode_texts, "array<int>")(text)


def decode(ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode token IDs to bytes: empty for a null or empty list, and null if any ID is null or unknown."""
    return make_text_udf(tokenizer.decode_lists, "binary")(ids)


def tokenize(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trips``.

    ``round_trips`` is true if decoding reproduces the text. This fails only for invalid UTF-8, whose bad bytes
    are encoded as U+FFFD. Null and empty texts have no tokens, and texts and words are never truncated.
    Duplicate rows and rows with null IDs are encoded as usual; other columns are ignored.
    """

    def encode_and_check(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer.encode_texts(texts)
        fields = (
            ids,
            pc.list_value_length(ids),
            pc.equal(tokenizer.decode_lists(ids), as_bytes(texts)),
        )
        return pa.StructArray.from_arrays(
            fields, ["token_ids", "n_tokens", "round_trips"]
        )

    tokenize_udf = make_text_udf(
        encode_and_check, "token_ids array<int>, n_tokens long, round_trips boolean"
    )
    return docs.select("doc_id", tokenize_udf("text").alias("tokens")).select(
        "doc_id", "tokens.*"
    )
