"""Detect license notices and SPDX tags in a single Aho-Corasick pass per text, without a shuffle."""

from collections.abc import Mapping
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from playledger.llm.arrays import find_true_runs
from playledger.llm.batches import as_bytes, make_text_udf
from playledger.llm.license_expressions import (
    PERMISSIVENESS,
    RESERVED,
    UNKNOWN,
    evaluate,
    parse_at,
)

SPDX_TAG = "spdx license identifier"

# Maps notice phrases, normalized to lowercase words, to license families.
BASE_NOTICES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
NOTICES = BASE_NOTICES | {
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache licence": "apache",
    "apache software license": "apache",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "zlib license": "zlib",
    "boost software license": "boost",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc by nc": "cc-by-nc",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution share alike": "cc-by-sa",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution non commercial": "cc-by-nc",
    "cc0 1 0": "public-domain",
    "into the public domain": "public-domain",
    "all rights reserved": RESERVED,
}

# In a file header, the license follows the copyright line's "all rights reserved" within this many words.
_HEADING_WORDS = 16

# Lowercases A-Z and replaces non-alphanumeric ASCII bytes with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()

_REPORT_SCHEMA = (
    "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
    "score double, n_tags long"
)


class _Match(NamedTuple):
    """A matched phrase and its word span [start, stop) in the text."""

    start: int
    stop: int
    phrase: str


class _Rating(NamedTuple):
    """The word offset, permissiveness score and license families of a notice or SPDX tag."""

    start: int
    freedom: float
    families: set[str]


def _build_automaton() -> ahocorasick.Automaton:
    """Build the Aho-Corasick automaton, padding each phrase with spaces so it matches whole words only."""
    automaton = ahocorasick.Automaton()
    for phrase in (SPDX_TAG, *NOTICES):
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def _find_matches(automaton: ahocorasick.Automaton, words: list[bytes]) -> list[_Match]:
    """Return all phrase matches, sorted by start offset and then by descending length."""
    padded_text = b" ".join([b"", *words, b""]).decode("latin-1")
    matches, prev_end, stop = [], 0, 0
    for end, phrase in automaton.iter(padded_text):
        stop += padded_text.count(" ", prev_end, end)
        prev_end = end
        matches.append(_Match(stop - len(phrase.split()), stop, phrase))
    return sorted(matches, key=lambda match: (match.start, -match.stop))


def _outermost_labels(notices: list[_Match]) -> dict[int, str]:
    """Map each notice's start offset to its label, skipping notices contained in a longer one."""
    labels, max_stop = {}, 0
    for notice in notices:
        if notice.stop > max_stop:
            labels[notice.start], max_stop = NOTICES[notice.phrase], notice.stop
    return labels


def _parse_tag_expressions(
    text: bytes, tags: list[_Match]
) -> tuple[list[list[str]], set[int]]:
    """Return the expression after each tag and the word offsets they cover. Invalid expressions become unknown."""
    if not tags:
        return [], set()
    word_starts, word_lengths = find_true_runs(
        np.frombuffer(text.translate(_NORMALIZATION_TABLE), np.uint8) != 0x20
    )
    lower_text = text.lower().decode("latin-1")
    expressions = []
    covered_words = set()
    for tag in tags:
        end = int(word_starts[tag.stop - 1] + word_lengths[tag.stop - 1])
        try:
            postfix, end = parse_at(lower_text, end + lower_text.startswith(":", end))
        except ValueError:
            postfix = [UNKNOWN]
        expressions.append(postfix)
        covered_words.update(range(tag.stop, np.searchsorted(word_starts, end)))
    return expressions, covered_words


def _min_permissiveness(
    ratings: list[_Rating], permissiveness: Mapping[str, float]
) -> float:
    """Return the lowest score, ignoring any "all rights reserved" that is closely followed by a known license."""
    license_starts = {
        rating.start for rating in ratings if rating.families - {RESERVED, UNKNOWN}
    }
    applicable_scores = [
        score
        for start, score, families in ratings
        if families != {RESERVED}
        or license_starts.isdisjoint(range(start, start + _HEADING_WORDS))
    ]
    return float(min(applicable_scores, default=permissiveness[UNKNOWN]))


def _report(
    automaton: ahocorasick.Automaton, text: bytes, permissiveness: Mapping[str, float]
) -> tuple:
    words = text.translate(_NORMALIZATION_TABLE).split()
    matches = _find_matches(automaton, words)
    base_matches = [match for match in matches if match.phrase in BASE_NOTICES]
    tags = [match for match in matches if match.phrase == SPDX_TAG]
    expressions, covered_words = _parse_tag_expressions(text, tags)
    notice_labels = _outermost_labels(
        [
            match
            for match in matches
            if match.phrase != SPDX_TAG and match.start not in covered_words
        ]
    )

    ratings = [
        _Rating(start, permissiveness[label], {label})
        for start, label in notice_labels.items()
    ]
    ratings += [
        _Rating(tag.start, *evaluate(postfix, permissiveness))
        for tag, postfix in zip(tags, expressions)
    ]
    base_labels = {BASE_NOTICES[match.phrase] for match in base_matches}
    labels = base_labels.union(*(rating.families for rating in ratings))
    score = _min_permissiveness(ratings, permissiveness)
    first_word, last_word = (
        (base_matches[0].start, base_matches[-1].start)
        if base_matches
        else (None, None)
    )
    label_strings = (",".join(sorted(names)) for names in (base_labels, labels))
    return (
        len(words),
        len(base_matches),
        first_word,
        last_word,
        *label_strings,
        score,
        len(tags),
    )


def scan_licenses(
    docs_df: DataFrame, overrides: Mapping[str, float] | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, the licenses detected in its full text, and a permissiveness score.

    Words are runs of ASCII letters, digits and non-ASCII characters; matching ignores ASCII case. ``n_base``
    counts matches of the three :data:`BASE_NOTICES`, ``first_word`` and ``last_word`` are their minimum and
    maximum zero-based start offsets, and ``base_labels`` lists their families. ``labels`` adds the families of
    all other notices and of the ``n_tags`` SPDX expressions. ``score`` is their minimum permissiveness, based on
    :data:`PERMISSIVENESS` and any ``overrides``. A license within an expression is scored only as part of that
    expression, and "all rights reserved" is ignored when a known license closely follows it, as in BSD headers.

    A text with no detected license, including a null or empty one, has empty labels, null offsets and the score
    of ``unknown``. Duplicate rows and null IDs are scanned normally; other columns are ignored.
    """
    permissiveness = PERMISSIVENESS | dict(overrides or {})

    def scan_batch(texts: pa.Array) -> list[tuple]:
        automaton = _build_automaton()
        return [
            _report(automaton, text, permissiveness)
            for text in as_bytes(texts).to_pylist()
        ]

    report = make_text_udf(scan_batch, _REPORT_SCHEMA)("text")
    return docs_df.select("doc_id", report.alias("report")).select("doc_id", "report.*")
