"""Deduplicate repeated runs of lines, keeping the first occurrence, using only DataFrame operations.

Lines are mapped to ids, and a :mod:`suffix_array` is built over the id sequences. All occurrences of a run of
n lines form one interval of that array, within which every longest common prefix (LCP) is at least n. A unique
line cannot be part of a repeated run, so it just terminates a sequence. Texts are shuffled once, to remove the
duplicate lines.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    zeroifnull,
)

from playledger.llm.corpus import (
    WORD_PATTERN,
    hint_shuffle_hash,
    deduplicate_documents,
    evaluate_once,
)
from playledger.llm.suffix_array import build_suffix_array
from playledger.operators.skew import with_running_aggregates
from playledger.sources.workspace import Scratch

MIN_LINES = 1
MIN_CHARS = 50


def _assign_repeated_line_ids(scratch: Scratch, docs: DataFrame) -> DataFrame:
    """Return each repeated line's position among non-blank lines (``place``), length (``chars``) and id (``symbol``)."""
    non_blank_lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    lines = docs.select("doc_id", posexplode(non_blank_lines).alias("place", "line"))
    digest = unhex(substring(sha2("line", 256), 1, 32)).alias("digest")
    lines = scratch.store(
        lines.select("doc_id", "place", length("line").alias("chars"), digest)
    )
    repeated = lines.groupBy("digest").count().filter("count > 1")
    line_ids = scratch.store(
        repeated.select("digest", monotonically_increasing_id().alias("symbol"))
    )
    return lines.join(line_ids, "digest").drop("digest")


def _find_lcp_interval_members(
    suffixes: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Return each minimal run long enough to remove, with its number of ``lines`` and its LCP ``interval``.

    An interval is identified by its start index: the most recent index whose LCP is below the run length.
    """
    interval_starts = {
        depth: when(col("lcp") < depth, col("index")) for depth in (1, min_lines)
    }
    aggregates = {
        f"opened_{depth}": (F.max, index) for depth, index in interval_starts.items()
    }
    scanned = with_running_aggregates(
        suffixes, keys=[], chunk=col("chunk"), order=["index"], **aggregates
    )
    runs = [
        struct(
            lit(depth).alias("lines"),
            coalesce(index, f"opened_{depth}").alias("interval"),
        )
        for depth, index in interval_starts.items()
    ]
    members = scanned.select("doc_id", "place", "chars", "length", inline(array(runs)))
    meets_threshold = (col("lines") == min_lines) | (col("chars") >= min_chars)
    return members.filter(meets_threshold & (col("lines") <= col("length"))).drop(
        "chars", "length"
    )


def _find_duplicate_lines(docs: DataFrame, min_lines: int, min_chars: int) -> DataFrame:
    """Return the positions to remove (``places``) and ``longest_repeat`` in lines per ``doc_id`` with repeats."""
    with Scratch(docs.sparkSession) as scratch:
        suffixes = build_suffix_array(scratch, _assign_repeated_line_ids(scratch, docs))
        members = scratch.store(
            _find_lcp_interval_members(suffixes, min_lines, min_chars)
        )
        first_runs = members.groupBy("lines", "interval").agg(
            F.min(struct("doc_id", "place")).alias("first")
        )
        duplicates = members.join(
            first_runs.select("lines", "first.*"),
            ["doc_id", "place", "lines"],
            "left_anti",
        )
        covered_positions = explode(
            sequence("place", col("place") + col("lines") - 1)
        ).alias("place")

        repeats = suffixes.filter("lcp > 0").select(
            explode(array("doc_id", "other_doc")).alias("doc_id"), "lcp"
        )
        combined = duplicates.select("doc_id", covered_positions).unionByName(
            repeats, allowMissingColumns=True
        )
        aggregates = collect_set("place").alias("places"), F.max("lcp").alias(
            "longest_repeat"
        )
        return hint_shuffle_hash(
            scratch.result(combined.groupBy("doc_id").agg(*aggregates))
        )


def _remove_lines_at(text: Column, positions: Column) -> Column:
    """Remove the non-blank lines at the given positions. A null list leaves the text unchanged."""

    def join_remaining_lines(lines: Column) -> Column:
        indices = sequence(lit(0), size(lines) - 1)
        non_blank_indices = F.filter(indices, lambda i: lines[i].rlike(WORD_PATTERN))
        removed_indices = evaluate_once(
            non_blank_indices, lambda arr: transform(positions, lambda pos: arr[pos])
        )
        return array_join(
            transform(array_except(indices, removed_indices), lambda i: lines[i]), "\n"
        )

    return when(
        array_size(positions) > 0,
        evaluate_once(split(text, "\n"), join_remaining_lines),
    ).otherwise(text)


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Remove each run of lines that has an earlier occurrence, by default including single lines of any length.

    Occurrences are ordered by ``doc_id``, then by start position in the input text. Lines are split on ``\\n``
    and compared by a 128-bit digest. Blank lines are preserved and ignored when matching runs.

    Increase ``min_lines`` to preserve short lines such as closing braces. ``min_chars`` applies only in that
    case: a shorter line is removed only as part of a repeated run of at least ``min_lines`` lines.

    Returns one row per ``doc_id`` with the remaining ``text``, the number of removed lines, the number of
    maximal runs they form, and ``longest_repeat``: the length of the longest run that also occurs elsewhere.

    Null and empty texts are unchanged. Rows with a null id are dropped, rows that share an id are treated as
    one document, and other columns are ignored.
    """
    texts = deduplicate_documents(docs.select("doc_id", "text"))
    positions = col("places")
    run_starts = array_except(positions, transform(positions, lambda pos: pos + 1))
    return texts.join(
        _find_duplicate_lines(texts, min_lines, min_chars), "doc_id", "left"
    ).select(
        "doc_id",
        _remove_lines_at(col("text"), positions).alias("text"),
        zeroifnull(array_size(positions)).cast("long").alias("n_removed"),
        zeroifnull(array_size(run_starts)).cast("long").alias("n_runs"),
        zeroifnull("longest_repeat").cast("long").alias("longest_repeat"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_lines: int = MIN_LINES, min_chars: int = MIN_CHARS
) -> DataFrame:
    """Deduplicate lines as in :func:`remove_repeated_lines`, preserving all input columns.

    A document is dropped if all its non-blank lines are removed. One that had none to begin with is kept.
    """
    unique_docs = deduplicate_documents(docs).alias("own")
    duplicates = _find_duplicate_lines(unique_docs, min_lines, min_chars).alias(
        "copies"
    )
    joined = unique_docs.join(
        duplicates, col("own.doc_id") == col("copies.doc_id"), "left"
    )
    text = col("own.text")
    positions = col("copies.places")
    n_lines = size(F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)))
    remaining = joined.filter(positions.isNull() | (size(positions) < n_lines))
    return remaining.select(
        struct("own.*")
        .withField("text", _remove_lines_at(text, positions))
        .alias("row")
    ).select("row.*")
