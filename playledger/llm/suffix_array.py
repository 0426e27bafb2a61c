"""Build the suffix array and LCP array of many integer sequences using only DataFrame operations.

Prefix doubling (Manber and Myers, 1993) ranks the first 2h symbols of every suffix by the ranks of its two
halves. Only distinct rank pairs are sorted, so a sequence with millions of duplicates is ranked once. A sequence
is finished when h reaches its length. No window frame spans more than one sequence.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_size,
    coalesce,
    col,
    count,
    element_at,
    explode,
    lag,
    last,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    shiftright,
    struct,
    when,
    zeroifnull,
    zip_with,
)

from playledger.llm.corpus import add_global_index
from playledger.sources.workspace import Scratch

_END_SENTINEL = -1


def _sequence_window():
    return Window.partitionBy("doc_id", "sequence").orderBy("place")


def _build_suffixes(symbols: DataFrame) -> DataFrame:
    """Add each symbol's ``sequence`` id, the sequence ``size`` and the suffix ``length``."""
    sequence_id = col("place") - row_number().over(
        Window.partitionBy("doc_id").orderBy("place")
    )
    full_window = _sequence_window().rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lengths = {
        "size": count("*").over(full_window),
        "length": F.max("place").over(full_window) - col("place") + 1,
    }
    return symbols.withColumn("sequence", sequence_id).withColumns(lengths)


def _with_rank_pairs(suffixes: DataFrame, prefix_len: int) -> DataFrame:
    """Add the ranks of each suffix's first ``prefix_len`` symbols (``head``) and next ``prefix_len`` (``tail``)."""
    rank = element_at("ranks", -1)
    return suffixes.withColumns(
        {
            "head": rank,
            "tail": lead(rank, prefix_len, _END_SENTINEL).over(_sequence_window()),
        }
    )


def _rank_by_prefix_doubling(scratch: Scratch, suffixes: DataFrame) -> DataFrame:
    """Extend ``ranks`` to cover each suffix's first 1, 2, 4, ... symbols, up to the sequence size.

    Each rank refines the previous one, so the rank arrays sort in the same order as the suffixes.
    """
    max_size = suffixes.agg(F.max("size")).first()[0] or 0
    finished, prefix_len = [], 1
    while prefix_len < max_size:
        finished.append(suffixes.filter(col("size") <= prefix_len))
        remaining = suffixes.filter(col("size") > prefix_len)
        pairs = remaining.select("head", "tail").distinct().orderBy("head", "tail")
        ranked = remaining.join(
            pairs.withColumn("rank", monotonically_increasing_id()), ["head", "tail"]
        )
        doubled = ranked.withColumn("ranks", array_append("ranks", col("rank"))).drop(
            "rank"
        )
        prefix_len *= 2
        suffixes = scratch.store(_with_rank_pairs(doubled, prefix_len))
    return reduce(DataFrame.unionByName, finished, suffixes).drop(
        "head", "tail", "size"
    )


def _with_previous_suffix(ordered: DataFrame) -> DataFrame:
    """Join each suffix to its predecessor in sort order, adding rank-based LCP bounds and an ``implied`` flag.

    An LCP is implied (reducible) if the two suffixes one symbol to the left are also adjacent and share their
    first symbol. Irreducible LCPs sum to only O(n log n) (Kärkkäinen, Manzini and Puglisi, CPM 2009), so they
    can be computed symbol by symbol.
    """
    suffix_columns = ("doc_id", "place", "length", "ranks")
    previous = ordered.select(
        (col("index") + 1).alias("index"), struct(*suffix_columns).alias("other")
    )
    equal_ranks = zip_with("ranks", "other.ranks", lambda left, right: left == right)
    matching_levels = zeroifnull(
        array_size(F.filter(equal_ranks, lambda is_equal: is_equal))
    )
    mismatch_len = F.pow(lit(2), matching_levels).cast("int")
    min_len = least("length", "other.length")
    paired = ordered.join(previous, "index", "left").withColumns(
        {
            "other_doc": col("other.doc_id"),
            "distance": col("other.place") - col("place"),
            "at_least": least(shiftright(mismatch_len, 1), min_len),
            "at_most": least(mismatch_len - 1, min_len),
        }
    )
    match = when(col("at_least") > 0, struct("other_doc", "distance"))
    is_reducible = coalesce(lag(match).over(_sequence_window()) == match, lit(False))
    return paired.withColumn("implied", is_reducible).drop("other", "ranks")


def _with_lcp(paired: DataFrame) -> DataFrame:
    """Add ``lcp`` by comparing symbols within its bounds or, if implied, as the previous position's LCP minus one."""
    unresolved = paired.filter(~col("implied") & (col("at_least") < col("at_most")))
    probe_position = explode(
        sequence(col("place") + col("at_least"), col("place") + col("at_most") - 1)
    )
    probes = unresolved.select(
        "doc_id", "place", "other_doc", "distance", probe_position.alias("at")
    )
    symbols = paired.select("doc_id", "place", "symbol")
    symbol_pairs = (
        probes.withColumn("other_at", col("at") + col("distance"))
        .join(
            symbols.toDF("other_doc", "other_at", "theirs"), ["other_doc", "other_at"]
        )
        .join(symbols.toDF("doc_id", "at", "ours"), ["doc_id", "at"])
    )
    mismatches = (
        symbol_pairs.filter("ours <> theirs")
        .groupBy("doc_id", "place")
        .agg(F.min("at").alias("at"))
    )

    match_end = when(~col("implied"), coalesce("at", col("place") + col("at_most")))
    lcp = last(match_end, ignorenulls=True).over(_sequence_window()) - col("place")
    with_lcp = paired.join(mismatches, ["doc_id", "place"], "left").withColumn(
        "lcp", lcp
    )
    return with_lcp.drop("at", "at_least", "at_most", "implied", "distance", "sequence")


def build_suffix_array(scratch: Scratch, symbols: DataFrame) -> DataFrame:
    """Sort the suffixes of sequences given as rows of ``doc_id``, ``place`` and a non-negative ``symbol``.

    A sequence is a run of consecutive positions in one document. Each row gets the ``length`` of the suffix
    starting there, its ``index`` and ``chunk`` in the sort order, and its ``lcp`` with the preceding suffix,
    which belongs to ``other_doc``. The result is only valid for the lifetime of ``scratch``.
    """
    suffixes = scratch.store(
        _with_rank_pairs(
            _build_suffixes(symbols).withColumn("ranks", array("symbol")), 1
        )
    )
    ordered = add_global_index(
        scratch,
        _rank_by_prefix_doubling(scratch, suffixes),
        "symbol",
        "ranks",
        "doc_id",
        "place",
    )
    return scratch.store(_with_lcp(scratch.store(_with_previous_suffix(ordered))))
