import os
import random

import pytest

import corpus_pipeline
from playledger.llm import queries
from playledger.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from playledger.llm.suffix_array import build_suffix_array
from playledger.sources.workspace import Scratch
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    with_edge_case_ids,
    split_words,
)


def shared(one: list, other: list) -> int:
    return len(os.path.commonprefix([one, other]))


def brute_force_dedup(texts: dict, min_lines: int, min_chars: int) -> list[tuple]:
    lines = {doc_id: (texts[doc_id] or "").split("\n") for doc_id in sorted(texts)}
    nonblank_indices = {
        doc_id: [i for i, line in enumerate(doc_lines) if split_words(line)]
        for doc_id, doc_lines in lines.items()
    }
    suffixes = {
        (doc_id, pos): [lines[doc_id][i] for i in line_indices[pos:]]
        for doc_id, line_indices in nonblank_indices.items()
        for pos in range(len(line_indices))
    }
    results = []
    for doc_id, line_indices in nonblank_indices.items():
        removed_positions, longest_match = set(), 0
        for pos in range(len(line_indices)):
            suffix = suffixes[doc_id, pos]
            match_lengths = {
                key: shared(suffix, other)
                for key, other in suffixes.items()
                if key != (doc_id, pos)
            }
            run_length = max(
                (
                    length
                    for key, length in match_lengths.items()
                    if key < (doc_id, pos)
                ),
                default=0,
            )
            if run_length >= min_lines:
                removed_positions.update(range(pos, pos + run_length))
            elif run_length and len(suffix[0]) >= min_chars:
                removed_positions.add(pos)
            longest_match = max(longest_match, *match_lengths.values())
        removed_line_indices = {line_indices[pos] for pos in removed_positions}
        text = texts[doc_id] and "\n".join(
            line
            for i, line in enumerate(lines[doc_id])
            if i not in removed_line_indices
        )
        results.append(
            (
                doc_id,
                text,
                len(removed_positions),
                sum(pos - 1 not in removed_positions for pos in removed_positions),
                longest_match,
            )
        )
    return results


@pytest.mark.usefixtures("many_tasks")
def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = random.Random(2)
    sequences = [rng.choices([0, 0, 0, 5, 9], k=rng.randint(1, 30)) for _ in range(25)]
    sequences += [sequences[0], sequences[1][2:], [5] * 32, [0, 9] * 11]
    rows = [
        (doc_id, pos, symbol)
        for doc_id, sequence in enumerate(sequences)
        for pos, symbol in enumerate(sequence)
    ]
    with Scratch(spark) as scratch:
        symbols_df = spark.createDataFrame(rows, "doc_id long, place int, symbol long")
        actual = build_suffix_array(scratch, symbols_df).orderBy("index").collect()
    suffixes = [sequences[row.doc_id][row.place :] for row in actual]
    assert [row["index"] for row in actual] == list(range(len(rows)))
    assert suffixes == sorted(sequences[doc_id][pos:] for doc_id, pos, _ in rows)
    assert [row.lcp for row in actual] == list(map(shared, [[], *suffixes], suffixes))


@pytest.mark.usefixtures("many_tasks")
def test_matches_brute_force(spark):
    rng = random.Random(3)
    line_pool = [
        "{",
        "}",
        "end",
        "end\r",
        "",
        " ",
        "a rather long line",
        "another long line",
    ]
    texts = [
        "\n".join(rng.choices([*line_pool, f"own {n}"], k=rng.randint(1, 16)))
        for n in range(50)
    ]
    texts += [
        texts[0],
        "x\n" * 14,
        "long " * 200_000,
        "long " * 200_000,
        *EDGE_CASE_TEXTS,
    ]
    texts = dict(zip(rng.sample(range(-20, 500), len(texts)), texts))
    cleaned_df = remove_repeated_lines(
        create_documents_df(spark, with_edge_case_ids(texts)), min_lines=3, min_chars=15
    )
    assert sorted(map(tuple, cleaned_df.collect())) == brute_force_dedup(texts, 3, 15)
    assert "Python" not in cleaned_df._jdf.queryExecution().executedPlan().toString()


def test_drops_repeated_lines_and_documents_left_empty(spark):
    banner = "=" * 50
    rows = [
        (1, f"a\nb\n{banner}"),
        (2, "c\na\n\nb\nd"),
        (3, "a\ne"),
        (4, banner),
        (5, None),
        (6, f"f\n{banner}"),
    ]
    docs_df = create_documents_df(spark, rows)
    cleaned_df = drop_repeated_lines(docs_df)
    assert cleaned_df.columns == docs_df.columns
    actual = sorted((row.doc_id, row.text) for row in cleaned_df.collect())
    assert actual == [rows[0], (2, "c\n\nd"), (3, "e"), rows[4], (6, "f")]


def test_keeps_only_first_occurrence_of_single_short_line(spark, data_dir):
    # Synthetic test data.
    texts = {
        1: "one\nRead more.\n}",
        2: "Read more.\ntwo\n}",
        3: "x\nthree\n\nx",
        4: "Read more.",
    }
    docs_df = create_documents_df(spark, list(texts.items()))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    assert sorted(
        map(tuple, queries.repeated_lines(spark, data_dir).collect())
    ) == brute_force_dedup(texts, 1, 0)
    cleaned_df = corpus_pipeline.drop_repeated_lines(spark, docs_df, data_dir).select(
        "doc_id", "text"
    )
    assert sorted(cleaned_df.collect()) == [
        (1, texts[1]),
        (2, "two"),
        (3, "x\nthree\n"),
    ]


def test_empty_table(spark):
    assert remove_repeated_lines(create_documents_df(spark, [])).collect() == []
