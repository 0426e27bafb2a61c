import random
from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

import corpus_pipeline
from playledger.llm import bpe
from playledger.sources.workspace import materialize
from tests.llm.samples import create_documents_df, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_inputs(
    spark, data_dir: str, document_rows: list[tuple], benchmark_rows: list[tuple]
) -> None:
    create_documents_df(spark, document_rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(benchmark_rows, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_removes_expected_documents(spark, data_dir):
    rng = random.Random(1)
    footer = generate_text(rng, 20)
    benchmark_text = generate_text(rng, 30)
    original = generate_text(rng, 3_000)
    texts = {
        doc_id: generate_text(
            rng, 80, "ка ло ми не" if doc_id % 2 else "ka lo mi ne ru sé ta vo"
        )
        for doc_id in range(20)
    }
    texts |= {
        20: None,
        21: "12 + 30",
        22: f"{generate_text(rng, 40)}\n{footer}",
        24: footer,
        26: f"{footer}\n{generate_text(rng, 40)}",
    }
    texts |= {
        28: original,
        30: f"{original} more",
        32: f"{generate_text(rng, 50)} {benchmark_text}",
    }
    rows = [
        (doc_id, text, ("aa", "cc")[doc_id % 2], None, len(text or ""))
        for doc_id, text in texts.items()
    ]
    write_inputs(
        spark,
        data_dir,
        [*rows, rows[0], (None, generate_text(rng, 9), None, None, None)],
        [(1, benchmark_text)],
    )

    docs_df, removed_ids_by_stage = (
        spark.read.parquet(f"{data_dir}/documents.parquet"),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, data_dir))
        assert output_df.dtypes == docs_df.dtypes
        removed_ids_by_stage.append(
            {row.doc_id for row in docs_df.collect()}
            - {row.doc_id for row in output_df.collect()}
        )
        docs_df = output_df
    assert removed_ids_by_stage == [{20, 21}, {24, None}, {30}, {32}]
    assert all(row.n_chars == len(row.text) for row in docs_df.collect())

    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, data_dir)
    decoded = tokens_df.select(
        "doc_id", bpe.decode("token_ids", bpe.Tokenizer.load()).cast("string")
    ).collect()
    texts[26] = texts[26].removeprefix(f"{footer}\n")
    assert sorted(decoded) == [
        (doc_id, texts[doc_id]) for doc_id in (*range(20), 22, 26, 28)
    ]


def test_empty_corpus_passes_through_all_stages(spark, data_dir):
    write_inputs(spark, data_dir, [], [])
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_dir, out_dir, monkeypatch
):
    write_inputs(
        spark, data_dir, [(doc_id, "text", None, None, 4) for doc_id in range(3)], []
    )
    calls = []

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("doc_id <> 0")

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        return docs.filter(
            "doc_id <> 1" if len(calls) > 2 else raise_error("stopped").cast("boolean")
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_with_checkpoints(spark, data_dir, out_dir)
    assert [path.name for path in Path(out_dir).iterdir() if path.is_dir()] == [
        "first.parquet"
    ]

    assert [
        row.doc_id
        for row in corpus_pipeline.run_with_checkpoints(
            spark, data_dir, out_dir
        ).collect()
    ] == [2]
    assert calls == ["first", "second", "second"]
    report_df = corpus_pipeline.get_removal_report(spark, data_dir, out_dir)
    assert sorted(report_df.collect()) == [(0, "first"), (1, "second"), (2, None)]

    write_inputs(spark, f"{data_dir}/other", [], [])
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run_with_checkpoints(spark, f"{data_dir}/other", out_dir)
