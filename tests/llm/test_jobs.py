import random

import pytest

from playledger.llm import bpe, jobs, queries
from playledger.llm.corpus import read
from tests.llm.samples import create_documents_df, generate_text
from tests.support import configured, get_physical_plan


def test_every_job_prints_help(capsys):
    for name in jobs.JOBS:
        with pytest.raises(SystemExit, match="0"):
            jobs.main([name, "--help"])
        assert "--save" in capsys.readouterr().out


def test_job_reads_output_of_previous_job(spark, data_dir, out_dir):
    create_documents_df(
        spark, [(1, "a b c d"), (2, "x a b c"), (3, None)]
    ).write.parquet(f"{data_dir}/documents.parquet")
    with configured(spark, {"spark.sql.session.timeZone": "UTC"}):
        jobs.main(
            [
                "drop_repeated_words",
                data_dir,
                "--width",
                "3",
                "--save",
                f"{out_dir}/documents.parquet",
            ]
        )
        jobs.main(["tokenize", out_dir, "--save", f"{out_dir}/tokens.parquet"])
    decoded_df = read(spark, out_dir, "tokens").select(
        "doc_id", bpe.decode("token_ids", bpe.Tokenizer.load())
    )
    assert sorted(decoded_df.collect()) == [(1, b" d"), (2, b"x "), (3, b"")]


def test_quality_filter_returns_full_rows_without_shuffle(spark, sample_dir):
    filtered_df = jobs.filter_quality(spark, sample_dir)
    assert "Exchange" not in get_physical_plan(filtered_df)
    expected_df = read(spark, sample_dir).join(
        queries.quality_rules(spark, sample_dir).filter("kept"), "doc_id", "semi"
    )
    assert sorted(filtered_df.collect()) == sorted(expected_df.collect())


def test_language_filter_reuses_saved_model_on_unlabelled_corpus(
    spark, data_dir, out_dir
):
    rng = random.Random(1)
    syllables = {"aa": "ka lo mi ne", "cc": "ка ло ми не"}
    rows = [
        (doc_id, generate_text(rng, 30, syllables[lang]), lang)
        for doc_id, lang in enumerate([*syllables] * 20)
    ]
    create_documents_df(
        spark, rows, "doc_id long, text string, lang string"
    ).write.parquet(f"{data_dir}/documents.parquet")
    unlabelled_rows = [(1, generate_text(rng, 30, syllables["cc"])), (2, "日本語")]
    create_documents_df(spark, unlabelled_rows).write.parquet(
        f"{out_dir}/documents.parquet"
    )
    assert (
        jobs.filter_languages(spark, data_dir, model_dir=f"{out_dir}/model").count()
        == 40
    )
    assert [
        row.doc_id
        for row in jobs.filter_languages(
            spark, out_dir, model_dir=f"{out_dir}/model"
        ).collect()
    ] == [1]
