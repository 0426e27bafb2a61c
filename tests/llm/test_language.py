import random
import zlib

import numpy as np
import pytest

from playledger.llm import queries
from playledger.llm.corpus import read
from playledger.llm.language import (
    LanguageModel,
    TrainingConfig,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from tests.llm.samples import create_documents_df, generate_text

LABELLED_SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {
    "aa": "ka lo mi ne ru ta",
    "bb": "ka lo mi zü vo wi",
    "cc": "ка ло ми не ру",
}


def make_labelled_rows(seed: int, n_rows: int) -> list[tuple]:
    """Generate very short labelled texts in synthetic languages, two of which share half of their syllables."""
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), k=n_rows)
    return [
        (doc_id, generate_text(rng, rng.randint(1, 2), SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (None, "ne ru", "aa"),
        (0, None, "zz"),
        (0, "123", "zz"),
        (0, "vo wi", None),
    ]
    return train_language_model(
        create_documents_df(
            spark, make_labelled_rows(1, 4_000) + edge_case_rows * 2, LABELLED_SCHEMA
        ),
        TrainingConfig(l1=0.1),
    )


def test_scores_are_calibrated_on_unseen_texts(spark, model):
    rows = make_labelled_rows(2, 2_000)
    predictions = sorted(
        identify_languages(
            create_documents_df(spark, rows, LABELLED_SCHEMA), model
        ).collect()
    )
    is_correct = np.array(
        [
            prediction.lang_pred == lang
            for prediction, (*_, lang) in zip(predictions, rows)
        ]
    )
    scores = np.array([prediction.score for prediction in predictions])
    assert is_correct.mean() > 0.9
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.03)
    assert is_correct[scores < 0.8].mean() < 0.8 < is_correct[scores > 0.95].mean()


def test_l1_penalty_produces_sparse_weights(model):
    assert model.languages == tuple(SYLLABLES)
    assert 0.2 < np.mean(model.weights == 0) < 1


def test_edge_case_texts_have_well_defined_predictions(spark, model):
    long_text = (
        generate_text(random.Random(3), 10, SYLLABLES["aa"])
        + " "
        + generate_text(random.Random(3), 80_000, SYLLABLES["cc"])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ™ ́ 🙂"),
        (4, "日本語"),
        (5, long_text),
        (6, "ZÜVO WIVO"),
        (6, "ZÜVO WIVO"),
    ]
    docs_df = create_documents_df(spark, [*rows, (None, "neru taru")])
    predictions = identify_languages(docs_df, model).orderBy("doc_id").collect()
    assert [prediction.lang_pred for prediction in predictions] == [
        "aa",
        "und",
        "und",
        "und",
        "aa",
        "cc",
        "bb",
        "bb",
    ]
    assert [prediction.score for prediction in predictions[1:5]] == pytest.approx(
        [0, 0, 0, 1 / 3]
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert [row.doc_id for row in filtered_df.orderBy("doc_id").collect()] == [
        None,
        5,
        6,
        6,
    ]


def test_query_is_accurate_on_held_out_sample_documents(spark, sample_dir):
    rows = (
        queries.language_id(spark, sample_dir)
        .join(read(spark, sample_dir), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98


def test_model_trained_without_labels_predicts_undetermined(spark):
    empty_model = train_language_model(create_documents_df(spark, [], LABELLED_SCHEMA))
    docs_df = create_documents_df(spark, [(1, "word"), (2, None)])
    assert sorted(identify_languages(docs_df, empty_model).collect()) == [
        (1, "und", 0.0),
        (2, "und", 0.0),
    ]
    assert [
        row.doc_id for row in filter_by_language_score(docs_df, empty_model).collect()
    ] == [1]
    assert (
        identify_languages(create_documents_df(spark, []), empty_model).collect() == []
    )


def test_two_language_model_rejects_unseen_languages(spark):
    rng = random.Random(4)
    rows = [
        (doc_id, generate_text(rng, 30, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(["aa", "cc"] * 30)
    ]
    docs_df = create_documents_df(
        spark, [*rows, (-1, "日本語", None), (-2, "αβγ δεζ", None)], LABELLED_SCHEMA
    )
    assert sorted(
        row.doc_id
        for row in filter_by_language_score(
            docs_df, train_language_model(docs_df)
        ).collect()
    ) == [*range(60)]


def test_save_and_load_preserves_predictions(spark, model, tmp_path):
    docs_df = create_documents_df(spark, make_labelled_rows(5, 200), LABELLED_SCHEMA)
    for name, original in {
        "trained": model,
        "blank": train_language_model(docs_df.limit(0)),
    }.items():
        original.save(spark, str(tmp_path / name))
        loaded = LanguageModel.load(spark, str(tmp_path / name))
        assert (
            identify_languages(docs_df, loaded).collect()
            == identify_languages(docs_df, original).collect()
        )
