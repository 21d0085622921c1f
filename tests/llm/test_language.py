"""Tests for language identification. All languages are synthetic."""

import random

import pytest

from martkit.llm.language import LanguageModel
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.tables import create_df

LABELLED_SCHEMA = "lang string, text string"


def generate_text_from_alphabet(alphabet: str, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(60)
    )


def generate_labelled_samples(seeds: range) -> list[tuple[str, str]]:
    """Generate (lang, text) rows. ``b`` uses two scripts, so one centroid would fit it poorly."""
    rows = [("a", generate_text(seed, 60)) for seed in seeds]
    return rows + [
        ("b", generate_text_from_alphabet("stroek" if seed % 2 else "жзиклм", seed))
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def model(session) -> LanguageModel:
    rows = generate_labelled_samples(range(200)) * 2 + [
        (None, "unlabelled"),
        ("c", None),
        ("c", "123"),
    ]
    return LanguageModel.fit(
        create_df(session, rows, LABELLED_SCHEMA), texts_per_language=150
    )


def predict_languages(model: LanguageModel, session, texts: list[str | None]) -> list:
    predictions_df = documents(session, list(enumerate(texts))).select(
        "doc_id", model.identify()
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


def test_identifies_language_of_held_out_texts(model, session):
    languages, texts = zip(*generate_labelled_samples(range(500, 560)))
    predictions = predict_languages(model, session, [text.upper() for text in texts])
    assert set(model.languages) == {"a", "b"}
    assert tuple(prediction.nearest for prediction in predictions) == languages
    assert sum(prediction.lang == "und" for prediction in predictions) <= 6


def test_unknown_language_is_undetermined(model, session):
    (prediction,) = predict_languages(
        model, session, [generate_text_from_alphabet("αβγδεζ", 1)]
    )
    assert prediction.lang == "und" and prediction.nearest in ("a", "b")


def test_nearest_language_is_undetermined_only_for_texts_without_letters(
    model, session
):
    texts = [text for _, text in EDGE_CASE_ROWS] + ["ª"]
    predictions = predict_languages(model, session, texts)
    for text, prediction in zip(texts, predictions, strict=True):
        assert (prediction.nearest == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= prediction.cosine <= 1
    assert predictions[6] == predictions[7] and predictions[14].nearest == "a"


def test_empty_training_set_predicts_undetermined(session, no_docs):
    model = LanguageModel.fit(create_df(session, [], LABELLED_SCHEMA))
    assert predict_languages(model, session, ["word"]) == [("und", "und", 0)]
    assert no_docs.select(model.identify()).isEmpty()
