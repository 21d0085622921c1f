"""Tests for toxicity scoring. The insults are made-up nonsense words."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from martkit.llm.kneser_ney import NgramCounts, LikelihoodRatio
from martkit.llm.toxicity import ToxicityModel
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.tables import create_df

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["zorp", "glurk", "snarfling", "snarflish"]


def generate_toxic_text(seed: int, insults: list[str] = INSULTS) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 120).split()
    for _ in range(3):
        words.insert(rng.randrange(120), rng.choice(insults))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(session) -> ToxicityModel:
    """Fit a model where toxicity comes from either a unigram or a bigram of two benign words."""
    rows = [(n, generate_toxic_text(n, ["wet", "sock"])) for n in range(600)]
    rows += [
        (n, generate_toxic_text(n, INSULTS if n % 2 else ["wet sock"]))
        for n in range(600, 760)
    ]
    labels = [(n, int(n >= 600)) for n, _ in rows] + [
        (0, None),
        (None, 1),
        (600, 0),
        (9999, 1),
    ]
    return ToxicityModel.fit(
        documents(session, rows), create_df(session, labels, LABELS_SCHEMA)
    )


def score_texts(model: ToxicityModel, session, texts: list[str | None]) -> list[float]:
    scored_df = documents(session, list(enumerate(texts))).select(
        "doc_id", model.score()
    )
    return [score for _, score in sorted(scored_df.collect())]


def test_classifies_unseen_texts_by_words_stems_and_bigrams(model, session):
    insult_groups = INSULTS, ["Snarflest!"], ["wet sock"]
    toxic_texts = [
        generate_toxic_text(seed, insult_groups[seed % 3]) for seed in range(1000, 1090)
    ]
    benign_texts = [
        generate_toxic_text(seed, ["wet", "sock", "sock wet"])
        for seed in range(2000, 2200)
    ]
    assert sum(score >= 0.5 for score in score_texts(model, session, toxic_texts)) >= 88
    assert sum(score >= 0.5 for score in score_texts(model, session, benign_texts)) <= 4


def test_edge_cases_are_not_toxic_and_toxic_suffix_is_detected(model, session):
    texts = [text for _, text in EDGE_CASE_ROWS]
    *edge_case_scores, toxic_suffix_score = score_texts(
        model, session, [*texts, texts[14] + " zorp" * 8000]
    )
    assert (
        all(0 <= score < 0.5 for score in edge_case_scores)
        and 0.5 <= toxic_suffix_score <= 1
    )
    assert (
        edge_case_scores[0] == edge_case_scores[1]
        and edge_case_scores[6] == edge_case_scores[7]
    )


def test_benign_words_in_duplicated_toxic_text_are_not_learned_as_toxic(session):
    benign_text = generate_text(999, 400)
    rows = [(n, generate_text(n, 120)) for n in range(400)] + [
        (n, generate_toxic_text(n)) for n in range(400, 450)
    ]
    rows += [(n, f"{benign_text} {n}" + " zorp" * 10) for n in range(450, 490)]
    labels_df = create_df(session, [(n, int(n >= 400)) for n, _ in rows], LABELS_SCHEMA)
    model = ToxicityModel.fit(documents(session, rows), labels_df)
    benign_score, toxic_score = score_texts(model, session, [benign_text, rows[-1][1]])
    assert benign_score < 0.5 <= toxic_score


def test_likelihood_ratio_is_monotonic_in_document_frequency_and_class_symmetric():
    class_skew = np.arange(-12, 13)
    doc_freqs = np.array(
        [np.maximum(-class_skew, 0), np.maximum(class_skew, 0)]
    ) + 1000 * (class_skew == 0)
    tokens = np.arange(1, len(class_skew) + 1)
    totals = doc_freqs.sum(axis=0)
    counts = NgramCounts(
        tokens, doc_freqs, totals, totals, np.zeros(0, int), np.zeros((2, 0), int)
    )
    ratios = LikelihoodRatio.fit(counts, min_evidence=14.0).of(tokens)
    assert (np.diff(ratios) > 0).all()
    assert ratios == pytest.approx(-ratios[::-1], abs=1e-6)


@pytest.mark.parametrize("label", [None, 0, 1])
def test_single_class_or_unlabeled_data_yields_constant_prediction(odd_docs, label):
    labels_df = odd_docs.select("doc_id", F.lit(label).cast("int").alias("toxic"))
    model = ToxicityModel.fit(odd_docs, labels_df)
    assert {score >= 0.5 for (score,) in odd_docs.select(model.score()).collect()} == {
        label == 1
    }


def test_empty_input_returns_no_rows(model, no_docs):
    assert no_docs.select(model.score()).isEmpty()
