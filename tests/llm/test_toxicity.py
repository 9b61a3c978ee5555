"""All toxic content in these tests is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from matchlake.llm.label_model import STRONG, UNKNOWN, fit_label_model
from matchlake.llm.terms import mine_terms
from matchlake.llm.toxicity import PATTERNS, LabelingFunctions, fit_toxicity_model
from tests.llm.support import documents, labels, prose, with_clashing_columns, words
from tests.support import evaluate

KNOWN_TOXIC_WORDS = ["idiot", "Moron!", "pathetic", "scum"]
SYNTHETIC_TOXIC_WORDS = [f"grök{suffix}" for suffix in "a en ix or ul ys".split()] + [
    "zyx"
]


def make_corpus(toxic_words: list[str]) -> tuple[list[str], list[int]]:
    rng = random.Random(1)
    texts = []
    targets = [int(rng.random() < 0.2) for _ in range(600)]
    for target in targets:
        tokens = prose(rng, rng.randint(10, 300)).split()
        for _ in range(target * (2 + len(tokens) // 60)):
            tokens.insert(rng.randrange(len(tokens)), rng.choice(toxic_words))
        texts.append(" ".join(tokens))
    return texts, targets


def test_label_model_estimates_accuracies_and_discounts_correlated_votes():
    rng = np.random.default_rng(1)
    targets = rng.random(200_000) < 0.2
    tpr = np.array([0.8, 0.7, 0.6, 0.5])
    fpr = np.array([0.02, 0.05, 0.01, 0.3])
    fired = rng.random((len(targets), 4)) < np.where(targets[:, None], tpr, fpr)
    votes = STRONG * np.column_stack(
        [fired, fired[:, 3] ^ (rng.random(len(targets)) < 0.02)]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(patterns, counts, np.full(len(counts), UNKNOWN))

    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.accuracies == pytest.approx(
        [targets[col > 0].mean() for col in votes.T], abs=0.04
    )
    assert model.parents[4] == 3 or model.parents[3] == 4
    assert model.dependence[3, 4] > 20 * model.dependence[0, 1]
    odds = np.where(patterns[:, :4], tpr / fpr, (1 - tpr) / (1 - fpr))
    odds = odds.prod(axis=1) / 4
    assert (
        np.average(abs(model.posterior(patterns) - odds / (1 + odds)), weights=counts)
        < 0.02
    )


def test_labeling_functions_return_expected_votes():
    labelers = LabelingFunctions(
        {"words": ["jerk"], "stems": ["grök*"]}, {"threat": PATTERNS["threat"]}
    )
    texts = [
        None,
        "jerky grök",
        "“JERK”, jerk",
        "jerk jerk " + "a " * 600,
        "GRÖKen. I'll hurt you",
    ]
    assert labelers.read(pa.array(texts))[0].tolist() == [
        [0, 0, 0],
        [0, 0, 0],
        [2, 0, 0],
        [1, 0, 0],
        [0, 1, 2],
    ]


def test_learns_known_toxic_words_without_labels(spark):
    texts, targets = make_corpus(KNOWN_TOXIC_WORDS)
    model = fit_toxicity_model(documents(spark, enumerate(texts[:400])))
    scores = np.array(evaluate(spark, model.score, texts[400:]))
    assert np.mean((scores >= 0.7) == targets[400:]) >= 0.97


def test_learns_unknown_toxic_words_from_partial_labels_with_edge_case_rows(spark):
    texts, targets = make_corpus(SYNTHETIC_TOXIC_WORDS)
    edge_cases = [
        (None, texts[0]),
        (1, texts[1]),
        (900, None),
        (901, ""),
        (902, "x" * 10**6),
    ]
    df = with_clashing_columns(documents(spark, [*enumerate(texts), *edge_cases]))
    model = fit_toxicity_model(
        df, labels(spark, [*enumerate(targets[:250]), (900, 0), (901, 1)])
    )
    assert {"grök*", "zyx"} <= set(model.voters.vocabulary)
    scores = np.array(evaluate(spark, model.score, texts[250:]))
    assert np.mean((scores >= 0.7) == targets[250:]) >= 0.98

    long_text = prose(random.Random(2), 100_000)
    *clean, toxic = evaluate(
        spark, model.score, [None, "", long_text, long_text + " grökt" * 2_000]
    )
    assert max(clean) < 0.3 and toxic > 0.9


def test_term_mining_ignores_words_from_near_duplicate_documents(spark):
    rng = random.Random(3)
    texts, targets = make_corpus(["zyx"])
    duplicated_text = " ".join(words(rng, 300))
    texts += [f"{duplicated_text} {word}" for word in words(rng, 60)]
    labeled_df = documents(spark, enumerate(texts)).join(
        labels(spark, enumerate(targets + [1] * 60)), "doc_id"
    )
    assert [term for term, margin in mine_terms(labeled_df, 100) if margin > 3] == [
        "zyx"
    ]


def test_empty_corpus_yields_neutral_scores(spark):
    model = fit_toxicity_model(documents(spark, []), labels(spark, []))
    assert evaluate(spark, model.score, ["any text", None]) == [0.5, 0.5]
