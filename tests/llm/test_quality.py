import random

import numpy as np
import pyarrow as pa
import pytest

from matchlake.llm.examples import sample_labels
from matchlake.llm.quality import (
    PRIOR_RATES,
    compute_document_statistics,
    fit_quality_model,
)
from tests.llm.support import documents, labels, prose, with_clashing_columns
from tests.support import evaluate, rows


def junk(rng: random.Random, count: int) -> str:
    """Generate deliberately low-quality text."""
    text = prose(rng, count)
    return rng.choice(
        [
            text.upper().replace(" ", "! "),
            text.replace(" ", " <|> "),
            " ".join(word for word in text.split()[:5] for _ in range(count // 5)),
            " ".join(str(rng.randrange(10**6)) for _ in range(count)),
        ]
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    targets = [int(rng.random() < 0.7) for _ in range(400)]
    return [
        (prose if target else junk)(rng, rng.randint(20, 300)) for target in targets
    ], targets


@pytest.fixture(scope="module")
def model(spark, corpus):
    texts, targets = corpus
    df = with_clashing_columns(documents(spark, [*enumerate(texts), (None, None)]))
    return fit_quality_model(df, labels(spark, enumerate(targets[:300])))


def test_statistics_match_hand_computed_values():
    statistics = compute_document_statistics(
        pa.array(["A", "OK go go go go! 42 | née.", None])
    )
    counts = np.square(statistics[1]) * (8 + 30) - 30 * np.array(
        list(PRIOR_RATES.values())
    )
    assert dict(zip(PRIOR_RATES, counts.round(6))) == {
        "bytes": 19,
        "capitals_in_a_row": 1,
        "digits": 2,
        "stops": 1,
        "exclamations": 1,
        "symbols": 1,
        "short_words": 5,
        "words_without_letters": 2,
        "stutters": 2,
        "repeated_trigrams": 0,
    }
    assert np.square(statistics[2]) == pytest.approx(list(PRIOR_RATES.values()))


def test_accuracy_on_held_out_documents(spark, corpus, model):
    texts, targets = corpus
    scores = np.array(evaluate(spark, model.score, texts[300:]))
    assert np.mean((scores >= 0.7) == targets[300:]) >= 0.98


def test_log_odds_match_reference_formula(corpus, model):
    features = compute_document_statistics(pa.array(corpus[0][:300]))
    targets = np.array(corpus[1][:300])
    class_samples = [features[targets == target] for target in (0, 1)]
    scatters = [
        np.cov(samples.T, bias=True) * len(samples) for samples in class_samples
    ]
    log_densities = []
    for samples, scatter in zip(class_samples, scatters):
        covariance = (scatter + 10 * sum(scatters) / len(features)) / (
            len(samples) + 10
        )
        covariance = 0.999 * covariance + (
            0.001 * covariance.diagonal().mean() + 1e-4
        ) * np.eye(10)
        centred = features - samples.mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        log_densities.append(
            np.log(len(samples) + 1)
            - (distances + np.linalg.slogdet(covariance)[1]) / 2
        )
    assert model.log_odds(features) == pytest.approx(
        log_densities[1] - log_densities[0], rel=1e-6
    )


def test_scores_edge_case_texts_without_truncating_long_ones(spark, model):
    rng = random.Random(2)
    long_text = prose(rng, 100_000)
    scores = evaluate(
        spark, model.score, [None, "", " ", "x" * 10**6, long_text + " <|>" * 100_000]
    )
    assert scores[0] == scores[1] == scores[2]
    assert all(0 <= score <= 1 for score in scores)
    assert max(scores[3:]) < 0.01


@pytest.mark.parametrize(
    ("marks", "expected"), [([], 0.5), ([1, 1], 0.75), ([0, None], 1 / 3)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, marks, expected):
    df = documents(spark, enumerate(["Some prose.", None][: len(marks)]))
    model = fit_quality_model(df, labels(spark, enumerate(marks)))
    assert evaluate(spark, model.score, ["Any text", "!!!"]) == pytest.approx(
        [expected] * 2
    )


def test_sample_labels_drops_invalid_or_conflicting_labels_and_respects_limit(spark):
    labels_df = labels(
        spark, [(1, 1), (1, 1), (2, 0), (2, None), (3, 0), (3, 1), (4, 7), (None, 1)]
    )
    assert rows(sample_labels(labels_df, 10)) == [(1, 1), (2, 0)]
    assert sample_labels(labels_df, 1).count() == 1
