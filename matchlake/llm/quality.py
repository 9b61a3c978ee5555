"""Classify document quality with regularised quadratic discriminant analysis (Friedman, 1989).

High-quality documents resemble each other, while low-quality ones vary widely. This is modelled by
one Gaussian per class over a few document features: a narrow one for prose, inside a wide one for
everything else.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from matchlake.llm.arrays import (
    count_per_segment,
    mix64,
    find_run_offsets,
    iter_slices,
    apply_text_udf,
)
from matchlake.llm.examples import MAX_LABELS, sample_labels, probability
from matchlake.llm.words import WordIndex, rolling_hashes

# Byte classes. Non-ASCII bytes are treated as caseless letters.
_CAPITAL, _LETTER, _DIGIT, _STOP, _SHOUT, _SYMBOL, _OTHER = range(7)
_BYTE_CLASSES = np.full(256, _OTHER, np.uint8)
_BYTE_CLASSES[0x80:] = _BYTE_CLASSES[ord("a") : ord("z") + 1] = _LETTER
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = _CAPITAL
_BYTE_CLASSES[list(b"0123456789")] = _DIGIT
_BYTE_CLASSES[list(b".,;:")] = _STOP
_BYTE_CLASSES[list(b"!?")] = _SHOUT
_BYTE_CLASSES[list(b"#$%&*<>[\\]^`{|}~")] = _SYMBOL

# The features, all per-word rates, with their approximate values in ordinary prose.
PRIOR_RATES = {
    "bytes": 5.5,
    "capitals_in_a_row": 0.0,
    "digits": 0.0,
    "stops": 0.15,
    "exclamations": 0.0,
    "symbols": 0.0,
    "short_words": 0.3,
    "words_without_letters": 0.0,
    "stutters": 0.0,
    "repeated_trigrams": 0.0,
}
# Smoothing pseudocount: words added at the prior rates, so that very short texts are not outliers.
_PRIOR_WORDS = 30
# Keeps the covariance positive definite even if a feature is constant.
_MIN_VARIANCE = 1e-4


def compute_document_statistics(texts: pa.Array) -> np.ndarray:
    """Return one row of ``PRIOR_RATES`` features per text, square-rooted to stabilise variance."""
    words = WordIndex(texts)
    byte_classes = _BYTE_CLASSES[words.data]
    hashes = words.hashes()
    lengths = words.ends - words.starts
    has_letter = np.minimum.reduceat(byte_classes, words.starts) <= _LETTER
    is_capital = byte_classes == _CAPITAL
    follows_capital = np.concatenate([[False], is_capital])
    follows_capital[words.offsets] = False

    text_idx, starts = words.windows(2)
    repeated_words = text_idx[hashes[starts] == hashes[starts + 1]]
    text_idx, starts = words.windows(3)
    trigrams = mix64(text_idx.astype(np.uint64)) ^ rolling_hashes(hashes, starts, 3)
    order = np.argsort(trigrams)
    repeated_trigrams = np.delete(
        text_idx[order], find_run_offsets(trigrams[order])[:-1]
    )

    counts = {
        "bytes": np.diff(np.concatenate([[0], np.cumsum(lengths)])[words.bounds]),
        "capitals_in_a_row": count_per_segment(
            is_capital & follows_capital[:-1], words.offsets
        ),
        "digits": count_per_segment(byte_classes == _DIGIT, words.offsets),
        "stops": count_per_segment(byte_classes == _STOP, words.offsets),
        "exclamations": count_per_segment(byte_classes == _SHOUT, words.offsets),
        "symbols": count_per_segment(byte_classes == _SYMBOL, words.offsets),
        "short_words": count_per_segment(has_letter & (lengths <= 3), words.bounds),
        "words_without_letters": count_per_segment(~has_letter, words.bounds),
        "stutters": np.bincount(repeated_words, minlength=len(texts)),
        "repeated_trigrams": np.bincount(repeated_trigrams, minlength=len(texts)),
    }
    smoothed = [
        counts[name] + _PRIOR_WORDS * rate for name, rate in PRIOR_RATES.items()
    ]
    return np.sqrt(np.column_stack(smoothed) / (words.counts + _PRIOR_WORDS)[:, None])


@dataclass(frozen=True)
class QualityModel:
    """One Gaussian per class. Every field's first axis is the label: 0 for low quality, 1 for high."""

    log_priors: np.ndarray
    means: np.ndarray
    # Lower Cholesky factors of the covariances, computed once and shipped with the model.
    factors: np.ndarray

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of high versus low quality, including the class priors."""
        whitened = np.linalg.solve(self.factors, features.T - self.means[:, :, None])
        log_scales = np.log(np.diagonal(self.factors, axis1=1, axis2=2)).sum(axis=1)
        log_prob_low, log_prob_high = (self.log_priors - log_scales)[
            :, None
        ] - np.square(whitened).sum(axis=1) / 2
        return log_prob_high - log_prob_low

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is high quality.

        Null or empty texts are scored at the prior rates.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                probability(self.log_odds(compute_document_statistics(texts)))
            )

        return apply_text_udf(text, score_batch, "double")


def _compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum the outer products of (1, features) per label, giving count, sums and cross products."""
    moments = np.zeros((2, len(PRIOR_RATES) + 1, len(PRIOR_RATES) + 1))
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            features = np.insert(
                compute_document_statistics(batch["text"][row_slice]), 0, 1, axis=1
            )
            for label in (0, 1):
                class_features = features[batch["label"][row_slice].to_numpy() == label]
                moments[label] += class_features.T @ class_features
    yield pa.record_batch({"cell": np.arange(moments.size), "value": moments.ravel()})


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    pooled_rows: float = 10.0,
    sphericity: float = 0.001,
    max_labels: int = MAX_LABELS,
) -> QualityModel:
    """Fit on at most ``max_labels`` rows of ``labels`` (``doc_id``, ``label``: 1 if high quality).

    Each class covariance is shrunk twice: towards the pooled covariance, weighted as
    ``pooled_rows`` extra examples, then by the fraction ``sphericity`` towards a scaled identity
    with the same trace. Duplicate documents count as separate examples. If either class is missing,
    every text's score is the smoothed fraction of positive examples.
    """
    examples = documents.select("doc_id", "text").join(
        sample_labels(labels, max_labels), "doc_id"
    )
    moment_sums = (
        examples.mapInArrow(_compute_moments, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    num_features = len(PRIOR_RATES)
    moments = np.zeros((2, num_features + 1, num_features + 1))
    for flat_idx, value in moment_sums.collect():
        moments.flat[flat_idx] = value

    class_counts = moments[:, :1, :1]
    log_priors = np.log(class_counts.ravel() + 1)
    if not class_counts.all():
        return QualityModel(
            log_priors,
            np.zeros((2, num_features)),
            np.stack([np.eye(num_features)] * 2),
        )
    means = moments[:, :1, 1:] / class_counts
    scatter = moments[:, 1:, 1:] - class_counts * means.transpose(0, 2, 1) * means
    pooled = scatter.sum(axis=0) / class_counts.sum()
    covariances = (scatter + pooled_rows * pooled) / (class_counts + pooled_rows)
    mean_variances = (
        np.trace(covariances, axis1=1, axis2=2)[:, None, None] / num_features
    )
    shrunk = (1 - sphericity) * covariances + (
        sphericity * mean_variances + _MIN_VARIANCE
    ) * np.eye(num_features)
    return QualityModel(log_priors, means[:, 0], np.linalg.cholesky(shrunk))
