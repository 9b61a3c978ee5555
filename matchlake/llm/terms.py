"""Count lexicon terms in texts and mine new terms from labelled examples.

A term is either a lowercase word or a stem such as ``idiot*``, which matches every longer word with
that prefix.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.arrays import (
    to_binary_array,
    get_bytes_and_offsets,
    iter_slices,
    apply_text_udf,
)
from matchlake.llm.storage import compact, store
from matchlake.llm.words import WordIndex

STEM_LENGTHS = range(3, 9)
_PUNCTUATION_TO_SPACE = np.arange(256, dtype=np.uint8)
_PUNCTUATION_TO_SPACE[list(string.punctuation.encode())] = ord(" ")
_OTHER_PUNCTUATION = "¡«»¿–—‘’‚“”„…‹›、。！，？"
_TERM_COUNT_COLUMNS = ["term", "holding", "holding_marked", "dense", "dense_marked"]
# Counted as a term present in every text, which gives the base rate in the same pass.
_WILDCARD_TERM = "*"


def is_dense(hits: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
    """Check whether the hit count is high for the text length: 2 in 320 words, 4 in 1,280, etc."""
    return (hits >= 2) & (80 * hits**2 >= word_counts)


def get_broader_stems(term: str) -> list[str]:
    """Return the shorter stems that match every word matched by ``term``."""
    return [
        f"{term[:length]}*" for length in STEM_LENGTHS if length < len(term.rstrip("*"))
    ]


class TermIndex:
    """Term index over a text column. Each distinct word is processed only once."""

    def __init__(self, texts: pa.Array):
        data, offsets = get_bytes_and_offsets(texts)
        words = WordIndex(to_binary_array(_PUNCTUATION_TO_SPACE[data], offsets))
        untrimmed_words = to_binary_array(
            words.data, np.append(words.starts, len(words.data))
        ).view(pa.string())
        encoded = pc.ascii_rtrim_whitespace(untrimmed_words).dictionary_encode()
        self.word_counts = words.counts
        self._texts = np.repeat(np.arange(len(texts)), words.counts)
        self._codes = encoded.indices.to_numpy()
        self._words = pc.utf8_lower(
            pc.utf8_trim(encoded.dictionary, _OTHER_PUNCTUATION)
        )

    def forms(self) -> Iterator[pa.Array]:
        """Yield the distinct words, then their stems of each length (null for too-short words)."""
        yield self._words
        lengths = pc.utf8_length(self._words)
        for length in STEM_LENGTHS:
            longer_words = pc.if_else(pc.greater(lengths, length), self._words, None)
            yield pc.utf8_replace_slice(longer_words, length, 2**31 - 1, "*")

    def count(self, term_ids: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (text index, term id, hit count), given a term id or null per distinct word."""
        term_ids = term_ids.fill_null(-1).to_numpy()[self._codes]
        matched_idx = np.flatnonzero(term_ids >= 0)
        pairs, hits = np.unique(
            self._texts[matched_idx] << 32 | term_ids[matched_idx], return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, hits

    def find(self, vocabulary: pa.Array) -> tuple[np.ndarray, ...]:
        """Return (text index, vocabulary index, hit count) for the vocabulary terms that occur."""
        matches = [self.count(pc.index_in(form, vocabulary)) for form in self.forms()]
        return tuple(map(np.concatenate, zip(*matches)))


def _compute_minhash(texts: pa.Array) -> pa.Array:
    """Compute one MinHash value per text. Near-duplicates usually share the same value."""
    text_idx, hashes = WordIndex(texts).shingles(5)
    starts = np.searchsorted(text_idx, np.arange(len(texts)))
    return pa.array(np.minimum.reduceat(hashes, starts).view(np.int64))


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the texts that contain each term and those dense in it, overall and with label 1."""
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            terms = TermIndex(batch["text"][row_slice])
            labels = batch["label"][row_slice].to_numpy() == 1
            yield pa.record_batch(
                [[_WILDCARD_TERM], [len(labels)], [labels.sum()], [0], [0]],
                _TERM_COUNT_COLUMNS,
            )
            for form in terms.forms():
                encoded = form.dictionary_encode()
                text_idx, term_ids, hits = terms.count(encoded.indices)
                positive_mask, dense_mask = labels[text_idx], is_dense(
                    hits, terms.word_counts[text_idx]
                )
                counts = [
                    np.bincount(subset, minlength=len(encoded.dictionary))
                    for subset in (
                        term_ids,
                        term_ids[positive_mask],
                        term_ids[dense_mask],
                        term_ids[dense_mask & positive_mask],
                    )
                ]
                yield pa.record_batch(
                    [encoded.dictionary, *counts], _TERM_COUNT_COLUMNS
                )


def _log_likelihood_ratio(texts: str, base_rate: float) -> Column:
    """Return the log-likelihood ratio of a subset's positive (label 1) rate against the base rate.

    ``texts`` names the subset's count column. The result is zero unless the positive rate is at
    least halfway from the base rate to 1.
    """
    positives = F.col(f"{texts}_marked")
    negatives = F.col(texts) - F.col(f"{texts}_marked")
    positive_rate = F.try_divide(positives, F.col(texts))
    negative_llr = F.when(
        negatives > 0, negatives * F.log((1 - positive_rate) / (1 - base_rate))
    ).otherwise(0)
    llr = positives * F.log(positive_rate / base_rate) + negative_llr
    return F.when(positive_rate >= (1 + base_rate) / 2, llr).otherwise(0.0)


def prune_redundant_stems(margins: dict[str, float]) -> list[tuple[str, float]]:
    """Drop stems that add little evidence over a narrower term, as they only add false matches."""
    redundant_stems = {
        stem
        for term, margin in margins.items()
        for stem in get_broader_stems(term)
        if margins.get(stem, 0) < margin + 1
    }
    return [
        (term, margin)
        for term, margin in margins.items()
        if term not in redundant_stems
    ]


def mine_terms(examples: DataFrame, max_terms: int) -> list[tuple[str, float]]:
    """Return the terms in the examples' ``text`` that best predict ``label`` 1, with their margins.

    Near-duplicates count as one example; otherwise every rare word in a heavily duplicated text
    would look predictive. Rarer terms need more evidence, because there are more of them to score
    well by chance. To correct for these multiple comparisons, the margin is the evidence in excess
    of the best score expected by chance among terms of similar frequency.
    """
    minhash = apply_text_udf("text", _compute_minhash, "long")
    duplicate_groups = examples.withColumn("family", minhash).groupBy("family", "label")
    deduplicated = duplicate_groups.agg(F.min("text").alias("text"))
    schema = "term string, " + ", ".join(
        f"{name} long" for name in _TERM_COUNT_COLUMNS[1:]
    )
    counts = (
        deduplicated.mapInArrow(_count_terms, schema)
        .groupBy("term")
        .sum()
        .toDF(*_TERM_COUNT_COLUMNS)
    )
    counts = store(compact(counts.where("holding > 1")))
    totals = counts.where(F.col("term") == _WILDCARD_TERM).first()
    base_rate = totals["holding_marked"] / totals["holding"] if totals else 0
    if base_rate in (0, 1):
        return []

    margins = []
    for count_column in ("holding", "dense"):
        frequency_bin = F.floor(F.log2(F.col(count_column) + 1))
        terms_per_bin = dict(counts.groupBy(frequency_bin).count().collect())
        corrections = F.lit(
            np.log1p([terms_per_bin.get(bin_idx, 0) for bin_idx in range(64)])
        )
        margins.append(
            _log_likelihood_ratio(count_column, base_rate)
            - corrections[frequency_bin.cast("int")]
        )
    scored_terms = counts.select("term", F.greatest(*margins).alias("margin")).where(
        "margin > 0"
    )
    return prune_redundant_stems(
        dict(scored_terms.orderBy(F.desc("margin"), "term").take(max_terms))
    )
