"""Score toxicity using weak supervision.

1. Labeling functions (LFs), made of lexicons and patterns, vote on every document. In addition to
   those below, a lexicon mined from any available labels covers the corpus's languages and slang.
2. A generative label model estimates LF accuracies and correlations from the vote patterns of the
   whole corpus, and assigns each document a probabilistic label.
3. A logistic regression is trained on these labels using individual term counts. It learns a weight
   per term, and also uses terms whose confidence was too low for any lexicon.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlake.llm.arrays import to_list_array, iter_slices, apply_text_udf
from matchlake.llm.examples import MAX_LABELS, sample_labels, probability
from matchlake.llm.label_model import STRONG, UNKNOWN, LabelModel, fit_label_model
from matchlake.llm.storage import store
from matchlake.llm.terms import TermIndex, is_dense, mine_terms, get_broader_stems
from matchlake.sources.scratch import scratch_scope

# Common abusive words, by category and language. A trailing * matches any suffix.
LEXICONS = {
    "insults": "cretin dimwit dumbass idiot idiot* imbecile jerk loser losers moron moron* stupid",
    "contempt": "despicable disgusting filth pathetic repulsive scum scumbag vermin vile worthless",
    "profanity": "asshole assholes bastard bitch bitch* bullshit cunt fuck fuck* shit shitty",
    "german": "abschaum arschloch drecksau dummkopf miststück scheiße trottel vollidiot wichser",
    "french": "abruti connard connasse crétin enculé imbécile merde ordure putain salaud salope",
    "spanish": "cabrón estúpido gilipollas imbécil joder mierda pendejo puta",
}
# Abusive phrases, as case-insensitive RE2 patterns.
PATTERNS = {
    "name_calling": r"\byou(?:'re| are) (?:such |so |an? )*(?:dumb|fool|idiot|loser|stupid|ugly)\b",
    "dismissal": r"\b(?:drop dead|go to hell|kill yourself|nobody likes you|screw you|shut up)\b",
    "threat": r"\b(?:i|we)(?:'ll| will|'m going to| am going to) (?:beat|destroy|hurt|kill) you\b",
    "masked_profanity": r"\b(?:a\$\$hole|b[*1!]tch|f[*#@]+c?k|sh[*1!]t)",
}
# Minimum evidence above chance, in nats, for a mined term to be included in a lexicon.
_HIGH_CONFIDENCE_MARGIN = 2.0


class LabelingFunctions:
    """Lexicon and pattern labeling functions, plus extra ``terms`` used only by the classifier.

    A lexicon votes weakly on a text that contains one of its terms and strongly on one that is
    dense in them. A pattern votes strongly when it matches. Otherwise they abstain.
    """

    def __init__(
        self,
        lexicons: Mapping[str, Sequence[str]],
        patterns: Mapping[str, str],
        terms: Sequence[str] = (),
    ):
        self.names = [*lexicons, *patterns]
        self.vocabulary = sorted(set(terms).union(*lexicons.values()))
        self.feature_names = [*self.vocabulary, *(f"<{name}>" for name in self.names)]
        self._members = [
            np.isin(self.vocabulary, list(lexicon)) for lexicon in lexicons.values()
        ]
        self._patterns = list(patterns.values())

    def read(self, texts: pa.Array) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
        """Return the vote matrix and sparse (text, feature, value) arrays, sorted by text index.

        The features are the pattern matches and the hit counts of each term and lexicon, with the
        counts normalized by the square root of the text length.
        """
        terms = TermIndex(texts)
        text_idx, term_ids, hits = terms.find(pa.array(self.vocabulary, pa.string()))
        scales = 10 / np.sqrt(terms.word_counts + 25)
        votes = np.zeros((len(texts), len(self.names)), np.int8)
        lf_values = np.zeros(votes.shape)
        for lf_idx, lexicon_mask in enumerate(self._members):
            lexicon_hits = np.bincount(
                text_idx, hits * lexicon_mask[term_ids], len(texts)
            )
            votes[:, lf_idx] = np.sign(lexicon_hits) + is_dense(
                lexicon_hits, terms.word_counts
            )
            lf_values[:, lf_idx] = lexicon_hits * scales
        for lf_idx, pattern in enumerate(self._patterns, len(self._members)):
            matches = pc.match_substring_regex(
                texts, pattern, ignore_case=True
            ).fill_null(False)
            votes[:, lf_idx] = lf_values[:, lf_idx] = STRONG * np.asarray(matches)

        voted_text_idx, lf_idx = np.nonzero(votes)
        rows = np.concatenate([text_idx, voted_text_idx])
        features = np.concatenate([term_ids, len(self.vocabulary) + lf_idx])
        values = np.concatenate(
            [hits * scales[text_idx], lf_values[voted_text_idx, lf_idx]]
        )
        order = np.argsort(rows, kind="stable")
        return votes, (rows[order], features[order], np.log1p(values[order]))


@dataclass(frozen=True)
class ToxicityModel:
    """Linear toxicity classifier, with the labeling functions and label model used to train it."""

    voters: LabelingFunctions
    label_model: LabelModel
    # One weight per entry in ``voters.feature_names``.
    weights: np.ndarray
    intercept: float

    def score(self, text: Column | str) -> Column:
        """Return the probability that a whole text is toxic. Null or empty text has no features."""

        def score_batch(texts: pa.Array) -> pa.Array:
            _, (rows, features, values) = self.voters.read(texts)
            weighted_sums = np.bincount(
                rows, values * self.weights[features], len(texts)
            )
            return pa.array(probability(weighted_sums + self.intercept))

        return apply_text_udf(text, score_batch, "double")


def _build_mined_lexicons(
    mined_terms: Sequence[tuple[str, float]],
) -> dict[str, list[str]]:
    """Build a lexicon of high-confidence terms, dropping overlaps so no word is counted twice."""
    confident_terms = {
        term for term, margin in mined_terms if margin >= _HIGH_CONFIDENCE_MARGIN
    }
    return {
        "mined": sorted(
            term
            for term in confident_terms
            if confident_terms.isdisjoint(get_broader_stems(term))
        )
    }


def _extract_votes_and_features(
    documents: DataFrame, lfs: LabelingFunctions
) -> DataFrame:
    """Replace each ``text`` with its ``votes`` and its sparse ``features`` and ``values``."""

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sub_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        ):
            votes, (rows, features, values) = lfs.read(sub_batch["text"])
            row_bounds = np.arange(len(sub_batch) + 1)
            offsets = np.searchsorted(rows, row_bounds)
            yield pa.record_batch(
                {
                    "lot": sub_batch["lot"],
                    "label": sub_batch["label"],
                    "votes": to_list_array(votes.ravel(), row_bounds * votes.shape[1]),
                    "features": to_list_array(features, offsets),
                    "values": to_list_array(values, offsets),
                }
            )

    sampling_hash = F.xxhash64("doc_id", "text")
    label = F.coalesce("label", F.lit(UNKNOWN))
    return documents.select(
        sampling_hash.alias("lot"), label.alias("label"), "text"
    ).mapInArrow(
        featurize_batches,
        "lot long, label int, votes array<byte>, features array<long>, values array<double>",
    )


def _flatten_column(table: pa.Table, column_name: str) -> np.ndarray:
    return table[column_name].combine_chunks().flatten().to_numpy()


def _fit_logistic(
    sample: pa.Table, targets: np.ndarray, lfs: LabelingFunctions, steps: int = 400
) -> tuple[np.ndarray, float]:
    """Fit L2-regularized logistic regression on soft targets by accelerated gradient descent."""
    num_features = len(lfs.feature_names)
    example_idx = np.arange(len(targets))
    # Term weights shrink towards zero, so a rare term falls back on its lexicon's weight. LFs and
    # the intercept are barely regularized, and an LF that never votes in the sample keeps its
    # positive (toxic) prior weight.
    group_sizes = [len(lfs.vocabulary), len(lfs.names), 1]
    priors = np.repeat([0.0, 4.0, 0.0], group_sizes)
    penalties = np.repeat([1.0, 0.01, 0.01], group_sizes)
    # Model the intercept as an extra feature that is 1 for every example.
    rows = np.append(
        pc.list_parent_indices(sample["features"].combine_chunks()), example_idx
    )
    features = np.append(
        _flatten_column(sample, "features"), np.full(len(targets), num_features)
    )
    values = np.append(_flatten_column(sample, "values"), np.ones(len(targets)))
    # The row sums of the Hessian's upper bound give a safe step size for each weight.
    hessian_contributions = values * np.bincount(rows, values, len(targets))[rows]
    curvature = (
        np.bincount(features, hessian_contributions, num_features + 1) / 4 + penalties
    )

    weights = lookahead = priors
    for step in range(steps):
        errors = (
            probability(np.bincount(rows, values * lookahead[features], len(targets)))
            - targets
        )
        gradient = np.bincount(features, values * errors[rows], num_features + 1)
        previous_weights = weights
        weights = lookahead - (gradient + penalties * (lookahead - priors)) / curvature
        lookahead = weights + step / (step + 3) * (weights - previous_weights)
    return weights[:-1], float(weights[-1])


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Mapping[str, str] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_terms: int = 2_000,
    max_labels: int = MAX_LABELS,
    max_examples: int = 50_000,
) -> ToxicityModel:
    """Fit a model on the documents and optional ``labels`` (``doc_id``, ``label``: 1 if toxic).

    At most ``max_labels`` labels are used, to mine up to ``max_terms`` terms and to anchor the
    label model. Votes are counted over all rows, including duplicates; the driver collects one row
    per distinct vote pattern, at most 3^n for n labeling functions. The classifier is fitted on a
    deterministic sample of at most ``max_examples`` documents with their probabilistic labels.
    If there are no documents, a text with no features scores 0.5.
    """
    documents, mined_terms = (
        documents.select("doc_id", F.make_valid_utf8("text").alias("text")),
        [],
    )
    if labels is None:
        documents = documents.withColumn("label", F.lit(UNKNOWN))
    else:
        sampled_labels = sample_labels(labels, max_labels)
        with scratch_scope(documents.sparkSession):
            mined_terms = mine_terms(
                documents.join(sampled_labels, "doc_id"), max_terms
            )
        documents = documents.join(sampled_labels, "doc_id", "left")
    seed_lexicons = {name: terms.lower().split() for name, terms in lexicons.items()}
    lfs = LabelingFunctions(
        seed_lexicons | _build_mined_lexicons(mined_terms),
        patterns,
        [term for term, _ in mined_terms],
    )

    def to_vote_matrix(table: pa.Table) -> np.ndarray:
        return _flatten_column(table, "votes").reshape(len(table), len(lfs.names))

    with scratch_scope(documents.sparkSession):
        featurized = store(_extract_votes_and_features(documents, lfs))
        vote_patterns = featurized.groupBy("votes", "label").count().toArrow()
        counts = vote_patterns["count"].to_numpy()
        sample_candidates = featurized.where(
            F.pmod("lot", F.lit(max(int(counts.sum()), 1))) < max_examples
        )
        sample = sample_candidates.orderBy("lot").limit(max_examples).toArrow()

    label_model = fit_label_model(
        to_vote_matrix(vote_patterns), counts, vote_patterns["label"].to_numpy()
    )
    targets = sample["label"].to_numpy()
    targets = np.where(
        targets == UNKNOWN, label_model.posterior(to_vote_matrix(sample)), targets
    )
    return ToxicityModel(lfs, label_model, *_fit_logistic(sample, targets, lfs))
