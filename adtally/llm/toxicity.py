"""Toxicity scoring with weak supervision.

Cheap labelling functions vote on every document: fixed word lists, regex patterns, and lexicons
mined from a small labelled set, in whichever languages it contains. A label model estimates their
reliability from their agreement across the corpus. Its posteriors serve as soft labels to train a
linear classifier on a sample, which also learns terms that no labelling function covers.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col

from adtally.llm.batches import make_text_udf
from adtally.llm.corpus import ScratchSpace, sample_labelled_documents
from adtally.llm.hashing import SortedHashIndex
from adtally.llm.label_model import LabelModel
from adtally.llm.terms import (
    MAX_TERM_COUNT,
    STEM_LENGTHS,
    WHOLE_WORD,
    TermCountMatrix,
    select_covering_lexicon,
    select_discriminative_terms,
    hash_word_terms,
)

THRESHOLD = 0.7

# Common abusive words in English.
WORD_LISTS = {
    "insults": (
        "cretin",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "vermin",
        "worthless",
    ),
    "profanity": (
        "asshole",
        "bastard",
        "bitch",
        "bullshit",
        "crap",
        "fuck",
        "fucking",
        "shit",
    ),
}
# Regex patterns for hostile language, in RE2 syntax.
PATTERNS = {
    "threat": r"(?i)\b(kill yourself|drop dead|go to hell|shut up|hate you)\b",
    "name-calling": r"(?i)\byou(['’]re| are) (such an?|so|nothing but)\b",
    "masked word": r"[A-Za-z][*#@$%!]{2,}[A-Za-z]",
    "shouting": r"[A-Z]{4,}!{2,}",
}

_MINED_LEXICON_KINDS = {
    "mined words": (WHOLE_WORD,),
    "mined short stems": STEM_LENGTHS[:2],
    "mined long stems": STEM_LENGTHS[2:],
    "mined terms": (WHOLE_WORD, *STEM_LENGTHS),
}
# Distinct vote combinations are collected to the driver, so this limit must stay small.
_MAX_LABELLING_FUNCTIONS = 22
_STEPS, _STEP_SIZE, _SPARSITY = 500, 1.0, 1.0


@dataclass(frozen=True)
class LabellingFunctions:
    """Lexicon and regex labelling functions.

    Each lexicon is a mask over ``terms`` and votes toxic when a text reaches a minimum match count.
    """

    terms: np.ndarray
    lexicons: Mapping[str, np.ndarray]
    quorums: Sequence[tuple[str, int]]
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        """The labelling function names, in vote order."""
        return [
            *(f"{name} >= {min_hits}" for name, min_hits in self.quorums),
            *self.patterns,
        ]

    def ballots(self, texts: pa.Array) -> pa.Array:
        """Return each text's votes as an integer bitmask."""
        term_counts = TermCountMatrix.in_texts(texts, SortedHashIndex(self.terms))
        votes = [
            term_counts.totals(self.lexicons[name]) >= min_hits
            for name, min_hits in self.quorums
        ]
        for pattern in self.patterns.values():
            matches = pc.match_substring_regex(texts, pattern).fill_null(False)
            votes.append(matches.to_numpy(zero_copy_only=False))
        return pa.array(2 ** np.arange(len(votes)) @ np.array(votes))

    def votes(self, vote_masks: np.ndarray) -> np.ndarray:
        """Unpack vote bitmasks into a binary matrix with one row per mask."""
        return np.c_[vote_masks] >> np.arange(len(self.names)) & 1


@dataclass(frozen=True)
class LinearClassifier:
    """Logistic regression on term counts."""

    terms: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> pa.Array:
        """Return each text's probability of being toxic."""
        term_counts = TermCountMatrix.in_texts(texts, SortedHashIndex(self.terms))
        return pa.array(_logistic(term_counts.totals(self.weights) + self.bias))


@dataclass(frozen=True)
class ToxicityModel:
    """The toxicity classifier, with the labelling functions and label model used to train it."""

    voters: LabellingFunctions
    label_model: LabelModel
    classifier: LinearClassifier


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    word_lists: Mapping[str, Sequence[str]] = WORD_LISTS,
    patterns: Mapping[str, str] = PATTERNS,
    sample_size: int = 10_000,
    max_terms: int = 4096,
) -> ToxicityModel:
    """Fit a toxicity model on ``docs`` and ``labels`` (``doc_id`` and ``label``, where 1 is toxic).

    The label model is fitted on all documents. Lexicons are mined from at most ``sample_size``
    labelled documents, and the classifier is fitted on at most ``sample_size`` documents, labelled
    or not; each step selects at most ``max_terms`` terms. Null labels are ignored. Without labels,
    only the word lists and patterns vote.
    """
    labels = (
        labels.where("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    with ScratchSpace(docs.sparkSession, "toxicity") as scratch:
        labelled_docs = scratch.materialize(
            sample_labelled_documents(docs, labels, sample_size)
        )
        labelling_fns = _build_labelling_functions(
            labelled_docs, word_lists, patterns, max_terms
        )

        vote_mask = make_text_udf(labelling_fns.ballots, "long")("text").alias("ballot")
        # Pre-aggregate before the join to avoid skew from heavily repeated ids, such as null.
        doc_votes = docs.select("doc_id", vote_mask).groupBy("doc_id", "ballot").count()
        votes_with_labels = scratch.materialize(
            doc_votes.join(labels, "doc_id", "left")
        )
        vote_counts = (
            votes_with_labels.groupBy("ballot", "label").sum("count").toArrow()
        )
        vote_counts = vote_counts.sort_by(
            [("ballot", "ascending"), ("label", "ascending")]
        )
        vote_masks, gold_labels, counts = (
            column.to_numpy() for column in vote_counts.columns
        )
        label_model = LabelModel.fit(
            labelling_fns.votes(vote_masks), counts, gold_labels.astype(float)
        )

        def predict_posterior(masks: pa.Array) -> pa.Array:
            return pa.array(
                label_model.posterior(labelling_fns.votes(masks.to_numpy()))
            )

        soft_label = coalesce("label", arrow_udf(predict_posterior, "double")("ballot"))
        train_docs = sample_labelled_documents(
            docs,
            votes_with_labels.select("doc_id", soft_label.alias("label")),
            sample_size,
        )
        classifier = _fit_classifier(
            scratch.materialize(train_docs), labelling_fns, max_terms
        )
    return ToxicityModel(labelling_fns, label_model, classifier)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score reaches the threshold, else 0).

    Scores depend only on each document's full text, so no shuffle is needed. Null or empty text
    gets the lowest score.
    """
    scored = docs.withColumn(
        "score", make_text_udf(model.classifier.scores, "double")("text")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _build_labelling_functions(
    labelled_docs: DataFrame,
    word_lists: Mapping[str, Sequence[str]],
    patterns: Mapping[str, str],
    max_terms: int,
) -> LabellingFunctions:
    thresholds = [(name, 1) for name in word_lists]
    thresholds += [
        (name, hits + 1)
        for name in _MINED_LEXICON_KINDS
        for hits in range(MAX_TERM_COUNT)
    ]
    if len(thresholds) + len(patterns) > _MAX_LABELLING_FUNCTIONS:
        raise ValueError(f"there may be at most {_MAX_LABELLING_FUNCTIONS} voters")
    terms_by_lexicon = {
        name: hash_word_terms(words) for name, words in word_lists.items()
    }
    candidates, kinds = select_discriminative_terms(labelled_docs, max_terms)
    term_counts, labels = TermCountMatrix.collect(
        labelled_docs, SortedHashIndex(candidates)
    )
    for name, allowed_kinds in _MINED_LEXICON_KINDS.items():
        terms_by_lexicon[name] = candidates[
            select_covering_lexicon(term_counts, labels, np.isin(kinds, allowed_kinds))
        ]
    terms = np.unique(np.concatenate(list(terms_by_lexicon.values())))
    lexicons = {
        name: np.isin(terms, hashes) for name, hashes in terms_by_lexicon.items()
    }
    return LabellingFunctions(terms, lexicons, thresholds, dict(patterns))


def _fit_classifier(
    train_docs: DataFrame, labelling_fns: LabellingFunctions, max_terms: int
) -> LinearClassifier:
    """Minimize log loss with AdaGrad, using L1-regularized, non-negative weights.

    A term's effective weight is its own weight plus those of its lexicons, so a lexicon term
    contributes even if it is absent from the training sample.
    """
    terms = np.union1d(
        select_discriminative_terms(train_docs, max_terms)[0], labelling_fns.terms
    )
    term_counts, soft_labels = TermCountMatrix.collect(
        train_docs, SortedHashIndex(terms)
    )
    lexicon_masks = np.array(
        [
            np.isin(terms, labelling_fns.terms[mask])
            for mask in labelling_fns.lexicons.values()
        ]
    )
    split_indices = [1, 1 + len(lexicon_masks)]
    parameters = np.zeros(1 + len(lexicon_masks) + len(terms))
    bias, lexicon_weights, term_weights = np.split(parameters, split_indices)
    bias += np.log((soft_labels.sum() + 0.1) / ((1 - soft_labels).sum() + 1))
    squared_grad_sums = np.full(len(parameters), 1.0)
    for _ in range(_STEPS):
        errors = (
            _logistic(
                term_counts.totals(term_weights + lexicon_weights @ lexicon_masks)
                + bias
            )
            - soft_labels
        )
        term_grads = np.bincount(
            term_counts.term, errors[term_counts.text] * term_counts.times, len(terms)
        )
        grads = np.concatenate(
            [
                [errors.sum()],
                lexicon_masks @ term_grads + _SPARSITY,
                term_grads + _SPARSITY,
            ]
        )
        squared_grad_sums += grads**2
        parameters -= _STEP_SIZE * grads / np.sqrt(squared_grad_sums)
        parameters[1:] = np.maximum(parameters[1:], 0)
    return LinearClassifier(
        terms, term_weights + lexicon_weights @ lexicon_masks, float(bias[0])
    )


def _logistic(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
