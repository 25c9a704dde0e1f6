"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Only positive labels are used: a linear model over the presence of words is
trained with the non-negative positive-unlabelled risk, which takes the toxic
share of the unlabelled sample (the class prior) off its apparent errors and
never lets the estimated risk of the negatives fall below zero. The model's
margins become probabilities by the same prior: among texts of like margin, the
toxic share is the prior times how much likelier toxic texts are to reach it.

Texts are scored whole. Null and empty texts hold no words and get the model's
lowest score. Without any positive example every text scores the class prior.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from ledgerline.llm.quality_kernel import isotonic
from ledgerline.llm.samples import sample_ids
from ledgerline.llm.word_hash import word_hashes

#: Most documents of each kind that training reads.
TOXIC_DOCUMENTS = 4000
UNLABELLED_DOCUMENTS = 8000
MAX_WORDS = 1000
MIN_DOCUMENTS = 5
MIN_DEVIATION = 4.0
_PUNCTUATION = str.maketrans(dict.fromkeys(".,;:!?\"'()[]{}<>*#%&$|/\\_-", " "))


def distinct_words(text: str | None) -> np.ndarray:
    """Sorted hashes of a text's different words, without punctuation."""
    return np.unique(word_hashes((text or "").translate(_PUNCTUATION)))


@dataclass(frozen=True)
class ToxicityModel:
    words: np.ndarray  # sorted hashes
    weights: np.ndarray
    #: Margins from which each of the rising probabilities holds.
    steps: np.ndarray
    levels: np.ndarray

    def score(self, text: str | None) -> float:
        own = distinct_words(text)
        place = np.searchsorted(self.words, own).clip(max=max(0, len(self.words) - 1))
        z = 0.0
        if len(self.words) and len(own):
            z += self.weights[place[self.words[place] == own]].sum()
        return float(self.levels[max(0, np.searchsorted(self.steps, z + 1e-6, side="right") - 1)])


def fit_nonnegative_pu(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, rounds: int = 600, rate: float = 0.05, decay: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the class-prior-corrected logistic risk
    prior * R+(P) + max(0, R-(U) - prior * R-(P)), by Adam. While the second
    term is negative its gradient is reversed, which undoes the overfit."""
    rows = [np.hstack([x, np.ones((len(x), 1), x.dtype)]) for x in (positive, unlabelled)]
    theta = np.zeros(rows[0].shape[1])
    theta[-1] = np.log(prior / (1 - prior))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        p, u = (x @ theta.astype(x.dtype) for x in rows)
        sp, su = 1 / (1 + np.exp(-p)), 1 / (1 + np.exp(-u))
        negative_risk = np.logaddexp(0, u).mean() - prior * np.logaddexp(0, p).mean()
        as_positive = prior * rows[0].T @ (sp - 1) / len(p)
        as_negative = rows[1].T @ su / len(u) - prior * rows[0].T @ sp / len(p)
        grad = as_positive + as_negative if negative_risk >= 0 else -as_negative
        grad[:-1] += decay * theta[:-1]
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad**2
        theta = theta - rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def calibrate(positive: np.ndarray, unlabelled: np.ndarray, prior: float) -> tuple[np.ndarray, np.ndarray]:
    """Steps and probabilities for the margins of the two samples."""
    steps = np.unique(np.quantile(np.concatenate([positive, unlabelled]), np.linspace(0, 1, 201), method="lower"))
    toxic, all_ = (np.histogram(x, np.append(steps, np.inf))[0] for x in (positive, unlabelled))
    weight = (all_ + 0.5) / len(unlabelled)
    return steps, isotonic(np.minimum(1, prior * toxic / len(positive) / weight), weight)


def _presence(documents: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    out = np.zeros((len(documents), len(words)), "f4")
    for row, own in zip(out, documents):
        row[np.isin(words, own, assume_unique=True)] = 1
    return out


def _document_counts(documents: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    out = np.zeros(len(words))
    for own in documents:
        out[np.searchsorted(words, own)] += 1
    return out


def train_toxicity(docs: DataFrame, toxic_ids: DataFrame, prior: float) -> ToxicityModel:
    """Learns from ``docs`` (doc_id, text), of which ``toxic_ids`` (doc_id)
    are known to be toxic; ``prior`` is the toxic share expected in all text.
    Words are kept as features when their document frequencies in the two
    samples differ by several standard deviations."""
    prior = min(max(prior, 1e-3), 0.5)
    positives = sample_ids(toxic_ids.select("doc_id"), TOXIC_DOCUMENTS).withColumn("toxic", F.lit(True))
    others = sample_ids(docs.select("doc_id"), UNLABELLED_DOCUMENTS).withColumn("toxic", F.lit(False))
    chosen = F.broadcast(positives.union(others))

    @arrow_udf("binary")
    def words_of(texts: pa.Array) -> pa.Array:
        return pa.array([distinct_words(text.as_py()).tobytes() for text in texts], pa.binary())

    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("toxic", words_of("text")).collect()
    samples = {kind: [np.frombuffer(own, "u8") for toxic, own in rows if toxic == kind] for kind in (True, False)}
    if not samples[True] or not samples[False]:
        return ToxicityModel(np.zeros(0, "u8"), np.zeros(0), np.zeros(1), np.array([prior]))
    words, in_positive = np.unique(np.concatenate(samples[True]), return_counts=True)
    common = in_positive >= MIN_DOCUMENTS
    words, in_positive = words[common], in_positive[common]
    n, m = len(samples[True]), len(samples[False])
    in_unlabelled = _document_counts([own[np.isin(own, words)] for own in samples[False]], words)
    share = (in_positive + in_unlabelled + 1) / (n + m + 2)
    deviation = np.abs(in_positive / n - in_unlabelled / m) / np.sqrt(share * (1 - share) * (1 / n + 1 / m))
    best = np.sort(np.argsort(-deviation, kind="stable")[:MAX_WORDS])
    words = words[best[deviation[best] >= MIN_DEVIATION]]
    positive, unlabelled = _presence(samples[True], words), _presence(samples[False], words)
    weights, _ = fit_nonnegative_pu(positive, unlabelled, prior)
    return ToxicityModel(words, weights, *calibrate(positive @ weights, unlabelled @ weights, prior))


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """A score from 0 to 1 for each text."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(text.as_py()) for text in texts], pa.float64())

    return score(text)
