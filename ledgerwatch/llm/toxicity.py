"""Toxicity scores learned from confirmed toxic examples and unlabelled text.

Most toxic texts are never marked, so unmarked text is no proof of the opposite.  The
classifier is therefore fitted with a non-negative positive-unlabelled risk: what the toxic
examples would add to the loss on unlabelled text, given the share of toxic texts, is taken
off it, and the rest may not fall below zero.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.hashing import IS_NOT_LETTER, blocks, distinct_in_rows, word_hashes
from ledgerwatch.llm.samples import labelled_sample, scored


__all__ = ["fit", "scored"]


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds: ``intercept``, and a weight for each of the known ``words`` (sorted hashes) present."""

    intercept: float
    words: np.ndarray
    weights: np.ndarray

    def score(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is toxic."""
        odds = [np.full(len(column), self.intercept)]
        for first, end, data, offsets in blocks(column):
            words, bounds = distinct_in_rows(*word_hashes(data, offsets, IS_NOT_LETTER))
            if len(self.words):
                at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
                value = np.where(self.words[at] == words, self.weights[at], 0.0)
                row = np.repeat(np.arange(first, end), np.diff(bounds))
                odds[0] += np.bincount(row, value, len(column))
        return _sigmoid(odds[0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = 10_000, features: int = 512,
        steps: int = 600) -> ToxicityModel:
    """Fit on up to ``sample_rows`` documents that ``labels`` marks as toxic, and as many taken from
    all documents without regard to labels.

    The share of toxic texts is that among the labelled rows.  The ``features`` words that set the
    toxic examples apart most clearly are used.  Without toxic examples every score is 0."""
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = _word_sets(labelled_sample(documents, labels.filter("toxic = 1"), "toxic", sample_rows))
    anything = documents.select("doc_id", F.lit(0).alias("toxic"))
    other = _word_sets(labelled_sample(documents, anything, "toxic", sample_rows))
    if not toxic or not other:
        return ToxicityModel(-30.0, np.empty(0, np.uint64), np.empty(0))
    words, seen = np.unique(np.concatenate(toxic), return_counts=True)
    words, seen = words[seen >= 3], seen[seen >= 3]
    among = np.zeros(len(words))
    for document in other:
        among += np.isin(words, document, assume_unique=True)
    share, rest = seen / len(toxic), among / len(other)
    clear = (share - rest) / np.sqrt((share + 1 / len(toxic)) * (1 - share) / len(toxic)
                                     + (rest + 1 / len(other)) * (1 - rest) / len(other) + 1e-12)
    best = np.sort(np.argsort(-clear, kind="stable")[:features])
    words = words[best[clear[best] > 2.5]]
    presence = lambda sets: np.array([np.isin(words, s, assume_unique=True) for s in sets], float)
    intercept, weights = _fit_nnpu(presence(toxic), presence(other), min(max(prior, 1e-4), 0.9), steps)
    return ToxicityModel(intercept, words, weights)


def _word_sets(sample: DataFrame) -> list[np.ndarray]:
    def run(batches):
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(1)):
                words, bounds = distinct_in_rows(*word_hashes(data, offsets, IS_NOT_LETTER))
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(words.view(np.int64)))
                yield pa.RecordBatch.from_arrays([lists], ["words"])

    column = sample.mapInArrow(run, "words array<long>").toArrow().column(0)
    return [np.sort(np.asarray(words.values).view(np.uint64)) for words in column]


def _fit_nnpu(toxic: np.ndarray, other: np.ndarray, prior: float, steps: int) -> tuple[float, np.ndarray]:
    """Logistic weights that minimise the risk, by Adam with a small ridge."""
    toxic = np.hstack([np.ones((len(toxic), 1)), toxic])
    other = np.hstack([np.ones((len(other), 1)), other])
    w = np.zeros(toxic.shape[1])
    w[0] = np.log(prior / (1 - prior))
    mean, spread = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        f_toxic, f_other = toxic @ w, other @ w
        as_toxic = -prior * (toxic.T @ _sigmoid(-f_toxic)) / len(toxic)
        as_clean = other.T @ _sigmoid(f_other) / len(other) - prior * (toxic.T @ _sigmoid(f_toxic)) / len(toxic)
        clean_risk = np.logaddexp(0, f_other).mean() - prior * np.logaddexp(0, f_toxic).mean()
        # Below zero the clean part is overfitted: walk it back instead.
        slope = as_toxic + as_clean if clean_risk >= 0 else -as_clean
        slope[1:] += 1e-4 * w[1:]
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope ** 2
        w -= 0.05 * mean / (1 - 0.9 ** step) / (np.sqrt(spread / (1 - 0.999 ** step)) + 1e-8)
    return float(w[0]), w[1:]
