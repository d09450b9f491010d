"""Text quality by a generalised additive model with pairwise interactions.

The model is a sum of look-up tables: one for each measure of a text, and one for each of a
few pairs of measures.  Tables are learned by boosting: in turn, each measure gets a shallow
tree fitted to what the model still has wrong, and the tree's steps are added to its table.
Every table can be read and plotted, and scoring only adds up bins.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.llm.hashing import blocks, distinct_in_rows, word_hashes
from ledgerwatch.llm.samples import labelled_sample, scored

_BYTES = np.arange(256)
_KINDS = {
    "capitals": (_BYTES >= 65) & (_BYTES <= 90),
    "digits": (_BYTES >= 48) & (_BYTES <= 57),
    "sentence_marks": np.isin(_BYTES, [*b".,;:?'\"()-"]),
    "exclamations": _BYTES == ord("!"),
    "other_symbols": np.isin(_BYTES, [*b"#$%&*+/<=>@[\\]^_`{|}~"]),
    "line_ends": _BYTES == 10,
}
MEASURES = ["words", "word_length", "distinct_words", "repeated_words", *_KINDS]


def measures(column: pa.Array) -> np.ndarray:
    """One row per text and one column per name in ``MEASURES``: the logarithm of its words, bytes
    per word, distinct words per word, words equal to the one before, and kinds of bytes per byte."""
    out = [np.empty((0, len(MEASURES)))]
    for _, _, data, offsets in blocks(column):
        words, bounds = word_hashes(data, offsets)
        n, size = np.diff(bounds), np.diff(offsets)
        same = np.zeros(len(words) + 1, np.int64)
        same[2:] = np.cumsum(words[1:] == words[:-1]) if len(words) > 1 else 0
        inner = np.maximum(bounds[1:], bounds[:-1] + 1)
        repeats = np.where(n > 1, same[np.minimum(inner, len(words))] - same[np.minimum(bounds[:-1] + 1, len(words))], 0)
        distinct = np.diff(distinct_in_rows(words, bounds)[1])
        columns = [np.log1p(n), size / np.maximum(n, 1), distinct / np.maximum(n, 1), repeats / np.maximum(n, 1)]
        for kind in _KINDS.values():
            total = np.concatenate([[0], np.cumsum(kind[data])])
            columns.append((total[offsets[1:]] - total[offsets[:-1]]) / np.maximum(size, 1))
        out.append(np.column_stack(columns))
    return np.concatenate(out)


__all__ = ["fit", "scored"]


@dataclass(frozen=True)
class QualityModel:
    """``tables[i]`` holds what each bin of measure ``i`` adds to the log-odds; ``pairs`` the same for
    two measures together; ``edges[i]`` are the upper ends of the bins of measure ``i``."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, column: pa.Array) -> np.ndarray:
        """The probability that each text is good."""
        values = measures(column)
        bins = [np.searchsorted(e, values[:, i]) for i, e in enumerate(self.edges)]
        odds = np.full(len(values), self.intercept)
        for table, at in zip(self.tables, bins):
            odds += table[at]
        for (i, j), table in self.pairs.items():
            odds += table[bins[i], bins[j]]
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit(documents: DataFrame, labels: DataFrame, sample_rows: int = 20_000, bins: int = 32, rounds: int = 120,
        pairs: int = 5, rate: float = 0.15) -> QualityModel:
    """Fit on up to ``sample_rows`` documents that have ``labels.quality`` (1 for good).

    With labels of one kind, or none, every text scores the labels' mean (1 without labels)."""

    def run(batches):
        for batch in batches:
            values = pa.FixedSizeListArray.from_arrays(pa.array(measures(batch.column(1)).ravel()), len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), values.cast(pa.list_(pa.float64()))], ["label", "values"])

    sample = labelled_sample(documents, labels, "quality", sample_rows).mapInArrow(run, "label int, values array<double>")
    rows = sample.toArrow().combine_chunks()
    y = rows.column("label").to_numpy().astype(float)
    x = np.array(rows.column("values").to_pylist(), float).reshape(-1, len(MEASURES))
    order = np.lexsort((*x.T, y))  # the same sums in every run
    return _boost(x[order], y[order], bins, rounds, pairs, rate)


def _boost(x: np.ndarray, y: np.ndarray, bins: int, rounds: int, n_pairs: int, rate: float) -> QualityModel:
    mean = np.clip(y.mean() if len(y) else 1.0, 1e-6, 1 - 1e-6)
    intercept = float(np.log(mean / (1 - mean)))
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(y) else np.empty(0) for c in x.T]
    tables = [np.zeros(len(e) + 1) for e in edges]
    if not 0 < y.sum() < len(y):
        return QualityModel(intercept, edges, tables, {})
    at = [np.searchsorted(e, c) for e, c in zip(edges, x.T)]
    odds = np.full(len(y), intercept)

    def sums(where, shape):
        p = 1 / (1 + np.exp(-odds))
        return (np.bincount(where, y - p, np.prod(shape)).reshape(shape),
                np.bincount(where, p * (1 - p), np.prod(shape)).reshape(shape))

    for _ in range(rounds):
        for table, where in zip(tables, at):
            step = rate * _tree(*sums(where, table.shape))
            table += step
            odds += step[where]
    joint = {(i, j): at[i] * len(tables[j]) + at[j] for i, j in combinations(range(len(tables)), 2)}
    shape = lambda pair: (len(tables[pair[0]]), len(tables[pair[1]]))
    strength = {pair: _quadrants(*sums(where, shape(pair)))[0] for pair, where in joint.items()}
    chosen = {pair: np.zeros(shape(pair)) for pair in sorted(strength, key=strength.get)[::-1][:n_pairs]}
    for _ in range(rounds // 2):
        for pair, table in chosen.items():
            step = rate * _quadrants(*sums(joint[pair], table.shape))[1]
            table += step
            odds += step.ravel()[joint[pair]]
    return QualityModel(intercept, edges, tables, chosen)


def _leaf(slope, weight):
    return slope / (weight + 1.0)


def _tree(slope: np.ndarray, weight: np.ndarray, depth: int = 2) -> np.ndarray:
    """A tree over neighbouring bins: the value of each bin."""
    if depth and len(slope) > 1:
        s, w = np.cumsum(slope), np.cumsum(weight)
        left, right = s[:-1], s[-1] - s[:-1]
        gain = left * _leaf(left, w[:-1]) + right * _leaf(right, w[-1] - w[:-1])
        cut = int(np.argmax(gain)) + 1
        if gain[cut - 1] > s[-1] * _leaf(s[-1], w[-1]) + 1e-9:
            return np.concatenate([_tree(slope[:cut], weight[:cut], depth - 1), _tree(slope[cut:], weight[cut:], depth - 1)])
    return np.full(len(slope), _leaf(slope.sum(), weight.sum()))


def _quadrants(slope: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best cut of a grid into four at one point: its gain, and the value of each cell."""
    if min(slope.shape) < 2:
        return 0.0, np.zeros(slope.shape)
    corner = lambda m: m.cumsum(0).cumsum(1)
    parts = []
    for m in (slope, weight):
        c = corner(m)
        a, top, left, total = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1], c[-1, -1]
        parts.append([a, top - a, left - a, total - top - left + a])
    values = [_leaf(s, w) for s, w in zip(*parts)]
    gain = sum(s * v for s, v in zip(parts[0], values))
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    out = np.empty(slope.shape)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = [v[i, j] for v in values]
    return float(gain[i, j]), out
