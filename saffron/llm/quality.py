"""Text quality scores from a factorisation machine.

Features of a text are its hashed words (square roots of their shares, so every
text has length one), structure statistics and numeric metadata columns, each
as a value and as one of ``BINS`` steps.  The machine weighs single features
and, through low-rank factors, every pair of them (Rendle 2010).  The sum over
pairs is taken as half the square of the factor sum less the sum of squares,
so a text costs time linear in its features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saffron.llm.batches import append_columns, text_chunks
from saffron.llm.words import row_of, word_hashes

WORD_BUCKETS = 1 << 13
BINS = 12
STATISTICS = ["upper", "digits", "marks", "lines", "word_length", "distinct_words", "top_word", "words"]


def _byte_shares(data: np.ndarray, offsets: np.ndarray, low: str, high: str) -> np.ndarray:
    hits = np.concatenate([[0], np.cumsum((data >= ord(low)) & (data <= ord(high)), dtype=np.int64)])
    return np.diff(hits[offsets])


def text_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row, feature and value of every hashed word, and a matrix of each text's structure statistics in 0..1."""
    rows = len(offsets) - 1
    hashes, starts = word_hashes(data, offsets)
    n = np.diff(starts)
    keys, counts = np.unique(row_of(starts) * WORD_BUCKETS + (hashes >> np.uint64(51)).astype(np.int64),
                             return_counts=True)
    row, bucket = keys // WORD_BUCKETS, keys % WORD_BUCKETS
    some = np.maximum(n, 1)
    top = np.zeros(rows)
    np.maximum.at(top, row, counts)
    size = np.maximum(np.diff(offsets), 1)
    upper, digits = _byte_shares(data, offsets, "A", "Z"), _byte_shares(data, offsets, "0", "9")
    marks = sum(_byte_shares(data, offsets, a, b) for a, b in ("!/", ":@", "[`", "{~"))
    statistics = np.stack([
        upper / size, digits / size, np.minimum(1, 2 * marks / size), np.minimum(1, _byte_shares(data, offsets, "\n", "\n") / some),
        np.minimum(1, size / some / 32), np.bincount(row, minlength=rows) / some, top / some, np.log1p(n) / 16,
    ], axis=1)
    return row, bucket, np.sqrt(counts / some[row]), np.clip(statistics, 0, 1)


def with_statistics(row, feature, value, statistics) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sparse features of words and statistics together, ordered by row."""
    rows, k = statistics.shape
    step = np.minimum((np.sqrt(statistics) * BINS).astype(np.int64), BINS - 1)
    at, first = np.repeat(np.arange(rows), k), WORD_BUCKETS + np.tile(np.arange(k), rows) * (BINS + 1)
    row = np.concatenate([row, at, at])
    feature = np.concatenate([feature, first, first + 1 + step.ravel()])
    value = np.concatenate([value, statistics.ravel(), np.full(rows * k, 0.5)])
    order = np.argsort(row, kind="stable")
    return row[order], feature[order], value[order]


@dataclass
class FactorisationMachine:
    """Bias, one weight and ``rank`` factors for each feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, row: np.ndarray, feature: np.ndarray, value: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Each row's score before the logistic function, and its factor sums."""
        parts = self.factors[feature] * value[:, None]
        sums = np.stack([np.bincount(row, parts[:, f], rows) for f in range(parts.shape[1])], axis=1)
        pairs = 0.5 * ((sums**2).sum(1) - np.bincount(row, (parts**2).sum(1), rows))
        return self.bias + np.bincount(row, self.weights[feature] * value, rows) + pairs, sums

    def probabilities(self, row, feature, value, rows: int) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(row, feature, value, rows)[0], -30, 30)))


def fit_machine(row: np.ndarray, feature: np.ndarray, value: np.ndarray, labels: np.ndarray, features: int,
                rank: int = 6, epochs: int = 12, rate: float = 0.03, decay: float = 1e-5, seed: int = 1) -> FactorisationMachine:
    """Minimise the logistic loss with Adam over mini-batches of 256 rows; ``row`` must be sorted."""
    rng = np.random.default_rng(seed)
    share = np.clip(labels.mean() if len(labels) else 0.5, 0.01, 0.99)
    state = np.concatenate([np.zeros((features, 1)), rng.normal(0, 0.05, (features, rank))], axis=1)
    bias, mean, square, step = np.log(share / (1 - share)), np.zeros_like(state), np.zeros_like(state), 0
    starts = np.searchsorted(row, np.arange(len(labels) + 1))
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // 256)):
            lengths = starts[batch + 1] - starts[batch]
            pick = np.repeat(starts[batch] - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
            r, f, x = np.repeat(np.arange(len(batch)), lengths), feature[pick], value[pick]
            margin, sums = FactorisationMachine(bias, state[:, 0], state[:, 1:]).margins(r, f, x, len(batch))
            error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[batch]) / len(batch)
            bias -= rate * error.sum()
            slope = error[r] * x
            gradient = decay * state
            gradient[:, 0] += np.bincount(f, slope, features)
            for k in range(rank):
                gradient[:, k + 1] += np.bincount(f, slope * (sums[r, k] - state[f, k + 1] * x), features)
            step += 1
            mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
            state = state - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return FactorisationMachine(float(bias), state[:, 0], state[:, 1:])


def _features(texts: pa.Array, metadata: tuple[pa.Array, ...]):
    """Row, feature and value arrays of each run of texts, with their number of rows.

    Metadata is log-scaled to 0..1; null and negative values count as 0.
    """
    columns = [np.log1p(np.maximum(np.nan_to_num(np.asarray(c.cast(pa.float64()).fill_null(0))), 0)) / 24 for c in metadata]
    numbers, first = np.stack([np.zeros(len(texts)), *columns], axis=1)[:, 1:], 0
    for data, offsets in text_chunks(texts):
        row, feature, value, statistics = text_features(data, offsets)
        rows = len(offsets) - 1
        statistics = np.concatenate([statistics, np.minimum(numbers[first : first + rows], 1)], axis=1)
        yield *with_statistics(row, feature, value, statistics), rows
        first += rows


def fit_quality_model(documents: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text",
                      metadata: tuple[str, ...] = ("n_chars",), max_rows: int = 12000, key: str = "doc_id") -> FactorisationMachine:
    """Fit on the documents of at most ``max_rows`` of the ``labels``, taken in order of a hash of ``key``.

    Null labels take no part; a null text counts as empty.  Without any
    labelled document the model scores every text 0.5.
    """
    sample = labels.filter(F.col(label).isNotNull()).select(key, label).orderBy(F.xxhash64(key), key).limit(max_rows)
    labelled = documents.select(key, text, *metadata).join(F.broadcast(sample), key)  # max_rows small rows

    def sparse_rows(texts: pa.Array, *numbers: pa.Array) -> list:
        features, values = [], []
        for row, feature, value, rows in _features(texts, numbers):
            cuts = np.searchsorted(row, np.arange(1, rows))
            features += np.split(feature, cuts)
            values += np.split(value, cuts)
        return [features, values]

    table = append_columns(labelled, [text, *metadata], sparse_rows, "features array<int>, amounts array<float>", [label]).toArrow()
    features = WORD_BUCKETS + (len(STATISTICS) + len(metadata)) * (BINS + 1)
    if table.num_rows == 0:
        return FactorisationMachine(0.0, np.zeros(features), np.zeros((features, 1)))
    lists = table.column("features").combine_chunks()
    lengths = np.asarray(lists.value_lengths())
    return fit_machine(np.repeat(np.arange(len(lengths)), lengths), np.asarray(lists.flatten()).astype(np.int64),
                       np.asarray(table.column("amounts").combine_chunks().flatten()).astype(float),
                       np.asarray(table.column(label)).astype(float), features)


def score_quality(documents: DataFrame, model: FactorisationMachine, text: str = "text",
                  metadata: tuple[str, ...] = ("n_chars",), keep: list[str] | None = None, name: str = "score") -> DataFrame:
    """``documents`` with the probability (0..1) that a text is good.

    Empty and null texts are scored by their statistics and metadata alone.
    ``keep`` names the input columns to return (all by default).
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)  # a few hundred KB, whatever the input

    def probabilities(texts: pa.Array, *numbers: pa.Array) -> list:
        parts = [shared.value.probabilities(*chunk) for chunk in _features(texts, numbers)]
        return [np.concatenate([np.zeros(0), *parts])]

    return append_columns(documents, [text, *metadata], probabilities, f"{name} double", keep)
