"""Binary text classification: hashed word counts and logistic regression.

Features are raw token counts in a fixed number of hash buckets (no IDF, no
normalising).  The model minimises the mean log loss plus an L2 penalty, with
no intercept and no feature scaling.

It is fitted by Newton's method.  A step needs the gradient and the matrix of
second derivatives, both sums over messages, and one pass adds them up for all
models that are fitted at once.  About ten passes reach the minimum, where
gradient-only methods need hundreds on the raw counts of long messages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.linalg import DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saffron.functions.text import hash_bucket, jvm_split
from saffron.operators.features import with_hashed_counts, with_hashed_vector
from saffron.sources.sinks import write_table

DEFAULT_WIDTH = 100
MOST_PASSES = 60


class TextClassifier:
    """One weight for each hash bucket."""

    intercept = 0.0

    def __init__(self, weights: np.ndarray):
        self.coefficients = DenseVector(weights)

    def save(self, path: str) -> None:
        """Save the weights at ``path``, replacing an earlier model."""
        write_table(weights_table(self).coalesce(1), path)


def message_features(df: DataFrame, text: str = "text", width: int = DEFAULT_WIDTH,
                     out: str = "features") -> DataFrame:
    """Add the hashed token counts of ``text`` as a sparse ML vector."""
    return with_hashed_vector(df, jvm_split(F.col(text), " "), width, out)


def _sums(rows: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log loss, gradient and second derivatives of each model, summed over the messages outside its fold."""
    models, width = weights.shape
    upper = np.triu_indices(width)
    size = 1 + width + len(upper[0])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((models, size))
        for batch in batches:
            buckets = batch.column(0)
            row = np.repeat(np.arange(len(buckets)), np.asarray(buckets.value_lengths().fill_null(0)))
            x = np.bincount(row * width + np.asarray(buckets.flatten()), minlength=len(buckets) * width).reshape(-1, width).astype(float)
            label, fold = np.asarray(batch.column(1)), np.asarray(batch.column(2))
            margins = x @ weights.T
            for model in range(models):
                used = fold != model
                seen, y, margin = x[used], label[used], margins[used, model]
                p = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
                total[model, 0] += np.sum(np.logaddexp(0, margin) - y * margin)
                total[model, 1 : width + 1] += seen.T @ (p - y)
                total[model, width + 1 :] += ((seen.T * (p * (1 - p))) @ seen)[upper]
        yield pa.RecordBatch.from_pydict({"place": np.arange(total.size), "amount": total.ravel()})

    table = rows.mapInArrow(add, "place bigint, amount double").groupBy("place").agg(F.sum("amount").alias("amount")).toArrow()
    total = np.zeros(models * size)  # a few thousand numbers a model, whatever the input
    total[np.asarray(table.column("place"))] = np.asarray(table.column("amount"))
    total = total.reshape(models, size)
    second = np.zeros((models, width, width))
    second[:, upper[0], upper[1]] = second[:, upper[1], upper[0]] = total[:, width + 1 :]
    return total[:, 0], total[:, 1 : width + 1], second


def fit_text_classifiers(labeled: DataFrame, folds: int, text: str = "text", label: str = "label", fold: str = "fold",
                         width: int = DEFAULT_WIDTH, reg: float = 0.01) -> list[TextClassifier]:
    """``folds`` models, fitted together; model i learns from the rows whose ``fold`` is not i.

    Without rows a model has only zero weights.
    """
    buckets = F.transform(jvm_split(F.col(text), " "), lambda t: hash_bucket(t, width))
    rows = labeled.select(buckets.alias("buckets"), F.col(label).cast("double"), F.col(fold).cast("int")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = dict(rows.groupBy(fold).count().collect())
        n = np.array([max(1, sum(sizes.values()) - sizes.get(i, 0)) for i in range(folds)])
        weights, best, last = np.zeros((folds, width)), np.full(folds, np.inf), np.zeros((folds, width))
        gaps = np.full(folds, np.inf)
        for _ in range(MOST_PASSES):
            loss, slope, second = _sums(rows, weights)
            loss = loss / n + reg / 2 * (weights**2).sum(1)
            for i in np.flatnonzero(gaps > 1e-9 * np.minimum(best, loss)):
                if loss[i] > best[i]:  # the step was too long: try half of it
                    weights[i] = (weights[i] + last[i]) / 2
                    continue
                best[i], last[i] = loss[i], weights[i]
                gradient = slope[i] / n[i] + reg * weights[i]
                step = np.linalg.solve(second[i] / n[i] + reg * np.eye(width), gradient)
                gaps[i] = gradient @ step / 2  # about how far the loss is above its minimum
                weights[i] = weights[i] - step
            if (gaps <= 1e-9 * best).all():
                break
        return [TextClassifier(w) for w in last]
    finally:
        rows.unpersist()


def fit_text_classifier(labeled: DataFrame, text: str = "text", label: str = "label",
                        width: int = DEFAULT_WIDTH, reg: float = 0.01) -> TextClassifier:
    """Fit the spam model on ``(text, label)`` rows."""
    return fit_text_classifiers(labeled.withColumn("_all", F.lit(-1)), 1, text, label, "_all", width, reg)[0]


def load_text_classifier(path: str) -> TextClassifier:
    """The model saved at ``path``; a missing one is an error."""
    weights = SparkSession.active().read.parquet(path).orderBy("bucket").collect()  # one row a bucket
    return TextClassifier(np.array([r["weight"] for r in weights]))


def weights_table(model: TextClassifier) -> DataFrame:
    """``(bucket, weight)``: one row per hash bucket (a model-sized table)."""
    weights = [(i, float(w)) for i, w in enumerate(model.coefficients.toArray())]
    return SparkSession.active().createDataFrame(weights, "bucket int, weight double")


def classify(model: TextClassifier, df: DataFrame, text: str = "text",
             width: int = DEFAULT_WIDTH) -> DataFrame:
    """Add ``probability`` (logistic of the margin) and ``prediction`` (1.0 when the margin is above 0).

    The margin is the dot product of the model's weights with the hashed
    counts, computed as an array expression with the weights as a literal
    (a model-sized constant), so scoring ships no model object to the tasks.
    """
    weights = F.array(*[F.lit(float(w)) for w in model.coefficients.toArray()])
    counted = with_hashed_counts(df, jvm_split(F.col(text), " "), width, "_dense")
    products = F.zip_with(F.col("_dense"), weights, lambda x, w: x * w)
    margin = F.aggregate(products, F.lit(float(model.intercept)), lambda acc, v: acc + v)
    scored = counted.withColumn("_margin", margin)
    return scored.select(
        *df.columns,
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_margin")))).alias("probability"),
        F.when(F.col("_margin") > 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )
