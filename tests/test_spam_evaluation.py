"""Thresholds for blocking mail, against a plain count over held-out probabilities."""

import itertools

import pytest
from pyspark.sql import functions as F

from saffron.models import text_classifier as tc


def test_folds_fitted_together_equal_single_fits(spark):
    # made-up messages
    rows = [(f"{'win cash' if i % 3 else 'see you'} {i % 11} word{i % 7}", float(i % 3 > 0), i % 2) for i in range(120)]
    messages = spark.createDataFrame(rows, "text string, label double, fold int")
    for i, model in enumerate(tc.fit_text_classifiers(messages, 2)):
        alone = tc.fit_text_classifier(messages.filter(F.col("fold") != i))
        assert model.coefficients.toArray() == pytest.approx(alone.coefficients.toArray(), abs=1e-5)
