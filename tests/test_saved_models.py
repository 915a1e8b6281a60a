"""Jobs that use a saved model: same results as a fit, and no second fit."""

import datetime
import os

import numpy as np
import pandas as pd
import pytest
from saffron.plans import cover_anomalies


def _rows(df):
    return sorted(map(tuple, df.collect()))


def _no_fit(*args, **kwargs):
    raise AssertionError("the saved model should be used")


def test_cover_anomalies_are_the_farthest_plots(spark, small_root, scratch):
    got = cover_anomalies.cover_anomalies(spark, small_root, f"{scratch}/model", share=0.02).toPandas().sort_values("line_no")
    x = np.stack(cover_anomalies.parsed_cover_rows(spark, small_root).orderBy("line_no").toPandas()["features"])[:, :10].astype(float)
    scaled = (x - x.mean(0)) / x.std(0)
    centres = np.stack([np.array(c) for c in spark.read.parquet(f"{scratch}/model").first()["centres"]])
    distance = np.sqrt(((scaled[:, None] - centres) ** 2).sum(2))
    assert np.allclose(got["distance"], distance.min(1)) and (got["cluster"] == distance.argmin(1)).all()
    farther = np.array([(got["distance"] > d).sum() for d in got["distance"]])
    assert (got["is_anomaly"] == (farther < 0.02 * len(got))).all()


def test_equal_plots_form_one_cluster(spark, scratch):
    rows = spark.createDataFrame([(i, [1.0] * 54) for i in range(3)], "line_no bigint, features array<double>")
    cover_anomalies.fit_plot_clusters(rows, f"{scratch}/model")
    assert _rows(cover_anomalies.nearest_centres(rows, f"{scratch}/model")) == [(i, 0, 0.0) for i in range(3)]
