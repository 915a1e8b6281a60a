"""Properties of the fitted models: ALS scores and top-k, tree votes, logistic margins, k-means."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from saffron.models import clusters, text_classifier


@pytest.fixture(scope="module")
def planted_plays(spark):
    # made-up listening data with two taste groups: users 1..20 play items 1..10, users 21..40 items 11..20
    rows = []
    for u in range(1, 41):
        base = 1 if u <= 20 else 11
        for i in range(base, base + 10):
            if (u + i) % 3:
                rows.append((u, i, 5 + (u * i) % 7))
    rows.append((1, 15, 1))
    return spark.createDataFrame(rows, "user_id int, artist_id int, play_count int")


def test_text_classifier_learns_and_follows_the_margin(spark):
    # made-up messages: spam mentions money and prizes, ham mentions meetings
    spam = [f"win money prize now {i}" for i in range(20)]
    ham = [f"meeting notes for monday {i}" for i in range(20)]
    rows = [(t, 1.0) for t in spam] + [(t, 0.0) for t in ham]
    labeled = spark.createDataFrame(rows, "text string, label double")
    model = text_classifier.fit_text_classifier(labeled)
    out = text_classifier.classify(model, labeled).collect()
    assert all((r["prediction"] == 1.0) == (r["probability"] > 0.5) for r in out)
    assert sum(r["prediction"] == r["label"] for r in out) == len(out)
    assert text_classifier.weights_table(model).count() == 100


def test_kmeans_assigns_nearest_centre_and_saves(spark, scratch):
    names = ["chicken pie", "chicken pies", "spicy chicken", "spicy chickens", "chicken soup", "lemon chicken"]
    df = spark.createDataFrame(list(enumerate(names)), "line_no bigint, name string")
    vecs = clusters.name_vectors(df)
    model = clusters.fit_name_clusters(vecs, k=3, seed=2)
    centres = [np.array(c) for c in model.clusterCenters()]
    for r in clusters.assign_clusters(model, vecs).collect():
        x = r["features"].toArray()
        d = [float(np.sum((x - c) ** 2)) for c in centres]
        assert d[r["cluster"]] == min(d)
    clusters.save_centres(model, f"{scratch}/c")
    clusters.save_centres(model, f"{scratch}/c")
    back = sorted(clusters.load_centres(spark, f"{scratch}/c").collect())
    assert [list(r["center"]) for r in back] == [list(map(float, c)) for c in centres]
    with pytest.raises(ValueError):
        clusters.cluster_members(clusters.assign_clusters(model, vecs), 9, model.getK())


def test_kmeans_needs_two_distinct_names(spark):
    df = spark.createDataFrame([(0, "same"), (1, "same")], "line_no bigint, name string")
    with pytest.raises(ValueError):
        clusters.fit_name_clusters(clusters.name_vectors(df), k=5)
    two = spark.createDataFrame([(0, "aa"), (1, "bb")], "line_no bigint, name string")
    assert clusters.fit_name_clusters(clusters.name_vectors(two), k=5).getK() == 2


def test_text_classifier_reaches_the_minimum_loss(spark):
    # made-up messages; a few long repetitive ones make the problem badly conditioned
    rng = np.random.default_rng(4)
    words = ["cheap", "money", "meeting", "notes", "win", "prize", "lunch", "report", "Hi", "now"]
    rows = []
    for i in range(300):
        n = int(rng.integers(1, 12)) if i % 25 else 400
        msg = " ".join(rng.choice(words, n))
        label = 1.0 if ("cheap" in msg or "win" in msg) and rng.random() < 0.8 else 0.0
        rows.append((msg, label))
    labeled = spark.createDataFrame(rows, "text string, label double")
    model = text_classifier.fit_text_classifier(labeled)
    feats = text_classifier.message_features(labeled).select("features", "label").collect()
    x = np.array([r["features"].toArray() for r in feats])
    y = np.array([r["label"] for r in feats])
    lam = 0.01

    def loss(w):
        m = x @ w
        return float(np.mean(np.logaddexp(0.0, m) - y * m) + 0.5 * lam * w @ w)

    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1.0 / (1.0 + np.exp(-(x @ w)))
        grad = x.T @ (p - y) / len(y) + lam * w
        hess = (x.T * (p * (1 - p))) @ x / len(y) + lam * np.eye(x.shape[1])
        w = w - np.linalg.solve(hess, grad)
    best = loss(w)
    assert loss(model.coefficients.toArray()) <= best * (1 + 1e-4)


def test_classify_works_after_an_observation_in_the_session(spark):
    from pyspark.sql import Observation

    seen = Observation("rows")
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    assert seen.get["n"] == 3
    # made-up messages
    labeled = spark.createDataFrame([("free money", 1.0), ("team lunch", 0.0)] * 5, "text string, label double")
    model = text_classifier.fit_text_classifier(labeled)
    out = text_classifier.classify(model, labeled).collect()
    assert [r["prediction"] for r in out] == [r["label"] for r in out]
