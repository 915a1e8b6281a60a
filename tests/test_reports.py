"""Laws of whole reports on the small tables."""

import numpy as np
from pyspark.sql import functions as F
from saffron.plans import cover, music


def test_listener_counts_equal_exact_distinct_users(spark, data_root):
    root = f"{data_root}/sf0.01"
    approx = {r["artist_id"]: r["listeners"] for r in music.approx_listeners_per_artist(spark, root).collect()}
    exact = music.canonical_plays(spark, root).groupBy("artist_id").agg(F.countDistinct("user_id").alias("n"))
    exact = {r["artist_id"]: r["n"] for r in exact.collect()}
    assert approx == exact


def test_tree_reports_obey_their_laws(spark, small_root):
    refit = {r["variant"]: r for r in cover.refit_and_test(spark, small_root).collect()}
    assert refit["plain"]["fit_accuracy"] >= refit["plain"]["test_accuracy"]
    assert refit["categorical"]["fit_accuracy"] is None
    chance = cover.random_guess_accuracy(spark, small_root).first()["accuracy"]
    forest = cover.forest_evaluation(spark, small_root).first()
    assert forest["accuracy"] > chance and 0.0 <= forest["adhoc_prediction"] <= 6.0
    first = cover.first_tree_report(spark, small_root).collect()
    assert sorted(r["label"] for r in first) == [float(c) for c in range(7)]
    assert sum(r["n_correct"] for r in first) <= sum(r["n_actual"] for r in first)


def test_first_model_report_lists_history_and_five_picks(spark, small_root):
    report = music.first_model_report(spark, small_root).collect()
    played = sorted((r["artist_id"], r["name"]) for r in report if r["kind"] == "played")
    history = sorted(map(tuple, music.user_history(spark, small_root).collect()))
    assert played == history
    ranks = sorted({r["rank"] for r in report if r["kind"] == "recommended"})
    assert ranks == [1, 2, 3, 4, 5]


def test_popularity_baseline_beats_chance(spark, small_root):
    auc = music.popularity_auc(spark, small_root).first()
    assert 0.5 < auc["auc"] <= 1.0 and auc["users"] > 0
