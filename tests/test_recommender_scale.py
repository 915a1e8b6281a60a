"""The recommender jobs keep their disk use, task sizes and scans of the log in bounds."""

import gc
import time

import numpy as np
from saffron.plans import music
from saffron.session import prompt_cleaning


def _files(spark):
    return spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().size()


def test_unneeded_shuffle_files_go_during_a_job(spark):
    gc.collect()
    spark._jvm.System.gc()
    time.sleep(2)
    before = _files(spark)
    spark.sparkContext.parallelize(range(100), 10).map(lambda x: (x, x)).groupByKey(10).count()
    gc.collect()
    assert _files(spark) > before
    with prompt_cleaning(spark, 0.2):
        for _ in range(100):
            if _files(spark) <= before:
                break
            time.sleep(0.2)
    assert _files(spark) <= before


def test_several_seeds_share_one_scan(spark, small_root, monkeypatch):
    scans = []
    parse = music.canonical_plays
    monkeypatch.setattr(music, "canonical_plays", lambda *where: scans.append(where) or parse(*where))
    together = {row["seed"]: (row["auc"], row["users"]) for row in music.popularity_auc_by_seed(spark, small_root, (1, 2)).collect()}
    assert len(scans) == 1
    assert together == {seed: tuple(music.popularity_auc(spark, small_root, seed).first()) for seed in (1, 2)}
