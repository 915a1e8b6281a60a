"""Shared output locations come from the session's checkpoint folder."""

import os

from saffron import session


def test_checkpoint_root_follows_the_session_setting(spark):
    root = session.checkpoint_root(spark)
    assert root and spark.conf.get(session.CHECKPOINT_KEY) in root


def test_fresh_outputs_are_new_and_distinct(spark):
    a = session.fresh_output(spark, "job")
    b = session.fresh_output(spark, "job")
    assert a != b
    assert not os.path.exists(a.replace("file:", "")) and not os.path.exists(b.replace("file:", ""))


def test_materialize_round_trips_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "k int, v string")
    back = session.materialize(df, "round_trip")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
    assert back.schema == df.schema


def test_table_path_names_parquet_files():
    assert session.table_path("/data/x", "play_lines") == "/data/x/play_lines.parquet"
