"""Sessions of timed records: where they split, and that busy users are summed before anything is put in order."""

import os

from saffron.operators.sessions import session_artists
from saffron.plans.charts import artists_heard_together
from saffron.plans.music import listening_sessions

MINUTE = 60_000


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_sessions_split_after_more_than_the_gap(spark):
    # made-up records: exactly the gap apart, one millisecond more, and another user in between
    times = [(1, 7, 29 * MINUTE), (1, 8, 59 * MINUTE), (1, 7, 59 * MINUTE), (1, 7, 89 * MINUTE + 1), (2, 7, 60 * MINUTE), (1, 9, -1)]
    plays = spark.createDataFrame([(*row, 2) for row in times], "user_id int, artist_id int, played_ms bigint, play_count int")
    found = {tuple(row) for row in session_artists(plays, 30).collect()}
    assert found == {(1, -1, 9, -1, 1, 2), (1, -1, 7, 59 * MINUTE, 2, 4), (1, -1, 8, 59 * MINUTE, 1, 2),
                     (1, 89 * MINUTE + 1, 7, 89 * MINUTE + 1, 1, 2), (2, 60 * MINUTE, 7, 60 * MINUTE, 1, 2)}


def _log(spark, folder):
    # made-up log: one user plays two artists without a pause for eight hours
    lines = spark.range(2000).selectExpr("id AS line_no", "concat('1 ', id % 2 + 5, ' 1 ', id * 14400) AS line")
    lines.write.parquet(os.path.join(folder, "timed_play_lines.parquet"))
    spark.createDataFrame([], "line_no bigint, line string").write.parquet(os.path.join(folder, "alias_lines.parquet"))
    return folder


def test_a_long_session_is_summed_by_slot_first(spark, scratch):
    sessions = listening_sessions(spark, _log(spark, scratch))
    assert "session_window" not in _plan(sessions)
    rows = spark.read.parquet(*{os.path.dirname(f) for f in sessions.inputFiles()})
    assert rows.count() <= 2 * 17  # two artists in each half hour
    (row,) = sessions.collect()
    assert (row["records"], row["plays"], row["artists"]) == (2000, 2000, 2)


def test_pairs_of_a_long_session(spark, scratch):
    (row,) = artists_heard_together(spark, _log(spark, scratch)).collect()
    assert tuple(row) == (5, 6, 1, 1.0, 1.0, 1.0)
