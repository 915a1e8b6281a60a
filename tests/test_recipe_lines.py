"""Which recipe lines are read, and what merging and streaming do with incomplete or split inputs."""

import os

import pytest

from saffron.plans import music
from saffron.sources import plays
from saffron.streaming import recipes as stream

# Made-up lines, broken on purpose where the second value says so.
LINES = [
    ('{"name":"a"}', "parsed"), ('{"name":"a"}\r', "parsed"), ('\t {"name":"a"}', "parsed"), ("{}", "parsed"),
    ('{"ts":{"$date":"soon"},"name":"a"}', "parsed"), ('{"ts":{"$date":1.5}}', "parsed"), ('{"_id":"x"}', "parsed"),
    ('{"name":5,"other":[1]}', "parsed"), ('{"name":null}', "parsed"),
    ('{"name":"a"}{"name":"b"}', "quarantined"), ('{"name":"a"},{"name":"b"}', "quarantined"), ('{"name":"a"} tail}', "quarantined"),
    ('{"name":"a"}] x}', "quarantined"), ('{"name":"a"},"x":{}', "quarantined"), ("{'name':'a'}", "quarantined"),
    ('{"name":"a', "quarantined"), ('[{"name":"a"}]', "quarantined"), ("5", "quarantined"), ("null", "quarantined"),
    ("", "blank"), (" \t\r", "blank"),
]


def _table(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")


def test_streams_read_a_table_in_one_file_or_in_a_folder(spark, small_root, scratch):
    lines = spark.read.parquet(os.path.join(small_root, "recipe_lines.parquet"))
    lines.repartition(3).write.parquet(f"{scratch}/recipe_lines.parquet")
    for run in (stream.stream_recipe_ingest, stream.stream_recipe_search):
        one, many = (sorted(map(str, run(spark, root).collect())) for root in (small_root, scratch))
        assert one == many and one


@pytest.mark.parametrize("line", ["1 2 3\r", "1 2", "1 2 3 4", "1 2 99999999999", "a 2 3"])
def test_damaged_play_lines_fail_the_job(spark, line):
    with pytest.raises(Exception, match="malformed play line"):
        plays.parse_plays(_table(spark, [line])).collect()


def test_ids_that_end_in_a_carriage_return_are_no_ids(spark):
    assert plays.parse_artist_names(_table(spark, ["12\r\tX", "12\tX"])).count() == 1
    with pytest.raises(Exception, match="malformed alias line"):
        plays.parse_alias_lines(_table(spark, ["1\t2\r"])).collect()


def test_sessions_and_days_of_a_small_log(spark, scratch):
    half_hour = 1_800_000
    log = [(5, 0, 1), (5, half_hour, 2), (5, 2 * half_hour + 1, 3), (6, 86_399_999, 1), (6, 86_400_000, 4)]
    _table(spark, [f"{u} 9 {n} {ms} " for u, ms, n in log]).write.parquet(f"{scratch}/timed_play_lines.parquet")
    _table(spark, ["9\t8"]).write.parquet(f"{scratch}/alias_lines.parquet")
    sessions = sorted((r.user_id, r.records, r.plays, r.artists) for r in music.listening_sessions(spark, scratch).collect())
    assert sessions == [(5, 1, 3, 1), (5, 2, 3, 1), (6, 2, 5, 1)]
    days = sorted((r.user_id, str(r.day), r.plays) for r in music.plays_per_day(spark, scratch).collect())
    assert days == [(5, "1970-01-01", 6), (6, "1970-01-01", 1), (6, "1970-01-02", 4)]
