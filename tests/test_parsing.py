"""Parsers of raw lines: strict play and alias lines, lenient name lines, cover rows, recipe JSON."""

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from saffron.sources import cover, plays

FAILS = (PySparkException, Py4JJavaError)


def lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "line_no bigint, line string")


def test_play_lines_parse_with_trailing_space(spark):
    out = plays.parse_plays(lines(spark, ["1 20 3", "1 20 3 ", "+4 -5 0"])).orderBy("line_no").collect()
    assert [tuple(r)[1:] for r in out] == [(1, 20, 3), (1, 20, 3), (4, -5, 0)]


# deliberately damaged play lines, made up for the test
@pytest.mark.parametrize("bad", ["1 20", "1 20 3 4", "1  20 3", "1 20 3.5", "1 2147483648 3", " 1 2 3", "1\t2 3"])
def test_malformed_play_line_fails_the_job(spark, bad):
    with pytest.raises(FAILS):
        plays.parse_plays(lines(spark, ["1 2 3", bad])).collect()


def test_malformed_play_line_fails_even_when_columns_are_pruned(spark):
    # "oops" is a made-up damaged line
    with pytest.raises(FAILS):
        plays.parse_plays(lines(spark, ["1 2 3", "oops"])).select("user_id").count()


def test_artist_names_are_lenient(spark):
    # made-up name lines, most of them deliberately dirty
    raw = ["7\t Blue Owls ", "8\tA\tB", "9\t", "10", "x\tA", " 12\tA", "2147483648\tA", "", "-3\t\tpadded\t ",
           "5\tÉcole 🎵"]
    out = {r["line_no"]: (r["artist_id"], r["name"]) for r in plays.parse_artist_names(lines(spark, raw)).collect()}
    assert out == {0: (7, "Blue Owls"), 1: (8, "A\tB"), 2: (9, ""), 8: (-3, "padded"), 9: (5, "École 🎵")}


def test_aliases_skip_empty_first_field_and_keep_last_line(spark):
    raw = ["1\t2", "1\t5\tjunk", "\t2", "", "3\t4", "3\t4"]
    out = {r["alias_id"]: r["canonical_id"] for r in plays.parse_aliases(lines(spark, raw)).collect()}
    assert out == {1: 5, 3: 4}


# deliberately damaged alias lines, made up for the test
@pytest.mark.parametrize("bad", ["1", "1\t", "x\t2", "1\tx", " 1\t2"])
def test_damaged_alias_line_fails(spark, bad):
    with pytest.raises(FAILS):
        plays.parse_aliases(lines(spark, ["1\t2", bad])).collect()


def test_cover_row_parses_label_minus_one(spark):
    row = ",".join(["1.5", "2"] + ["0"] * 52 + ["7"])
    out = cover.parse_cover_rows(lines(spark, [row])).first()
    assert out["label"] == 6.0 and out["features"][:2] == [1.5, 2.0] and len(out["features"]) == 54


# deliberately damaged cover lines, made up for the test
@pytest.mark.parametrize("bad", ["1,2,7", ",".join(["a"] + ["0"] * 54)])
def test_short_or_non_numeric_cover_row_fails(spark, bad):
    with pytest.raises(FAILS):
        cover.parse_cover_rows(lines(spark, [bad])).collect()
