"""Tokens, bigrams, string hashes and corpus counts follow the JVM's rules."""

import pytest
from pyspark.sql import functions as F

from saffron.functions.text import char_bigrams, hash_bucket, jvm_split, strip_control
from saffron.operators import text
from saffron.sources.sinks import write_pairs_text


@pytest.mark.parametrize("value,tokens", [
    ("a  b ", ["a", "", "b"]), (" a", ["", "a"]), ("", [""]), (" ", []), ("   ", []), ("a\tb", ["a\tb"]),
    ("x\r", ["x\r"]),
])
def test_jvm_split(spark, value, tokens):
    assert spark.createDataFrame([(value,)], "s string").select(jvm_split(F.col("s"))).first()[0] == tokens


@pytest.mark.parametrize("value,grams", [("stew", ["st", "te", "ew"]), ("a", ["a"]), ("", []), ("été", ["ét", "té"])])
def test_char_bigrams(spark, value, grams):
    assert spark.createDataFrame([(value,)], "s string").select(char_bigrams(F.col("s"))).first()[0] == grams


def _java_hash(s: str) -> int:
    h = 0
    for unit in s.encode("utf-16-be").hex(" ", 2).split() if s else []:
        h = (31 * h + int(unit, 16)) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


@pytest.mark.parametrize("value,bucket", [("ch", 173), ("money", 552), ("rainforest", 833), ("été", 742), ("", 0)])
def test_hash_buckets_of_known_terms(spark, value, bucket):
    assert spark.createDataFrame([(value,)], "s string").select(hash_bucket(F.col("s"), 1000)).first()[0] == bucket


def test_hash_matches_utf16_fold_on_odd_text(spark):
    words = ["", "A", "naïve", "日本", "😀a", "x" * 300, "Straße", "\t"]
    got = spark.createDataFrame([(w,) for w in words], "s string").select("s", hash_bucket("s", 100).alias("b")).collect()
    assert {r["s"]: r["b"] for r in got} == {w: _java_hash(w) % 100 for w in words}


def test_word_count_sums_to_token_count(spark):
    rows = [(0, "a  b "), (1, ""), (2, "   "), (3, "b a"), (4, "A a")]
    df = spark.createDataFrame(rows, "line_no bigint, line string")
    counts = {r["word"]: r["n"] for r in text.word_count(df).collect()}
    assert counts == {"a": 3, "": 2, "b": 2, "A": 1}
    assert sum(counts.values()) == text.tokenize_lines(df).count()


def test_count_lines_has_total_row(spark):
    df = spark.createDataFrame([(0, "f1", ""), (1, "f1", "x"), (2, "f2", " ")], "line_no bigint, file_name string, line string")
    assert {r["file_name"]: r["n"] for r in text.count_lines(df).collect()} == {"f1": 2, "f2": 1, None: 3}


def test_pairs_text_refuses_existing_folder(spark, scratch):
    counts = spark.createDataFrame([("a", 2), ("b\r", 1)], "word string, n bigint")
    out = f"{scratch}/counts"
    write_pairs_text(counts, out)
    back = sorted(r[0] for r in spark.read.option("lineSep", "\n").text(out).collect())
    assert back == ["(a,2)", "(b\r,1)"]
    with pytest.raises(Exception):
        write_pairs_text(counts, out)
    assert sorted(r[0] for r in spark.read.option("lineSep", "\n").text(out).collect()) == back


@pytest.mark.parametrize("scheme", ["jvm", "murmur3"])
def test_hashed_vectors_count_every_token(spark, scheme):
    from saffron.operators.features import hashed_term_vector

    rows = [(0, "a  b a "), (1, ""), (2, "x y z x"), (3, "   ")]
    df = spark.createDataFrame(rows, "line_no bigint, line string")
    vecs = hashed_term_vector(text.tokenize(df), "tokens", 16, scheme).collect()
    totals = {r["line_no"]: float(r["features"].toArray().sum()) for r in vecs}
    tokens = {r["line_no"]: len(r["tokens"]) for r in vecs}
    assert totals == {k: float(v) for k, v in tokens.items()}


def test_read_lines_splits_every_line_ending(spark, scratch):
    from saffron.sources.tables import read_lines

    path = f"{scratch}/mixed.txt"
    with open(path, "wb") as fh:
        fh.write(b"a\r\n\nb\rc")
    assert [r["value"] for r in read_lines(spark, path).collect()] == ["a", "", "b", "c"]


def test_only_the_very_end_is_trimmed(spark):
    texts = [" a \u2028", "a \u0085", " a\n", "\ta \r\n", "a \u2028 "]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(strip_control("t").alias("t")).collect()
    assert [r.t for r in rows] == ["a \u2028", "a \u0085", "a", "a", "a \u2028"]
