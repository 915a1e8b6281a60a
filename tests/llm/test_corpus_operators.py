"""Operators that compare documents or vectors with each other, against brute force on made-up rows."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from saffron.llm import decontaminate, ngram_join, sentence_dedup, vector_search
from saffron.llm.components import connected_components

WORDS = [f"w{i}" for i in range(400)]


def _documents(spark, texts, first=0):
    return spark.createDataFrame([(i + first, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, node string")


def _passage(rng, n):
    return [rng.choice(WORDS) for _ in range(n)]


def _grams(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else ({tuple(words)} if words else set())


def _components(sets, percent):
    label = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            label = {k: min(label[a], label[b]) if v in (label[a], label[b]) else v for k, v in label.items()}
    return label


@pytest.mark.parametrize("paired", [64, 2])
def test_similar_documents_are_joined_as_by_comparing_all_pairs(spark, monkeypatch, paired):
    monkeypatch.setattr(ngram_join, "PAIRED", paired)
    monkeypatch.setattr(ngram_join, "BLOCK_GRAMS", 1000)
    rng, texts = random.Random(4), [None, "", " \n", "a b", "A B", "a b c", "É x y z é", "é x y z é"]
    for _ in range(8):
        base = _passage(rng, rng.randint(20, 120))
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    rows = ngram_join.join_similar(_documents(spark, texts), n=4, percent=85).collect()
    sets = {i: _grams(t, 4) for i, t in enumerate(texts)}
    assert {r.doc_id: r.component_id for r in rows} == _components(sets, 85)
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(s) for i, s in sets.items()}


def test_joining_an_empty_table_gives_an_empty_table(spark):
    assert ngram_join.join_similar(_documents(spark, ["a"]).limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a bigint, b bigint")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_benchmark_passages_are_found_despite_replaced_words(spark):
    rng = random.Random(9)
    items = [" ".join(_passage(rng, 30)) for _ in range(5)]
    leak = items[2].split()
    leak[12] = "other"
    texts = [" ".join(_passage(rng, 40)) + " " + items[0].upper() + "!", "Start, " + ", ".join(leak), " ".join(_passage(rng, 300)), None, "", items[1][:20]]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)] + [(9, items[0]), (10, None), (11, "short one")], "item_id bigint, text string")
    rows = {(r.doc_id, r.item_id): r for r in decontaminate.benchmark_overlaps(_documents(spark, texts), benchmark).collect()}
    assert set(rows) == {(0, 0), (0, 9), (1, 2)}
    assert (rows[0, 0].start_word, rows[0, 0].end_word, rows[0, 0].equal_words) == (40, 70, 30)
    assert rows[1, 2].equal_words >= 25
    kept = decontaminate.without_benchmark_passages(_documents(spark, texts), benchmark)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]
    assert decontaminate.benchmark_overlaps(_documents(spark, texts), benchmark.limit(0)).count() == 0


def test_words_between_seeds_count_towards_an_overlap(spark):
    rng = random.Random(14)
    items = [_passage(rng, 200) for _ in range(20)]
    texts = [" ".join(_passage(rng, 20) + [f"new{rng.randrange(10**9)}" if rng.random() < 0.3 else w for w in item]) for item in items]
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id bigint, text string")
    rows = decontaminate.benchmark_overlaps(_documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(i, i) for i in range(20)}
    for r in rows:
        equal = sum(a == b for a, b in zip(texts[r.doc_id].split()[r.start_word : r.end_word], items[r.item_id][r.start_word - 20 :]))
        assert r.equal_words == equal >= 0.6 * (r.end_word - r.start_word)


def test_a_rewritten_middle_does_not_hide_verbatim_ends(spark):
    item = _passage(random.Random(15), 90)
    text = " ".join(item[:25] + [f"new{i}" for i in range(40)] + item[65:])
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id bigint, text string")
    (row,) = decontaminate.benchmark_overlaps(_documents(spark, [text]), benchmark).collect()
    assert row.equal_words >= 25 and row.start_word == 0


def test_the_best_stretch_equals_trying_all():
    rng = np.random.default_rng(8)
    for _ in range(300):
        equal = np.flatnonzero(rng.random(40) < rng.random())
        fits = [(j - i + 1, -equal[i], equal[j] + 1) for i in range(len(equal)) for j in range(i, len(equal))
                if j - i + 1 >= 5 and 10 * (j - i + 1) >= 6 * (equal[j] + 1 - equal[i])]
        want = max(fits, default=None)
        assert decontaminate.best_stretch(equal, 5, 0.6) == (want and (-want[1], want[2], want[0]))


def test_later_copies_of_passages_are_cut(spark):
    rng = random.Random(6)
    sentence = lambda: " ".join(_passage(rng, 15)).capitalize() + "."
    passage = " ".join(sentence() for _ in range(4))
    own = [sentence() for _ in range(6)]
    texts = [f"{own[0]}\n{passage}\n{own[1]}", f"{own[2]} {passage} {own[3]}", passage.upper(), f"Éa. {own[4]} {own[5]}", None, ""]
    rows = {r.doc_id: r.text for r in sentence_dedup.without_repeated_passages(_documents(spark, texts)).collect()}
    assert [rows[i] for i in (0, 3, 4, 5)] == [texts[i] for i in (0, 3, 4, 5)]
    assert rows[1].split() == f"{own[2]} {own[3]}".split() and rows[2] == ""


def test_repeated_passages_are_cut_up_to_their_last_sentence(spark):
    rng = random.Random(7)
    sentence = lambda n: " ".join(_passage(rng, n)).capitalize() + "."
    passage = " ".join(sentence(n) for n in (20, 12, 17, 8, 9))
    own = [sentence(15) for _ in range(4)]
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]} {passage} {own[3]}", passage]
    rows = {r.doc_id: r.text for r in sentence_dedup.without_repeated_passages(_documents(spark, texts)).collect()}
    assert rows[0] == texts[0] and rows[1].split() == f"{own[2]} {own[3]}".split() and rows[2] == ""


def test_passages_inside_texts_without_punctuation_are_found(spark):
    rng = random.Random(12)
    passages = [_passage(rng, 60) for _ in range(12)]
    texts = [" ".join(_passage(rng, 30) + p + _passage(rng, 30)) for p in passages + passages] + ["la " * 70, "so " + "la " * 90, " ".join(_passage(rng, 200))]
    rows = {r.doc_id: r.passages for r in sentence_dedup.repeated_passages(_documents(spark, texts)).collect()}
    assert set(range(12, 24)) | {25} <= set(rows) <= set(range(12, 26))
    for i in range(12, 24):
        (found,) = rows[i]
        cut = texts[i].encode()[found.start : found.end].decode().split()
        assert len(cut) >= 25 and " ".join(cut) in " ".join(passages[i - 12])


def test_best_inner_products_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 300)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 10)
    monkeypatch.setattr(vector_search, "LEAF_ROWS", 8)
    rng = np.random.default_rng(3)
    points = rng.integers(-4, 5, (700, 5))
    points[100:200] = points[0]
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(900, None), (901, []), (902, [1, None, 2, 3, 4])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    got = sorted(map(tuple, vector_search.best_inner_products(vectors, F.col("vec_id") % 20 == 0, 5).collect()))
    want = []
    for q in range(0, 700, 20):
        scores = points @ points[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:5]
        want += [(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)]
    assert got == want
    assert vector_search.best_inner_products(vectors.limit(0), F.lit(True), 5).count() == 0


def test_short_benchmark_items_are_found_where_they_are_quoted_whole(spark):
    rng = random.Random(9)
    own = [" ".join(_passage(rng, 30)) for _ in range(4)]
    items = ["Why do red foxes sleep at noon?", "five words are just enough", "four are too few", "Why do red foxes sleep at noon?"]
    texts = [f"{own[0]} why do red foxes sleep at noon {own[1]}", f"{own[1]} why do red foxes rest at noon", f"{own[2]} four are too few {own[3]}",
             "Five words are just enough.", "five words are just", None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    rows = decontaminate.benchmark_overlaps(_documents(spark, texts), benchmark).collect()
    assert sorted(tuple(r) for r in rows) == [(0, 0, 30, 37, 7), (0, 3, 30, 37, 7), (3, 1, 0, 5, 5)]


def test_benchmark_items_with_equal_texts_are_all_reported(spark):
    rng = random.Random(10)
    passage = " ".join(_passage(rng, 40))
    benchmark = spark.createDataFrame([(4, passage), (2, passage), (4, passage), (7, None)], "item_id bigint, text string")
    rows = decontaminate.benchmark_overlaps(_documents(spark, ["x " + passage, "y"]), benchmark).collect()
    assert sorted(tuple(r) for r in rows) == [(0, 2, 1, 41, 40), (0, 4, 1, 41, 40)]


def test_short_texts_that_repeat_are_cut(spark):
    texts = ["Two short ones. They say little.", "One sentence only.", "Two short ones. They say little.", "One sentence only.",
             "Two short ones. They say more.", "two short ones. they say little.", "", None]
    cut = {r.doc_id: r.text for r in sentence_dedup.without_repeated_passages(_documents(spark, texts)).collect()}
    assert cut == {i: "" if i in (2, 5) else t for i, t in enumerate(texts)}
    longer = ["One two three. Four five six. Seven eight nine.", "Ten eleven. One two three. Four five six."]
    cut = {r.doc_id: r.text for r in sentence_dedup.without_repeated_passages(_documents(spark, longer), run_words=6).collect()}
    assert cut == {0: longer[0], 1: "Ten eleven. "}


def test_very_large_components_are_searched_exactly(spark):
    rows = [(0, [2**46 + 1, 3]), (1, [1025, 7]), (2, [1025, 6]), (3, [1024, 2**20]), (4, [-5, 1])]
    vectors = spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>")
    found = vector_search.best_inner_products(vectors, F.col("vec_id") == 0, 3).orderBy("rank").collect()
    scores = sorted(((-sum(a * b for a, b in zip(rows[0][1], v)), i) for i, v in rows[1:]))[:3]
    assert [(-r.score, r.vec_id) for r in found] == scores
