"""Operators that work text by text, compared with plain Python or the tokenizers library."""

import os
import random
import string
import textwrap

import numpy as np
import pytest

from saffron.llm import bpe, language, licenses, quality, secrets, token_counts

# Made-up texts with odd letters, breaks and special strings.
ODD = [None, "", " ", "a", "don't DON'T", "ΑΣ ΣΑΣ İx", "<|endoftext|> a<|endoftext|>", "日本語 テキスト", "a\x1cb\x85c  d\n\n e", "x" * 5000,
       "é é", "12 345 ½ ...", "\r\n", "a b a b a b"]


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, 7, "kept") for i, t in enumerate(texts)], "doc_id bigint, text string, n_chars int, score string")


def _texts():
    rng = random.Random(3)
    return ODD + ["".join(rng.choice("aábtheσΣ' \n\t.<|>/w0½👍") for _ in range(rng.randint(1, 80))) for _ in range(300)]


def _tokenizer(name):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return path, tokenizers.Tokenizer.from_file(path)


def test_token_counts_equal_the_librarys(spark):
    path, library = _tokenizer("byte_bpe_50k.json")
    texts = _texts()
    rows = token_counts.count_tokens(_documents(spark, texts), path).orderBy("doc_id").collect()
    assert [r.n_tokens for r in rows] == [len(library.encode(t or "", add_special_tokens=False).ids) for t in texts]
    assert [r.n_bytes for r in rows] == [len((t or "").encode()) for t in texts]
    assert rows[0].score == "kept"


def test_ids_and_decoded_texts_equal_the_librarys(spark):
    path, library = _tokenizer("word_bpe_49k.json")
    texts = _texts()
    rows = bpe.decode_ids(bpe.encode_texts(_documents(spark, texts), path), path).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.token_ids, "<u4").tolist() == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_quality_is_learned_and_empty_texts_are_scored(spark):
    rng = random.Random(1)
    good = [" ".join(rng.choice(["the", "sea", "was", "calm", "and", "blue"]) for _ in range(rng.randint(5, 60))) for _ in range(200)]
    junk = [" ".join(rng.choice(["BUY!!", "$$$", "now!!", "WIN!!"]) for _ in range(rng.randint(5, 60))) for _ in range(200)]
    rows = [(i, t, len(t), int(i < 200)) for i, t in enumerate(good + junk)]
    labelled = spark.createDataFrame(rows, "doc_id bigint, text string, n_chars bigint, quality int")
    documents, labels = labelled.drop("quality"), labelled.select("doc_id", "quality")
    model = quality.fit_quality_model(documents.filter("doc_id % 4 > 0"), labels)
    scored = quality.score_quality(documents, model).filter("doc_id % 4 = 0").collect()
    assert np.mean([(r.score > 0.5) == (r.doc_id < 200) for r in scored]) > 0.95
    odd = quality.score_quality(_documents(spark, ODD), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)
    assert quality.score_quality(documents.limit(0), model).count() == 0
    unlabelled = quality.fit_quality_model(documents, labels.limit(0))
    assert {r.score for r in quality.score_quality(documents, unlabelled).collect()} == {0.5}


def test_scores_equal_the_sum_over_all_feature_pairs():
    rng = np.random.default_rng(5)
    machine = quality.FactorisationMachine(0.3, rng.normal(size=6), rng.normal(size=(6, 3)))
    x = rng.normal(size=(4, 6))
    row, feature = np.divmod(np.arange(24), 6)
    pairs = [sum(machine.factors[i] @ machine.factors[j] * r[i] * r[j] for i in range(6) for j in range(i)) for r in x]
    assert np.allclose(machine.margins(row, feature, x.ravel(), 4)[0], 0.3 + x @ machine.weights + pairs)


def test_languages_of_plain_and_mixed_texts(spark):
    words = {"aa": ["thing", "with", "other", "shore"], "bb": ["zuge", "pfad", "schatz", "keller"], "cc": ["queso", "llama", "ñandu", "carro"]}
    rng = random.Random(2)
    text = lambda lang, n: " ".join(rng.choice(words[lang]) for _ in range(n))
    known = spark.createDataFrame([(text(l, 50), l) for l in words for _ in range(20)] + [(None, "aa"), ("x", None)], "text string, lang string")
    model = language.fit_language_model(known)
    assert model.languages == ["aa", "bb", "cc"]
    texts = [text("aa", 30), text("bb", 3), text("aa", 40) + " " + text("cc", 20), None, "", "12 !?", "12 thing"]
    rows = language.identify_languages(_documents(spark, texts), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in rows] == ["aa", "bb", "aa", "und", "und", "und", "aa"]
    assert {x.lang for x in rows[2].languages} == {"aa", "cc"} and abs(rows[2].score - 2 / 3) < 0.05
    assert rows[3].score == 0 and rows[3].languages is None
    nothing = language.fit_language_model(known.limit(0))
    assert {r.lang_pred for r in language.identify_languages(_documents(spark, texts), nothing).collect()} == {"und"}


def test_secrets_are_found_and_masked(spark):
    # Made-up credentials.
    key, random_token = "AKIA" + "Q7" * 10, "".join(random.Random(8).choices(string.ascii_letters + string.digits, k=32))
    texts = [f"é password: hunter42 {key}", "token = abc", "token: token = abcdefgh", f"use {random_token} here", "deadbeef" * 3,
             "an extraordinarilylongordinarycompoundword here", None, "", 'Api_Key="a1b2c3d4"']
    rows = secrets.find_secrets(_documents(spark, texts)).orderBy("doc_id").collect()
    spans = [[(s.kind, s.start, s.end) for s in r.secrets] for r in rows]
    assert spans[0] == [("assign", 2, 20), ("access", 21, 45)]
    assert spans[1] == spans[2] == spans[5] == spans[6] == spans[7] == []
    assert spans[3] == [("random", 4, 36)] and spans[4] == [("hex", 0, 24)] and spans[8][0][0] == "assign"
    masked = [r.text for r in secrets.mask_secrets(_documents(spark, texts)).orderBy("doc_id").collect()]
    assert masked[0] == "é [secret] [secret]" and masked[3] == "use [secret] here" and masked[5:8] == texts[5:8]
    assert secrets.find_secrets(_documents(spark, texts).limit(0)).count() == 0


def test_long_random_strings_of_letters_and_digits_are_secrets(spark):
    # Made-up keys.
    rng = random.Random(21)
    texts = ["use " + "".join(rng.choices(string.ascii_letters + string.digits, k=800)) for _ in range(20)]
    found = [[(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(_documents(spark, texts)).collect()]
    assert found.count([("random", 4, 804)]) >= 17


def test_licences_are_matched_by_dice(spark):
    mit = next(t for name, t in licenses.TEMPLATES if name == "MIT" and len(t) > 500)
    texts = [mit.upper() + " A few more words.", "Fine. Released under the MIT licence.\nReleased under the MIT License!", "Licensed under a tree.", None, "", "MIT"]
    rows = {(r.doc_id, r.license): r for r in licenses.license_matches(_documents(spark, texts)).collect()}
    assert set(rows) == {(0, "MIT"), (1, "MIT")} and rows[1, "MIT"].dice == 1
    shared, sizes = len({"a b", "b c"} & {"a b", "b d"}), 4
    pair = licenses.license_matches(_documents(spark, ["a b d"]), templates=[("T", "a b c")], least=0.5).collect()
    assert pair[0].dice == 2 * shared / sizes


def test_licence_texts_inside_longer_documents_are_found(spark):
    long = {name: t for name, t in licenses.TEMPLATES if len(t) > 130 and name in ("MIT", "ISC", "BSD")}
    wrapped = {name: "\n * ".join(textwrap.wrap(" ".join(t.split()), 75)) for name, t in long.items()}
    other = " ".join(f"word{i}" for i in range(300))
    texts = [f"{other}.\n{t}\n{other}" for t in wrapped.values()] + [f"{other} {wrapped['MIT']} {other} {wrapped['MIT']} {wrapped['ISC']}",
             f"{other} licensed under the Apache License, Version 1.1 {other}"]
    rows = {(r.doc_id, r.license): (r.dice, r.passages) for r in licenses.license_matches(_documents(spark, texts)).collect()}
    assert rows == {(i, name): (1, 1) for i, name in enumerate(wrapped)} | {(3, "MIT"): (1, 2), (3, "ISC"): (1, 1)}


def test_every_notice_gets_its_own_licence(spark):
    texts = [f"{before}{t}{after}" for _, t in licenses.TEMPLATES for before, after in (("", ""), ("Some words first. ", " And some after."), ("word " * 200, " word" * 200))]
    names = [name for name, _ in licenses.TEMPLATES for _ in range(3)]
    found = {}
    for r in licenses.license_matches(_documents(spark, texts)).collect():
        found.setdefault(r.doc_id, set()).add(r.license)
    assert found == {i: {name} for i, name in enumerate(names)}


def test_denied_licences_are_not_named(spark):
    texts = ["Not licensed under the MIT License.", "This work is not licensed under the GNU General Public License, version 3.",
             "This is not released under the MIT License.", "It is not long. Released under the MIT License."]
    rows = licenses.license_matches(_documents(spark, texts)).collect()
    assert {r.doc_id: r.license for r in rows} == {3: "MIT"}
