"""Every stage of the corpus pipeline on small made-up tables with odd rows, and the whole chain."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from saffron.llm import bpe, queries

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
WORDS = [f"word{i}" for i in range(300)]


def _text(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder of made-up tables: clean texts, copies, a benchmark passage, a credential, junk and odd rows."""
    rng, root = random.Random(21), str(tmp_path_factory.mktemp("corpus"))
    clean = [_text(rng, rng.randint(60, 120)) for _ in range(120)]
    junk = [" ".join(["BUY!!", "$$$", "WIN!!", "now!!"][rng.randrange(4)] for _ in range(60)) for _ in range(60)]
    item = _text(rng, 40)
    near = clean[0].split()
    near[30] = "other"
    special = {
        500: clean[0], 501: " ".join(near), 502: f"{_text(rng, 50)} {item} {_text(rng, 50)}",
        503: f"{_text(rng, 60)} password: hunter42hunter {_text(rng, 20)}", 504: None, 505: "", 506: _text(rng, 60000),
    }
    rows = [(i, t, "aa", "web", len(t)) for i, t in enumerate(clean)] + [(1000 + i, t, "aa", "web", len(t)) for i, t in enumerate(junk)]
    rows += [(i, t, None, None, None if t is None else len(t)) for i, t in special.items()] + [(None, _text(rng, 70), "aa", "web", 500)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    labels = [(r[0], int(r[0] < 1000), 0) for r in rows if r[0] is not None] + [(7, None, None), (None, 1, 0)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


@pytest.fixture(scope="module")
def documents(spark, tables):
    return spark.read.parquet(f"{tables}/documents.parquet")


def _ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_junk_is_rejected_and_clean_text_kept(spark, tables, documents):
    kept = _ids(corpus_pipeline.keep_good_text(spark, documents, tables))
    assert not [i for i in kept if i is not None and i >= 1000]
    assert set(range(120)) | {500, 501, 502, 503, 506, None} <= kept


def test_one_of_each_group_stays(spark, tables, documents):
    assert _ids(documents) - _ids(corpus_pipeline.keep_one_of_each_group(spark, documents.filter("doc_id is null or doc_id < 1000"), tables)) >= {500, 501}
    assert {0, 1, 504, 505, None} <= _ids(corpus_pipeline.keep_one_of_each_group(spark, documents, tables))


def test_documents_with_benchmark_passages_go(spark, tables, documents):
    assert _ids(documents) - _ids(corpus_pipeline.drop_benchmark_passages(spark, documents, tables)) == {502}


def test_secrets_are_masked_and_lengths_follow(spark, tables, documents):
    rows = {r.doc_id: r for r in corpus_pipeline.mask_secrets(spark, documents, tables).collect()}
    assert len(rows) == documents.count() and "hunter42" not in rows[503].text and rows[503].n_chars == len(rows[503].text)
    assert rows[504].text is None and rows[505].text == "" and rows[504].n_chars is None


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES], ids=[name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_repeated_rows_extra_columns_and_empty_tables(spark, tables, documents, stage):
    names = ["score", "component", "component_id", "node", "size", "seed", "secrets", "start", "runs", "quality", "item_id", "count", "a"]
    some = documents.filter("doc_id is null or doc_id < 20 or doc_id > 500 and doc_id < 506")
    wide = some.union(some).withColumns({c: F.lit("mine") for c in names})
    kept = stage(spark, wide, tables)
    assert set(wide.columns) - {"text"} <= set(kept.columns)
    assert {tuple(r) for r in kept.select(*names).collect()} == {("mine",) * len(names)}
    assert stage(spark, wide.limit(0), tables).count() == 0


def test_the_whole_chain(spark, tables):
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    assert {1, 2, 3, 503, 506, None} <= set(rows) and not set(rows) & {500, 501, 502, 1000, 1001}
    assert len(np.frombuffer(rows[506].token_ids, "<u4")) == rows[506].n_tokens >= 60000


def test_encoded_documents_have_a_digest_of_their_decoded_text(spark):
    docs = spark.createDataFrame([(1, "the sea was calm")], "doc_id bigint, text string")
    encoded = corpus_pipeline.encode(spark, docs, "")
    (row,) = bpe.decode_ids(encoded, queries.tokenizer_file("word_bpe_49k.json")).collect()
    assert row.decoded.replace(" ", "").split("</w>") == ["the", "sea", "was", "calm", ""]
    assert row.decoded_sha256 == hashlib.sha256(row.decoded.encode()).hexdigest()
