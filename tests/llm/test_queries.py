"""The jobs over whole tables, on small tables with nulls, empty texts, repeated texts and odd vectors, against plain Python."""

import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest

from saffron.llm import queries

# Made-up texts and credentials.
WORDS = ["harbour", "kettle", "lantern", "meadow", "orchard", "pebble", "quarry", "ribbon", "saddle", "timber"]
PROSE = [". ".join(" ".join(WORDS[(i * j + j) % 10] + str(i % 7) for j in range(1, 9)) for _ in range(4)) + "." for i in range(40)]
ODD = [None, "", " ", "x", PROSE[3], PROSE[3], "é <|endoftext|> 👍\n\n 12 345", 'password: hunter42 and "token"="abcdef.123"', "AKIA" + "Q7" * 10 + " " + "ab12" * 7,
       "Released under the MIT License.", "word " * 2000]
TEXTS = PROSE + ODD
VECTORS = [[math.sin(i * j + 1) for j in range(1, 9)] for i in range(160)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    docs = [(i, t, ["aa", "bb", None][i % 3], "web", None if t is None else len(t)) for i, t in enumerate(TEXTS)]
    vectors = list(enumerate(VECTORS)) + [(200, None), (201, [float("nan")] * 8), (202, [None] + [0.5] * 7), (203, [float("inf")] * 8), (204, VECTORS[0])]
    tables = {"documents": (docs, "doc_id bigint, text string, lang string, source string, n_chars bigint"),
              "embeddings": (vectors, "vec_id bigint, embedding array<float>"),
              "benchmark": ([(5, PROSE[5]), (6, None), (9, PROSE[5])], "item_id bigint, text string"),
              "labels": ([(i, i % 2, None) for i in range(40)], "doc_id bigint, quality int, toxic int")}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    empty = str(tmp_path_factory.mktemp("empty"))
    for name in tables:
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        (table.limit(0) if name in ("documents", "embeddings") else table).write.parquet(f"{empty}/{name}.parquet")
    return folder, empty


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def _sha(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def _library(name):
    return pytest.importorskip("tokenizers").Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def test_token_counts_and_limit(spark, root):
    library, rows = _library("byte_bpe_50k.json"), _by_id(queries.document_token_counts(spark, root[0]))
    want = {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(TEXTS)}
    assert {i: (r.n_bytes, r.n_tokens, r.over_limit) for i, r in rows.items()} == {i: (len((t or "").encode()), want[i], want[i] > 1024) for i, t in enumerate(TEXTS)}


def test_encoding_digests(spark, root):
    library, rows = _library("word_bpe_49k.json"), _by_id(queries.encoding_digests(spark, root[0]))
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert tuple(rows[i]) == (i, len(ids), _sha(np.array(ids, "<u4").tobytes()), _sha(library.decode(ids, skip_special_tokens=False)))


def test_nearest_embeddings_are_in_steps_of_a_256th(spark, root):
    stepped = {i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v in [*enumerate(VECTORS), (204, VECTORS[0])]}
    want = []
    for query in range(0, 160, 50):
        scores = sorted((-sum(a * b for a, b in zip(stepped[query], v)), i) for i, v in stepped.items() if i != query)
        want += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:5])]
    assert sorted(map(tuple, queries.nearest_embeddings(spark, root[0]).select("query_id", "rank", "vec_id", "score").collect())) == want


def test_quality_and_languages_keep_their_held_out_folds(spark, root):
    scores, languages = _by_id(queries.quality_scores(spark, root[0])), _by_id(queries.document_languages(spark, root[0]))
    assert set(scores) == set(languages) == set(range(len(TEXTS)))
    for i, text in enumerate(TEXTS):
        fold = zlib.crc32(str(i).encode())
        assert scores[i].held_out == (fold % 5 == 0) and languages[i].held_out == (fold % 4 == 2)
        assert 0 <= scores[i].score <= 1 and scores[i].predicted == int(scores[i].score >= 0.3)
        assert languages[i].lang_pred in (("aa", "bb") if re.search("[a-z]", text or "") else ("und",))


def _known_secrets(text):
    kinds = {"assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
             "access": (r"AKIA[A-Z0-9]+", 0, 20), "hex": (r"[0-9a-f]+", 0, 24)}
    spans = [(m.start(), k, m.end()) for k, (kind, (pattern, group, least)) in enumerate(kinds.items())
             for m in re.finditer(pattern, text or "") if len(m[group]) >= least]
    return [f"{list(kinds)[k]}:{start}:{end}" for start, k, end in sorted(spans)]


def test_known_secrets_equal_those_of_regular_expressions(spark, root):
    rows = _by_id(queries.document_secrets(spark, root[0]))
    for i, text in enumerate(TEXTS):
        known = _known_secrets(text)
        counts = [sum(s.startswith(kind) for s in known) for kind in ("assign", "access", "hex")]
        assert [rows[i].n_assign, rows[i].n_access, rows[i].n_hex] == counts and rows[i].base_sha256 == _sha(",".join(known))
        assert set(known) <= set(rows[i].spans.split(","))


def test_copies_are_grouped(spark, root):
    near, same = _by_id(queries.near_duplicate_groups(spark, root[0])), _by_id(queries.identical_documents(spark, root[0]))
    first, second = len(PROSE) + 4, len(PROSE) + 5
    assert near[3].component_id == near[first].component_id == near[second].component_id == min(near[3].component_id, 3)
    groups = {i: [j for j, other in enumerate(TEXTS) if (other or "") == (t or "")] for i, t in enumerate(TEXTS)}
    assert {i: (r.keep_id, r.group_size, r.kept, r.text_sha256) for i, r in same.items()} == {
        i: (max(g), len(g), i == max(g), _sha(TEXTS[i] or "")) for i, g in groups.items()}


def test_passages_and_licences(spark, root):
    overlaps = {(r.doc_id, r.item_id) for r in queries.contaminated_documents(spark, root[0]).collect()}
    assert {(5, 5), (5, 9)} <= overlaps and all(item != 6 for _, item in overlaps)
    repeated = _by_id(queries.repeated_passages(spark, root[0]))
    assert {len(PROSE) + 4, len(PROSE) + 5} <= set(repeated) and 3 not in repeated
    assert [(r.doc_id, r.license) for r in queries.document_licenses(spark, root[0]).collect()] == [(len(PROSE) + 9, "MIT")]


@pytest.mark.parametrize("job", [queries.document_licenses, queries.document_token_counts, queries.nearest_embeddings, queries.document_secrets, queries.repeated_passages,
                                 queries.contaminated_documents, queries.document_languages, queries.quality_scores], ids=lambda job: job.__name__)
def test_empty_tables_give_empty_results(spark, root, job):
    assert job(spark, root[1]).count() == 0
