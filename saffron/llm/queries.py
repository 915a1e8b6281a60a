"""Jobs over the ``documents``, ``labels``, ``benchmark`` and ``embeddings`` tables, each taking ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saffron.llm import bpe, collocations, decontaminate, exact_dedup, language, licenses, ngram_join, periodic_runs, quality, secrets, sentence_dedup, token_counts, vector_search
from saffron.session import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def key_remainder(key: str, folds: int):
    """A fold number that depends on the key alone: crc32 of its text modulo ``folds``."""
    return F.crc32(F.col(key).cast("string")) % folds


def fitted_quality_model(spark: SparkSession, root: str, documents: DataFrame) -> quality.FactorisationMachine:
    """A quality model from the labelled documents outside the held-out fifth."""
    labels = (read_table(spark, root, "labels").filter(F.col("quality").isNotNull() & (key_remainder("doc_id", 5) != 0))
              .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    return quality.fit_quality_model(documents, labels)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality score of every document; labels of every fifth document (by hash) stay unused for testing."""
    documents = read_table(spark, root, "documents")
    scored = quality.score_quality(documents, fitted_quality_model(spark, root, documents), keep=["doc_id"])
    return scored.select("doc_id", (key_remainder("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    counted = token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), keep=["doc_id"])
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def encoding_digests(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded and decoded, as a token count and digests of the ids and of the decoded text."""
    path = tokenizer_file("word_bpe_49k.json")
    return bpe.encode_and_decode(read_table(spark, root, "documents"), path, keep=["doc_id"]).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the passage's place."""
    return decontaminate.benchmark_overlaps(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; labels of every fourth document (by hash) stay unused for testing."""
    documents = read_table(spark, root, "documents")
    held_out = key_remainder("doc_id", 4) == 2
    model = language.fit_language_model(documents.filter(~held_out))
    found = language.identify_languages(documents, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets: counts of known shapes, a digest of their spans, and all spans as text."""
    found = secrets.find_secrets(read_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    known = F.filter("secrets", lambda s: s.kind != "random")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in secrets.KNOWN], F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies: at least 85% of their four-word shingles in common, directly or by steps."""
    return ngram_join.join_similar(read_table(spark, root, "documents"), n=4, percent=85)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five closest vectors, by inner product in steps of 1/256, for every fiftieth vector."""
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")))
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = read_table(spark, root, "embeddings").filter(finite).select("vec_id", steps.alias("vector"))
    return vector_search.best_inner_products(vectors, F.col("vec_id") % 50 == 0, 5)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents with passages that an earlier document already has, and the byte ranges to remove."""
    return sentence_dedup.repeated_passages(read_table(spark, root, "documents"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names or contains."""
    return licenses.license_matches(read_table(spark, root, "documents"))


def identical_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of identical texts; the row with the largest id stays."""
    return exact_dedup.exact_duplicates(read_table(spark, root, "documents"), keep="largest")


def word_run_digests(documents: DataFrame) -> DataFrame:
    """Every document's number of runs, its longest run, and digests of all runs and of the text without repetitions."""
    found = periodic_runs.find_runs(documents, keep=["doc_id"])
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return (found.withColumns({"n_runs": F.size("runs").cast("bigint"), "longest": longest})
            .select("doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length", (-F.col("longest.period")).alias("period"),
                    F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
                    F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))


def frequent_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Each language's 2,000 phrases of two to four words whose parts seldom occur apart."""
    return collocations.collocations(read_table(spark, root, "documents"))
