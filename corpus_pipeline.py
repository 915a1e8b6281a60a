"""A corpus pipeline: from raw documents to token ids in five stages.

Each stage takes ``(spark, docs, root)`` and works on all rows that the one
before it kept; ``root`` is the folder with the ``labels`` and ``benchmark``
tables.  ``run`` writes every stage as Parquet to the shared checkpoint folder
and reads it back, so a lost executor repeats one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saffron.llm import bpe, decontaminate, ngram_join, quality, queries, secrets
from saffron.session import materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality model gives at least 0.3."""
    model = queries.fitted_quality_model(spark, root, docs)
    return quality.score_quality(docs, model, name="__score").filter("__score >= 0.3").drop("__score")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies (five-word shingles, 80% in common): the one with the smallest id."""
    copies = ngram_join.join_similar(docs).filter("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontaminate.without_benchmark_passages(docs, queries.read_table(spark, root, "benchmark")).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and ``n_chars`` counted anew where the text changed."""
    masked = secrets.mask_secrets(docs.withColumn("__before", F.length("text")))
    changed = F.length("text") != F.col("__before")
    return masked.withColumn("n_chars", F.when(changed, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document's token ids, packed as little-endian 32-bit integers, their number, and a digest of the text they decode to."""
    path = queries.tokenizer_file("word_bpe_49k.json")
    return (bpe.encode_and_decode(docs, path, keep=[c for c in docs.columns if c != "text"])
            .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("bigint"))
            .withColumn("decoded_sha256", F.sha2(F.col("decoded").cast("binary"), 256)).drop("decoded"))


STAGES = [
    ("quality classifier", keep_good_text),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", mask_secrets),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table in ``root``."""
    docs = queries.read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
