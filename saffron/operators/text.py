"""Line and token operators over text tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saffron.functions.text import hash_bucket, jvm_split


def tokenize(df: DataFrame, col: str = "line", out: str = "tokens") -> DataFrame:
    """Add the JVM-style space tokens of ``col`` as an array column."""
    return df.withColumn(out, jvm_split(F.col(col), " "))


def tokenize_lines(lines: DataFrame, key: str = "line_no", col: str = "line") -> DataFrame:
    """One row per token: ``(key, pos, token)`` with positions from 1."""
    return lines.select(key, F.posexplode(jvm_split(F.col(col), " ")).alias("_p", "token")).select(
        key, (F.col("_p") + 1).cast("int").alias("pos"), "token"
    )


def word_count(lines: DataFrame, col: str = "line") -> DataFrame:
    """``(word, n)``: occurrences of every distinct token, compared byte for byte.

    Counting aggregates partially inside each partition before the shuffle,
    so frequent words (including the empty token) do not skew it.
    """
    tokens = lines.select(F.explode(jvm_split(F.col(col), " ")).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def count_lines(lines: DataFrame, group: str = "file_name") -> DataFrame:
    """Rows per group plus one total row whose group is null (blank lines count)."""
    return lines.rollup(group).agg(F.count(F.lit(1)).alias("n"))


def drop_header_lines(lines: DataFrame, marker: str = "something", col: str = "line") -> DataFrame:
    """Rows whose text does not contain ``marker`` anywhere (case-sensitive)."""
    return lines.filter(~F.col(col).contains(marker))


def hashed_term_counts(lines: DataFrame, width: int, key: str = "line_no", col: str = "line") -> DataFrame:
    """``(key, bucket, n)``: tokens per hash bucket of each line, case kept.

    The bucket is the JVM string hash of the token modulo ``width``, made
    non-negative, so buckets agree with JVM programs that hashed the same
    tokens.
    """
    tokens = lines.select(key, F.explode(jvm_split(F.col(col), " ")).alias("_t"))
    buckets = tokens.select(key, hash_bucket(F.col("_t"), width).alias("bucket"))
    return buckets.groupBy(key, "bucket").agg(F.count(F.lit(1)).cast("int").alias("n"))
