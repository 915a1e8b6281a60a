"""Text-corpus jobs over ``corpus_lines`` (``line_no, file_name, line``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saffron.operators import text
from saffron.session import fresh_output
from saffron.sources.sinks import write_pairs_text
from saffron.sources.tables import read_lines, read_table

HEADER_MARKER = "something"


def _corpus(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "corpus_lines")


def tokenize_lines(spark: SparkSession, root: str) -> DataFrame:
    """``(line_no, pos, token)`` for every space-separated token of every line."""
    return text.tokenize_lines(_corpus(spark, root))


def word_count(spark: SparkSession, root: str) -> DataFrame:
    """``(word, n)``: occurrences of every distinct token, the empty token included."""
    return text.word_count(_corpus(spark, root))


def word_count_files(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write ``(word,count)`` lines to a new folder ``out`` (an existing one fails) and read them back."""
    out = out or fresh_output(spark, "word_counts")
    write_pairs_text(text.word_count(_corpus(spark, root)), out)
    # only LF ends a written line, so a token holding a carriage return reads back whole
    return read_lines(spark, out, line_sep="\n").withColumnRenamed("value", "line")


def count_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines per file plus a total row with a null file name; blank lines count."""
    return text.count_lines(_corpus(spark, root))


def drop_header_lines(spark: SparkSession, root: str, marker: str = HEADER_MARKER) -> DataFrame:
    """Corpus rows whose line does not contain ``marker``."""
    return text.drop_header_lines(_corpus(spark, root), marker).select("line_no", "file_name", "line")
