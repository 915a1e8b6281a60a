"""Reading input tables and plain text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saffron.session import table_path


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """One row per line of the text files at ``path`` (``value``); blank lines are kept.

    By default LF, CR and CRLF all end a line; ``line_sep`` names the only
    separator instead.  Compressed files are read by extension.
    """
    reader = spark.read if line_sep is None else spark.read.option("lineSep", line_sep)
    return reader.text(path)


def require(df: DataFrame, ok: Column, message: Column) -> DataFrame:
    """Keep ``df`` unchanged but fail the job on the first row where ``ok`` is not true.

    The check sits in a filter so it can never be pruned away with an unused
    column; a null ``ok`` fails too.
    """
    return df.filter(F.when(ok, F.lit(True)).otherwise(F.raise_error(message)))
