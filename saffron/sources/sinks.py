"""Writers.

Table writes replace earlier output at the same path (Spark's overwrite
mode), so a rerun never duplicates rows.  Text output for people refuses to
overwrite: an existing folder fails the write and is left untouched.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as Parquet at ``path``, replacing any earlier output there."""
    df.write.mode("overwrite").parquet(path)
    return path


def read_written(spark: SparkSession, path: str) -> DataFrame:
    """Read back a table written by :func:`write_table`."""
    return spark.read.parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None when nothing is there yet; any other failure to read it is an error."""
    try:
        return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def pair_lines(counts: DataFrame, key: str = "word", value: str = "n") -> DataFrame:
    """``(key, value)`` rows as ``'(key,value)'`` text lines."""
    return counts.select(
        F.concat(F.lit("("), F.col(key), F.lit(","), F.col(value).cast("string"), F.lit(")")).alias("value")
    )


def write_pairs_text(counts: DataFrame, path: str, key: str = "word", value: str = "n") -> str:
    """Write one ``(key,value)`` line per row as text part files under a new folder.

    Fails, without touching it, when ``path`` already exists.
    """
    pair_lines(counts, key, value).write.mode("errorifexists").text(path)
    return path
