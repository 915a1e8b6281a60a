"""Loading folders of plain text files into line tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saffron.operators.relational import with_global_index
from saffron.session import materialize, table_path
from saffron.sources.sinks import write_table


def numbered_lines(spark: SparkSession, folder: str, part: str | None = None) -> DataFrame:
    """``(line_no, line)`` for every line of the text files in ``folder``.

    LF, CR and CRLF end a line.  Numbers are unique and rise within a file,
    with gaps.  Large files are read in pieces by many tasks: a line's number
    is its place in its piece plus the piece's rank times the longest piece's
    line count.  ``part`` names a column kept as subfolders ``part=value``.
    """
    schema = "line string" + (f", {part} string" if part else "")
    piece = ["file", "start"]
    lines = materialize(spark.read.schema(schema).text(folder).select(
        "*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at")), "text_lines")
    pieces = lines.groupBy(*piece).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    ranked = with_global_index(pieces, piece, "piece")
    most = pieces.agg(F.max("n")).first()[0] or 0
    number = F.col("piece") * most + F.col("at") - F.col("first")
    return lines.join(ranked, piece).select(number.alias("line_no"), *([part] if part else []), "line")


def load_text_tables(spark: SparkSession, folders: dict[str, str], out: str, parts: dict[str, str] | None = None) -> None:
    """Write one line table under ``out`` per entry of ``folders`` (table name to folder), replacing earlier ones.

    ``parts`` names the subfolder column of the tables that have one.
    """
    for name, folder in folders.items():
        write_table(numbered_lines(spark, folder, (parts or {}).get(name)), table_path(out, name))
