"""Streaming ingest and search of recipe lines.

Both jobs read the recipe line table as a file stream and keep their
progress in a checkpoint folder, so a stopped job resumes where it left off
with no line lost or applied twice.

Ingest merges each micro-batch into a keyed table, which keeps the latest
version of each id: a maximum, so batch order and replays do not matter.
Quarantined lines go to a folder named by batch id, which a replayed batch
overwrites.  Search appends matching rows with the file sink, whose commit log
makes each row appear once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saffron.session import fresh_output
from saffron.sources import recipes as src
from saffron.sources.keyed_table import merge_keyed, read_keyed
from saffron.sources.sinks import read_if_written
from saffron.streaming.files import read_stream, start, table_files

LINE_SCHEMA = "line_no bigint, line string"
TABLE_COLUMNS = ["id", "name", "ts", "source", "line_no"]


def _batch_writer(out: str):
    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        classified = src.classify_recipe_lines(batch).persist()
        try:
            classified.filter(F.col("outcome") == src.QUARANTINED).select("line_no", "line").write.mode(
                "overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
            clean = src.normalize_recipes(
                classified.filter(F.col("outcome") == src.PARSED).select("line_no", "record.*")
            ).select(*TABLE_COLUMNS)
            merge_keyed(clean, f"{out}/recipes", "id", src.latest_by_id)
        finally:
            classified.unpersist()

    return merge_batch


def run_recipe_ingest(spark: SparkSession, source: str, out: str, files: str = "*.parquet",
                      files_per_batch: int | None = None, every: str | None = None):
    """Process the line files in folder ``source`` into ``out``; return the query.

    ``files`` is a glob on names of files or tables inside the folder.  Without ``every``
    the stream processes what is available and stops; with it (for example
    ``"1 minute"``) it keeps running and the caller stops the returned query.

    Progress is kept in ``out/_progress``: a later run only reads files that
    arrived since, and a batch cut short by a failure is replayed whole.
    """
    stream = read_stream(spark, source, files, LINE_SCHEMA, files_per_batch)
    writer = stream.writeStream.foreachBatch(_batch_writer(out)).option("checkpointLocation", f"{out}/_progress")
    return start(writer, every)


def recipe_table(spark: SparkSession, out: str) -> DataFrame:
    """The id-keyed recipe table kept by :func:`run_recipe_ingest`: ``(id, name, ts, source, line_no)``."""
    table = read_keyed(spark, f"{out}/recipes", src.latest_by_id)
    return spark.createDataFrame([], "id string, name string, ts timestamp, source string, line_no bigint") if table is None else table


def quarantine_table(spark: SparkSession, out: str) -> DataFrame:
    """Every unparsable line seen by the ingest stream, once."""
    lines = read_if_written(spark, f"{out}/quarantine", LINE_SCHEMA)
    return spark.createDataFrame([], LINE_SCHEMA) if lines is None else lines.select("line_no", "line")


def stream_recipe_ingest(spark: SparkSession, root: str, out: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Ingest ``recipe_lines`` under ``root`` as a stream and return the resulting id-keyed table."""
    out = out or fresh_output(spark, "recipe_stream")
    run_recipe_ingest(spark, root, out, table_files("recipe_lines"), files_per_batch)
    return recipe_table(spark, out)


def run_recipe_search(spark: SparkSession, source: str, out: str, pattern: str = "%chicken%",
                      files: str = "*.parquet", files_per_batch: int | None = None, every: str | None = None):
    """Append ``(line_no, name)`` of matching parsed recipes in folder ``source`` to ``out/matches``.

    Runs until caught up, or keeps running every ``every`` when given.
    """
    stream = read_stream(spark, source, files, LINE_SCHEMA, files_per_batch)
    matches = (
        src.classify_recipe_lines(stream)
        .filter((F.col("outcome") == src.PARSED) & F.col("record.name").like(pattern))
        .select("line_no", F.col("record.name").alias("name"))
    )
    writer = matches.writeStream.format("parquet").option("checkpointLocation", f"{out}/_progress")
    return start(writer, every, f"{out}/matches")


def stream_recipe_search(spark: SparkSession, root: str, out: str | None = None, pattern: str = "%chicken%",
                         files_per_batch: int | None = None) -> DataFrame:
    """Continuously emit recipes whose name matches ``pattern``; returns everything emitted so far."""
    out = out or fresh_output(spark, "recipe_search")
    run_recipe_search(spark, root, out, pattern, table_files("recipe_lines"), files_per_batch)
    return spark.read.parquet(f"{out}/matches")
