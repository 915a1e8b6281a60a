"""Keeping every artist's daily plays up to date while the timed play log arrives as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saffron.functions.time import utc_day
from saffron.operators.relational import canonicalize_ids
from saffron.plans.music import alias_table
from saffron.session import fresh_output
from saffron.sources.keyed_table import merge_keyed, read_keyed
from saffron.sources.plays import TIMED_PLAY_FIELDS, parse_plays
from saffron.streaming.files import read_stream, start, table_files

LINE_SCHEMA = "line_no bigint, line string"
COUNTS = "artist_id int, day date, records bigint, plays bigint"


def _add_counts(out: str):
    def add(batch: DataFrame, batch_id: int) -> None:
        plays = parse_plays(batch, TIMED_PLAY_FIELDS)
        counts = (plays.groupBy("artist_id", utc_day("played_ms").alias("day"))
                  .agg(F.count("*").alias("records"), F.sum(F.col("play_count").cast("bigint")).alias("plays")))
        merge_keyed(counts.withColumn("batch", F.lit(batch_id)), f"{out}/counts", "artist_id", DataFrame.distinct)

    return add


def run_play_counts(spark: SparkSession, source: str, out: str, files: str = "*.parquet",
                    files_per_batch: int | None = None, every: str | None = None):
    """Count the timed play lines in folder ``source`` per artist and UTC day into ``out``; return the query.

    Counts are stored per batch, under artist ids as they are in the log.  A
    batch that is replayed after a failure gives the same rows, which count once.
    A malformed line stops the job before anything of its batch is stored.
    Progress is kept in ``out/_progress``.  Runs until caught up, or every ``every``.
    """
    stream = read_stream(spark, source, files, LINE_SCHEMA, files_per_batch)
    return start(stream.writeStream.foreachBatch(_add_counts(out)).option("checkpointLocation", f"{out}/_progress"), every)


def play_counts(spark: SparkSession, out: str, aliases: DataFrame) -> DataFrame:
    """``(artist_id, day, records, plays)`` counted so far, with aliased ids replaced (one hop) as ``aliases`` has them now."""
    stored = read_keyed(spark, f"{out}/counts", DataFrame.distinct)
    if stored is None:
        return spark.createDataFrame([], COUNTS)
    return canonicalize_ids(stored, aliases).groupBy("artist_id", "day").agg(F.sum("records").alias("records"), F.sum("plays").alias("plays"))


def stream_play_counts(spark: SparkSession, root: str, out: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Count ``timed_play_lines`` under ``root`` as a stream and return every artist's daily records and plays."""
    out = out or fresh_output(spark, "play_counts")
    run_play_counts(spark, root, out, table_files("timed_play_lines"), files_per_batch)
    return play_counts(spark, out, alias_table(spark, root))
