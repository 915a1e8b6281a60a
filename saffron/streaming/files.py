"""Reading line tables as file streams and starting queries on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_files(name: str) -> str:
    """A pattern for this one table: unlike a plain path it reads a folder of part files as well as a single file."""
    return f"{name}.parque[t]"


def read_stream(spark: SparkSession, folder: str, files: str, schema: str, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files or tables in ``folder`` that match the glob ``files``, as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(f"{folder}/{files}")


def start(writer, every: str | None, path: str | None = None):
    """Start a stream: until caught up (then stop) when ``every`` is None, else every ``every``."""
    writer = writer.trigger(availableNow=True) if every is None else writer.trigger(processingTime=every)
    query = writer.start(path) if path else writer.start()
    if every is None:
        query.awaitTermination()
    return query
