"""Running vectorised text functions over a DataFrame in Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

CHUNK_BYTES = 1 << 20
BATCH_BYTES, BATCH_SETTING = 8 << 20, "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Let long texts end an Arrow batch early, so memory does not grow with their length; a session's own limit stays."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def release_memory() -> None:
    """Return freed memory to the machine: a worker outlives its task, and what it keeps is missing in the next one."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library
    if trim:
        trim(0)


def append_columns(df: DataFrame, inputs: list[str], compute: Callable[..., list], schema: str,
                   keep: list[str] | None = None) -> DataFrame:
    """``df`` with the columns of ``schema``, which ``compute`` derives from each batch of the ``inputs`` columns.

    ``keep`` names the input columns to pass through (all of them by default;
    leaving out the text saves sending it back to the JVM).  An input column
    named like a new one is replaced by it.
    """
    bound_batches(df.sparkSession)
    new = T._parse_datatype_string(schema)
    names = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    sent = [*names, *[c for c in inputs if c not in names]]
    positions = [sent.index(c) for c in inputs]
    types = to_arrow_schema(new).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [column if isinstance(column, pa.Array) else pa.array(column, kind)
                    for column, kind in zip(compute(*[batch.column(i) for i in positions]), types)]
            yield pa.RecordBatch.from_arrays(batch.columns[: len(names)] + made, [*names, *new.names])
        release_memory()

    return (df.select(*[F.col(f"`{c}`") for c in sent])
            .mapInArrow(run, T.StructType([df.schema[c] for c in names] + new.fields)))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, end to end."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and where each text starts; null reads as empty."""
    column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    bytes_ = np.frombuffer(data, np.uint8)[starts[0] : starts[-1]] if data is not None else np.zeros(0, np.uint8)
    return bytes_, starts - starts[0]


def text_chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``text_buffers`` in runs of whole texts of about ``size`` bytes, so temporary arrays stay small."""
    data, offsets = text_buffers(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1)
        yield data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last
