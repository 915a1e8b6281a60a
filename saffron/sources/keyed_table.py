"""A table in hash buckets that several writers can merge into at the same time.

A merge writes its rows as new files, one set for each bucket it touches, and
then adds one entry for each set to the table's list.  Files without an entry do
not count, so a merge that dies changes nothing.  Reading reduces all listed
rows of a bucket to the table's rows, for example to the latest of each id.

The reduction must not depend on order or repetition.  Then writers need not
know of each other: whatever two of them read and write at the same time, both
of their rows are listed.  A bucket with many sets is rewritten as one by the
merge that touches it; the new entry names the sets it stands for.  Should two
merges rewrite the same bucket, both results count, and reducing them gives the
same rows.  Replaced files stay, as readers may still use them; a retention job
can remove those that the list has replaced.

Files are sorted by key.  Looking up a few keys reads only their buckets, and in
these only the parts whose statistics may hold them.
"""

from __future__ import annotations

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from saffron.sources.sinks import read_if_written

BUCKETS = 16
#: A bucket's sets of files before a merge rewrites them as one.
MOST_SETS = 4
ENTRIES = "name string, bucket int, buckets int, columns array<string>, replaces array<string>"

Reduce = Callable[[DataFrame], DataFrame]


def _listed(spark: SparkSession, table: str) -> list:
    """The entries that no other entry replaces: a few for each bucket."""
    entries = read_if_written(spark, f"{table}/list", ENTRIES)
    if entries is None:
        return []
    gone = entries.select(F.explode("replaces").alias("name"), "bucket").distinct()
    return entries.join(gone, ["name", "bucket"], "left_anti").select("name", "bucket", "buckets", "columns").collect()


def _sets(spark: SparkSession, table: str, entries: list) -> DataFrame:
    """All rows of the listed sets; columns that only some sets have are null in the others."""
    by_columns: dict[tuple, list[str]] = defaultdict(list)
    for e in entries:
        by_columns[tuple(e["columns"])].append(f"{table}/rows/{e['name']}/_bucket={e['bucket']}")
    parts = [spark.read.parquet(*paths) for _, paths in sorted(by_columns.items())]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows


def read_keyed(spark: SparkSession, table: str, reduce: Reduce) -> DataFrame | None:
    """The table's rows, or None when nothing was merged yet."""
    entries = _listed(spark, table)
    if not entries:
        return None
    rows = _sets(spark, table, entries)
    return rows if len({e["bucket"] for e in entries}) == len(entries) else reduce(rows)


def read_keys(spark: SparkSession, table: str, key: str, values: Collection, reduce: Reduce) -> DataFrame | None:
    """The table's rows whose ``key`` is one of ``values``, or None when nothing was merged yet."""
    entries = _listed(spark, table)
    if not entries:
        return None
    kind = _sets(spark, table, entries[:1]).schema[key].dataType
    wanted = spark.createDataFrame([(v,) for v in values], StructType([StructField(key, kind)]))
    hit = {r[0] for r in wanted.select(_bucket(key, entries[0]["buckets"])).distinct().collect()}
    return reduce(_sets(spark, table, [e for e in entries if e["bucket"] in hit] or entries[:1]).filter(F.col(key).isin(*values)))


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _write_set(rows: DataFrame, table: str, key: str, buckets: int) -> tuple[str, list[int]]:
    """Write ``rows`` in buckets as one set of files; returns its name and the buckets it has."""
    name = uuid.uuid4().hex
    # adaptive execution deals a large bucket to several tasks
    tagged = rows.withColumn("_bucket", _bucket(key, buckets)).hint("rebalance", F.col("_bucket"))
    tagged.sortWithinPartitions("_bucket", key).write.partitionBy("_bucket").parquet(f"{table}/rows/{name}")
    files = rows.sparkSession.read.schema(rows.schema).parquet(f"{table}/rows/{name}").inputFiles()
    return name, sorted({int(re.search(r"/_bucket=(\d+)/", file)[1]) for file in files})


def merge_keyed(batch: DataFrame, table: str, key: str, reduce: Reduce, buckets: int = BUCKETS) -> None:
    """Merge ``batch`` into the table at ``table``, rewriting at most the buckets that it touches.

    ``buckets`` counts for a new table only.  A batch must have every column
    of the table; columns that only the batch has are added.
    """
    spark = batch.sparkSession
    entries = _listed(spark, table)
    missing = {c for e in entries for c in e["columns"]} - set(batch.columns)
    if missing:
        raise ValueError(f"the batch lacks columns of the table: {', '.join(sorted(missing))}")
    buckets = entries[0]["buckets"] if entries else buckets
    name, touched = _write_set(reduce(batch), table, key, buckets)
    new = [(name, b, buckets, batch.columns, []) for b in touched]

    held = defaultdict(list)
    for e in entries:
        held[e["bucket"]].append(e)
    full = [b for b in touched if len(held[b]) >= MOST_SETS]
    if full:
        old = [e for b in full for e in held[b]]
        own = [{"name": name, "bucket": b, "columns": batch.columns} for b in full]
        rewritten, _ = _write_set(reduce(_sets(spark, table, old + own)), table, key, buckets)
        new = [entry for entry in new if entry[1] not in full]
        new += [(rewritten, b, buckets, batch.columns, [e["name"] for e in held[b]]) for b in full]
    if new:
        # a folder of its own: writers that append to the same folder remove each other's unfinished files
        spark.createDataFrame(new, ENTRIES).coalesce(1).write.parquet(f"{table}/list/merge={name}")
