"""Reports from summaries that are stored per day, so that new records are added without reading old ones.

Every summary is a table in hash buckets of the day.  Late records go to the day
of their time.  Adding the same records again changes nothing.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saffron.functions.time import utc_day
from saffron.plans.music import artist_names
from saffron.plans.timed_music import canonical_timed_plays
from saffron.session import fresh_output, materialize
from saffron.sources.keyed_table import merge_keyed, read_keyed, read_keys

DAY_BUCKETS = 64
#: Listener hashes kept for each artist and day: counts up to here are exact, larger ones off by about 1.6%.
KEPT_HASHES = 4096
MEASURES = ["records", "users", "mean_count", "unnamed"]


# ---------------------------------------------------------------- listeners

def _smallest(rows: DataFrame, *group: str) -> DataFrame:
    """The ``KEPT_HASHES`` smallest distinct ``listener`` hashes of each group; each task cuts its own rows first."""
    order = Window.partitionBy(*group).orderBy("listener")
    distinct = rows.select(*group, "listener").distinct()
    return distinct.withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= KEPT_HASHES).drop("_place")


def _per_day(rows: DataFrame) -> DataFrame:
    return _smallest(rows, "day", "artist_id")


def add_listeners(plays: DataFrame, table: str) -> None:
    """Add the listeners in timed ``plays`` to the summary at ``table``, reading only the summary of the days concerned."""
    heard = plays.select(utc_day("played_ms").alias("day"), "artist_id", F.xxhash64("user_id").alias("listener"))
    merge_keyed(heard, table, "day", _per_day, DAY_BUCKETS)


def listeners_until(spark: SparkSession, table: str, day: datetime.date | None = None, days: int = 28) -> DataFrame:
    """``(artist_id, listeners, previous)``: distinct listeners in the ``days`` that end with ``day``, and in as many before.

    The smallest hashes of several days together are among each day's smallest.
    With all ``KEPT_HASHES`` places taken, the largest of them tells how densely
    the hashes lie, and so how many there are.  ``day`` defaults to the last one
    stored.  Artists without a record in either span have no row.
    """
    stored = read_keyed(spark, table, _per_day)
    if stored is None:
        return spark.createDataFrame([], "artist_id int, listeners bigint, previous bigint")
    day = day or stored.agg(F.max("day")).first()[0]
    wanted = [day - datetime.timedelta(days=i) for i in range(2 * days)]
    recent = (F.col("day") > F.lit(day - datetime.timedelta(days=days))).alias("recent")
    kept = _smallest(read_keys(spark, table, "day", wanted, _per_day).select("artist_id", recent, "listener"), "artist_id", "recent")
    share = (F.max("listener") + F.lit(2.0**63)) / F.lit(2.0**64)
    spans = kept.groupBy("artist_id", "recent").agg(
        F.when(F.count("*") < KEPT_HASHES, F.count("*")).otherwise(F.round((KEPT_HASHES - 1) / share).cast("bigint")).alias("n"))
    number = lambda span: F.coalesce(F.max(F.when(span, F.col("n"))), F.lit(0).cast("bigint"))
    return spans.groupBy("artist_id").agg(number(F.col("recent")).alias("listeners"), number(~F.col("recent")).alias("previous"))


def monthly_listeners(spark: SparkSession, root: str, table: str | None = None, day: datetime.date | None = None) -> DataFrame:
    """Add the timed play log to the listener summary at ``table`` (a fresh one by default); every artist's last 28 days and the 28 before."""
    table = table or fresh_output(spark, "daily_listeners")
    add_listeners(canonical_timed_plays(spark, root), table)
    return listeners_until(spark, table, day)


# ---------------------------------------------------------------- checks of each day

def add_day_measures(plays: DataFrame, names: DataFrame, table: str, batch: str) -> None:
    """Add timed ``plays`` to the measures at ``table``: counts and sums per day and ``batch``, and each day's users.

    ``batch`` names these records; the same ones under the same name count once.
    Whether an artist has a name is decided here, by ``names``.
    """
    spent = materialize(plays.groupBy(utc_day("played_ms").alias("day"), "user_id", "artist_id")
                        .agg(F.count("*").alias("records"), F.sum(F.col("play_count").cast("bigint")).alias("plays")), "day_plays")
    by_artist = spent.groupBy("day", "artist_id").agg(F.sum("records").alias("records"), F.sum("plays").alias("plays"))
    named = names.select("artist_id").distinct().withColumn("_named", F.lit(True))
    unnamed = F.sum(F.when(F.col("_named").isNull(), F.col("records")).otherwise(0))
    sums = (by_artist.join(named, "artist_id", "left").groupBy("day")
            .agg(F.sum("records").alias("records"), F.sum("plays").alias("plays"), unnamed.alias("unnamed")))
    merge_keyed(spent.select("day", "user_id"), f"{table}/users", "day", DataFrame.distinct, DAY_BUCKETS)
    merge_keyed(sums.withColumn("batch", F.lit(batch)), f"{table}/sums", "day", DataFrame.distinct, DAY_BUCKETS)


def day_measures(spark: SparkSession, table: str) -> DataFrame:
    """``(day, measure, value)`` from the first stored day to the last; a day without records has counts of 0 and no mean or share."""
    sums, users = (read_keyed(spark, f"{table}/{part}", DataFrame.distinct) for part in ("sums", "users"))
    if sums is None:
        return spark.createDataFrame([], "day date, measure string, value double")
    days = sums.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("records", "plays", "unnamed")])
    every = days.agg(F.explode(F.sequence(F.min("day"), F.max("day"))).alias("day"))
    whole = every.join(days, "day", "left").join(users.groupBy("day").agg(F.count("*").alias("users")), "day", "left")
    values = [F.coalesce("records", F.lit(0)), F.coalesce("users", F.lit(0)), F.col("plays") / F.col("records"), F.col("unnamed") / F.col("records")]
    return whole.select("day", F.inline(F.array(*[F.struct(F.lit(name).alias("measure"), value.cast("double").alias("value"))
                                                  for name, value in zip(MEASURES, values)])))


def flag_odd_days(measures: DataFrame, days: int = 14, least: int = 7, deviations: float = 3.0) -> DataFrame:
    """Compare each value with the ``days`` before: odd is what lies more than ``deviations`` standard deviations off their mean.

    With fewer than ``least`` earlier values nothing is odd.  ``measures`` has
    one row for each day without gaps, so its size is that of the calendar.
    """
    before = Window.partitionBy("measure").orderBy("day").rowsBetween(-days, -1)
    off = F.abs(F.col("value") - F.col("expected"))
    odd = (off > deviations * F.col("deviation")) & (off > 1e-9)
    return (measures.withColumns({"expected": F.avg("value").over(before), "deviation": F.stddev_pop("value").over(before), "_n": F.count("value").over(before)})
            .select("day", "measure", "value", "expected", "deviation",
                    F.when(F.col("value").isNotNull() & (F.col("_n") >= least), odd).alias("is_odd")))


def daily_play_checks(spark: SparkSession, root: str, table: str | None = None, batch: str = "whole log") -> DataFrame:
    """Store the timed play log's measures of each day at ``table`` (a fresh one by default) and flag days that look broken."""
    table = table or fresh_output(spark, "day_measures")
    add_day_measures(canonical_timed_plays(spark, root), artist_names(spark, root), table, batch)
    return flag_odd_days(day_measures(spark, table))
