"""Charts from the timed play log: the most heard artists of each week, and artists heard in the same sitting."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saffron.functions.time import utc_day
from saffron.operators.sessions import session_artists
from saffron.plans.music import artist_names
from saffron.plans.timed_music import canonical_timed_plays
from saffron.session import materialize


def weekly_charts(spark: SparkSession, root: str, size: int = 100) -> DataFrame:
    """The ``size`` artists with the most listeners of every week (Monday to Sunday, UTC), with their way through the charts.

    Ties go to more plays, then to the smaller id.  ``previous`` is the position
    in the week just before, ``peak`` the best one so far, ``weeks`` the number
    of charts so far.  Records without a positive count are left out.  An artist
    with several names has the one on the earliest line.
    """
    plays = canonical_timed_plays(spark, root).filter("play_count > 0")
    by_user = (plays.groupBy(F.trunc(utc_day("played_ms"), "week").alias("week"), "artist_id", "user_id")
               .agg(F.sum(F.col("play_count").cast("bigint")).alias("plays")))
    totals = by_user.groupBy("week", "artist_id").agg(F.count("*").alias("listeners"), F.sum("plays").alias("plays"))
    best = Window.partitionBy("week").orderBy(F.desc("listeners"), F.desc("plays"), "artist_id")
    charts = totals.withColumn("position", F.row_number().over(best)).filter(F.col("position") <= size)
    career = Window.partitionBy("artist_id").orderBy("week")
    last = F.lag(F.struct("week", "position")).over(career)
    names = artist_names(spark, root).groupBy("artist_id").agg(F.min_by("name", "line_no").alias("name"))
    return (charts.withColumns({"_last": last, "peak": F.min("position").over(career), "weeks": F.row_number().over(career)})
            .join(names, "artist_id", "left")
            .select("week", "position", "artist_id", "name", "listeners", "plays",
                    F.when(F.col("_last.week") == F.date_sub("week", 7), F.col("_last.position")).alias("previous"), "peak", "weeks"))


def artists_heard_together(spark: SparkSession, root: str, min_share: Fraction = Fraction(1, 1000), gap_minutes: int = 30) -> DataFrame:
    """Pairs of artists that at least ``min_share`` of all listening sessions hold together, and how much more often than by chance.

    An artist of such a pair is itself in that share of the sessions.  All
    others are dropped before pairs are made, so even the longest session
    has at most the pairs of a few common artists.
    """
    held = materialize(session_artists(canonical_timed_plays(spark, root), gap_minutes)
                       .select("user_id", "session", F.col("artist_id").alias("artist")), "session_artists")
    sessions = held.select("user_id", "session").distinct().count()
    enough = F.col("sessions") * min_share.denominator >= min_share.numerator * sessions
    common = materialize(held.groupBy("artist").agg(F.count("*").alias("sessions")).filter(enough), "common_artists")
    held = held.join(common.select("artist"), "artist", "left_semi")
    first, second = (held.withColumnRenamed("artist", f"artist_{side}") for side in "ab")
    pairs = (first.join(second, ["user_id", "session"]).filter("artist_a < artist_b")
             .groupBy("artist_a", "artist_b").agg(F.count("*").alias("sessions")).filter(enough))
    for side in "ab":
        pairs = pairs.join(common.select(F.col("artist").alias(f"artist_{side}"), F.col("sessions").alias(f"n_{side}")), f"artist_{side}")
    return pairs.select("artist_a", "artist_b", "sessions", (F.col("sessions") / F.col("n_a")).alias("a_to_b"), (F.col("sessions") / F.col("n_b")).alias("b_to_a"),
                        (F.col("sessions").cast("double") * sessions / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"))
