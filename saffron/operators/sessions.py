"""Sessions: a user's timed records, split where nothing happens for longer than a gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from saffron.session import materialize


def session_artists(plays: DataFrame, gap_minutes: int) -> DataFrame:
    """``(user_id, session, artist_id, last_ms, records, plays)``: each session's artists, ``session`` being its first record's time.

    A record belongs to the session of the one before it when it comes at most
    the gap later.  Time is cut into slots as long as the gap, so records of one
    slot always belong together and only slots are put in order.  A user has at
    most one slot for each gap in the log's time span, however many records.
    """
    gap = gap_minutes * 60_000
    slot = F.col("played_ms") - F.pmod("played_ms", F.lit(gap))
    heard = materialize(plays.groupBy("user_id", slot.alias("slot"), "artist_id").agg(
        F.min("played_ms").alias("first_ms"), F.max("played_ms").alias("last_ms"), F.count("*").alias("records"),
        F.sum(F.col("play_count").cast("bigint")).alias("plays")), "heard_in_slots")
    in_order = Window.partitionBy("user_id").orderBy("slot")
    slots = heard.groupBy("user_id", "slot").agg(F.min("first_ms").alias("first"), F.max("last_ms").alias("last"))
    joins = F.coalesce(F.col("first") - F.lag("last").over(in_order) <= gap, F.lit(False))
    slots = slots.withColumn("begun", F.when(~joins, F.col("first")))
    slots = slots.select("user_id", "slot", F.max("begun").over(in_order).alias("session"))
    return heard.join(slots, ["user_id", "slot"]).groupBy("user_id", "session", "artist_id").agg(
        F.max("last_ms").alias("last_ms"), F.sum("records").alias("records"), F.sum("plays").alias("plays"))
