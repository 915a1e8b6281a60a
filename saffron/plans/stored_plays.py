"""A stored play table, sorted by user, in which one user is looked up without reading the others' files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from saffron.operators.relational import names_for_ids
from saffron.plans.music import DEFAULT_USER, artist_names, parsed_plays
from saffron.session import fresh_output
from saffron.sources.keyed_table import merge_keyed, read_keys

USER_BUCKETS = 64


def add_plays(plays: DataFrame, table: str) -> None:
    """Add parsed plays to the table at ``table``; lines that it already has, by number and content, change nothing."""
    merge_keyed(plays, table, "user_id", DataFrame.distinct, USER_BUCKETS)


def plays_of(spark: SparkSession, table: str, users: list[int]) -> DataFrame | None:
    """The stored plays of ``users``, or None when nothing is stored."""
    return read_keys(spark, table, "user_id", users, DataFrame.distinct)


def stored_user_history(spark: SparkSession, root: str, table: str | None = None, user: int = DEFAULT_USER) -> DataFrame:
    """Add the play log to the table at ``table`` (a fresh one by default) and list the name rows of the artists one user played."""
    table = table or fresh_output(spark, "plays_by_user")
    add_plays(parsed_plays(spark, root), table)
    return names_for_ids(artist_names(spark, root), plays_of(spark, table, [user]).select("artist_id")).select("artist_id", "name")
