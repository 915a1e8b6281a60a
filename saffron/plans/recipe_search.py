"""A stored index of recipe names for substring searches.

Each name is listed under its windows of one, two and three characters.  A text
can only lie in names that have all of the text's own windows; these few
candidates are then searched themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saffron.plans.recipes import parsed_recipes
from saffron.session import fresh_output, materialize
from saffron.sources.keyed_table import merge_keyed, read_keyed, read_keys

LONGEST_WINDOW = 3
DEFAULT_SEARCHES = ("chicken", "Chick", "ñ", "n P", "no such dish")


def _windows(name: str) -> Column:
    """The distinct windows of one to ``LONGEST_WINDOW`` characters of a text column."""
    of_size = lambda size: F.when(F.length(name) >= size, F.transform(F.sequence(F.lit(1), F.length(name) - size + 1), lambda i: F.substring(name, i, size)))
    return F.array_distinct(F.flatten(F.array(*[F.coalesce(of_size(size), F.array().cast("array<string>")) for size in range(1, LONGEST_WINDOW + 1)])))


def add_names(names: DataFrame, index: str) -> None:
    """Add ``(line_no, name)`` rows to the index at ``index``; rows that it already has change nothing, null names are left out."""
    names = materialize(names.filter(F.col("name").isNotNull()).select("line_no", "name"), "indexed_names")
    merge_keyed(names, f"{index}/names", "line_no", DataFrame.distinct)
    merge_keyed(names.select(F.explode(_windows("name")).alias("window"), "line_no"), f"{index}/windows", "window", DataFrame.distinct)


def search_index(spark: SparkSession, index: str, searches: Sequence[str]) -> DataFrame:
    """``(search, line_no, name)`` for every name that contains a text of ``searches``, byte for byte; an empty text is in all names."""
    names = read_keyed(spark, f"{index}/names", DataFrame.distinct)
    if names is None:
        return spark.createDataFrame([], "search string, line_no bigint, name string")
    found = names.filter(F.lit("" in searches)).select(F.lit("").alias("search"), "line_no", "name")
    asked = []
    for text in sorted(set(searches) - {""}):
        size = min(len(text), LONGEST_WINDOW)
        windows = {text[i : i + size] for i in range(len(text) - size + 1)}
        asked += [(text, len(windows), window) for window in windows]
    if not asked:
        return found
    listed = read_keys(spark, f"{index}/windows", "window", {window for *_, window in asked}, DataFrame.distinct)
    if listed is None:  # all names are empty
        return found
    candidates = (listed.join(spark.createDataFrame(asked, "search string, needed int, window string"), "window")
                  .groupBy("search", "needed", "line_no").agg(F.count("*").alias("n")).filter("n = needed"))
    return found.unionByName(candidates.join(names, "line_no").filter(F.contains("name", "search")).select("search", "line_no", "name"))


def recipe_name_index(spark: SparkSession, root: str, searches: Sequence[str] = DEFAULT_SEARCHES, index: str | None = None) -> DataFrame:
    """Add all parsed recipes' names to the index at ``index`` (a fresh one by default) and answer ``searches`` from it."""
    index = index or fresh_output(spark, "recipe_names")
    add_names(parsed_recipes(spark, root), index)
    return search_index(spark, index, searches)
